"""Connected components for grouping near-duplicate pairs into clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    size,
    sort_array,
    struct,
)

from wattloom.llm.batches import coalesce_batches, splitmix64
from wattloom.operators.skew import find_hot_keys, key_sizes, salted_join
from wattloom.session import materialize

_EDGES_PER_BATCH = 500_000
_STAR_EDGE_SCHEMA = "node long, root long, rank long"


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given undirected edges between ``src`` and ``dst``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in an edge list with columns ``a`` and ``b``.

    Each iteration contracts a task's edges into stars, once before and once after shuffling by node.
    Only the star roots continue to the next iteration. Roots are chosen by hash so that chains shrink
    geometrically, and a task collapses the edges of a high-degree node into a single row.
    """
    edges = edges.select(col("a").alias("node"), col("b").alias("root"))
    levels = []
    while True:
        shuffled = (
            edges.mapInArrow(_contract_to_stars, _STAR_EDGE_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node", "root")
        )
        roots = sort_array(collect_set(struct("rank", "root")))["root"]
        level = (
            shuffled.mapInArrow(_contract_to_stars, _STAR_EDGE_SCHEMA)
            .groupBy("node")
            .agg(roots.alias("roots"))
        )
        observation = Observation()
        level = materialize(
            level.observe(observation, count_if(size("roots") > 1).alias("undecided")),
            "stars",
        )
        first_root = col("roots")[0]
        levels.append(level.select("node", first_root.alias("component")))
        if not observation.get.get("undecided"):
            break
        edges = level.select(
            explode(F.slice("roots", 2, size("roots"))).alias("node"),
            first_root.alias("root"),
        )

    labels = levels.pop()
    while levels:
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        members = levels.pop()
        hot_keys = find_hot_keys(key_sizes(members, ["component"]))
        labels = salted_join(
            members, final_labels, ["component"], ["node"], "left", hot_keys
        )
        labels = labels.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the ``a``-``b`` edge list with the smallest node in its component, as ``least``."""
    members = materialize(connected_components(edges), "components")
    min_nodes = members.groupBy("component").agg(F.min("node").alias("least"))
    hot_keys = find_hot_keys(key_sizes(members, ["component"]))
    return salted_join(
        members, min_nodes, ["component"], ["node"], crowded=hot_keys
    ).select("node", "least")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        ranks, first_indices, inverse_indices = np.unique(
            splitmix64(endpoints).view(np.int64), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = local_connected_components(len(ranks), *np.split(inverse_indices, 2))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )
