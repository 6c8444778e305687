"""Connected components of a graph of any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wattloom.operators.skew import find_hot_keys, key_sizes, salted_join
from wattloom.session import materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the ID of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with
    the smallest hash among itself and its neighbours. Reseeding the hash shrinks the graph by a constant
    factor per iteration, so even a long chain converges in a few, progressively smaller iterations.
    """
    edges, edge_count = materialize_with_count(edges.select("a", "b"), "edges")
    merge_mappings = [_merge_targets(edges, 0)]
    while edge_count:
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = relabelled.join(
                merge_mappings[-1].withColumnRenamed("node", endpoint), endpoint
            ).withColumn(endpoint, col("component"))
            relabelled = relabelled.drop("component")
        contracted = relabelled.filter(col("a") != col("b")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, edge_count = materialize_with_count(contracted.distinct(), "edges")
        if edge_count:
            merge_mappings.append(_merge_targets(edges, len(merge_mappings)))

    labels = merge_mappings.pop()
    while merge_mappings:
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        mapping = merge_mappings.pop()
        hot_keys = find_hot_keys(key_sizes(mapping, ["component"]))
        labels = salted_join(
            mapping, final_labels, ["component"], ["node"], "left", hot_keys
        )
        labels = labels.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))
