"""Approximate nearest neighbour search over many low-dimensional vectors, calibrated to a target recall."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    md5,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from wattloom.operators.skew import (
    find_hot_keys,
    key_sizes,
    salted_join,
    hash_salt,
    top_per_key,
)
from wattloom.session import materialize, materialize_with_count

_VECTORS_PER_CELL = 64
_DISTANCES_PER_BATCH = 4_000_000


def nearest_neighbours(
    items: DataFrame,
    k: int,
    recall: float = 0.97,
    vectors_per_task: int = 20_000,
    max_cells: int = 65_536,
    num_sample_queries: int = 200,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each (``id``, ``vector``) item, as ``place``, ``peer`` and ``distance``.

    Uses an inverted file (IVF) index: vectors are partitioned into cells around sampled centroids, and
    each query probes only its nearest cells. The probe count needed to reach ``recall`` is estimated
    from sample queries. Identical vectors are deduplicated first so that they cannot skew a cell.

    ``max_cells`` and ``num_sample_queries`` bound the two samples, which are the only data collected and
    broadcast; every vector is indexed and queried. A cell with more than ``vectors_per_task`` indexed
    or query vectors is split into tiles, all of which are searched.
    """
    # Fetch one extra candidate because each item matches itself.
    num_candidates = k + 1
    capped_items = top_per_key(items, ["vector"], ["id"], num_candidates, "_twin")
    ids_by_vector = capped_items.groupBy("vector").agg(collect_list("id").alias("ids"))
    vector_key = unhex(md5(to_json("vector")))
    distinct_vectors, num_vectors = materialize_with_count(
        ids_by_vector.withColumn("key", vector_key), "vectors"
    )
    vectors = distinct_vectors.select("key", "vector")

    peer_lookup = distinct_vectors.select(
        col("key").alias("found"), explode("ids").alias("peer")
    )
    probes = _assign_probe_cells(
        vectors, num_vectors, num_candidates, recall, max_cells, num_sample_queries
    )
    candidates = _search_tiles(
        _assign_tiles(probes, vectors_per_task), num_candidates
    ).join(peer_lookup, "found")
    candidates = top_per_key(
        candidates, ["key"], ["distance", "peer"], num_candidates, "_rank"
    ).groupBy("key")
    candidates = candidates.agg(
        array_sort(collect_list(struct("distance", "peer"))).alias("finds")
    )

    neighbours = F.slice(
        F.filter("finds", lambda candidate: candidate["peer"] != col("id")), 1, k
    )
    keyed_items = items.select("id", vector_key.alias("key"))
    return (
        salted_join(
            keyed_items,
            candidates,
            ["key"],
            ["id"],
            crowded=find_hot_keys(key_sizes(keyed_items, ["key"])),
        )
        .select("id", posexplode(neighbours).alias("place", "find"))
        .select("id", (col("place") + 1).alias("place"), "find.peer", "find.distance")
    )


def _assign_probe_cells(
    vectors: DataFrame,
    num_vectors: int,
    k: int,
    recall: float,
    max_cells: int,
    num_sample_queries: int,
) -> DataFrame:
    """Return one row per vector and probed ``cell``; ``probe`` 0 is the cell in which the vector is indexed."""
    num_cells = max(
        1,
        min(
            max_cells, num_vectors // _VECTORS_PER_CELL, int(2 * math.sqrt(num_vectors))
        ),
    )
    centroids = _sample_vectors(vectors, num_vectors, num_cells, seed=1)
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
    # Every cell contains at least its centroid, so probing this many cells always yields enough candidates.
    num_probes = min(num_cells, k)
    if num_cells > k:
        sample_queries = _sample_vectors(
            vectors, num_vectors, num_sample_queries, seed=2
        )
        num_probes = max(
            num_probes,
            _estimate_probe_count(vectors, sample_queries, centroids, k, recall),
        )

    @pandas_udf("array<int>")
    def find_nearest_cells(batch: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _nearest_indices(
                    np.stack(batch), broadcast_centroids.value, num_probes
                ).astype(np.int32)
            )
        )

    vectors_with_cells = materialize(
        vectors.withColumn("cells", find_nearest_cells("vector")), "routed-vectors"
    )
    return vectors_with_cells.select(
        "key", "vector", posexplode("cells").alias("probe", "cell")
    )


def _assign_tiles(probes: DataFrame, vectors_per_task: int) -> DataFrame:
    """Split each cell into a grid sized by vector counts, salting queries by row and indexed vectors by column."""
    is_indexed = col("probe") == 0
    axis_counts = {"rows": F.count("*"), "columns": count_if(is_indexed)}
    grid_sizes = probes.groupBy("cell").agg(
        *(
            ceil(count / vectors_per_task).alias(axis)
            for axis, count in axis_counts.items()
        )
    )
    probes_with_grid = probes.join(
        broadcast(grid_sizes.where(col("columns") > 0)), "cell"
    )

    def assign_salt(axis: str) -> Column:
        return hash_salt("key", lit(axis), salts=col(axis))

    def explode_salts(axis: str) -> Column:
        return explode(sequence(lit(0), col(axis).cast("int") - 1))

    query_df = probes_with_grid.select(
        "key",
        "vector",
        "cell",
        assign_salt("rows"),
        explode_salts("columns"),
        lit(True),
    )
    indexed_df = probes_with_grid.where(is_indexed).select(
        "key",
        "vector",
        "cell",
        explode_salts("rows"),
        assign_salt("columns"),
        lit(False),
    )
    return query_df.union(indexed_df).toDF(
        "key", "vector", "cell", "row", "column", "is_visitor"
    )


def _search_tiles(tiles: DataFrame, k: int) -> DataFrame:
    """Return candidates as ``key``, ``found`` and ``distance``: at least ``k`` per vector, if that many exist."""

    def search_tile(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        query_pdf = tile_pdf[tile_pdf["is_visitor"]]
        indexed_pdf = tile_pdf[~tile_pdf["is_visitor"]]
        if query_pdf.empty or indexed_pdf.empty:
            return pd.DataFrame(columns=["key", "found", "distance"])
        queries = np.stack(query_pdf["vector"])
        indexed_vectors = np.stack(indexed_pdf["vector"])
        top_indices = _nearest_indices(queries, indexed_vectors, k)
        return pd.DataFrame(
            {
                "key": np.repeat(query_pdf["key"].to_numpy(), top_indices.shape[1]),
                "found": indexed_pdf["key"].to_numpy()[top_indices.ravel()],
                "distance": np.linalg.norm(
                    queries[:, None, :] - indexed_vectors[top_indices], axis=2
                ).ravel(),
            }
        )

    candidates = tiles.groupBy("cell", "row", "column").applyInPandas(
        search_tile, "key binary, found binary, distance double"
    )
    return top_per_key(candidates, ["key"], ["distance"], k, "_rank").drop("_rank")


def _estimate_probe_count(
    vectors: DataFrame,
    sample_queries: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate the probe count needed to reach ``recall`` from the sample queries' exact neighbours, found in one scan."""

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top_vectors = np.empty((0, sample_queries.shape[1]))
        for batch in batches:
            candidate_pool = np.vstack([top_vectors, *batch["vector"]])
            top_vectors = candidate_pool[
                np.unique(_nearest_indices(sample_queries, candidate_pool, k))
            ]
        if len(top_vectors):
            neighbours = top_vectors[_nearest_indices(sample_queries, top_vectors, k)]
            query_ids = np.repeat(np.arange(len(sample_queries)), neighbours.shape[1])
            neighbours = neighbours.reshape(len(query_ids), -1)
            yield pd.DataFrame(
                {
                    "trial": query_ids,
                    "vector": list(neighbours),
                    "distance": np.linalg.norm(
                        neighbours - sample_queries[query_ids], axis=1
                    ),
                }
            )

    candidates = vectors.select("vector").mapInPandas(
        scan_partition, "trial int, vector array<double>, distance double"
    )
    ground_truth = (
        top_per_key(candidates, ["trial"], ["distance"], k, "rank")
        .where(col("rank") > 1)
        .collect()
    )
    neighbour_cells = _nearest_indices(
        np.array([row["vector"] for row in ground_truth]), centroids, 1
    )[:, 0]
    cell_ranks = np.argsort(
        _nearest_indices(sample_queries, centroids, len(centroids)), axis=1
    )
    return 1 + int(
        np.quantile(
            cell_ranks[[row["trial"] for row in ground_truth], neighbour_cells],
            recall,
            method="higher",
        )
    )


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int, seed: int
) -> np.ndarray:
    """Collect a deterministic random sample, prefiltering by hash so that few rows need sorting."""
    sample_hash = pmod(xxhash64(lit(seed), "key"), lit(1 << 62))
    fraction = min(1.0, (2 * sample_size + 100) / max(num_vectors, 1))
    sample_df = (
        vectors.where(sample_hash <= fraction * (1 << 62))
        .orderBy(sample_hash)
        .limit(sample_size)
    )
    return np.array([row["vector"] for row in sample_df.collect()])


def _nearest_indices(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest candidates for each query, in ascending order of distance."""
    k = min(k, len(candidates))
    origin = candidates.mean(axis=0)
    candidates = candidates - origin
    squared_norms = (candidates * candidates).sum(axis=1)
    batch_results = []
    for batch in np.array_split(
        queries - origin, 1 + len(queries) * len(candidates) // _DISTANCES_PER_BATCH
    ):
        scores = squared_norms - 2 * batch @ candidates.T
        top_indices = np.argpartition(scores, k - 1, axis=1)[:, :k]
        batch_results.append(
            np.take_along_axis(
                top_indices,
                np.take_along_axis(scores, top_indices, axis=1).argsort(axis=1),
                axis=1,
            )
        )
    return np.vstack(batch_results)
