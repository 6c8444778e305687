"""Entity resolution for electricity meters that report under several point names.

While a meter is being renamed it reports under both names, so both have the same counter value at
the same time. One such shared *observation* may be a coincidence, but several for the same pair of
names indicate a rename.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from wattloom.functions.columns import is_finite
from wattloom.operators.components import connected_components
from wattloom.operators.skew import (
    ROWS_PER_SHARE,
    find_hot_keys,
    salted_join,
    top_per_key,
)
from wattloom.sensors import BUILDING_COL, POINT_KEY, TIME_COL
from wattloom.session import materialize, materialize_with_count

_OBSERVATION_KEYS = [BUILDING_COL, TIME_COL, "kwh_sum"]
_INITIAL_LEADER_COUNT = 4


def group_renamed_meters(gems: DataFrame, min_instants: int = 3) -> DataFrame:
    """Assign each point a ``meter_id``: the smallest name among all points linked to it by a chain of renames."""
    components_df = materialize(
        _find_point_components(_shared_observations(gems), min_instants),
        "linked-points",
    )
    groups_df = components_df.groupBy("component").agg(
        F.min(col("node")[POINT_KEY[1]]).alias("meter_id"),
        count("*").alias("group_size"),
    )
    hot_keys = find_hot_keys(
        groups_df.select("component", col("group_size").alias("size"))
    )
    renamed_df = salted_join(
        components_df, groups_df, ["component"], ["node"], crowded=hot_keys
    )
    renamed_df = renamed_df.select("node.*", "meter_id", "group_size")
    return (
        gems.select(*POINT_KEY)
        .distinct()
        .join(renamed_df, list(POINT_KEY), "left")
        .select(
            *POINT_KEY,
            coalesce("meter_id", POINT_KEY[1]).alias("meter_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _shared_observations(gems: DataFrame) -> DataFrame:
    """Return one row per observation and point (``node``), for observations shared by multiple points."""
    valid_df = gems.filter(
        col(TIME_COL).isNotNull() & is_finite("kwh_sum") & (col("kwh_sum") > 0)
    )
    is_shared = (F.min(POINT_KEY[1]) != F.max(POINT_KEY[1])).alias("is_shared")
    observation_stats_df = valid_df.groupBy(*_OBSERVATION_KEYS).agg(
        is_shared, count("*").alias("size")
    )
    shared_or_hot_df = materialize(
        observation_stats_df.filter(col("is_shared") | (col("size") > ROWS_PER_SHARE)),
        "sightings",
    )
    shared_df = salted_join(
        valid_df,
        shared_or_hot_df.filter("is_shared"),
        _OBSERVATION_KEYS,
        [],
        "left_semi",
        find_hot_keys(shared_or_hot_df.drop("is_shared")),
    )
    return materialize(
        shared_df.select(
            *_OBSERVATION_KEYS, struct(*POINT_KEY).alias("node")
        ).distinct(),
        "holders",
    )


def _find_point_components(observations_df: DataFrame, min_instants: int) -> DataFrame:
    """Find the connected components of linked points without a full self-join on each observation.

    A few leader points per observation are paired with its other points, which resolves all typical
    renames. The remaining points become leaders in later iterations, but only where a new edge could
    still merge two components.
    """
    pending_df = observations_df
    all_pairs_df = None
    leaders_per_observation = _INITIAL_LEADER_COUNT
    while True:
        leaders_df = top_per_key(
            pending_df, _OBSERVATION_KEYS, ["node"], leaders_per_observation, "rank"
        ).drop("rank")
        pairs_df = pending_df.join(
            leaders_df.withColumnRenamed("node", "a"), _OBSERVATION_KEYS
        ).filter(col("a") < col("node"))
        pairs_df = pairs_df.select("a", col("node").alias("b"), TIME_COL)
        all_pairs_df = (
            pairs_df if all_pairs_df is None else all_pairs_df.union(pairs_df)
        )
        components_df = connected_components(
            _keys_with_min_instants(all_pairs_df, ["a", "b"], min_instants)
        )

        pending_df, pending_count = materialize_with_count(
            pending_df.join(leaders_df, [*_OBSERVATION_KEYS, "node"], "left_anti"),
            "waiting",
        )
        if pending_count:
            components_df = materialize(components_df, "components")
            candidate_nodes_df = _keys_with_min_instants(
                _cross_component_observations(observations_df, components_df),
                ["node"],
                min_instants,
            )
            candidates_df = pending_df.join(candidate_nodes_df, "node", "left_semi")
            pending_df, pending_count = materialize_with_count(
                _cross_component_observations(candidates_df, components_df), "waiting"
            )
        if not pending_count:
            return components_df
        leaders_per_observation *= 2


def _keys_with_min_instants(
    observations_df: DataFrame, keys: list[str], min_instants: int
) -> DataFrame:
    counts_df = observations_df.groupBy(*keys).agg(
        count_distinct(TIME_COL).alias("instants")
    )
    return counts_df.filter(col("instants") >= min_instants).select(keys)


def _cross_component_observations(
    observations_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the rows of observations whose points still span more than one component."""
    component = coalesce("component", "node")
    spans_df = (
        observations_df.join(components_df, "node", "left")
        .groupBy(*_OBSERVATION_KEYS)
        .agg((F.min(component) != F.max(component)).alias("spans"))
    )
    return observations_df.join(
        spans_df.filter("spans"), _OBSERVATION_KEYS, "left_semi"
    )
