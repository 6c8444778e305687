"""Test the distributed operators against plain Python reference implementations on synthetic data."""

import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    sort_array,
    when,
)

from tests.builders import at, settings, table
from tests.comparison import assert_same_rows, collect_rows
from wattloom.functions.times import DAY, HOUR, MINUTE
from wattloom.operators import series
from wattloom.operators.as_of import as_of_join
from wattloom.operators.components import connected_components
from wattloom.operators.neighbours import _assign_tiles, nearest_neighbours
from wattloom.operators.percentiles import exact_percentiles
from wattloom.operators.skew import (
    SALT,
    find_hot_keys,
    salt_rows,
    key_sizes,
    salted_join,
)

SERIES_SCHEMA = "key string, recorded_at timestamp, value double"
KEYS = ["key"]


def generate_series() -> dict[str, list[tuple]]:
    """Generate dense, sparse and tiny series, covering slice boundaries, long gaps and pre-1970 timestamps."""
    rng, result = random.Random(1), {}
    for key, (length, gap_minutes) in {
        "dense": (400, [1, 7, 15]),
        "mixed": (150, [15, 60, 480, 3000]),
        "sparse": (30, [1440, 99999]),
        "pair": (2, [5]),
        "one": (1, [1]),
    }.items():
        time = at(days=-19787 if key == "mixed" else 0)
        samples = []
        for _ in range(length):
            samples.append(
                (
                    time,
                    (
                        samples[-1][1]
                        if samples and rng.random() < 0.6
                        else float(rng.randrange(4))
                    ),
                )
            )
            time += timedelta(minutes=rng.choice(gap_minutes))
        result[key] = samples
    return result


ALL_SERIES = generate_series()


@pytest.fixture(scope="module")
def rows(spark):
    return table(
        spark,
        ((key, *sample) for key, samples in ALL_SERIES.items() for sample in samples),
        SERIES_SCHEMA,
    ).repartition(3)


@pytest.mark.parametrize("slice_length", [HOUR, DAY])
@pytest.mark.parametrize("offsets", [(-1,), (1,), (-3, -1, 2)])
def test_lag_lead(rows, offsets, slice_length):
    expected = [
        (
            key,
            *sample,
            *(
                samples[i + k][1] if 0 <= i + k < len(samples) else None
                for k in offsets
            ),
        )
        for key, samples in ALL_SERIES.items()
        for i, sample in enumerate(samples)
    ]
    offset_specs = {
        f"n{index}": ("value", offset) for index, offset in enumerate(offsets)
    }
    assert_same_rows(
        series.with_lag_lead(rows, KEYS, offset_specs, lit(True), slice_length),
        expected,
    )
    changes_df = series.with_lag_lead(
        rows, KEYS, offset_specs, col("n0") != col("value"), slice_length
    )
    assert_same_rows(
        changes_df, [row for row in expected if row[3] not in (None, row[2])]
    )


@pytest.mark.parametrize("slice_length", [20 * MINUTE, DAY])
def test_next_sample_and_intervals(rows, slice_length):
    pairs = [
        (key, *pair)
        for key, samples in ALL_SERIES.items()
        for pair in zip(samples, [*samples[1:], None])
    ]
    expected_next = [
        (key, *a, *(b if b and b[0] - a[0] <= timedelta(hours=1) else (None, None)))
        for key, a, b in pairs
    ]
    assert_same_rows(
        series.with_next_sample(rows, KEYS, HOUR, slice_length), expected_next
    )
    expected_intervals = [
        (key, b[0], (b[0] - a[0]) // timedelta(microseconds=1))
        for key, a, b in pairs
        if b
    ]
    assert_same_rows(
        series.sample_intervals(rows.union(rows), KEYS, slice_length),
        expected_intervals,
    )


@pytest.mark.parametrize("slice_length", [20 * MINUTE, DAY])
@pytest.mark.parametrize("unlabelled", [(), (1.0, 2.0)])
def test_label_runs(rows, unlabelled, slice_length):
    expected = []
    for key, samples in ALL_SERIES.items():
        labels = [None]
        for _, value in samples:
            labels.append(labels[-1] if value in unlabelled else value)
        for label, indices in groupby(range(len(samples)), lambda i: labels[i + 1]):
            indices = list(indices)
            times, values = zip(*(samples[i] for i in indices))
            next_time = (
                samples[indices[-1] + 1][0] if indices[-1] + 1 < len(samples) else None
            )
            expected.append(
                (
                    key,
                    label,
                    times[0],
                    times[-1],
                    len(times),
                    min(values),
                    max(values),
                    next_time,
                )
            )
    label = when(~col("value").isin(list(unlabelled)), col("value"))
    assert_same_rows(
        series.find_label_runs(rows, KEYS, label, lit(True), slice_length), expected
    )
    long_zero_runs_df = series.find_label_runs(
        rows, KEYS, label, (col("label") == 0) & (col("samples") > 2), slice_length
    )
    assert_same_rows(
        long_zero_runs_df, [run for run in expected if run[1] == 0 and run[4] > 2]
    )


def test_nearest_non_null(rows):
    expected = []
    for key, samples in ALL_SERIES.items():
        non_null_times = [time for time, value in samples if value == 3]
        expected += [
            (
                key,
                time,
                max((t for t in non_null_times if t < time), default=None),
                min((t for t in non_null_times if t > time), default=None),
            )
            for time, _ in samples
        ]
    actual = series.with_nearest_non_null(
        rows, KEYS, when(col("value") == 3, 3), 2 * HOUR
    )
    assert_same_rows(
        actual.select("key", "recorded_at", "before.time", "after.time"), expected
    )


@pytest.mark.parametrize("slice_length", [None, 4 * HOUR, 45 * MINUTE])
def test_trailing_stats(rows, slice_length):
    expected = []
    for key, samples in ALL_SERIES.items():
        for time, value in samples:
            window = [v for t, v in samples if time - timedelta(hours=8) < t <= time]
            expected.append(
                (key, time, value, len(window), sum(window) / len(window), max(window))
            )
    assert_same_rows(
        series.with_trailing_stats(rows, KEYS, 8 * HOUR, slice_length), expected
    )


@pytest.mark.parametrize("slice_length", [None, 45 * MINUTE])
@pytest.mark.parametrize("half_life", [2 * MINUTE, HOUR])
def test_ewma(rows, half_life, slice_length):
    expected = []
    for key, samples in ALL_SERIES.items():
        prev_time, ewma = samples[0]
        for time, value in samples:
            decay = 0.5 ** ((time - prev_time) / timedelta(microseconds=half_life))
            prev_time = time
            ewma = decay * ewma + (1 - decay) * value
            expected.append((key, time, value, ewma))
    assert_same_rows(series.with_ewma(rows, KEYS, half_life, slice_length), expected)


@pytest.mark.parametrize("slice_length", [None, 15 * MINUTE])
def test_daily_counter_increases(rows, slice_length):
    expected = []
    for key, samples in ALL_SERIES.items():
        for day, indices in groupby(
            range(len(samples)), lambda i: samples[i][0].date()
        ):
            indices = list(indices)
            start, end = indices[0], indices[-1] + 1
            deltas = [samples[i][1] - samples[i - 1][1] for i in indices if i]
            increase = sum(max(delta, 0.0) for delta in deltas) if deltas else None
            adjacent_times = (
                samples[start - 1][0] if start else None,
                samples[end][0] if end < len(samples) else None,
            )
            expected.append(
                (
                    key,
                    day,
                    len(indices),
                    increase,
                    sum(delta < 0 for delta in deltas),
                    samples[start][0],
                    *adjacent_times,
                )
            )
    assert_same_rows(series.daily_counter_increases(rows, KEYS, slice_length), expected)


def test_sessionization(rows):
    expected = []
    for key, samples in ALL_SERIES.items():
        session_start = prev_time = samples[0][0]
        for time, _ in samples:
            session_start = (
                time if time - prev_time > timedelta(hours=1) else session_start
            )
            prev_time = time
            expected += [(key, time, session_start)] * 2
    assert_same_rows(
        series.with_session_start(rows.union(rows), KEYS, HOUR).select(
            "key", "recorded_at", "started_at"
        ),
        expected,
    )


@pytest.mark.parametrize("rows_per_share", [3, 1000])
def test_as_of_join(spark, rows, rows_per_share):
    left_rows = [
        (key, time + timedelta(minutes=delay))
        for key, samples in ALL_SERIES.items()
        for time, _ in samples
        for delay in (0, 120, 121)
    ]
    left_rows += [("dense", None), ("stranger", at()), *[("dense", at(hours=1))] * 50]

    def find_match(key, time):
        candidates = [
            s
            for s in ALL_SERIES.get(key, [])
            if time and time - timedelta(hours=2) <= s[0] <= time
        ]
        return candidates[-1] if candidates else (None, None)

    actual = as_of_join(
        table(spark, left_rows, "key string, recorded_at timestamp").repartition(4),
        rows,
        KEYS,
        2 * HOUR,
        rows_per_share,
    )
    assert_same_rows(
        actual.select("key", "recorded_at", "match.*"),
        [(*row, *find_match(*row)) for row in left_rows],
    )


def test_exact_percentiles(spark):
    rng = random.Random(2)
    groups = {
        "wide": [
            (rng.randrange(-(10**15), 10**15), rng.randint(1, 4)) for _ in range(300)
        ],
        "narrow": [(rng.randrange(-5, 3_000_000), 1) for _ in range(200)],
        "equal": [(7, 3), (7, 2)],
        "one": [(-1, 1)],
    }
    quantiles = {"least": 0.0, "middle": 0.5, "high": 0.95, "most": 1.0}
    expected = [
        (
            key,
            *map(float, np.quantile(np.repeat(*zip(*pairs)), list(quantiles.values()))),
        )
        for key, pairs in groups.items()
    ]
    weighted_df = table(
        spark,
        ((key, *pair) for key, pairs in groups.items() for pair in pairs),
        "key string, x long, n long",
    )
    assert_same_rows(
        exact_percentiles(weighted_df, KEYS, "x", quantiles, "n").drop("total"),
        expected,
    )
    lower_medians = [
        (key, len(pairs), sorted(pairs)[(len(pairs) - 1) // 2][0])
        for key, pairs in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(
            weighted_df, KEYS, "x", {"middle": 0.5}, interpolate=False, leading_bits=[4]
        ),
        lower_medians,
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    components = [list(range(200)), list(range(1000, 1050)), [2000, 2001, 2002]]
    edges = [
        *zip(components[0], components[0][1:]),
        *((leaf, 1049) for leaf in components[1]),
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (1, 0),
    ]
    actual = (
        connected_components(table(spark, edges, "a int, b int"))
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in collect_rows(actual)) == components


def test_nearest_neighbours_meet_recall_target_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(5, 24))[rng.integers(5, size=4000)] + rng.normal(
        scale=0.3, size=(4000, 24)
    )
    vectors[:1300] = vectors[0]
    vectors_df = table(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    ).repartition(4)
    ids, ranks, neighbour_ids, distances = map(
        np.array,
        zip(
            *sorted(
                collect_rows(nearest_neighbours(vectors_df, 5, vectors_per_task=200))
            )
        ),
    )

    assert (ids == np.repeat(np.arange(4000), 5)).all() and (
        ranks == np.tile(np.arange(1, 6), 4000)
    ).all()
    assert (ids != neighbour_ids).all() and len(set(zip(ids, neighbour_ids))) == len(
        ids
    )
    assert np.allclose(
        distances, np.linalg.norm(vectors[ids] - vectors[neighbour_ids], axis=1)
    )
    assert (np.diff(distances.reshape(-1, 5)) >= 0).all()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    assert (distances <= kth_distances[ids] * (1 + 1e-9))[5 * 1300 :].mean() >= 0.93


def test_skewed_cell_of_near_duplicate_vectors_is_searched_in_bounded_tiles(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [rng.normal(scale=1e-4, size=(900, 8)), rng.normal(size=(300, 8))]
    )
    vectors_df = table(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    actual = np.array(
        collect_rows(
            nearest_neighbours(vectors_df, 3, vectors_per_task=150, max_cells=6).select(
                "id", "distance"
            )
        )
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[3] for vector in vectors]
    )
    assert (
        len(actual) == 3600
        and (
            actual[:, 1] <= kth_distances[actual[:, 0].astype(int)] * (1 + 1e-9)
        ).mean()
        >= 0.9
    )

    single_cell_df = vectors_df.select(
        col("id").alias("key"), "vector", lit(0).alias("probe"), lit(0).alias("cell")
    )
    tile_sizes_df = (
        _assign_tiles(single_cell_df, 150)
        .groupBy("row", "column", "is_visitor")
        .count()
    )
    assert (
        tile_sizes_df.count() == 2 * 8 * 8
        and tile_sizes_df.agg(F.max("count")).first()[0] < 200
    )


def test_slice_length_shrinks_for_hot_key(spark):
    burst = [("hot", at(seconds=n), float(n // 7 % 3)) for n in range(3000)]
    df = table(
        spark, [*burst, ("hot", at(days=3), 0.0), ("calm", at(), 1.0)], SERIES_SCHEMA
    )
    slice_length = series.choose_slice_length(df, KEYS, rows_per_slice=200)
    assert (
        100 * 10**6 < slice_length <= 200 * 10**6
        and series.choose_slice_length(df, KEYS) == DAY
    )

    changes_df = series.with_lag_lead(
        df, KEYS, {"last": ("value", -1)}, col("last") != col("value"), slice_length
    )
    expected = [
        (*row, prev_row[2])
        for prev_row, row in zip(burst, burst[1:])
        if row[2] != prev_row[2]
    ]
    assert_same_rows(changes_df, [*expected, ("hot", at(days=3), 0.0, burst[-1][2])])


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_neighbours_return_all_pairs_with_fewer_than_k_vectors(spark, size):
    vectors_df = table(
        spark,
        ((n, [float(n), 0.0]) for n in range(size)),
        "id int, vector array<double>",
    )
    expected = [
        (a, b, float(abs(a - b))) for a in range(size) for b in range(size) if a != b
    ]
    assert_same_rows(nearest_neighbours(vectors_df, 5).drop("place"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("only_crowded", [False, True])
def test_salted_join_matches_regular_join(spark, rows, how, only_crowded):
    lookup_df = table(
        spark, [("dense", 1), ("pair", 2), ("absent", 3)], "key string, number int"
    )
    hot_keys = (
        find_hot_keys(key_sizes(rows, KEYS), rows_per_share=50)
        if only_crowded
        else None
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            salted_join(rows, lookup_df, KEYS, ["recorded_at"], how, hot_keys),
            rows.join(lookup_df, KEYS, how),
        )


def test_only_hot_keys_are_split_into_salt_buckets(rows):
    salted_df = salt_rows(
        rows,
        KEYS,
        ["recorded_at"],
        find_hot_keys(key_sizes(rows, KEYS), rows_per_share=100),
    )
    bucket_counts = dict(
        collect_rows(salted_df.groupBy("key").agg(count_distinct(SALT)))
    )
    assert bucket_counts == {"dense": 4, "mixed": 2, "sparse": 1, "pair": 1, "one": 1}
