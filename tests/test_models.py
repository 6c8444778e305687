"""Test jobs with no SQL equivalent against brute-force implementations, error bounds or holdout data."""

import math
import random
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_trunc,
    explode,
    lit,
    median,
    sequence,
    when,
)

from tests.builders import at, stored
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows
from wattloom.audit.messages import sample_by_stratum
from wattloom.models import (
    anomalies,
    baselines,
    forecast,
    imputation,
    occupancy,
    renames,
    shapes,
)
from wattloom.plans import analysis, upkeep
from wattloom.sensors import GAS, GEMS, IAQ, TIME_COL
from wattloom.sources.dataset import Dataset

POINT_COLUMNS = ["building_id", "measurement_point_id"]


@pytest.fixture(params=["sample", "odd"])
def data(request, spark, data_root, odd_dir):
    return Dataset(
        spark, str(data_root / "sf0.01" if request.param == "sample" else odd_dir)
    )


@pytest.fixture
def sample(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.01"))


def load_samples(dataset, table_name, measure):
    query = f"""
        SELECT building_id, measurement_point_id, recorded_at AS time, max({measure}) AS value FROM {table_name}
        WHERE recorded_at IS NOT NULL AND isfinite({measure}) GROUP BY ALL ORDER BY time"""
    return connect_duckdb(dataset.path).sql(query).df()


def reference_load_shapes(dataset):
    power_pdf = load_samples(dataset, "gems_readings", "total_w")
    hourly_means = (
        power_pdf.groupby([*POINT_COLUMNS, power_pdf.time.dt.hour])
        .value.mean()
        .unstack()
        .dropna()
    )
    return hourly_means.div(hourly_means.abs().max(axis=1), axis=0).dropna()


def test_approx_distinct_counts_are_within_tolerance(data):
    exact = connect_duckdb(data.path).sql(
        " UNION ALL ".join(
            f"""SELECT '{name}', day, count(*), count(DISTINCT point), count(DISTINCT (point, recorded_at))
                FROM (SELECT recorded_at::DATE AS day, recorded_at, (building_id, measurement_point_id) AS point
                      FROM {name}_readings WHERE recorded_at IS NOT NULL) GROUP BY ROLLUP (day)"""
            for name in ("gems", "iaq", "heat", "gas", "test")
        )
    )
    exact = {row[:3]: row[3:] for row in exact.fetchall()}
    approx = {
        row[:3]: row[3:]
        for row in collect_rows(upkeep.approx_distinct_counts(data.spark, data.path))
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(a - b) <= max(2, 0.05 * b)
        for key in exact
        for a, b in zip(approx[key], exact[key])
    )


def test_approx_quantiles_are_within_tolerance(data):
    query = "SELECT building_id, list(total_w) FROM gems_readings WHERE isfinite(total_w) GROUP BY 1"
    values_by_building = dict(connect_duckdb(data.path).sql(query).fetchall())
    actual = collect_rows(analysis.approx_power_quantiles(data.spark, data.path))
    assert {row[:2] for row in actual} == {
        (building, len(values)) for building, values in values_by_building.items()
    }
    for building, _, *estimates in actual:
        values = np.array(values_by_building[building])
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates):
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_stratified_sample_fills_strata_and_is_unbiased_and_deterministic(sample):
    messages_df = sample.queue_messages()
    sampled = sample_by_stratum(messages_df).toPandas()
    assert (
        sampled.receipt_id.is_unique
        and sampled.groupby("stratum").stratum_size.first().sum() == messages_df.count()
    )
    assert (
        sampled.groupby("stratum").size()
        == sampled.groupby("stratum").stratum_size.first().clip(upper=50)
    ).all()
    median_id = messages_df.agg(median("receipt_id")).first()[0]
    assert 0.35 < (sampled.receipt_id < median_id).mean() < 0.65
    resampled = sample_by_stratum(messages_df.orderBy("body").repartition(3)).toPandas()
    assert dict(zip(resampled.receipt_id, resampled.body)) == dict(
        zip(sampled.receipt_id, sampled.body)
    )


def test_similar_meters(data):
    load_shapes = reference_load_shapes(data)
    actual = (
        shapes.find_similar_meters(data.readings(GEMS)).toPandas().sort_values("place")
    )
    assert len(actual) == len(load_shapes) * min(5, len(load_shapes) - 1)
    for point, neighbours in actual.groupby(POINT_COLUMNS):
        distances = np.sqrt(
            ((load_shapes - load_shapes.loc[point]) ** 2).sum(axis=1)
        ).drop(point)
        assert np.allclose(
            neighbours.distance,
            distances[list(zip(neighbours.peer_building_id, neighbours.peer_point_id))],
        )
        assert np.allclose(neighbours.distance, np.sort(distances)[:5])


def test_load_shape_clusters(data):
    load_shapes = reference_load_shapes(data)
    actual = (
        shapes.cluster_load_shapes(data.readings(GEMS))
        .toPandas()
        .set_index(POINT_COLUMNS)
        .loc[load_shapes.index]
    )
    assert set(actual.cluster) == set(range(min(5, len(load_shapes.drop_duplicates()))))
    centroids = load_shapes.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(load_shapes.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(actual.distance, distances.min(axis=1))
    assert (actual.distance**2).sum() <= 0.4 * (
        (load_shapes - load_shapes.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("meters, kinds", [(1, 1), (7, 2), (5, 5), (60, 5)])
def test_cluster_count_matches_distinct_shape_count(spark, meters, kinds):
    def get_peak_hour(meter):
        return min(meter, kinds - 1)

    rows = [
        (f"P{n}", at(hours=h), {"total_w": 2.0 if h == get_peak_hour(n) else 1.0})
        for n in range(meters)
        for h in range(24)
    ]
    actual = collect_rows(
        shapes.cluster_load_shapes(stored(spark, GEMS, rows)).select(
            "cluster", "distance"
        )
    )
    assert len(actual) == meters and set(actual) == {
        (cluster, 0.0) for cluster in range(kinds)
    }


def reference_sigma_clip(values):
    remaining, iterations = list(map(Fraction, values)), 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                iterations,
                float(mean),
                math.sqrt(variance),
            )
        remaining, iterations = inliers, iterations + 1


def test_clipped_baseline(data):
    power_pdf = load_samples(data, "gems_readings", "total_w")
    expected = [
        (*point, *reference_sigma_clip(group.value))
        for point, group in power_pdf.groupby(POINT_COLUMNS)
        if len(group) >= 30
    ]
    assert_same_rows(baselines.clipped_baseline(data.readings(GEMS)), expected)


@pytest.mark.parametrize(
    "samples_per_task, tail", [(10, 512), (60, 1), (1000, 3), (1000, 512)]
)
def test_clipped_baseline_is_independent_of_task_and_tail_size(
    spark, samples_per_task, tail
):
    series = {
        "tail": [float(n % 7) for n in range(80)]
        + [10.0**n for n in range(2, 6)]
        + [-500.0],
        "on the limit": [0.0] * 90 + [1.0] * 10,
        "constant": [0.1] * 40,
        "far from zero": [1e9 + n % 3 for n in range(50)] + [1e15],
        "short": [1.0] * 29,
        "long": [n * 37 % 101 + 2000 / (1 + n % 499) ** 2 for n in range(3000)],
    }
    gems_df = stored(
        spark,
        GEMS,
        (
            (name, at(hours=n), {"total_w": v})
            for name, values in series.items()
            for n, v in enumerate(values)
        ),
    )
    expected = [
        ("B", name, *reference_sigma_clip(values))
        for name, values in series.items()
        if len(values) >= 30
    ]
    assert_same_rows(
        baselines.clipped_baseline(
            gems_df, samples_per_task=samples_per_task, tail=tail
        ),
        expected,
    )


def reference_segments(days):
    def compute_sse(segment):
        mean = sum(Fraction(value) for _, value in segment) / len(segment)
        return sum((Fraction(value) - mean) ** 2 for _, value in segment)

    splits = [
        (compute_sse(days[:split]) + compute_sse(days[split:]), split)
        for split in range(3, len(days) - 2)
    ]
    if splits and compute_sse(days) > 1e-6 and min(splits)[0] < compute_sse(days) / 2:
        return reference_segments(days[: min(splits)[1]]) + reference_segments(
            days[min(splits)[1] :]
        )
    return [
        (
            days[0][0],
            days[-1][0],
            len(days),
            sum(value for _, value in days) / len(days),
        )
    ]


def test_level_shifts(data):
    power_pdf = load_samples(data, "gems_readings", "total_w")
    daily_pdf = (
        power_pdf.groupby([*POINT_COLUMNS, power_pdf.time.dt.date])
        .value.agg(["mean", "size"])
        .query("size >= 12")
        .reset_index()
    )
    expected = [
        (*point, *segment)
        for point, group in daily_pdf.groupby(POINT_COLUMNS)
        for segment in reference_segments(list(zip(group.time, group["mean"])))
    ]
    assert_same_rows(baselines.detect_level_shifts(data.readings(GEMS)), expected)


def test_level_shifts_on_synthetic_series(spark):
    rng = random.Random(4)
    daily_levels = {
        f"P{n}": [
            float(level)
            for _ in range(5)
            for level in [rng.choice([0, 1, 4, 20])] * rng.randint(1, 5)
        ]
        for n in range(25)
    }
    daily_levels |= {"tie": [0.0] * 3 + [1.0] + [2.0] * 3, "one day": [1.0]}
    rows = (
        (name, at(days=d, hours=h), {"total_w": v})
        for name, levels in daily_levels.items()
        for d, v in enumerate(levels)
        for h in range(12)
    )
    expected = [
        ("B", name, *segment)
        for name, levels in daily_levels.items()
        for segment in reference_segments(
            [(at(days=d).date(), v) for d, v in enumerate(levels)]
        )
    ]
    assert_same_rows(baselines.detect_level_shifts(stored(spark, GEMS, rows)), expected)


def test_rename_grouping_is_transitive_and_ignores_values_shared_by_many_meters(spark):
    def make_readings(names, hours, kwh):
        return [
            (name, at(hours=hour), {"kwh_sum": float(kwh)})
            for name in names
            for hour in hours
        ]

    hot_key_meters = [f"crowd {n:02}" for n in range(40)]
    duplicate_meters = [f"copy {n:02}" for n in range(30)]
    rows = [
        row
        for n in range(12)
        for row in make_readings(
            [f"chain {n:02}", f"chain {n + 1:02}"], range(3), 100 + n
        )
    ]
    rows += (
        make_readings(hot_key_meters, [5, 6], 1)
        + make_readings(hot_key_meters[-2:], [7], 2)
        + make_readings(duplicate_meters, range(4), 50)
        + make_readings(["y", "z"], range(9), 0)
    )
    groups = [
        [f"chain {n:02}" for n in range(13)],
        duplicate_meters,
        hot_key_meters[-2:],
        *([name] for name in [*hot_key_meters[:-2], "y", "z"]),
    ]
    expected = [("B", name, group[0], len(group)) for group in groups for name in group]
    assert_same_rows(renames.group_renamed_meters(stored(spark, GEMS, rows)), expected)


def test_forecast_beats_hourly_mean_baseline_without_data_leakage(sample):
    start = analysis.FORECAST_START
    gems_df = sample.readings(GEMS)
    power_pdf = load_samples(sample, "gems_readings", "total_w")
    hourly_loads = (
        power_pdf.groupby([*POINT_COLUMNS, power_pdf.time.dt.floor("h")])
        .value.mean()
        .reset_index()
    )
    history = hourly_loads[hourly_loads.time < start]
    hourly_means = history.groupby([*POINT_COLUMNS, history.time.dt.hour]).value.mean()
    point_stats = history.groupby(POINT_COLUMNS).value.agg(["mean", "size"])

    forecast_df = forecast.forecast_load(gems_df, start)
    rows = collect_rows(forecast_df)
    assert sorted(row[:4] for row in rows) == [
        (*point, start + timedelta(hours=n), size)
        for point, size in point_stats["size"].items()
        if size >= 12
        for n in range(48)
    ]
    observed = hourly_loads.set_index([*POINT_COLUMNS, "time"]).value.to_dict()
    errors = [
        (
            abs(value - observed[b, p, time]),
            abs(
                hourly_means.get((b, p, time.hour), point_stats["mean"][b, p])
                - observed[b, p, time]
            ),
        )
        for b, p, time, _, value in rows
        if (b, p, time) in observed
    ]
    model_error, baseline_error = np.sum(errors, axis=0)
    assert model_error < 0.9 * baseline_error
    assert_same_rows(
        forecast.forecast_load(gems_df.where(col(TIME_COL) < lit(start)), start), rows
    )


def test_imputation_beats_forward_fill_without_holdout_leakage(sample):
    iaq_df = sample.readings(IAQ)
    holdout_condition = imputation.is_in_holdout(col(TIME_COL))
    rows = collect_rows(imputation.impute(iaq_df, hide=holdout_condition))
    estimates = {row[:3]: row[4] for row in rows if row[3]}

    model_error = baseline_error = holdout_count = 0
    for point, series in load_samples(sample, "iaq_readings", "value").groupby(
        POINT_COLUMNS
    ):
        is_holdout = series.time.map(
            lambda time: int(time.timestamp()) // 3600 % 29 < 3
        )
        forward_filled = series.value.mask(is_holdout).ffill().bfill()
        for time, value, baseline in zip(
            series.time[is_holdout],
            series.value[is_holdout],
            forward_filled[is_holdout],
        ):
            if not math.isnan(baseline):
                model_error += abs(estimates[*point, time] - value)
                baseline_error += abs(baseline - value)
                holdout_count += 1
    assert holdout_count == len(estimates) and model_error < 0.5 * baseline_error
    assert_same_rows(
        imputation.impute(
            iaq_df.withColumn(
                "value", col("value") + when(holdout_condition, 500).otherwise(0)
            ),
            hide=holdout_condition,
        ),
        rows,
    )


def test_imputation_fills_gaps_at_series_boundaries_and_next_to_sentinel(spark):
    values = {hour: 20.0 + hour % 2 for hour in range(96)} | {
        0: None,
        50: -999.0,
        51: math.nan,
        95: math.inf,
    }
    rows = [
        ("P", at(hours=hour), {"value": value}) for hour, value in values.items()
    ] + [("blind", at(), {}), ("P", None, {})]
    actual = collect_rows(imputation.impute(stored(spark, IAQ, rows)))
    assert sorted(row[1:4] for row in actual) == [
        ("P", at(hours=hour), False) for hour in (0, 51, 95)
    ]
    assert all(20 <= row[4] <= 21 for row in actual)


@pytest.mark.parametrize("rows_per_share", [300, 1000])
def test_detects_multivariate_anomalies_as_well_as_extreme_values(
    spark, rows_per_share
):
    rng = random.Random(5)

    def make_measures(amperes, watts=None):
        volts = rng.gauss(220, 1)
        return {
            "total_a": amperes,
            "r_a": amperes,
            "r_v": volts,
            "total_pf": 0.9,
            "total_w": watts or volts * amperes * 0.9,
        }

    rows = [("P", at(minutes=n), make_measures(rng.uniform(2, 20))) for n in range(500)]
    injected_anomalies = {
        at(days=1): ("total_w", make_measures(18.0, watts=600.0)),
        at(days=2): ("r_v", {**make_measures(10.0), "r_v": 190.0}),
    }
    rows += [("P", time, values) for time, (_, values) in injected_anomalies.items()]
    rows += [
        ("P", at(days=3), {**make_measures(19.0), "total_w": math.nan}),
        ("P", None, {}),
        ("new", at(), make_measures(5.0)),
    ]
    scores_df = anomalies.anomaly_scores(
        {GEMS: stored(spark, GEMS, rows), GAS: stored(spark, GAS, [])},
        rows_per_share=rows_per_share,
    )

    assert scores_df.count() == len(rows)
    assert_same_rows(
        scores_df.where("is_anomaly").select(TIME_COL, "suspect_measure"),
        [(time, name) for time, (name, _) in injected_anomalies.items()],
    )
    assert scores_df.where("score IS NULL").count() == 2
    assert 0.5 < scores_df.agg(median("score")).first()[0] < 1.2


def test_anomaly_scores_are_independent_of_duplicates_and_bucket_size(spark):
    rng = random.Random(7)
    rows = [
        ("P", at(minutes=n), {"instant_flow": rng.random(), "temp": rng.gauss(9, 2)})
        for n in range(100)
    ]
    unique_df = stored(
        spark, GAS, [*rows, ("P", at(days=1), {"instant_flow": 0.5, "temp": 60.0})]
    )
    duplicated_df = unique_df.withColumn(
        "copy", explode(sequence(lit(1), lit(50)))
    ).drop("copy")

    expected = anomalies.anomaly_scores({GAS: unique_df}).drop("copies")
    actual = anomalies.anomaly_scores({GAS: duplicated_df}, rows_per_share=100)
    assert collect_rows(
        actual.agg(F.min("copies"), count("score"), count_if("is_anomaly"))
    ) == [(50, 101, 1)]
    assert_same_rows(actual.drop("copies"), expected)


def test_anomaly_rate_is_low_in_sample_data(sample):
    scores_pdf = analysis.meter_anomaly_scores(sample.spark, sample.path).toPandas()
    assert 0 < scores_pdf.is_anomaly.mean() < 0.03
    assert (
        scores_pdf.score.notna().mean() > 0.95
        and np.isfinite(scores_pdf.score.dropna()).all()
    )


def test_occupancy_detects_office_hours_and_lights_left_on(spark):
    rng, hours = random.Random(6), range(14 * 24)
    is_occupied = {hour: hour // 24 % 7 < 5 and 8 <= hour % 24 < 18 for hour in hours}
    lights_left_on = range(2 * 24 + 20, 3 * 24 + 4)
    iaq_rows = [
        ("co2", at(hours=h), {"value": rng.gauss(1000 if is_occupied[h] else 430, 40)})
        for h in hours
    ]
    iaq_rows += [
        ("temperature", at(hours=h), {"value": rng.gauss(21, 3)}) for h in hours
    ]
    power_rows = [
        (
            "main",
            at(hours=h),
            {
                "total_w": rng.gauss(
                    5000 if is_occupied[h] or h in lights_left_on else 1000, 50
                )
            },
        )
        for h in hours
    ]
    power_rows += [
        ("main", at(hours=h), {"building_id": "shed", "total_w": rng.gauss(100, 2)})
        for h in hours
    ]
    power_rows += [
        (
            "roof",
            at(hours=h),
            {"building_id": "solar", "total_w": -900.0 * is_occupied[h]},
        )
        for h in hours
    ]

    occupancy_df = occupancy.infer_occupancy(
        stored(spark, IAQ, iaq_rows), stored(spark, GEMS, power_rows)
    )
    office_df = occupancy_df.where("building_id = 'B'")
    assert dict(collect_rows(office_df.select("hour_start", "occupied"))) == {
        at(hours=h): is_occupied[h] for h in hours
    }
    wasteful_hours_df = office_df.where("avoidable_wh > 3000").select("hour_start")
    assert sorted(collect_rows(wasteful_hours_df)) == [
        (at(hours=h),) for h in lights_left_on
    ]
    other_buildings_df = occupancy_df.where("building_id <> 'B'").select(
        "building_id", "occupied"
    )
    assert set(collect_rows(other_buildings_df)) == {("shed", False), ("solar", None)}


def test_inferred_occupancy_mostly_matches_caretaker_visits(spark, data_root):
    data_dir = data_root / "sf0.01"
    visits_df = spark.read.parquet(str(data_dir / "building_visits.parquet")).where(
        "people >= 0"
    )
    occupancy_df = analysis.occupancy_inference(spark, str(data_dir)).dropna(
        subset="occupied"
    )
    joined_df = visits_df.withColumn(
        "hour_start", date_trunc("hour", "visited_at")
    ).join(occupancy_df, ["building_id", "hour_start"])
    total_count, correct_count = joined_df.agg(
        count("*"), count_if(col("occupied") == (col("people") > 0))
    ).first()
    assert total_count > 400 and correct_count > 0.8 * total_count
