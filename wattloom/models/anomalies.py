"""Multivariate anomaly detection for meter readings."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wattloom.functions.columns import finite_or_null, switch
from wattloom.operators.records import union_by_type
from wattloom.operators.skew import SALT, salt_rows_bounded, key_sizes
from wattloom.sensors import (
    GAS,
    GEMS,
    HEAT,
    READING_KEY,
    TIME_COL,
    TYPED_POINT_KEY,
    SensorType,
)
from wattloom.session import materialize

# Instantaneous measures per meter type. Cumulative counters are excluded because they have no stable baseline.
MONITORED_MEASURES = {
    GEMS: ("total_w", "total_a", "total_pf", "r_v", "s_v", "t_v", "r_a", "s_a", "t_a"),
    HEAT: ("instant_flow", "instant_heat", "supply_temperature", "return_temperature"),
    GAS: ("instant_flow", "pressure", "temp"),
}
# Lower bound on the variance along any principal axis of the standardised measures.
_MIN_VARIANCE = 0.01
# Lower bound on a measure's standard deviation, as a fraction of its mean.
_MIN_SPREAD = 0.002


def anomaly_scores(
    tables: Mapping[SensorType, DataFrame],
    threshold: float = 3,
    min_readings: int = 20,
    rows_per_share: int = 20_000,
) -> DataFrame:
    """Return each distinct reading with its ``copies`` count, ``score``, ``suspect_measure`` and ``is_anomaly``.

    Each meter's measures are modelled as a multivariate normal distribution, so power without
    current is flagged even if each value is common on its own. The model is fitted twice, the
    second time excluding the outliers from the first fit. The score is the Mahalanobis distance
    normalised for the number of non-missing measures, and is about 1 for a typical reading. The
    suspect measure is the one least well predicted by the others. Both are null for a meter with
    fewer than ``min_readings`` distinct readings.

    Each meter has one model, derived from the summed moments of all its distinct readings. Readings
    are processed in salted buckets of about ``rows_per_share`` rows; the bucket size does not affect the scores.
    """
    feature_cols = [
        f"x{index}"
        for index in range(max(len(MONITORED_MEASURES[sensor]) for sensor in tables))
    ]
    features_df = union_by_type(
        {
            sensor: df.select(
                *READING_KEY,
                *(
                    finite_or_null(name).alias(feature_col)
                    for name, feature_col in zip(
                        MONITORED_MEASURES[sensor], feature_cols
                    )
                ),
            )
            for sensor, df in tables.items()
        }
    )
    deduplicated_df = features_df.groupBy(*features_df.columns).agg(
        count("*").alias("copies")
    )
    bucket_readings = collect_list(
        struct(TIME_COL, "copies", F.array(*feature_cols).alias("values"))
    )
    buckets_df = salt_rows_bounded(
        deduplicated_df,
        TYPED_POINT_KEY,
        [TIME_COL, *feature_cols],
        key_sizes(features_df, TYPED_POINT_KEY),
        rows_per_share,
    )
    buckets_df = materialize(
        buckets_df.groupBy(*TYPED_POINT_KEY, SALT).agg(
            bucket_readings.alias("members")
        ),
        "meter-shares",
    )

    @arrow_udf("array<double>")
    def compute_moments(values: pa.Array) -> pa.Array:
        return _to_list_array(
            [
                _pairwise_moments(matrix)
                for matrix in _iter_reading_matrices(values, len(feature_cols))
            ],
            pa.float64(),
        )

    @arrow_udf("array<double>")
    def compute_trimmed_moments(values: pa.Array, moments: pa.Array) -> pa.Array:
        pairs = zip(
            _iter_reading_matrices(values, len(feature_cols)),
            _unpack_moments(moments, len(feature_cols)),
        )
        return _to_list_array(
            [
                _pairwise_moments(
                    matrix[_score_readings(model, matrix)[0] <= threshold]
                )
                for matrix, model in pairs
            ],
            pa.float64(),
        )

    @arrow_udf("score array<double>, suspect array<int>")
    def score_buckets(values: pa.Array, moments: pa.Array) -> pa.Array:
        scores, suspect_indices = zip(
            *map(
                _score_readings,
                _unpack_moments(moments, len(feature_cols)),
                _iter_reading_matrices(values, len(feature_cols)),
            )
        )
        columns = [
            _to_list_array(scores, pa.float64()),
            _to_list_array(suspect_indices, pa.int32()),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "suspect"])

    initial_fit_df = _with_meter_moments(
        buckets_df, buckets_df, compute_moments("members.values")
    )
    trimmed_fit_df = _with_meter_moments(
        buckets_df, initial_fit_df, compute_trimmed_moments("members.values", "moments")
    )
    scored_buckets_df = trimmed_fit_df.withColumn(
        "verdicts", score_buckets("members.values", "moments")
    )
    scores = transform(
        "verdicts.score",
        lambda score: when(col("readings") >= min_readings, finite_or_null(score)),
    )
    zipped = arrays_zip(
        f"members.{TIME_COL}", "members.copies", scores, "verdicts.suspect"
    ).alias("zipped")
    exploded_cols = inline("zipped").alias(TIME_COL, "copies", "score", "suspect")
    scored_df = scored_buckets_df.select(*TYPED_POINT_KEY, zipped).select(
        *TYPED_POINT_KEY, exploded_cols
    )
    score = col("score")
    measure_names = switch(
        col("sensor_type"),
        {sensor.name: lit(list(MONITORED_MEASURES[sensor])) for sensor in tables},
    )
    return scored_df.select(
        *TYPED_POINT_KEY,
        TIME_COL,
        "copies",
        score,
        when(score > 0, get(measure_names, "suspect")).alias("suspect_measure"),
        coalesce(score > threshold, lit(False)).alias("is_anomaly"),
    )


def _with_meter_moments(
    buckets_df: DataFrame, source_df: DataFrame, moments: Column
) -> DataFrame:
    """Add to each bucket its meter's ``readings`` count and ``moments``, both summed over ``source_df``."""
    partial_moments_df = source_df.select(
        *TYPED_POINT_KEY,
        SALT,
        size("members").alias("readings"),
        moments.alias("moments"),
    )
    meters_df = partial_moments_df.groupBy(*TYPED_POINT_KEY).agg(
        collect_list(SALT).alias(SALT),
        F.sum("readings").alias("readings"),
        sort_array(collect_list("moments")).alias("moments"),
    )
    first = col("moments")[0]
    rest = F.slice("moments", 2, size("moments"))
    total_moments = aggregate(
        rest, first, lambda acc, partial: zip_with(acc, partial, lambda x, y: x + y)
    )
    return buckets_df.join(
        meters_df.withColumn("moments", total_moments).withColumn(SALT, explode(SALT)),
        [*TYPED_POINT_KEY, SALT],
    )


def _iter_reading_matrices(
    buckets: pa.Array, num_measures: int
) -> Iterator[np.ndarray]:
    """Yield each bucket as a matrix with one row per reading and NaN for missing measures."""
    for bucket in buckets:
        yield bucket.values.flatten().to_numpy(zero_copy_only=False).reshape(
            -1, num_measures
        )


def _unpack_moments(moments: pa.Array, num_measures: int) -> np.ndarray:
    return moments.flatten().to_numpy().reshape(-1, 3, num_measures, num_measures)


def _to_list_array(arrays: list[np.ndarray], element_type: pa.DataType) -> pa.Array:
    return pa.array([array.ravel() for array in arrays], pa.list_(element_type))


def _pairwise_moments(values: np.ndarray) -> np.ndarray:
    """Return the count, sum of x and sum of x * y for each pair of measures (x, y), over readings that have both."""
    present = np.isfinite(values)
    filled = np.where(present, values, 0)
    present = present.astype(float)
    return np.stack([present.T @ present, filled.T @ present, filled.T @ filled])


def _score_readings(
    moments: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and suspect measure index for each row of ``values``, where NaN marks a missing measure."""
    counts, sums, products = moments
    mean = sums.diagonal() / np.maximum(counts.diagonal(), 1)
    covariance = (
        products - sums * mean - (sums * mean).T + counts * np.outer(mean, mean)
    ) / np.maximum(counts, 1)
    stddev = np.maximum(
        np.sqrt(np.abs(covariance.diagonal())),
        _MIN_SPREAD * np.maximum(np.abs(mean), 1),
    )
    correlation = np.nan_to_num(
        covariance / np.outer(stddev, stddev), posinf=0, neginf=0
    )
    np.fill_diagonal(correlation, 1)

    # Rows with the same missingness pattern share one precision matrix. Missing measures are treated as
    # uncorrelated and given a z-score of zero.
    present = np.isfinite(values) & (counts.diagonal() > 0)
    _, first_indices, pattern_ids = np.unique(
        present @ (1 << np.arange(len(mean))), return_index=True, return_inverse=True
    )
    both_present = present[first_indices, :, None] & present[first_indices, None, :]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.where(both_present, correlation, np.eye(len(mean)))
    )
    precision = (
        eigenvectors / np.maximum(eigenvalues, _MIN_VARIANCE)[:, None, :]
    ) @ eigenvectors.transpose(0, 2, 1)

    z_scores = np.where(present, (values - mean) / stddev, 0)
    weighted_z_scores = np.einsum("nij,nj->ni", precision[pattern_ids], z_scores)
    num_present = present.sum(axis=1)
    scores = np.sqrt(
        np.abs((weighted_z_scores * z_scores).sum(axis=1))
        / np.where(num_present, num_present, math.nan)
    )
    squared_residuals = (
        weighted_z_scores**2 / precision.diagonal(axis1=1, axis2=2)[pattern_ids]
    )
    return scores, squared_residuals.argmax(axis=1).astype(np.int32)
