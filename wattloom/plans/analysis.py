"""Analytics and modelling jobs over the stored readings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.analytics import air, consumption, demand, heating, supply
from wattloom.models import (
    anomalies,
    baselines,
    forecast,
    imputation,
    occupancy,
    renames,
    shapes,
    weather,
)
from wattloom.sensors import GAS, GEMS, HEAT, IAQ, TIME_COL
from wattloom.sources.dataset import Dataset

FORECAST_START = datetime(2024, 3, 2, tzinfo=UTC)


def building_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute electricity, export, heat and gas totals per building and day."""
    return consumption.compute_daily_consumption(
        Dataset(spark, data_dir).stored([GEMS, HEAT, GAS])
    )


def top_electricity_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten buildings by electricity consumption for each day."""
    return consumption.rank_top_consumers(Dataset(spark, data_dir).readings(GEMS))


def building_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's peak hourly demand per day."""
    return demand.compute_peak_demand(Dataset(spark, data_dir).readings(GEMS))


def building_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's typical weekday and weekend load profile."""
    return demand.compute_load_profile(Dataset(spark, data_dir).readings(GEMS))


def time_weighted_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly energy and time-weighted mean power per meter."""
    return demand.compute_time_weighted_power(Dataset(spark, data_dir).readings(GEMS))


def power_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up power statistics at every level from individual meters to the whole estate."""
    return demand.compute_power_rollup(Dataset(spark, data_dir).readings(GEMS))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each building's power readings."""
    return demand.compute_power_quantiles(Dataset(spark, data_dir).readings(GEMS))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each power series for charting, preserving its visual shape."""
    return demand.downsample_for_chart(Dataset(spark, data_dir).readings(GEMS))


def building_hourly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise power, heat, gas and air quality per building and hour."""
    return demand.build_hourly_snapshot(
        Dataset(spark, data_dir).stored([GEMS, IAQ, HEAT, GAS])
    )


def three_phase_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily phase imbalance and poor power factor per meter."""
    return supply.compute_three_phase_quality(Dataset(spark, data_dir).readings(GEMS))


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect voltage dips and swells per meter and phase."""
    return supply.detect_voltage_excursions(Dataset(spark, data_dir).readings(GEMS))


def heat_delta_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily difference between supply and return temperature per heat meter."""
    return heating.compute_temperature_spread(Dataset(spark, data_dir).readings(HEAT))


def resample_supply_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample supply temperatures to 15-minute intervals."""
    return heating.resample(
        Dataset(spark, data_dir).readings(HEAT), "supply_temperature"
    )


def gas_continuous_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with continuous gas flow for each meter."""
    return heating.detect_continuous_flow(Dataset(spark, data_dir).readings(GAS))


def iaq_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing eight-hour mean and maximum at every air-quality sample."""
    return air.compute_rolling_exposure(Dataset(spark, data_dir).readings(IAQ))


def iaq_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of each air-quality series with a one-hour half-life."""
    return air.compute_ema(Dataset(spark, data_dir).readings(IAQ))


def iaq_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect air-quality values that deviate sharply from neighbouring samples."""
    return air.detect_spikes(Dataset(spark, data_dir).readings(IAQ))


def iaq_with_latest_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each air-quality row to its building's latest supply temperature."""
    dataset = Dataset(spark, data_dir)
    return air.with_latest_heat(dataset.readings(IAQ), dataset.readings(HEAT))


def iaq_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each air-quality point and its building's power demand."""
    dataset = Dataset(spark, data_dir)
    return air.compute_power_correlation(dataset.readings(IAQ), dataset.readings(GEMS))


def similar_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each electricity meter's five nearest neighbours by daily load shape."""
    return shapes.find_similar_meters(Dataset(spark, data_dir).readings(GEMS))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group electricity meters into five clusters by daily load shape."""
    return shapes.cluster_load_shapes(Dataset(spark, data_dir).readings(GEMS))


def renamed_meter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the point names that belong to the same physical electricity meter."""
    return renames.group_renamed_meters(Dataset(spark, data_dir).readings(GEMS))


def clipped_power_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's baseline power level and spread, excluding outliers."""
    return baselines.clipped_baseline(Dataset(spark, data_dir).readings(GEMS))


def load_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each meter's history into periods of stable daily load."""
    return baselines.detect_level_shifts(Dataset(spark, data_dir).readings(GEMS))


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's hourly power for the two days from ``FORECAST_START``."""
    return forecast.forecast_load(
        Dataset(spark, data_dir).readings(GEMS), FORECAST_START
    )


def heat_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of each heat meter's demand against ambient temperature."""
    dataset = Dataset(spark, data_dir)
    return weather.fit_heat_signature(dataset.readings(HEAT), dataset.readings(GAS))


def impute_iaq_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing air-quality values, plus a holdout set for measuring accuracy."""
    return imputation.impute(
        Dataset(spark, data_dir).readings(IAQ),
        hide=imputation.is_in_holdout(col(TIME_COL)),
    )


def meter_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for every meter reading."""
    return anomalies.anomaly_scores(Dataset(spark, data_dir).stored([GEMS, HEAT, GAS]))


def occupancy_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each building's hourly occupancy and the energy it consumed while unoccupied."""
    dataset = Dataset(spark, data_dir)
    return occupancy.infer_occupancy(dataset.readings(IAQ), dataset.readings(GEMS))
