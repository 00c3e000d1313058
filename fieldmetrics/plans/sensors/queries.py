"""Entry points that run the temperature reports on a directory of Parquet tables."""

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import Period
from fieldmetrics.plans.sensors import (
    fault_labels,
    faults,
    logger_files,
    means,
    quality,
    series,
    statistics,
)
from fieldmetrics.sources.tables import read_table

# Default filters for the temperature charts.
CHART_PERIOD = Period(dt.date(2021, 3, 1), dt.date(2021, 5, 31))
HIDDEN_SERIES = ("rig_2 Temperature1",)


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, rows, daily groups and missing values per site."""
    return statistics.sensor_inventory(_readings(spark, data_dir))


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's reading time range and summary statistics for both channels."""
    return statistics.sensor_stats(_readings(spark, data_dir))


def sensor_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per probe in long format."""
    return statistics.sensor_stats_long(_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles per probe."""
    return statistics.approx_sensor_quantiles(_readings(spark, data_dir))


def sensor_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean of both channels per site."""
    return means.sensor_daily_mean(_readings(spark, data_dir))


def sensor_complete_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means using only rows with no missing values."""
    return means.sensor_complete_daily_mean(_readings(spark, data_dir))


def sensor_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's temperature profile by month and hour of day."""
    return means.sensor_hourly_profile(_readings(spark, data_dir))


def sensor_series(
    spark: SparkSession,
    data_dir: str,
    period: Period = CHART_PERIOD,
    sites: Sequence[str] | None = None,
    labels: Mapping[series.Probe, str] | None = None,
    hidden: Collection[str] = HIDDEN_SERIES,
) -> DataFrame:
    """Return labelled daily data points for the temperature charts."""
    daily_df = _load_site_days(spark, data_dir)
    return series.sensor_series(
        daily_df.filter(F.col("site").isin(*sites)) if sites else daily_df,
        period,
        hidden,
        labels,
    )


def sensor_date_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined chart's numbered date axis, with site and reading counts per date."""
    return series.sensor_date_axis(_load_site_days(spark, data_dir))


def sensor_wide(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = series.MAIN_SITES
) -> DataFrame:
    """Pivot the given sites' daily means to wide format, aligned by date."""
    return series.sensor_wide(_load_site_days(spark, data_dir), sites)


def sensor_wide_by_position(
    spark: SparkSession, data_dir: str, sites: Sequence[str] = series.MAIN_SITES
) -> DataFrame:
    """Pivot the given sites' daily means to wide format, aligned by campaign day number."""
    return series.sensor_wide_by_position(_load_site_days(spark, data_dir), sites)


def sensor_series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each daily series with the air temperature and with its site's other probe."""
    return series.sensor_series_correlation(_load_site_days(spark, data_dir))


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six hours between a probe's readings."""
    return quality.sensor_gaps(_readings(spark, data_dir))


def sensor_channel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings from the other probe at the same site."""
    return quality.sensor_channel_fill(_readings(spark, data_dir))


def sensor_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all main and worn-probe readings, labelled with any stuck, spike or drift fault."""
    worn_df = read_table(spark, data_dir, "worn_readings")
    return fault_labels.label_readings(_readings(spark, data_dir).unionByName(worn_df))


def sensor_fault_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per spike, stuck or drift interval in the main table, with the expected temperature."""
    return faults.detect_fault_intervals(_readings(spark, data_dir))


def worn_probe_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect faults in the worn-probe table, using the main table's sites as extra reference data."""
    worn_df = read_table(spark, data_dir, "worn_readings")
    return faults.detect_fault_intervals(worn_df, witnesses=_readings(spark, data_dir))


def sensor_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each uploaded logger file, with normalized names and inferred types."""
    uploads_df = read_table(spark, data_dir, "logger_files")
    return logger_files.sensor_file_columns(logger_files.uploaded_files(uploads_df))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _load_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return means.site_days(_readings(spark, data_dir))
