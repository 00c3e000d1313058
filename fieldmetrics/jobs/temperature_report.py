"""Temperature report: builds the sensor inventory, means and statistics from per-site CSV directories.

The input layout is ``<input_dir>/<site>/*.csv``; files outside a site directory get an empty string
as their site. ``time_pattern`` parses logger timestamps written in a non-default format, ``strip_bom``
removes the byte-order mark that spreadsheets put before the first header, and ``excluded`` lists
directories to skip, such as backups.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics import storage
from fieldmetrics.plans.sensors import means, series, statistics
from fieldmetrics.plans.sensors.logger_files import merge_logger_files
from fieldmetrics.plans.sensors.readings import with_iso_times
from fieldmetrics.plans.sensors.series import MAIN_SITES
from fieldmetrics.sources.csv_folders import CsvFolders
from fieldmetrics.sources.datasets import write_dataset, write_datasets


def run_folder_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    time_pattern: str | None = None,
    strip_bom: bool = False,
    excluded: Collection[str] = (),
) -> DataFrame:
    """Merge the site directories into one table in ``readings/``, partitioned by site, and return it."""
    with storage.scratch(spark):
        return write_partitioned_by_site(
            read_sites(spark, input_dir, time_pattern, strip_bom, excluded), output_dir
        )


def run_temperature_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    main_sites: Sequence[str] = MAIN_SITES,
    time_pattern: str | None = None,
    strip_bom: bool = False,
    excluded: Collection[str] = (),
) -> DataFrame:
    """Parse the input files once, publish the four report tables, and return the daily means."""
    with storage.scratch(spark):
        readings = read_sites(spark, input_dir, time_pattern, strip_bom, excluded)
        return publish_report(readings, output_dir, main_sites)


def read_sites(
    spark: SparkSession,
    input_dir: str,
    time_pattern: str | None = None,
    strip_bom: bool = False,
    excluded: Collection[str] = (),
) -> DataFrame:
    """Parse all sites' CSV files into typed readings, one per data line."""
    csv_source = CsvFolders(spark, input_dir, strip_mark=strip_bom, excluded=excluded)
    readings = merge_logger_files(csv_source.read())
    return with_iso_times(readings, time_pattern) if time_pattern else readings


def write_partitioned_by_site(readings: DataFrame, output_dir: str) -> DataFrame:
    """Write readings to ``readings/``, partitioned by site, and return the written data."""
    # An empty-string partition value is read back as null, so restore it.
    return write_dataset(readings, f"{output_dir}/readings", ["site"]).fillna(
        {"site": ""}
    )


def publish_report(
    readings: DataFrame, output_dir: str, main_sites: Sequence[str] = MAIN_SITES
) -> DataFrame:
    """Publish inventory, daily means, statistics and the wide table, and return the daily means."""
    with storage.staged(readings) as parsed_df:
        tables = {
            "sensor_inventory": statistics.sensor_inventory(parsed_df),
            "sensor_daily_mean": means.sensor_daily_mean(parsed_df),
            "sensor_stats": statistics.sensor_stats(parsed_df),
            "sensor_wide": series.sensor_wide(means.site_days(parsed_df), main_sites),
        }
        return write_datasets(tables, output_dir)["sensor_daily_mean"]
