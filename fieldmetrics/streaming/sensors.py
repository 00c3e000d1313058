"""Streaming sinks for logger uploads and live sensor readings."""

import datetime as dt
import math
from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.aggregates import EXACT_SUM_TYPE
from fieldmetrics.functions.dates import slot_start, time_slot
from fieldmetrics.plans.sensors import means, statistics
from fieldmetrics.plans.sensors.logger_files import merge_logger_files, uploaded_files
from fieldmetrics.plans.sensors.readings import TEMPERATURES, filter_valid_times
from fieldmetrics.session import estimate_num_partitions
from fieldmetrics.sources.csv_folders import CsvFiles
from fieldmetrics.sources.datasets import run_concurrently
from fieldmetrics.sources.schemas import SCHEMAS
from fieldmetrics.sources.stored_tables import BatchLog, DatedTable, SummaryTable
from fieldmetrics.streaming.feed import MicroBatchSink

_SITE_SUMMARY_SCHEMA = """
    site string, file_count bigint, row_count bigint,
    first_reading timestamp_ntz, last_reading timestamp_ntz,
    min1 double, max1 double, mean1 double, sd1 double, values1 bigint,
    min2 double, max2 double, mean2 double, sd2 double, values2 bigint, through_batch bigint
"""
# Reading times are stored as integers so that Parquet statistics can be used for data skipping.
_READING_KEYS = ["site", "second", *TEMPERATURES]
_READING_SCHEMA = """
    site string, second bigint, temperature1 double, temperature2 double, first_batch bigint,
    reading_date date
"""
_HOURLY_SCHEMA = f"""
    site string, hour_start timestamp_ntz, readings bigint,
    min1 double, max1 double, mean1 double, min2 double, max2 double, mean2 double,
    temperature1 {EXACT_SUM_TYPE}, temperature2 {EXACT_SUM_TYPE}, through_batch bigint, reading_date date
"""
_ROWS_PER_TASK = 250_000


class LoggerFileFeed(MicroBatchSink):
    """Parses each incoming file once into ``readings/`` and incrementally updates ``site_statistics/``.

    The stream has one row per file. ``open_files`` reads a batch of files, either from an uploads
    table (the default) or from site directories via ``CsvFolders``. Each batch's summary is merged
    into the stored summary, so earlier readings are never rescanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        open_files: Callable[[DataFrame], CsvFiles] = uploaded_files,
    ):
        super().__init__(folder)
        self._open_files = open_files
        self._readings = BatchLog(
            spark, f"{folder}/readings", SCHEMAS["sensor_readings"]
        )
        self._summary = SummaryTable(
            spark, f"{folder}/site_statistics", _SITE_SUMMARY_SCHEMA
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summary.recover()
        stored_df = self._summary.read()
        if not stored_df.filter(F.col("through_batch") >= batch_id).isEmpty():
            return
        with storage.scratch(batch_df.sparkSession):
            self._readings.put(merge_logger_files(self._open_files(batch_df)), batch_id)
        batch_summary_df = statistics.site_summary(self._readings.read_batch(batch_id))
        merged_df = statistics.merge_site_summaries(
            stored_df.drop("through_batch").unionByName(batch_summary_df)
        )
        self._summary.rewrite(
            merged_df.withColumn("through_batch", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        return self._summary.read().drop("values1", "values2", "through_batch")

    def readings(self) -> DataFrame:
        """Return all readings parsed so far."""
        return self._readings.read().drop("batch_id")


class SensorHourlyFeed(MicroBatchSink):
    """Maintains hourly aggregates per site in ``hourly/``, deduplicating readings within and across batches.

    Each batch is deduplicated against its time range in ``readings/``, and only new readings are
    appended. Their sums are merged into the hourly aggregates, rewriting only the affected dates. Both
    tables record batch IDs, so they can be written concurrently: if either write is interrupted, a
    replay finds the same new readings and merges them exactly once. A date partition of readings is
    compacted once it contains files from more than ``max_writes`` batches.

    Deduplication and merging take one shuffle each. Both partition by date, so the writes need no shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, max_writes: int = 32):
        super().__init__(folder)
        self._readings = DatedTable(
            spark, f"{folder}/readings", _READING_SCHEMA, "reading_date"
        )
        self._hourly = DatedTable(
            spark, f"{folder}/hourly", _HOURLY_SCHEMA, "reading_date"
        )
        self._max_writes = max_writes

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._readings.recover()
        self._hourly.recover()
        with storage.staged(self._first_seen_in(batch_df, batch_id)) as new_readings_df:
            if date_counts := _count_rows_by_date(new_readings_df):
                writes = {
                    "readings": partial(
                        self._add_to_readings, new_readings_df, batch_id
                    ),
                    "hours": partial(
                        self._add_to_hours, new_readings_df, date_counts, batch_id
                    ),
                }
                run_concurrently(batch_df.sparkSession, writes)
                self._readings.compact(date_counts, self._max_writes)

    def read(self) -> DataFrame:
        return self._hourly.read().drop(*TEMPERATURES, "through_batch", "reading_date")

    def _first_seen_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct readings, excluding those seen in earlier batches."""
        reading_time = F.col("reading_time")
        incoming_df = (
            filter_valid_times(batch_df)
            .withColumns(
                {
                    "second": time_slot(reading_time, 1),
                    "reading_date": reading_time.cast("date"),
                }
            )
            .select(*_READING_KEYS, "reading_date")
        )
        date_stats = (
            incoming_df.groupBy("reading_date")
            .agg(F.count("*"), F.min("second"), F.max("second"))
            .collect()
        )
        date_counts = Counter({date: count for date, count, *_ in date_stats})
        time_bounds = [second for _, _, *bounds in date_stats for second in bounds]
        in_time_range = F.col("second").between(
            min(time_bounds, default=0), max(time_bounds, default=0)
        )
        stored_df = self._readings.read_dates(date_counts).filter(in_time_range)

        combined_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        has_no_batch_id = F.isnull("first_batch")
        return (
            _repartition_by_date(
                combined_df,
                date_counts + _count_rows_by_date(stored_df),
                F.xxhash64("site", "second"),
            )
            .groupBy("reading_date", "share", *_READING_KEYS)
            .agg(
                F.bool_or(has_no_batch_id).alias("is_received"),
                F.min("first_batch").alias("first_batch"),
            )
            .filter(
                F.col("is_received")
                & (has_no_batch_id | (F.col("first_batch") == batch_id))
            )
            .select(*stored_df.columns)
            .sortWithinPartitions("reading_date", "site", "second")
        )

    def _add_to_readings(self, new_readings_df: DataFrame, batch_id: int) -> None:
        unwritten_df = new_readings_df.filter(F.isnull("first_batch"))
        tagged_df = unwritten_df.withColumn(
            "first_batch", F.lit(batch_id).cast("bigint")
        )
        self._readings.append(tagged_df, regroup=False)

    def _add_to_hours(
        self, new_readings_df: DataFrame, date_counts: Counter[dt.date], batch_id: int
    ) -> None:
        # After recovery, a rewrite has been applied to all of its dates or none, so checking one is enough.
        if (
            not self._hourly.read_dates([min(date_counts)])
            .filter(F.col("through_batch") >= batch_id)
            .isEmpty()
        ):
            return
        stored_df = self._hourly.read_dates(date_counts).withColumnRenamed(
            "hour_start", "reading_time"
        )
        key_cols = ["reading_date", "site", "reading_time"]
        incoming_df = new_readings_df.withColumn(
            "reading_time", slot_start("second", 1)
        ).select(*key_cols, *TEMPERATURES)
        stored_sums_df = stored_df.select(
            *key_cols, F.struct(*means.HOURLY_SUMS).alias("earlier")
        )
        combined_df = incoming_df.unionByName(stored_sums_df, allowMissingColumns=True)
        salted_df = _repartition_by_date(
            combined_df,
            date_counts + _count_rows_by_date(stored_df),
            F.xxhash64("site", F.hour("reading_time")),
        )
        updated_df = (
            means.with_hourly_means(
                means.hourly_sums(salted_df, ["reading_date", "share"]).drop("share")
            )
            .withColumn("through_batch", F.lit(batch_id).cast("bigint"))
            .sortWithinPartitions("reading_date", "site", "hour_start")
        )
        self._hourly.rewrite_dates(set(date_counts), updated_df, regroup=False)


def _count_rows_by_date(df: DataFrame) -> Counter[dt.date]:
    return Counter(dict(df.groupBy("reading_date").count().collect()))


def _repartition_by_date(
    df: DataFrame, date_counts: Counter[dt.date], salt_hash: Column
) -> DataFrame:
    """Repartition by date and a ``share`` salt from ``salt_hash``, splitting dates too large for one task."""
    num_salts = math.ceil(max(date_counts.values(), default=1) / _ROWS_PER_TASK)
    num_partitions = estimate_num_partitions(
        df.sparkSession, date_counts.total(), _ROWS_PER_TASK
    )
    return df.withColumn("share", F.pmod(salt_hash, F.lit(num_salts))).repartition(
        num_partitions, "reading_date", "share"
    )
