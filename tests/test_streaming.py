"""Tests that streaming sinks match batch results despite out-of-order rows and replay of a failed micro-batch."""

import datetime as dt
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fieldmetrics.plans.sales import sql as sales_sql
from fieldmetrics.plans.sales.queries import HALF_YEAR
from fieldmetrics.plans.sensors import sql as sensors_sql
from fieldmetrics.sources.csv_folders import CsvFolders
from fieldmetrics.sources.stored_tables import IncrementalDailyTotals
from fieldmetrics.sources.tables import SalesTables, read_table, stream_table
from fieldmetrics.streaming.sales import LongDayAlertFeed, ScorecardFeed
from fieldmetrics.streaming.sensors import LoggerFileFeed, SensorHourlyFeed
from tests.building import parse_iso_datetime, make_df, make_reading
from tests.comparing import assert_matches_sql, assert_rows_equal, planned_shuffles
from tests.sessions import settings


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Stream a table in three shuffled micro-batches, fail after writing the second, then restart."""

    def run_with_restart(table_name, sink_factory):
        input_dir = f"{tmp_path}/inbox"
        sink_dir = f"{tmp_path}/feed"
        read_table(spark, awkward_dir, table_name).repartition(3).write.parquet(
            input_dir
        )
        stream_df = stream_table(spark, table_name, input_dir, files_per_batch=1)
        sink = sink_factory(sink_dir)
        original_apply_batch = sink.apply_batch

        def apply_and_fail(batch_df, batch_id):
            original_apply_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

        with patch.object(sink, "apply_batch", apply_and_fail):
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                sink.run(stream_df)
        restarted_sink = sink_factory(sink_dir)
        restarted_sink.run(stream_df)
        return restarted_sink

    return run_with_restart


def test_streaming_scorecard_matches_batch(spark, awkward_dir, replay):
    load_tables = partial(SalesTables.read, spark, awkward_dir)
    sink = replay("sale_orders", partial(ScorecardFeed, spark, load_tables, HALF_YEAR))
    assert_matches_sql(sink.read(), awkward_dir, sales_sql.DAILY_SCORECARD_SQL)


def test_long_day_alerts_are_emitted_exactly_once(spark, awkward_dir, replay):
    load_tables = partial(SalesTables.read, spark, awkward_dir)
    sink = replay(
        "sale_orders", partial(LongDayAlertFeed, spark, load_tables, HALF_YEAR)
    )
    long_days_sql = f"""SELECT vehicle_reg, vehicle_model, load_capacity, sale_date
        FROM ({sales_sql.NON_RETAIL_VEHICLE_DAYS_SQL}) WHERE time_in_market >= 21600"""
    assert assert_matches_sql(sink.read(), awkward_dir, long_days_sql) > 0
    assert sink.announcements().agg(F.min("batch_id"), F.max("batch_id")).first() == (
        0,
        2,
    )


def test_daily_totals_are_idempotent_and_keep_one_file_per_date(spark, tmp_path):
    monday = dt.date(2021, 3, 15)
    tuesday = dt.date(2021, 3, 16)
    totals = IncrementalDailyTotals(
        spark, f"{tmp_path}/totals", "day date, units bigint", "day"
    )

    def add_batch(day: dt.date, batch_id: int) -> None:
        batch_df = spark.range(10, 11).select(
            F.lit(day).alias("day"), F.col("id").alias("units")
        )
        totals.add(
            batch_df,
            {day},
            batch_id,
            lambda df: df.groupBy("day").sum().toDF("day", "units"),
        )

    add_batch(monday, 0)
    monday_files = set(tmp_path.glob(f"totals/day={monday}/part-*"))
    add_batch(tuesday, 1)
    with patch.object(
        totals, "overwrite_dates", side_effect=RuntimeError
    ), pytest.raises(RuntimeError):
        add_batch(tuesday, 2)
    for batch_id in (2, 3, 3):
        add_batch(tuesday, batch_id)
    assert_rows_equal(
        totals.read().drop("through_batch"), [(monday, 10), (tuesday, 30)]
    )
    assert set(tmp_path.glob(f"totals/day={monday}/part-*")) == monday_files
    assert len(list(tmp_path.glob(f"totals/day={tuesday}/part-*"))) == 1


def test_logger_file_sink_matches_batch_readings_and_statistics(
    spark, awkward_dir, replay
):
    sink = replay("logger_files", partial(LoggerFileFeed, spark))
    readings_subquery = f"({sensors_sql.MERGED_LOGGER_FILES_SQL})"
    counts_sql = f"""SELECT site, count(DISTINCT source_file) AS file_count, count(*) AS row_count
        FROM {readings_subquery} GROUP BY site"""
    assert_matches_sql(
        sink.readings(), awkward_dir, sensors_sql.MERGED_LOGGER_FILES_SQL
    )
    assert_matches_sql(
        sink.read().select("site", "file_count", "row_count"), awkward_dir, counts_sql
    )
    assert_matches_sql(
        sink.read().drop("file_count", "row_count"),
        awkward_dir,
        sensors_sql.site_statistics_sql(readings_subquery),
    )


def test_new_files_are_ingested_from_site_folders(spark, tmp_path):
    (tmp_path / "sites/roof").mkdir(parents=True)
    folders = CsvFolders(spark, f"{tmp_path}/sites")
    sink = LoggerFileFeed(spark, f"{tmp_path}/feed", folders.read_arrivals)
    new_files = {
        "a.csv": "Temperature1\n10\n20\n",
        "[b] 1%.csv": "Year,Temperature1\n2021,30\n",
    }
    for name, content in new_files.items():
        (tmp_path / "sites/roof" / name).write_text(content)
        stats_df = sink.run(folders.arrivals())
    assert_rows_equal(
        stats_df.select("site", "file_count", "row_count", "mean1", "sd1"),
        [("roof", 2, 3, 20.0, 10.0)],
    )


def test_large_input_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "sites/roof").mkdir(parents=True)
    (tmp_path / "sites/roof/a.csv").write_text(
        "Temperature1\n" + "".join(f"{n}\n" for n in range(1001))
    )
    folders = CsvFolders(spark, f"{tmp_path}/sites", whole_file_bytes=100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        stats_df = LoggerFileFeed(spark, f"{tmp_path}/feed", folders.read_arrivals).run(
            folders.arrivals()
        )
    assert_rows_equal(
        stats_df.select("file_count", "row_count", "mean1"), [(1, 1001, 500.0)]
    )
    assert len(list(tmp_path.glob("feed/readings/*/part-*"))) >= 4


def test_readings_are_deduplicated_across_files_batches_and_replays(spark, tmp_path):
    reading = make_reading("roof", "2021-03-14 02:10:00", 1.01, None)
    batches = [
        [reading, reading, make_reading("roof", "2021-03-15 09:00:00", 5, 6)],
        [
            make_reading(
                "roof", "2021-03-14 02:10:00", 1.01, float("nan"), file="b.csv"
            ),
            ("roof", "b.csv", "no time"),
        ],
        [make_reading("roof", "2021-03-14 02:10:00", 1.02, None)],
        [],
    ]
    sink = SensorHourlyFeed(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 2, 3):
        sink.apply_batch(make_df(spark, "sensor_readings", batches[batch_id]), batch_id)
    assert_rows_equal(
        sink.read(),
        [
            (
                "roof",
                parse_iso_datetime("2021-03-14 02:00"),
                2,
                1.01,
                1.02,
                1.02,
                None,
                None,
                None,
            ),
            (
                "roof",
                parse_iso_datetime("2021-03-15 09:00"),
                1,
                5.0,
                5.0,
                5.0,
                6.0,
                6.0,
                6.0,
            ),
        ],
    )


def test_hourly_aggregates_are_independent_of_batch_boundaries(
    spark, awkward_dir, replay
):
    sink = replay("sensor_readings", partial(SensorHourlyFeed, spark))
    assert_matches_sql(sink.read(), awkward_dir, sensors_sql.HOURLY_FIGURES_SQL)


def test_apply_batch_uses_two_shuffles_and_splits_skewed_dates(
    spark, awkward_dir, tmp_path
):
    readings_df = read_table(spark, awkward_dir, "sensor_readings")
    sink = SensorHourlyFeed(spark, str(tmp_path))
    sink.apply_batch(readings_df.filter("source_file = 'a.csv'"), 0)
    with patch(
        "fieldmetrics.streaming.sensors._ROWS_PER_TASK", 25
    ), planned_shuffles() as shuffles:
        sink.apply_batch(readings_df, 1)
    assert_matches_sql(sink.read(), awkward_dir, sensors_sql.HOURLY_FIGURES_SQL)
    assert len(shuffles) == 2 and all("share" in columns for columns in shuffles)


def test_small_files_are_compacted_without_rewriting_other_partitions(spark, tmp_path):
    def list_part_files(table: str, date: str) -> set:
        return set(tmp_path.glob(f"{table}/reading_date={date}/part-*"))

    sink = SensorHourlyFeed(spark, str(tmp_path), max_writes=4)
    sink.apply_batch(
        make_df(
            spark,
            "sensor_readings",
            [make_reading("roof", "2021-03-15 09:00:00", 5, 6)],
        ),
        0,
    )
    previous_day_files = list_part_files("*", "2021-03-15")
    new_readings = [
        make_reading("roof", f"2021-03-16 10:{minute:02d}:00", minute / 100, None)
        for minute in range(30)
    ]
    for batch_id in sorted([*range(1, 31), 5, 17]):
        sink.apply_batch(
            make_df(
                spark, "sensor_readings", new_readings[max(batch_id - 2, 0) : batch_id]
            ),
            batch_id,
        )
        assert (
            len(list_part_files("readings", "2021-03-16")) <= 4
            and len(list_part_files("hourly", "2021-03-16")) == 1
        )
    assert list_part_files("*", "2021-03-15") == previous_day_files
    expected_mean = float(
        round(sum(Decimal(minute) / 100 for minute in range(30)) / 30, 2)
    )
    assert_rows_equal(
        sink.read().select("hour_start", "readings", "min1", "max1", "mean1"),
        [
            (parse_iso_datetime("2021-03-15 09:00"), 1, 5.0, 5.0, 5.0),
            (parse_iso_datetime("2021-03-16 10:00"), 30, 0.0, 0.29, expected_mean),
        ],
    )


@pytest.mark.parametrize("cut_short", ["_add_to_hours", "_add_to_readings"])
def test_replay_completes_batch_after_either_table_write_fails(
    spark, tmp_path, cut_short
):
    sink = SensorHourlyFeed(spark, str(tmp_path))
    batch_df = make_df(
        spark, "sensor_readings", [make_reading("roof", "2021-03-15 09:00:00", 5, 6)]
    )
    with patch.object(sink, cut_short, side_effect=RuntimeError), pytest.raises(
        RuntimeError
    ):
        sink.apply_batch(batch_df, 0)
    sink.apply_batch(batch_df, 0)
    assert_rows_equal(sink.read().select("readings", "mean1"), [(1, 5.0)])
    assert spark.read.parquet(f"{tmp_path}/readings").count() == 1
