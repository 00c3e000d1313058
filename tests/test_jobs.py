"""Tests for job outputs and rerun behaviour."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import Period, midnight
from fieldmetrics.jobs import incremental_load, sales_exports
from fieldmetrics.jobs import sql as jobs_sql
from fieldmetrics.jobs.dashboard_refresh import run_dashboard_refresh
from fieldmetrics.jobs.incremental_load import (
    Batch,
    IncrementalLoad,
    split_into_monthly_batches,
)
from fieldmetrics.jobs.restatement import DailyTotalsTable, daily_totals_restatement
from fieldmetrics.jobs.sales_report import sales_report_job
from fieldmetrics.jobs.sensor_archive import (
    SensorArchive,
    sensor_archive_upsert,
    sensor_reading_validation,
)
from fieldmetrics.jobs.temperature_report import (
    run_folder_merge,
    run_temperature_report,
)
from fieldmetrics.plans.dashboard.export import HEADERS
from fieldmetrics.plans.dashboard.panels import Thresholds
from fieldmetrics.plans.sales import sql as sales_sql
from fieldmetrics.plans.sales.extract import extract_fact, flatten
from fieldmetrics.plans.sales.queries import HALF_YEAR
from fieldmetrics.plans.sensors.sql import MERGED_LOGGER_FILES_SQL, parsed_readings_sql
from fieldmetrics.sources.csv_files import read_csv
from fieldmetrics.sources.datasets import AtomicDatasetGroup
from fieldmetrics.sources.tables import SalesTables, read_table
from tests.building import (
    parse_iso_datetime,
    make_df,
    parse_iso_date,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, planned_shuffles
from tests.sessions import settings

MARCH = Period.month_of(parse_iso_date("2021-03-01"))


def test_sales_report_rerun_overwrites_previous_output(spark, awkward_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's own")
    sales_report_job(
        spark, awkward_dir, str(tmp_path), MARCH, run_date=parse_iso_date("2021-03-15")
    )
    totals = sales_report_job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(totals, awkward_dir, jobs_sql.SALES_REPORT_TOTALS_SQL)
    assert (tmp_path / "notes.txt").exists()

    bundle = AtomicDatasetGroup(spark, f"{tmp_path}/bundle")
    assert_matches_sql(
        bundle.read("daily_scorecard"), awkward_dir, sales_sql.DAILY_SCORECARD_SQL
    )
    assert_matches_sql(
        bundle.read("asset_period"), awkward_dir, sales_sql.ASSET_PERIOD_SQL
    )
    assert_matches_sql(
        bundle.read("asset_yesterday"), awkward_dir, sales_sql.ASSET_YESTERDAY_SQL
    )
    assert_matches_sql(
        bundle.read("terminal_yesterday"), awkward_dir, sales_sql.TERMINAL_YESTERDAY_SQL
    )

    row_counts = dict(totals.select("report", "row_count").collect())
    for name in ("terminal_monthly", "customer_terminal_daily", "terminal_yesterday"):
        row_numbers = [
            row[0] for row in read_csv(spark, f"{tmp_path}/csv/{name}").collect()
        ]
        assert sorted(row_numbers) == list(range(1, row_counts[name] + 1))

    [message] = spark.read.parquet(f"{tmp_path}/message").collect()
    dates = [row.split("</td>")[0] for row in message.body.split("<tr><td>")[1:]]
    assert message.subject == "Daily Sales Report"
    assert dates == sorted(
        str(row.sale_date) for row in bundle.read("daily_scorecard").collect()
    )


def test_sales_calendar_partitions_by_date_and_rerun_drops_stale_partitions(
    spark, awkward_dir, tmp_path
):
    sales_exports.sales_calendar(spark, awkward_dir, str(tmp_path))
    sales_exports.sales_calendar(spark, awkward_dir, str(tmp_path), MARCH)
    partition_dirs = sorted(
        path.name for path in tmp_path.glob("sales_calendar/sale_date=*")
    )
    assert partition_dirs == ["sale_date=2021-03-14", "sale_date=2021-03-15"]


def test_digest_builds_one_message_per_terminal_with_all_rows(
    spark, data_dir, tmp_path
):
    messages = sales_exports.terminal_digest(spark, data_dir, str(tmp_path))
    assert (
        assert_matches_sql(
            messages.drop("body"), data_dir, jobs_sql.TERMINAL_MESSAGE_ROWS_SQL
        )
        > 0
    )
    for message in messages.collect():
        assert (
            "<h1>Sales Performance</h1>" in message.body
            and message.table_rows in message.body
        )


def test_dashboard_refresh(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    lines = [
        '1,007,"East, Upper",V1,10,0,0,0,0,0,10',
        "2,007,,V1,15,0,0,5,0,0,20",
        "3,B,NA,NA,5,0,0,0,0,NA,5",
    ]
    export_path.write_text("\n".join([",".join(HEADERS), *lines]))
    output_dir = f"{tmp_path}/dashboard"
    run_dashboard_refresh(spark, str(export_path), output_dir, Thresholds(0, 0, 0, 0))
    result = run_dashboard_refresh(
        spark,
        str(export_path),
        output_dir,
        Thresholds(area=9, top_area=10, truck=5, customer=29),
    )
    assert_rows_equal(
        result,
        [
            ("area_performance", "East, Upper", 10.0),
            ("truck_sales", "V1", 30.0),
            ("customer_performance", "007", 30.0),
            ("dashboard_kpis", "customer_rows", 3.0),
            ("dashboard_kpis", "drop_size", 11.67),
            ("dashboard_kpis", "refills", 30.0),
            ("dashboard_kpis", "outrights", None),
        ],
    )
    assert spark.read.parquet(f"{output_dir}/dashboard_kpis").first().band == "danger"
    assert spark.read.parquet(f"{output_dir}/sales_table").columns == list(
        HEADERS.values()
    )
    assert spark.read.parquet(f"{output_dir}/area_heatmap").count() == 3


@pytest.fixture
def site_folders(tmp_path):
    files = {
        "007/a.csv": "DateTime,Date,Month,Year,Temperature1,Temperature2\n,2021-03-01,March,2021,10,20\n",
        "007/b.csv": "Temperature2,Temperature1,Battery,Month,Date\n22,20,3.7,March,2021-03-01\n",
        "pool/a.csv": "Date,Month,Temperature1\n2021-03-02,Mar,5\n",
    }
    for name, content in files.items():
        (tmp_path / "sites" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "sites" / name).write_text(content)
    return f"{tmp_path}/sites"


def test_merged_readings_are_partitioned_by_site(spark, site_folders, tmp_path):
    merged = run_folder_merge(spark, site_folders, f"{tmp_path}/merged")
    assert_rows_equal(
        merged.select("site", "source_file", "temperature1", "temperature2"),
        [
            ("007", "007/a.csv", 10.0, 20.0),
            ("007", "007/b.csv", 20.0, 22.0),
            ("pool", "pool/a.csv", 5.0, None),
        ],
    )
    assert {path.name for path in tmp_path.glob("merged/readings/site=*")} == {
        "site=007",
        "site=pool",
    }


def test_temperature_report(spark, site_folders, tmp_path):
    for _ in range(2):
        daily_means = run_temperature_report(
            spark, site_folders, f"{tmp_path}/report", ["007"]
        )
    assert_rows_equal(
        daily_means,
        [
            ("007", "March", parse_iso_date("2021-03-01"), 2, 15.0, 21.0),
            ("pool", "Mar", parse_iso_date("2021-03-02"), 1, 5.0, None),
        ],
    )

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/report/{name}")

    assert_rows_equal(
        read_output("sensor_inventory"),
        [("007", 2, 2, 1, 0, 0), ("pool", 1, 1, 1, 0, 1)],
    )
    assert_rows_equal(
        read_output("sensor_wide"), [(parse_iso_date("2021-03-01"), 15.0, 21.0)]
    )
    assert_rows_equal(
        read_output("sensor_stats").select("site", "max1"),
        [("007", 20.0), ("pool", 5.0)],
    )


def test_monthly_batches_contain_each_order_exactly_once(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, "sale_orders")
    batches = split_into_monthly_batches(orders)
    assert list(batches) == [
        "2020-12",
        "2021-01",
        "2021-03",
        "2021-04",
        "2021-05",
        "2021-06",
        "2021-07",
        "unsynced",
    ]
    assert_rows_equal(
        orders, [row for batch in batches.values() for row in batch.orders.collect()]
    )


def test_monthly_batch_metadata_matches_per_batch_computation(spark, awkward_dir):
    orders = SalesTables.read(spark, awkward_dir).sale_orders
    batches = split_into_monthly_batches(orders.filter(F.month("synced_at").isin(3, 4)))
    assert list(batches) == ["2021-03", "2021-04", "unsynced"]
    for batch in batches.values():
        expected = Batch.of(batch.orders)
        assert (batch.digest, batch.span) == (expected.digest, expected.span)


def test_interrupted_load_resumes_from_uncommitted_batch(spark, awkward_dir, tmp_path):
    tables = SalesTables.read(spark, awkward_dir)
    filters = {
        "first": "sale_id < 200",
        "second": "sale_id BETWEEN 200 AND 400",
        "third": "sale_id > 400",
    }
    batches = {
        name: tables.sale_orders.filter(predicate)
        for name, predicate in filters.items()
    }
    interrupted = IncrementalLoad(tables, HALF_YEAR, str(tmp_path))
    interrupted.run({"first": batches["first"]})
    interrupted.merge(batches["second"])

    resumed = IncrementalLoad(tables, HALF_YEAR, str(tmp_path))
    with patch.object(resumed, "merge", wraps=resumed.merge) as merge_spy:
        stored = resumed.run(batches)
    assert merge_spy.call_count == 2 and resumed.finished_batches() == set(filters)
    assert_matches_sql(stored.drop("sale_date"), awkward_dir, sales_sql.SALES_FACT_SQL)


def test_large_batch_merge_is_idempotent_and_avoids_full_row_shuffle(
    spark, awkward_dir, tmp_path
):
    tables = SalesTables.read(spark, awkward_dir)
    load = IncrementalLoad(tables, HALF_YEAR, str(tmp_path))
    is_replayed = F.expr("sale_id % 2 = 0 AND sale_id BETWEEN 200 AND 400")
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(incremental_load, "_REGROUPED_ORDERS", 0),
        planned_shuffles() as shuffles,
    ):
        load.merge(tables.sale_orders)
        stored = load.run({"again": tables.sale_orders.filter(is_replayed)})
    assert_matches_sql(stored.drop("sale_date"), awkward_dir, sales_sql.SALES_FACT_SQL)
    assert shuffles and not any(
        {"customer_name", "driver_name"} <= columns for columns in shuffles
    )


def test_unrelated_trips_are_pruned_despite_outlier_trip_id(spark, awkward_dir):
    tables = SalesTables.read(spark, awkward_dir)
    pruned = tables.narrowed_to(
        make_df(spark, "sale_orders", [(1, 1), (2, 1), (3, 10**12), (4, None)])
    )
    assert_rows_equal(pruned.trip_plans, tables.trip_plans.filter("trip_id = 1"))
    assert_rows_equal(
        pruned.stock_movements, tables.stock_movements.filter("trip_id = 1")
    )


def test_backfill_merges_only_changed_batches(spark, awkward_dir, tmp_path):
    tables = SalesTables.read(spark, awkward_dir)
    month = F.month("synced_at")
    orders = tables.sale_orders.filter(month.isin(3, 4, 5) | month.isNull())
    stale_time = F.when(month == 4, midnight(parse_iso_date("2021-02-02"))).otherwise(
        F.col("trans_time")
    )
    stale_orders = orders.filter(
        month.isin(3, 4) | (F.col("sale_id") < 300)
    ).withColumn("trans_time", stale_time)
    load = IncrementalLoad(tables, HALF_YEAR, str(tmp_path))
    load.run(split_into_monthly_batches(stale_orders))
    with patch.object(load, "merge", wraps=load.merge) as merge_spy:
        stored = load.run(split_into_monthly_batches(orders))
    assert merge_spy.call_count == 3
    assert_rows_equal(
        stored.drop("sale_date"),
        flatten(extract_fact(replace(tables, sale_orders=orders), HALF_YEAR)),
    )


def test_corrected_sales_replace_existing_rows(spark, awkward_dir, tmp_path):
    tables = SalesTables.read(spark, awkward_dir)
    load = IncrementalLoad(tables, HALF_YEAR, str(tmp_path))
    in_march = F.coalesce(MARCH.holds_time("trans_time"), F.lit(False))
    new_time_or_null = F.when(
        F.col("sale_id") < 300, midnight(parse_iso_date("2021-04-20"))
    )
    corrections = tables.sale_orders.filter(in_march).withColumn(
        "trans_time", new_time_or_null
    )
    stored = load.run({"all": tables.sale_orders, "corrections": corrections})

    corrected_tables = replace(
        tables, sale_orders=tables.sale_orders.filter(~in_march).union(corrections)
    )
    assert_rows_equal(
        stored.drop("sale_date"), flatten(extract_fact(corrected_tables, HALF_YEAR))
    )


def test_daily_totals_merge_is_idempotent(spark, awkward_dir, tmp_path):
    restated = daily_totals_restatement(spark, awkward_dir, str(tmp_path)).collect()
    tables = SalesTables.read(spark, awkward_dir)
    totals = DailyTotalsTable(spark, f"{tmp_path}/daily_totals", HALF_YEAR)
    totals.merge(tables, tables.sale_orders.filter(MARCH.holds_time("trans_time")))
    assert_rows_equal(totals.read(), restated)


def test_archive_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    uploads = read_table(spark, awkward_dir, "logger_files")
    archive = SensorArchive(spark, str(tmp_path))
    archive.seed(read_table(spark, awkward_dir, "sensor_readings"))
    for predicate in ("month(uploaded_at) = 9", "month(uploaded_at) = 8", "true"):
        archive.merge(uploads.filter(predicate))
    assert_matches_sql(archive.read(), awkward_dir, jobs_sql.SENSOR_ARCHIVE_SQL)

    readings_sql = parsed_readings_sql(
        f"(FROM sensor_readings UNION ALL FROM ({MERGED_LOGGER_FILES_SQL}))"
    )
    unparseable_sql = f"SELECT site, source_file, date_time FROM ({readings_sql}) WHERE reading_time IS NULL"
    assert_matches_sql(
        archive.read_unreadable().select("site", "source_file", "date_time"),
        awkward_dir,
        unparseable_sql,
    )


def test_archive_upsert_preserves_rows_from_previous_runs(spark, tmp_path):
    def make_upload(name: str, timestamp: str) -> tuple:
        return (
            name,
            "roof",
            parse_iso_datetime("2021-08-01"),
            f"DateTime,Temperature1\n{timestamp},5",
        )

    seed_rows = [
        make_reading("roof", "2021-03-01 00:00:00", 1, 2),
        make_reading("roof", "2021-03-02 00:00:00", 1, 2),
    ]
    for name, timestamp in (
        ("b.csv", "2021-03-03 00:00:00"),
        ("c.csv", "2021-03-02 00:00:00"),
    ):
        input_dir = write_tables(
            tmp_path / name,
            {
                "sensor_readings": seed_rows,
                "logger_files": [make_upload(name, timestamp)],
            },
        )
        archive = sensor_archive_upsert(spark, input_dir, str(tmp_path))
    assert_rows_equal(
        archive.select("source_file", "outcome"),
        [("a.csv", "kept"), ("c.csv", "replaced"), ("b.csv", "inserted")],
    )


def test_validation_routes_each_reading_to_clean_or_quarantine(
    spark, awkward_dir, tmp_path
):
    report = sensor_reading_validation(spark, awkward_dir, str(tmp_path))
    clean = spark.read.parquet(f"{tmp_path}/sensor_validation/clean")
    quarantine = spark.read.parquet(f"{tmp_path}/sensor_validation/quarantine")
    assert clean.dropna().count() == report.agg(F.sum("clean")).first()[0]
    assert (
        clean.count() + quarantine.count()
        == read_table(spark, awkward_dir, "sensor_readings").count()
    )
    assert {row.verdict for row in quarantine.collect()} == {
        "bad_time",
        "bad_date",
        "incomplete",
    }


def test_digest_pagination_respects_page_size_and_preserves_all_rows(
    spark, awkward_dir
):
    pages = (
        sales_exports.terminal_digest_pages(spark, awkward_dir, page_size=2)
        .orderBy("page_no")
        .collect()
    )
    assert max(page.page_no for page in pages) > 2
    for digest in sales_exports.terminal_digest(spark, awkward_dir).collect():
        terminal_pages = [
            page for page in pages if page.terminal_name == digest.terminal_name
        ]
        assert "".join(page.table_rows for page in terminal_pages) == digest.table_rows
        assert [page.page_no for page in terminal_pages] == list(
            range(1, (digest.report_rows + 1) // 2 + 1)
        )
        assert all(
            page.report_rows <= 2 and page.table_rows in page.body
            for page in terminal_pages
        )
