"""Tests for physical plan properties that affect performance at scale."""

import re
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.operators import ordering
from fieldmetrics.plans.dashboard import queries as dashboard
from fieldmetrics.plans.sales import daily, extract, regions
from fieldmetrics.plans.sales import queries as sales
from fieldmetrics.plans.sensors import faults
from fieldmetrics.plans.sensors import queries as sensors
from fieldmetrics.sources.tables import SalesTables
from tests.building import make_df, make_reading
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.sessions import settings


def get_table_scans(df) -> list[tuple[str, str]]:
    """Execute the DataFrame and return ``(table name, plan line)`` for each file scan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.collect()
        lines = [
            line for line in get_executed_plan(df).splitlines() if "FileScan" in line
        ]
    return [(re.search(r"/(\w+)\.parquet", line)[1], line) for line in lines]


def test_scorecard_scans_each_table_once_and_prunes_pii_columns(spark, sample_dir):
    scans = get_table_scans(sales.daily_scorecard(spark, sample_dir))
    expected_counts = dict.fromkeys(SalesTables.read(spark, sample_dir).by_name(), 1)
    # ``materials`` contains two lookup lists, each scanned separately.
    assert Counter(name for name, _ in scans) == expected_counts | {"materials": 2}
    assert "GreaterThanOrEqual(trans_time" in dict(scans)["sale_orders"]
    assert "struct<customer_id:bigint,route_id:bigint>" in dict(scans)["outlets"]
    assert "first_name" not in dict(scans)["trip_plans"]


def test_unused_tables_are_not_scanned(spark, sample_dir):
    scans = dict(get_table_scans(sales.fleet_utilisation(spark, sample_dir)))
    assert not {"refill_exchanges", "stock_movements", "terminals"} & set(scans)


def test_single_day_report_pushes_down_sale_and_trip_id_ranges(spark, sample_dir):
    scans = dict(get_table_scans(sales.asset_yesterday(spark, sample_dir)))
    assert "GreaterThanOrEqual(sale_id" in scans["sale_details"]
    assert "GreaterThanOrEqual(trip_id" in scans["stock_movements"]


def test_sparse_order_ids_prune_unrelated_sale_details_before_shuffle(
    spark, sample_dir
):
    tables = SalesTables.read(spark, sample_dir)
    is_selected = F.col("sale_id").isin(1000, 6000, 11_000)
    pruned = tables.narrowed_to(tables.sale_orders.filter(is_selected))
    assert_rows_equal(pruned.sale_details, tables.sale_details.filter(is_selected))
    full_fact, pruned_fact = (
        extract.extract_fact(source, sales.HALF_YEAR) for source in (tables, pruned)
    )
    assert_rows_equal(pruned_fact, full_fact.filter(is_selected))


def test_total_row_does_not_rescan_sale_details(spark, sample_dir):
    scanned_tables = [
        name
        for name, _ in get_table_scans(
            sales.asset_report_with_totals(spark, sample_dir)
        )
    ]
    assert scanned_tables.count("sale_details") == 1


def test_sensor_wide_pushes_down_site_filter(spark, sample_dir):
    [(_, scan)] = get_table_scans(sensors.sensor_wide(spark, sample_dir))
    assert "In(site" in scan and "date_time" not in scan


def test_early_page_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(dashboard.sales_table_page(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_adjacent_row_check_uses_two_scans(spark, sample_dir):
    assert len(get_table_scans(dashboard.dashboard_total_check(spark, sample_dir))) == 2


@pytest.mark.parametrize("report", [daily.daily_totals, regions.driver_monthly])
def test_hot_customer_and_trip_keys_use_skew_joins(spark, sample_dir, report):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    tables = SalesTables.read(spark, sample_dir)
    sale_id = F.col("sale_id")
    orders = tables.sale_orders.withColumns(
        {
            "customer_id": F.when(sale_id % 3 == 0, 1).otherwise(F.col("customer_id")),
            "trip_id": F.when(sale_id % 3 == 1, 700).otherwise(F.col("trip_id")),
        }
    )
    # Disable checkpointing so the joins remain visible in the executed plan.
    with (
        settings(spark, skew_join_conf),
        patch.object(ordering, "checkpoint", lambda df: df),
    ):
        result = report(
            extract.extract_sales(replace(tables, sale_orders=orders), sales.HALF_YEAR)
        )
        result.collect()
    assert {"customer_id", "trip_id"} <= set(
        re.findall(r"Join\(skew=true\) \[(\w+)", get_executed_plan(result))
    )


@pytest.mark.parametrize(
    "report",
    [
        sales.terminal_monthly,
        sales.asset_daily,
        sales.asset_daily_all,
        sales.asset_period,
    ],
)
def test_sales_are_aggregated_before_distinct_count_expand(spark, sample_dir, report):
    plan = get_executed_plan(report(spark, sample_dir))
    assert "Aggregate" in plan[plan.rindex("Expand") : plan.index("Join")]


def test_fault_detection_partition_count_scales_with_input_size(spark):
    num_sites = 8 * spark.sparkContext.defaultParallelism
    rows = [
        make_reading(
            f"site_{site}", f"2021-01-01 {hour:02d}:00:00", hour / 10, hour / 20
        )
        for site in range(num_sites)
        for hour in range(10)
    ]
    with (
        patch.object(faults, "_READINGS_PER_TASK", 20),
        patch.object(
            storage, "materialize", wraps=storage.materialize
        ) as materialize_spy,
    ):
        assert faults.detect_fault_intervals(
            make_df(spark, "sensor_readings", rows)
        ).isEmpty()
    hourly_df = materialize_spy.call_args_list[0].args[0]
    assert (
        hourly_df.count() == 2 * len(rows)
        and hourly_df.rdd.getNumPartitions() == len(rows) // 20
    )
