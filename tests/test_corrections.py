"""Test that changes between order snapshots propagate to the stored extract and downstream reports."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import midnight
from fieldmetrics.jobs import incremental_load
from fieldmetrics.jobs.incremental_load import get_extract_table
from fieldmetrics.jobs.sales_corrections import (
    build_reports_from_extract,
    run_sales_corrections,
)
from fieldmetrics.plans.sales import sql
from fieldmetrics.plans.sales.queries import HALF_YEAR, RUN_DATE
from fieldmetrics.sources.datasets import AtomicDatasetGroup
from fieldmetrics.sources.tables import SalesTables
from tests.building import parse_iso_datetime, parse_iso_date
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    planned_shuffles,
    run_sql,
)
from tests.sessions import settings


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return SalesTables.read(spark, awkward_dir)


@pytest.fixture(scope="module")
def corrected(tables, awkward_dir, tmp_path_factory):
    """Run the job on an incorrect snapshot, then on the corrected one.

    The first snapshot has one missing, one misdated and one underpaid April sale,
    plus an extra sale that the second run deletes.
    """
    output_dir = tmp_path_factory.mktemp("corrections")
    april_sql = f"SELECT DISTINCT sale_id, trans_time FROM ({sql.SALES_FACT_SQL}) WHERE month(trans_time) = 4"
    missing, misdated, underpaid = sales = run_sql(
        awkward_dir, f"{april_sql} ORDER BY 1 LIMIT 3"
    )[1]
    sale_id = F.col("sale_id")
    orders_df = tables.sale_orders
    stale_orders_df = orders_df.filter(sale_id != missing[0]).withColumns(
        {
            "trans_time": F.when(
                sale_id == misdated[0], midnight(parse_iso_date("2021-02-02"))
            ).otherwise(F.col("trans_time")),
            "trans_amount": F.when(sale_id == underpaid[0], 1).otherwise(
                F.col("trans_amount")
            ),
        }
    )
    extra_order_df, extra_details_df = (
        df.filter(sale_id == missing[0]).withColumn("sale_id", F.lit(7000))
        for df in (orders_df, tables.sale_details)
    )
    initial_snapshot = replace(
        tables,
        sale_orders=stale_orders_df.union(extra_order_df),
        sale_details=tables.sale_details.union(extra_details_df),
    )
    run_sales_corrections(initial_snapshot, HALF_YEAR, RUN_DATE, str(output_dir))
    initial_files = set(output_dir.glob("sales_fact/*/part-*"))
    return (
        output_dir,
        sales,
        initial_files,
        run_sales_corrections(tables, HALF_YEAR, RUN_DATE, str(output_dir)).collect(),
    )


def test_logs_all_changes_and_rewrites_only_affected_partitions(corrected):
    output_dir, (missing, misdated, underpaid), initial_files, change_log = corrected
    assert_rows_equal(
        [row[:4] for row in change_log],
        [
            (missing[0], "inserted", None, missing[1]),
            (misdated[0], "updated", parse_iso_datetime("2021-02-02"), misdated[1]),
            (underpaid[0], "updated", underpaid[1], underpaid[1]),
            (7000, "deleted", missing[1], None),
        ],
    )
    assert {path.parent.name for path in initial_files if not path.exists()} == {
        "sale_date=2021-02-02",
        "sale_date=2021-04-20",
    }


def test_extract_and_reports_match_latest_snapshot(
    spark, tables, awkward_dir, corrected
):
    extract_table = get_extract_table(tables, HALF_YEAR, str(corrected[0]))
    reports = AtomicDatasetGroup(spark, f"{corrected[0]}/reports")
    assert_matches_sql(
        extract_table.read().drop("sale_date"), awkward_dir, sql.SALES_FACT_SQL
    )
    assert_matches_sql(
        reports.read("daily_scorecard"), awkward_dir, sql.DAILY_SCORECARD_SQL
    )
    assert (
        assert_matches_sql(
            reports.read("asset_yesterday"), awkward_dir, sql.ASSET_YESTERDAY_SQL
        )
        > 0
    )
    input_files = build_reports_from_extract(extract_table, RUN_DATE)[
        "asset_yesterday"
    ].inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {"sale_date=2021-06-30"}


def test_reprocessing_same_snapshot_is_idempotent(tables, corrected):
    output_dir = corrected[0]
    initial_files = set(output_dir.glob("sales_fact/*/part-*"))
    assert run_sales_corrections(
        tables, HALF_YEAR, RUN_DATE, str(output_dir), recheck_all=True
    ).isEmpty()
    assert set(output_dir.glob("sales_fact/*/part-*")) == initial_files


def test_large_extract_is_corrected_without_shuffling_existing_rows(
    spark, tables, awkward_dir, tmp_path
):
    misdated_time = F.when(
        F.col("sale_id") % 5 == 0, midnight(parse_iso_date("2021-02-02"))
    ).otherwise(F.col("trans_time"))
    stale_orders_df = tables.sale_orders.filter("sale_id % 7 != 0").withColumn(
        "trans_time", misdated_time
    )
    with patch.object(incremental_load, "_REGROUPED_ORDERS", 0):
        run_sales_corrections(
            replace(tables, sale_orders=stale_orders_df),
            HALF_YEAR,
            RUN_DATE,
            str(tmp_path),
        )
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), planned_shuffles() as shuffles:
            run_sales_corrections(tables, HALF_YEAR, RUN_DATE, str(tmp_path))
    extract_table = get_extract_table(tables, HALF_YEAR, str(tmp_path))
    assert_matches_sql(
        extract_table.read().drop("sale_date"), awkward_dir, sql.SALES_FACT_SQL
    )
    # The only full-row shuffle repartitions the changed sales by date.
    assert sum({"customer_name", "driver_name"} <= columns for columns in shuffles) == 1
