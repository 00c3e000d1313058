"""Reconcile the stored extract with the latest orders snapshot and publish reports from it.

The source has no change feed, so each run diffs the snapshot against the stored extract,
extracts only the changed orders, and writes each affected date partition once.
"""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.columns import nested_literal, row_sum
from fieldmetrics.functions.dates import Period
from fieldmetrics.jobs.incremental_load import (
    build_dated_extract,
    should_repartition_by_date,
    get_extract_table,
)
from fieldmetrics.operators.joins import filter_by_ids
from fieldmetrics.plans.sales import assets, daily
from fieldmetrics.plans.sales.extract import (
    FLAT_COLUMNS,
    OUTRIGHTS,
    REFILLS,
    flat_to_fact,
)
from fieldmetrics.sources.datasets import (
    AtomicDatasetGroup,
    run_concurrently,
    write_dataset,
)
from fieldmetrics.sources.stored_tables import DatedTable, collect_distinct_dates
from fieldmetrics.sources.tables import SalesTables

# Order columns carried into the extract, in addition to the sale id.
_ORDER_COLUMNS = ("trip_id", "customer_id", "trans_time", "trans_amount")
# xxhash64 skips nulls, so include a null indicator for each column.
_ROW_HASH = f"xxhash64({', '.join(f'{name}, isnull({name})' for name in FLAT_COLUMNS)})"


def run_sales_corrections(
    snapshot: SalesTables,
    period: Period,
    run_date: dt.date,
    output_dir: str,
    recheck_all: bool = False,
) -> DataFrame:
    """Apply corrections to ``sales_fact/``, log them in ``changes/run=<n>/``, and publish ``reports/``.

    Returns this run's change log: for each sale whose stored rows changed, the ``outcome`` (inserted,
    updated or deleted), old and new timestamps, and row and cylinder counts. Reprocessing the same
    snapshot logs nothing. The log is written first, giving at-least-once semantics: after an
    interrupted run, a change may be logged again but is never missed.

    By default only orders are compared. ``recheck_all`` re-extracts every sale, which also detects
    changes to lines, trips, customers and the other tables.
    """
    spark = snapshot.sale_orders.sparkSession
    table = get_extract_table(snapshot, period, output_dir)
    table.recover()
    run_number = len(storage.list_names(spark, f"{output_dir}/changes")) + 1
    write_log = partial(write_dataset, path=f"{output_dir}/changes/run={run_number}")

    def publish_reports(extract: DatedTable) -> None:
        AtomicDatasetGroup(spark, f"{output_dir}/reports").publish(
            build_reports_from_extract(extract, run_date)
        )

    if table.is_new():
        # Initial load: there is nothing to diff against, and the revision contains the entire table.
        repartition = should_repartition_by_date(snapshot.sale_orders, period)
        with table.revision(
            build_dated_extract(snapshot, period), regroup=repartition
        ) as revision:
            log_inserts = partial(
                write_log, _build_change_log(table.read(), revision.read())
            )
            return run_concurrently(
                spark,
                {"log": log_inserts, "reports": partial(publish_reports, revision)},
            )["log"]
    with storage.scratch(spark):
        change_log = _apply_corrections(table, snapshot, period, write_log, recheck_all)
    publish_reports(table)
    return change_log


def build_reports_from_extract(
    table: DatedTable, run_date: dt.date
) -> dict[str, DataFrame]:
    """Build the daily reports from a stored extract. Yesterday's report reads only that date's partition."""
    yesterday_df = table.read_dates([Period.day_before(run_date).start])
    return {
        "daily_scorecard": daily.daily_scorecard(flat_to_fact(table.read())),
        "asset_yesterday": assets.asset_yesterday(flat_to_fact(yesterday_df), run_date),
    }


def _apply_corrections(
    table: DatedTable,
    snapshot: SalesTables,
    period: Period,
    write_log: Callable[[DataFrame], DataFrame],
    recheck_all: bool,
) -> DataFrame:
    existing_df = table.read()
    orders = snapshot.sale_orders.filter(period.holds_time("trans_time"))
    candidates = storage.materialize(
        _find_changed_orders(orders, existing_df, recheck_all)
    )
    current_orders = candidates.dropna(subset="current").select("sale_id", "current.*")
    new_df = storage.materialize(
        build_dated_extract(snapshot.narrowed_to(current_orders), period)
    )

    def filter_by_dates(dates: set[dt.date]) -> DataFrame:
        return existing_df.filter(
            F.array_contains(
                nested_literal([*map(str, dates)], "array<date>"), F.col("sale_date")
            )
        )

    existing_ids = candidates.dropna(subset="earlier").select("sale_id")
    old_df = filter_by_ids(
        filter_by_dates(_collect_dates(candidates, "earlier.trans_time")),
        existing_ids,
        "semi",
    )
    change_log = write_log(_build_change_log(old_df, new_df))
    if dates := _collect_dates(change_log, "old_time", "new_time"):
        unchanged_df = filter_by_ids(
            filter_by_dates(dates),
            change_log.filter("outcome != 'inserted'").select("sale_id"),
            "anti",
        )
        changed_df = filter_by_ids(new_df, change_log.select("sale_id"), "semi")
        if should_repartition_by_date(orders, period):
            table.revise(unchanged_df.unionByName(changed_df), dates)
        else:
            # Unchanged rows are read from date-partitioned files, so only the changed rows need a shuffle.
            table.revise(
                unchanged_df.unionByName(changed_df.hint("rebalance", "sale_date")),
                dates,
                regroup=False,
            )
    return change_log


def _find_changed_orders(
    orders: DataFrame, existing_df: DataFrame, recheck_all: bool
) -> DataFrame:
    """Return sales whose ``current`` and ``earlier`` orders (null if absent) differ, or all if ``recheck_all``."""
    order_struct = F.struct(*_ORDER_COLUMNS)
    joined_df = orders.select("sale_id", order_struct.alias("current")).join(
        existing_df.select("sale_id", order_struct.alias("earlier")), "sale_id", "full"
    )
    candidates = (
        joined_df
        if recheck_all
        else joined_df.filter(~F.col("current").eqNullSafe(F.col("earlier")))
    )
    return candidates.distinct()


def _build_change_log(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def summarize_by_sale(df: DataFrame, alias: str) -> DataFrame:
        summary = F.struct(
            F.min("trans_time").alias("time"),
            F.count("*").alias("rows"),
            F.sum(row_sum(REFILLS + OUTRIGHTS)).alias("cylinders"),
            F.sum(F.expr(_ROW_HASH).cast("decimal(28,0)")).alias("digest"),
        )
        return df.groupBy("sale_id").agg(summary.alias(alias))

    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        summarize_by_sale(old_df, "old")
        .join(summarize_by_sale(new_df, "new"), "sale_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "sale_id",
            outcome.alias("outcome"),
            old["time"].alias("old_time"),
            new["time"].alias("new_time"),
            F.coalesce(new, old)["rows"].alias("fact_rows"),
            F.coalesce(new, old)["cylinders"].alias("total_sales"),
        )
    )


def _collect_dates(df: DataFrame, *time_cols: str) -> set[dt.date]:
    return collect_distinct_dates(
        df.select(F.explode(F.array(*time_cols).cast("array<date>")).alias("date")),
        "date",
    )
