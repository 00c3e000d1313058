"""Daily sales job: builds three CSV reports, a four-report bundle and a message from one extract."""

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.aggregates import sum_or_zero
from fieldmetrics.functions.dates import Period
from fieldmetrics.operators.reshape import union_by_name
from fieldmetrics.plans.sales import assets, customers, daily, terminals
from fieldmetrics.plans.sales.extract import OUTRIGHTS, REFILLS, extract_fact
from fieldmetrics.plans.sales.messages import scorecard_message
from fieldmetrics.plans.sales.queries import HALF_YEAR, RUN_DATE
from fieldmetrics.sources.csv_files import write_numbered_csv
from fieldmetrics.sources.datasets import (
    AtomicDatasetGroup,
    run_concurrently,
    write_dataset,
)
from fieldmetrics.sources.tables import SalesTables

# Fact columns required by the six reports. Contact details and monetary amounts are never written.
_FACT_COLUMNS = (
    *customers.CUSTOMER_TERMINAL_DAY,
    "time_of_day",
    "trip_id",
    "vehicle_model",
    "load_capacity",
    "customer_id",
    "route_name",
    "region_name",
    *REFILLS,
    *OUTRIGHTS,
    "cylinders",
    "loadings",
    "is_credited",
    "is_first_of_name",
)
# Sort keys for each report exported as CSV with row numbers.
_CSV_SORT_KEYS = {
    "terminal_monthly": ("terminal_name", "month_name"),
    "customer_terminal_daily": customers.CUSTOMER_TERMINAL_DAY,
    "terminal_yesterday": ("terminal_name", "sale_date"),
}
_BUNDLED_REPORTS = (
    "daily_scorecard",
    "asset_period",
    "asset_yesterday",
    "terminal_yesterday",
)


def sales_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HALF_YEAR,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Run the daily sales job on a directory of Parquet tables."""
    output_dir = output_dir or storage.new_unique_path(spark, "sales-report")
    return run_sales_report(
        SalesTables.read(spark, data_dir), period, run_date, output_dir
    )


def run_sales_report(
    tables: SalesTables, period: Period, run_date: dt.date, output_dir: str
) -> DataFrame:
    """Publish the reports under ``csv/`` and ``bundle/`` and the scorecard under ``message/``.

    Sources are read once, so the reports are consistent even if the database changes mid-run. Returns
    control totals (rows, cylinders and visits) for each report, computed from the published files.
    """
    spark = tables.sale_orders.sparkSession
    bundle = AtomicDatasetGroup(spark, f"{output_dir}/bundle")
    with storage.staged(extract_fact(tables, period).select(*_FACT_COLUMNS)) as fact:
        reports = _build_reports(fact, run_date)
        write_tasks = {
            name: partial(
                write_numbered_csv, reports[name], f"{output_dir}/csv/{name}", sort_keys
            )
            for name, sort_keys in _CSV_SORT_KEYS.items()
        }
        write_tasks["bundle"] = partial(
            bundle.publish, {name: reports[name] for name in _BUNDLED_REPORTS}
        )
        published = run_concurrently(spark, write_tasks)
    published.update(published.pop("bundle"))
    message = scorecard_message(published["daily_scorecard"]).select("subject", "body")
    write_dataset(message, f"{output_dir}/message")
    return _compute_control_totals(published)


def _build_reports(fact: DataFrame, run_date: dt.date) -> dict[str, DataFrame]:
    return {
        "terminal_monthly": terminals.terminal_monthly(fact),
        "customer_terminal_daily": customers.customer_terminal_daily(fact),
        "terminal_yesterday": terminals.terminal_yesterday(fact, run_date),
        "daily_scorecard": daily.daily_scorecard(fact),
        "asset_period": assets.asset_period(fact),
        "asset_yesterday": assets.asset_yesterday(fact, run_date),
    }


def _compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        report.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            *[
                sum_or_zero(metric).alias(metric)
                for metric in ("total_sales", "visits")
                if metric in report.columns
            ],
        )
        for name, report in reports.items()
    )
