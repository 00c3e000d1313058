"""Sales tables and files exported for downstream systems."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics import storage
from fieldmetrics.functions.dates import MONTH_NAMES, Period
from fieldmetrics.plans.sales import audits, extract, messages, queries, reorder
from fieldmetrics.plans.sales.customers import CUSTOMER_TERMINAL_DAY
from fieldmetrics.plans.sales.queries import HALF_YEAR, RUN_DATE
from fieldmetrics.sources.csv_files import write_numbered_csv
from fieldmetrics.sources.datasets import write_dataset
from fieldmetrics.sources.tables import SalesTables


def sales_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HALF_YEAR,
) -> DataFrame:
    """Write the flat extract with calendar columns, partitioned by sale date."""
    sales_df = extract.with_calendar(queries.sales_fact(spark, data_dir, period))
    return write_dataset(
        sales_df,
        storage.output_path(spark, output_dir, "sales_calendar"),
        ["sale_date"],
    )


def customer_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HALF_YEAR,
) -> DataFrame:
    """Export the daily customer and terminal report as a sorted CSV with row numbers."""
    report = queries.customer_terminal_daily(spark, data_dir, period)
    path = storage.output_path(spark, output_dir, "customer_terminal_daily")
    return write_numbered_csv(report, path, CUSTOMER_TERMINAL_DAY)


def terminal_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Write one HTML message per terminal listing yesterday's vehicles, for a mailer to send."""
    digest = messages.terminal_digest(
        queries.asset_terminal_yesterday(spark, data_dir, run_date)
    )
    return write_dataset(
        digest, storage.output_path(spark, output_dir, "terminal_messages")
    )


def terminal_digest_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    page_size: int = messages.PAGE_SIZE,
) -> DataFrame:
    """Write paginated terminal messages, so that message size stays bounded as the fleet grows."""
    report = queries.asset_terminal_yesterday(spark, data_dir, run_date)
    path = storage.output_path(spark, output_dir, "terminal_message_pages")
    with storage.scratch(spark):
        return write_dataset(messages.terminal_digest_pages(report, page_size), path)


def dropped_sales_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HALF_YEAR,
) -> DataFrame:
    """Quarantine the sales excluded from the extract, with the reason for each."""
    dropped_df = audits.dropped_sales(SalesTables.read(spark, data_dir), period)
    return write_dataset(
        dropped_df, storage.output_path(spark, output_dir, "quarantined_sales")
    )


def customer_reorder_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HALF_YEAR,
    training_periods: int = reorder.TRAINING_PERIODS,
) -> DataFrame:
    """Write each customer's purchase probability for the period's last month, plus evaluation metrics."""
    month = Period.month_to(period.end)
    model_dir = storage.output_path(spark, output_dir, "reorder_model")
    sales_df = extract.extract_sales(SalesTables.read(spark, data_dir), period)
    with storage.scratch(spark):
        scores = write_dataset(
            reorder.score_customers(sales_df, month, training_periods),
            f"{model_dir}/scores",
        )
        write_dataset(reorder.evaluate_scores(scores), f"{model_dir}/quality")
    return scores.withColumnRenamed(
        "bought", f"bought_in_{MONTH_NAMES[month.start.month - 1].lower()}"
    )
