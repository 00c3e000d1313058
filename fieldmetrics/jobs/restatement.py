"""Restatement of published daily totals for late-arriving sales."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.columns import all_of, first_match
from fieldmetrics.functions.dates import Period, midnight
from fieldmetrics.plans.sales.daily import daily_totals, with_run_rate
from fieldmetrics.plans.sales.extract import extract_sales, collect_sale_dates
from fieldmetrics.plans.sales.queries import HALF_YEAR
from fieldmetrics.sources.stored_tables import SummaryTable
from fieldmetrics.sources.tables import SalesTables

# The half-year totals are first published on the morning of this date.
FIRST_PUBLISHED_DATE = dt.date(2021, 6, 1)

# Maps each metric to the column holding its originally published value.
_PREVIOUS_COLUMNS = {
    name: f"previous_{name}" for name in ("visits", "total_sales", "run_rate")
}
_SCHEMA = """
    sale_date date, visits bigint, total_sales bigint, run_rate bigint,
    previous_visits bigint, previous_total_sales bigint, previous_run_rate bigint, outcome string
"""


class DailyTotalsTable:
    """Stores daily totals and run rates alongside their originally published values."""

    def __init__(self, spark: SparkSession, path: str, period: Period):
        self._stored = SummaryTable(spark, path, _SCHEMA)
        self._period = period

    def publish(self, tables: SalesTables) -> None:
        """Fully rebuild the table from the given sales."""
        self._stored.recover()
        totals = with_run_rate(self._totals(tables))
        original_values = {
            previous: F.col(name) for name, previous in _PREVIOUS_COLUMNS.items()
        }
        self._stored.overwrite(_with_outcome(totals.withColumns(original_values)))

    def merge(self, tables: SalesTables, new_orders: DataFrame) -> None:
        """Upsert the dates affected by ``new_orders`` and restate run rates from those dates onward.

        ``tables`` must contain all sales to date, including the new ones. Affected dates are recomputed
        from it rather than incremented, so merging the same sales again does not double-count them.
        """
        self._stored.recover()
        affected_dates = sorted(collect_sale_dates(new_orders, self._period))
        if not affected_dates:
            return
        affected_orders = tables.sale_orders.filter(
            Period(affected_dates[0], affected_dates[-1]).holds_time("trans_time")
            & F.col("trans_time").cast("date").isin(affected_dates)
        )
        recomputed_df = self._totals(tables.narrowed_to(affected_orders))
        existing_df = self._stored.read()
        unchanged_df = existing_df.filter(
            ~F.col("sale_date").isin(affected_dates)
        ).select(*recomputed_df.columns)
        original_df = existing_df.select("sale_date", *_PREVIOUS_COLUMNS.values())
        restated_df = with_run_rate(unchanged_df.unionByName(recomputed_df)).join(
            original_df, "sale_date", "left"
        )
        self._stored.rewrite(_with_outcome(restated_df))

    def read(self) -> DataFrame:
        """Return one row per date, with an ``outcome`` of ``inserted``, ``updated`` or ``unchanged``."""
        return self._stored.read()

    def _totals(self, tables: SalesTables) -> DataFrame:
        return daily_totals(extract_sales(tables, self._period)).select(
            "sale_date", "visits", "total_sales"
        )


def daily_totals_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HALF_YEAR,
    published_on: dt.date = FIRST_PUBLISHED_DATE,
) -> DataFrame:
    """Compare the daily totals as of ``published_on`` with the totals restated for late-arriving sales."""
    tables = SalesTables.read(spark, data_dir)
    synced_before_cutoff = F.coalesce(
        F.col("synced_at") < midnight(published_on), F.lit(False)
    )
    totals = DailyTotalsTable(
        spark, storage.output_path(spark, output_dir, "daily_totals"), period
    )
    totals.publish(tables.narrowed_to(tables.sale_orders.filter(synced_before_cutoff)))
    totals.merge(tables, tables.sale_orders.filter(~synced_before_cutoff))
    return totals.read()


def _with_outcome(totals: DataFrame) -> DataFrame:
    outcomes = {
        "inserted": F.isnull(_PREVIOUS_COLUMNS["visits"]),
        "unchanged": all_of(
            F.col(name) == F.col(previous)
            for name, previous in _PREVIOUS_COLUMNS.items()
        ),
    }
    return totals.withColumn("outcome", first_match(outcomes, otherwise="updated"))
