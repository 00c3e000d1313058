"""Sinks for the sale order stream, in which each sale arrives exactly once.

The other tables are reloaded for every batch and must already contain each sale's line items and trip.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import Period, parse_hms
from fieldmetrics.operators.filters import ExclusionRule
from fieldmetrics.plans.sales import daily
from fieldmetrics.plans.sales.extract import extract_sales, collect_sale_dates
from fieldmetrics.plans.sales.measures import VEHICLE_KEYS
from fieldmetrics.plans.sales.rules import LONG_DAY_THRESHOLD, NON_RETAIL
from fieldmetrics.sources.stored_tables import (
    BatchLog,
    IncrementalDailyTotals,
    SummaryTable,
)
from fieldmetrics.sources.tables import SalesTables
from fieldmetrics.streaming.feed import MicroBatchSink

_VEHICLE_DAY_SCHEMA = (
    "vehicle_reg string, vehicle_model string, load_capacity int, sale_date date"
)
_HOURS_SCHEMA = f"{_VEHICLE_DAY_SCHEMA}, time_start int, time_end int"
_TOTALS_SCHEMA = (
    f"{_HOURS_SCHEMA}, visits bigint, total_sales bigint, sold_outright bigint"
)
_ALERT_STATE_SCHEMA = f"{_HOURS_SCHEMA}, long_since bigint"
_SCORECARD_SCHEMA = """
    sale_date date, visits bigint, normalised_forecast bigint, total_sales bigint, run_rate bigint,
    sold_outright bigint, total_assets bigint, more_than_6hrs bigint, avg_sales_per_asset bigint,
    avg_visits_per_asset bigint, drop_size bigint
"""


class ScorecardFeed(MicroBatchSink):
    """Incrementally updates the daily scorecard in ``scorecard/`` to match a full recomputation.

    Each batch is merged into the totals per vehicle and day in ``vehicle_days/``. The affected dates
    are then re-aggregated from those totals, which keeps the distinct counts exact.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_tables: Callable[[], SalesTables],
        period: Period,
        folder: str,
    ):
        super().__init__(folder)
        self._load_tables = load_tables
        self._period = period
        self._vehicle_days = IncrementalDailyTotals(
            spark, f"{folder}/vehicle_days", _TOTALS_SCHEMA, "sale_date"
        )
        self._scorecard = SummaryTable(spark, f"{folder}/scorecard", _SCORECARD_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scorecard.recover()
        dates = collect_sale_dates(batch_df, self._period)
        if not dates:
            return
        sales_df = extract_sales(
            self._load_tables().narrowed_to(batch_df), self._period
        )
        self._vehicle_days.add(
            daily.aggregate_vehicle_days(sales_df),
            dates,
            batch_id,
            daily.merge_vehicle_days,
        )

        updated_df = daily.daily_counts(self._vehicle_days.read_dates(dates))
        unchanged_df = self._scorecard.read().filter(~F.col("sale_date").isin(dates))
        counts_df = unchanged_df.select(*updated_df.columns).unionByName(updated_df)
        self._scorecard.rewrite(daily.scorecard_from_counts(counts_df))

    def read(self) -> DataFrame:
        return self._scorecard.read()


class LongDayAlertFeed(MicroBatchSink):
    """Writes an alert to ``alerts/`` in the batch where a vehicle's day first reaches the long-day threshold.

    ``vehicle_hours/`` records that batch ID, so a replay emits exactly the same alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_tables: Callable[[], SalesTables],
        period: Period,
        folder: str,
        rule: ExclusionRule = NON_RETAIL,
        min_duration: str = LONG_DAY_THRESHOLD,
    ):
        super().__init__(folder)
        self._load_tables = load_tables
        self._period = period
        self._rule = rule
        self._minimum_seconds = parse_hms(min_duration)
        self._hours = IncrementalDailyTotals(
            spark, f"{folder}/vehicle_hours", _ALERT_STATE_SCHEMA, "sale_date"
        )
        self._alerts = BatchLog(spark, f"{folder}/alerts", _VEHICLE_DAY_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_sale_dates(batch_df, self._period)
        if not dates:
            return
        sales_df = extract_sales(
            self._load_tables().narrowed_to(batch_df), self._period
        )
        hours_df = daily.vehicle_hours(sales_df.filter(self._rule.keeps())).withColumn(
            "long_since", F.lit(None)
        )
        self._hours.add(hours_df, dates, batch_id, partial(self._merge_hours, batch_id))

        new_alerts_df = self._hours.read_dates(dates).filter(
            F.col("long_since") == batch_id
        )
        if not new_alerts_df.isEmpty():
            self._alerts.put(new_alerts_df.hint("rebalance"), batch_id)

    def read(self) -> DataFrame:
        return self.announcements().drop("batch_id")

    def announcements(self) -> DataFrame:
        """Return each alert with the ``batch_id`` that raised it, for polling consumers."""
        return self._alerts.read()

    def _merge_hours(self, batch_id: int, partial_hours_df: DataFrame) -> DataFrame:
        start = F.min("time_start")
        end = F.max("time_end")
        alert_batch_id = F.when(end - start >= self._minimum_seconds, batch_id)
        return partial_hours_df.groupBy(*VEHICLE_KEYS, "sale_date").agg(
            start.alias("time_start"),
            end.alias("time_end"),
            F.coalesce(F.min("long_since"), alert_batch_id).alias("long_since"),
        )
