"""Sales by vehicle."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import distinct_count
from fieldmetrics.functions.columns import ascending_nulls_last
from fieldmetrics.functions.dates import Period, format_hms, month_start
from fieldmetrics.functions.numbers import rounded_int_ratio
from fieldmetrics.operators.filters import ExclusionRule
from fieldmetrics.operators.ordering import running_total, sum_to_date
from fieldmetrics.operators.reshape import with_total_row
from fieldmetrics.plans.sales import measures
from fieldmetrics.plans.sales.extract import OUTRIGHTS, REFILLS
from fieldmetrics.plans.sales.measures import VEHICLE_KEYS, activity_report
from fieldmetrics.plans.sales.rules import (
    FLEET,
    LONG_DAY_THRESHOLD,
    NON_RETAIL,
    is_long_day,
)

_LABELLED_DATE = ("month_name", "sale_date", "weekday_name")


def asset_daily_all(sales: DataFrame) -> DataFrame:
    """Return daily activity for every asset with sales, including shops and other placeholder vehicles."""
    return activity_report(sales, [*VEHICLE_KEYS, *_LABELLED_DATE])


def asset_daily(sales: DataFrame, rule: ExclusionRule = FLEET) -> DataFrame:
    """Return daily activity for each fleet vehicle."""
    return asset_daily_all(sales.filter(rule.keeps()))


def asset_report_with_totals(daily: DataFrame) -> DataFrame:
    """Select the counts and quantities of a daily vehicle report and append a grand total row."""
    measure_columns = [
        "routes_served",
        "trips",
        "visits",
        *REFILLS,
        *OUTRIGHTS,
        "total_sales",
    ]
    report = daily.select(*VEHICLE_KEYS, "sale_date", *measure_columns)
    return with_total_row(
        report, ["load_capacity", *measure_columns], label_column="vehicle_reg"
    )


def asset_period(
    sales: DataFrame,
    rule: ExclusionRule = NON_RETAIL,
    month_to_date: dt.date | None = None,
) -> DataFrame:
    """Return daily activity per vehicle registration, optionally filtered to a month-to-date range."""
    if month_to_date:
        sales = sales.filter(Period.month_to(month_to_date).holds_date("sale_date"))
    return activity_report(
        sales.filter(rule.keeps()),
        ["sale_date", "vehicle_reg"],
        extra=[measures.sold_outright()],
    )


def asset_yesterday(
    sales: DataFrame, run_date: dt.date, rule: ExclusionRule = NON_RETAIL
) -> DataFrame:
    """Return each vehicle's activity on the day before ``run_date``."""
    return activity_report(
        _filter_previous_day(sales, run_date, rule),
        [*VEHICLE_KEYS, "sale_date", "weekday_name"],
    )


def asset_terminal_yesterday(
    fact: DataFrame, run_date: dt.date, rule: ExclusionRule = FLEET
) -> DataFrame:
    """Return each vehicle's activity on the day before ``run_date``, by customer region and terminal."""
    keys = [*VEHICLE_KEYS, "region_name", "terminal_name", *_LABELLED_DATE]
    return activity_report(_filter_previous_day(fact, run_date, rule), keys)


def asset_count_yesterday(
    sales: DataFrame, run_date: dt.date, rule: ExclusionRule = NON_RETAIL
) -> DataFrame:
    """Return one row counting the distinct registrations with sales on the day before ``run_date``."""
    return _filter_previous_day(sales, run_date, rule).agg(
        distinct_count("vehicle_reg").alias("asset_count")
    )


def long_day_assets(
    report: DataFrame, threshold: str = LONG_DAY_THRESHOLD
) -> DataFrame:
    """Filter a vehicle report to long days and add the time in market formatted as ``HH:MM:SS``."""
    long_days = report.filter(is_long_day(threshold))
    return long_days.withColumn("time_in_market_text", format_hms("time_in_market"))


def long_day_running_sales(
    report: DataFrame, threshold: str = LONG_DAY_THRESHOLD
) -> DataFrame:
    """Filter a vehicle report to long days and add a running total of cylinders within each date."""
    return running_total(
        report.filter(is_long_day(threshold)),
        "total_sales",
        ascending_nulls_last(*VEHICLE_KEYS),
        "cumulative_sales",
        partition_by=["sale_date"],
    )


def asset_month_to_date(
    sales: DataFrame, rule: ExclusionRule = NON_RETAIL
) -> DataFrame:
    """Return month-to-date measures per vehicle registration for each day on which it has sales.

    Each customer is counted on the date of its first visit in the month, so the cumulative distinct
    count can be computed as a running sum.
    """
    month_keys = ["vehicle_reg", "month_start"]
    day_and_customer_totals = (
        sales.filter(rule.keeps())
        .withColumns(
            {"month_start": month_start("sale_date"), "day": F.col("sale_date")}
        )
        .groupingSets(
            [[*month_keys, "day"], [*month_keys, "customer_id"]],
            *month_keys,
            "day",
            "customer_id"
        )
        .agg(
            F.min("sale_date").alias("sale_date"),
            measures.total_sales(),
            measures.visits(),
        )
    )
    is_day_row = F.col("day").isNotNull()
    daily = day_and_customer_totals.groupBy(*month_keys, "sale_date").agg(
        F.sum(F.when(is_day_row, F.col("total_sales"))).alias("total_sales"),
        F.sum(F.when(is_day_row, F.col("visits"))).alias("visits"),
        F.count("customer_id").alias("new_customers"),
    )
    return daily.select(
        "vehicle_reg",
        "sale_date",
        "total_sales",
        sum_to_date("total_sales", "sale_date", month_keys).alias("mtd_sales"),
        sum_to_date(F.lit(1), "sale_date", month_keys).alias("mtd_days"),
        sum_to_date("visits", "sale_date", month_keys).alias("mtd_visits"),
        sum_to_date("new_customers", "sale_date", month_keys).alias("mtd_customers"),
    ).withColumn("mtd_drop_size", rounded_int_ratio("mtd_sales", "mtd_visits"))


def _filter_previous_day(
    sales: DataFrame, run_date: dt.date, rule: ExclusionRule
) -> DataFrame:
    return sales.filter(
        rule.keeps() & Period.day_before(run_date).holds_date("sale_date")
    )
