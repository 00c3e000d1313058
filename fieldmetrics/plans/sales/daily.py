"""Company-wide daily aggregates, including the daily scorecard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import distinct_count
from fieldmetrics.functions.numbers import rounded_int_ratio
from fieldmetrics.operators.filters import ExclusionRule
from fieldmetrics.operators.ordering import sum_to_date
from fieldmetrics.plans.sales import measures
from fieldmetrics.plans.sales.measures import VEHICLE_KEYS
from fieldmetrics.plans.sales.rules import SELLING, SELLING_ON_ROAD, is_long_day

_ADDITIVE_MEASURES = ("visits", "total_sales", "sold_outright")


def daily_totals(sales: DataFrame) -> DataFrame:
    """Return total cylinders, outright cylinders and visits per day across all vehicles."""
    return sales.groupBy("sale_date").agg(
        measures.total_sales(), measures.sold_outright(), measures.visits()
    )


def sales_daily(sales: DataFrame) -> DataFrame:
    """Return company-wide visits, vehicle counts, cylinders by size, averages and market hours per day."""
    daily = sales.groupBy("sale_date").agg(
        measures.visits(),
        distinct_count("vehicle_reg").alias("assets"),
        *measures.cylinders_by_size(),
        *measures.market_hours(),
    )
    time_columns = ["time_start", "time_end", "time_in_market"]
    return daily.select(
        *daily.drop(*time_columns).columns, *_averages("assets"), *time_columns
    )


def active_assets_daily(sales: DataFrame, rule: ExclusionRule = SELLING) -> DataFrame:
    """Count the distinct registrations retained by ``rule`` per day, omitting days with none."""
    included_sales = sales.filter(rule.keeps())
    return included_sales.groupBy("sale_date").agg(
        distinct_count("vehicle_reg").alias("total_assets")
    )


def fleet_utilisation(sales: DataFrame, rule: ExclusionRule = SELLING) -> DataFrame:
    """Return daily counts of registrations with sales and vehicles with a long day."""
    return (
        vehicle_hours(sales.filter(rule.keeps()))
        .groupBy("sale_date")
        .agg(*_fleet_counts(rule))
    )


def long_day_asset_count(
    sales: DataFrame, rule: ExclusionRule = SELLING_ON_ROAD
) -> DataFrame:
    """Count the distinct registrations with a long day per date, omitting dates with none."""
    return active_assets_daily(vehicle_hours(sales).filter(is_long_day()), rule)


def daily_run_rate(sales: DataFrame, rule: ExclusionRule = SELLING) -> DataFrame:
    """Return daily totals and the run rate, with counts of selling vehicles and long days."""
    return with_run_rate(daily_counts(aggregate_vehicle_days(sales), rule)).select(
        "sale_date",
        "visits",
        "total_sales",
        "run_rate",
        "sold_outright",
        "total_assets",
        "more_than_6hrs",
    )


def daily_scorecard(sales: DataFrame, rule: ExclusionRule = SELLING) -> DataFrame:
    """Build the main daily report. Sales cover all vehicles; ``rule`` filters only the vehicle counts."""
    return scorecard_from_counts(daily_counts(aggregate_vehicle_days(sales), rule))


def vehicle_hours(sales: DataFrame) -> DataFrame:
    """Return market hours per vehicle and day."""
    return sales.groupBy(*VEHICLE_KEYS, "sale_date").agg(*measures.market_hours())


def aggregate_vehicle_days(sales: DataFrame) -> DataFrame:
    """Aggregate totals and market hours per vehicle and day. The scorecard needs no other sales data."""
    return sales.groupBy(*VEHICLE_KEYS, "sale_date").agg(
        measures.visits(),
        measures.total_sales(),
        measures.sold_outright(),
        *measures.market_hours(),
    )


def merge_vehicle_days(parts: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_vehicle_days` results computed from disjoint sets of sales."""
    return parts.groupBy(*VEHICLE_KEYS, "sale_date").agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_MEASURES],
        F.min("time_start").alias("time_start"),
        F.max("time_end").alias("time_end"),
    )


def daily_counts(vehicle_days: DataFrame, rule: ExclusionRule = SELLING) -> DataFrame:
    """Roll up vehicle-day aggregates by date. Visits are additive because each sale has one vehicle."""
    return vehicle_days.groupBy("sale_date").agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_MEASURES], *_fleet_counts(rule)
    )


def with_run_rate(daily: DataFrame) -> DataFrame:
    """Add ``run_rate``, the running total of cylinders, to a DataFrame with one row per date."""
    return daily.withColumn("run_rate", sum_to_date("total_sales", "sale_date"))


def scorecard_from_counts(counts: DataFrame) -> DataFrame:
    """Build the scorecard by adding the run rate and averages to the output of :func:`daily_counts`.

    ``normalised_forecast`` is published as 0, as a placeholder that planners fill in manually.
    """
    return with_run_rate(counts).select(
        "sale_date",
        "visits",
        F.lit(0).cast("bigint").alias("normalised_forecast"),
        "total_sales",
        "run_rate",
        "sold_outright",
        "total_assets",
        "more_than_6hrs",
        *_averages("total_assets"),
    )


def _fleet_counts(rule: ExclusionRule) -> list[Column]:
    is_included = rule.keeps()
    return [
        distinct_count("vehicle_reg", where=is_included).alias("total_assets"),
        F.count_if(is_included & is_long_day()).alias("more_than_6hrs"),
    ]


def _averages(asset_count_column: str) -> list[Column]:
    return [
        rounded_int_ratio("total_sales", asset_count_column).alias(
            "avg_sales_per_asset"
        ),
        rounded_int_ratio("visits", asset_count_column).alias("avg_visits_per_asset"),
        rounded_int_ratio("total_sales", "visits").alias("drop_size"),
    ]
