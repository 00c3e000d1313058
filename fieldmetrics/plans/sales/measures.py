"""Aggregate expressions for the sales extract, and the activity report that several reports build on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import distinct_count, sum_or_zero
from fieldmetrics.functions.dates import month_name, weekday_name
from fieldmetrics.plans.sales.extract import OUTRIGHTS, REFILLS

# Registrations are not unique, so vehicles are identified by this composite key.
VEHICLE_KEYS = ("vehicle_reg", "vehicle_model", "load_capacity")


def loading_weighted_sum(name: str, quantity_columns: Sequence[str]) -> Column:
    """Sum the quantity columns, weighting each sale by its trip's number of loadings."""
    return F.expr(f"sum(({' + '.join(quantity_columns)}) * loadings) AS {name}")


def total_sales() -> Column:
    """Sum refill and outright cylinders of all sizes."""
    return loading_weighted_sum("total_sales", ["cylinders"])


def sold_outright() -> Column:
    """Sum the cylinders sold without an empty cylinder in exchange."""
    return loading_weighted_sum("sold_outright", OUTRIGHTS)


def refills_and_outright() -> list[Column]:
    """Return aggregates for refill cylinders, outright cylinders and their total."""
    return [
        loading_weighted_sum("refills", REFILLS),
        loading_weighted_sum("outright", OUTRIGHTS),
        total_sales(),
    ]


def cylinders_by_size() -> list[Column]:
    """Return refill and outright aggregates for each cylinder size, and their total."""
    return [
        *[loading_weighted_sum(sku, [sku]) for sku in REFILLS + OUTRIGHTS],
        total_sales(),
    ]


def visits(keys: Sequence[str] = ()) -> Column:
    """Count distinct sales when grouping by ``keys``, by counting one flagged row per sale and group."""
    if "terminal_id" in keys:
        return F.count("*").alias("visits")
    return F.count_if(
        "is_first_of_name" if "terminal_name" in keys else "is_credited"
    ).alias("visits")


def market_hours(
    start_column: str = "time_of_day", end_column: str = "time_of_day"
) -> list[Column]:
    """Return the earliest and latest time of day and their difference (time in market), in seconds."""
    start = F.min(start_column)
    end = F.max(end_column)
    return [
        start.alias("time_start"),
        end.alias("time_end"),
        (end - start).alias("time_in_market"),
    ]


def revenue(amount_column: str = "trans_amount") -> Column:
    """Sum the charged amounts as an exact decimal. The input must count each sale only once."""
    return sum_or_zero(amount_column).cast("decimal(28,2)").alias("revenue")


def activity_report(
    sales: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate routes, trips, visits, cylinders by size, ``extra`` measures and market hours by ``keys``.

    If ``keys`` includes ``sale_date``, it may also include ``month_name`` and ``weekday_name``, which
    are derived from the date after grouping. Sales are pre-aggregated by trip and route so that the
    two distinct counts don't expand every sale row; ``extra`` measures must therefore be additive.
    """
    date_labels = {
        "month_name": lambda: month_name(F.month("sale_date")),
        "weekday_name": lambda: weekday_name("sale_date"),
    }
    group_keys = [key for key in keys if key not in date_labels]
    pre_agg_keys = [*group_keys, "trip_id", "route_name"]
    pre_aggregated = sales.groupBy(*pre_agg_keys).agg(
        visits(keys), *cylinders_by_size(), *extra, *market_hours()
    )
    additive_columns = pre_aggregated.drop(
        *pre_agg_keys, "time_start", "time_end", "time_in_market"
    ).columns
    report = pre_aggregated.groupBy(*group_keys).agg(
        distinct_count("route_name").alias("routes_served"),
        F.count_distinct("trip_id").alias("trips"),
        *[F.sum(name).alias(name) for name in additive_columns],
        *market_hours("time_start", "time_end"),
    )
    return report.select(
        *[date_labels[key]().alias(key) if key in date_labels else key for key in keys],
        *report.columns[len(group_keys) :],
    )
