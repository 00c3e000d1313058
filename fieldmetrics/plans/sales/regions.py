"""Sales reports by region, route and crew. Sales are deduplicated across each trip's loadings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import (
    approx_percentiles,
    count_distinct_days_in_month,
    distinct_count,
    sum_or_zero,
)
from fieldmetrics.functions.columns import row_sum
from fieldmetrics.functions.dates import month_start, week_start
from fieldmetrics.functions.numbers import rounded_int_ratio
from fieldmetrics.operators.ordering import rank_descending, sum_to_date
from fieldmetrics.operators.reshape import expand_to_grains
from fieldmetrics.plans.sales import measures
from fieldmetrics.plans.sales.extract import (
    ACCESSORIES,
    OUTRIGHTS,
    REFILLS,
    deduplicate_sales,
)


def region_route_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales by route, with region subtotals and a grand total.

    Sales are pre-aggregated once by (route, customer) and (route, vehicle), and all three grains are
    built from that result. Each customer has one route, so only vehicles need a distinct count.
    """
    route_keys = ["region_name", "route_name"]
    quantities = {
        "refills": row_sum(REFILLS),
        "outright": row_sum(OUTRIGHTS),
        "total_sales": F.col("cylinders"),
        **{name: F.col(name) for name in ACCESSORIES},
    }
    pre_aggregated = (
        deduplicate_sales(sales)
        .groupingSets(
            [[*route_keys, "customer_id"], [*route_keys, "vehicle_reg"]],
            *route_keys,
            "customer_id",
            "vehicle_reg",
        )
        .agg(
            (F.grouping("vehicle_reg") == 0).alias("is_vehicle"),
            F.count("*").alias("visits"),
            *[F.sum(expr).alias(name) for name, expr in quantities.items()],
            measures.revenue(),
        )
    )
    is_vehicle = F.col("is_vehicle")
    vehicle_measures = {
        name: F.when(is_vehicle, F.col(name))
        for name in ["visits", *quantities, "revenue"]
    }
    grains = {"route": route_keys, "region": ["region_name"], "all": []}
    return (
        expand_to_grains(pre_aggregated.withColumns(vehicle_measures), grains)
        .groupBy("grain", *route_keys)
        .agg(
            sum_or_zero("visits").alias("visits"),
            F.count("customer_id").alias("customers"),
            distinct_count("vehicle_reg", where=is_vehicle).alias("assets"),
            *[sum_or_zero(name).alias(name) for name in quantities],
            measures.revenue("revenue"),
        )
    )


def weekly_sku_sales(sales: DataFrame) -> DataFrame:
    """Return weekly and cumulative units sold per region and SKU. Weeks start on Monday."""
    skus = [*REFILLS, *OUTRIGHTS, *ACCESSORIES]
    group_keys = ["region_name", "week_start"]
    weekly = (
        deduplicate_sales(sales)
        .groupBy("region_name", week_start("sale_date").alias("week_start"))
        .agg(*[F.sum(sku).alias(sku) for sku in skus])
    )
    return weekly.unpivot(group_keys, skus, "sku", "units").select(
        *group_keys,
        "sku",
        F.weekofyear("week_start").alias("week_number"),
        "units",
        sum_to_date("units", "week_start", ["region_name", "sku"]).alias(
            "cumulative_units"
        ),
    )


def approx_drop_size_quantiles(sales: DataFrame) -> DataFrame:
    """Return approximate p50, p90 and p99 drop sizes per region and month, as the mean hides skew."""
    return (
        deduplicate_sales(sales)
        .groupBy("region_name", month_start("sale_date").alias("month_start"))
        .agg(
            F.count("*").alias("visits"), *approx_percentiles("cylinders", [50, 90, 99])
        )
    )


def driver_monthly(sales: DataFrame) -> DataFrame:
    """Return drivers' monthly active days, trips, visits, quantities and revenue, ranked by cylinders sold."""
    monthly = (
        deduplicate_sales(sales)
        .groupBy(
            month_start("sale_date").alias("month_start"),
            "payroll_number",
            "driver_name",
        )
        .agg(
            count_distinct_days_in_month("sale_date").alias("days_active"),
            F.count_distinct("trip_id").alias("trips"),
            F.count("*").alias("visits"),
            F.sum("cylinders").alias("total_sales"),
            F.sum(row_sum(ACCESSORIES)).alias("accessories"),
            measures.revenue(),
        )
    )
    monthly = monthly.withColumn(
        "drop_size", rounded_int_ratio("total_sales", "visits")
    )
    return rank_descending(monthly, "total_sales", ["month_start"], "sales_rank")
