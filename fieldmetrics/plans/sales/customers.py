"""Sales by customer: volume, visit frequency and distance to terminals."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import date_literal
from fieldmetrics.functions.geo import great_circle_km, unit_vector, is_valid_position
from fieldmetrics.functions.numbers import rounded_int_ratio
from fieldmetrics.operators.nearest import with_nearest_site
from fieldmetrics.plans.sales import measures
from fieldmetrics.plans.sales.extract import deduplicate_sales

CUSTOMER_TERMINAL_DAY = (
    "customer_name",
    "vehicle_reg",
    "terminal_name",
    "cust_lat",
    "cust_lon",
    "con_lat",
    "con_lon",
    "sale_date",
)


def customer_terminal_daily(fact: DataFrame) -> DataFrame:
    """Return daily cylinders per customer, vehicle and terminal, with coordinates for mapping.

    Customers are identified by name and coordinates. Groups with a net total of zero are excluded.
    """
    daily = fact.groupBy(*CUSTOMER_TERMINAL_DAY).agg(*measures.refills_and_outright())
    return daily.filter(F.col("total_sales") != 0)


def customer_visit_frequency(sales: DataFrame, run_date: dt.date) -> DataFrame:
    """Return each customer's visit frequency, sales volume and days since the last purchase."""
    daily = (
        deduplicate_sales(sales)
        .groupBy("customer_id", "sale_date")
        .agg(F.count("*").alias("visits"), F.sum("cylinders").alias("cylinders"))
    )
    previous_date = F.lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    return (
        daily.withColumn("gap", F.datediff("sale_date", previous_date))
        .groupBy("customer_id")
        .agg(
            F.sum("visits").alias("visits"),
            F.count("*").alias("days_active"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.datediff(date_literal(run_date), F.max("sale_date")).alias(
                "days_since_last"
            ),
            F.sum("cylinders").alias("total_sales"),
        )
        .withColumn("drop_size", rounded_int_ratio("total_sales", "visits"))
    )


def customer_terminal_distance(fact: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return each customer's distance to every terminal that supplied it and to the nearest one overall."""
    customer_coords = ("cust_lat", "cust_lon")
    supplier_coords = ("con_lat", "con_lon")
    pairs = (
        fact.filter(F.col("terminal_id").isNotNull())
        .groupBy("customer_id", "terminal_id", *customer_coords, *supplier_coords)
        .agg(measures.visits(["terminal_id"]))
        .withColumns(unit_vector(*customer_coords))
    )
    site_coords = ("latitude", "longitude")
    sites = terminals.filter(is_valid_position(*site_coords)).select(
        "terminal_id", *site_coords
    )
    sites = sites.withColumns(unit_vector(*site_coords))
    return with_nearest_site(pairs, sites, ["x", "y", "z"], "nearest").select(
        "customer_id",
        "terminal_id",
        "visits",
        great_circle_km(*customer_coords, *supplier_coords).alias("distance_km"),
        F.col("nearest.terminal_id").alias("nearest_terminal_id"),
        great_circle_km(
            *customer_coords, "nearest.latitude", "nearest.longitude"
        ).alias("nearest_km"),
    )
