"""Data quality audits that explain what the extract drops, duplicates or counts differently."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import distinct_count, sum_or_zero, sum_columns
from fieldmetrics.functions.columns import first_match
from fieldmetrics.functions.dates import Period
from fieldmetrics.operators.filters import ExclusionRule
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.operators.reshape import union_by_name
from fieldmetrics.operators.statistics import profile_table
from fieldmetrics.plans.sales import measures
from fieldmetrics.plans.sales.extract import get_material_list
from fieldmetrics.plans.sales.rules import FLEET, NON_RETAIL, SELLING
from fieldmetrics.sources.tables import SalesTables

AUDITED_RULES = {"in_fleet": FLEET, "in_non_retail": NON_RETAIL, "in_selling": SELLING}


def source_table_profile(tables: SalesTables) -> DataFrame:
    """Return row, null and distinct counts for every column of the sales tables."""
    return union_by_name(
        profile_table(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.by_name().items()
    )


def dropped_sales(tables: SalesTables, period: Period) -> DataFrame:
    """Return in-period or null-timestamp sales that the extract drops, with the first matching reason."""
    products = (
        get_material_list(tables.materials, "product").groupBy("material_code").count()
    )
    line_counts = (
        lookup_join(tables.sale_details, products, ["material_code"], "left")
        .groupBy("sale_id")
        .agg(F.count("count").alias("product_lines"))
    )
    vehicles = tables.vehicles.select("vehicle_id", F.lit(True).alias("has_vehicle"))
    trips = tables.trip_plans.join(vehicles, "vehicle_id", "left").withColumn(
        "has_trip", F.lit(True)
    )
    outlets = tables.outlets.withColumn("has_customer", F.lit(True))

    reason = first_match(
        {
            "no_time": F.isnull("trans_time"),
            "no_lines": F.isnull("product_lines"),
            "no_product": F.col("product_lines") == 0,
            "no_trip": F.isnull("has_trip"),
            "no_driver": F.isnull("driver_id"),
            "no_vehicle": F.isnull("has_vehicle"),
            "no_customer": F.isnull("has_customer"),
            "no_route": F.isnull("route_id"),
        }
    )
    orders = tables.sale_orders.filter(
        F.isnull("trans_time") | period.holds_time("trans_time")
    )
    return (
        lookup_join(
            orders.join(line_counts, "sale_id", "left"), trips, ["trip_id"], "left"
        )
        .join(outlets, "customer_id", "left")
        .select(
            "sale_id",
            reason.alias("reason"),
            "trip_id",
            "customer_id",
            "trans_time",
            "trans_amount",
        )
        .filter(F.col("reason").isNotNull())
    )


def terminal_fanout_audit(fact: DataFrame) -> DataFrame:
    """Measure how much loading fan-out inflates daily terminal sales, versus counting each sale once."""
    audit = fact.groupBy("sale_date", "terminal_id").agg(
        F.sum("loadings").alias("fact_rows"),
        measures.loading_weighted_sum("reported_sales", ["cylinders"]),
        F.count_if("is_credited").alias("credited_visits"),
        sum_or_zero(F.when(F.col("is_credited"), F.col("cylinders"))).alias(
            "credited_sales"
        ),
    )
    return audit.withColumn(
        "inflation", F.col("reported_sales") - F.col("credited_sales")
    )


def exclusion_rule_audit(
    sales: DataFrame, rules: Mapping[str, ExclusionRule] = AUDITED_RULES
) -> DataFrame:
    """Aggregate sales by vehicle model and the combination of exclusion rules that retain them."""
    flags = [
        F.coalesce(rule.keeps(), F.lit(False)).alias(name)
        for name, rule in rules.items()
    ]
    return sales.groupBy("vehicle_model", *flags).agg(
        F.sum("loadings").alias("fact_rows"),
        distinct_count("vehicle_reg").alias("assets"),
        measures.total_sales(),
    )


def sale_amount_reconciliation(
    sale_orders: DataFrame, sale_details: DataFrame
) -> DataFrame:
    """Find sales whose charged amount doesn't match their line item total, and orphaned line items."""
    line_totals = (
        sale_details.filter(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("line_count"),
            sum_columns("sku_trans_amount").alias("line_amount"),
        )
    )
    orders = sale_orders.select(
        "sale_id", "trans_amount", F.lit(True).alias("has_order")
    )
    difference = (F.col("trans_amount") - F.col("line_amount")).cast("decimal(28,2)")
    problem = first_match(
        {
            "no_order": F.isnull("has_order"),
            "no_lines": F.isnull("line_count"),
            "missing_amount": difference.isNull(),
            "mismatch": difference != 0,
        }
    )
    return (
        orders.join(line_totals, "sale_id", "full")
        .select(
            "sale_id",
            problem.alias("problem"),
            F.zeroifnull("line_count").alias("line_count"),
            "trans_amount",
            "line_amount",
            difference.alias("difference"),
        )
        .filter(F.col("problem").isNotNull())
    )
