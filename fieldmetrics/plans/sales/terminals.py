"""Sales reports by supplying terminal. Terminals that share a name are reported as one."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import day_bitmask, sum_or_zero
from fieldmetrics.functions.columns import row_sum
from fieldmetrics.functions.dates import WEEKDAY_NAMES, Period, month_name, month_start
from fieldmetrics.functions.numbers import rounded_int_ratio
from fieldmetrics.operators.filters import ExclusionRule
from fieldmetrics.operators.reshape import expand_to_grains, crosstab
from fieldmetrics.plans.sales import measures
from fieldmetrics.plans.sales.rules import FLEET

# 2^14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
_HLL_LG_CONFIG_K = 14


def terminal_monthly(
    fact: DataFrame, rule: ExclusionRule = FLEET, by_year: bool = False
) -> DataFrame:
    """Aggregate active days, visits, customers, cylinders and drop sizes per terminal and month.

    By default, the same month is combined across years. Set ``by_year`` to also group by year.
    """
    keys = ["terminal_name", *(["year_number"] if by_year else []), "month"]
    sum_columns = ["visits", "refills", "outright", "total_sales"]
    date = F.col("sale_date")
    customer_months = (
        fact.filter(rule.keeps())
        .withColumns(
            {"year_number": F.year(date), "year": F.year(date), "month": F.month(date)}
        )
        .groupBy(*keys, "year", "customer_id")
        .agg(
            day_bitmask(date).alias("days"),
            measures.visits(["terminal_name"]),
            *measures.refills_and_outright()
        )
    )
    # Active days are additive across years but distinct customers are not, so each needs its own grouping set.
    grouped = customer_months.groupingSets(
        [[*keys, "year"], [*keys, "customer_id"]], *keys, "year", "customer_id"
    )
    subtotals = grouped.agg(
        F.bit_count(F.bit_or("days")).alias("days_active"),
        *[F.sum(name).alias(name) for name in sum_columns]
    )
    days_active, visits, *cylinder_totals = (
        F.sum(F.when(F.col("year").isNotNull(), F.col(name))).alias(name)
        for name in ["days_active", *sum_columns]
    )
    monthly = subtotals.groupBy(*keys).agg(
        days_active,
        visits,
        F.count("customer_id").alias("customers_served"),
        *cylinder_totals
    )
    return monthly.withColumns(
        {
            "month": month_name("month"),
            "drop_size_per_day": rounded_int_ratio("total_sales", "days_active"),
            "drop_size_per_visit": rounded_int_ratio("total_sales", "visits"),
        }
    ).withColumnRenamed("month", "month_name")


def terminal_daily(fact: DataFrame, rule: ExclusionRule = FLEET) -> DataFrame:
    """Aggregate cylinders sold and market hours per terminal and day."""
    return (
        fact.filter(rule.keeps())
        .groupBy("terminal_name", "sale_date")
        .agg(measures.total_sales(), *measures.market_hours())
    )


def terminal_yesterday(
    fact: DataFrame, run_date: dt.date, rule: ExclusionRule = FLEET
) -> DataFrame:
    """Report each terminal's activity on the day before ``run_date``."""
    yesterday_sales = fact.filter(
        rule.keeps() & Period.day_before(run_date).holds_date("sale_date")
    )
    return measures.activity_report(yesterday_sales, ["terminal_name", "sale_date"])


def weekday_hour_heatmap(fact: DataFrame, rule: ExclusionRule = FLEET) -> DataFrame:
    """Count visits per terminal and hour of day, pivoted by weekday. Cells with no visits are null."""
    keys = ["terminal_name", "hour_of_day"]
    weekdays = [name.lower() for name in WEEKDAY_NAMES]
    visits = fact.filter(rule.keeps() & F.col("is_first_of_name")).select(
        "terminal_name",
        F.hour("trans_time").alias("hour_of_day"),
        F.weekday("sale_date").alias("weekday"),
    )
    pivoted = crosstab(
        visits, keys, "weekday", F.count("weekday"), range(len(weekdays))
    )
    return pivoted.toDF(*keys, *weekdays).withColumn(
        "all_days", row_sum(map(F.zeroifnull, weekdays))
    )


def approx_customers_served(fact: DataFrame, rule: ExclusionRule = FLEET) -> DataFrame:
    """Estimate distinct customers per terminal and month, with subtotals and a grand total.

    One HyperLogLog sketch is built per cell and merged for the totals, so customer ids are never shuffled.
    """
    keys = ["terminal_name", "month_start"]
    sketches = (
        fact.filter(rule.keeps())
        .groupBy("terminal_name", month_start("sale_date").alias("month_start"))
        .agg(
            F.sum("loadings").alias("fact_rows"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    grains = {
        "cell": keys,
        "terminal": ["terminal_name"],
        "month": ["month_start"],
        "all": [],
    }
    return (
        expand_to_grains(sketches, grains)
        .groupBy("grain", *keys)
        .agg(
            sum_or_zero("fact_rows").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_served"
            ),
        )
    )
