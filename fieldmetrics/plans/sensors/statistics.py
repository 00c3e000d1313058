"""Inventory and summary statistics of each site's raw readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import approx_percentiles, sample_stddev
from fieldmetrics.functions.dates import parse_date, parse_time
from fieldmetrics.plans.sensors.readings import CHANNELS, nullify_non_finite

# Maps each statistic's column prefix to its report label.
STATISTIC_LABELS = {
    "min": "Minimum",
    "max": "Maximum",
    "mean": "Average",
    "sd": "StandardDeviation",
}


def sensor_inventory(readings_df: DataFrame) -> DataFrame:
    """Count files, rows, daily groups and missing values per site."""
    null_count_cols = {f"missing{channel}": name for channel, name in CHANNELS.items()}
    file_day_counts_df = (
        nullify_non_finite(readings_df)
        .groupBy("site", "source_file", "month_text", "date_text")
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(F.isnull(name)).alias(count_col)
                for count_col, name in null_count_cols.items()
            ],
        )
    )
    return file_day_counts_df.groupBy("site").agg(
        F.count_distinct("source_file").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.count_distinct(F.struct("month_text", parse_date("date_text"))).alias(
            "daily_groups"
        ),
        *[F.sum(count_col).alias(count_col) for count_col in null_count_cols],
    )


def sensor_stats(readings_df: DataFrame) -> DataFrame:
    """Compute each site's reading time range and per-channel min, max, mean and standard deviation."""
    agg_exprs = [
        expr.alias(f"{prefix}{channel}")
        for channel, name in CHANNELS.items()
        for prefix, expr in _channel_aggregates(name).items()
    ]
    return (
        _with_reading_time(readings_df)
        .groupBy("site")
        .agg(*_time_range_aggregates(), *agg_exprs)
    )


def sensor_stats_long(readings_df: DataFrame) -> DataFrame:
    """Compute summary statistics per probe in long format, with non-null value counts."""
    agg_structs = [
        F.struct(
            F.lit(channel).alias("channel"),
            F.lit(STATISTIC_LABELS[prefix]).alias("statistic"),
            expr.alias("stat_value"),
            F.count(name).alias("readings"),
        )
        for channel, name in CHANNELS.items()
        for prefix, expr in _channel_aggregates(name).items()
    ]
    return _aggregate_and_explode_by_site(readings_df, agg_structs)


def approx_sensor_quantiles(readings_df: DataFrame) -> DataFrame:
    """Compute each probe's approximate percentiles, which are robust to occasional error codes."""
    agg_structs = [
        F.struct(
            F.lit(channel).alias("channel"),
            F.count(name).alias("readings"),
            *approx_percentiles(name, [1, 25, 50, 75, 99]),
        )
        for channel, name in CHANNELS.items()
    ]
    return _aggregate_and_explode_by_site(readings_df, agg_structs).filter(
        F.col("readings") > 0
    )


def site_summary(readings_df: DataFrame) -> DataFrame:
    """Compute each site's inventory and statistics, plus the ``values`` counts needed to merge summaries."""
    agg_exprs = [
        expr.alias(f"{prefix}{channel}")
        for channel, name in CHANNELS.items()
        for prefix, expr in {
            **_channel_aggregates(name),
            "values": F.count(name),
        }.items()
    ]
    return (
        _with_reading_time(readings_df)
        .groupBy("site")
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.count("*").alias("row_count"),
            *_time_range_aggregates(),
            *agg_exprs,
        )
    )


def merge_site_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge :func:`site_summary` rows from disjoint sets of files into one row per site.

    Variance is computed from squared deviations around the pooled mean, which avoids the
    catastrophic cancellation of a raw sum of squares.
    """
    site_window = Window.partitionBy("site")
    pooled_means, agg_exprs = {}, []
    for channel in CHANNELS:
        count, mean, stddev = (
            F.col(f"{prefix}{channel}") for prefix in ("values", "mean", "sd")
        )
        pooled_col = f"pooled{channel}"
        pooled_means[pooled_col] = F.try_divide(
            F.sum(count * mean).over(site_window), F.sum(count).over(site_window)
        )
        sq_devs = (count - 1) * F.zeroifnull(stddev) ** 2 + count * (
            mean - F.col(pooled_col)
        ) ** 2
        minimum = F.min(f"min{channel}")
        maximum = F.max(f"max{channel}")
        total = F.sum(count)
        merged_stddev = F.when(
            minimum < maximum, F.sqrt(F.sum(sq_devs) / (total - 1))
        ).when(total > 1, 0.0)
        agg_exprs += [
            minimum.alias(f"min{channel}"),
            maximum.alias(f"max{channel}"),
            F.max(pooled_col).alias(f"mean{channel}"),
            merged_stddev.alias(f"sd{channel}"),
            total.alias(f"values{channel}"),
        ]
    return (
        summaries_df.withColumns(pooled_means)
        .groupBy("site")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            F.min("first_reading").alias("first_reading"),
            F.max("last_reading").alias("last_reading"),
            *agg_exprs,
        )
    )


def _channel_aggregates(name: str) -> dict[str, Column]:
    return {
        "min": F.min(name),
        "max": F.max(name),
        "mean": F.avg(name),
        "sd": sample_stddev(name),
    }


def _with_reading_time(readings_df: DataFrame) -> DataFrame:
    return nullify_non_finite(readings_df).withColumn(
        "reading_time", parse_time("date_time")
    )


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("reading_time").alias("first_reading"),
        F.max("reading_time").alias("last_reading"),
    ]


def _aggregate_and_explode_by_site(
    readings_df: DataFrame, agg_structs: list[Column]
) -> DataFrame:
    """Aggregate by site in a single pass, then explode ``agg_structs`` into rows."""
    aggregated_df = (
        nullify_non_finite(readings_df)
        .groupBy("site")
        .agg(F.array(*agg_structs).alias("entries"))
    )
    return aggregated_df.select("site", F.inline("entries"))
