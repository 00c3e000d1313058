"""Daily and hourly means, computed with exact decimal arithmetic and rounded half to even at two places."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import (
    exact_sum,
    to_exact_sum_term,
    merge_exact_sums,
    rounded_mean,
    subtract_exact_sums,
)
from fieldmetrics.functions.dates import hour_start, month_start, parse_date
from fieldmetrics.plans.sensors.readings import (
    CHANNELS,
    TEMPERATURES,
    nullify_non_finite,
    filter_valid_times,
)

# Partial aggregates stored per hour so that later readings can be merged incrementally.
HOURLY_SUMS = ("readings", "min1", "max1", "min2", "max2", *TEMPERATURES)


def daily_mean(
    readings: DataFrame, keys: Sequence[str] = ("site",), skip_nulls: bool = False
) -> DataFrame:
    """Compute both channels' means per key and ``reading_date``, grouping invalid dates under null.

    A channel's mean is null on days with a missing reading, unless ``skip_nulls`` is set. Rows
    are pre-aggregated by date string, so dates are parsed once per group rather than once per reading.
    """
    by_date_text = (
        nullify_non_finite(readings)
        .groupBy(*keys, "date_text")
        .agg(F.count("*").alias("readings"), *_exact_sum_aggregates())
    )
    by_date = by_date_text.groupBy(
        *keys, parse_date("date_text").alias("reading_date")
    ).agg(
        F.sum("readings").alias("readings"),
        *[merge_exact_sums(name).alias(name) for name in TEMPERATURES],
    )

    def compute_mean(name: str) -> Column:
        is_complete = F.col(name)["values"] == F.col("readings")
        return (
            rounded_mean(name)
            if skip_nulls
            else F.when(is_complete, rounded_mean(name))
        )

    return by_date.withColumns({name: compute_mean(name) for name in TEMPERATURES})


def sensor_daily_mean(readings: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute daily means per site and raw ``month_text`` value."""
    return daily_mean(readings, ["site", "month_text"], skip_nulls)


def sensor_complete_daily_mean(readings: DataFrame) -> DataFrame:
    """Compute daily means over rows with no missing values, so both channels cover the same readings."""
    return sensor_daily_mean(nullify_non_finite(readings).dropna())


def site_days(readings: DataFrame) -> DataFrame:
    """Return one row of means per site and valid date, the input to all daily series."""
    return daily_mean(readings).dropna(subset="reading_date")


def sensor_hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute each site's temperature profile by month and hour of day, over rows that have both channels."""
    channel1, channel2 = TEMPERATURES
    keys = ["site", "month_start", "hour_of_day"]
    reading_time = F.col("reading_time")
    sums = (
        filter_valid_times(readings)
        .dropna(subset=list(TEMPERATURES))
        .withColumns(
            {
                "month_start": month_start(reading_time.cast("date")),
                "hour_of_day": F.hour(reading_time),
            }
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("readings"),
            *_exact_sum_aggregates(),
            F.count_if(F.col(channel2) > F.col(channel1)).alias("warmer_readings"),
        )
    )
    return sums.withColumn(
        "difference", subtract_exact_sums(channel2, channel1)
    ).select(
        *keys,
        "readings",
        rounded_mean(channel1).alias("mean1"),
        rounded_mean(channel2).alias("mean2"),
        rounded_mean("difference").alias("mean_difference"),
        "warmer_readings",
    )


def hourly_sums(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the count and each channel's min, max and exact sum per key, site and ``reading_time`` hour.

    Each row is a single reading, unless its ``earlier`` struct holds pre-aggregated ``HOURLY_SUMS``.
    """
    partials = {"readings": F.lit(1).cast("bigint")}
    for channel, name in CHANNELS.items():
        partials |= {
            f"min{channel}": F.col(name),
            f"max{channel}": F.col(name),
            name: to_exact_sum_term(name),
        }
    if "earlier" in df.columns:
        partials = {
            name: F.coalesce(f"earlier.{name}", value)
            for name, value in partials.items()
        }
    return merge_hourly_sums(
        df.withColumns({**partials, "hour_start": hour_start("reading_time")}), keys
    )


def merge_hourly_sums(sums: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates from :func:`hourly_sums` that cover disjoint readings of the same hours."""
    return sums.groupBy(*keys, "site", "hour_start").agg(
        F.sum("readings").alias("readings"),
        *_min_max_aggregates(),
        *[merge_exact_sums(name).alias(name) for name in TEMPERATURES],
    )


def with_hourly_means(sums: DataFrame) -> DataFrame:
    """Add ``mean1`` and ``mean2`` to hourly sums."""
    return sums.withColumns(
        {f"mean{channel}": rounded_mean(name) for channel, name in CHANNELS.items()}
    )


def _min_max_aggregates() -> list[Column]:
    return [
        agg_func(f"{prefix}{channel}").alias(f"{prefix}{channel}")
        for channel in CHANNELS
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]


def _exact_sum_aggregates() -> list[Column]:
    return [exact_sum(name).alias(name) for name in TEMPERATURES]
