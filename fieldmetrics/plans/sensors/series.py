"""Chart data, wide-format pivots and correlations for daily temperature series.

Each report takes ``daily_df``, the daily means with one row per site and date.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import pearson_corr
from fieldmetrics.functions.dates import Period
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.operators.ordering import date_ordinal
from fieldmetrics.plans.sensors.readings import CHANNELS, unpivot_channels

# A probe is identified by (site, channel).
Probe = tuple[str, int]

MAIN_SITES = tuple(f"rig_{number}" for number in range(1, 9))
# This probe is shaded, so it measures ambient air temperature.
BASELINE = ("rig_1", 1)
# The length of a measurement campaign, in recorded days.
CAMPAIGN_DAYS = 214


def sensor_series(
    daily_df: DataFrame,
    period: Period | None = None,
    hidden: Collection[str] = (),
    labels: Mapping[Probe, str] | None = None,
) -> DataFrame:
    """Return the temperature chart points within ``period``, excluding the ``hidden`` series.

    A series is named ``<site> Temperature<channel>`` unless overridden in ``labels``. ``ordinal`` is the
    date's rank among all of the site's dates, so it is independent of the period filter.
    """
    default_label = F.concat(
        "site", F.lit(" Temperature"), F.col("channel").cast("string")
    )
    label_overrides = [
        F.when(is_probe(probe), label) for probe, label in (labels or {}).items()
    ]
    numbered_df = daily_df.withColumn("ordinal", date_ordinal("reading_date", ["site"]))
    if period:
        numbered_df = numbered_df.filter(period.holds_date("reading_date"))
    points_df = unpivot_channels(numbered_df, "reading_date", "ordinal").select(
        "site",
        "channel",
        "reading_date",
        F.coalesce(*label_overrides, default_label).alias("series"),
        "ordinal",
        "temperature",
    )
    return points_df.filter(~F.col("series").isin(list(hidden)))


def sensor_date_axis(daily_df: DataFrame) -> DataFrame:
    """Number the distinct reading dates chronologically, with site and reading counts per date."""
    dates_df = daily_df.groupBy("reading_date").agg(
        F.count("*").alias("sites"), F.sum("readings").alias("readings")
    )
    return dates_df.select(date_ordinal("reading_date").alias("ordinal"), "*")


def sensor_wide(daily_df: DataFrame, sites: Sequence[str] = MAIN_SITES) -> DataFrame:
    """Pivot the sites' means to one row per date; ``temp_32`` is the third site's channel 2."""
    return (
        daily_df.filter(F.col("site").isin(*sites))
        .groupBy("reading_date")
        .agg(*_site_pivot_columns(sites))
    )


def sensor_wide_by_position(
    daily_df: DataFrame, sites: Sequence[str] = MAIN_SITES, length: int = CAMPAIGN_DAYS
) -> DataFrame:
    """Pivot each site's first ``length`` recorded days by day number, using the first site's dates.

    This aligns campaigns with different start dates. Shorter campaigns are padded with nulls.
    """
    numbered_df = daily_df.filter(F.col("site").isin(*sites)).withColumn(
        "day_no", date_ordinal("reading_date", ["site"])
    )
    wide_df = numbered_df.groupBy("day_no").agg(
        _pivot_site_value(sites[0], "reading_date").alias("reading_date"),
        *_site_pivot_columns(sites),
    )
    day_numbers_df = daily_df.sparkSession.range(1, length + 1, numPartitions=1)
    return day_numbers_df.select(F.col("id").cast("int").alias("day_no")).join(
        wide_df, "day_no", "left"
    )


def sensor_series_correlation(
    daily_df: DataFrame, baseline: Probe = BASELINE
) -> DataFrame:
    """Correlate each probe's daily means with those of the baseline and of its site's other probe."""
    site, channel = baseline
    baseline_df = daily_df.filter(F.col("site") == site).select(
        "reading_date", F.col(CHANNELS[channel]).alias("baseline")
    )
    joined_df = unpivot_channels(
        lookup_join(daily_df, baseline_df, ["reading_date"], "left"), "baseline"
    )
    return joined_df.groupBy("site", "channel").agg(
        F.regr_count("temperature", "baseline").alias("baseline_days"),
        pearson_corr("temperature", "baseline").alias("baseline_correlation"),
        F.regr_count("temperature", "other_temperature").alias("sibling_days"),
        pearson_corr("temperature", "other_temperature").alias("sibling_correlation"),
    )


def is_probe(probe: Probe) -> Column:
    """Return a predicate matching the probe's site and channel."""
    site, channel = probe
    return (F.col("site") == site) & (F.col("channel") == channel)


def _pivot_site_value(site: str, column: str) -> Column:
    return F.max(F.when(F.col("site") == site, F.col(column)))


def _site_pivot_columns(sites: Sequence[str]) -> list[Column]:
    return [
        _pivot_site_value(site, name).alias(f"temp_{number}{channel}")
        for number, site in enumerate(sites, start=1)
        for channel, name in CHANNELS.items()
    ]
