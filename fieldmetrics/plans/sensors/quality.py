"""Data quality checks for invalid rows, overlapping files and gaps, and imputation of missing readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import varies
from fieldmetrics.functions.columns import all_of, first_match
from fieldmetrics.functions.dates import parse_time, seconds_between, time_slot
from fieldmetrics.functions.numbers import finite_or_null
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.plans.sensors.readings import (
    CHANNELS,
    ERROR_CODES,
    TEMPERATURES,
    nullify_non_finite,
    unpivot_channels,
    other_channel,
    filter_valid_times,
)

QUALITY_STATUSES = ("bad_time", "bad_date", "incomplete", "clean")
MAX_GAP_SECONDS = 6 * 3600


def classify_readings(readings: DataFrame) -> DataFrame:
    """Add the parsed ``reading_time`` and a ``verdict`` with the first match in :data:`QUALITY_STATUSES`."""
    status = first_match(
        {
            "bad_time": F.isnull("reading_time"),
            "bad_date": ~F.col("date_text").eqNullSafe(
                F.substring_index("date_time", " ", 1)
            ),
            "incomplete": ~all_of(
                finite_or_null(name).isNotNull() for name in TEMPERATURES
            ),
        },
        otherwise="clean",
    )
    return readings.withColumn("reading_time", parse_time("date_time")).withColumn(
        "verdict", status
    )


def file_faults(classified: DataFrame) -> DataFrame:
    """Count each file's rows by quality status, and those sharing a timestamp with another file of the site.

    The overlap is computed by subtracting rows whose timestamp is unique to one file. Aggregating by
    timestamp already identifies that file, which avoids a join back to the readings.
    """
    file_keys = ["site", "source_file"]
    counts = classified.groupBy(*file_keys).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(F.col("verdict") == status).alias(status)
            for status in QUALITY_STATUSES
        ],
    )
    non_overlap_counts = (
        classified.dropna(subset="reading_time")
        .groupBy("site", "reading_time")
        .agg(
            F.min("source_file").alias("source_file"),
            F.when(~varies("source_file"), F.count("*")).alias("unshared"),
        )
        .groupBy(*file_keys)
        .agg(F.sum("unshared").alias("unshared"))
    )
    overlap_count = F.col("row_count") - F.col("bad_time") - F.zeroifnull("unshared")
    return counts.join(non_overlap_counts, file_keys, "left").select(
        *counts.columns, overlap_count.alias("overlapping")
    )


def sensor_gaps(readings: DataFrame, longest: int = MAX_GAP_SECONDS) -> DataFrame:
    """Find gaps of more than ``longest`` seconds between consecutive readings of a probe.

    Such a gap can't fit inside a time bucket of that length, so only each bucket's first and last reading
    are needed. This limits a probe's window partition to a few rows per day, regardless of sampling rate.
    """
    channel_bounds = []
    for channel, name in CHANNELS.items():
        reading_time = F.when(F.col(name).isNotNull(), F.col("reading_time"))
        channel_bounds.append(
            F.struct(
                F.lit(channel).alias("channel"),
                F.min(reading_time).alias("first"),
                F.max(reading_time).alias("last"),
            )
        )
    buckets = (
        filter_valid_times(readings)
        .groupBy("site", time_slot("reading_time", longest))
        .agg(F.array(*channel_bounds).alias("spans"))
        .select("site", F.inline("spans"))
        .dropna(subset="first")
    )
    gaps = buckets.select(
        "site",
        "channel",
        F.lag("last")
        .over(Window.partitionBy("site", "channel").orderBy("first"))
        .alias("gap_start"),
        F.col("first").alias("gap_end"),
    ).withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    return gaps.filter(F.col("gap_seconds") > longest)


def sensor_channel_fill(readings: DataFrame) -> DataFrame:
    """Impute each missing temperature from the valid reading of the site's other probe.

    Each channel is regressed on the other per site by least squares, using rows where neither is
    missing or an error code. The estimate is null if the predictor is constant.
    """
    readings = nullify_non_finite(readings)
    regressions = []
    for channel, target in CHANNELS.items():
        predictor = CHANNELS[other_channel(channel)]
        regressions.append(
            F.struct(
                F.lit(channel).alias("channel"),
                F.count("*").alias("training_rows"),
                F.when(varies(predictor), F.regr_slope(target, predictor)).alias(
                    "slope"
                ),
                F.regr_intercept(target, predictor).alias("intercept"),
            )
        )
    coefficients = (
        readings.filter(
            all_of(~F.col(name).isin(*ERROR_CODES) for name in TEMPERATURES)
        )
        .groupBy("site")
        .agg(F.array(*regressions).alias("lines"))
        .select("site", F.inline("lines"))
    )
    other_temperature = F.col("other_temperature")
    missing_readings = unpivot_channels(readings, "source_file", "date_time").filter(
        F.isnull("temperature") & ~other_temperature.isin(*ERROR_CODES)
    )
    return lookup_join(
        missing_readings, coefficients, ["site", "channel"], "left"
    ).select(
        "site",
        "source_file",
        "date_time",
        "channel",
        other_temperature,
        F.zeroifnull("training_rows").alias("training_rows"),
        (F.col("intercept") + F.col("slope") * other_temperature).alias("estimate"),
    )
