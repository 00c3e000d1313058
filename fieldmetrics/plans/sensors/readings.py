"""Shared transformations for raw sensor readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import parse_time, parse_time_as
from fieldmetrics.functions.numbers import finite_or_null

CHANNELS = {1: "temperature1", 2: "temperature2"}
TEMPERATURES = tuple(CHANNELS.values())
# Sentinel values a probe reports when disconnected and just after power-on, respectively.
ERROR_CODES = (-127.0, 85.0)


def other_channel(channel: int) -> int:
    """Return the channel number of the site's other probe."""
    return 3 - channel


def nullify_non_finite(readings_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite temperatures with null."""
    return readings_df.withColumns(
        {name: finite_or_null(name) for name in TEMPERATURES}
    )


def with_iso_times(readings_df: DataFrame, pattern: str) -> DataFrame:
    """Convert ``date_time`` and ``date_text`` to ISO format where ``date_time`` matches ``pattern``."""
    timestamp = parse_time_as("date_time", pattern)
    return readings_df.withColumns(
        {
            "date_time": F.coalesce(timestamp.cast("string"), "date_time"),
            "date_text": F.coalesce(timestamp.cast("date").cast("string"), "date_text"),
        }
    )


def filter_valid_times(readings_df: DataFrame) -> DataFrame:
    """Add ``reading_time``, drop rows with unparseable timestamps and nullify non-finite temperatures."""
    # The explode blocks predicate pushdown, which would parse each timestamp twice.
    parsed_time = F.explode(F.array(parse_time("date_time")))
    return (
        nullify_non_finite(readings_df)
        .withColumn("reading_time", parsed_time)
        .dropna(subset="reading_time")
    )


def unpivot_channels(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one row per channel, with ``site``, ``channel``, ``temperature`` and ``other_temperature``."""
    channel_structs = [
        F.struct(
            F.lit(channel).alias("channel"),
            F.col(name).alias("temperature"),
            F.col(CHANNELS[other_channel(channel)]).alias("other_temperature"),
        )
        for channel, name in CHANNELS.items()
    ]
    return df.select("site", *passthrough_cols, F.inline(F.array(*channel_structs)))
