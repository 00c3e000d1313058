"""Per-reading fault labels, used to exclude faulty readings from charts and means.

Stuck runs and most spikes are detected by comparing neighbouring readings. The remaining readings are
used to fit a baseline for each probe:

* seasonal level: a linear regression of its daily mean on ``weather``, the median of all probes' daily means;
* daily pattern: the median offset of each hour of day from that level, per month.

Sustained deviation from the seasonal level is drift, and the daily pattern detects spikes that have no
close neighbours. Readings are shuffled once, by site and week. Baselines are fitted on one row per probe
and day, so their input is bounded by the date range. See ``faults`` for more sensitive detection that
reports whole intervals.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.aggregates import day_bitmask, approx_median
from fieldmetrics.functions.columns import first_match
from fieldmetrics.functions.dates import month_start, seconds_between, week_start
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.operators.ordering import with_lag_lead_columns
from fieldmetrics.plans.sensors.readings import (
    ERROR_CODES,
    TEMPERATURES,
    unpivot_channels,
    filter_valid_times,
)
from fieldmetrics.session import estimate_num_partitions

_PROBE_KEYS = ("site", "channel")
_READING_COLUMNS = (*_PROBE_KEYS, "reading_time", "temperature")
_READINGS_PER_TASK = 400_000


@dataclass(frozen=True)
class LabelThresholds:
    """Thresholds for labelling a reading as faulty.

    ``spike_spreads`` is measured in median absolute deviations from the daily pattern. The pattern is only
    used for a given month and hour of day if it has at least ``pattern_days`` days of data.
    """

    stuck_readings: int = 6
    spike_degrees: float = 15.0
    spike_spreads: float = 8.0
    pattern_days: int = 7
    neighbour_seconds: int = 2 * 3600
    drift_degrees: float = 7.0
    drift_days: int = 3


def label_readings(
    readings: DataFrame, limits: LabelThresholds = LabelThresholds()
) -> DataFrame:
    """Return one row per distinct probe, valid timestamp and temperature, with a nullable ``fault`` label.

    The first matching label applies. ``stuck`` marks a long run of identical values. ``spike`` marks an
    error code or a value far above or below both neighbours; a reading without two close neighbours is
    compared with the probe's expected value for that hour instead. ``drift`` marks consecutive days whose
    means all deviate far from the probe's seasonal level in the same direction.
    """
    return storage.materialize_with_cleanup(
        readings.sparkSession, partial(_compute_fault_labels, readings, limits)
    )


def _compute_fault_labels(readings: DataFrame, limits: LabelThresholds) -> DataFrame:
    num_partitions = estimate_num_partitions(
        readings.sparkSession, readings.count(), _READINGS_PER_TASK
    )
    neighbour_labelled = _label_by_neighbours(readings, limits, num_partitions)
    days = _with_seasonal_level(
        storage.materialize(
            _aggregate_probe_days(neighbour_labelled.filter(F.isnull("fault")))
        ),
        limits,
        num_partitions,
    )
    labelled = _with_drift_labels(neighbour_labelled, days)

    # Only isolated readings are compared with the daily pattern, so the rest skip this join.
    daily_pattern = _with_daily_pattern(_explode_hours(days), limits).filter(
        "has_lone_readings"
    )
    is_outlier = F.abs(F.col("temperature") - F.col("usual")) > F.col("tolerance")
    isolated = lookup_join(
        labelled.filter("is_alone"),
        daily_pattern,
        [*_PROBE_KEYS, "date", "hour"],
        "left",
    ).select(
        *_READING_COLUMNS,
        F.coalesce("fault", F.when(is_outlier, "spike")).alias("fault"),
    )
    return (
        labelled.filter("NOT is_alone")
        .select(*_READING_COLUMNS, "fault")
        .union(isolated)
    )


def _label_by_neighbours(
    readings: DataFrame, limits: LabelThresholds, num_partitions: int
) -> DataFrame:
    """Deduplicate each probe's readings and set ``fault`` by comparing each with its neighbours."""
    date = F.col("reading_time").cast("date")
    # Shuffle before unpivoting so both channels share a row. Weekly buckets leave few readings at a boundary.
    with_week = filter_valid_times(readings).select(
        "site", "reading_time", *TEMPERATURES, week_start(date).alias("week")
    )
    unpivoted = unpivot_channels(
        with_week.repartition(num_partitions, "site", "week"), "reading_time", "week"
    )
    deduplicated = (
        unpivoted.dropna(subset="temperature")
        .select(*_READING_COLUMNS, "week")
        .distinct()
    )
    build_columns = partial(_neighbour_fault_columns, limits)
    max_offset = max(limits.stuck_readings - 1, 1)
    return with_lag_lead_columns(
        deduplicated,
        build_columns,
        max_offset,
        _PROBE_KEYS,
        "week",
        _READING_COLUMNS[2:],
    ).withColumns(
        {"month": month_start(date), "date": date, "hour": F.hour("reading_time")}
    )


def _neighbour_fault_columns(
    limits: LabelThresholds, in_time: WindowSpec
) -> dict[str, Column]:
    temperature = F.col("temperature")
    reading_time = F.col("reading_time")

    def value_at(column: Column, offset: int) -> Column:
        return F.lead(column, offset).over(in_time)

    def count_consecutive_equal(direction: int) -> Column:
        offsets = range(1, limits.stuck_readings)
        run_lengths = [
            F.when(~value_at(temperature, n * direction).eqNullSafe(temperature), n - 1)
            for n in offsets
        ]
        return F.coalesce(*run_lengths, F.lit(len(offsets)))

    gaps = seconds_between(value_at(reading_time, -1), reading_time), seconds_between(
        reading_time, value_at(reading_time, 1)
    )
    has_neighbours = (gaps[0] <= limits.neighbour_seconds) & (
        gaps[1] <= limits.neighbour_seconds
    )
    deltas = [temperature - value_at(temperature, offset) for offset in (-1, 1)]
    is_outlier = (F.least(*deltas) > limits.spike_degrees) | (
        F.greatest(*deltas) < -limits.spike_degrees
    )
    fault_conditions = {
        "stuck": count_consecutive_equal(-1) + 1 + count_consecutive_equal(1)
        >= limits.stuck_readings,
        "spike": temperature.isin(*ERROR_CODES) | has_neighbours & is_outlier,
    }
    return {
        "fault": first_match(fault_conditions),
        "is_alone": ~has_neighbours.eqNullSafe(True),
    }


def _aggregate_probe_days(values: DataFrame) -> DataFrame:
    """Compute the ``mean``, 24 ``hour_means`` and ``lone_hours`` bitmask per probe and date."""
    hour_means = [
        F.avg(F.when(F.col("hour") == hour, F.col("temperature"))) for hour in range(24)
    ]
    return values.groupBy(*_PROBE_KEYS, "date").agg(
        F.avg("temperature").alias("mean"),
        F.array(*hour_means).alias("hour_means"),
        F.expr("bit_or(shiftleft(int(is_alone), hour)) AS lone_hours"),
    )


def _explode_hours(days: DataFrame) -> DataFrame:
    """Return one row per hour that has readings, with its hourly ``mean`` and daily ``level``."""
    hours = days.drop("mean").select(
        "*", F.posexplode("hour_means").alias("hour", "mean")
    )
    has_isolated = (F.bit_get("lone_hours", "hour") == 1).alias("has_lone_readings")
    return hours.filter(F.isnotnull("mean")).select(
        *_PROBE_KEYS, "date", "hour", "mean", "level", has_isolated
    )


def _with_drift_labels(values: DataFrame, days: DataFrame) -> DataFrame:
    """Mark unlabelled readings on drifting days as ``drift``. The day bitmasks can usually be broadcast."""
    by_month = days.filter("is_drifting").groupBy(
        *_PROBE_KEYS, month_start("date").alias("month")
    )
    drift_masks = storage.materialize(
        by_month.agg(day_bitmask("date").alias("drift_days"))
    )
    is_drifting = F.bit_get("drift_days", F.dayofmonth("date") - 1) == 1
    return lookup_join(values, drift_masks, [*_PROBE_KEYS, "month"], "left").withColumn(
        "fault", F.coalesce("fault", F.when(is_drifting, "drift"))
    )


def _with_seasonal_level(
    days: DataFrame, limits: LabelThresholds, num_partitions: int
) -> DataFrame:
    """Add the daily ``level`` fitted by each probe's regression, and an ``is_drifting`` flag."""
    weather = storage.materialize(
        days.groupBy("date").agg(approx_median("mean").alias("weather"))
    )

    probe_window = Window.partitionBy(*_PROBE_KEYS)
    slope = F.zeroifnull(F.regr_slope("mean", "weather").over(probe_window))
    level = F.avg("mean").over(probe_window) + slope * (
        F.col("weather") - F.avg("weather").over(probe_window)
    )
    residual = F.col("mean") - F.col("level")
    drift_sign = F.when(
        F.abs(residual) > limits.drift_degrees, F.signum(residual).cast("int")
    )
    # Gaps and islands: date minus row number is constant across consecutive dates with the same sign.
    run_id = F.date_sub(
        "date",
        F.row_number().over(Window.partitionBy(*_PROBE_KEYS, "side").orderBy("date")),
    )
    is_long_run = (
        F.count("side").over(Window.partitionBy(*_PROBE_KEYS, "side", "spell"))
        >= limits.drift_days
    )
    return (
        lookup_join(days, weather, ["date"])
        .repartition(num_partitions, *_PROBE_KEYS)
        .withColumn("level", level)
        .withColumn("side", drift_sign)
        .withColumn("spell", run_id)
        .select(*days.columns, "level", is_long_run.alias("is_drifting"))
    )


def _with_daily_pattern(hours: DataFrame, limits: LabelThresholds) -> DataFrame:
    """Add each hour's expected temperature (``usual``) and its ``tolerance``, both based on medians."""
    month_hour_window = Window.partitionBy(
        *_PROBE_KEYS, month_start(F.col("date")), "hour"
    )
    expected = F.col("level") + F.median(F.col("mean") - F.col("level")).over(
        month_hour_window
    )
    median_abs_deviation = F.median(F.abs(F.col("mean") - F.col("usual"))).over(
        month_hour_window
    )
    tolerance = F.greatest(
        limits.spike_spreads * median_abs_deviation, F.lit(limits.spike_degrees)
    )
    has_enough_days = F.count("*").over(month_hour_window) >= limits.pattern_days
    return hours.withColumn("usual", expected).withColumn(
        "tolerance", F.when(has_enough_days, tolerance)
    )
