"""Detect spikes, stuck intervals and drift against each probe's fitted baseline.

Readings are aggregated to one row per probe and hour, so the input to each fit is bounded by
the date range. The baseline has three components, based on medians to make it robust to the
faults being detected:

* a *profile*: the offset of each hour of day from the daily level, per month;
* a *level*: the rolling median of the surrounding hours after subtracting the profile;
* a *gain* and *offset*: a linear fit of the daily level to the weather and season shared by all probes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.aggregates import approx_median
from fieldmetrics.functions.dates import hour_start, month_start
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.operators.ordering import sum_to_date
from fieldmetrics.operators.reshape import union_by_name
from fieldmetrics.plans.sensors.readings import (
    ERROR_CODES,
    TEMPERATURES,
    unpivot_channels,
    filter_valid_times,
)
from fieldmetrics.session import estimate_num_partitions

_PROBE_KEYS = ("site", "channel")
# Each task sorts its hourly rows several times, and an input row yields at most two hourly rows.
_READINGS_PER_TASK = 100_000
# Number of hourly rows on each side of the current row in the rolling median.
_LEVEL_WINDOW_RADIUS = 4
# Minimum number of probes for a healthy majority when one drifts.
_MIN_CONSENSUS_PROBES = 3
# Scale factors from median and mean absolute error to standard deviation, assuming normal errors.
_MEDIAN_ERROR_TO_SIGMA = 1.4826
_MEAN_ERROR_TO_SIGMA = 1.2533


@dataclass(frozen=True)
class FaultThresholds:
    """Fault detection thresholds. The ``*_degrees`` fields are lower bounds on the fitted tolerances."""

    spike_sigmas: float = 8.0
    spike_degrees: float = 6.0
    stuck_hours: int = 6
    drift_sigmas: float = 5.0
    drift_degrees: float = 2.0
    drift_days: int = 7
    calibration_days: int = 28


def detect_fault_intervals(
    readings: DataFrame,
    limits: FaultThresholds = FaultThresholds(),
    witnesses: DataFrame | None = None,
) -> DataFrame:
    """Return one row per fault with its probe, interval, reading count, and observed and expected temperature.

    A ``spike`` is an error code or a single value far from the expected value for its hour. A probe
    is ``stuck`` while its readings are constant for whole hours. ``drift`` is a sustained one-sided
    deviation of its daily level from the value predicted by its calibration period and the shared weather.
    With only two probes, drift can't be attributed to either, so both are reported as ``disagreement``.

    ``witnesses`` are reference readings from other sites, used to estimate the weather but not reported on.
    """
    return storage.materialize_with_cleanup(
        readings.sparkSession,
        partial(_compute_fault_intervals, readings, limits, witnesses),
    )


def _compute_fault_intervals(
    readings: DataFrame, limits: FaultThresholds, witnesses: DataFrame | None
) -> DataFrame:
    values = _unpivot_probe_values(_with_hour(readings))
    hours = storage.materialize(_aggregate_probe_hours(readings, limits))
    days = _compute_daily_levels(hours).withColumn("is_witness", F.lit(False))
    if witnesses is not None:
        reference_days = _compute_daily_levels(
            _aggregate_probe_hours(witnesses, limits)
        )
        days = days.unionByName(
            reference_days.join(
                hours.select("site").distinct(), "site", "left_anti"
            ).withColumn("is_witness", F.lit(True))
        )
    faults_by_type = {
        "spike": _detect_spikes(values, hours, limits),
        "stuck": _aggregate_runs(hours.filter("is_stuck"), "spell"),
    }
    drift_intervals = storage.materialize(
        _detect_drift(storage.materialize(days), limits)
    )
    faults_by_type |= {
        "drift": drift_intervals.filter("is_decided"),
        "disagreement": drift_intervals.filter("NOT is_decided"),
    }
    return union_by_name(
        intervals.select(
            *_PROBE_KEYS,
            F.lit(fault_type).alias("fault"),
            "start_time",
            "end_time",
            "readings",
            F.round("observed", 2).alias("observed"),
            F.round("expected", 2).alias("expected"),
        )
        for fault_type, intervals in faults_by_type.items()
    )


def _with_hour(readings: DataFrame) -> DataFrame:
    hour = hour_start("reading_time").alias("hour")
    return filter_valid_times(readings).select(
        "site", "reading_time", hour, *TEMPERATURES
    )


def _unpivot_probe_values(rows: DataFrame) -> DataFrame:
    return unpivot_channels(rows, "reading_time", "hour").dropna(subset="temperature")


def _aggregate_probe_hours(readings: DataFrame, limits: FaultThresholds) -> DataFrame:
    """Aggregate per probe and hour, scaling the partitions for aggregation and fitting with the input size."""
    num_partitions = estimate_num_partitions(
        readings.sparkSession, readings.count(), _READINGS_PER_TASK
    )
    values = _unpivot_probe_values(
        _with_hour(readings).repartition(num_partitions, "site", "hour")
    )
    hours = _hourly(values).repartition(num_partitions, *_PROBE_KEYS)
    return _with_expected_mean(_with_stuck_intervals(hours, limits))


def _hourly(values: DataFrame) -> DataFrame:
    is_error_code = F.col("temperature").isin(*ERROR_CODES)
    return values.groupBy(*_PROBE_KEYS, "hour").agg(
        F.min("reading_time").alias("start_time"),
        F.max("reading_time").alias("end_time"),
        F.count("*").alias("readings"),
        F.bool_or(is_error_code).alias("has_code"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
        F.avg(F.when(~is_error_code, F.col("temperature"))).alias("observed"),
    )


def _with_stuck_intervals(hours: DataFrame, limits: FaultThresholds) -> DataFrame:
    """Flag hours in constant-value runs of at least ``stuck_hours``, using only time-ordered windows."""
    constant_value = F.when(
        (F.col("low") == F.col("high")) & ~F.col("has_code"), F.col("low")
    )
    time_window = Window.partitionBy(*_PROBE_KEYS).orderBy("hour")
    max_offset = limits.stuck_hours - 1
    return (
        _with_run_ids(hours, constant_value, "hour", "spell")
        .withColumn(
            "is_stuck",
            F.lag("spell", max_offset).over(time_window).eqNullSafe(F.col("spell")),
        )
        .withColumn(
            "is_stuck", F.max("is_stuck").over(time_window.rowsBetween(0, max_offset))
        )
    )


def _with_expected_mean(hours: DataFrame) -> DataFrame:
    """Add each hour's ``adjusted`` mean (observed minus profile) and its ``expected`` mean."""
    date = F.col("hour").cast("date")
    valid_mean = F.when(~F.col("is_stuck"), F.col("observed"))
    month_hour_window = Window.partitionBy(
        *_PROBE_KEYS, month_start(date), F.hour("hour")
    )
    time_window = Window.partitionBy(*_PROBE_KEYS).orderBy("hour")
    window_values = [
        F.lag("adjusted", offset).over(time_window)
        for offset in range(-_LEVEL_WINDOW_RADIUS, _LEVEL_WINDOW_RADIUS + 1)
    ]
    rolling_median = F.get("nearby", F.shiftright(F.size("nearby"), 1))
    return (
        hours.withColumn(
            "swing",
            valid_mean - F.avg(valid_mean).over(Window.partitionBy(*_PROBE_KEYS, date)),
        )
        .withColumn("profile", F.median("swing").over(month_hour_window))
        .withColumn("adjusted", valid_mean - F.col("profile"))
        .withColumn("nearby", F.sort_array(F.array_compact(F.array(*window_values))))
        .withColumn("expected", rolling_median + F.col("profile"))
        .drop("swing", "profile", "nearby")
    )


def _detect_spikes(
    values: DataFrame, hours: DataFrame, limits: FaultThresholds
) -> DataFrame:
    """Detect spikes, checking individual readings only in the few hours with error codes or extreme values."""
    expected = F.col("expected")
    max_deviation = F.when(
        ~F.col("is_stuck"),
        F.greatest(F.col("high") - expected, expected - F.col("low")),
    )
    # Clip deviations so that the spikes themselves don't inflate the tolerance.
    mean_error = F.avg(
        F.when(
            max_deviation.isNotNull(),
            F.least(max_deviation, F.lit(limits.spike_degrees)),
        )
    )
    tolerance = F.greatest(
        limits.spike_sigmas * _MEAN_ERROR_TO_SIGMA * mean_error,
        F.lit(limits.spike_degrees),
    )
    tolerances = hours.groupBy(*_PROBE_KEYS).agg(tolerance.alias("tolerance"))
    candidate_hours = hours.filter(
        F.col("has_code") | (max_deviation > limits.spike_degrees)
    )
    candidates_with_tolerance = storage.materialize(
        lookup_join(candidate_hours, tolerances, _PROBE_KEYS).select(
            *_PROBE_KEYS, "hour", "expected", "tolerance"
        )
    )
    observed = F.col("temperature")
    return (
        values.join(candidates_with_tolerance, [*_PROBE_KEYS, "hour"])
        .filter(
            observed.isin(*ERROR_CODES)
            | (F.abs(observed - expected) > F.col("tolerance"))
        )
        .groupBy(
            *_PROBE_KEYS,
            F.col("reading_time").alias("start_time"),
            observed.alias("observed"),
            expected,
        )
        .agg(F.count("*").alias("readings"))
        .withColumn("end_time", F.col("start_time"))
    )


def _detect_drift(days: DataFrame, limits: FaultThresholds) -> DataFrame:
    """Find runs of days that deviate in one direction, and flag whether enough probes confirm each run."""
    weather = _estimate_shared_weather(days, limits)
    has_quorum = F.col("probes") >= _MIN_CONSENSUS_PROBES
    # With two probes the weather estimate is their midpoint, so each residual is half their difference.
    deviation = F.abs("excess") * F.when(has_quorum, 1).otherwise(2)
    exceeds_tolerance = deviation > _drift_tolerance(limits)
    residuals = _with_residuals(
        days.filter("NOT is_witness"), weather, limits
    ).withColumns(
        {"expected": F.col("observed") - F.col("excess"), "is_decided": has_quorum}
    )
    runs = _with_run_ids(
        residuals, F.when(exceeds_tolerance, F.signum("excess")), "date", "spell"
    ).filter(exceeds_tolerance)
    has_quorum_on_most_days = (2 * F.count_if("is_decided") > F.count("*")).alias(
        "is_decided"
    )
    return _aggregate_runs(runs, "spell", has_quorum_on_most_days).filter(
        F.col("length") >= limits.drift_days
    )


def _estimate_shared_weather(days: DataFrame, limits: FaultThresholds) -> DataFrame:
    """Estimate the daily ``weather`` signal shared by all probes and its day-over-day ``weather_step``.

    A cumulative sum of median daily changes avoids jumps when probes are added or removed, but
    accumulates error. That error appears as a residual common to all probes, which is added back.
    """
    initial_estimate = (
        days.groupBy("date")
        .agg(approx_median("step").alias("weather_step"))
        .withColumn("weather", F.zeroifnull(sum_to_date("weather_step", "date")))
    )
    implied_weather = F.col("weather") + F.try_divide("excess", "gain")
    return (
        _with_residuals(days, initial_estimate, limits)
        .groupBy("date", "weather_step")
        .agg(
            approx_median(implied_weather).alias("weather"),
            F.count(implied_weather).alias("probes"),
        )
    )


def _compute_daily_levels(hours: DataFrame) -> DataFrame:
    """Compute each probe's daily ``observed`` level and its day-over-day change (``step``)."""
    time_window = Window.partitionBy(*_PROBE_KEYS).orderBy("date")
    is_consecutive_day = F.datediff("date", F.lag("date").over(time_window)) == 1
    return (
        hours.dropna(subset="adjusted")
        .groupBy(F.col("hour").cast("date").alias("date"), *_PROBE_KEYS)
        .agg(
            *_interval_aggregates(),
            F.median("adjusted").alias("observed"),
            F.count("*").alias("hours"),
        )
        .withColumn(
            "step",
            F.when(
                is_consecutive_day,
                F.col("observed") - F.lag("observed").over(time_window),
            ),
        )
    )


def _with_residuals(
    days: DataFrame, weather: DataFrame, limits: FaultThresholds
) -> DataFrame:
    """Regress each probe's level on the weather and add the residual (``excess``) and noise (``sigma``).

    The gain is fitted to day-over-day changes, which slow drift barely affects, then refitted without
    recalibration jumps. The offset is estimated from the probe's initial calibration period. Noise is
    scaled up for days with fewer hours of data than the probe's median.
    """
    probe_window = Window.partitionBy(*_PROBE_KEYS)
    step_error = F.abs(F.col("step") - F.col("gain") * F.col("weather_step"))
    sigma = _MEDIAN_ERROR_TO_SIGMA * F.median(step_error).over(probe_window)
    inlier_step = F.when(step_error <= _drift_tolerance(limits), F.col("step"))
    fitted = (
        lookup_join(days, weather, ["date"])
        .withColumn("day_no", F.row_number().over(probe_window.orderBy("date")))
        .withColumn("gain", F.regr_slope("step", "weather_step").over(probe_window))
        .withColumn("sigma", sigma)
        .withColumn(
            "gain", F.regr_slope(inlier_step, "weather_step").over(probe_window)
        )
    )
    offset = F.col("observed") - F.col("gain") * F.col("weather")
    baseline_offset = F.median(
        F.when(F.col("day_no") <= limits.calibration_days, offset)
    ).over(probe_window)
    sparsity_factor = F.sqrt(
        F.greatest(F.median("hours").over(probe_window) / F.col("hours"), F.lit(1.0))
    )
    return fitted.withColumns(
        {"excess": offset - baseline_offset, "sigma": sigma * sparsity_factor}
    )


def _drift_tolerance(limits: FaultThresholds) -> Column:
    return F.greatest(limits.drift_sigmas * F.col("sigma"), F.lit(limits.drift_degrees))


def _with_run_ids(rows: DataFrame, value: Column, order: str, name: str) -> DataFrame:
    """Assign an id to each run of consecutive equal values per probe. Each null forms its own run."""
    matches_previous = value == F.lag(value).over(
        Window.partitionBy(*_PROBE_KEYS).orderBy(order)
    )
    with_start_flag = rows.withColumn(name, F.when(matches_previous, 0).otherwise(1))
    return with_start_flag.withColumn(name, sum_to_date(name, order, _PROBE_KEYS))


def _aggregate_runs(rows: DataFrame, run: str, *extra: Column) -> DataFrame:
    return rows.groupBy(*_PROBE_KEYS, run).agg(
        *extra,
        *_interval_aggregates(),
        F.count("*").alias("length"),
        F.avg("observed").alias("observed"),
        F.avg("expected").alias("expected"),
    )


def _interval_aggregates() -> Sequence[Column]:
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("readings").alias("readings"),
    ]
