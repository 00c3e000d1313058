"""Aggregate functions with the null handling and rounding rules shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ColumnOrName, as_column, row_sum
from fieldmetrics.functions.numbers import finite_or_null

# Values below this magnitude can be summed as hundredths without bigint overflow in any realistic group.
_FAST_PATH_MAX_MAGNITUDE = 1e4
# Multiples of this unit sum exactly as doubles, up to about 1e23.
_LARGE_UNIT = float(1 << 24)
_EXACT_SUM_FIELDS = {
    "values": "bigint",
    "hundredths": "bigint",
    "fraction": "decimal(36,24)",
    "tiny": "double",
    "large": "double",
}
EXACT_SUM_TYPE = f"struct<{', '.join(f'{part} {data_type}' for part, data_type in _EXACT_SUM_FIELDS.items())}>"


def distinct_count(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact distinct count, treating null as a value."""
    value = as_column(value)
    where = F.lit(True) if where is None else where
    has_null = F.count_if(where & value.isNull()) > 0
    return F.count_distinct(F.when(where, value)) + has_null.cast("bigint")


def day_bitmask(date: ColumnOrName) -> Column:
    """Return a bitmask with one bit set for each day of the month present in the group."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth(date) - 1))


def count_distinct_days_in_month(date: ColumnOrName) -> Column:
    """Count the distinct dates in a group. All dates must fall in the same month."""
    return F.bit_count(day_bitmask(date)).cast("bigint")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*columns: ColumnOrName, skip_nulls: bool = False) -> Column:
    """Sum all values across the given columns, returning 0 for empty input.

    Any null makes the result null, unless ``skip_nulls`` is set, which treats nulls as 0.
    """
    if skip_nulls:
        return row_sum(sum_or_zero(column) for column in columns)
    row_total = row_sum(columns)
    return F.when(F.count(row_total) == F.count("*"), sum_or_zero(row_total))


def approx_median(value: ColumnOrName) -> Column:
    """Approximate the median with a mergeable sketch, averaging the two middle values to avoid bias."""
    middle_values = F.percentile_approx(value, [0.4999, 0.5001])
    return (middle_values[0] + middle_values[1]) / 2


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct non-null values; null if it has none."""
    return F.min(value) < F.max(value)


def sample_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return F.when(varies(value), F.stddev_samp(value)).when(F.count(value) > 1, 0.0)


def pearson_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows where both values are non-null; null if either is constant."""
    x, y = as_column(x), as_column(y)
    both_not_null = x.isNotNull() & y.isNotNull()
    denominator = F.sqrt(F.regr_sxx(x, y)) * F.sqrt(F.regr_syy(x, y))
    is_defined = varies(F.when(both_not_null, x)) & varies(F.when(both_not_null, y))
    return F.when(is_defined, F.try_divide(F.regr_sxy(x, y), denominator))


def approx_percentiles(value: ColumnOrName, percentiles: Sequence[int]) -> list[Column]:
    """Return percentile columns such as ``p50`` from one mergeable sketch, with at most 0.1% rank error."""
    quantiles = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], 1000
    )
    return [
        quantiles[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]


def exact_sum(value: ColumnOrName) -> Column:
    """Sum finite doubles by their decimal representation, returning a struct of partial sums.

    Most readings have two decimal places and are summed as integer ``hundredths``. Other values are
    split losslessly into a ``large`` multiple of a power of two, an integer part added to the hundredths,
    and a ``fraction`` with 24 decimal places. Values below that precision go in ``tiny`` and only break
    rounding ties.
    """
    hundredths, fraction, tiny, large = _split_exact_parts(as_column(value))
    return _build_exact_sum_struct(
        F.count(value),
        sum_or_zero(hundredths),
        F.sum(fraction),
        sum_or_zero(tiny),
        sum_or_zero(large),
    )


def to_exact_sum_term(value: ColumnOrName) -> Column:
    """Convert a single value to an :func:`exact_sum` struct that can be merged with other sums."""
    hundredths, fraction, tiny, large = _split_exact_parts(as_column(value))
    return _build_exact_sum_struct(
        F.isnotnull(value),
        F.zeroifnull(hundredths),
        fraction,
        F.zeroifnull(tiny),
        F.zeroifnull(large),
    )


def merge_exact_sums(sums: ColumnOrName) -> Column:
    """Roll up :func:`exact_sum` results from finer-grained groups."""
    sums = as_column(sums)
    return _build_exact_sum_struct(*[F.sum(sums[field]) for field in _EXACT_SUM_FIELDS])


def subtract_exact_sums(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact sum of ``left - right``, given two exact sums over the same rows."""
    left, right = as_column(left), as_column(right)
    count_field, *sum_fields = _EXACT_SUM_FIELDS
    differences = [
        F.zeroifnull(left[field]) - F.zeroifnull(right[field]) for field in sum_fields
    ]
    return _build_exact_sum_struct(left[count_field], *differences)


def rounded_mean(sums: ColumnOrName) -> Column:
    """Return the mean of an :func:`exact_sum`, rounded half to even to two decimals; null if it is empty.

    The result is deterministic, whereas a floating-point average can round a tie either way depending
    on row order.
    """
    sums = as_column(sums)
    # Ties occur at multiples of half a hundredth, so a sum between two such multiples rounds the same
    # as their midpoint. The sum can then be an integer count of quarter-hundredths, keeping ties exact.
    halves = F.zeroifnull(sums["fraction"]).cast("decimal(34,24)") * 200
    lower = F.floor(halves).cast("bigint")
    upper = F.ceil(halves).cast("bigint")
    tie_breaker = F.when(
        lower == upper, F.signum(sums["tiny"]).cast("bigint")
    ).otherwise(0)
    quarters = sums["hundredths"] * 4 + lower + upper + tie_breaker
    mean = (
        F.rint(F.try_divide(quarters + sums["large"] * 400, sums["values"] * 4)) / 100
    )
    # Scaling overflows only near the largest doubles. Adding 0 normalizes a rounded -0.0 to 0.0.
    return (
        F.coalesce(finite_or_null(mean), F.try_divide(sums["large"], sums["values"]))
        + 0.0
    )


def _split_exact_parts(value: Column) -> tuple[Column, Column, Column, Column]:
    magnitude = F.abs(value)
    hundredths = F.rint(value * 100)
    use_fast_path = (hundredths / 100 == value) & (magnitude < _FAST_PATH_MAX_MAGNITUDE)
    remainder = F.when(magnitude < _LARGE_UNIT, value).otherwise(value % _LARGE_UNIT)
    fraction = F.when(magnitude < 1, value.try_cast("decimal(26,24)"))
    fraction = fraction.otherwise(value.try_cast("decimal(34,17)") % 1)
    return (
        F.when(use_fast_path, hundredths.cast("bigint")).otherwise(
            remainder.cast("bigint") * 100
        ),
        F.when(~use_fast_path, fraction),
        F.when(magnitude < 5e-25, value),
        value - remainder,
    )


def _build_exact_sum_struct(*parts: Column) -> Column:
    # Cast each field separately: Spark can extract a field from a newly built struct, but would
    # copy a cast struct in full on every access.
    fields = zip(parts, _EXACT_SUM_FIELDS.items(), strict=True)
    return F.struct(
        *[part.cast(data_type).alias(name) for part, (name, data_type) in fields]
    )
