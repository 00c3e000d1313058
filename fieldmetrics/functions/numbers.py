"""Numeric helpers that safely handle division by zero, NaN and infinity."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ColumnOrName, as_column, first_match


def rounded_int_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and round half to even; null on division by zero."""
    return F.rint(F.try_divide(numerator, denominator)).cast("bigint")


def two_decimal_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers and round half to even to two decimal places.

    Scaling before dividing keeps ties exact: a double can represent 101.5 exactly, but not 1.015.
    """
    return rounded_int_ratio(as_column(numerator) * 100.0, denominator) / 100


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def band(
    value: ColumnOrName, bands: Mapping[str, tuple[float, float]], otherwise: str
) -> Column:
    """Return the label of the first inclusive range containing the value, or ``otherwise``."""
    value = as_column(value)
    return first_match(
        {label: value.between(*bounds) for label, bounds in bands.items()}, otherwise
    )
