"""Helpers for building column expressions and literals."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise; null if any value is null."""
    return reduce(operator.add, map(as_column, columns))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    cases = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*cases, F.lit(otherwise))


def ascending_nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Return the sort order used by all reports: ascending, with nulls last."""
    return [as_column(column).asc_nulls_last() for column in columns]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, such as an array of structs, sending it to Spark in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
