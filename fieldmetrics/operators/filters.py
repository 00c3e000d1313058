"""Data-driven row filters: exclusion lists, column filters and free-text search."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fieldmetrics.functions.columns import all_of, any_of

ColumnFilter = str | tuple[Any, Any] | list[Any]


@dataclass(frozen=True)
class ExclusionRule:
    """Per-column values that exclude a row from a report.

    Matching is exact and case-sensitive. Rows with a null in a checked column are also excluded,
    since it is unknown whether they belong in the report.
    """

    values: Mapping[str, Sequence[str]]

    def keeps(self) -> Column:
        """Return a predicate that is true for retained rows and false or null for excluded rows."""
        return all_of(
            ~F.col(column).isin(*values) for column, values in self.values.items()
        )


def filter_columns(df: DataFrame, filters: Mapping[str, ColumnFilter]) -> DataFrame:
    """Return rows that match every column filter; null values never match.

    A string is a substring match, case-insensitive for ASCII letters. A ``(low, high)`` tuple is an
    inclusive range, where ``None`` means unbounded. A list specifies the allowed values.
    """
    return df.filter(
        all_of(
            _matches_filter(F.col(name), criterion)
            for name, criterion in filters.items()
        )
    )


def search(df: DataFrame, query: str, columns: Sequence[str]) -> DataFrame:
    """Return rows where every space-separated term in ``query`` occurs in at least one of ``columns``.

    Text terms are evaluated before numeric terms, and integer columns are only searched for numeric terms.
    """
    non_integer_cols = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, IntegralType)
    ]

    def matches_term(term: str) -> Column:
        search_cols = columns if _can_match_integer(term) else non_integer_cols
        return any_of(_contains(F.col(name), term) for name in search_cols)

    terms = sorted(filter(None, query.split(" ")), key=_can_match_integer)
    return df.filter(all_of(map(matches_term, terms)))


def _can_match_integer(term: str) -> bool:
    return re.fullmatch("-?[0-9]*", term) is not None


def _contains(column: Column, term: str) -> Column:
    # In a Java regex, (?i) is case-insensitive for ASCII letters only.
    return column.cast("string").rlike(f"(?i){re.escape(term)}")


def _matches_filter(column: Column, criterion: ColumnFilter) -> Column:
    if isinstance(criterion, str):
        return _contains(column, criterion)
    if isinstance(criterion, list):
        return column.isin(criterion)
    low, high = criterion
    meets_lower_bound = column.isNotNull() if low is None else column >= low
    return meets_lower_bound if high is None else meets_lower_bound & (column <= high)
