"""CSV field parsing and type inference for files with varying headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ColumnOrName, as_column
from fieldmetrics.functions.numbers import finite_or_null
from fieldmetrics.functions.text import MISSING_TEXT, ascii_lower

# Ordered from narrowest to widest. A column's inferred type is the widest among its values.
FIELD_TYPES = ("empty", "integer", "double", "string")

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_NON_FINITE_PATTERN = r"\A(?:NaN|[+-]?(?i:inf|infinity))\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. Only lines with quotes use the slower regex."""
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: ColumnOrName) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    field = as_column(field)
    content = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def header_names(line: ColumnOrName) -> Column:
    """Parse column names from a header line."""
    return F.transform(split_fields(line), lambda field: unquote(field))


def cast_field(text: ColumnOrName, data_type: str) -> Column:
    """Cast a field to a Spark type; null if it is empty, ``NA`` or invalid for that type.

    Numbers are validated first, because a cast would also accept strings such as ``20f`` or ``inf``.
    """
    text = as_column(text)
    if data_type == "double":
        return finite_or_null(
            F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
        )
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return F.when(~text.isin("", MISSING_TEXT), text.try_cast(data_type))


def field_type_rank(text: ColumnOrName, with_infinities: bool = False) -> Column:
    """Return the index in :data:`FIELD_TYPES` of the narrowest type that can represent a field."""
    non_finite_pattern = _NON_FINITE_PATTERN if with_infinities else r"\ANaN\z"
    value = F.trim(text)
    return (
        F.when(
            value.isNull() | value.isin("", MISSING_TEXT), FIELD_TYPES.index("empty")
        )
        .when(value.rlike(_INTEGER_PATTERN), FIELD_TYPES.index("integer"))
        .when(
            value.rlike(_DECIMAL_PATTERN) | value.rlike(non_finite_pattern),
            FIELD_TYPES.index("double"),
        )
        .otherwise(FIELD_TYPES.index("string"))
    )


def normalize_column_name(header: ColumnOrName) -> Column:
    """Convert a header to a snake_case name that needs no quoting, e.g. ``Battery (V)`` to ``battery_v``."""
    words = ascii_lower(F.regexp_replace(header, "(?<=[a-z])(?=[A-Z])", "_"))
    name = F.btrim(F.regexp_replace(words, "[^a-z0-9]+", "_"), F.lit("_"))
    return F.regexp_replace(name, r"\A(?![a-z])", "x")
