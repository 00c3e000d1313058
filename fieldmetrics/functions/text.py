"""String helpers for names, labels and HTML."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ColumnOrName, as_column

# Placeholder for missing values in CSV files and chart labels.
MISSING_TEXT = "NA"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    text = as_column(text)
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def text_or_default(value: ColumnOrName, default: str) -> Column:
    """Cast a value to string, replacing null with ``default``."""
    return F.coalesce(as_column(value).cast("string"), F.lit(default))


def full_name(*parts: ColumnOrName) -> Column:
    """Join name parts with spaces. Null parts become empty strings and keep their separator."""
    return F.concat_ws(" ", *[text_or_default(part, "") for part in parts])


def html_escape(text: ColumnOrName) -> Column:
    """Escape text for use as HTML element content."""
    escaped = as_column(text)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def html_row(values: Iterable[ColumnOrName]) -> Column:
    """Render an HTML table row with one cell per value. Nulls become empty cells."""
    cells = [html_escape(text_or_default(value, "")) for value in values]
    return F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )
