"""CSV I/O with a header row and a single schema. Strings round-trip; empty strings and ``NA`` read as null."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldmetrics import storage
from fieldmetrics.functions.columns import ascending_nulls_last
from fieldmetrics.functions.text import MISSING_TEXT
from fieldmetrics.operators.ordering import with_row_number
from fieldmetrics.sources.datasets import validate_overwrite_path

DIALECT = {
    "header": True,
    "escape": '"',
    "nullValue": MISSING_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or a directory of files with identical headers, inferring the schema if omitted.

    The read fails if a header doesn't match the schema or a value can't be parsed as its type.
    If no value contains a line break, ``line_breaks=False`` lets Spark split a large file across tasks.
    Otherwise each file is read by a single task; use ``large_csv`` for large multiline files.
    """
    reader = spark.read.options(
        **DIALECT,
        emptyValue=MISSING_TEXT,
        multiLine=line_breaks,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a directory of CSV files and return the data read back from it."""
    validate_overwrite_path(rows.sparkSession, path)
    rows.write.mode("overwrite").options(
        **DIALECT, timestampNTZFormat=_TIME_FORMAT
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_numbered_csv(rows: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write sorted CSV with a leading ``row_no`` column that is consecutive across part files."""
    with storage.scratch(rows.sparkSession):
        return write_csv(
            with_row_number(rows, ascending_nulls_last(*order), "row_no"), path
        )


def normalize_columns(
    rows: DataFrame, name_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns to unique snake_case names, using ``name_overrides`` where provided.

    Duplicate names get the suffixes ``__2``, ``__3`` and so on after the first occurrence.
    """
    name_counts: Counter[str] = Counter()
    names = []
    for header in rows.columns:
        name = (name_overrides or {}).get(header) or _normalize_column_name(header)
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}__{name_counts[name]}")
    return rows.toDF(*names)


def _normalize_column_name(header: str) -> str:
    words = re.findall("[A-Za-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", header))
    name = "_".join(words).lower()
    return name if name[:1].isalpha() else f"x{name}"
