"""Helpers for building small text tables in tests. All text is synthetic."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmetrics.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "ÀÉÎ İstanbul ß ΣΑΣ \U0001f525 é 中文",
    "no break space \x00 nul\x1c",
    "!!! ... ---",
    "x" * 70_000,
]
# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "fingerprint",
    "word",
    "count",
    "score",
    "grade",
    "host",
    "ids",
    "start",
    "leaf",
]


def prose(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null ID."""
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), prose(1, 40)]
    return [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, prose(2, 40))]


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition DataFrame for a text table, adding columns with conflicting names."""
    rows = spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    ).repartition(3)
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every text table to a directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> list[tuple]:
    """Run a DuckDB query against the text tables in a directory and return its rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(sql).fetchall()
