"""Load a CSV export of any size with schema inference.

Types are inferred from all records rather than a sample, so a decimal value in the last row of an
integer column widens the column to double instead of failing the load.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.columns import nested_literal
from fieldmetrics.functions.fields import FIELD_TYPES, field_type_rank
from fieldmetrics.sources.csv_files import normalize_columns
from fieldmetrics.sources.datasets import write_dataset
from fieldmetrics.sources.large_csv import read_as_text

_SPARK_TYPES = {"integer": "bigint", "double": "double", "string": "string"}
_COLUMN_PROFILE_TYPE = "struct<column_no int, raw_name string, column_name string, filled bigint, inferred_type string>"


@dataclass(frozen=True)
class LoadedExport:
    """A directory containing an export's typed data (``table``) and column profiles (``columns``)."""

    spark: SparkSession
    folder: str

    def table(self) -> DataFrame:
        """Read the typed records, with normalized column names."""
        return self.spark.read.parquet(f"{self.folder}/table")

    def columns(self) -> DataFrame:
        """Read each column's position, raw header, normalized name, non-null count and inferred type."""
        return self.spark.read.parquet(f"{self.folder}/columns")

    def cells(self) -> DataFrame:
        """Unpivot to one row per record and column, so exports with any schema can be unioned or compared.

        ``record_id`` is the record's first field. The value is stored in ``integer_value``,
        ``double_value`` or ``string_value``, depending on the column's inferred type.
        """
        df = self.table()
        metadata_cols = ("column_no", "column_name", "inferred_type")
        cells = []
        for column in self.columns().collect():
            value_by_type = {column.inferred_type: F.col(column.column_name)}
            values = [
                value_by_type.get(field_type, F.lit(None))
                .try_cast(spark_type)
                .alias(f"{field_type}_value")
                for field_type, spark_type in _SPARK_TYPES.items()
            ]
            cells.append(
                F.struct(
                    *[F.lit(column[name]).alias(name) for name in metadata_cols],
                    *values,
                )
            )
        return df.select(
            df[0].try_cast("bigint").alias("record_id"), F.inline(F.array(*cells))
        )


def run_csv_load(spark: SparkSession, csv_path: str, output_dir: str) -> LoadedExport:
    """Load a CSV file with a header, or a directory of them, into a typed table.

    Each file is split across multiple tasks. Empty fields and ``NA`` become null. Ignoring surrounding
    spaces, a column is ``integer`` if all values are integers, ``double`` if all are numeric, NaN or
    infinite, and otherwise ``string``, which is stored verbatim. A column with no values is ``empty``.
    Integer columns that overflow 64 bits are stored as strings to avoid losing precision.
    """
    with storage.scratch(spark):
        raw_df = read_as_text(spark, csv_path)
        df = normalize_columns(raw_df)
        summaries = df.agg(*map(_summary, df.columns)).first()
        profiles = [
            {
                "column_no": position,
                "raw_name": header,
                "column_name": name,
                **summary.asDict(),
            }
            for position, (header, name, summary) in enumerate(
                zip(raw_df.columns, df.columns, summaries), 1
            )
        ]
        write_dataset(
            df.select(*map(_cast_to_inferred_type, profiles)), f"{output_dir}/table"
        )
    profiles_df = spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(profiles, f"array<{_COLUMN_PROFILE_TYPE}>"))
    )
    write_dataset(profiles_df, f"{output_dir}/columns")
    return LoadedExport(spark, output_dir)


def _summary(name: str) -> Column:
    type_rank = field_type_rank(name, with_infinities=True)
    return F.struct(
        F.count_if(type_rank > 0).alias("filled"),
        F.get(F.lit(list(FIELD_TYPES)), F.zeroifnull(F.max(type_rank))).alias(
            "inferred_type"
        ),
        F.count(F.col(name).try_cast("bigint")).alias("within_64_bits"),
    )


def _cast_to_inferred_type(column: dict) -> Column:
    name = column["column_name"]
    inferred_type = column["inferred_type"]
    if inferred_type == "empty":
        return F.lit(None).cast("string").alias(name)
    overflows_bigint = (
        inferred_type == "integer" and column["within_64_bits"] < column["filled"]
    )
    return (
        F.col(name)
        .try_cast("string" if overflows_bigint else _SPARK_TYPES[inferred_type])
        .alias(name)
    )
