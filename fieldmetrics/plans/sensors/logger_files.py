"""Load and profile logger CSV files, whose schema varies by firmware and export tool."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import nested_literal
from fieldmetrics.functions.fields import (
    FIELD_TYPES,
    field_type_rank,
    normalize_column_name,
    unquote,
)
from fieldmetrics.sources.csv_folders import CsvFiles

# Maps each logger file header to its target column name and data type.
LOGGER_COLUMNS = {
    "DateTime": ("date_time", "string"),
    "Date": ("date_text", "string"),
    "Month": ("month_text", "string"),
    "Year": ("year_number", "int"),
    "Temperature1": ("temperature1", "double"),
    "Temperature2": ("temperature2", "double"),
}


def uploaded_files(uploads: DataFrame, strip_mark: bool = False) -> CsvFiles:
    """Return the CSV files from uploads stored as table rows rather than in folders."""
    csv_files = uploads.filter(F.col("file_path").endswith(".csv"))
    return CsvFiles(
        csv_files.withColumnRenamed("site", "folder"), strip_mark=strip_mark
    )


def merge_logger_files(files: CsvFiles, *passthrough_columns: str) -> DataFrame:
    """Merge the data rows of all files into typed readings with ``site`` and ``source_file`` columns."""
    merged = files.merge(
        {header: data_type for header, (_, data_type) in LOGGER_COLUMNS.items()}
    )
    return merged.select(
        F.col("folder").alias("site"),
        F.col("file_path").alias("source_file"),
        *[F.col(header).alias(name) for header, (name, _) in LOGGER_COLUMNS.items()],
        *passthrough_columns,
    )


def sensor_file_columns(files: CsvFiles) -> DataFrame:
    """Profile each file's columns: unique normalized name, inferred type and non-empty value count."""
    column_keys = ["file_path", "place"]
    column_stats = (
        files.records()
        .select("file_path", F.posexplode("fields").alias("place", "field"))
        .select(*column_keys, field_type_rank(unquote("field")).alias("rank"))
        .groupBy(*column_keys)
        .agg(F.count_if(F.col("rank") > 0).alias("filled"), F.max("rank").alias("rank"))
    )
    headers = files.headers().select(
        "*", F.posexplode("names").alias("place", "raw_name")
    )

    normalized_name = normalize_column_name("raw_name")
    occurrence = F.row_number().over(
        Window.partitionBy("file_path", normalized_name).orderBy("place")
    )
    return headers.join(column_stats, column_keys, "left").select(
        "file_path",
        (F.col("place") + 1).alias("column_no"),
        F.col("folder").alias("site"),
        "raw_name",
        F.concat_ws("__", normalized_name, F.nullif(occurrence, F.lit(1))).alias(
            "column_name"
        ),
        F.zeroifnull("filled").alias("filled"),
        F.get(nested_literal(FIELD_TYPES, "array<string>"), F.zeroifnull("rank")).alias(
            "inferred_type"
        ),
    )
