"""Read large CSV files with multiline quoted values in parallel.

Spark reads a multiline file in a single task because it can't tell whether a split starts inside a
value. Quote parity resolves this: a line with an odd number of quotes either starts or ends a
multiline record. Only those records are reassembled, and Spark's CSV parser handles the parsing.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldmetrics.functions.fields import header_names
from fieldmetrics.functions.text import MISSING_TEXT
from fieldmetrics.sources.csv_files import DIALECT
from fieldmetrics.storage import materialize

_OPTIONS = {**DIALECT, "emptyValue": MISSING_TEXT, "mode": "FAILFAST"}
_SPLIT_KEYS = ["file", "split"]
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"(?=,|\r?\z)'


def read_large_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file with a header, or a folder of them, using the ``csv_files`` dialect.

    If no schema is given, it is inferred from all records, as in ``read_csv``.
    The read fails on a header that doesn't match the schema or the other files, a value that can't be
    parsed as its type, or a stray or unclosed quote.
    """
    headers, records = _read_headers_and_records(spark, path)
    if schema is None:
        header, _ = _get_common_header(headers, path)
        schema = _infer_schema(spark.range(1).select(F.lit(header)).union(records))
    else:
        _check_headers(headers, schema.names)
    return _parse_records(records, schema)


def read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_large_csv`, but read all columns as strings and preserve duplicate column names."""
    headers, records = _read_headers_and_records(spark, path)
    _, column_names = _get_common_header(headers, path)
    schema = StructType(
        [
            StructField(f"field{index}", StringType())
            for index in range(len(column_names))
        ]
    )
    return _parse_records(records, schema).toDF(*column_names)


def _read_headers_and_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the header of each ``file`` and the data records, both unparsed in a ``line`` column."""
    lines = _read_numbered_lines(spark, path)
    tagged_lines = lines.join(
        _find_multiline_record_lines(lines), ["file", "line_no"], "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    multiline_records = (
        tagged_lines.dropna(subset="record")
        .groupBy("file", "record")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_lines["line"], "\n").alias("line"),
        )
    )
    records = (
        tagged_lines.filter(F.isnull("record"))
        .select("file", "is_header", "line")
        .union(
            multiline_records.select(
                "file", "is_header", _validate_quoting(F.col("line"))
            )
        )
        .filter(~F.col("line").isin("", "\r"))
        .withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    )
    return materialize(records.filter("is_header")), records.filter(
        "NOT is_header"
    ).select("line")


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    # Prepend an empty field so the parser doesn't treat a leading U+FEFF as a byte-order mark.
    padded_line = F.concat(F.lit(","), "line")
    parsed = F.from_csv(
        padded_line, f"_blank string, {schema.toDDL()}", {**_OPTIONS, "header": False}
    )
    # Use a generator so each record is parsed once rather than once per column.
    return records.select(F.inline(F.array(parsed))).drop("_blank")


def _infer_schema(header_and_records: DataFrame) -> StructType:
    """Run Spark's schema inference in the JVM; the Python API would route records through Python workers."""
    spark = header_and_records.sparkSession
    java_dataset = getattr(header_and_records._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(
        spark.read.options(**_OPTIONS, inferSchema=True)._jreader.csv(java_dataset),
        spark,
    ).schema


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its ``line_no`` and the number of lines with an odd quote count in earlier splits."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    # Materialize the line positions because they are read more than once.
    indexed_lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            (quote_count % 2 == 1).alias("is_odd"),
            (~line.isin("", "\r")).alias("is_filled"),
            line.alias("line"),
        )
    )
    split_stats = indexed_lines.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("lines"),
        F.count_if("is_odd").alias("odd"),
        F.min("position").alias("first"),
        F.min(F.when(F.col("is_filled"), F.col("position"))).alias("first_filled"),
    )
    cumulative_window = Window.partitionBy("file").orderBy("split")
    split_offsets = split_stats.withColumn(
        "shift",
        F.sum("lines").over(cumulative_window) - F.col("lines") + 1 - F.col("first"),
    ).select(
        *_SPLIT_KEYS,
        "shift",
        (F.sum("odd").over(cumulative_window) - F.col("odd")).alias("odd_before"),
        F.min(F.col("first_filled") + F.col("shift"))
        .over(Window.partitionBy("file"))
        .alias("header_no"),
    )
    line_no = F.col("position") + F.col("shift")
    return indexed_lines.join(materialize(split_offsets), _SPLIT_KEYS).withColumns(
        {"line_no": line_no, "is_header": line_no.eqNullSafe(F.col("header_no"))}
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return the ``file``, ``line_no`` and ``record`` number of each line in a multiline record."""
    rank = F.col("odd_before") + F.row_number().over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    )
    record_ranges = materialize(
        lines.filter("is_odd")
        .select("file", "line_no", F.shiftright(rank + 1, 1).alias("record"))
        .groupBy("file", "record")
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    )
    if unclosed := record_ranges.filter("first = last").first():
        raise ValueError(
            f"a quote in or before line {unclosed['first']} of {unclosed['file']} is never closed"
        )
    return record_ranges.select(
        "file", "record", F.explode(F.sequence("first", "last")).alias("line_no")
    )


def _validate_quoting(record: Column) -> Column:
    """Fail on line breaks outside quoted fields, so two stray quotes can't merge the records between them."""
    error_message = F.concat(
        F.lit("a stray quote in "),
        F.col("file"),
        F.lit(": "),
        F.substring(record, 1, 200),
    )
    has_unquoted_newline = F.regexp_replace(record, _QUOTED_FIELD_PATTERN, "").contains(
        "\n"
    )
    return F.when(has_unquoted_newline, F.raise_error(error_message)).otherwise(record)


def _get_common_header(headers: DataFrame, path: str) -> tuple[str, list[str]]:
    """Return the first file's header line and column names, validating that all other files match."""
    if not (
        first_header := headers.orderBy("file")
        .select("line", header_names("line"))
        .first()
    ):
        raise ValueError(f"{path} has no header")
    _check_headers(headers, first_header[1])
    return first_header[0], first_header[1]


def _check_headers(headers: DataFrame, column_names: list[str]) -> None:
    expected = F.transform(F.lit(column_names), lambda name: F.lower(name))
    if mismatch := headers.filter(header_names(F.lower("line")) != expected).first():
        raise ValueError(
            f"the header of {mismatch['file']} does not conform to {column_names}: {mismatch['line']}"
        )
