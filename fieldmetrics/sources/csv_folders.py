"""Read folders of CSV files with different headers and merge them by column name.

Spark's CSV reader applies one schema to all files by position, so it would silently swap the
columns of a file that lists them in another order. Here each line is mapped to its own file's header
on the executors, in a single plan regardless of the number of layouts. Lines end in LF or CRLF,
empty lines are skipped, and multiline fields are not supported. The same rules apply to files of
any size, and to files stored as rows of a table.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.columns import nested_literal
from fieldmetrics.functions.fields import (
    header_names,
    split_fields,
    cast_field,
    unquote,
)
from fieldmetrics.session import get_shuffle_partitions

# Files up to this size are read by a single task; larger files are split across tasks.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
# More distinct column names than this indicates that the folder contains headerless files.
MAX_DISCOVERED_COLUMNS = 1000

_RUN_LINES = 5000
_BYTE_ORDER_MARK = "\ufeff"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class CsvFiles:
    """CSV files, each identified by ``folder``, ``file_path`` and any other metadata columns.

    ``whole`` has one row per file, with its ``content``. ``split`` covers files too large to read
    whole: one row per non-empty line, with the header's ``names``; ``line`` is null for the header row.
    Unless ``small`` is set, the lines of whole files are repartitioned in chunks for parsing. A
    byte-order mark (BOM) stays in a file's first line unless ``strip_mark`` is set.
    """

    whole: DataFrame
    split: DataFrame | None = None
    small: bool = False
    strip_mark: bool = False

    def headers(self) -> DataFrame:
        """Return one row per file that has a header, with its column ``names``."""
        headers = self._whole_files().select(
            *self._origin, F.explode(F.array("names")).alias("names")
        )
        if self.split is not None:
            headers = headers.unionByName(
                self.split.filter(F.isnull("line")).drop("line")
            )
        return headers.dropna(subset="names")

    def records(self, column_names: Sequence[str] = ()) -> DataFrame:
        """Return one row per data line, with its ``fields`` and the requested columns' indices (``places``)."""
        field_indices = F.transform(
            nested_literal(list(column_names), "array<string>"),
            lambda name: F.array_position("names", name).cast("int") - 1,
        ).alias("places")
        chunk_starts = F.explode(
            F.sequence(F.lit(2), F.size("lines") + 2, F.lit(_RUN_LINES))
        )
        chunks = (
            self._whole_files()
            .select("*", field_indices)
            .withColumn("start", chunk_starts)
            .select(
                *self._origin,
                "places",
                "start",
                F.slice("lines", "start", _RUN_LINES).alias("run"),
            )
        )
        if not self.small:
            chunks = chunks.repartition(
                get_shuffle_partitions(chunks.sparkSession), "file_path", "start"
            )
        lines = chunks.select(*self._origin, "places", F.explode("run").alias("line"))
        if self.split is not None:
            lines = lines.unionByName(
                self.split.dropna(subset="line").select(
                    *self._origin, field_indices, "line"
                )
            )
        return lines.select(
            *self._origin, "places", split_fields("line").alias("fields")
        )

    def merge(self, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Merge all data lines into one DataFrame, with file metadata and a column per header name.

        ``columns`` maps the header names to select to Spark types; by default all discovered columns
        are read as strings. Names must match exactly, and a duplicate resolves to its first occurrence.
        Missing columns, missing fields and values that can't be cast all become null.
        """
        columns = (
            dict.fromkeys(self._all_names(), "string") if columns is None else columns
        )
        temp_columns = [f"_field_{index}" for index in range(len(columns))]
        raw_df = self.records(list(columns)).withColumns(
            {
                temp_col: unquote(F.get("fields", F.col("places")[index]))
                for index, temp_col in enumerate(temp_columns)
            }
        )
        values = [
            cast_field(temp_col, columns[name]).alias(name)
            for temp_col, name in zip(temp_columns, columns)
        ]
        return raw_df.select(*self._origin, *values)

    @property
    def _origin(self) -> list[str]:
        return [name for name in self.whole.columns if name != "content"]

    def _whole_files(self) -> DataFrame:
        text = F.col("content")
        if self.strip_mark:
            text = F.when(
                text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
            ).otherwise(text)
        lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
        files = self.whole.select(
            *self._origin, F.array_remove(lines, "").alias("lines")
        )
        return files.withColumn("names", header_names(F.get("lines", 0)))

    def _all_names(self) -> list[str]:
        discovered_columns = (
            self.headers()
            .select(F.posexplode("names").alias("place", "name"))
            .groupBy("name")
            .agg(F.min("place").alias("place"))
            .orderBy("place", "name")
            .take(MAX_DISCOVERED_COLUMNS + 1)
        )
        if len(discovered_columns) > MAX_DISCOVERED_COLUMNS:
            raise ValueError(
                "the files have too many different headers; name the wanted columns"
            )
        return [row["name"] for row in discovered_columns]


@dataclass(frozen=True)
class CsvFolders:
    """Reader for the files under ``root`` that match ``glob``, with paths relative to the root.

    Spark treats names starting with ``_`` or ``.`` as hidden. Batch reads include hidden folders anyway;
    streaming reads can't. Unreadable files are never skipped: the job fails with an error naming the path.
    Folders named in ``excluded``, such as backup folders, are skipped at any depth.
    """

    spark: SparkSession
    root: str
    glob: str = "*.csv"
    strip_mark: bool = False
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
    excluded: Collection[str] = ()

    def read(self) -> CsvFiles:
        """Read all matching files."""
        hidden_folders, hidden_files = self._hidden_paths()
        _raise_if_unreadable(hidden_files)
        return self._read([self.root, *hidden_folders])

    def arrivals(self, files_per_batch: int = 1000) -> DataFrame:
        """Stream the ``path`` of each new file, for use with :meth:`read_arrivals`."""
        self._refuse_hidden()
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return (
            reader.options(**self._listing, maxFilesPerTrigger=files_per_batch)
            .load(self.root)
            .select("path")
        )

    def read_arrivals(self, batch_df: DataFrame) -> CsvFiles:
        """Read the files listed in one micro-batch of :meth:`arrivals`."""
        self._refuse_hidden()
        return self._read([row.path for row in batch_df.collect()])

    @property
    def _listing(self) -> dict[str, str | bool]:
        return {"recursiveFileLookup": True, "pathGlobFilter": self.glob}

    def _files(self, paths: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(**self._listing)
        )
        return self._without_excluded(
            reader.load([storage.escape_glob(path) for path in paths])
        )

    def _without_excluded(self, df: DataFrame) -> DataFrame:
        if not self.excluded:
            return df
        _, file_path = _origin(self.spark, self.root)
        return df.filter(
            ~F.arrays_overlap(F.split(file_path, "/"), F.lit(list(self.excluded)))
        )

    def _hidden_paths(self) -> list[list[str]]:
        root_depth = storage.qualified_path(self.spark, self.root).count("/") + 1
        return [
            [
                path
                for path in paths
                if set(self.excluded).isdisjoint(path.split("/")[root_depth:])
            ]
            for paths in storage.find_hidden_paths(self.spark, self.root, self.glob)
        ]

    def _read(self, paths: Sequence[str]) -> CsvFiles:
        files = self._files(paths)
        path_columns = _origin(self.spark, self.root)
        is_large = F.col("_metadata.file_size") > self.whole_file_bytes
        whole_df = files.filter(~is_large).select(
            *path_columns, F.col("content").cast("string")
        )
        split_df = None
        if not files.filter(is_large).select("length").isEmpty():
            reader = self.spark.read.options(**self._listing)
            lines = reader.text(
                [storage.escape_glob(path) for path in paths], lineSep="\n"
            )
            lines = self._without_excluded(lines).filter(is_large)
            split_df = _attach_headers(
                _read_split_lines(lines, path_columns, self.strip_mark)
            )
        return CsvFiles(whole_df, split_df, small=True, strip_mark=self.strip_mark)

    def _refuse_hidden(self) -> None:
        folders, files = self._hidden_paths()
        _raise_if_unreadable(
            files
            or folders
            and [row.path for row in self._files(folders).select("path").take(1)]
        )


def _raise_if_unreadable(unreadable_paths: Sequence[str]) -> None:
    if unreadable_paths:
        raise ValueError(
            f"can't read {unreadable_paths[0]}: rename it so that no part starts with '_' or '.'"
        )


def _origin(spark: SparkSession, root: str) -> list[Column]:
    """Return columns for a scanned file's top-level ``folder`` and ``file_path``, relative to the root."""
    encoded = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    relative = F.substr(
        decoded, F.lit(len(storage.absolute_path(spark, root).rstrip("/")) + 2)
    )
    return [
        F.regexp_extract(relative, r"\A([^/]*)/", 1).alias("folder"),
        relative.alias("file_path"),
    ]


def _read_split_lines(
    text_df: DataFrame, path_columns: list[Column], strip_bom: bool
) -> DataFrame:
    """Return the non-empty lines of files read in splits, matching the result of a whole-file read.

    The text reader drops the BOM and doesn't report whether the last line ended in LF. Both are
    inferred from the difference between the file size and the total size of its lines. Line
    positions are materialized because they are read more than once.
    """
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line_no")
    )
    indexed_lines = storage.materialize(
        text_df.select(
            *path_columns, position.alias("position"), "_metadata.file_size", "value"
        )
    )
    file_stats = indexed_lines.groupBy("file_path").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        (F.max("file_size") - F.sum(F.octet_length("value") + 1)).alias("unexplained"),
    )
    had_bom = (F.col("position") == F.col("first")) & (F.col("unexplained") > 0)
    is_unterminated = (F.col("position") == F.col("last")) & F.col("unexplained").isin(
        -1, 2
    )
    line = F.when(is_unterminated, F.col("value")).otherwise(
        F.regexp_replace("value", r"\r\z", "")
    )
    bom = F.when(had_bom & F.lit(not strip_bom), _BYTE_ORDER_MARK)
    lines = indexed_lines.join(storage.materialize(file_stats), "file_path")
    return lines.select(
        "folder", "file_path", "position", F.concat_ws("", bom, line).alias("line")
    ).filter("line != ''")


def _attach_headers(lines: DataFrame) -> DataFrame:
    """Add each file's header ``names`` to its lines, and set ``line`` to null on the header row."""
    first_line = F.min(F.struct("position", "line"))
    headers = storage.materialize(
        lines.groupBy("file_path").agg(
            first_line["position"].alias("header_position"),
            header_names(first_line["line"]).alias("names"),
        )
    )
    data_line = F.when(F.col("position") != F.col("header_position"), F.col("line"))
    return lines.join(headers, "file_path").select(
        "folder", "file_path", "names", data_line.alias("line")
    )
