"""Parquet tables that jobs update incrementally across runs or batches.

Each table supports one writer at a time. Every update is safe to retry after an interruption.

Writes are shuffled by partition column to limit the file count. ``regroup=False`` skips the shuffle,
for data that is already clustered or large enough that each task has many rows per output partition.
"""

import datetime as dt
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldmetrics import storage
from fieldmetrics.sources.datasets import write_parquet

# Writes up to this size don't need any date partition split across tasks.
_SMALL_CHANGE_BYTES = 64 << 20


def collect_distinct_dates(df: DataFrame, date_column: str) -> set[dt.date]:
    """Collect a column's distinct dates. The result size is bounded by the date range, not the row count."""
    return set(df.agg(F.collect_set(date_column)).first()[0])


class StoredTable:
    """A folder of Parquet files with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folders = partition_by
        self._copies = storage.RecoveryStore(spark, f"{self._path}.recovery")

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first write."""
        return self._scan(
            [self._path] if storage.exists(self._spark, self._path) else []
        )

    def append(self, df: DataFrame, regroup: bool = True) -> None:
        """Append ``df`` to the table."""
        self._write(df, "append", regroup=regroup)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from this table."""
        self._write(df, "overwrite")

    def _read_folders(self, partition_names: Collection[str]) -> DataFrame:
        existing_partitions = set(partition_names).intersection(
            storage.list_names(self._spark, self._path)
        )
        return self._scan(
            [f"{self._path}/{name}" for name in sorted(existing_partitions)]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(*null_columns).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        regroup: bool = True,
    ) -> None:
        df = df.select(*self._schema.names)
        is_small = (
            regroup
            and bool(self._folders)
            and storage.estimate_size_bytes(df) <= _SMALL_CHANGE_BYTES
        )
        write_parquet(
            df,
            self._path,
            self._folders,
            mode,
            overwrite_mode,
            is_small,
            regroup,
            "zstd",
        )

    def _finish_interrupted(self, write: Callable[[DataFrame], None]) -> None:
        for recovery_path in self._copies.unfinished():
            write(self._spark.read.schema(self._schema).parquet(recovery_path))
            self._copies.mark_applied(recovery_path)


class SummaryTable(StoredTable):
    """A table small enough to be rewritten in full, such as one with a row per day."""

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table from a staged copy of ``df``, which may be derived from this table."""
        with self._copies.holding(df) as staged_df:
            self.overwrite(staged_df)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call this before reading the table for an update."""
        self._finish_interrupted(self.overwrite)


class DatedTable(StoredTable):
    """A table partitioned by date, so that an update touches only the affected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, date_column: str
    ):
        super().__init__(spark, path, schema, [date_column])
        self._date_column = date_column
        self._revisions = f"{self._path}.revisions"

    def is_new(self) -> bool:
        """Return whether the table has no date partitions yet."""
        return not self._date_folders(self._path)

    def read_dates(self, dates: Collection[dt.date]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        return self._read_folders([f"{self._date_column}={date}" for date in dates])

    def overwrite_dates(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the date partitions present in ``df``, which must not be derived from this table."""
        self._write(df, "overwrite", "dynamic", regroup)

    def rewrite_dates(
        self, dates: set[dt.date], df: DataFrame, regroup: bool = True
    ) -> None:
        """Overwrite ``dates`` with ``df``, which may be derived from this table; clear dates with no new rows."""
        with self._copies.holding(df) as staged_df:
            self.overwrite_dates(staged_df, regroup)
            empty_df = staged_df.drop(self._date_column).limit(0)
            for empty_date in dates - collect_distinct_dates(
                staged_df, self._date_column
            ):
                write_parquet(
                    empty_df, f"{self._path}/{self._date_column}={empty_date}"
                )

    @contextmanager
    def revision(
        self, df: DataFrame, dates: Collection[dt.date] = (), regroup: bool = True
    ) -> Iterator["DatedTable"]:
        """Stage a revision that replaces the date partitions in ``df`` and clears any others in ``dates``.

        ``df`` may be derived from this table. It is written once, to a staging table that is yielded. If the
        block exits normally, a marker commits the revision and its partitions are renamed into place. The
        replaced partitions are archived in ``<table>.revisions/<number>/replaced`` as an audit trail.
        """
        revision_path = f"{self._revisions}/{self._latest_revision() + 1:08d}"
        staging_table = DatedTable(
            self._spark, f"{revision_path}/new", self._schema, self._date_column
        )
        staging_table.append(df, regroup)
        staged_partitions = self._date_folders(f"{revision_path}/new")
        for empty_partition in {
            f"{self._date_column}={date}" for date in dates
        } - staged_partitions:
            storage.touch(self._spark, f"{revision_path}/new/{empty_partition}/_EMPTY")
        yield staging_table
        storage.touch(self._spark, f"{revision_path}/_READY")
        self._switch_to(revision_path)

    def revise(
        self, df: DataFrame, dates: Collection[dt.date] = (), regroup: bool = True
    ) -> None:
        """Stage a :meth:`revision` and commit it immediately."""
        with self.revision(df, dates, regroup):
            pass

    def compact(self, dates: Collection[dt.date], max_writes: int) -> None:
        """Compact the partitions in ``dates`` that contain files from more than ``max_writes`` writes."""
        if fragmented_dates := {
            date for date, count in self._writes_in(dates).items() if count > max_writes
        }:
            self.rewrite_dates(fragmented_dates, self.read_dates(fragmented_dates))

    def recover(self) -> None:
        """Complete an interrupted update. Call this before reading the table for another update."""
        self._finish_interrupted(self.overwrite_dates)
        revision_path = f"{self._revisions}/{self._latest_revision():08d}"
        markers = storage.list_names(self._spark, revision_path)
        if "_READY" in markers and "_APPLIED" not in markers:
            self._switch_to(revision_path)

    def _switch_to(self, revision_path: str) -> None:
        """Swap in the staged partitions. Safe to resume at any point, as only pending ones remain staged."""
        staged_partitions = self._date_folders(f"{revision_path}/new")
        stale_partitions = staged_partitions & self._date_folders(self._path)
        storage.move_entries(
            self._spark,
            sorted(stale_partitions),
            self._path,
            f"{revision_path}/replaced",
        )
        storage.move_entries(
            self._spark, sorted(staged_partitions), f"{revision_path}/new", self._path
        )
        storage.touch(self._spark, f"{revision_path}/_APPLIED")

    def _latest_revision(self) -> int:
        return max(
            map(int, storage.list_names(self._spark, self._revisions)), default=0
        )

    def _date_folders(self, path: str) -> set[str]:
        names = storage.list_names(self._spark, path)
        return {name for name in names if name.startswith(f"{self._date_column}=")}

    def _writes_in(self, dates: Collection[dt.date]) -> Counter[dt.date]:
        glob = f"{self._date_column}={{{','.join(map(str, dates))}}}/part-*"
        files = [
            path.split("/")[-2:]
            for path in storage.find_matching_paths(self._spark, self._path, glob)
        ]
        # Spark names files part-<task>-<write UUID>, so the third segment identifies the write.
        writes = {
            (folder.partition("=")[2], name.split("-")[2]) for folder, name in files
        }
        return Counter(dt.date.fromisoformat(date) for date, _ in writes)


class BatchLog(StoredTable):
    """Streaming output partitioned by batch ID, so a replayed micro-batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, batch_id bigint", ["batch_id"])

    def put(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        write_parquet(
            batch_df.select(*self._schema.names[:-1]),
            f"{self._path}/batch_id={batch_id}",
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one micro-batch."""
        return self._scan([f"{self._path}/batch_id={batch_id}"])


class IncrementalDailyTotals(DatedTable):
    """Daily totals into which each streaming micro-batch is merged exactly once.

    A partition's row and file counts don't grow with the number of batches that update it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        super().__init__(spark, path, f"{schema}, through_batch bigint", date_column)

    def add(
        self,
        batch_df: DataFrame,
        dates: set[dt.date],
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Combine a micro-batch with the stored totals using ``merge``. Its rows must fall within ``dates``."""
        self.recover()
        existing_df = self.read_dates(dates)
        # After recovery a rewrite is all-or-nothing, so any match means the batch was already merged.
        if existing_df.filter(F.col("through_batch") >= batch_id).count():
            return
        columns = self._schema.names[:-1]
        merged_df = merge(existing_df.select(*columns).union(batch_df.select(*columns)))
        with self._copies.holding(
            merged_df.withColumn("through_batch", F.lit(batch_id).cast("bigint"))
        ) as staged_df:
            self.overwrite_dates(staged_df)
