"""Write results as individual Parquet datasets or as atomically published groups."""

import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage

Result = TypeVar("Result")
# Writes a DataFrame to a path in any format and layout, and returns the data read back from it.
Writer = Callable[[DataFrame, str], DataFrame]

# Matches the entries that a completed or interrupted Spark write leaves in its output folder.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|_temporary|\.spark-staging|\w+=")


def write_dataset(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back."""
    write_parquet(rows, path, partition_by)
    return _read_back(rows, path)


def write_named_partitions(
    partitions: Mapping[str, DataFrame], path: str, partition_column: str
) -> DataFrame:
    """Overwrite the entire dataset with one partition per named DataFrame, and read it back."""
    if not partitions:
        raise ValueError(f"nothing to write to {path}")
    labeled_dfs = [
        df.select(F.lit(name).alias(partition_column), "*")
        for name, df in partitions.items()
    ]
    rows = reduce(DataFrame.unionByName, labeled_dfs)
    validate_overwrite_path(rows.sparkSession, path)
    # Each task has rows from only one input, so no shuffle is needed and sort order is preserved.
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_column
    )
    return _read_back(rows, path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    overwrite_mode: str = "static",
    is_small: bool = False,
    shuffle: bool = True,
    compression: str | None = None,
) -> None:
    """Write Parquet, rebalancing by the partition columns to limit file counts and split skewed partitions.

    Opening a small file takes longer than writing it, so ``is_small`` spreads the output partitions
    across all cores where Spark would coalesce them into one task. With ``shuffle=False``, each task
    writes a file to every output partition it has rows for.
    """
    if (mode, overwrite_mode) == ("overwrite", "static"):
        validate_overwrite_path(rows.sparkSession, path)
    if not partition_by:
        rows.write.parquet(path, mode, compression=compression)
        return
    if shuffle:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows = (
            rows.repartition(parallelism, *partition_by)
            if is_small
            else rows.hint("rebalance", *partition_by)
        )
    writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode, list(partition_by), compression)


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if a non-empty ``path`` isn't previous Spark output, so a typo can't delete unrelated data."""
    if storage.exists(spark, f"{path}/_SUCCESS"):
        return
    unexpected_names = [
        name
        for name in storage.list_names(spark, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier result: it holds {unexpected_names[0]}"
        )


def write_datasets(
    datasets: Mapping[str, DataFrame], base_path: str, write: Writer = write_dataset
) -> dict[str, DataFrame]:
    """Write each dataset to ``<base_path>/<name>`` concurrently, and read them back."""
    spark = next(iter(datasets.values())).sparkSession
    steps = {
        name: partial(write, df, f"{base_path}/{name}") for name, df in datasets.items()
    }
    return run_concurrently(spark, steps)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent writes concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


class AtomicDatasetGroup:
    """A group of named datasets that are published atomically.

    Versions alternate between the ``edition_0`` and ``edition_1`` folders. A version becomes current
    when its numbered commit marker is written to ``_published``, so an interrupted run leaves the
    previous version intact and the next run overwrites the partial output.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._folder = base_path

    def publish(
        self, datasets: Mapping[str, DataFrame], write: Writer = write_dataset
    ) -> dict[str, DataFrame]:
        """Publish a new version and return its datasets, read back from storage."""
        version = self._live_edition() + 1
        written_datasets = write_datasets(
            datasets, self._edition_folder(version), write
        )
        storage.touch(self._spark, f"{self._folder}/_published/{version:08d}")
        return written_datasets

    def path(self, name: str) -> str:
        """Return the path of a dataset in the current version."""
        version = self._live_edition()
        if version == 0:
            raise FileNotFoundError(f"nothing has been published in {self._folder}")
        return f"{self._edition_folder(version)}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a Parquet dataset from the current version."""
        return self._spark.read.parquet(self.path(name))

    def _live_edition(self) -> int:
        markers = storage.list_names(self._spark, f"{self._folder}/_published")
        return max((int(name) for name in markers if name.isdigit()), default=0)

    def _edition_folder(self, version: int) -> str:
        return f"{self._folder}/edition_{version % 2}"


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
