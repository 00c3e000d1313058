"""Shared storage utilities for marker files, scratch directories and reliable checkpoints."""

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Paths of the tables and checkpoints created in the innermost ``scratch`` block, if any.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)
_ship_package_lock = threading.Lock()
# Hadoop collapses repeated slashes, so this delimiter never appears in a path.
_PATH_SEPARATOR = "////"
# Spark limits the files per task, so small files bound the rows a task sorts when applying a recovery copy.
_COPY_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "65536"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _fetch_entry_paths(spark, fs.listStatus(hadoop_path))
    )


def find_matching_paths(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Return the qualified paths under ``folder`` that match ``glob``, which may span several levels."""
    fs, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(qualified_path(spark, folder))}/{glob}"
    )
    entries = fs.globStatus(pattern)
    return sorted(_fetch_entry_paths(spark, entries)) if entries else []


def find_hidden_paths(
    spark: SparkSession, root: str, glob: str
) -> tuple[list[str], list[str]]:
    """Return the hidden directories under ``root`` and the hidden files that match ``glob``.

    Spark's readers skip names starting with ``_`` or ``.``. Only those paths are fetched from the JVM.
    """
    fs, _ = _resolve_hadoop_path(spark, root)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
    folders, files = [], []
    level_pattern = escape_glob(qualified_path(spark, root))
    while fs.globStatus(_resolve_hadoop_path(spark, f"{level_pattern}/*")[1]):
        for entry in fs.globStatus(
            _resolve_hadoop_path(spark, f"{level_pattern}/[_.]*")[1]
        ):
            if entry.isDirectory():
                folders.append(entry.getPath().toString())
            elif glob_filter.accept(entry.getPath()):
                files.append(entry.getPath().toString())
        level_pattern += "/*"
    return folders, files


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Creation is atomic because there is no content to write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_entries(
    spark: SparkSession, names: Iterable[str], source: str, target: str
) -> None:
    """Move the named entries from ``source`` to ``target``, where they must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path)
    path_class = _get_java_class(spark, "org.apache.hadoop.fs.Path")
    for name in names:
        if not fs.rename(path_class(source, name), path_class(target, name)):
            raise OSError(f"{source}/{name} can't be moved to {target}")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path within its file system, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's size, capped at its total input size because Spark overestimates joins."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    nodes = [plan, *map(leaves.apply, range(leaves.size()))]
    plan_size, *input_sizes = (int(str(node.stats().sizeInBytes())) for node in nodes)
    return min(plan_size, sum(input_sizes))


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="fieldmetrics-")
    if not current_dir or not absolute_path(spark, current_dir).startswith(
        absolute_path(spark, root)
    ):
        sc.setCheckpointDir(root)
    return root


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitions."""
    get_checkpoint_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_scratch_folder(
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def new_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a path in shared storage that is unique across runs."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for a named job output, under ``output_dir`` if given or else a new directory."""
    return f"{output_dir or new_unique_path(spark, 'output')}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a Parquet table in shared storage and read it back.

    Unlike a checkpoint, a table gives Spark accurate size statistics for join planning and
    supports column pruning and predicate pushdown.
    """
    return _write_and_read(
        rows, _register_scratch_folder(new_unique_path(rows.sparkSession, "table"))
    )


def materialize_parts(
    rows: DataFrame, part_column: str
) -> Iterator[tuple[int, DataFrame]]:
    """Like :func:`materialize`, but partition by ``part_column`` and yield sorted (value, DataFrame) pairs.

    Values must be non-null integers. Reading a partition doesn't list or open other partitions' files.
    """
    spark = rows.sparkSession
    prefix = f"{part_column}="
    folder = _register_scratch_folder(new_unique_path(spark, "parts"))
    rows.write.parquet(folder, partitionBy=part_column)
    reader = spark.read.schema(rows.drop(part_column).schema)
    part_ids = [
        int(name.removeprefix(prefix))
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]
    return (
        (part_id, reader.parquet(f"{folder}/{prefix}{part_id}"))
        for part_id in sorted(part_ids)
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data written by :func:`checkpoint` and :func:`materialize` within the block.

    Results needed after the block must be written elsewhere before it exits.
    """
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables and checkpoints."""
    folder = _register_scratch_folder(new_unique_path(spark, "table"))
    with scratch(spark):
        return _write_and_read(compute(), folder)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staging table when the ``with`` block exits."""
    folder = new_unique_path(rows.sparkSession, "staged")
    try:
        yield _write_and_read(rows, folder)
    finally:
        fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
        fs.delete(hadoop_path, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    archive_name = f"{package_dir.name}.zip"
    with _ship_package_lock:
        # A package imported from an archive has already been distributed by ``--py-files``.
        if not package_dir.is_dir() or any(
            name.endswith(f"/{archive_name}") for name in sc.listFiles
        ):
            return
        path = qualified_path(spark, f"{new_unique_path(spark, 'code')}/{archive_name}")
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(_zip_package(package_dir))
        sc.addPyFile(path)


class RecoveryStore:
    """Write-ahead copies of rows that are about to overwrite stored data.

    Overwriting files is not atomic. Persisting the new rows first lets the next run
    complete an interrupted overwrite.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @contextmanager
    def holding(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Write and yield a recovery copy of the rows, then delete it if the block succeeds."""
        copy = f"{self._folder}/{uuid.uuid4().hex}"
        copy_df = _write_and_read(rows, copy, **_COPY_OPTIONS)
        touch(self._spark, f"{copy}/_READY")
        yield copy_df
        # Delete the marker first so that a partially deleted copy is never treated as complete.
        for path in (f"{copy}/_READY", copy):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)

    def unfinished(self) -> list[str]:
        """Return the paths of complete recovery copies that an interrupted run left unapplied."""
        copies = [
            f"{self._folder}/{name}" for name in list_names(self._spark, self._folder)
        ]
        return [
            copy
            for copy in copies
            if exists(self._spark, f"{copy}/_READY")
            and not exists(self._spark, f"{copy}/_APPLIED")
        ]

    def mark_applied(self, copy: str) -> None:
        """Mark a recovery copy from an earlier run as applied."""
        touch(self._spark, f"{copy}/_APPLIED")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def _register_scratch_folder(folder: str) -> str:
    if (folders := _scratch_folders.get()) is not None:
        folders.append(folder)
    return folder


def _write_and_read(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _fetch_entry_paths(spark: SparkSession, entries) -> list[str]:
    """Return a listing's paths, fetched as one string to avoid several JVM calls per entry."""
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    joined = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString(_PATH_SEPARATOR)
    )
    return joined.split(_PATH_SEPARATOR) if joined else []


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
