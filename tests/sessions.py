"""SparkSession setup and configuration helpers for tests."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Spread even small inputs across multiple partitions to mimic large tables.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# On small inputs, the JVM's optimising JIT compiler costs more time than it saves.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def create_local_session(temp_dir: Path, master: str = "local[*]") -> SparkSession:
    """Create a local session in a time zone with daylight saving to expose time zone dependencies."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = SparkSession.builder.master(master).config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override one Spark config value for the duration of a ``with`` block.

    When blocks overlap across threads, only the one that changed the value restores it.
    """
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override multiple Spark config values for the duration of a ``with`` block."""
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(session_setting(spark, key, value))
        yield
