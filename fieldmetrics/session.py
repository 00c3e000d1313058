"""SparkSession creation and configuration helpers."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings reduce runtime or resource usage for large jobs and do not affect results.
_TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    app_name: str = "fieldmetrics",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Caller and cluster settings override the tuning defaults."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in _TUNING_CONFIG.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count that uses every core and limits each task to about ``rows_per_task`` rows.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory needed to sort them.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )
