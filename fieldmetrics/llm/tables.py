"""Schemas for the text tables, and helpers to read them and filter rows by ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics.storage import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Maximum number of IDs to broadcast in a join.
_MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, including any columns beyond the standard schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with the operators' own columns."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add a unique ``row_key`` and materialize the result, so even duplicate rows have a stable join key."""
    return materialize(df.withColumn("row_key", F.monotonically_increasing_id()))


def drop_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``doc_ids``, using null-safe equality."""
    return _filter_by_id(docs, doc_ids, "left_anti")


def keep_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``doc_ids``, using null-safe equality."""
    return _filter_by_id(docs, doc_ids, "left_semi")


def _filter_by_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting small ID lists to avoid shuffling the document text."""
    ids = materialize(doc_ids.select("doc_id"))
    if ids.count() <= _MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)
