"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Only ``doc_id`` and ``text`` are required. Every stage except the last preserves all input columns,
regardless of name. Texts are always evaluated in full, and empty input produces empty output.

Run it with ``python corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics.llm import decontamination, pseudonyms, queries, simhash
from fieldmetrics.llm.sequence_store import SequenceStore
from fieldmetrics.llm.tables import read_table, drop_by_ids
from fieldmetrics.llm.tasks import small_batches
from fieldmetrics.session import build_session
from fieldmetrics.storage import new_unique_path, output_path, scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk, toxic, blank and null texts using a classifier trained on the labels table.

    Rows with the same ID are kept or dropped together.
    """
    with small_batches(spark):
        scores_df = queries.fit_and_score_quality(
            docs, read_table(spark, sf_dir, "labels")
        )
        return drop_by_ids(docs, scores_df.filter(~F.col("keep")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping one row with the smallest ID per cluster.

    Clusters link fingerprints within a Hamming distance of 3. Null and blank texts count as duplicates
    of each other.
    """
    with small_batches(spark):
        return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts never match.

    Rows with the same ID are kept or dropped together.
    """
    with small_batches(spark):
        matches_df = decontamination.find_contamination(
            docs, read_table(spark, sf_dir, "benchmark")
        )
        return drop_by_ids(docs, matches_df.filter(F.col("n_hit") > 0))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and secrets, and update ``n_chars`` if present. Keeps all rows, even null texts."""
    aliases = [
        name if name in ("text", "n_chars") else f"other{i}"
        for i, name in enumerate(docs.columns)
    ]
    masked_df = pseudonyms.pseudonymize(
        docs.toDF(*aliases), queries.get_pseudonym_key(spark)
    )
    if "n_chars" in aliases:
        length = F.when(F.size("pseudonyms") > 0, F.length("text")).cast(
            docs.schema["n_chars"].dataType
        )
        masked_df = masked_df.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return masked_df.select(*aliases).toDF(*docs.columns)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write training sequences to ``sequences`` under ``output_dir`` or a new shared storage directory.

    Returns the position of every chunk of every row, with the path of its token IDs in ``store``.
    Null texts are treated as empty, and texts longer than a sequence are split into chunks.
    """
    path = output_path(spark, output_dir, "sequences")
    with small_batches(spark):
        store = SequenceStore.write(
            docs, path, queries.load_sequence_encoder(), queries.SEQUENCE_TOKENS
        )
    return store.pieces().withColumn("store", F.lit(path))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_pseudonyms", pseudonymize),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    Stage outputs and ``sequences`` are written to new subdirectories of ``output_dir`` or shared storage.
    """
    base_dir = output_dir or new_unique_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch(spark):
            result_df = (
                pack(spark, docs, sf_dir, base_dir)
                if stage is pack
                else stage(spark, docs, sf_dir)
            )
            result_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line. Requires a configured pseudonymization key."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="folder that gets one Parquet table per stage, and the sequences"
    )
    options = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if not spark.conf.get(queries.PSEUDONYM_KEY_SETTING, None):
        parser.error(
            f"set {queries.PSEUDONYM_KEY_SETTING}, or anyone could undo the pseudonyms"
        )
    run(spark, options.tables, options.output)


if __name__ == "__main__":
    main()
