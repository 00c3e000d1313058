"""Queries that run each operator with its production settings on a directory of tables."""

import warnings
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics.llm import (
    collocations,
    decontamination,
    extraction,
    language_model,
    merkle,
    neighbours,
    packing,
    pseudonyms,
    sentence_pieces,
    simhash,
)
from fieldmetrics.llm.quality import QualityModel, grades_from_labels
from fieldmetrics.llm.tables import read_table
from fieldmetrics.llm.tasks import run_and_materialize
from fieldmetrics.llm.token_store import TokenStore
from fieldmetrics.llm.tokenizing import DocumentEncoder, tokenizer_path
from fieldmetrics.storage import output_path

SEQUENCE_TOKENS = 4096
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.fieldmetrics.pseudonym.secret"
_DEMO_KEY = "public demonstration key"


def run_to_the_end(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to materialize its result and release its intermediate tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return run_and_materialize(spark, partial(query, spark, *args, **kwargs))

    return wrapper


@run_to_the_end
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched benchmark items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


@run_to_the_end
def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets pseudonymized, and the number of replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonyms.pseudonymize(docs, get_pseudonym_key(spark))
    return pseudonymized.select(
        "doc_id", "text", F.size("pseudonyms").cast("bigint").alias("n_pseudonyms")
    )


@run_to_the_end
def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine similarity, of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


@run_to_the_end
def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, and read back each one's offset, length and checksum."""
    encoder = DocumentEncoder(
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    store_dir = output_path(spark, output_dir, "token_store")
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"), store_dir, encoder
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


@run_to_the_end
def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict each document's expected grade and probability of being clean."""
    return fit_and_score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


@run_to_the_end
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 6/7 of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), is_held_out
    )


@run_to_the_end
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "fits_wrapper",
    )


@run_to_the_end
def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        docs, load_sequence_encoder(tokenizer_dir), SEQUENCE_TOKENS
    )
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS).pieces


@run_to_the_end
def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, and digests of its token ids and decoded text."""
    model = sentence_pieces.SentencePieceModel(
        tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode_documents(docs, model, decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@run_to_the_end
def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


@run_to_the_end
def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf, its language's subroot, the corpus root and the inclusion proof."""
    return merkle.build_manifest(read_table(spark, data_dir, "documents"))


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the quality model on the labelled documents, then score all documents."""
    return QualityModel.fit(docs, grades_from_labels(labels)).score(docs)


def load_sequence_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the encoder with the vocabulary and end-of-document token id used for training sequences."""
    return DocumentEncoder(tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} isn't set, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return key or _DEMO_KEY
