"""Document scoring with a class-based recurrent language model trained on the corpus.

The network in ``gru`` predicts word classes, called units. Each frequent word has its own unit; other words
are bucketed by suffix hash and split their unit's probability by add-one smoothed training counts.
The model therefore covers the full corpus vocabulary, and reduces to a unigram model when untrained.

Word counts stay in a Spark table. Counts for a bounded number of common words are broadcast, which also
removes the hot keys from the join that looks up the remaining words.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.llm.gru import END, Network
from fieldmetrics.llm.tables import with_row_keys
from fieldmetrics.llm.tasks import (
    Batches,
    as_binary,
    as_lists,
    from_binary,
    map_batches,
    text_slices,
)
from fieldmetrics.llm.words import WHITE_SPACE, Words
from fieldmetrics.storage import materialize, materialize_parts

# Words are never empty, so the empty string is safe to use as the end-of-sequence (EOS) token.
_EOS_TOKEN = b""
_SUFFIX_BYTES = 3
# Longer words are excluded from the common words to bound the broadcast size.
_MAX_COMMON_WORD_BYTES = 64
# Use larger slices than usual: they have fewer distinct words per byte and more streams for the network.
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters.

    Training runs for one epoch, split into at least ``stages`` stages. In each stage, tasks train model
    replicas on shards of about ``task_tokens`` tokens, and their weights are averaged. ``window`` is the
    truncated backpropagation length in steps. ``common_words`` doesn't affect the results.
    """

    hidden: int = 16
    word_units: int = 192
    ending_units: int = 192
    window: int = 16
    learning_rate: float = 0.02
    stages: int = 4
    task_tokens: int = 2_000_000
    common_words: int = 400_000

    def __post_init__(self):
        num_units = self.word_units + self.ending_units
        if (
            not 0 < self.word_units < num_units <= 65536
            or self.common_words < self.word_units
        ):
            raise ValueError(
                "there must be units of both kinds, 65,536 at most, and common words for them"
            )

    def schedule(self, tokens: int) -> tuple[int, int]:
        """Return the number of stages and shards per stage for the given training token count.

        Both grow with its square root, so more data adds sequential updates as well as replicas.
        """
        total_shards = tokens / self.task_tokens
        num_stages = max(self.stages, int(math.sqrt(total_shards)))
        return num_stages, max(1, math.ceil(total_shards / num_stages))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents that aren't ``held_out``, then score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and one EOS token is appended.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram model), ``score``
    (log10 probability under the trained model) and ``perplexity``.

    Null text produces only the EOS token. Every row is counted and scored, including duplicates and rows
    with a null ID; a null ``held_out`` is treated as true. With no training data, the base score
    is 0 and the model is uniform over its units. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col("text").cast("string"),
    )
    partial_counts = map_batches(
        docs.filter(~F.col("held_out")), _count_words, "word binary, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _Lexicon.of(word_counts, settings)
    broadcast_lexicon = sc.broadcast(lexicon)
    encoded = with_row_keys(
        map_batches(
            docs,
            partial(_encode, broadcast_lexicon),
            "doc_id bigint, held_out boolean, units binary, log_counts double, rare_words array<binary>",
        )
    )

    network = _train(encoded.filter(~F.col("held_out")), lexicon, settings)
    scored = map_batches(
        encoded.select("row_key", "doc_id", "held_out", "log_counts", "units"),
        partial(_score, sc.broadcast(network), np.log10(lexicon.masses)),
        "row_key bigint, doc_id bigint, held_out boolean, log_counts double,"
        " n_tokens bigint, log_units double",
    )
    rare_word_stats = (
        encoded.select("row_key", F.explode("rare_words").alias("word"))
        .join(word_counts, "word", "left")
        .groupBy("row_key")
        .agg(
            F.count_if(F.col("count").isNull()).alias("n_unknown"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    num_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    score = log_counts + F.col("log_units")
    return scored.join(rare_word_stats, "row_key", "left").select(
        "doc_id",
        "held_out",
        num_tokens,
        F.when(F.lit(lexicon.tokens > 0), num_tokens - F.zeroifnull("n_unknown"))
        .otherwise(0)
        .alias("n_known"),
        F.lit(lexicon.tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts - num_tokens * math.log10(lexicon.tokens + lexicon.distinct + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / num_tokens).alias("perplexity"),
    )


@dataclass
class _Lexicon:
    """The common words (EOS first, then by descending count) and totals for the full vocabulary.

    A unit's mass is the sum of its words' add-one smoothed counts. Suffix units get an extra 1 for unseen words.
    """

    words: pa.BinaryArray
    log_counts: np.ndarray
    word_units: int
    masses: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, word_counts: DataFrame, settings: LanguageModelConfig) -> "_Lexicon":
        word, count = F.col("word"), F.col("count")
        suffix_bucket = (
            F.crc32(F.substring(word, -_SUFFIX_BYTES, _SUFFIX_BYTES))
            % settings.ending_units
        )
        # Bin counts on a log scale (four bins per doubling) so the histogram stays small for any corpus size.
        count_bin = F.floor(4 * F.log2(count))
        histogram = (
            word_counts.groupBy(suffix_bucket, count_bin)
            .agg(F.count("*"), F.sum(count))
            .collect()
        )
        suffix_buckets, count_bins, distinct_counts, token_counts = (
            np.array(histogram, np.int64).reshape(-1, 4).T
        )
        words_at_or_above_bin = np.cumsum(
            np.bincount(count_bins, distinct_counts, 1)[::-1]
        )[::-1]
        is_common = count_bin >= int(
            (words_at_or_above_bin > settings.common_words).sum()
        )
        is_eos = word == F.lit(_EOS_TOKEN)
        short_words = word_counts.filter(F.octet_length(word) <= _MAX_COMMON_WORD_BYTES)
        top_words = short_words.orderBy(is_eos.desc(), count.desc(), word).limit(
            settings.word_units
        )
        common = short_words.filter(is_common).union(top_words).toArrow()

        default_eos = pa.table({"word": [_EOS_TOKEN], "count": [0]}, common.schema)
        common = (
            pa.concat_tables([common, default_eos])
            .group_by("word")
            .aggregate([("count", "max")])
        )
        common = common.append_column("is_end", pc.equal(common["word"], _EOS_TOKEN))
        common = common.sort_by(
            [
                ("is_end", "descending"),
                ("count_max", "descending"),
                ("word", "ascending"),
            ]
        )
        words = common["word"].combine_chunks()
        smoothed = common["count_max"].to_numpy() + 1.0

        num_word_units = min(settings.word_units, len(words))
        seen_masses = np.where(
            smoothed[:num_word_units] > 1, smoothed[:num_word_units], 0
        )
        excluded_masses = np.bincount(
            _hash_suffixes(words[:num_word_units], settings.ending_units),
            seen_masses,
            settings.ending_units,
        )
        suffix_masses = (
            np.bincount(
                suffix_buckets, token_counts + distinct_counts, settings.ending_units
            )
            - excluded_masses
            + 1
        )
        masses = np.concatenate([smoothed[:num_word_units], suffix_masses])
        return cls(
            words,
            np.log10(smoothed),
            num_word_units,
            masses,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
        )

    @cached_property
    def _places(self) -> dict[bytes, int]:
        return {
            word: index
            for index, word in enumerate(self.words.to_numpy(zero_copy_only=False))
        }

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in the common words (-1 if absent) and its unit ID."""
        keys = words.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._places.get, keys, repeat(-1)), np.int64, len(keys)
        )
        suffix_units = self.word_units + _hash_suffixes(
            words, len(self.masses) - self.word_units
        )
        return indices, np.where(
            (indices >= 0) & (indices < self.word_units), indices, suffix_units
        ).astype("<u2")


def _hash_suffixes(words: pa.BinaryArray, units: int) -> np.ndarray:
    suffixes = pc.binary_slice(words, -_SUFFIX_BYTES, 1 << 30).dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, suffixes.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    return (hashes % units)[suffixes.indices.to_numpy()]


def _train(
    encoded: DataFrame, lexicon: _Lexicon, settings: LanguageModelConfig
) -> Network:
    """Train with parameter averaging. Documents are sharded in one shuffle; each stage reads only its shards."""
    sc = encoded.sparkSession.sparkContext
    network = Network.untrained(lexicon.masses, settings.hidden)
    num_stages, shards_per_stage = settings.schedule(lexicon.tokens)
    sharded = (
        encoded.select(
            F.xxhash64(F.lit("training"), "doc_id", "units").alias("draw"), "units"
        )
        .withColumn(
            "share", F.pmod("draw", F.lit(num_stages * shards_per_stage)).cast("int")
        )
        .repartitionById(num_stages * shards_per_stage, "share")
        .withColumn("stage", F.col("share") % num_stages)
        .sortWithinPartitions("stage", "draw")
    )
    for stage, stage_df in materialize_parts(sharded, "stage"):
        learning_rate = settings.learning_rate * (1 - stage / num_stages)
        train_func = partial(
            _train_local_models, sc.broadcast(network), settings, learning_rate
        )
        local_weights = map_batches(
            stage_df.select("share", "units"),
            train_func,
            "place int, weight float, tokens bigint",
        )
        weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
            "tokens"
        )
        averaged = (
            local_weights.groupBy("place")
            .agg(weighted_mean.alias("weight"))
            .toArrow()
            .sort_by("place")
        )
        network = network.with_weights(averaged["weight"].to_numpy())
    return network


def _count_words(batches: Batches) -> Batches:
    for docs in text_slices(batches, max_bytes=_SLICE_BYTES):
        words, codes = Words.split(docs["text"], WHITE_SPACE).distinct()
        yield pa.record_batch(
            {"word": words, "count": np.bincount(codes, minlength=len(words))}
        )
        yield pa.record_batch({"word": [_EOS_TOKEN], "count": [len(docs)]})


def _encode(shared: Broadcast, batches: Batches) -> Batches:
    """Encode each document as unit IDs, the summed log counts of its common tokens, and its rare words."""
    lexicon: _Lexicon = shared.value
    for docs in text_slices(batches, max_bytes=_SLICE_BYTES):
        words = Words.split(docs["text"], WHITE_SPACE)
        distinct_words, codes = words.distinct()
        indices, units = lexicon.look_up(distinct_words)
        log_counts = np.where(indices >= 0, lexicon.log_counts[indices], 0)[codes]
        rare_positions = np.flatnonzero((indices < 0)[codes])
        units_with_eos = np.insert(units[codes], words.bounds[1:], END)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "units": as_binary(
                    words.bounds + np.arange(len(docs) + 1), units_with_eos
                ),
                "log_counts": np.bincount(words.owners(), log_counts, len(docs))
                + lexicon.log_counts[END],
                "rare_words": as_lists(
                    np.searchsorted(rare_positions, words.bounds),
                    words.values.take(rare_positions),
                ),
            }
        )


def _train_local_models(
    network: Broadcast, settings: LanguageModelConfig, rate: float, batches: Batches
) -> Batches:
    for units in _iter_shard_units(batches, 2 * settings.task_tokens):
        weights = network.value.trained(units, settings.window, rate).flat
        indices = np.arange(len(weights), dtype=np.int32)
        token_counts = np.full(len(weights), len(units))
        yield pa.record_batch(
            {"place": indices, "weight": weights, "tokens": token_counts}
        )


def _iter_shard_units(batches: Batches, enough: int) -> Iterator[np.ndarray]:
    """Yield the concatenated unit IDs for each run of rows in the same shard.

    The buffer is flushed early, at a document boundary, once it holds ``enough`` tokens. A shard skewed
    by duplicate rows therefore trains several replicas instead of exhausting memory.
    """
    buffer, current_shard = bytearray(), None
    for batch in batches:
        for shard, units in zip(batch["share"].to_pylist(), batch["units"].to_pylist()):
            if buffer and (shard != current_shard or len(buffer) >= 2 * enough):
                yield np.frombuffer(buffer, "<u2")
                buffer = bytearray()
            buffer += units
            current_shard = shard
    if buffer:
        yield np.frombuffer(buffer, "<u2")


def _score(network: Broadcast, log_masses: np.ndarray, batches: Batches) -> Batches:
    """Append each document's token count and log10 probability, excluding the word-count term Spark adds later."""
    for docs in text_slices(batches, "units", _SLICE_BYTES):
        offsets, units = from_binary(docs["units"], "<u2")
        log_probs = network.value.log_likelihoods(offsets, units) / math.log(10)
        log_probs -= np.add.reduceat(log_masses[units], offsets[:-1])
        docs = docs.drop_columns("units").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )
        yield docs.append_column("log_units", pa.array(log_probs))
