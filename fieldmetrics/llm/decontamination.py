"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding word windows, each represented as a set of positional shingles.
A document span that meets the containment threshold must include one of the window's few rarest shingles
(its prefix). Only prefixes are joined with the documents, so frequent phrases never fan out.

The benchmark is a regular table and may be of any size. Only a Bloom filter of bounded size is
broadcast, and its sole purpose is to drop non-matching shingles during the scan.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.llm.tables import select_id_and_text, with_row_keys
from fieldmetrics.llm.tasks import (
    Batches,
    as_lists,
    sizes_to_offsets,
    map_batches,
    expand_ranges,
    text_slices,
)
from fieldmetrics.llm.words import NOT_ALPHANUMERIC, Words, hash_values
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.storage import materialize

# Bloom filter size in bits per shingle, capped at 2 ** 20 64-bit words in total.
_FILTER_BITS_PER_SHINGLE = 1024
_MAX_FILTER_WORDS = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the spans of each document that match a window of a benchmark item.

    Text is tokenized on ASCII punctuation, whitespace and control characters, and A-Z is lowercased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It
    matches a span of the same length that has at least ``min_containment`` of its shingles at the same
    offsets; a threshold of 1 requires an exact match.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words in any match), ``spans`` (those words as
    disjoint, zero-based ``[start, end)`` ranges) and ``item_ids`` (sorted). Null text has no words, and
    an item without words matches nothing. Every document row yields one output row, including duplicates
    and rows with a null id. Item ids are deduplicated; a null item id is omitted, but its matched words
    still count. Other columns are ignored. Empty input yields no rows, and an empty benchmark no hits.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "windows and shingles need a word, and the containment must be in (0, 1]"
        )
    docs = select_id_and_text(docs)
    item_windows = materialize(
        _build_item_windows(benchmark, window_words, shingle_words)
    )
    windows = materialize(item_windows.drop("item_id").distinct())
    prefixes = materialize(_select_prefix_shingles(windows, docs, min_containment))

    probes_type = (
        "array<struct<position bigint, shingle bigint, context array<string>>>"
    )
    probe_fn = partial(
        _probe_documents, _ShingleBloomFilter.broadcast(prefixes), window_words
    )
    probed_docs = with_row_keys(
        map_batches(
            docs, probe_fn, f"doc_id bigint, n_words bigint, probes {probes_type}"
        )
    )
    occurrences = materialize(_find_occurrences(probed_docs, prefixes, window_words))

    matched_items = lookup_join(
        occurrences.select("row_key", "phrase").distinct(), item_windows, ["phrase"]
    )
    items_per_doc = matched_items.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return (
        probed_docs.join(_merge_hit_spans(occurrences), "row_key", "left")
        .join(items_per_doc, "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per item and window, with its text (``phrase``), shingles and shingle ``width``."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = map_batches(
        benchmark.select("item_id", F.col("text").cast("string")),
        partial(_split_into_windows, window_words, shingle_words),
        f"item_id {id_type}, phrase array<string>, width bigint, shingles array<bigint>",
    )
    return windows.withColumn("phrase", F.array_join("phrase", " "))


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed."""
    n_shingles = F.size("shingles")
    window_shingles = windows.select(
        "phrase",
        "width",
        (n_shingles + F.col("width") - 1).alias("size"),
        (n_shingles - F.ceil(F.round(n_shingles * min_containment, 9))).alias(
            "may_lack"
        ),
        F.posexplode("shingles").alias("place", "shingle"),
    )
    count_fn = partial(_count_shingles, _ShingleBloomFilter.broadcast(window_shingles))
    frequencies = (
        map_batches(docs.select("text"), count_fn, "shingle bigint, frequency bigint")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    by_frequency = Window.partitionBy("phrase").orderBy(
        F.zeroifnull("frequency"), "shingle", "place"
    )
    return (
        lookup_join(window_shingles, frequencies, ["shingle"], "left")
        .withColumn("rarer", F.row_number().over(by_frequency) - 1)
        .filter(F.col("rarer") <= F.col("may_lack"))
        .drop("frequency", "rarer")
    )


def _find_occurrences(
    probed_docs: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Join probes with prefixes, apply the length and position filters, and verify the candidates."""
    probes = probed_docs.select("row_key", "n_words", F.inline("probes"))
    size = F.col("size")
    start = F.col("position") - F.col("place")
    is_long_enough = F.col("n_words") >= size
    is_in_bounds = start.between(0, F.col("n_words") - size)
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    start_in_context = F.greatest(start - context_start + 1, F.lit(1))
    candidates = (
        lookup_join(probes, prefixes, ["shingle"])
        .filter(is_long_enough & is_in_bounds)
        .withColumn(
            "stretch",
            F.slice("context", start_in_context.cast("int"), size.cast("int")),
        )
    )

    width = F.col("width").cast("int")
    mismatches = F.filter(
        F.sequence(F.lit(1), (size - width + 1).cast("int")),
        lambda pos: F.slice("stretch", pos, width)
        != F.slice(F.split("phrase", " "), pos, width),
    )
    is_exact_match = F.array_join("stretch", " ") == F.col("phrase")
    return candidates.filter(
        is_exact_match | (F.size(mismatches) <= F.col("may_lack"))
    ).select("row_key", "phrase", start.alias("start"), (start + size).alias("end"))


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences into disjoint spans, and count the words in them."""
    by_position = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn(
            "opens", prev_max_end.isNull() | (F.col("start") > prev_max_end)
        )
        .withColumn("span", F.count_if("opens").over(by_position))
        .groupBy("row_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter (two bits of one 64-bit word per shingle) and the shingle widths it covers."""

    words: np.ndarray
    widths: list[int]

    @classmethod
    def broadcast(cls, shingles: DataFrame) -> Broadcast:
        count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        n_slots = min(
            1 << (count * _FILTER_BITS_PER_SHINGLE // 64).bit_length(),
            _MAX_FILTER_WORDS,
        )
        bitmask = F.expr(
            "shiftleft(1L, int(shingle >>> 58)) | shiftleft(1L, int(shingle >>> 52 & 63))"
        )
        slot = F.col("shingle").bitwiseAND(n_slots - 1)
        slot_masks = (
            shingles.groupBy(slot.alias("slot"))
            .agg(F.bit_or(bitmask).alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(n_slots, np.int64)
        bitset[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return shingles.sparkSession.sparkContext.broadcast(cls(bitset, sorted(widths)))

    def scan(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each shingle that passes the filter, sorted by position."""
        hashes = _hash_words(words)
        hits = [np.zeros((2, 0), np.int64)]
        for width in self.widths:
            shingles = _hash_shingles(hashes, width)
            block = self.words[shingles & (len(self.words) - 1)]
            positions = np.flatnonzero(
                block >> (shingles >> 58 & 63) & block >> (shingles >> 52 & 63) & 1
            )
            positions = positions[
                positions + width
                <= words.bounds[np.searchsorted(words.bounds, positions, "right")]
            ]
            hits.append(np.stack([positions, shingles[positions]]))
        positions, shingles = np.concatenate(hits, axis=1)
        order = np.argsort(positions, kind="stable")
        return positions[order], shingles[order]


def _split_into_windows(
    window_words: int, shingle_words: int, batches: Batches
) -> Batches:
    for items in text_slices(batches):
        words = Words.split(items["text"], NOT_ALPHANUMERIC)
        hashes = _hash_words(words)
        sizes = np.minimum(words.counts, window_words)
        for width in range(1, shingle_words + 1):
            selected = np.flatnonzero(np.minimum(sizes, shingle_words) == width)
            n_windows = (words.counts - sizes + 1)[selected]
            item_indices = np.repeat(selected, n_windows)
            starts = expand_ranges(words.bounds[selected], n_windows)
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(item_indices),
                    "phrase": _gather_slices(
                        words.values.view(pa.string()), starts, sizes[item_indices]
                    ),
                    "width": np.full(len(item_indices), width),
                    "shingles": _gather_slices(
                        pa.array(_hash_shingles(hashes, width)),
                        starts,
                        sizes[item_indices] - width + 1,
                    ),
                }
            )


def _count_shingles(wanted: Broadcast, batches: Batches) -> Batches:
    for docs in text_slices(batches):
        _, shingles = wanted.value.scan(Words.split(docs["text"], NOT_ALPHANUMERIC))
        yield pa.record_batch(
            list(np.unique(shingles, return_counts=True)), ["shingle", "frequency"]
        )


def _probe_documents(wanted: Broadcast, window_words: int, batches: Batches) -> Batches:
    """Yield each document's candidate prefix shingles, with enough context words to verify a window."""
    for docs in text_slices(batches):
        words = Words.split(docs["text"], NOT_ALPHANUMERIC)
        positions, shingles = wanted.value.scan(words)
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        starts = np.maximum(positions - window_words + 1, words.bounds[doc_indices])
        ends = np.minimum(positions + window_words, words.bounds[doc_indices + 1])
        context = _gather_slices(words.values.view(pa.string()), starts, ends - starts)
        probes = pa.StructArray.from_arrays(
            [positions - words.bounds[doc_indices], shingles, context],
            ["position", "shingle", "context"],
        )
        probes = as_lists(np.searchsorted(positions, words.bounds), probes)
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "n_words": words.counts, "probes": probes}
        )


def _hash_words(words: Words) -> np.ndarray:
    vocabulary, codes = words.distinct()
    return hash_values(vocabulary)[codes]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sequence of ``width`` consecutive words. A collision only costs an extra verification."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + count]
    return hashes.view(np.int64)


def _gather_slices(
    values: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    return as_lists(sizes_to_offsets(sizes), values.take(expand_ranges(starts, sizes)))
