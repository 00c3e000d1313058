"""Exact per-language counts of a corpus's frequent words and phrases.

Words are counted first, and the frequent ones are assigned ids. The corpus is stored once as streams of
these ids. Then, for each phrase length, every task counts its phrases in quotient filters (see
``quotient_filter``). The filters are partitioned into stripes of the key space and merged per stripe,
so even a heavily skewed phrase is shuffled as just one counter per filter.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.llm.quotient_filter import CountingFilter, KeyLayout
from fieldmetrics.llm.tables import with_row_keys
from fieldmetrics.llm.tasks import (
    Batches,
    as_binary,
    as_lists,
    from_binary,
    map_batches,
    map_groups,
    text_slices,
)
from fieldmetrics.llm.words import Words
from fieldmetrics.operators.ordering import with_row_number
from fieldmetrics.storage import materialize, staged

UNDETERMINED_LANG = "und"

# Segment delimiters, which no phrase crosses, and word separators.
_PIECE_ENDS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_BOUNDARY_TOKEN = b"\n"
_BOUNDARY_TRANSLATION_TABLE = bytes.maketrans(
    _PIECE_ENDS, _BOUNDARY_TOKEN * len(_PIECE_ENDS)
)
_SLICE_BYTES = 1 << 20
# Longer words aren't broadcast, so the word limit also bounds the broadcast size in bytes.
_BROADCAST_TERM_BYTES = 64
_FILTER_SCHEMA = "stripe bigint, n_keys bigint, filter binary"
# The origin id distinguishes filters, even identical ones such as those from duplicate files.
_FILTER_WITH_ORIGIN_SCHEMA = f"{_FILTER_SCHEMA}, origin bigint"


@dataclass(frozen=True)
class ResourceLimits:
    """Size limits for tasks and broadcasts. These affect the execution plan but never the counts.

    Words beyond the most frequent ``broadcast_words`` get their ids through a join. Up to ``sieve_keys``
    frequent phrases are broadcast to prune longer ones that can't be frequent; if there are more, that
    length isn't used for pruning. A filter is built or merged from about ``filter_keys`` keys, and is split
    into at most ``2 ** split_bits`` stripes per shuffle.
    """

    broadcast_words: int = 1 << 18
    sieve_keys: int = 1 << 21
    filter_keys: int = 1 << 20
    split_bits: int = 8


@dataclass(frozen=True)
class PhraseCounts:
    """Word and phrase counts for a corpus.

    ``totals`` has each ``lang`` and its word count ``n``. ``words`` has each frequent word's ``word_id``,
    ``lang``, ``word`` and ``count``; ids are unique across languages. ``phrases`` has the ``ids`` and
    ``count`` of every frequent phrase, including single words.
    """

    totals: DataFrame
    words: DataFrame
    phrases: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    limits: ResourceLimits = ResourceLimits(),
) -> PhraseCounts:
    """Count, per ``lang``, all phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Texts are ASCII-lowercased and split into segments at ``.,;:!?`` and line breaks; spaces and tabs
    separate words. A phrase lies within one segment, and occurrences may overlap.
    """
    sc = docs.sparkSession.sparkContext
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))
    docs = docs.select(lang.alias("lang"), F.col("text").cast("string"))
    totals_df, words_df = _count_words(docs, min_count)
    n_words = words_df.count()
    streams_df = _build_id_streams(docs, words_df, n_words, limits)

    phrase_dfs = [words_df.select(F.array("word_id").alias("ids"), "count")]
    sieves: dict[int, Broadcast] = {}
    for length in range(2, max_words + 1):
        layout = KeyLayout(length, max(n_words.bit_length(), 1))
        count_fn = partial(_count_in_filters, layout, dict(sieves), limits.filter_keys)
        counts_df = map_batches(streams_df, count_fn, _FILTER_SCHEMA).withColumn(
            "origin", F.monotonically_increasing_id()
        )
        with staged(counts_df) as filters_df:
            frequent_df = materialize(
                _merge_filters_by_stripe(filters_df, min_count, limits)
            )
        if not (n_frequent := _count_total_keys(frequent_df)):
            break
        phrase_dfs.append(
            map_batches(
                frequent_df,
                partial(_list_phrases, layout),
                "ids array<bigint>, count bigint",
            )
        )
        if length < max_words and n_frequent <= limits.sieve_keys:
            sieves[length] = sc.broadcast(
                CountingFilter.merge(_deserialize_filters(frequent_df.toArrow()))
            )
    return PhraseCounts(
        totals_df, words_df, materialize(reduce(DataFrame.union, phrase_dfs))
    )


def _count_words(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Return per-language totals and the frequent words, with ids assigned by descending frequency."""
    grouped = map_batches(
        docs, _count_words_in_batches, "lang string, word binary, count bigint"
    ).groupBy("lang", "word")
    is_total = F.isnull("word")
    counts_df = grouped.agg(F.sum("count").alias("count"))
    filtered_df = materialize(
        counts_df.filter(is_total | (F.col("count") >= min_count))
    )
    words_df = with_row_number(
        filtered_df.filter(~is_total),
        [F.desc("count"), F.asc("lang"), F.asc("word")],
        "word_id",
    )
    return filtered_df.filter(is_total).select(
        "lang", F.col("count").alias("n")
    ), materialize(words_df)


def _build_id_streams(
    docs: DataFrame, words_df: DataFrame, n_words: int, limits: ResourceLimits
) -> DataFrame:
    """Encode texts as streams of word ``ids``, where 0 marks a segment boundary or a rare word."""
    term = F.concat(F.col("lang").cast("binary"), F.lit(b" "), "word")
    terms_df = words_df.select("word_id", term.alias("term"))
    should_broadcast = (F.col("word_id") <= limits.broadcast_words) & (
        F.length("term") <= _BROADCAST_TERM_BYTES
    )
    lookup_table = terms_df.filter(should_broadcast).toArrow().combine_chunks()
    is_partial = len(lookup_table) < n_words
    id_type = _id_type(n_words.bit_length())
    encode_fn = partial(
        _encode,
        docs.sparkSession.sparkContext.broadcast(lookup_table),
        is_partial,
        id_type,
    )
    streams_df = with_row_keys(
        map_batches(docs, encode_fn, "ids binary, unknown array<binary>")
    )
    if not is_partial:
        return streams_df.select("ids")
    # Join skew is limited: a stream looks up each remaining word once, and the most frequent were broadcast.
    resolved_df = (
        streams_df.select("row_key", F.posexplode("unknown").alias("place", "term"))
        .join(terms_df, "term")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("place", "word_id")).alias("answers"))
    )
    joined_df = streams_df.select("row_key", "ids").join(resolved_df, "row_key", "left")
    return materialize(
        map_batches(joined_df, partial(_resolve_unknown_ids, id_type), "ids binary")
    )


def _merge_filters_by_stripe(
    filters_df: DataFrame, min_count: int, limits: ResourceLimits
) -> DataFrame:
    """Merge filters into one per stripe, keeping only the frequent keys.

    Stripes are narrowed in stages. A stripe still too wide for one task is salted and merged in several
    groups, so that merges don't grow and shuffled parts don't shrink as the corpus grows.
    """
    parallelism = filters_df.sparkSession.sparkContext.defaultParallelism
    bits_left = math.ceil(
        math.log2(
            max(_count_total_keys(filters_df) / limits.filter_keys, parallelism, 2)
        )
    )
    while bits_left:
        bits = min(bits_left, limits.split_bits)
        bits_left -= bits
        parts_df = map_batches(
            filters_df, partial(_split_filters, bits), _FILTER_WITH_ORIGIN_SCHEMA
        )
        salted_df = parts_df.withColumn(
            "share", F.pmod(F.xxhash64("origin"), F.lit(1 << bits_left))
        )
        merge_fn = partial(_merge_filter_group, 1 if bits_left else min_count)
        filters_df = map_groups(
            salted_df, ["stripe", "share"], merge_fn, _FILTER_WITH_ORIGIN_SCHEMA
        )
    return filters_df


def _count_total_keys(filters_df: DataFrame) -> int:
    return filters_df.agg(F.sum("n_keys")).first()[0] or 0


def _distinct_words(docs: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the distinct (language, word) pairs and each word occurrence's index into them.

    The boundary token that ends each segment and each text counts as a word here.
    """
    offsets, data = from_binary(docs["text"])
    normalized = as_binary(
        offsets,
        np.frombuffer(data.tobytes().translate(_BOUNDARY_TRANSLATION_TABLE), np.uint8),
    )
    terminated = pc.binary_join_element_wise(normalized, b"", _BOUNDARY_TOKEN)
    words = Words.split(
        pc.replace_substring(terminated, _BOUNDARY_TOKEN, b" %b " % _BOUNDARY_TOKEN),
        _BLANKS,
    )
    distinct, codes = words.distinct()
    langs = docs["lang"].dictionary_encode()
    lang_codes = langs.indices.to_numpy().astype(np.int64).repeat(words.counts)
    pairs = pa.array(lang_codes << 32 | codes).dictionary_encode()
    lang_indices, word_indices = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
    return (
        langs.dictionary.take(lang_indices),
        distinct.take(word_indices),
        pairs.indices.to_numpy(),
    )


def _count_words_in_batches(batches: Batches) -> Batches:
    """Yield partial counts per language and word; rows with a null word hold the language totals."""
    for docs in text_slices(batches):
        langs, words, codes = _distinct_words(docs)
        counts = pa.table({"lang": langs, "word": words, "count": np.bincount(codes)})
        counts = counts.filter(pc.not_equal(words, _BOUNDARY_TOKEN))
        totals = counts.group_by("lang", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from counts.to_batches()
        columns = [
            totals["lang"],
            pa.nulls(len(totals), pa.binary()),
            totals["count_sum"],
        ]
        yield from pa.table(columns, counts.column_names).to_batches()


def _encode(
    sent: Broadcast, is_partial: bool, id_type: str, batches: Batches
) -> Batches:
    """Yield one id stream per slice. If the vocabulary ``sent`` is partial, id ``-1 - i`` means ``unknown[i]``."""
    vocab_terms = sent.value["term"]
    vocab_ids = np.append(sent.value["word_id"].to_numpy(), 0).astype(id_type)
    for docs in text_slices(batches, max_bytes=_SLICE_BYTES):
        langs, words, codes = _distinct_words(docs)
        terms = pc.binary_join_element_wise(langs.cast(pa.binary()), words, b" ")
        ids = vocab_ids[pc.index_in(terms, vocab_terms).fill_null(-1).to_numpy()]
        unknown = np.flatnonzero((ids == 0) & is_partial)
        ids[unknown] = -1 - np.arange(len(unknown))
        yield pa.record_batch(
            {
                "ids": [ids[codes].tobytes()],
                "unknown": as_lists([0, len(unknown)], terms.take(unknown)),
            }
        )


def _resolve_unknown_ids(id_type: str, batches: Batches) -> Batches:
    for batch in batches:
        for stream, matches in zip(batch["ids"], batch["answers"]):
            ids = np.frombuffer(stream.as_buffer(), id_type).copy()
            resolved_ids = np.zeros(len(ids), id_type)
            if matches.is_valid:
                resolved_ids[matches.values.field("place").to_numpy()] = (
                    matches.values.field("word_id").to_numpy()
                )
            ids[ids < 0] = resolved_ids[-1 - ids[ids < 0]]
            yield pa.record_batch({"ids": [ids.tobytes()]})


def _count_in_filters(
    layout: KeyLayout,
    sieves: Mapping[int, Broadcast],
    filter_keys: int,
    batches: Batches,
) -> Batches:
    pending: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        keys = np.concatenate(pending)
        pending.clear()
        return _filters_to_record_batch([CountingFilter.count(keys, layout.lead_bits)])

    for streams in text_slices(batches, "ids", _SLICE_BYTES):
        _, ids = from_binary(streams["ids"], _id_type(layout.id_bits))
        pending.append(_candidate_keys(ids, layout, sieves))
        if sum(map(len, pending)) >= filter_keys:
            yield flush()
    if pending:
        yield flush()


def _candidate_keys(
    ids: np.ndarray, layout: KeyLayout, sieves: Mapping[int, Broadcast]
) -> np.ndarray:
    """Return the keys of a stream's phrases, pruning those with a subphrase known to be infrequent."""

    def build_keys(starts: np.ndarray, length: int) -> np.ndarray:
        return KeyLayout(length, layout.id_bits).permuted(
            [ids[starts + offset] for offset in range(length)]
        )

    starts = np.flatnonzero(ids)
    for length in range(2, layout.length + 1):
        starts = starts[:-1][np.diff(starts) == 1]
        if length in sieves:
            starts = starts[sieves[length].value.holds(build_keys(starts, length))]
    return build_keys(starts, layout.length)


def _split_filters(bits: int, batches: Batches) -> Batches:
    for batch in batches:
        for counting_filter, origin in zip(_iter_filters([batch]), batch["origin"]):
            if parts := list(counting_filter.split(bits)):
                yield _filters_to_record_batch(parts).append_column(
                    "origin", pa.repeat(origin, len(parts))
                )


def _merge_filter_group(min_count: int, parts: pa.Table) -> pa.Table:
    merged = _filters_to_record_batch(
        [CountingFilter.merge(_deserialize_filters(parts), min_count)]
    )
    return pa.table(
        merged.append_column("origin", pa.repeat(pc.min(parts["origin"]), 1))
    )


def _list_phrases(layout: KeyLayout, batches: Batches) -> Batches:
    for counting_filter in _iter_filters(batches):
        ids = layout.ids(counting_filter.keys()).astype(np.int64)
        offsets = np.arange(len(ids) + 1) * layout.length
        yield pa.record_batch(
            {"ids": as_lists(offsets, ids.ravel()), "count": counting_filter.counts}
        )


def _iter_filters(batches: Batches) -> Iterator[CountingFilter]:
    return (
        CountingFilter.from_bytes(serialized.as_py())
        for batch in batches
        for serialized in batch["filter"]
    )


def _deserialize_filters(table: pa.Table) -> list[CountingFilter]:
    return list(_iter_filters(table.to_batches()))


def _filters_to_record_batch(filters: list[CountingFilter]) -> pa.RecordBatch:
    rows = [
        {"stripe": f.stripe, "n_keys": len(f.counts), "filter": f.to_bytes()}
        for f in filters
    ]
    return pa.RecordBatch.from_pylist(rows)


def _id_type(id_bits: int) -> str:
    return "<i4" if id_bits < 32 else "<i8"
