"""Near-duplicate detection with SimHash fingerprints.

Fingerprints within the Hamming radius share whole blocks of bits, so bucketing on those blocks finds
all close pairs (Manku, Jain and Das Sarma, WWW 2007). Each bucket is searched with the bit-sliced
comparison in ``bit_planes``. Fingerprints are deduplicated first, skewed buckets are split into
tiles of bounded size, and each task emits a spanning forest instead of every matching pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldmetrics.llm.bit_planes import find_pairs_within_radius
from fieldmetrics.llm.tables import (
    select_id_and_text,
    keep_by_ids,
    with_row_keys,
    drop_by_ids,
)
from fieldmetrics.llm.tasks import (
    Batches,
    from_binary,
    map_batches,
    map_groups,
    expand_ranges,
    text_slices,
)
from fieldmetrics.llm.words import WHITE_SPACE, Words
from fieldmetrics.operators.components import find_connected_components
from fieldmetrics.operators.joins import lookup_join
from fieldmetrics.storage import materialize, materialize_with_cleanup

_SEED = 42
_EDGE_SCHEMA = "node bigint, root bigint"
# Target average bucket size. Blocking keys are widened to reach it, at the cost of more hash tables.
_FINGERPRINTS_PER_BUCKET = 256
_FINGERPRINTS_PER_TILE = 8192
# Edges each task contracts locally before the distributed connected components step.
_LINKS_PER_TASK = 250_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint``, stored as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    of more than half of the text's shingles, counting repeats. Text with too few words forms a
    single shingle; null or blank text has fingerprint 0. Other columns are ignored.
    """
    return map_batches(
        select_id_and_text(docs),
        partial(_fingerprint_batches, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``; see :func:`group_fingerprints`."""
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), radius
    )


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    tile_fingerprints: int = _FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Every row is kept
    and matched on its own fingerprint, even if its ID is duplicated or null. ``component_id`` is
    null only if all IDs in the component are null. Each task holds about ``tile_fingerprints``
    fingerprints at a time. Empty input gives empty output.
    """
    labeled = _find_fingerprint_components(fingerprints, radius, tile_fingerprints)
    component_ids = labeled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(labeled, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest ID and all its columns.

    Rows with duplicate or null IDs are each matched on their own text. Null IDs sort last, and ties
    are broken by the smaller fingerprint, then the smaller text.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(
        F.isnull("first_id"), F.col("first_id").alias("doc_id"), "fingerprint"
    )
    min_keys = (
        _find_fingerprint_components(fingerprints, radius, _FINGERPRINTS_PER_TILE)
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    representatives = min_keys.select("first.doc_id", "first.fingerprint")

    flagged = fingerprints.withColumn("is_chosen", F.lit(False)).union(
        representatives.withColumn("is_chosen", F.lit(True))
    )
    id_counts = flagged.groupBy("doc_id").agg(
        F.count_if("is_chosen").alias("staying"),
        F.count_if(~F.col("is_chosen")).alias("rows"),
    )
    affected_ids = materialize(id_counts.filter(F.col("staying") < F.col("rows")))
    unaffected_docs = drop_by_ids(docs, affected_ids)
    ambiguous_ids = affected_ids.filter(F.col("staying") > 0)
    if ambiguous_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        _select_representative_rows(
            keep_by_ids(docs, ambiguous_ids), representatives, shingle_words
        )
    )


def blocking_key_masks(fingerprint_count: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match on at least one."""
    target_bits = math.log2(max(fingerprint_count / _FINGERPRINTS_PER_BUCKET, 1))
    blocks_per_key = next(
        (n for n in (1, 2) if 64 * n // (radius + n) >= target_bits), 3
    )
    blocks = np.array_split(np.int64(1) << np.arange(64), radius + blocks_per_key)
    return [
        int(np.bitwise_or.reduce(np.concatenate(subset)))
        for subset in combinations(blocks, blocks_per_key)
    ]


def _find_fingerprint_components(
    fingerprints: DataFrame, radius: int, tile_fingerprints: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ID (``first_id``) and component ``root``."""
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31")

    def label_components() -> DataFrame:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        roots = find_connected_components(
            _contract_edges(_build_edges(distinct, radius, tile_fingerprints))
        )
        labeled = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        return labeled.withColumn("root", F.coalesce("root", "fingerprint"))

    return materialize_with_cleanup(fingerprints.sparkSession, label_components)


def _select_representative_rows(
    docs: DataFrame, representatives: DataFrame, shingle_words: int
) -> DataFrame:
    """Select one row per representative ``doc_id`` and ``fingerprint`` when IDs alone are not unique."""
    keyed_docs = with_row_keys(docs.select(F.struct("*").alias("row")))
    fingerprints = compute_fingerprints(
        keyed_docs.select(F.col("row_key").alias("doc_id"), "row.text"), shingle_words
    )
    candidates = (
        keyed_docs.join(fingerprints.toDF("row_key", "own_print"), "row_key")
        .groupBy(F.col("row.doc_id").alias("own_id"), "own_print")
        .agg(F.min_by("row", F.struct("row.text", "row_key")).alias("row"))
    )
    join_condition = F.col("own_id").eqNullSafe(F.col("doc_id")) & (
        F.col("own_print") == F.col("fingerprint")
    )
    return candidates.join(representatives, join_condition, "left_semi").select("row.*")


def _build_edges(distinct: DataFrame, radius: int, tile_fingerprints: int) -> DataFrame:
    """Build edges that connect every pair of fingerprints within the radius, directly or transitively."""
    fingerprint = F.col("fingerprint")
    masks = blocking_key_masks(distinct.count(), radius)
    bucket_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks
    ]
    bucketed = distinct.select(
        fingerprint, F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    candidate_buckets = bucketed.groupBy("bucket").count().filter(F.col("count") > 1)

    # Salt each bucket into groups of about half a tile. Each pair of salts forms one tile.
    n_salts = F.greatest(F.ceil(2 * F.col("count") / tile_fingerprints), F.lit(2))
    salt, other_salt = F.col("own"), F.col("other")
    tiled = (
        lookup_join(bucketed, candidate_buckets, ["bucket"])
        .withColumn("own", F.pmod(F.xxhash64(fingerprint), n_salts))
        .withColumn(
            "other", F.explode(F.array_remove(F.sequence(F.lit(0), n_salts - 1), salt))
        )
        .select(
            F.xxhash64(
                "bucket", F.least(salt, other_salt), F.greatest(salt, other_salt)
            ).alias("tile"),
            fingerprint,
        )
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return materialize(
        map_batches(sorted_tiles, partial(_find_tile_edges, radius), _EDGE_SCHEMA)
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    """Shorten paths without changing the components, which avoids most of the distributed iterations."""
    n_groups = max(1, math.ceil(links.count() / _LINKS_PER_TASK))
    grouped_edges = links.withColumn(
        "share", F.pmod(F.xxhash64("node"), F.lit(n_groups))
    )
    return materialize(
        map_groups(grouped_edges, ["share"], _contract_local_edges, _EDGE_SCHEMA)
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in text_slices(batches):
        words = Words.split(batch["text"], WHITE_SPACE)
        word_offsets, word_bytes = from_binary(
            pc.binary_join_element_wise(words.values, b"", b" ")
        )
        n_shingles = np.where(
            words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
        )
        doc_idx = np.repeat(np.arange(len(n_shingles)), n_shingles)
        starts = expand_ranges(words.bounds[:-1], n_shingles)
        ends = np.minimum(starts + shingle_words, words.bounds[doc_idx + 1])
        spans = map(
            slice, word_offsets[starts].tolist(), (word_offsets[ends] - 1).tolist()
        )
        shingles = map(word_bytes.tobytes().__getitem__, spans)
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
        )

        bit_counts = [
            np.bincount(doc_idx * 256 + byte, minlength=len(n_shingles) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def _find_tile_edges(radius: int, batches: Batches) -> Batches:
    for tiles, fingerprints in _rebatch_by_tile(batches):
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        tile_ends = np.searchsorted(tiles, tiles, "right")
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), tile_ends, radius
        ):
            roots = _union_sets(roots, nodes[left], nodes[right])
        yield pa.record_batch(_star_edges(distinct, roots))


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if buffer.size:
            complete_tiles, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete_tiles
    yield buffer


def _contract_local_edges(links: pa.Table) -> pa.Table:
    distinct, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    return pa.table(
        _star_edges(
            distinct, _union_sets(np.arange(len(distinct)), *endpoints.reshape(2, -1))
        )
    )


def _union_sets(roots: np.ndarray, nodes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). ``roots`` maps every node to the smallest node in its set."""
    while (is_disjoint := roots[nodes] != roots[other]).any():
        nodes = roots[nodes[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(nodes, other), np.minimum(nodes, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _star_edges(values: np.ndarray, roots: np.ndarray) -> dict[str, np.ndarray]:
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"node": values[non_roots], "root": values[roots[non_roots]]}
