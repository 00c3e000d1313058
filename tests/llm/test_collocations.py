"""Test quotient filters against ``Counter``, and collocations against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldmetrics.llm import collocations, queries
from fieldmetrics.llm.collocations import mine_collocations
from fieldmetrics.llm.phrase_counts import ResourceLimits
from fieldmetrics.llm.quotient_filter import CountingFilter, KeyLayout
from fieldmetrics.llm.sql import PHRASE_COLLOCATIONS_SQL
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, run_sql, table


def reference_collocations(
    rows: list[tuple], min_count: int, subsumption_percent: int, top_k: int
) -> list[tuple]:
    counts_by_lang: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, 6):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*[words[i:] for i in range(size)])
                )
    results = []
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = [
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subsumed = {
            longer[start:end]
            for longer in candidates
            for start in range(len(longer))
            for end in range(start + 2, min(start + len(longer), len(longer) + 1))
            if 100 * counts[longer] >= subsumption_percent * counts[longer[start:end]]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, *split_counts = min(
                (1000 * counts[phrase] * n_words // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append(
                (b" ".join(phrase), counts[phrase], *split_counts, n_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0]))
        results += [
            (lang, rank, row[0].decode(), *row[1:])
            for rank, row in enumerate(scored[:top_k], 1)
        ]
    return results


def make_corpus() -> list[tuple]:
    """Build edge-case rows plus synthetic texts from a few words and fixed phrases; a third are duplicates."""
    rng = random.Random(0)
    words = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "中",
        "x\xa0y",
        "New York",
        "once upon a time in",
        "z" * 80 + " q",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "?!"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(120)
    ]
    texts += ["la la la la la la la and so on"] * 60
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]
    return [(*row, rng.choice(["en", "en", "en x", "", "und", None])) for row in rows]


@pytest.mark.parametrize(
    ("length", "id_bits"), [(2, 1), (2, 17), (3, 5), (4, 16), (5, 17), (5, 33)]
)
def test_filter_counts_stay_exact_after_serialization_split_and_merge(length, id_bits):
    rng = np.random.default_rng(length * id_bits)
    layout = KeyLayout(length, id_bits)
    ngrams = rng.integers(1 << id_bits, size=7)[rng.zipf(1.7, size=(6000, length)) % 7]
    keys = layout.permuted(list(ngrams.T))
    assert np.array_equal(layout.ids(keys), ngrams)

    stripes = defaultdict(list)
    for shard in np.split(keys, [0, 1, 2500]):
        serialized = CountingFilter.count(shard, layout.lead_bits).to_bytes()
        for part in CountingFilter.from_bytes(serialized).split(3):
            stripes[part.stripe].append(CountingFilter.from_bytes(part.to_bytes()))
    stripe_filters = [
        CountingFilter.merge(parts, min_count=3) for parts in stripes.values()
    ]
    merged = CountingFilter.merge(stripe_filters)

    counts = Counter(map(tuple, ngrams.tolist()))
    actual = dict(
        zip(map(tuple, layout.ids(merged.keys()).tolist()), merged.counts.tolist())
    )
    assert actual == {key: count for key, count in counts.items() if count >= 3}
    is_frequent = [counts[key] >= 3 for key in map(tuple, ngrams.tolist())]
    assert (
        merged.holds(keys).tolist()
        == is_frequent
        == sum(f.holds(keys) for f in stripe_filters).tolist()
    )


def test_keys_with_common_prefix_are_evenly_distributed_and_compressed():
    constant_ids = np.ones(1 << 16, np.int64)
    distinct_ids = np.arange(1 << 16)
    for ids in (
        [constant_ids, distinct_ids],
        [constant_ids, constant_ids, constant_ids, constant_ids, distinct_ids],
    ):
        layout = KeyLayout(len(ids), 16)
        ngram_filter = CountingFilter.count(layout.permuted(ids), layout.lead_bits)
        assert [len(part.counts) for part in ngram_filter.split(4)] == pytest.approx(
            [1 << 12] * 16, rel=0.1
        )
    bigram_filter = CountingFilter.count(
        KeyLayout(2, 16).permuted([constant_ids, distinct_ids]), 32
    )
    assert len(bigram_filter.to_bytes()) < 3.5 * len(distinct_ids)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, PHRASE_COLLOCATIONS_SQL)
    assert len(expected) > 20
    assert_rows_equal(queries.phrase_collocations(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("percent", "top", "limits"),
    [
        (100, 10_000, ResourceLimits()),
        (
            60,
            25,
            ResourceLimits(
                broadcast_words=5, sieve_keys=0, filter_keys=200, split_bits=2
            ),
        ),
    ],
    ids=["broadcast", "joined and merged in steps"],
)
def test_edge_cases_ties_and_duplicates_match_reference(spark, percent, top, limits):
    rows = make_corpus()
    expected = reference_collocations(rows, 3, percent, top)
    assert {row[2].count(" ") for row in expected} == {1, 2, 3, 4}
    assert_rows_equal(
        mine_collocations(table(spark, "documents", rows), 5, 3, percent, top, limits),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")], [(1, "a. a. a")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        mine_collocations(table(spark, "documents", rows), min_count=2).collect() == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 7
    n_words = 10**15 - 11
    left = 10**13 + 7
    right = 10**15 - 10
    split = F.struct(
        F.lit(1).alias("place"), F.lit(left).alias("l"), F.lit(right).alias("r")
    )
    counts_df = spark.createDataFrame([(phrase_count, n_words)], "a bigint, n bigint")
    [score] = counts_df.select(collocations._score_split(split)["score"]).first()
    assert score == 1000 * phrase_count * n_words // (left * right) == 999
