"""Test decontamination against the reference SQL and a brute-force sliding-window search."""

import math
import re

import pytest

from fieldmetrics.llm import decontamination, queries
from fieldmetrics.llm.sql import BENCHMARK_CONTAMINATION_SQL
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, prose, run_sql, table


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    text: str | None, items: list[tuple], min_containment: float
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        window_size = min(len(item_words), 10)
        shingle_size = min(window_size, 3)
        offsets = range(window_size - shingle_size + 1)
        for window in (
            [
                item_words[i : i + window_size]
                for i in range(len(item_words) - window_size + 1)
            ]
            if item_words
            else []
        ):
            starts = {
                i - n
                for i, word in enumerate(words)
                if word in window
                for n in range(window_size)
            }
            for start in [
                start for start in starts if 0 <= start <= len(words) - window_size
            ]:
                overlap = sum(
                    words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in offsets
                )
                if overlap >= math.ceil(min_containment * len(offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, BENCHMARK_CONTAMINATION_SQL)
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 2
    assert_rows_equal(queries.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_edge_cases_match_brute_force(spark, containment):
    passage = prose(5, 14).split()
    items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (10, " ".join(passage[2:12])),
        (2, "two, words!"),
    ]
    items += [
        (None, "ONE"),
        (3, None),
        (4, "?!"),
        (5, "a " * 10),
        (6, prose(6, 30, 3)),
        (7, "中文"),
        (8, "àéî"),
    ]
    texts = [
        "-".join(passage).upper(),
        " ".join(passage[:9]),
        " ".join(passage[9:]),
        " ".join(["x", *passage[:5], "changed", *passage[6:]]),
        " ".join([*passage[4:], "gap", *passage[:10]]),
        "a " * 25,
        "a " * 9,
        prose(7, 3000, 3),
    ]
    docs = make_edge_case_documents() + list(enumerate(texts, 100))
    actual = decontamination.find_contamination(
        table(spark, "documents", docs),
        table(spark, "benchmark", items),
        min_containment=containment,
    ).collect()

    assert sorted((row.doc_id for row in actual), key=str) == sorted(
        (doc_id for doc_id, _ in docs), key=str
    )
    for row in actual:
        hit_positions = [
            position for start, end in row.spans for position in range(start, end)
        ]
        expected = reference_contamination(dict(docs)[row.doc_id], items, containment)
        assert (row.n_words, set(hit_positions), row.item_ids) == expected
        assert row.n_hit == len(hit_positions) == len(set(hit_positions))


def test_selects_rarest_shingle_as_window_lookup_key(spark):
    docs_df = table(
        spark,
        "documents",
        [(n, "a b c d e f g h i") for n in range(20)] + [(20, "h i j")],
    )
    windows_df = decontamination._build_item_windows(
        table(spark, "benchmark", [(1, "a b c d e f g h i j")]), 10, 3
    )
    assert_rows_equal(
        decontamination._select_prefix_shingles(windows_df, docs_df, 1.0).select(
            "place"
        ),
        [(7,)],
    )


def test_empty_benchmark_yields_no_contamination(spark):
    docs_df = table(spark, "documents", [(1, "a b")])
    benchmark_df = table(spark, "benchmark", [])
    assert_rows_equal(
        decontamination.find_contamination(docs_df, benchmark_df), [(1, 2, 0, [], [])]
    )
