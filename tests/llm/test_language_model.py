"""Test the GRU against a stepwise reference implementation, and its scores against SQL and held-out text."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldmetrics.llm import gru, language_model, queries
from fieldmetrics.llm.gru import END, Network
from fieldmetrics.llm.language_model import LanguageModelConfig, score_documents
from fieldmetrics.llm.sql import WORD_COUNT_SCORES_SQL
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    run_sql,
    read_stored_rows,
    table,
)

SMALL_SETTINGS = LanguageModelConfig(
    hidden=8, word_units=8, ending_units=8, stages=2, task_tokens=8000, common_words=10
)


@pytest.fixture
def network() -> Network:
    untrained = Network.untrained(np.arange(12.0, 0, -1), hidden=4)
    return untrained.with_weights(
        np.random.default_rng(0).normal(0, 0.7, len(untrained.flat))
    )


def reference_log_likelihood(network: Network, units) -> float:
    def affine(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        return weights.astype(float) @ np.append(values, 1.0)

    total, state = 0.0, np.zeros(network.hidden)
    for previous, unit in zip([END, *units], units):
        state = state * (previous != END)
        input_proj = affine(network.from_input, network.embedding[:, previous]).reshape(
            3, -1
        )
        hidden_proj = affine(network.from_state, state).reshape(3, -1)
        update_gate, reset_gate = 1 / (1 + np.exp(-2 * (input_proj + hidden_proj)[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = np.searchsorted(network.class_bounds, unit, "right") - 1
        low, high = network.class_bounds[class_id : class_id + 2]
        for logits, target in (
            (affine(network.to_class, state), class_id),
            (affine(network.to_unit[low:high], state), unit - low),
        ):
            total += logits[target] - np.logaddexp.reduce(logits)
    return total


def test_log_likelihoods_are_independent_of_windowing_and_batching(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 20)
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, 12, size=size), END] for size in (0, 1, 60, 7, 0, 33, 50, 41)
    ]
    actual = network.log_likelihoods(
        np.cumsum([0, *map(len, texts)]), np.concatenate(texts).astype("<u2")
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts], rel=1e-5
    )


def test_next_unit_probabilities_sum_to_one(network):
    prefix_log_prob = reference_log_likelihood(network, [3, 5])
    assert sum(
        math.exp(reference_log_likelihood(network, [3, 5, n]) - prefix_log_prob)
        for n in range(12)
    ) == pytest.approx(1)


def test_backpropagation_matches_finite_differences(network):
    streams = np.array([[END, 3, 7, END, 11, 2], [END, 1, 1, 9, 4, 5]], "<u2").T
    loss_mask = np.array([[1, 1, 1, 1, 1], [1, 1, 1, 1, 0]], np.float32).T
    gradient, _ = network.gradient(
        streams[:-1], streams[1:], loss_mask, np.zeros((4, 2), np.float32)
    )

    def loss(weights: np.ndarray) -> float:
        return -sum(
            reference_log_likelihood(network.with_weights(weights), units)
            for units in (streams[1:, 0], streams[1:-1, 1])
        )

    steps = np.eye(len(network.flat)) * 1e-3
    numerical_gradient = [
        (loss(network.flat + step) - loss(network.flat - step)) / 2e-3 for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=2e-3)


def test_network_learns_long_range_dependencies():
    first_units = np.random.default_rng(2).integers(1, 3, size=6000)
    units = np.concatenate(
        [[first, 5, 5, 5, first + 2, END] for first in first_units]
    ).astype("<u2")
    trained = Network.untrained(np.bincount(units) + 1.0, hidden=8).trained(
        units, window=12, rate=0.03
    )
    assert (
        reference_log_likelihood(trained, [1, 5, 5, 5, 3])
        > reference_log_likelihood(trained, [1, 5, 5, 5, 4]) + 3
    )


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    ids = [doc_id for (doc_id,) in read_stored_rows(sample_dir, "documents", "doc_id")]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(str(n).encode()) % 7 == 2 for n in ids]}
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:6] for row in rows],
        run_sql(sample_dir, WORD_COUNT_SCORES_SQL, folds=folds),
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
    assert all(row.score < 0 for row in rows)


def test_edge_case_counts_are_exact_and_training_excludes_held_out_text(spark):
    docs = [*make_edge_case_documents(), (20, prose(8, 50, 3000))]
    is_held_out = F.col("doc_id") >= 20
    rows = score_documents(
        table(spark, "documents", docs), is_held_out, SMALL_SETTINGS
    ).collect()

    tokenized = [
        (n, n is None or n >= 20, [*(text or "").encode().lower().split(), b""])
        for n, text in docs
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total() + len(counts) + 1
    expected = [
        (
            n,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 1) / total) for token in tokens),)
        for n, held_out, tokens in tokenized
    ]
    assert_rows_equal([row[:6] for row in rows], expected)

    extended = table(spark, "documents", [*docs, (21, "w1 w2 " * 500)]).repartition(2)
    rescored = score_documents(
        extended, is_held_out, replace(SMALL_SETTINGS, common_words=10_000)
    ).filter("NOT doc_id <=> 21")
    assert {row.doc_id: row.score for row in rescored.collect()} == pytest.approx(
        {row.doc_id: row.score for row in rows}
    )


def test_score_combines_unit_probability_with_word_frequency_within_unit(
    spark, monkeypatch
):
    networks, train = [], language_model._train

    def train_spy(*args) -> Network:
        networks.append(train(*args))
        return networks[0]

    monkeypatch.setattr(language_model, "_train", train_spy)
    docs = [(n, prose(n, 5 * n, vocabulary=20 + n)) for n in range(30)]
    scored = score_documents(
        table(spark, "documents", docs), F.col("doc_id") >= 25, SMALL_SETTINGS
    )

    counts = Counter(word for n, text in docs if n < 25 for word in [*text.split(), ""])
    top_words = sorted(counts, key=lambda word: (word != "", -counts[word], word))[
        : SMALL_SETTINGS.word_units
    ]

    def get_unit(word: str) -> int:
        suffix_unit = (
            SMALL_SETTINGS.word_units
            + zlib.crc32(word[-language_model._SUFFIX_BYTES :].encode()) % 8
        )
        return top_words.index(word) if word in top_words else suffix_unit

    def probability_given_unit(word: str) -> float:
        unit_total = sum(
            count + 1
            for other, count in counts.items()
            if get_unit(other) == get_unit(word)
        )
        return (counts[word] + 1) / (unit_total + (word not in top_words))

    expected = {}
    for n, text in docs:
        words = [*text.split(), ""]
        unit_log_prob = reference_log_likelihood(
            networks[0], list(map(get_unit, words))
        ) / math.log(10)
        expected[n] = unit_log_prob + sum(
            math.log10(probability_given_unit(word)) for word in words
        )
    assert dict(scored.select("doc_id", "score").collect()) == pytest.approx(
        expected, rel=1e-4
    )


def test_schedule_scales_stage_and_shard_counts_at_constant_shard_size():
    sizes = (0, 10**6, 2 * 10**8, 2 * 10**12)
    assert [LanguageModelConfig().schedule(tokens) for tokens in sizes] == [
        (4, 1),
        (4, 1),
        (10, 10),
        (1000, 1000),
    ]


def test_oversized_shard_is_split_at_document_boundaries_without_data_loss():
    def make_batch(*rows: tuple[int, list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [
                {"share": shard, "units": np.array(units, "<u2").tobytes()}
                for shard, units in rows
            ]
        )

    duplicate = (3, [7, 8, END])
    batches = [
        make_batch((1, [5, END]), duplicate),
        make_batch(duplicate, duplicate, (2, [END])),
    ]
    actual = [
        units.tolist()
        for units in language_model._iter_shard_units(iter(batches), enough=4)
    ]
    assert actual == [[5, END], [7, 8, END, 7, 8, END], [7, 8, END], [END]]


def test_stages_read_every_training_token_once(spark, monkeypatch):
    token_counts = []
    materialize_parts = language_model.materialize_parts

    def materialize_parts_spy(*args):
        for stage, stage_df in materialize_parts(*args):
            token_counts.append(
                stage_df.agg(F.sum(F.octet_length("units"))).first()[0] // 2
            )
            yield stage, stage_df

    monkeypatch.setattr(language_model, "materialize_parts", materialize_parts_spy)
    docs = table(spark, "documents", [(None, prose(n, 9)) for n in range(90)])
    scored = score_documents(
        docs, F.lit(False), replace(SMALL_SETTINGS, task_tokens=100)
    )
    assert (
        len(token_counts) == 3
        and sum(token_counts) == scored.first().train_tokens == 900
    )


def test_scores_documents_with_empty_training_set(spark):
    row = score_documents(
        table(spark, "documents", [(1, "a b")]), F.lit(True), SMALL_SETTINGS
    ).first()
    assert row[:7] == pytest.approx((1, True, 3, 0, 0, 0.0, -3 * math.log10(9)))
