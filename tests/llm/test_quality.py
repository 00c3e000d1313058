"""Test the ordinal regression model against known weights, and the quality classifier on held-out documents."""

import math
import os
import random
import string
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fieldmetrics.llm import hashed_text, ordinal, quality, queries
from fieldmetrics.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    QualityModel,
    grades_from_labels,
)
from fieldmetrics.llm.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_documents, prose, read_stored_rows, table
from tests.sessions import MULTI_PARTITION_CONF, settings


def simulate_ratings(
    count: int, weights: np.ndarray, thresholds: np.ndarray
) -> ordinal.Examples:
    rng = np.random.default_rng(0)
    feature_mask = rng.random((count, len(weights))) < 0.4
    grades = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=count)
    )
    return ordinal.Examples(
        np.append(0, feature_mask.sum(axis=1).cumsum()),
        np.nonzero(feature_mask)[1],
        grades,
    )


def fit(
    examples: ordinal.Examples, n_grades: int, spread: float, toll: float = 0.0
) -> tuple:
    counts = np.bincount(examples.features)
    prior = ordinal.ElasticNetPrior(
        np.full(len(counts), toll), np.full(len(counts), spread**-2)
    )
    initial_params = np.zeros(len(counts) + n_grades - 1)
    params = ordinal.fit(
        partial(examples.loss, len(counts)), prior, counts, initial_params
    )
    return params[: len(counts)], ordinal.params_to_thresholds(params[len(counts) :])


def reference_hash_buckets(text: str | None) -> set[int]:
    def hash_feature(kind: int, value: int) -> int:
        return (
            value + kind
        ) * 0x9E3779B97F4A7C15 % 2**64 >> 64 - hashed_text.BUCKET_BITS

    data = (text or "").encode()
    if not (words := data.lower().split()):
        return set()
    bucket_counts = Counter()
    for word in set(words):
        stripped = word.strip(string.punctuation.encode())
        parts = {hashed_text.WORD: stripped, hashed_text.ENDING: word[-2:]}
        parts |= {
            size: stripped[:size]
            for size in hashed_text.BEGINNING_BYTES
            if len(stripped) >= size
        }
        bucket_counts.update(
            hash_feature(kind, xxh3_64_intdigest(part)) for kind, part in parts.items()
        )
    ratios = [len(set(words)) / len(words)]
    ratios += [
        sum(map(data.count, chars.encode())) / len(data)
        for chars in hashed_text.CHARACTER_CLASSES
    ]
    flags = [
        ratio >= threshold
        for ratio in ratios
        for threshold in hashed_text.RATIO_THRESHOLDS
    ]
    return {
        *bucket_counts,
        *(
            hash_feature(hashed_text.REPEAT, bucket << 8)
            for bucket, count in bucket_counts.items()
            if count > 1
        ),
        *(
            hash_feature(hashed_text.RATIO, n + len(flags) * (not flag) << 8)
            for n, flag in enumerate(flags)
        ),
    }


def test_fitting_recovers_weights_and_thresholds():
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-1.0, 0.2, 1.0, 3.0])
    fitted = fit(simulate_ratings(20_000, weights, thresholds), 5, spread=10.0)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_l1_penalty_zeroes_only_uninformative_weights():
    examples = simulate_ratings(
        20_000, np.array([2.0, -1.0, 0.0, 0.5]), np.array([0.0])
    )
    assert np.sign(fit(examples, 2, spread=10.0, toll=150.0)[0]).tolist() == [
        1,
        -1,
        0,
        1,
    ]


def test_gradient_matches_finite_differences():
    loss = partial(
        simulate_ratings(50, np.array([1.0, -1.0]), np.array([-1.0, 0.0, 1.0])).loss, 2
    )
    params = np.array([0.3, -0.2, 0.1, -0.5, 0.7])
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_grade_interval_covers_texts_with_one_or_many_indicator_features():
    rng = np.random.default_rng(1)
    indicators = [[]] * 400 + [
        rng.choice(10, rng.integers(1, 11), replace=False) for _ in range(100)
    ]
    indicators += [range(10, 20)] * 100
    offsets = np.cumsum([0, *map(len, indicators)])
    features = np.concatenate(indicators).astype(int)
    grades = np.repeat([CLEAN, TOXIC, JUNK], [400, 100, 100])
    weights, (lower, upper) = fit(
        ordinal.Examples(offsets, features, grades), 3, spread=8.0
    )
    assert (
        weights[10:].sum()
        < lower
        < weights[:10].sum()
        < np.median(weights[:10])
        < upper
        < 0
    )


def test_held_out_predictions_match_labels(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    ratings = grades_from_labels(read_table(spark, data_dir, "labels"))
    model = QualityModel.fit(docs, ratings.filter("doc_id % 4 != 0"))
    scored = model.score(docs.filter("doc_id % 4 = 0")).join(ratings, "doc_id")
    summary = (
        scored.groupBy("grade")
        .agg(F.avg(F.col("keep").cast("int")), F.avg("expected_grade"))
        .collect()
    )
    keep_rates = {grade: rate for grade, rate, _ in summary}
    assert (
        keep_rates[CLEAN] > 0.99
        and keep_rates[JUNK] < 0.02
        and keep_rates[TOXIC] <= 0.05
    ), keep_rates
    assert all(abs(expected - grade) < 0.3 for grade, _, expected in summary)


def test_query_scores_all_documents_and_keeps_clean_ones(spark, sample_dir):
    keep_by_id = {
        row.doc_id: row.keep
        for row in queries.quality_grades(spark, sample_dir).collect()
    }
    assert len(keep_by_id) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    assert (
        np.mean(
            [
                keep_by_id[doc_id] == (quality and not toxic)
                for doc_id, quality, toxic in labels
            ]
        )
        > 0.95
    )


def make_labelled_texts(ids: range) -> list[tuple]:
    """Return (doc_id, text, quality, toxic) rows, 1/6 junk and 1/6 toxic. Junk and insults are synthetic."""
    rows = []
    for n in ids:
        text = prose(n, 60)
        bad_variants = [
            (text.upper().replace(" ", "!! "), 0, 0),
            (f"{text} {'abcdefghij'[n // 6 % 10] * 5}", 1, 1),
        ]
        rows.append((n, *(bad_variants[n % 6] if n % 6 < 2 else (text, 1, 0))))
    return rows


def fit_quality_model(spark, rows: list[tuple], **options) -> QualityModel:
    docs = table(spark, "documents", [row[:2] for row in rows])
    labels = table(spark, "labels", [(n, *flags) for n, _, *flags in rows])
    return QualityModel.fit(docs, grades_from_labels(labels), **options)


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact copies", "near copies"])
def test_detects_toxic_text_when_a_third_of_training_rows_are_duplicates(spark, ending):
    repeated_text = prose(5000, 3000).replace("w", "v")
    duplicates = [(n, repeated_text + ending.format(n), 1, 0) for n in range(600, 900)]
    model = fit_quality_model(spark, make_labelled_texts(range(600)) + duplicates)
    held_out = make_labelled_texts(range(1200, 1320))
    scored = model.score(table(spark, "documents", [row[:2] for row in held_out]))
    assert_rows_equal(
        scored.select("doc_id", "keep"),
        [(n, flags == [1, 0]) for n, _, *flags in held_out],
    )


def test_training_examples_are_deduplicated_before_sampling(spark):
    rows = make_labelled_texts(range(300))
    expected = fit_quality_model(spark, rows)
    actual = fit_quality_model(
        spark, rows + [(n, *rows[2][1:]) for n in range(300, 450)], max_examples=300
    )
    assert np.array_equal(actual.buckets, expected.buckets) and np.array_equal(
        actual.weights, expected.weights
    )


@pytest.mark.parametrize(("n_clean", "n_junk"), [(1, 1), (2, 5), (12, 6), (20, 10)])
def test_keeps_clean_documents_with_small_training_set(spark, n_clean, n_junk):
    clean, junk = (
        [row for row in make_labelled_texts(range(120)) if row[2:] == (flag, 0)]
        for flag in (1, 0)
    )
    model = fit_quality_model(spark, clean[:n_clean] + junk[:n_junk])
    scored = model.score(table(spark, "documents", [row[:2] for row in clean + junk]))
    retained_ids = {row.doc_id for row in scored.collect() if row.keep}
    assert retained_ids >= {row[0] for row in clean}
    assert n_clean < 12 or len(retained_ids) == len(clean)


def test_scores_and_probabilities_match_reference_implementation(spark):
    rows = make_labelled_texts(range(120))
    fitted_model = fit_quality_model(spark, rows)
    docs = [
        *make_edge_case_documents(),
        (50, "Wordy words, wordily worded: (words)!"),
        *[row[:2] for row in rows[:12]],
    ]
    # Assign a weight to every hash bucket in the texts so that each feature affects a score.
    buckets = np.array(
        sorted(set().union(*(reference_hash_buckets(text) for _, text in docs)))
    )
    dense_model = QualityModel(
        buckets, np.sin(buckets) / 10, np.array([-1.0, 0.5]), np.array([-1.0, 0.0])
    )
    for model in (fitted_model, dense_model):
        weights, expected = (
            dict(zip(model.buckets.tolist(), model.weights.tolist())),
            [],
        )
        for n, text in docs:
            score = math.fsum(
                weights.get(bucket, 0) for bucket in reference_hash_buckets(text)
            )
            tail_probs = [
                1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
            ]
            keep = bool(reference_hash_buckets(text) and score >= model.cutoffs[1])
            expected.append((n, score, sum(tail_probs), tail_probs[1], keep))
        assert_rows_equal(model.score(table(spark, "documents", docs)), expected)


def test_every_informative_bucket_gets_nonzero_weight(spark):
    words = " ".join(f"v{n}" for n in range(70_000))
    model = fit_quality_model(
        spark, [(n, f"w{n} {words * (n % 2)}", 1, n % 2) for n in range(24)]
    )
    assert np.count_nonzero(model.weights) > 69_000


def test_distributed_training_matches_driver_training(spark, monkeypatch):
    keywords = ["poor", "fair", "good"]
    rows = [
        (n, f"w{n:03} {keywords[n % 3]}", int(n % 3 > 0), int(n % 3 == 1))
        for n in range(90)
    ]
    rows += [(n + 100, f"v{text[1:]}", *rows[n // 3][2:]) for n, text, *_ in rows]
    # Each optimizer step runs a Spark job, and a few steps are enough to show that the gradients match.
    monkeypatch.setattr(ordinal, "_minimize", partial(ordinal._minimize, steps=4))
    driver_model = fit_quality_model(spark, rows)
    assert len(driver_model.weights) > 0
    monkeypatch.setattr(quality, "_COLLECTED_FEATURES", 0)
    with settings(spark, MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": "2"}):
        distributed_model = fit_quality_model(spark, rows)
    assert distributed_model.weights == pytest.approx(driver_model.weights, abs=1e-4)
    assert distributed_model.thresholds == pytest.approx(
        driver_model.thresholds, abs=1e-4
    )


def test_handles_edge_case_rows_and_four_grade_scale(spark):
    rng = random.Random(0)
    grades = {n: rng.randrange(4) for n in range(100, 500)}
    rated_docs = [
        (n, " ".join([prose(n, 30), *["fine", "great", "superb"][:grade]]))
        for n, grade in grades.items()
    ]
    docs = table(
        spark, "documents", [*make_edge_case_documents(), *rated_docs, rated_docs[0]]
    )
    ratings = [*grades.items(), (100, 3), (9999, 0), (None, 1), (3, None), (4, 17)]
    model = QualityModel.fit(
        docs,
        spark.createDataFrame(ratings, "doc_id bigint, grade int"),
        4,
        max_examples=300,
    )
    assert (np.diff(model.thresholds) > 0).all()

    rows = model.score(docs, min_grade=2).collect()
    assert len(rows) == docs.count()
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 3 for row in rows
    )
    assert all(
        row.keep == (grades[row.doc_id] >= 2) for row in rows if row.doc_id in grades
    )
    assert [(row.score, row.keep) for row in rows if row.doc_id in (0, 1, 2)] == [
        (0.0, False)
    ] * 3


@pytest.mark.parametrize(
    "labels", [[], [(1, 1, 0)]], ids=["no labels", "only clean labels"]
)
def test_keeps_all_documents_without_negative_examples(spark, labels):
    docs = table(spark, "documents", [(1, "some words"), (2, "other words")])
    assert_rows_equal(
        queries.fit_and_score_quality(docs, table(spark, "labels", labels)).select(
            "keep"
        ),
        [(True,), (True,)],
    )


def test_grade_is_null_only_when_it_depends_on_a_null_flag(spark):
    labels = table(
        spark,
        "labels",
        [(1, 0, None), (2, 1, 1), (3, 1, 0), (4, 1, None), (5, None, 1)],
    )
    assert_rows_equal(
        grades_from_labels(labels),
        [(1, JUNK), (2, TOXIC), (3, CLEAN), (4, None), (5, None)],
    )
