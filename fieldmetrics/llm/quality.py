"""Document quality scoring with ordinal regression on hashed text features.

A linear model with one weight per hash bucket (see ``hashed_text``) produces a score, and ordered
thresholds convert it to per-grade probabilities (see ``ordinal``). Training uses k-fold cross-validation
and averages the weights of the fold models. This also gives every example an out-of-fold score, and
those scores are used to calibrate the thresholds and the selection cutoff.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import any_of, row_sum
from fieldmetrics.llm import ordinal
from fieldmetrics.llm.hashed_text import BUCKET_BITS, extract_text_features
from fieldmetrics.llm.tables import select_id_and_text
from fieldmetrics.llm.tasks import (
    Batches,
    as_binary,
    as_lists,
    sizes_to_offsets,
    from_binary,
    map_batches,
    text_slices,
)
from fieldmetrics.storage import materialize, scratch

JUNK, TOXIC, CLEAN = range(3)

_NUM_FOLDS = 3
# L1 penalty, in log likelihood per unit of weight, at a prior scale of 1.
_L1_PENALTY = 10.0
# Initial size of the active set, and the log-posterior gain below which it stops growing.
_FIRST_BUCKETS, _NEGLIGIBLE_GAIN = 256, 0.01
# Maximum total features to collect to the driver. Above this, the executors compute the same gradient.
_COLLECTED_FEATURES = 1 << 25
_SLICE_BYTES = 1 << 20


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to ordinal grades: ``JUNK`` < ``TOXIC`` < ``CLEAN``.

    The grade is null if the flags don't determine it.
    """
    is_prose = F.col("quality") != 0
    grade = F.when(~is_prose, JUNK).when(is_prose & (F.col("toxic") != 0), TOXIC)
    return labels.select(
        "doc_id", grade.when(is_prose & (F.col("toxic") == 0), CLEAN).alias("grade")
    )


@dataclass(frozen=True)
class QualityModel:
    """Sparse ordinal model: sorted buckets with nonzero weight, their weights, and the grade thresholds.

    ``cutoffs`` holds, for each threshold, the minimum score at which a text is classified as above it.
    """

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    cutoffs: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        n_grades: int = 3,
        max_examples: int = 40_000,
        max_false_negative_rate: float = 0.01,
    ) -> "QualityModel":
        """Fit the model to ``ratings``, which has ``doc_id`` and a ``grade`` from 0 to ``n_grades - 1``.

        Documents are deduplicated by exact text, keeping the lowest rating. At most ``max_examples`` are
        then sampled by a hash of their id. Ratings with no matching document or no in-range grade are
        ignored. If there are no ratings, the model assigns every text the highest grade.

        Cutoffs weight errors by inverse grade frequency, but reject at most ``max_false_negative_rate``
        of the good examples, so uninformative ratings retain the corpus instead of filtering it all out.
        """
        if n_grades < 2:
            raise ValueError("a model has at least two grades")
        with scratch(docs.sparkSession):
            valid_ratings = ratings.filter(F.col("grade").isin(*range(n_grades)))
            examples = _sample_hashed_features(
                select_id_and_text(docs), valid_ratings, max_examples
            )
            totals = np.zeros((_NUM_FOLDS, n_grades), np.int64)
            for fold, grade, count in (
                examples.groupBy("fold", "grade").count().collect()
            ):
                totals[fold, grade] = count
            if not totals.any():
                accept_all = np.full(n_grades - 1, -np.inf)
                return cls(np.zeros(0, np.int64), np.zeros(0), accept_all, accept_all)

            buckets, params = _fit_folds(examples, totals)
            weights, threshold_params = np.hsplit(params, [len(buckets)])
            score_fn = partial(_score_folds, buckets, weights)
            scored = map_batches(
                examples, score_fn, "fold int, grade int, scores array<double>"
            ).toArrow()
        calibration = _calibrate_thresholds(
            scored,
            np.array([ordinal.params_to_thresholds(row) for row in threshold_params]),
            max_false_negative_rate,
        )
        is_nonzero = weights.any(axis=0)
        return cls(buckets[is_nonzero], weights.mean(axis=0)[is_nonzero], *calibration)

    def score(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float | None = None,
    ) -> DataFrame:
        """Score each full text and flag those likely to reach ``min_grade`` (default: the highest grade).

        Returns ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or above)
        and ``keep``: whether that probability reaches ``min_probability`` (default: its value at the model's
        cutoff). Every row is scored, including duplicates; empty input gives empty output, and other
        columns are ignored. Null or blank text has no features, so it scores 0 and is never kept.
        """
        min_grade = len(self.thresholds) if min_grade is None else min_grade
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must be from 1 to {len(self.thresholds)}")
        return map_batches(
            select_id_and_text(docs),
            partial(
                _score_batches,
                docs.sparkSession.sparkContext.broadcast(self),
                min_grade,
                min_probability,
            ),
            "doc_id bigint, score double, expected_grade double, tail_probability double, keep boolean",
        )


def _sample_hashed_features(
    docs: DataFrame, ratings: DataFrame, size: int
) -> DataFrame:
    """Return the ``fold``, lowest ``grade`` and ``buckets`` of up to ``size`` distinct rated texts."""
    docs = docs.withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    min_grades = ratings.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    rated_docs = docs.select("doc_id", "digest").join(min_grades, "doc_id")
    deduplicated = rated_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min("grade").alias("grade")
    )
    sample = materialize(
        deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id", "digest").limit(size)
    )
    sampled_docs = docs.join(F.broadcast(sample), ["doc_id", "digest"]).drop("doc_id")
    features = map_batches(
        sampled_docs, _extract_features, "digest binary, grade int, buckets array<int>"
    )
    fold = F.pmod(F.hash("digest"), F.lit(_NUM_FOLDS))
    return materialize(
        features.dropDuplicates(["digest"]).select(
            fold.alias("fold"), "grade", "buckets"
        )
    )


def _fit_folds(
    examples: DataFrame, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one model per held-out fold, and return the active buckets and each model's parameters.

    The solution is sparse, so this uses an active-set method: Spark computes the gradient for all buckets,
    the most promising ones are added and fitted, and this repeats until the remaining gains are negligible.
    """
    buckets, counts, scales = _screen_candidate_buckets(examples, totals)
    prior = ordinal.ElasticNetPrior(_L1_PENALTY / scales**2, (2 * scales) ** -2.0)
    params = np.zeros((_NUM_FOLDS, len(buckets) + totals.shape[1] - 1))
    is_free = np.arange(params.shape[1]) >= len(buckets)
    while True:
        is_active = is_free[: len(buckets)]
        objectives = _build_fold_objectives(
            examples, buckets[is_active], counts[:, is_active].sum() / (_NUM_FOLDS - 1)
        )
        for fold, objective in enumerate(objectives):
            fold_prior = ordinal.ElasticNetPrior(
                prior.tolls[fold, is_active], prior.precisions[fold, is_active]
            )
            params[fold, is_free] = ordinal.fit(
                objective, fold_prior, counts[fold, is_active], params[fold, is_free]
            )

        gradients = _aggregate_loss_and_gradient(
            examples, buckets, dict(enumerate(params))
        )[:, 1 : 1 + len(buckets)]
        gains = (
            ordinal.gain_lower_bounds(gradients, prior, counts).max(axis=0) * ~is_active
        )
        if gains.max(initial=0) < _NEGLIGIBLE_GAIN:
            return buckets[is_active], params[:, is_free]
        top_gains = np.sort(gains)[-max(_FIRST_BUCKETS, 2 * is_active.sum()) :]
        is_active |= gains >= max(top_gains[0], _NEGLIGIBLE_GAIN / 100)


def _build_fold_objectives(
    examples: DataFrame, buckets: np.ndarray, n_features: float
) -> list[ordinal.Objective]:
    """Return one objective per fold: the loss on the other folds as a function of these buckets' weights."""

    def compute_distributed_loss(
        fold: int, unknowns: np.ndarray
    ) -> tuple[float, np.ndarray]:
        [sums] = _aggregate_loss_and_gradient(examples, buckets, {fold: unknowns})
        return sums[0], sums[1:]

    if n_features > _COLLECTED_FEATURES:
        return [partial(compute_distributed_loss, fold) for fold in range(_NUM_FOLDS)]
    reindexed = map_batches(
        examples,
        partial(_reindex_buckets, buckets),
        "fold int, grade int, features binary",
    )
    sorted_table = reindexed.toArrow().sort_by(
        [(name, "ascending") for name in reindexed.columns]
    )
    [rows] = sorted_table.combine_chunks().to_batches()
    return [
        partial(_unpack_examples(rows, len(buckets), fold).loss, len(buckets))
        for fold in range(_NUM_FOLDS)
    ]


def _aggregate_loss_and_gradient(
    examples: DataFrame, buckets: np.ndarray, unknowns: dict[int, np.ndarray]
) -> np.ndarray:
    """Return a ``[loss, *gradient]`` row per held-out fold, given each fold's parameters in ``unknowns``."""
    partial_sums = map_batches(
        examples,
        partial(_partial_loss_and_gradient, buckets, unknowns),
        "place int, term double",
    )
    indices, sums = partial_sums.groupBy("place").sum("term").toArrow().columns
    size = sum(1 + len(params) for params in unknowns.values())
    return np.bincount(indices.to_numpy(), sums.to_numpy(), size).reshape(
        len(unknowns), -1
    )


def _screen_candidate_buckets(
    examples: DataFrame, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets whose weight can be nonzero, with their counts and prior scales per fold model.

    The screening is exact. Each example contributes at most 1 to the magnitude of a weight's gradient, so
    a bucket whose L1 penalty exceeds its example count has zero weight at the optimum and can be dropped.
    """
    by_bucket = examples.select(
        "fold", "grade", F.explode("buckets").alias("bucket")
    ).groupBy("bucket")
    cell_index = F.col("fold") * totals.shape[1] + F.col("grade")
    cell_counts = by_bucket.agg(
        F.array(*[F.count_if(cell_index == n) for n in range(totals.size)]).alias(
            "cells"
        )
    )
    counts, scales = [], []
    for fold in range(_NUM_FOLDS):
        training_cells = np.delete(
            np.arange(totals.size).reshape(totals.shape), fold, axis=0
        ).T
        grade_counts = [
            row_sum(F.col("cells")[n] for n in grade_cells.tolist())
            for grade_cells in training_cells
        ]
        counts.append(row_sum(grade_counts))
        scales.append(
            _prior_scale(
                grade_counts, totals.ravel()[training_cells].sum(axis=1).tolist()
            )
        )
    priors = cell_counts.select(
        "bucket", F.array(*counts).alias("counts"), F.array(*scales).alias("spreads")
    )
    is_candidate = any_of(
        F.col("counts")[n] * F.col("spreads")[n] ** 2 > _L1_PENALTY
        for n in range(_NUM_FOLDS)
    )
    table = priors.filter(is_candidate).toArrow().sort_by("bucket")
    fold_stats = [
        pc.list_flatten(table[name]).to_numpy().reshape(-1, _NUM_FOLDS).T
        for name in ("counts", "spreads")
    ]
    return table["bucket"].to_numpy().astype(np.int64), *fold_stats


def _prior_scale(grade_counts: list[Column], totals: list[int]) -> Column:
    """Return a weight's prior scale: half the squared range of its bucket's log rates across grades.

    This stops many words that are only slightly rarer in bad texts from outweighing one that occurs
    only in them. Add-one smoothing of each rate's numerator and denominator shrinks rare buckets.
    """
    proportions = [total / max(sum(totals), 1) for total in totals]
    log_rates = [
        F.log((count + 1) / (row_sum(grade_counts) * proportion + 1))
        for count, proportion in zip(grade_counts, proportions)
    ]
    return F.greatest(
        (F.greatest(*log_rates) - F.least(*log_rates)) ** 2 / 2, F.lit(1e-6)
    )


def _calibrate_thresholds(
    scored: pa.Table, fold_thresholds: np.ndarray, max_false_negative_rate: float
) -> tuple[np.ndarray, ...]:
    """Calibrate the averaged model's thresholds and cutoffs on out-of-fold scores."""
    folds = scored["fold"].to_numpy()
    grades = scored["grade"].to_numpy()
    scores = pc.list_flatten(scored["scores"]).to_numpy().reshape(-1, _NUM_FOLDS)
    # A model's scores and thresholds can shift together, so align the fold models on their last threshold.
    shifts = fold_thresholds[:, -1] - fold_thresholds[:, -1].mean()
    held_out_scores = (scores - shifts)[np.arange(len(scores)), folds]
    thresholds = ordinal.fit_thresholds(
        held_out_scores, grades, fold_thresholds.shape[1] + 1
    )
    cutoffs = np.full(len(thresholds), -np.inf)
    for lower_grade, threshold in enumerate(thresholds):
        is_positive = grades > lower_grade
        if is_positive.any() and not is_positive.all():
            min_negative_count = np.unique(grades[~is_positive], return_counts=True)[
                1
            ].min()
            positive_scores = np.minimum(held_out_scores, scores.mean(axis=1))[
                is_positive
            ]
            max_cutoff = (
                np.quantile(positive_scores, max_false_negative_rate, method="lower")
                - 1e-6
            )
            cutoffs[lower_grade] = min(
                threshold + np.log(is_positive.sum() / min_negative_count), max_cutoff
            )
    return thresholds, cutoffs


def _extract_features(batches: Batches) -> Batches:
    for docs in text_slices(batches, max_bytes=_SLICE_BYTES):
        doc_indices, buckets = extract_text_features(docs["text"])
        bucket_lists = as_lists(
            np.searchsorted(doc_indices, np.arange(len(docs) + 1)),
            buckets.astype(np.int32),
        )
        yield docs.select(["digest", "grade"]).append_column("buckets", bucket_lists)


def _reindex_buckets(chosen: np.ndarray, batches: Batches) -> Batches:
    """Map each example's buckets to their indices in ``chosen``, dropping all other buckets."""
    for examples in batches:
        indices = pc.index_in(
            examples["buckets"].flatten(), pa.array(chosen, pa.int32())
        )
        cumulative_matches = sizes_to_offsets(
            indices.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = cumulative_matches[
            sizes_to_offsets(examples["buckets"].value_lengths().to_numpy())
        ]
        features = indices.drop_null().to_numpy().astype(_index_dtype(len(chosen)))
        yield examples.select(["fold", "grade"]).append_column(
            "features", as_binary(offsets, features)
        )


def _index_dtype(n_weights: int) -> str:
    return np.min_scalar_type(n_weights).str


def _unpack_examples(
    rows: pa.RecordBatch, n_weights: int, held_out_fold: int | None = None
) -> ordinal.Examples:
    offsets, features = from_binary(rows["features"], _index_dtype(n_weights))
    examples = ordinal.Examples(offsets, features, rows["grade"].to_numpy())
    return (
        examples
        if held_out_fold is None
        else examples.only(rows["fold"].to_numpy() != held_out_fold)
    )


def _partial_loss_and_gradient(
    buckets: np.ndarray, unknowns: dict[int, np.ndarray], batches: Batches
) -> Batches:
    """Yield one task's partial sums for :func:`_aggregate_loss_and_gradient`, flattened and without zeros."""
    sums = np.zeros((len(unknowns), 1 + max(map(len, unknowns.values()))))
    for rows in _reindex_buckets(buckets, batches):
        for fold_sums, (fold, params) in zip(sums, unknowns.items()):
            fold_sums += np.append(
                *_unpack_examples(rows, len(buckets), fold).loss(len(buckets), params)
            )
    indices = np.flatnonzero(sums)
    yield pa.record_batch(
        {"place": indices.astype(np.int32), "term": sums.ravel()[indices]}
    )


def _score_folds(buckets: np.ndarray, weights: np.ndarray, batches: Batches) -> Batches:
    for rows in _reindex_buckets(buckets, batches):
        examples = _unpack_examples(rows, len(buckets))
        scores = np.stack(
            [examples.scores(fold_weights) for fold_weights in weights], axis=1
        )
        score_lists = as_lists(np.arange(len(rows) + 1) * len(weights), scores.ravel())
        yield rows.select(["fold", "grade"]).append_column("scores", score_lists)


def _score_batches(
    shared: Broadcast, min_grade: int, min_probability: float | None, batches: Batches
) -> Batches:
    model: QualityModel = shared.value
    weights = np.zeros(1 << BUCKET_BITS)
    weights[model.buckets] = model.weights
    for docs in text_slices(batches, max_bytes=_SLICE_BYTES):
        doc_indices, buckets = extract_text_features(docs["text"])
        scores = np.bincount(doc_indices, weights[buckets], len(docs)).astype(
            np.float64
        )
        tail_probs = ordinal.tail_probabilities(scores, model.thresholds)
        tail_prob = tail_probs[:, min_grade - 1]
        if min_probability is None:
            meets_cutoff = scores >= model.cutoffs[min_grade - 1]
        else:
            meets_cutoff = tail_prob >= min_probability
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "score": scores,
                "expected_grade": tail_probs.sum(axis=1),
                "tail_probability": tail_prob,
                "keep": meets_cutoff
                & (np.bincount(doc_indices, minlength=len(docs)) > 0),
            }
        )
