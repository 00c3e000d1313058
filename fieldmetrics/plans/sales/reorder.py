"""Predict each customer's reorder probability for the next period, so routes can target churn risks."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.aggregates import sum_or_zero
from fieldmetrics.functions.columns import ascending_nulls_last, row_sum
from fieldmetrics.functions.dates import Period, date_literal
from fieldmetrics.operators.ordering import running_total
from fieldmetrics.plans.sales.extract import deduplicate_sales
from fieldmetrics.storage import checkpoint

# Default number of prior periods used for training.
TRAINING_PERIODS = 2
_RECENT_DAYS = 45
# Regularisation keeps the weights finite when a small training set is perfectly separable.
_L2_PENALTY = 1e-3


def score_customers(
    sales: DataFrame, target: Period, training_periods: int = TRAINING_PERIODS
) -> DataFrame:
    """Return each known customer's purchase ``probability`` and ``bought`` label for ``target``.

    A logistic regression predicts a purchase from visit frequency and recency at the start of a
    period. It is trained on the ``training_periods`` equal-length periods immediately before the
    target, with features computed from all sales before each cutoff. To avoid leakage, sales on or
    after the target's start date are used only for the ``bought`` label.
    """
    if training_periods < 1:
        raise ValueError("the model needs at least one period to learn from")
    histories = checkpoint(_histories(sales, target, training_periods))
    is_target = F.col("cutoff") == date_literal(target.start)
    probability = _fit_logistic_regression(histories.filter(~is_target))
    return histories.filter(is_target).select(
        "customer_id",
        "visits",
        "days_since_last",
        "bought",
        probability.alias("probability"),
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return evaluation metrics, with one row for the model and one for the visit-count baseline.

    ``auc`` is the area under the ROC curve, with ties weighted 0.5. ``mean_score`` is the model's mean
    probability, to compare with ``share_bought``; it is null for visits, which are not probabilities.
    """
    unpivoted_scores = scores.select(
        "bought", F.col("probability").alias("model"), F.col("visits").cast("double")
    ).unpivot("bought", ["model", "visits"], "ranking", "score")
    label_counts = unpivoted_scores.groupBy("ranking", "score").agg(
        F.count_if("bought").alias("buyers"),
        F.count_if(~F.col("bought")).alias("others"),
    )
    cumulative = running_total(
        label_counts,
        "others",
        ascending_nulls_last("score"),
        "others_so_far",
        ["ranking"],
    )
    negatives_below = F.col("others_so_far") - F.col("others") / 2
    customer_count = F.col("buyers") + F.col("others")
    pair_count = F.sum("buyers").cast("double") * F.sum("others")
    mean_score = F.sum(customer_count * F.col("score")) / F.sum(customer_count)
    return cumulative.groupBy("ranking").agg(
        F.sum(customer_count).alias("customers"),
        (F.sum("buyers") / F.sum(customer_count)).alias("share_bought"),
        F.when(F.col("ranking") == "model", mean_score).alias("mean_score"),
        F.try_divide(F.sum(F.col("buyers") * negatives_below), pair_count).alias("auc"),
    )


def _histories(sales: DataFrame, target: Period, training_periods: int) -> DataFrame:
    """Aggregate prior visits per customer and cutoff, labelled by purchase in the following period."""
    period_days = (target.end - target.start).days + 1
    cutoffs = [
        target.start - dt.timedelta(period_days * offset)
        for offset in range(training_periods + 1)
    ]
    sales_by_cutoff = deduplicate_sales(sales).select(
        "customer_id",
        "sale_date",
        F.explode(F.array(*map(date_literal, cutoffs))).alias("cutoff"),
    )
    days_before_cutoff = F.datediff("cutoff", "sale_date")
    prior_sale_age = F.when(days_before_cutoff > 0, days_before_cutoff)
    histories = sales_by_cutoff.groupBy("customer_id", "cutoff").agg(
        F.count(prior_sale_age).alias("visits"),
        F.count_if(prior_sale_age <= _RECENT_DAYS).alias("recent_visits"),
        F.min(prior_sale_age).alias("days_since_last"),
        F.max(prior_sale_age).alias("days_since_first"),
        F.bool_or(days_before_cutoff.between(1 - period_days, 0)).alias("bought"),
    )
    return histories.filter(F.col("visits") > 0)


def _build_features(history_start: dt.date) -> list[Column]:
    """Build features from rates rather than counts, so a longer history doesn't inflate them."""
    observed_days = F.datediff("cutoff", date_literal(history_start))
    visit_rate = F.col("visits") / observed_days
    recent_rate = F.col("recent_visits") / F.least(observed_days, F.lit(_RECENT_DAYS))
    active_span_days = F.col("days_since_first") - F.col("days_since_last")
    missed_visits = F.col("days_since_last") * F.col("visits") / (active_span_days + 30)
    return [
        F.log(visit_rate),
        F.log1p(30 * visit_rate),
        F.log1p(30 * recent_rate),
        F.log1p(missed_visits**2),
    ]


def _fit_logistic_regression(training_data: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression, so scoring is a plain projection."""
    row_count, positive_count, history_start = training_data.agg(
        F.count("*"),
        sum_or_zero(F.col("bought").cast("int")),
        F.min(F.date_sub("cutoff", "days_since_first")),
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    features = _build_features(history_start)
    model = LogisticRegression(regParam=_L2_PENALTY, maxIter=50).fit(
        training_data.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("bought").cast("double").alias("label"),
        )
    )
    margin = row_sum(
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    # Round to six decimals to mask floating-point noise in the weights caused by summation order.
    return F.round(1 / (1 + F.exp(-margin - model.intercept)), 6)
