"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Each two-way split of a phrase is scored by its lift, the ratio of the phrase's observed frequency to
the frequency expected from its two parts. The phrase's score is the minimum over all splits.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.llm.phrase_counts import ResourceLimits, count_phrases
from fieldmetrics.operators.joins import lookup_join


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
    top: int = 2000,
    limits: ResourceLimits = ResourceLimits(),
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``max_words`` words seen at least ``min_count`` times.

    The output has ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two
    parts at its lowest-scoring split (the first, if tied), the language's word count ``n``, and ``score``,
    which is exactly ``floor(1000 * a * n / (l * r))``. Ties are broken by higher count, then by the
    phrase's byte order. A phrase is dropped if a longer frequent phrase contains it and has at least
    ``absorbed_percent`` percent of its count.

    All texts are counted in full, as described in :func:`count_phrases`, and rows are not deduplicated.
    A null text is treated as empty and a null ``lang`` as ``und``. Other columns, including ``doc_id``,
    are ignored. The result is empty if the input is empty or has no frequent phrases.
    """
    if max_words < 2 or min(min_count, top) < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count and top at least 1"
        )
    counts = count_phrases(docs_df, max_words, min_count, limits)
    candidates_df = counts.phrases.filter(F.size("ids") > 1).withColumnRenamed(
        "count", "a"
    )
    splits_df = _with_split_counts(
        _drop_subsumed_phrases(candidates_df, absorbed_percent),
        counts.phrases,
        counts.words,
    )
    min_split = F.array_min(F.transform("cuts", _score_split))
    scored_df = lookup_join(splits_df, counts.totals, ["lang"]).withColumn(
        "weakest", min_split
    )
    columns = "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    return _select_top_phrases(
        scored_df.select(*columns),
        top,
        shares=math.isqrt(candidates_df.count() // top) + 1,
    )


def _drop_subsumed_phrases(candidates_df: DataFrame, percent: int) -> DataFrame:
    """Drop subsumed phrases. Checking one-word extensions suffices, as extending never increases a count."""
    subphrases = F.array(
        *[F.slice("ids", start, F.size("ids") - 1) for start in (1, 2)]
    )
    by_subphrase = candidates_df.select(
        F.explode(subphrases).alias("ids"), "a"
    ).groupBy("ids")
    joined_df = candidates_df.join(
        by_subphrase.agg(F.max("a").alias("longer")), "ids", "left"
    )
    return joined_df.filter(
        F.isnull("longer") | (100 * F.col("longer") < percent * F.col("a"))
    ).drop("longer")


def _with_split_counts(
    candidates_df: DataFrame, phrases_df: DataFrame, words_df: DataFrame
) -> DataFrame:
    """Decode each candidate's word ids to text and add the prefix and suffix counts for every split."""
    position = F.col("place")
    exploded_df = candidates_df.select(
        "*", F.posexplode("ids").alias("place", "word_id")
    ).withColumns(
        {
            "before": F.when(position > 0, F.slice("ids", 1, position)),
            "after": F.when(position > 0, F.slice("ids", position + 1, F.size("ids"))),
        }
    )
    exploded_df = lookup_join(exploded_df, words_df.drop("count"), ["word_id"])
    exploded_df = lookup_join(
        exploded_df, phrases_df.toDF("before", "l"), ["before"], "left"
    )
    exploded_df = lookup_join(
        exploded_df, phrases_df.toDF("after", "r"), ["after"], "left"
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word", "l", "r")))
    return exploded_df.groupBy("lang", "ids", "a").agg(
        F.array_join(ordered_words["word"].cast("array<string>"), " ").alias("phrase"),
        F.filter(ordered_words, lambda cut: cut["place"] > 0).alias("cuts"),
    )


def _score_split(cut: Column) -> Column:
    """Score one split, using 38-digit decimals because products of counts can overflow 64 bits."""
    counts = F.col("a"), F.col("n"), cut["l"], cut["r"]
    a, n, left, right = (count.cast("decimal(38,0)") for count in counts)
    score = F.call_function("div", a * n * 1000, left * right)
    return F.struct(
        score.alias("score"), *[cut[name].alias(name) for name in ("place", "l", "r")]
    )


def _select_top_phrases(scored_df: DataFrame, top: int, shares: int) -> DataFrame:
    """Select each language's top phrases. Pre-rank in salted buckets so only their top rows reach one task."""

    def rank_within(*keys: Column | str) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return F.row_number().over(window).cast("bigint")

    salt = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    ranked_df = scored_df.withColumn("rank", rank_within("lang", salt)).filter(
        F.col("rank") <= top
    )
    ranked_df = ranked_df.withColumn("rank", rank_within("lang")).filter(
        F.col("rank") <= top
    )
    return ranked_df.select("lang", "rank", *scored_df.columns[1:])
