"""Test the distributed operators against brute-force results on multi-partition data."""

import math
import random
import statistics
import string
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ascending_nulls_last
from fieldmetrics.operators import ordering
from fieldmetrics.operators.components import (
    find_connected_components,
    link_by_shared_key,
)
from fieldmetrics.operators.digest import MessageTemplate, report_digest
from fieldmetrics.operators.filters import ExclusionRule, filter_columns, search
from fieldmetrics.operators.joins import align_by_key, with_group_aggregate
from fieldmetrics.operators.nearest import with_nearest_site
from fieldmetrics.operators.reshape import (
    crosstab,
    share_of_total,
    totals_above,
    union_by_name,
)
from fieldmetrics.operators.statistics import (
    correlations,
    exact_median,
    profile_table,
    value_frequencies,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.sessions import MULTI_PARTITION_CONF, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture
def ledger():
    """Return randomly ordered ``(team, key, value)`` rows with unique keys, about half in one team."""
    rng = random.Random(3)
    teams = ["hot", "hot", "hot", "a", "z", None]
    return [
        (rng.choice(teams), key, rng.randint(-5, 9))
        for key in rng.sample(range(10_000), 300)
    ]


@pytest.fixture
def ledger_rows(spark, ledger):
    return make_df(spark, "team string, key bigint, value bigint", ledger).repartition(
        5
    )


def test_row_numbers_are_consecutive_and_ordered_across_partitions(ledger, ledger_rows):
    sorted_rows = sorted(ledger, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    numbered = ordering.with_row_number(
        ledger_rows, ascending_nulls_last("team", "key"), "place"
    )
    assert numbered.collect() == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_running_totals_accumulate_across_partitions(ledger, ledger_rows):
    expected = []
    for team in {row[0] for row in ledger}:
        rows = sorted((row for row in ledger if row[0] == team), key=lambda row: row[1])
        expected += [
            (*row, total)
            for row, total in zip(rows, accumulate(row[2] for row in rows))
        ]
    assert_rows_equal(
        ordering.running_total(
            ledger_rows, "value", ascending_nulls_last("key"), "total", ["team"]
        ),
        expected,
    )


def test_global_running_total_ends_at_grand_total(ledger, ledger_rows):
    totals = ordering.running_total(ledger_rows, "value", [F.desc("key")], "total")
    assert totals.orderBy("key").first().total == sum(row[2] for row in ledger)


def test_tied_values_share_a_rank(ledger, ledger_rows):
    non_null = [row for row in ledger if row[0]]
    expected = [
        (*row, 1 + sum(o[0] == row[0] and o[2] > row[2] for o in non_null))
        for row in non_null
    ]
    assert_rows_equal(
        ordering.rank_descending(ledger_rows.dropna(), "value", ["team"], "rank"),
        expected,
    )


def test_with_previous_handles_arbitrary_key_gaps(spark):
    keys = sorted(
        {
            sign * (2**bits + offset)
            for sign in (1, -1)
            for bits in range(0, 63, 4)
            for offset in (-1, 0)
        }
    )
    df = make_df(spark, "key bigint", [(key,) for key in keys])
    actual = ordering.with_previous(df, "key", ["key"], "previous").select(
        "key", "previous.key"
    )
    assert_rows_equal(actual, zip(keys, [None, *keys]))


@pytest.mark.parametrize("number", [1, 2, 4, 5, 6])
def test_pagination_within_and_beyond_top_k_limit(spark, number):
    page_size = ordering.TOP_K_ROWS // 4
    row_count = ordering.TOP_K_ROWS + 3
    row_numbers = range(
        (number - 1) * page_size + 1, min(number * page_size, row_count) + 1
    )
    actual = ordering.page(
        spark.range(row_count), [F.desc("id")], number, page_size, "place"
    )
    assert_rows_equal(
        actual, [(row_number, row_count - row_number) for row_number in row_numbers]
    )


def test_group_aggregate_is_added_to_every_row_of_skewed_group(ledger, ledger_rows):
    expected = [
        (*row, sum(o[2] for o in ledger if o[0] == row[0])) for row in ledger if row[0]
    ]
    actual = with_group_aggregate(
        ledger_rows, "total", F.sum, F.col("value"), ["team"], spread_by="key"
    )
    assert_rows_equal(actual, expected)


def test_exact_medians(ledger, ledger_rows):
    frequencies = value_frequencies(
        ledger_rows.withColumn("rows", F.lit(1)), ["value"], "key", "rows"
    )
    expected = [
        (v, float(statistics.median(r[1] for r in ledger if r[2] == v)))
        for v in range(-5, 10)
    ]
    assert_rows_equal(frequencies.groupBy("value").agg(exact_median("key")), expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:120]
    star = nodes[120:390]
    cycle = nodes[390:]
    ascending_chain = list(range(1000, 1060))
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle),
    ]
    edges += [*zip(ascending_chain, ascending_chain[1:]), *edges[:9]]
    components = (chain, star, cycle, ascending_chain)
    expected = [
        (node, min(members))
        for members in components
        for node in members
        if node != min(members)
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, "node bigint, root bigint", edges)),
        expected,
    )


def test_nodes_sharing_a_key_link_to_the_minimum_node(spark):
    edges = link_by_shared_key(
        spark.range(5, 505).withColumn("key", F.lit("same")), "id", "key"
    )
    assert_rows_equal(edges, [(node, 5) for node in range(6, 505)])


@pytest.mark.parametrize("inline_sites", [1000, 10], ids=["few sites", "grid search"])
def test_nearest_sites(spark, inline_sites):
    rng = random.Random(11)
    sites = [
        (n, float(rng.randint(-20, 20)), float(rng.randint(-20, 20)))
        for n in rng.sample(range(150), 150)
    ]
    points = [
        (rng.randint(-50, 50) / 2, rng.randint(-50, 50) / 2) for _ in range(300)
    ] + [(900.0, -900.0)] * 2
    expected = [
        (x, y, min(((x - a) ** 2 + (y - b) ** 2, n) for n, a, b in sites)[1])
        for x, y in points
    ]
    actual = with_nearest_site(
        make_df(spark, "x double, y double", [*points, (None, 1.0)]),
        make_df(spark, "id bigint, x double, y double", sites),
        ["x", "y"],
        "site",
        inline_sites,
    )
    assert_rows_equal(
        actual.select("x", "y", "site.id"), [*expected, (None, 1.0, None)]
    )


def test_nearest_site_is_null_for_empty_sites_table(spark):
    points = make_df(spark, "x double", [(1.0,)])
    sites = make_df(spark, "id bigint, x double", [])
    assert_rows_equal(with_nearest_site(points, sites, ["x"], "site"), [(1.0, None)])


def test_exclusions_are_case_sensitive_and_drop_nulls(spark):
    df = make_df(spark, "model string", [("Virtual",), ("VIRTUAL",), (None,)])
    assert_rows_equal(
        df.filter(ExclusionRule({"model": ["Virtual"]}).keeps()), [("VIRTUAL",)]
    )


@pytest.mark.parametrize(
    ("filters", "kept"),
    [
        ({}, [1, 5, 9, None]),
        ({"name": "A%"}, [1]),
        ({"size": (5, None)}, [5, 9]),
        ({"size": (None, 5), "name": ["ab", "zz"]}, [5]),
    ],
)
def test_column_filters(spark, filters, kept):
    df = make_df(
        spark, "name string, size int", [("ba%", 1), ("ab", 5), (None, 9), ("ab", None)]
    )
    assert_rows_equal(
        filter_columns(df, filters).select("size"), [(size,) for size in kept]
    )


@pytest.mark.parametrize(
    ("words", "kept"),
    [("13  EAST", [130, -13]), ("east1", []), ("", [130, -13, 1, None]), (".", [])],
)
def test_search_terms_are_literal_and_never_span_columns(spark, words, kept):
    df = make_df(
        spark,
        "name string, size int",
        [("East", 130), ("yeast", -13), ("East", 1), (None, None)],
    )
    assert_rows_equal(
        search(df, words, df.columns).select("size"), [(size,) for size in kept]
    )


def test_text_filters_match_special_characters_literally_and_ignore_only_ascii_case(
    spark,
):
    special_chars = string.punctuation + " \t\n\\E\U0001f525"
    df = make_df(
        spark, "name string", [(f"x{special_chars}y",), ("École",), ("école",)]
    )
    assert_rows_equal(
        filter_columns(df, {"name": special_chars}), [(f"x{special_chars}y",)]
    )
    assert_rows_equal(filter_columns(df, {"name": "éCOLE"}), [("école",)])


def test_threshold_is_exclusive_and_shares_use_filtered_total(spark):
    df = make_df(
        spark,
        "key string, n bigint",
        [("a", 5000), ("b", 6000), (None, 18000), ("d", 9000), ("d", None)],
    )
    totals = totals_above(df, "key", ["n"], 5000, "total")
    assert_rows_equal(
        share_of_total(totals, "total", "share"),
        [("b", 6000, 0.25), (None, 18000, 0.75)],
    )
    assert totals_above(df, "key", ["n"], 5000, "total", skip_nulls=True).count() == 3


def test_crosstab_in_long_and_wide_form(spark):
    df = make_df(
        spark, "area string, size int", [("a", 1), ("a", 1), ("a", 2), (None, 2)]
    )
    assert_rows_equal(
        crosstab(df, ["area"], "size", F.count("*")),
        [("a", 1, 2), ("a", 2, 1), (None, 2, 1)],
    )
    assert_rows_equal(
        crosstab(df, ["area"], "size", F.sum("size"), [1, 2]),
        [("a", 2, 2), (None, None, 2)],
    )


def test_union_by_name_and_align_by_key(spark):
    left = make_df(spark, "key int, a int", [(1, 10), (None, 20)])
    right = make_df(spark, "b int, key int", [(30, None), (40, 2)])
    assert_rows_equal(
        align_by_key(left, [right], ["key"], fill={"b": 0}),
        [(1, 10, 0), (None, 20, 30)],
    )
    assert_rows_equal(
        union_by_name([left, right]),
        [(1, 10, None), (None, 20, None), (None, None, 30), (2, None, 40)],
    )


def test_profile_normalizes_nans_and_signed_zeros(spark):
    df = make_df(
        spark, "x double", [(0.0,), (-0.0,), (math.nan,), (-math.nan,), (None,)]
    )
    assert_rows_equal(profile_table(df), [("x", 1, 5, 1, 2)])


def test_correlations_per_group_use_pairwise_complete_rows(spark):
    df = make_df(
        spark,
        "g int, a int, b int",
        [(1, 1, 9), (1, 2, 7), (1, 3, None), (2, 1, 4), (2, 2, 4)],
    )
    assert_rows_equal(
        correlations(df, ["a", "b"], by=["g"]),
        [(1, "a", "b", 2, -1.0), (2, "a", "b", 2, None)],
    )


def test_digest_renders_sorted_rows_in_template(spark):
    df = make_df(spark, "name string", [(None,), ("b",), ("a&",)])
    template = MessageTemplate("Hello", "<style>p {margin: 0}</style>{table}100%")
    message = report_digest(df, [], ["name"], {"<Name>": "name"}, template).first()
    assert (
        message.table_rows
        == "<tr><td>a&amp;</td></tr><tr><td>b</td></tr><tr><td></td></tr>"
    )
    assert message.body.startswith("<style>p {margin: 0}</style><table")
    assert message.body.endswith(
        f"<th>&lt;Name&gt;</th></tr></thead><tbody>{message.table_rows}</tbody></table>100%"
    )
    with pytest.raises(ValueError, match="exactly once"):
        MessageTemplate("Hello", "no place for it")


def test_lag_and_lead_span_blocks_of_any_size(spark):
    blocks = [
        block
        for block, size in enumerate([1, 20, 2, 1, 1, 7, 13, 12, 1])
        for _ in range(size)
    ]
    rows = [(site, block, n) for site in "ab" for n, block in enumerate(blocks)]
    df = make_df(spark, "site string, block int, n int", rows).repartition(3)

    def build_lag_lead(window):
        return {
            "before": F.lag("n", 3).over(window),
            "after": F.lead("n", 2).over(window),
        }

    actual = ordering.with_lag_lead_columns(
        df, build_lag_lead, 3, ["site"], "block", ["n"]
    )
    assert_rows_equal(
        actual, df.withColumns(build_lag_lead(Window.partitionBy("site").orderBy("n")))
    )
