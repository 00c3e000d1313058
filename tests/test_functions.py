import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fieldmetrics.functions import aggregates, dates, fields, geo, numbers, text
from fieldmetrics.functions.dates import Period
from tests.building import parse_iso_datetime, make_df, parse_iso_date
from tests.comparing import assert_rows_equal


def apply(spark, function, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("value")).collect()]


def test_null_counts_as_distinct_and_propagates_through_sum(spark):
    df = make_df(spark, "value bigint", [(1,), (None,), (1,), (None,)])
    result = df.agg(
        aggregates.distinct_count("value"),
        aggregates.distinct_count("value", where=F.col("value") == 1),
        aggregates.sum_columns("value"),
        aggregates.sum_columns("value", "value", skip_nulls=True),
    )
    assert_rows_equal(result, [(2, 1, None, 4)])


def test_ratios_round_half_to_even_and_handle_division_by_zero(spark):
    df = make_df(
        spark,
        "a bigint, b bigint",
        [(5, 2), (7, 2), (-5, 2), (203, 200), (201, 200), (1, 0)],
    )
    result = df.select(
        numbers.rounded_int_ratio("a", "b"), numbers.two_decimal_ratio("a", "b")
    )
    assert result.collect() == [
        (2, 2.5),
        (4, 3.5),
        (-2, -2.5),
        (1, 1.02),
        (1, 1.0),
        (None, None),
    ]


def test_bands_have_inclusive_bounds_and_allow_gaps(spark):
    bands = {"low": (10, 20), "high": (25, 30)}
    actual = apply(
        spark,
        lambda v: numbers.band(v, bands, "none"),
        "double",
        [10, 20, 22, 30, 30.01, None],
    )
    assert actual == ["low", "low", "none", "high", "none", "none"]


def test_exact_mean_matches_rational_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [round(rng.uniform(-50, 50), rng.choice([2, 2, 3])) for _ in range(2)]
        for _ in range(600)
    ]
    groups += [
        [1.015],
        [1.025],
        [-1.015],
        [1.025, 1.025, 1.0250000000000001],
        [0.1 + 0.2, -0.29],
    ]
    groups += [[123456.785], [999999999.995, -999999999.985], [0.01, 1e-18]]
    groups += [
        [1000000000.03, -1e9],
        [0.01, 1e-20],
        [0.03, -1e-300],
        [1e22, 1000000001.0, 0.035, -1e22],
    ]
    df = make_df(
        spark,
        "key int, value double",
        [(n, v) for n, group in enumerate(groups) for v in group],
    )
    actual = dict(
        df.groupBy("key")
        .agg(aggregates.rounded_mean(aggregates.exact_sum("value")))
        .collect()
    )
    for key, group in enumerate(groups):
        mean = sum(Fraction(Decimal(repr(value))) for value in group) / len(group)
        assert actual[key] == float(round(mean, 2)), group


def test_exact_mean_handles_extreme_magnitudes(spark):
    df = make_df(
        spark, "key int, value double", [(1, 1e300), (1, 3e300), (1, 1.0), (2, 1.7e308)]
    )
    means = df.groupBy("key").agg(
        aggregates.rounded_mean(aggregates.exact_sum("value"))
    )
    assert_rows_equal(means, [(1, 4e300 / 3), (2, 1.7e308)])


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1000, numPartitions=7).select("id", F.lit(21.1).alias("flat"))
    result = df.agg(
        aggregates.sample_stddev("flat"), aggregates.pearson_corr("id", "flat")
    )
    assert tuple(result.first()) == (0.0, None)


def test_malformed_or_invalid_timestamps_and_dates_parse_to_null(spark):
    invalid = [
        "2021-02-30 00:00:00",
        "2021-03-14T02:30:00",
        "2021-03-14 2:30:00",
        "2021-03-14 02:30:00\n",
    ]
    actual = apply(
        spark, dates.parse_time, "string", ["2021-03-14 02:30:00", *invalid, "", None]
    )
    assert actual == [parse_iso_datetime("2021-03-14 02:30"), *[None] * 6]
    assert apply(
        spark, dates.parse_date, "string", ["2020-02-29", "2021-02-29", "2021-3-1"]
    ) == [
        parse_iso_date("2020-02-29"),
        None,
        None,
    ]


def test_custom_timestamp_format_preserves_wall_clock_time(spark):
    actual = apply(
        spark,
        lambda v: dates.parse_time_as(v, "dd/MM/yyyy HH:mm"),
        "string",
        ["14/03/2021 02:30", "x"],
    )
    assert actual == [parse_iso_datetime("2021-03-14 02:30"), None]


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [
            (
                parse_iso_datetime("2021-03-14"),
                parse_iso_datetime("2021-03-14 02:30:09.9"),
            )
        ],
    )
    seconds = dates.time_of_day("b")
    result = df.select(
        seconds,
        dates.format_hms(seconds),
        dates.hour_start("b"),
        dates.seconds_between("a", "b"),
    )
    assert_rows_equal(
        result, [(9009, "02:30:09", parse_iso_datetime("2021-03-14 02:00"), 9009)]
    )
    assert dates.parse_hms("02:30:09") == 9009


def test_period_construction_and_validation():
    assert Period.day_before(parse_iso_date("2021-03-01")) == Period(
        parse_iso_date("2021-02-28"), parse_iso_date("2021-02-28")
    )
    assert Period.month_of(parse_iso_date("2020-02-10")) == Period(
        parse_iso_date("2020-02-01"), parse_iso_date("2020-02-29")
    )
    with pytest.raises(ValueError, match="before its start"):
        Period(parse_iso_date("2021-02-01"), parse_iso_date("2021-01-31"))


def test_text_helpers(spark):
    assert apply(spark, text.ascii_lower, "string", ["ABC", "ÉCOLE"]) == [
        "abc",
        "École",
    ]
    assert apply(
        spark, lambda v: text.full_name(F.lit("a"), v, F.lit("c")), "string", [None]
    ) == ["a  c"]
    assert apply(
        spark, lambda v: text.html_row([v, F.lit(3)]), "string", ["<&lt;>", None]
    ) == [
        "<tr><td>&lt;&amp;lt;&gt;</td><td>3</td></tr>",
        "<tr><td></td><td>3</td></tr>",
    ]


def test_lines_split_on_commas_outside_quotes(spark):
    long_field = 'x,""' * 50_000
    lines = [",a,", ',"a,b","say ""hi""","",c\\', f'"{long_field}",1']
    assert apply(spark, fields.header_names, "string", lines) == [
        ["", "a", ""],
        ["", "a,b", 'say "hi"', "", "c\\"],
        [long_field.replace('""', '"'), "1"],
    ]


def test_cast_to_double_accepts_only_finite_numeric_strings(spark):
    values = [" 20. ", "-.5", "1e2", "20f", "1e999", "NaN", "\t1", "NA", "."]
    actual = apply(spark, lambda v: fields.cast_field(v, "double"), "string", values)
    assert actual == [20.0, -0.5, 100.0, *[None] * 6]


def test_great_circle_distances(spark):
    df = make_df(
        spark,
        "a double, b double",
        [(0, -90), (0, 180), (90, 0), (0, 0), (math.nan, 1), (91, 1)],
    )
    actual = [
        row[0]
        for row in df.select(
            geo.great_circle_km(F.lit(0), F.lit(90), "a", "b")
        ).collect()
    ]
    antipodal_km = math.pi * geo.EARTH_RADIUS_KM
    assert actual == pytest.approx(
        [antipodal_km, antipodal_km / 2, antipodal_km / 2, None, None, None]
    )
