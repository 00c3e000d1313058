"""Tests for temperature reports against hand-calculated results."""

import pytest

from fieldmetrics.functions.dates import Period
from fieldmetrics.plans.sensors import means, quality, series, statistics
from tests.building import parse_iso_datetime, make_df, parse_iso_date, make_reading
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def readings(spark):
    return make_df(
        spark,
        "sensor_readings",
        [
            make_reading("roof", "2021-03-01 00:00:00", 10, 20),
            make_reading("roof", "2021-03-01 12:00:00", 20, 22),
            make_reading("roof", "2021-03-02 00:00:00", None, 24, file="b.csv"),
            make_reading("roof", "2021-03-02 12:00:00", 30, 26, file="b.csv"),
            make_reading("pool", "2021-03-02 12:00:00", 1, 2),
            make_reading("pool", "2021-03-03 12:00:00", 3, 4),
        ],
    )


def test_daily_mean_propagates_nulls_per_channel_by_default(readings):
    roof_df = readings.filter("site = 'roof'")
    channels = ["temperature1", "temperature2"]
    assert_rows_equal(
        means.sensor_daily_mean(roof_df).select(channels), [(15.0, 21.0), (None, 25.0)]
    )
    assert_rows_equal(
        means.sensor_daily_mean(roof_df, skip_nulls=True).select(channels),
        [(15.0, 21.0), (30.0, 25.0)],
    )
    assert_rows_equal(
        means.sensor_complete_daily_mean(roof_df).select(channels),
        [(15.0, 21.0), (30.0, 26.0)],
    )


def test_statistics_skip_missing_readings_per_channel(readings):
    time_range = (
        parse_iso_datetime("2021-03-01"),
        parse_iso_datetime("2021-03-02 12:00"),
    )
    expected = (
        "roof",
        *time_range,
        10.0,
        30.0,
        20.0,
        10.0,
        20.0,
        26.0,
        23.0,
        (20 / 3) ** 0.5,
    )
    assert_rows_equal(
        statistics.sensor_stats(readings.filter("site = 'roof'")), [expected]
    )


def test_wide_format_aligns_sites_by_date_or_position(readings):
    daily_df = means.site_days(readings)
    sites = ["roof", "pool"]
    assert_rows_equal(
        series.sensor_wide(daily_df, sites),
        [
            (parse_iso_date("2021-03-01"), 15.0, 21.0, None, None),
            (parse_iso_date("2021-03-02"), None, 25.0, 1.0, 2.0),
            (parse_iso_date("2021-03-03"), None, None, 3.0, 4.0),
        ],
    )
    assert_rows_equal(
        series.sensor_wide_by_position(daily_df, sites, length=3),
        [
            (1, parse_iso_date("2021-03-01"), 15.0, 21.0, 1.0, 2.0),
            (2, parse_iso_date("2021-03-02"), None, 25.0, 3.0, 4.0),
            (3, None, None, None, None, None),
        ],
    )


def test_series_applies_labels_and_preserves_ordinals_when_filtered(readings):
    points_df = series.sensor_series(
        means.site_days(readings),
        Period(parse_iso_date("2021-03-02"), parse_iso_date("2021-03-02")),
        hidden=["pool Temperature1"],
        labels={("roof", 1): "Shade", ("roof", 2): "Sun"},
    )
    assert_rows_equal(
        points_df.select("series", "ordinal", "temperature"),
        [("Shade", 2, None), ("Sun", 2, 25.0), ("pool Temperature2", 1, 2.0)],
    )


def test_gap_threshold_is_exclusive(readings):
    gaps_df = quality.sensor_gaps(readings.filter("site = 'roof'"), longest=12 * 3600)
    assert_rows_equal(
        gaps_df,
        [
            (
                "roof",
                1,
                parse_iso_datetime("2021-03-01 12:00"),
                parse_iso_datetime("2021-03-02 12:00"),
                24 * 3600,
            )
        ],
    )
