"""Tests for user-defined pivots, table views and charts."""

import math

import pytest

from fieldmetrics.jobs.dashboard_views import dashboard_pivot_job, dashboard_table_job
from fieldmetrics.operators.pivot import Measure, pivot_table
from fieldmetrics.plans.dashboard.pivots import PivotView
from fieldmetrics.plans.dashboard.table import TableView
from fieldmetrics.plans.sensors.charts import Chart
from tests.building import make_df, parse_iso_date
from tests.comparing import assert_rows_equal

LINES = [
    ("a", 1, 2),
    ("a", 1, 2),
    ("a", 1, 8),
    ("a", 2, 4),
    (None, 2, None),
    (None, 2, 16),
]


@pytest.fixture
def lines(spark):
    return make_df(spark, "area string, size int, units bigint", LINES)


def test_pivot_row_totals_are_aggregated_from_source_rows(lines):
    aggregators = (
        "distinct",
        "sum",
        "mean",
        "median",
        "min",
        "max",
        "variance",
        "deviation",
    )
    pivot_df = pivot_table(
        lines,
        ["area"],
        ["size"],
        {name: Measure(name, "units") for name in aggregators},
    )
    assert_rows_equal(
        pivot_df.filter("grain = 'row'"),
        [
            ("row", "a", None, 4, 3, 16, 4.0, 3.0, 2, 8, 8.0, math.sqrt(8)),
            ("row", None, None, 2, 2, 16, 16.0, 16.0, 16, 16, None, None),
        ],
    )


def test_pivot_computes_shares_of_column_and_grand_totals(lines):
    measures = {
        "of_column": Measure("sum", "units", "column"),
        "of_all": Measure(share_of="all"),
    }
    assert_rows_equal(
        pivot_table(lines, ["area"], ["size"], measures, totals=False),
        [
            ("cell", "a", 1, 3, 1.0, 0.5),
            ("cell", "a", 2, 1, 0.2, 1 / 6),
            ("cell", None, 2, 2, 0.8, 1 / 3),
        ],
    )


def test_measure_rejects_invalid_arguments():
    for invalid_kwargs in (
        {"aggregator": "mode", "value": "units"},
        {"aggregator": "sum"},
        {"share_of": "cell"},
    ):
        with pytest.raises(ValueError):
            Measure(**invalid_kwargs)


def test_rerun_overwrites_all_previous_views(spark, awkward_dir, tmp_path):
    multilevel_view = PivotView(
        ["refill_50kg", "outright_13kg", "outright_50kg"], ["outright_50kg"]
    )
    for name in ("old", "new"):
        pivots_df = dashboard_pivot_job(
            spark, awkward_dir, str(tmp_path), {name: multilevel_view}
        )
        pages_df = dashboard_table_job(
            spark, awkward_dir, str(tmp_path), {name: TableView("gaps", page_size=4)}
        )
    assert {path.name for path in tmp_path.glob("*/view_name=*")} == {"view_name=new"}
    assert pivots_df.filter(
        "grain = 'cell' AND NOT (row_3 <=> column_1 AND cell_value = row_count)"
    ).isEmpty()
    assert pages_df.filter("page_no = 2").count() == 4


def test_combined_chart_pads_with_nulls_and_keeps_dates_of_hidden_series(spark):
    first_date = parse_iso_date("2021-03-01")
    second_date = parse_iso_date("2021-03-05")
    out_of_range_date = parse_iso_date("2021-04-01")
    schema = "site string, reading_date date, readings bigint, temperature1 double, temperature2 double"
    daily_df = make_df(
        spark,
        schema,
        [
            ("roof", second_date, 1, 1.0, 2.0),
            ("pool", first_date, 1, 3.0, 4.0),
            ("roof", out_of_range_date, 1),
        ],
    )
    chart = Chart(
        "combined",
        "Both",
        labels={("roof", 2): "Sun"},
        hidden=[("pool", 1), ("pool", 2)],
        end=second_date,
    )
    assert_rows_equal(
        chart.points(daily_df).select(
            "title", "label", "reading_date", "ordinal", "temperature"
        ),
        [
            ("Both", "Temperature1", first_date, 1, None),
            ("Both", "Sun", first_date, 1, None),
            ("Both", "Temperature1", second_date, 2, 1.0),
            ("Both", "Sun", second_date, 2, 2.0),
        ],
    )
