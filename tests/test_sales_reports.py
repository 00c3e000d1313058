"""Tests for sales reports against hand-calculated results. All names and registrations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import Period
from fieldmetrics.plans.sales import (
    assets,
    audits,
    daily,
    extract,
    outlets,
    queries,
    regions,
    terminals,
)
from fieldmetrics.plans.sales.queries import HALF_YEAR
from fieldmetrics.sources.tables import SalesTables
from tests.building import parse_iso_datetime, make_df, parse_iso_date, write_tables
from tests.comparing import assert_rows_equal

# (sale_id, trip_id, trans_time, quantity sold by size, quantity returned by size)
SALES = [
    (1, 10, "2021-03-01 08:00:00.9", {"6KG": 10}, {"6KG": 4}),
    (2, 10, "2021-03-01 14:00:00.1", {"13KG": 5}, {}),
    (3, 11, "2021-03-01 09:00:00", {"6KG": 2}, {"6KG": 3}),
    (4, 12, "2021-03-01 10:00:00", {"50KG": 2}, {}),
    (5, 13, "2021-03-02 08:00:00", {"6KG": 3}, {}),
    (6, 13, "2021-03-02 13:59:59.9", {"6KG": 2, "6kg ": 100}, {}),
    (7, 14, "2021-03-03 12:00:00", {"BRN": 1}, {}),
    (8, 15, "2022-03-01 00:00:00", {"6KG": 9}, {}),
    (9, 10, "2021-03-01 18:00:00", {}, {}),
]
VEHICLE_BY_TRIP = {10: 1, 11: 2, 12: 4, 13: 3, 14: 4, 15: 1}
MODEL_BY_VEHICLE = {1: "Truck", 2: "Truck", 3: "RetailShop", 4: " STAFF "}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    sizes = ["6KG", "13KG", "50KG", "BRN", "6kg "]
    rows_by_table = {
        "sale_orders": [
            (sale_id, trip_id, 1, parse_iso_datetime(time))
            for sale_id, trip_id, time, _, _ in SALES
        ],
        "sale_details": [
            (sale_id, *item)
            for sale_id, _, _, sold, _ in SALES
            for item in sold.items()
        ],
        "refill_exchanges": [
            (sale_id, *item)
            for sale_id, *_, returned in SALES
            for item in returned.items()
        ],
        "materials": [
            (size, material_type, size)
            for size in sizes
            for material_type in ("product", "pool")
        ],
        "stock_movements": [
            (10, 1, 1),
            (11, 1, 1),
            (11, 2, 1),
            (12, 1, 2),
            (13, 1, 1),
            (15, 1, 1),
        ],
        "terminals": [(1, "T1"), (2, "T2")],
        "trip_plans": [
            (trip_id, vehicle_id, 1, "a", None, "c")
            for trip_id, vehicle_id in VEHICLE_BY_TRIP.items()
        ],
        "vehicles": [
            (vehicle_id, f"V{vehicle_id}", model, 100)
            for vehicle_id, model in MODEL_BY_VEHICLE.items()
        ],
        "outlets": [{"customer_id": 1, "route_id": 1, "region_name": "North"}],
    }
    return SalesTables.read(
        spark, write_tables(tmp_path_factory.mktemp("hand-worked"), rows_by_table)
    )


@pytest.mark.parametrize("grain", [extract.extract_sales, extract.extract_fact])
def test_daily_scorecard(tables, grain):
    assert_rows_equal(
        daily.daily_scorecard(grain(tables, HALF_YEAR)),
        [
            (parse_iso_date("2021-03-01"), 4, 0, 21, 21, 11, 2, 1, 10, 2, 5),
            (parse_iso_date("2021-03-02"), 2, 0, 5, 26, 5, 1, 0, 5, 2, 2),
            (parse_iso_date("2021-03-03"), 1, 0, 0, 26, 0, 0, 0, None, None, 0),
        ],
    )


def test_flatten_emits_one_row_per_loading_and_allows_negative_outright(tables):
    flat_df = extract.flatten(extract.extract_fact(tables, HALF_YEAR)).filter(
        "sale_id IN (3, 4)"
    )
    assert_rows_equal(
        flat_df.select(
            "sale_id",
            "terminal_name",
            "vehicle_model",
            "driver_name",
            "refill_6kg",
            "outright_6kg",
        ),
        [
            (3, "T1", "Truck", "a  c", 3, -1),
            (3, "T2", "Truck", "a  c", 3, -1),
            (4, None, "STAFF", "a  c", 0, 0),
        ],
    )


def test_deduplicate_sales_prevents_double_counting(tables):
    deduplicated_df = extract.deduplicate_sales(
        extract.extract_fact(tables, Period.day_before(parse_iso_date("2021-03-02")))
    )
    assert_rows_equal(
        daily.daily_totals(deduplicated_df), [(parse_iso_date("2021-03-01"), 19, 12, 4)]
    )
    assert_rows_equal(
        terminals.terminal_daily(deduplicated_df),
        [("T1", parse_iso_date("2021-03-01"), 17, 28800, 50400, 21600)],
    )


def test_ignore_case_normalizes_size_codes(tables):
    sales_df = extract.extract_sales(tables, HALF_YEAR, ignore_case=True)
    assert_rows_equal(sales_df.filter("sale_id = 6").select("cylinders"), [(102,)])


def test_terminal_monthly_optionally_groups_by_year(tables):
    fact_df = extract.extract_fact(
        tables, Period(parse_iso_date("2021-01-01"), parse_iso_date("2022-12-31"))
    ).filter("terminal_id = 1")
    assert_rows_equal(
        terminals.terminal_monthly(fact_df).select("month_name", "total_sales"),
        [("March", 26)],
    )
    by_year_df = terminals.terminal_monthly(fact_df, by_year=True)
    assert_rows_equal(
        by_year_df.select("year_number", "total_sales"), [(2021, 17), (2022, 9)]
    )


def test_asset_period_supports_month_to_date_cutoff(tables):
    report_df = assets.asset_period(
        extract.extract_sales(tables, HALF_YEAR),
        month_to_date=parse_iso_date("2021-03-01"),
    )
    assert_rows_equal(
        report_df.select("vehicle_reg", "routes_served", "total_sales"),
        [("V1", 1, 15), ("V2", 1, 4)],
    )


def test_long_day_threshold_is_inclusive(tables):
    report_df = assets.asset_daily_all(extract.extract_sales(tables, HALF_YEAR))
    columns = ["vehicle_reg", "time_in_market_text"]
    assert_rows_equal(
        assets.long_day_assets(report_df).select(columns), [("V1", "06:00:00")]
    )
    assert_rows_equal(
        assets.long_day_assets(report_df, "05:59:59").select(columns),
        [("V1", "06:00:00"), ("V3", "05:59:59")],
    )


def test_extracted_and_dropped_sales_reconcile_with_source(spark, awkward_dir):
    tables = SalesTables.read(spark, awkward_dir)
    source_df = tables.sale_orders.filter(
        F.isnull("trans_time") | HALF_YEAR.holds_time("trans_time")
    )
    extracted_df = extract.extract_sales(tables, HALF_YEAR)
    dropped_df = audits.dropped_sales(tables, HALF_YEAR)
    assert_rows_equal(
        extracted_df.select("sale_id").union(dropped_df.select("sale_id")),
        source_df.select("sale_id"),
    )


@pytest.mark.parametrize(
    ("report", "query"),
    [
        (terminals.terminal_monthly, queries.terminal_monthly),
        (assets.asset_daily, queries.asset_daily),
        (regions.region_route_rollup, queries.region_route_rollup),
    ],
)
def test_reports_from_flat_table_match_source_queries(
    spark, awkward_dir, report, query
):
    fact_df = extract.flat_to_fact(
        queries.sales_fact(spark, awkward_dir).repartition(5)
    )
    assert_rows_equal(report(fact_df), query(spark, awkward_dir))


def test_duplicate_outlets_are_grouped_transitively_by_phone_or_location(spark):
    rows = [
        (5, "Corner Shop", None, "+1 (555) 01", 1.0, 2.0),
        (4, " corner shop ", None, "77", 1.0, 2.0),
        (3, "Other", None, "7-7", None, None),
        (9, "Far", None, "155501", 8.0, 8.0),
        (6, "Kiosk", None, "000", 0.0, 0.0),
        (7, "Kiosk", None, "000", 0.0, 0.0),
    ]
    groups_df = outlets.duplicate_outlet_groups(
        make_df(spark, "outlets", random.Random(1).sample(rows, 6))
    )
    assert_rows_equal(
        groups_df, [(3, 3, 4), (4, 3, 4), (5, 3, 4), (9, 3, 4), (6, 6, 1), (7, 7, 1)]
    )
