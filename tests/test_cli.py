"""Test that the CLI dispatches commands and passes options to the correct jobs."""

import json
from unittest.mock import patch

import pytest

from fieldmetrics import cli
from fieldmetrics.plans.dashboard.export import HEADERS
from fieldmetrics.sources.csv_files import read_csv
from fieldmetrics.sources.schemas import SCHEMAS
from tests.building import parse_iso_datetime, make_df, parse_iso_date, make_reading
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that writes output to ``tmp_path/out`` and returns the captured stdout."""

    def run_command(*args):
        with patch.object(cli, "build_session", return_value=spark):
            cli.main([*map(str, args), "--output", f"{tmp_path}/out"])
        return capsys.readouterr().out

    return run_command


def test_report_filters_by_date_range(spark, awkward_dir, tmp_path, run):
    date_args = ["--start", "2021-03-01", "--end", "2021-03-14"]
    assert "2021-03-14" in run(
        "report", "daily_totals", "--tables", awkward_dir, *date_args, "--format", "csv"
    )
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out/daily_totals").select("sale_date"),
        [(parse_iso_date("2021-03-14"),)],
    )


def test_sales_report_uses_period_end_as_report_date(spark, awkward_dir, tmp_path, run):
    sources_path = tmp_path / "sources.json"
    sources_path.write_text(
        json.dumps({name: f"{awkward_dir}/{name}.parquet" for name in SCHEMAS})
    )
    run("sales-report", "--sources", sources_path, "--end", "2021-03-15")
    yesterday_df = read_csv(spark, f"{tmp_path}/out/csv/terminal_yesterday")
    assert_rows_equal(
        yesterday_df.select("sale_date").distinct(), [(parse_iso_date("2021-03-15"),)]
    )


def test_database_extract_loads_sources_from_config_file(tmp_path, run):
    # The JDBC URLs and username are dummy values.
    sources = {
        "sale_orders": {
            "url": "jdbc:example:sales",
            "table": "orders",
            "split_by": "id",
            "connections": 2,
        },
        "trip_plans": {
            "url": "jdbc:example:staff",
            "table": "trips",
            "properties": {"user": "reader"},
        },
    }
    (tmp_path / "sources.json").write_text(json.dumps(sources))
    with patch.object(cli, "run_database_extract") as mock_extract:
        run("database-extract", "--sources", tmp_path / "sources.json")
    _, orders, trips, *_ = mock_extract.call_args.args
    assert (orders.source, orders.split_by, orders.database.connections) == (
        "orders",
        "id",
        2,
    )
    assert (trips.database.url, trips.database.properties) == (
        "jdbc:example:staff",
        {"user": "reader"},
    )


def test_dashboard_thresholds_are_configurable(tmp_path, run):
    (tmp_path / "export.csv").write_text(
        ",".join(HEADERS) + "\n1,C1,East,V1,10,0,0,0,0,0,10\n"
    )
    stdout = run(
        "dashboard", "--export", tmp_path / "export.csv", "--truck-threshold", 9
    )
    assert "truck_sales" in stdout and "area_performance" not in stdout


def test_temperature_report_parses_day_first_timestamps(spark, tmp_path, run):
    (tmp_path / "sites/roof").mkdir(parents=True)
    lines = [
        "DateTime,Date,Temperature1",
        "14/03/2021 02:30,14/03/2021,10",
        "2021-03-14 09:00:00,2021-03-14,20",
    ]
    (tmp_path / "sites/roof/a.csv").write_text("\n".join(lines))
    run(
        "temperature-report",
        "--input",
        tmp_path / "sites",
        "--main-sites",
        "roof",
        "--time-pattern",
        "dd/MM/yyyy HH:mm",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/sensor_wide"),
        [(parse_iso_date("2021-03-14"), 15.0, None)],
    )
    assert spark.read.parquet(
        f"{tmp_path}/out/sensor_stats"
    ).first().first_reading == parse_iso_datetime("2021-03-14 02:30")


def test_hourly_feed_processes_available_data_and_exits(spark, tmp_path, run):
    make_df(
        spark, "sensor_readings", [make_reading("roof", "2021-03-14 09:10:00", 1, 2)]
    ).write.parquet(f"{tmp_path}/inbox")
    assert "2021-03-14 09:00:00" in run("hourly-feed", "--inbox", tmp_path / "inbox")


def test_sales_table_supports_search_filtering_sorting_and_pagination(
    spark, awkward_dir, tmp_path, run
):
    filters = json.dumps({"total_sales": {"min": 20}, "outright_50kg": [1]})
    view_args = [
        "--search",
        "v13",
        "--filters",
        filters,
        "--sort-by=-refill_13kg",
        "--page",
        2,
        "--page-size",
        3,
    ]
    run("report", "sales_table_page", "--tables", awkward_dir, *view_args)
    expected_sql = """SELECT row_no FROM dashboard_rows WHERE vehicle_reg = 'V13' AND total_sales >= 20
        AND outright_50kg = 1 ORDER BY refill_13kg DESC NULLS LAST, row_no LIMIT 3 OFFSET 3"""
    page_df = spark.read.parquet(f"{tmp_path}/out/sales_table_page")
    assert assert_matches_sql(page_df.select("row_no"), awkward_dir, expected_sql) == 3
    with pytest.raises(SystemExit, match="no use for page"):
        run("report", "area_heatmap", "--tables", awkward_dir, "--page", 2)


def test_series_can_be_selected_labelled_and_hidden(spark, awkward_dir, tmp_path, run):
    view_args = [
        "--sites",
        "rig_2",
        "rig_3",
        "--labels",
        '{"rig_2:1": "Pool"}',
        "--hidden",
        "rig_3 Temperature2",
    ]
    run("report", "sensor_series", "--tables", awkward_dir, *view_args)
    series_df = (
        spark.read.parquet(f"{tmp_path}/out/sensor_series").select("series").distinct()
    )
    assert_rows_equal(
        series_df, [("Pool",), ("rig_2 Temperature2",), ("rig_3 Temperature1",)]
    )


@pytest.mark.parametrize(
    ("job", "option", "view", "shown"),
    [
        (
            "dashboard_pivot_job",
            "--pivots",
            {"rows": ["refill_50kg"]},
            "|     mine|   all|",
        ),
        (
            "dashboard_table_job",
            "--views",
            {"filters": {"row_no": {"max": -101}}},
            str(-(2**63)),
        ),
        (
            "temperature_chart_job",
            "--charts",
            {
                "sites": ["rig_2"],
                "labels": {"rig_2:2": "Pool"},
                "hidden": ["rig_2:1"],
                "start": "2021-11-01",
            },
            "|rig_2| Pool|      1|       21.1|",
        ),
    ],
)
def test_report_loads_views_from_config_file(
    awkward_dir, tmp_path, run, job, option, view, shown
):
    (tmp_path / "views.json").write_text(json.dumps({"mine": view}))
    assert shown in run(
        "report", job, "--tables", awkward_dir, option, tmp_path / "views.json"
    )
