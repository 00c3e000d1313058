"""Test estimates and models that have no SQL equivalent, using error bounds, brute force and held-out data."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.dates import Period
from fieldmetrics.jobs.sales_exports import customer_reorder_model
from fieldmetrics.plans.sales import forecast, reorder
from fieldmetrics.plans.sales import queries as sales
from fieldmetrics.plans.sales import sql as sales_sql
from fieldmetrics.plans.sales.extract import extract_sales
from fieldmetrics.plans.sensors import queries as sensors
from fieldmetrics.plans.sensors import sql as sensors_sql
from fieldmetrics.plans.sensors.fault_labels import label_readings
from fieldmetrics.plans.sensors.faults import detect_fault_intervals
from fieldmetrics.sources.tables import SalesTables
from tests.building import parse_iso_datetime, make_df, parse_iso_date, make_reading
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql

JUNE = Period.month_of(parse_iso_date("2021-06-01"))


def test_approx_customer_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in run_sql(data_dir, sales_sql.EXACT_CUSTOMERS_SERVED_SQL)[1]
    }
    estimated = {
        row[:4]: row[4]
        for row in sales.approx_customers_served(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("report", "sorted_values", "fractions"),
    [
        (
            sales.approx_drop_size_quantiles,
            sales_sql.SORTED_DROP_SIZES_SQL,
            [0.5, 0.9, 0.99],
        ),
        (
            sensors.approx_sensor_quantiles,
            sensors_sql.SORTED_TEMPERATURES_SQL,
            [0.01, 0.25, 0.5, 0.75, 0.99],
        ),
    ],
    ids=["drop sizes", "temperatures"],
)
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, report, sorted_values, fractions
):
    groups = {row[:2]: row[2] for row in run_sql(data_dir, sorted_values)[1]}
    for row in report(spark, data_dir).collect():
        values = groups.pop(row[:2])
        count = row[2]
        quantiles = row[3:]
        assert count == len(values)
        for fraction, quantile in zip(fractions, quantiles, strict=True):
            min_rank = math.floor((fraction - 0.005) * count)
            max_rank = math.ceil((fraction + 0.005) * count)
            assert quantile in values[max(min_rank - 1, 0) : max_rank]
    assert not groups


def test_forecast_equals_ordinary_least_squares(spark, data_dir):
    dates = [parse_iso_date("2021-01-01") + dt.timedelta(day) for day in range(181)]
    design_matrix = np.array(
        [[day, *np.eye(7)[date.weekday()]] for day, date in enumerate(dates)]
    )
    totals = defaultdict(dict)
    for terminal, date, total in run_sql(data_dir, sales_sql.TERMINAL_DAILY_TOTALS_SQL)[
        1
    ]:
        totals[terminal][date] = total
    expected = []
    for terminal, daily_totals in totals.items():
        if min(daily_totals) < JUNE.start:
            actual = [daily_totals.get(date, 0) for date in dates]
            fitted = (
                design_matrix @ np.linalg.lstsq(design_matrix[:151], actual[:151])[0]
            )
            expected += [
                (terminal, dates[day], float(fitted[day]), actual[day])
                for day in range(151, 181)
            ]
    assert_rows_equal(sales.terminal_sales_forecast(spark, data_dir), expected)


def test_forecast_accuracy(spark):
    schema = "terminal_id bigint, forecast_sales double, total_sales bigint"
    forecast_df = make_df(spark, schema, [(1, 12.0, 10), (1, 24.0, 30), (2, 1.0, 0)])
    assert_rows_equal(
        forecast.forecast_accuracy(forecast_df),
        [(1, 40, -2.0, 4.0, 0.2), (2, 0, 1.0, 1.0, None)],
    )


def test_terminal_accuracy_matches_forecast_errors(spark, awkward_dir):
    daily_results = defaultdict(list)
    for terminal, _, predicted, actual in sales.terminal_sales_forecast(
        spark, awkward_dir
    ).collect():
        daily_results[terminal].append((predicted - actual, actual))
    expected = []
    for terminal, (errors, actual) in (
        (terminal, np.array(rows).T) for terminal, rows in daily_results.items()
    ):
        expected.append(
            (
                terminal,
                int(actual.sum()),
                float(errors.mean()),
                float(np.abs(errors).mean()),
            )
        )
    assert_rows_equal(
        [
            row[:4]
            for row in sales.terminal_forecast_accuracy(spark, awkward_dir).collect()
        ],
        expected,
    )


def test_catchment_centres_match_reference_k_means(spark, data_dir):
    def load_valid_coordinates(table: str, key: str) -> dict:
        rows = run_sql(
            data_dir, f"SELECT {key}, latitude, longitude FROM {table} ORDER BY 1"
        )[1]
        non_null_rows = [row for row in rows if None not in row]
        return {
            n: np.array((y, x))
            for n, y, x in non_null_rows
            if abs(y) <= 90 and abs(x) <= 180 and (y or x)
        }

    weights = Counter(
        row[0] for row in run_sql(data_dir, "SELECT customer_id FROM sale_orders")[1]
    )
    points = [
        (point, weights[n])
        for n, point in load_valid_coordinates("outlets", "customer_id").items()
        if weights[n]
    ]
    centroids = load_valid_coordinates("terminals", "terminal_id")
    for _ in range(10):
        clusters = defaultdict(list)
        for point, weight in points:
            clusters[
                min(centroids, key=lambda n: ((centroids[n] - point) ** 2).sum())
            ].append((point, weight))
        for n, members in clusters.items():
            centroids[n] = sum(point * weight for point, weight in members) / sum(
                weight for _, weight in members
            )
    expected = [
        (n, *c.tolist(), len(clusters[n]), sum(w for _, w in clusters[n]))
        for n, c in centroids.items()
    ]
    assert_rows_equal(sales.terminal_catchment_centres(spark, data_dir), expected)


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def test_reorder_model_outperforms_visit_baseline_on_holdout_month(
    spark, sample_dir, tmp_path
):
    scores_df = customer_reorder_model(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        scores_df.drop("probability"),
        sample_dir,
        sales_sql.CUSTOMER_HISTORY_BEFORE_JUNE_SQL,
    )
    table = scores_df.toArrow()
    probability, visits, labels = (
        table[name].to_numpy() for name in ("probability", "visits", "bought_in_june")
    )
    assert ((probability >= 0) & (probability <= 1)).all()
    assert roc_auc(probability, labels) > roc_auc(visits, labels)
    assert abs(probability.mean() - labels.mean()) < 0.1

    metrics_df = spark.read.parquet(f"{tmp_path}/reorder_model/quality").select(
        "ranking", "auc"
    )
    assert_rows_equal(
        metrics_df,
        [("model", roc_auc(probability, labels)), ("visits", roc_auc(visits, labels))],
    )


def test_reorder_metrics_use_configured_training_window(spark, sample_dir):
    scores = customer_reorder_model(spark, sample_dir, training_periods=3).toArrow()
    probability, visits, labels = (
        scores[name].to_numpy() for name in ("probability", "visits", "bought_in_june")
    )
    customer_count = len(labels)
    positive_rate = float(labels.mean())
    assert_rows_equal(
        sales.customer_reorder_quality(spark, sample_dir, training_periods=3),
        [
            (
                "model",
                customer_count,
                positive_rate,
                float(probability.mean()),
                roc_auc(probability, labels),
            ),
            ("visits", customer_count, positive_rate, None, roc_auc(visits, labels)),
        ],
    )


def test_target_month_sales_do_not_leak_into_predictions(spark, sample_dir):
    sales_df = extract_sales(SalesTables.read(spark, sample_dir), sales.HALF_YEAR)
    scores = [
        reorder.score_customers(df, JUNE).drop("bought")
        for df in (sales_df, sales_df.filter(~JUNE.holds_date("sale_date")))
    ]
    assert_rows_equal(*scores)


def test_scores_customers_without_training_data(spark):
    schema = "customer_id bigint, sale_date date, is_credited boolean"
    scores_df = reorder.score_customers(
        make_df(spark, schema, [(1, parse_iso_date("2021-05-30"), True)]), JUNE
    )
    assert_rows_equal(scores_df, [(1, 1, 2, False, 0.5)])


def simulate_readings() -> list[tuple]:
    """Generate synthetic hourly readings for six sites with shared weather, injecting one fault of each type."""
    rng = random.Random(2)
    weather = np.interp(
        np.arange(2400) / 24,
        range(101),
        [0.15 * day + rng.gauss(0, 2) for day in range(101)],
    )
    rows = []
    for site in range(6):
        for hour in range(24 * 10 * (site == 5), 2400):
            air_temp = (
                8 + site + weather[hour] + 4 * math.sin(math.pi * (hour % 24 - 8) / 12)
            )
            temp1 = air_temp + rng.gauss(0, 0.3)
            temp2 = 1.3 * air_temp + 14 * (11 <= hour % 24 <= 13) + rng.gauss(0, 0.5)
            temp1 = {(0, 500): temp1 + 15, (1, 700): -127}.get((site, hour), temp1)
            temp1 = 19.5 if site == 2 and 1000 <= hour < 1030 else temp1
            temp2 += max(hour - 1440, 0) / 24 * 0.15 * (site == 3)
            time = parse_iso_datetime("2021-01-01") + dt.timedelta(hours=hour)
            rows.append(
                make_reading(
                    f"site_{site}", str(time), round(temp1, 2), round(temp2, 2)
                )
            )
    return rows


def test_detects_injected_faults_without_false_positives(spark):
    rows = simulate_readings()
    dirty_rows = [
        ("site_4", "a.csv", "no time", None, None, None, 500.0, math.nan),
        *rows[:100],
    ]
    faults = (
        detect_fault_intervals(make_df(spark, "sensor_readings", rows + dirty_rows))
        .orderBy("site")
        .collect()
    )
    assert [(row.site, row.channel, row.fault) for row in faults] == [
        ("site_0", 1, "spike"),
        ("site_1", 1, "spike"),
        ("site_2", 1, "stuck"),
        ("site_3", 2, "drift"),
    ]
    spike, error_code, stuck, drift = faults
    assert spike.start_time == parse_iso_datetime("2021-01-21 20:00")
    assert spike.observed - spike.expected == pytest.approx(15, abs=1.5)
    assert error_code.observed == -127
    assert (stuck.start_time, stuck.end_time, stuck.readings) == (
        parse_iso_datetime("2021-02-11 16:00"),
        parse_iso_datetime("2021-02-12 21:00"),
        30,
    )
    assert (
        parse_iso_datetime("2021-03-02")
        < drift.start_time
        < parse_iso_datetime("2021-03-22")
    )
    assert drift.end_time == parse_iso_datetime("2021-04-10 23:00")
    assert drift.observed > drift.expected + 2


@pytest.mark.parametrize(
    ("sites", "every_hours", "per_day"),
    [
        (1, 1, -0.15),
        (1, 12, 0.5),
        (2, 1, -0.15),
        (2, 2, 0.15),
        (2, 12, -0.5),
        (6, 12, 0.5),
        (6, 24, -0.5),
    ],
)
def test_drift_is_attributed_to_faulty_probe_or_to_both_when_ambiguous(
    spark, sites, every_hours, per_day
):
    rng = random.Random(sites)
    weather = np.interp(
        np.arange(2400) / 24,
        range(101),
        [0.15 * day + rng.gauss(0, 2) for day in range(101)],
    )
    rows = []
    for site, hour in product(range(sites), range(0, 2400, every_hours)):
        air_temp = (
            8 + site + weather[hour] + 4 * math.sin(math.pi * (hour % 24 - 8) / 12)
        )
        drift = max(hour - 1440, 0) / 24 * per_day * (site == 0)
        temperatures = (
            air_temp + rng.gauss(0, 0.3),
            1.3 * air_temp + rng.gauss(0, 0.5) + drift,
        )
        rows.append(
            make_reading(
                f"site_{site}",
                str(parse_iso_datetime("2021-01-01") + dt.timedelta(hours=hour)),
                *temperatures,
            )
        )
    faults = detect_fault_intervals(make_df(spark, "sensor_readings", rows)).collect()
    flagged_probes = {
        (row.site, row.channel, row.fault, row.observed > row.expected)
        for row in faults
    }
    if sites == 1:
        assert flagged_probes == {
            ("site_0", 1, "disagreement", per_day < 0),
            ("site_0", 2, "disagreement", per_day > 0),
        }
    else:
        assert flagged_probes == {("site_0", 2, "drift", per_day > 0)}


def compute_fault_detection_rates(
    labels: dict[tuple, str | None], ground_truth: list[tuple]
) -> dict[str, float]:
    """Return recall per fault type, and false positive rates on probes with and without drift."""
    drifting_probes = {row[:2] for row in ground_truth if row[4] == "drift"}
    outcomes = defaultdict(list)
    for *key, fault in ground_truth:
        group = fault or (
            "beside drift" if tuple(key[:2]) in drifting_probes else "elsewhere"
        )
        outcomes[group].append(
            labels[tuple(key)] == fault if fault else labels[tuple(key)] is not None
        )
    return {
        group: float(np.mean(group_outcomes))
        for group, group_outcomes in outcomes.items()
    }


def test_fault_detection_covers_all_readings_and_labels_known_faults(spark, data_dir):
    ground_truth = run_sql(data_dir, sensors_sql.EVIDENT_FAULTS_SQL)[1]
    predictions = sensors.sensor_fault_detection(spark, data_dir).collect()
    assert sorted(row[:4] for row in predictions) == sorted(
        row[:4] for row in ground_truth
    )
    rates = compute_fault_detection_rates(
        {row[:4]: row.fault for row in predictions}, ground_truth
    )
    assert (
        max(rates.pop("elsewhere"), rates.pop("beside drift", 0)) < 0.005
        and min(rates.values()) > 0.97
    )


def test_detects_spike_in_sparse_readings_using_daily_seasonality(spark):
    """Simulate a panel sampled twice a day that is 30 degrees warmer at noon, with one equal spike at midnight."""
    rows = []
    for step in range(120):
        air_temp = 10 + step / 20
        time = parse_iso_datetime("2021-01-01") + dt.timedelta(hours=12 * step)
        rows.append(
            make_reading(
                "panel", str(time), air_temp, air_temp + 30 * (step % 2 or step == 40)
            )
        )
        rows.append(make_reading("shade", str(time), air_temp + 1, air_temp - 1))
    faults_df = label_readings(make_df(spark, "sensor_readings", rows)).dropna()
    assert_rows_equal(
        faults_df, [("panel", 2, parse_iso_datetime("2021-01-21"), 42.0, "spike")]
    )


def test_labelling_materializes_readings_once_and_detects_faults_across_weeks_and_months(
    spark,
):
    """Simulate one probe stuck from Sunday night into Monday, and one drifting from January into February."""
    stuck_hours = range(237, 243)
    drift_hours = range(29 * 24, 33 * 24)
    times = [
        parse_iso_datetime("2021-01-01") + dt.timedelta(hours=hour)
        for hour in range(60 * 24)
    ]
    rows = []
    for hour, time in enumerate(times):
        air_temp = 10 + hour / 100
        rows.append(
            make_reading(
                "roof",
                str(time),
                12.0 if hour in stuck_hours else air_temp,
                air_temp + 12 * (hour in drift_hours),
            )
        )
        rows.append(make_reading("shade", str(time), air_temp + 1, air_temp - 1))
    row_counts = []
    original_write = storage._write_and_read

    def write_and_count(*args):
        df = original_write(*args)
        row_counts.append(df.count())
        return df

    with patch.object(storage, "_write_and_read", write_and_count):
        labelled_df = label_readings(make_df(spark, "sensor_readings", rows))
    assert_rows_equal(
        labelled_df.dropna().drop("temperature"),
        [("roof", 1, times[hour], "stuck") for hour in stuck_hours]
        + [("roof", 2, times[hour], "drift") for hour in drift_hours],
    )
    *intermediate_counts, output_count = row_counts
    assert (
        output_count == 2 * len(rows) and sum(intermediate_counts) < 1.2 * output_count
    )


def test_worn_probe_intervals_cover_known_faults_with_few_false_positives(
    spark, sample_dir
):
    intervals = defaultdict(list)
    for interval in sorted(
        sensors.worn_probe_faults(spark, sample_dir).collect(),
        key=lambda row: row.fault,
    ):
        intervals[interval[:2]].insert(0, interval)
    worn_sites = {
        site
        for (site,) in run_sql(sample_dir, "SELECT DISTINCT site FROM worn_readings")[1]
    }
    assert {site for site, _ in intervals} <= worn_sites
    ground_truth = [
        row
        for row in run_sql(sample_dir, sensors_sql.EVIDENT_FAULTS_SQL)[1]
        if row[0] in worn_sites
    ]
    labels = {
        row[:4]: next(
            (
                x.fault
                for x in intervals[row[:2]]
                if x.start_time <= row[2] <= x.end_time
            ),
            None,
        )
        for row in ground_truth
    }
    rates = compute_fault_detection_rates(labels, ground_truth)
    assert min(rates[fault] for fault in ("stuck", "spike", "drift")) > 0.9, rates
    assert rates["elsewhere"] < 0.005 and rates["beside drift"] < 0.2, rates


def test_healthy_probes_produce_few_false_positives(spark, sample_dir):
    faults_df = sensors.sensor_fault_spells(spark, sample_dir)
    is_error_code = F.col("observed").isin(-127.0, 85.0)
    counts = dict(
        faults_df.groupBy(F.when(is_error_code, "code").otherwise(F.col("fault")))
        .count()
        .collect()
    )
    assert counts["code"] > 0 and counts["stuck"] > 0
    assert counts.get("spike", 0) + counts.get("drift", 0) <= 3
