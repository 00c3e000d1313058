"""Publish the data points for the temperature charts."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldmetrics import storage
from fieldmetrics.plans.sensors.charts import Chart
from fieldmetrics.plans.sensors.means import site_days
from fieldmetrics.plans.sensors.series import MAIN_SITES
from fieldmetrics.sources.datasets import write_named_partitions
from fieldmetrics.sources.tables import read_table

# Chart definitions for the temperature report.
SAVED_CHARTS = {
    "sites": Chart(
        labels={("rig_1", 1): "ShadeTemperature", ("rig_1", 2): "SunTemperature"}
    ),
    "main_sites": Chart(
        "combined",
        "All Temperature Plots",
        MAIN_SITES,
        label="{site} {channel}",
        hidden=[("rig_3", 2)],
        start=dt.date(2021, 2, 1),
    ),
}


def temperature_chart_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    charts: Mapping[str, Chart] = SAVED_CHARTS,
) -> DataFrame:
    """Publish the charts' data points, partitioned by chart name, overwriting the previous run's output."""
    path = storage.output_path(spark, output_dir, "chart_points")
    with storage.staged(
        site_days(read_table(spark, data_dir, "sensor_readings"))
    ) as daily_df:
        points = {name: chart.points(daily_df) for name, chart in charts.items()}
        return write_named_partitions(points, path, "chart").drop("chart")
