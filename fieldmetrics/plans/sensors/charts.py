"""User-defined temperature charts and their data points."""

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import any_of, nested_literal
from fieldmetrics.functions.dates import Period
from fieldmetrics.operators.ordering import date_ordinal
from fieldmetrics.plans.sensors.readings import unpivot_channels
from fieldmetrics.plans.sensors.series import Probe, is_probe, sensor_date_axis


@dataclass(frozen=True)
class Chart:
    """Configuration for one multi-site chart (kind ``combined``) or one chart per site (kind ``site``).

    ``sites`` defaults to all sites, and ``start`` and ``end`` default to an unbounded date range.
    ``title`` and ``label`` are templates with ``{site}`` and ``{channel}`` placeholders. ``labels``
    overrides individual series labels and ``hidden`` excludes series; neither affects any other series.
    """

    kind: str = "site"
    title: str = "{site}"
    sites: Sequence[str] | None = None
    label: str = "Temperature{channel}"
    labels: Mapping[Probe, str] = field(default_factory=dict)
    hidden: Collection[Probe] = ()
    start: dt.date = dt.date.min
    end: dt.date = dt.date.max

    def __post_init__(self) -> None:
        if self.kind not in ("site", "combined"):
            raise ValueError("a chart's kind is 'site' or 'combined'")

    def points(self, daily_means: DataFrame) -> DataFrame:
        """Return one row per visible series and axis date, given the daily means per site.

        The axis contains the dates on which any of the chart's sites has data, numbered by ``ordinal``.
        A series has a null temperature on dates when its own site has no data.
        """
        daily_means = daily_means.filter(
            Period(self.start, self.end).holds_date("reading_date")
        )
        if self.sites is not None:
            daily_means = daily_means.filter(F.col("site").isin(list(self.sites)))
        if self.kind == "site":
            with_ordinal = daily_means.withColumn(
                "ordinal", date_ordinal("reading_date", ["site"])
            )
        else:
            with_ordinal = self._on_shared_axis(daily_means)
        label_overrides = [
            F.when(is_probe(probe), label) for probe, label in self.labels.items()
        ]
        return (
            unpivot_channels(with_ordinal, "reading_date", "ordinal")
            .filter(~any_of(map(is_probe, self.hidden)))
            .select(
                F.lit(self.kind).alias("chart_kind"),
                "site",
                "channel",
                "reading_date",
                _render_template(self.title).alias("title"),
                F.coalesce(*label_overrides, _render_template(self.label)).alias(
                    "label"
                ),
                "ordinal",
                "temperature",
            )
        )

    def _on_shared_axis(self, daily_means: DataFrame) -> DataFrame:
        # With one entry per date, the axis is small enough to attach to every site as a scalar subquery.
        axis = (
            sensor_date_axis(daily_means)
            .agg(F.collect_list(F.struct("reading_date", "ordinal")))
            .scalar()
        )
        sites = daily_means
        if self.sites is not None:
            site_column = F.explode(
                nested_literal(list(self.sites), "array<string>")
            ).alias("site")
            sites = daily_means.sparkSession.range(0, 1, numPartitions=1).select(
                site_column
            )
        date_spine = (
            sites.select("site")
            .distinct()
            .withColumn("axis", axis)
            .select("site", F.inline("axis"))
        )
        return date_spine.join(daily_means, ["site", "reading_date"], "left")


def _render_template(template: str) -> Column:
    with_channel = F.replace(
        F.lit(template), F.lit("{channel}"), F.col("channel").cast("string")
    )
    return F.replace(with_channel, F.lit("{site}"), F.col("site"))
