"""Command-line options for customizing reports: searches, filters, series and saved views."""

import argparse
import datetime as dt
import json
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import Any

from fieldmetrics.operators.filters import ColumnFilter
from fieldmetrics.plans.dashboard.pivots import PivotView
from fieldmetrics.plans.dashboard.table import TableView
from fieldmetrics.plans.sensors.charts import Chart
from fieldmetrics.plans.sensors.series import Probe


def add_arguments(parser: argparse.ArgumentParser) -> None:
    """Add a command-line option for each user-configurable report parameter."""
    group = parser.add_argument_group("options that only some reports take")
    for name, settings in _OPTIONS.items():
        group.add_argument(f"--{name.replace('_', '-')}", **settings)


def get_report_params(args: argparse.Namespace) -> dict[str, Any]:
    """Return the options the user supplied, keyed by report parameter name."""
    return {
        name: value for name in _OPTIONS if (value := getattr(args, name)) is not None
    }


def _parse_filters(given: dict[str, Any]) -> dict[str, ColumnFilter]:
    return {
        column: (spec.get("min"), spec.get("max")) if isinstance(spec, dict) else spec
        for column, spec in given.items()
    }


def _parse_probe(text: str) -> Probe:
    site, _, channel = text.rpartition(":")
    return site, int(channel)


def _parse_labels(given: dict[str, str]) -> dict[Probe, str]:
    return {_parse_probe(probe): label for probe, label in given.items()}


def _load_saved_views(
    view_type: type, readers: dict[str, Callable], path: str
) -> dict[str, Any]:
    """Load saved views from a JSON file that maps each view name to an object of its fields."""
    return {
        name: view_type(
            **{
                key: readers[key](value) if key in readers else value
                for key, value in fields.items()
            }
        )
        for name, fields in json.loads(Path(path).read_text()).items()
    }


_CHART_FIELD_PARSERS = {
    "labels": _parse_labels,
    "hidden": lambda probes: [_parse_probe(probe) for probe in probes],
    "start": dt.date.fromisoformat,
    "end": dt.date.fromisoformat,
}
_OPTIONS = {
    "search": {"metavar": "WORDS", "help": "words that must all occur in a line"},
    "filters": {
        "type": lambda text: _parse_filters(json.loads(text)),
        "metavar": "JSON",
        "help": 'such as {"sales_area_name": "east", "total_sales": {"min": 10}, "refill_6kg": [1, 2]}',
    },
    "sort_by": {
        "type": lambda text: text.split(","),
        "metavar": "COLUMNS",
        "help": "such as --sort-by=-total_sales,customer_code; a minus sorts descending",
    },
    "page": {"type": int},
    "page_size": {"type": int},
    "sites": {"nargs": "+", "metavar": "SITE"},
    "labels": {
        "type": lambda text: _parse_labels(json.loads(text)),
        "metavar": "JSON",
        "help": 'names for series, such as {"rig_1:2": "Sun"}',
    },
    "hidden": {
        "nargs": "*",
        "metavar": "SERIES",
        "help": "names of the series to leave out",
    },
    "training_periods": {
        "type": int,
        "help": "months that the reorder model learns from",
    },
    "pivots": {
        "type": partial(_load_saved_views, PivotView, {}),
        "metavar": "PATH",
        "help": "a JSON file of pivots",
    },
    "views": {
        "type": partial(_load_saved_views, TableView, {"filters": _parse_filters}),
        "metavar": "PATH",
        "help": "a JSON file of table views",
    },
    "charts": {
        "type": partial(_load_saved_views, Chart, _CHART_FIELD_PARSERS),
        "metavar": "PATH",
        "help": "a JSON file of charts",
    },
}
