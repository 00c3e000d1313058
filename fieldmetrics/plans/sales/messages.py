"""Email messages for the sales reports. They are stored for a mailer; this module does not send them."""

from pyspark.sql import DataFrame

from fieldmetrics.functions.columns import ColumnOrName
from fieldmetrics.functions.dates import format_hms
from fieldmetrics.operators.digest import MessageTemplate, paged_digest, report_digest
from fieldmetrics.plans.sales.measures import VEHICLE_KEYS

SALES_MESSAGE = MessageTemplate(
    subject="Daily Sales Report",
    body="<html><body><h1>Sales Performance</h1>{table}<p>Sales are in cylinders.</p></body></html>",
)
PAGE_SIZE = 100

_VEHICLE_ORDER = (*VEHICLE_KEYS, "region_name")


def scorecard_message(
    scorecard: DataFrame, template: MessageTemplate = SALES_MESSAGE
) -> DataFrame:
    """Render the full scorecard as one message, ordered by date."""
    columns_by_header = {
        name.replace("_", " ").capitalize(): name for name in scorecard.columns
    }
    return report_digest(scorecard, [], ["sale_date"], columns_by_header, template)


def terminal_digest(
    report: DataFrame, template: MessageTemplate = SALES_MESSAGE
) -> DataFrame:
    """Render one message per terminal from a single day's vehicle-by-terminal report."""
    return report_digest(
        report, ["terminal_name"], _VEHICLE_ORDER, _vehicle_cells(), template
    )


def terminal_digest_pages(
    report: DataFrame,
    page_size: int = PAGE_SIZE,
    template: MessageTemplate = SALES_MESSAGE,
) -> DataFrame:
    """Paginate each terminal's digest into messages of at most ``page_size`` rows, numbered per terminal."""
    return paged_digest(
        report, ["terminal_name"], _VEHICLE_ORDER, _vehicle_cells(), template, page_size
    )


def _vehicle_cells() -> dict[str, ColumnOrName]:
    return {
        "Vehicle": "vehicle_reg",
        "Model": "vehicle_model",
        "Region": "region_name",
        "Visits": "visits",
        "Cylinders": "total_sales",
        "Time in market": format_hms("time_in_market"),
    }
