"""Render report rows as HTML email digests."""

import html
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ColumnOrName, ascending_nulls_last
from fieldmetrics.functions.text import html_row
from fieldmetrics.operators.ordering import running_total


@dataclass(frozen=True)
class MessageTemplate:
    """A message subject, and a body with a ``{table}`` placeholder for the report."""

    subject: str
    body: str

    def __post_init__(self) -> None:
        if self.body.count("{table}") != 1:
            raise ValueError("a message body must hold {table} exactly once")


def report_digest(
    report_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    cells: Mapping[str, ColumnOrName],
    template: MessageTemplate,
) -> DataFrame:
    """Build one message per group with its rows as an HTML table; ``cells`` maps headings to columns.

    Rows are sorted ascending by ``order_cols``, nulls last. Each message is a single value, so use this
    only for groups known to be small; :func:`paged_digest` handles groups of any size.
    """
    sort_key = [
        expr for name in order_cols for expr in (F.col(name).isNull(), F.col(name))
    ]
    entry = F.struct(
        F.struct(*sort_key).alias("place"), html_row(cells.values()).alias("html")
    )
    headings = "".join(f"<th>{html.escape(heading)}</th>" for heading in cells)
    prefix, suffix = template.body.split("{table}")
    tables_df = report_df.groupBy(*group_cols).agg(
        F.lit(template.subject).alias("subject"),
        F.count("*").alias("report_rows"),
        F.array_join(F.sort_array(F.collect_list(entry))["html"], "").alias(
            "table_rows"
        ),
    )
    body = F.concat(
        F.lit(f'{prefix}<table border="1"><thead><tr>{headings}</tr></thead><tbody>'),
        "table_rows",
        F.lit(f"</tbody></table>{suffix}"),
    )
    return tables_df.withColumn("body", body)


def paged_digest(
    report_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    cells: Mapping[str, ColumnOrName],
    template: MessageTemplate,
    page_size: int,
) -> DataFrame:
    """Build a paginated :func:`report_digest`, with one message per group and 1-based ``page_no``.

    Only a group's last page can have fewer than ``page_size`` rows, and no task collects an entire group.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one row")
    numbered_df = running_total(
        report_df.withColumn("_one", F.lit(1)),
        "_one",
        ascending_nulls_last(*order_cols),
        "_place",
        group_cols,
    )
    paged_df = numbered_df.withColumn("page_no", F.ceil(F.col("_place") / page_size))
    return report_digest(
        paged_df, [*group_cols, "page_no"], ["_place"], cells, template
    )
