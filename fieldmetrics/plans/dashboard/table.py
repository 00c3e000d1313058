"""Pagination, search and data quality checks for the dashboard's data table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import row_sum
from fieldmetrics.operators.filters import ColumnFilter, filter_columns, search
from fieldmetrics.operators.ordering import with_row_number, page, with_previous
from fieldmetrics.plans.dashboard.export import CONTENT_COLUMNS, SKUS

PAGE_SIZE = 25


@dataclass(frozen=True)
class TableView:
    """A user-configured view of the data table. See ``filter_columns`` for the filter format.

    Prefix a column with ``-`` to sort descending. Nulls sort last, and ties keep the export's order.
    """

    search: str = ""
    filters: Mapping[str, ColumnFilter] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError("a page must hold at least one line")

    def page(self, df: DataFrame, page_number: int) -> DataFrame:
        """Return one page of matching rows, with row numbers and the total match count."""
        filtered_df = self._matching(df)
        return _with_match_count(
            page(filtered_df, self._order(), page_number, self.page_size, "place"),
            filtered_df,
        )

    def all_pages(self, df: DataFrame) -> DataFrame:
        """Return all matching rows, with row numbers, page numbers and the total match count."""
        numbered_df = with_row_number(self._matching(df), self._order(), "place")
        page_no = F.ceil(F.col("place") / self.page_size).alias("page_no")
        return _with_match_count(
            numbered_df.select("place", page_no, *df.columns), numbered_df
        )

    def _matching(self, df: DataFrame) -> DataFrame:
        return sales_table_search(filter_columns(df, self.filters), self.search)

    def _order(self) -> list[Column]:
        return [
            (
                F.desc_nulls_last(name[1:])
                if name.startswith("-")
                else F.asc_nulls_last(name)
            )
            for name in [*self.sort_by, "row_no"]
        ]


def sales_table_search(df: DataFrame, search_text: str) -> DataFrame:
    """Return the rows where every search term appears in at least one content column."""
    return search(df, search_text, CONTENT_COLUMNS)


def dashboard_total_check(df: DataFrame) -> DataFrame:
    """Return the rows that have a null quantity, have a mismatched total or duplicate the previous row."""
    sku_total = row_sum(SKUS)
    is_mismatch = sku_total != F.col("total_sales")
    flagged_df = with_previous(df, "row_no", CONTENT_COLUMNS, "previous").select(
        "row_no",
        "customer_code",
        "total_sales",
        sku_total.alias("sku_total"),
        is_mismatch.isNull().alias("is_incomplete"),
        is_mismatch.eqNullSafe(True).alias("is_mismatch"),
        F.struct(*CONTENT_COLUMNS).eqNullSafe(F.col("previous")).alias("is_repeat"),
    )
    return flagged_df.filter("is_incomplete OR is_mismatch OR is_repeat")


def _with_match_count(df: DataFrame, filtered_df: DataFrame) -> DataFrame:
    return df.withColumn("matching_rows", filtered_df.agg(F.count("*")).scalar())
