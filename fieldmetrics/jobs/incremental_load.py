"""Incremental batch loading of the stored sales extract."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.aggregates import sum_or_zero
from fieldmetrics.functions.dates import Period, month_start
from fieldmetrics.operators.joins import filter_by_ids
from fieldmetrics.plans.sales.extract import extract_fact, flatten, collect_sale_dates
from fieldmetrics.sources.stored_tables import DatedTable, collect_distinct_dates
from fieldmetrics.sources.tables import SalesTables, order_range_stats

# Maximum orders per day at which an extract is repartitioned by date before writing.
_REGROUPED_ORDERS = 25_000


@dataclass(frozen=True)
class Batch:
    """A batch of orders with its checksum (``digest``) and, if non-empty, its range statistics (``span``)."""

    orders: DataFrame
    digest: str = "0_0"
    span: Row | None = None

    @classmethod
    def of(cls, orders: "Batch | DataFrame") -> "Batch":
        """Build a batch, computing its statistics in one pass. An existing batch is returned as is."""
        return (
            orders
            if isinstance(orders, cls)
            else cls(orders, *orders.agg(*_batch_stats_columns(orders)).first())
        )


class IncrementalLoad:
    """Upserts batches of orders into ``sales_fact/`` and checkpoints them in ``batches_done/``.

    A batch and its checksum are recorded only after the write, and writes are idempotent, so a load
    can be rerun after failing at any point. Before the write, the batch's sale id range is recorded
    in ``id_ranges/``; a batch that overlaps no previous range skips scanning the table for
    existing sales.
    """

    def __init__(self, tables: SalesTables, period: Period, output_dir: str):
        self._spark = tables.sale_orders.sparkSession
        self._tables = tables
        self._period = period
        self._ledger = f"{output_dir}/batches_done"
        self._id_ranges = f"{output_dir}/id_ranges"
        self._stored = get_extract_table(tables, period, output_dir)

    def run(self, batches: Mapping[str, Batch | DataFrame]) -> DataFrame:
        """Merge the new or changed batches in order and return the stored table."""
        for name, orders in batches.items():
            batch = Batch.of(orders)
            checkpoints = storage.list_names(self._spark, f"{self._ledger}/{name}")
            if not checkpoints or checkpoints[-1].partition("_")[2] != batch.digest:
                self.merge(batch)
                storage.touch(
                    self._spark,
                    f"{self._ledger}/{name}/{len(checkpoints):08d}_{batch.digest}",
                )
        return self._stored.read()

    def finished_batches(self) -> set[str]:
        """Return the names of the batches recorded as complete."""
        return set(storage.list_names(self._spark, self._ledger))

    def merge(self, orders: Batch | DataFrame) -> None:
        """Upsert the extract of the given orders, replacing existing rows with the same sale id.

        New sales, including late-arriving ones, are appended. Date partitions are rewritten only if the
        batch contains an existing sale, which may since have changed date or dropped out of the extract.
        """
        self._stored.recover()
        batch = Batch.of(orders)
        if batch.span is None:
            return
        ids = batch.orders.select("sale_id")
        min_id = batch.span.first_sale
        max_id = batch.span.last_sale
        stale_dates = self._dates_holding(ids, min_id, max_id)
        storage.touch(self._spark, f"{self._id_ranges}/{min_id}_{max_id}")

        extract_df = build_dated_extract(
            self._tables.narrowed_to(batch.orders, batch.span), self._period
        )
        repartition = (
            batch.span.orders <= _REGROUPED_ORDERS
            or should_repartition_by_date(batch.orders, self._period)
        )
        if not stale_dates:
            self._stored.append(extract_df, repartition)
            return
        affected_dates = stale_dates | collect_sale_dates(batch.orders, self._period)
        with storage.scratch(self._spark):
            unchanged_df = _exclude_sale_ids(
                self._stored.read_dates(affected_dates), ids, min_id, max_id
            )
            self._stored.rewrite_dates(
                affected_dates, unchanged_df.unionByName(extract_df), repartition
            )

    def _dates_holding(self, ids: DataFrame, first: int, last: int) -> set[dt.date]:
        id_ranges = [
            map(int, name.split("_"))
            for name in storage.list_names(self._spark, self._id_ranges)
        ]
        if all(high < first or low > last for low, high in id_ranges):
            return set()
        in_range_df = self._stored.read().filter(F.col("sale_id").between(first, last))
        return collect_distinct_dates(
            in_range_df.join(ids, "sale_id", "left_semi"), "sale_date"
        )


def build_dated_extract(tables: SalesTables, period: Period) -> DataFrame:
    """Build the flat extract with its ``sale_date`` partition column."""
    return flatten(extract_fact(tables, period)).withColumn(
        "sale_date", F.col("trans_time").cast("date")
    )


def get_extract_table(
    tables: SalesTables, period: Period, output_dir: str
) -> DatedTable:
    """Return the date-partitioned table that stores the extract of the given source tables."""
    schema = build_dated_extract(tables, period).schema
    return DatedTable(
        tables.sale_orders.sparkSession, f"{output_dir}/sales_fact", schema, "sale_date"
    )


def should_repartition_by_date(orders: DataFrame, period: Period) -> bool:
    """Return whether to repartition the extract of these orders by date before writing.

    Repartitioning avoids small files for low-volume dates. At high volume it would be the most expensive
    shuffle, because rows are widest at this stage, so each task writes its own file per date instead.
    """
    in_period_df = orders.filter(period.holds_time("trans_time"))
    num_orders, num_dates = in_period_df.agg(
        F.count("*"), F.size(F.collect_set(F.col("trans_time").cast("date")))
    ).first()
    return num_orders <= _REGROUPED_ORDERS * num_dates


def split_into_monthly_batches(sale_orders: DataFrame) -> dict[str, Batch]:
    """Split orders into one batch per ``synced_at`` month, followed by a batch of unsynced orders.

    A single aggregation computes the statistics for all months, so unchanged months are not read again.
    """
    sync_month = month_start(F.col("synced_at").cast("date"))
    stats_df = sale_orders.groupBy(sync_month).agg(*_batch_stats_columns(sale_orders))
    stats_by_month = {month: stats for month, *stats in stats_df.collect()}
    unsynced = Batch(
        sale_orders.filter(F.isnull("synced_at")), *stats_by_month.pop(None, ())
    )
    batches = {
        f"{month:%Y-%m}": Batch(
            sale_orders.filter(Period.month_of(month).holds_time("synced_at")), *stats
        )
        for month, stats in sorted(stats_by_month.items())
    }
    return {**batches, "unsynced": unsynced}


def backfill_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str, period: Period
) -> DataFrame:
    """Load orders month by month, skipping months that are unchanged since they were last loaded.

    Orders deleted from the source remain in the table; ``sales_corrections`` removes them.
    """
    tables = SalesTables.read(spark, data_dir)
    return IncrementalLoad(tables, period, output_dir).run(
        split_into_monthly_batches(tables.sale_orders)
    )


def _exclude_sale_ids(
    df: DataFrame, ids: DataFrame, first: int, last: int
) -> DataFrame:
    """Drop rows whose sale id is in ``ids``, which range from ``first`` to ``last``. Only ids are compared."""
    in_range = F.col("sale_id").between(first, last)
    retained_ids = (
        df.filter(in_range).select("sale_id").join(ids, "sale_id", "left_anti")
    )
    return df.filter(~in_range).unionByName(
        filter_by_ids(df.filter(in_range), retained_ids, "semi")
    )


def _batch_stats_columns(orders: DataFrame) -> list[Column]:
    """Return aggregates for an order-independent checksum (row count and hash sum) and range statistics."""
    row_hash = F.xxhash64(*orders.columns, *map(F.isnull, orders.columns)).cast(
        "decimal(28,0)"
    )
    checksum = F.concat_ws(
        "_", F.count("*").cast("string"), sum_or_zero(row_hash).cast("string")
    )
    return [checksum, F.when(F.count("sale_id") > 0, order_range_stats())]
