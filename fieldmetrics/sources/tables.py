"""Read the input tables from Parquet folders, a catalog or databases."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldmetrics.functions.dates import Period
from fieldmetrics.sources.database import DatabaseTable
from fieldmetrics.sources.schemas import SCHEMAS

# A Parquet path (any string containing a slash), a catalog table name, or a database table.
Location = str | DatabaseTable

# The maximum number of IDs to broadcast when filtering a table, and the ratio of ID range to ID
# count above which the semi join is worthwhile.
_MAX_BROADCAST_IDS = 1_000_000
_SPARSE_RANGE_FACTOR = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return load_source(spark, name, f"{data_dir}/{name}.parquet")


def load_source(spark: SparkSession, name: str, location: Location) -> DataFrame:
    """Read an input table from ``location`` and apply its declared schema."""
    if isinstance(location, DatabaseTable):
        df = location.read(spark)
    elif "/" in location:
        return spark.read.schema(SCHEMAS[name]).parquet(location)
    else:
        df = spark.table(location)
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def stream_table(
    spark: SparkSession, name: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from the Parquet files arriving in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def order_range_stats() -> Column:
    """Return an aggregate struct of order count, min/max sale and trip IDs, and approximate trip count."""
    return F.expr(
        """struct(count(*) AS orders, min(sale_id) AS first_sale, max(sale_id) AS last_sale,
        min(trip_id) AS first_trip, max(trip_id) AS last_trip, approx_count_distinct(trip_id) AS trips)"""
    )


@dataclass(frozen=True)
class SalesTables:
    """The nine tables of the sales database.

    Sales, terminals, trips, vehicles and outlets have a unique ID. Any other column may contain
    nulls, duplicates or orphaned foreign keys.
    """

    sale_orders: DataFrame
    sale_details: DataFrame
    refill_exchanges: DataFrame
    materials: DataFrame
    stock_movements: DataFrame
    terminals: DataFrame
    trip_plans: DataFrame
    vehicles: DataFrame
    outlets: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SalesTables":
        """Read all nine tables from the Parquet datasets in ``data_dir``."""
        return cls(*[read_table(spark, data_dir, table.name) for table in fields(cls)])

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        locations: Mapping[str, Location],
        period: Period | None = None,
    ) -> "SalesTables":
        """Read each table from its own location. For orders in a database, push down the ``period`` filter."""
        orders_location = locations["sale_orders"]
        if period and isinstance(orders_location, DatabaseTable):
            locations = {
                **locations,
                "sale_orders": orders_location.within(spark, "trans_time", period),
            }
        return cls(
            *[
                load_source(spark, table.name, locations[table.name])
                for table in fields(cls)
            ]
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {table.name: getattr(self, table.name) for table in fields(self)}

    def narrowed_to(
        self, orders: DataFrame, range_stats: Row | None = None
    ) -> "SalesTables":
        """Return a copy restricted to ``orders`` and their line items and trips; some unrelated rows may remain.

        IDs usually increase over time, so a day or a batch of orders covers a narrow ID range and
        scans can skip data outside it. When sale IDs are sparse in their range, a broadcast semi join
        drops unrelated line items before the shuffle. Sparse trip IDs, which a single mistyped ID can
        cause, are also filtered with a semi join. Pass the precomputed :func:`order_range_stats`
        result as ``range_stats`` to avoid an extra scan of the orders.
        """
        range_stats = range_stats or orders.agg(order_range_stats()).first()[0]
        order_count, min_sale_id, max_sale_id, min_trip_id, max_trip_id, trip_count = (
            range_stats
        )
        should_broadcast = (
            0 < order_count <= _MAX_BROADCAST_IDS
            and max_sale_id - min_sale_id > _SPARSE_RANGE_FACTOR * order_count
        )

        def filter_by_sale_ids(df: DataFrame) -> DataFrame:
            df = df.filter(F.col("sale_id").between(min_sale_id, max_sale_id))
            if should_broadcast:
                return df.join(
                    F.broadcast(orders.select("sale_id")), "sale_id", "left_semi"
                )
            return df

        def filter_by_trip_ids(df: DataFrame) -> DataFrame:
            df = df.filter(F.col("trip_id").between(min_trip_id, max_trip_id))
            if (
                trip_count
                and max_trip_id - min_trip_id > _SPARSE_RANGE_FACTOR * trip_count
            ):
                trip_ids = orders.select("trip_id").distinct()
                return df.join(
                    (
                        F.broadcast(trip_ids)
                        if trip_count <= _MAX_BROADCAST_IDS
                        else trip_ids
                    ),
                    "trip_id",
                    "left_semi",
                )
            return df

        return replace(
            self,
            sale_orders=orders,
            sale_details=filter_by_sale_ids(self.sale_details),
            refill_exchanges=filter_by_sale_ids(self.refill_exchanges),
            stock_movements=filter_by_trip_ids(self.stock_movements),
            trip_plans=filter_by_trip_ids(self.trip_plans),
        )
