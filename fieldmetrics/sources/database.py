"""Read tables and queries from SQL databases in parallel over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import ONE_DAY, Period


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``.

    Both may contain secrets, so they are excluded from ``repr`` to keep them out of logs.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    fetch_size: int = 10_000

    def table(self, name: str, split_by: str | None = None) -> "DatabaseTable":
        """Return a source for a table or view, range-partitioned on the integer column ``split_by``."""
        return DatabaseTable(self, name, split_by)

    def query(self, sql: str, split_by: str | None = None) -> "DatabaseTable":
        """Return a source for a query that is pushed down to the database."""
        return DatabaseTable(self, f"({sql}) query_result", split_by)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table, view or subquery. Column names are matched case-insensitively."""

    database: Database
    source: str
    split_by: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source using up to the configured number of connections.

        The first and last partitions are open-ended and the first includes nulls, so every row is
        read exactly once regardless of the bounds.
        """
        reader = self._reader(spark, self.source)
        if self.split_by:
            partition_column = self._quoted(spark, self.split_by)
            bounds_query = f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {self.source}) bounds"
            lower_bound, upper_bound = self._reader(spark, bounds_query).load().first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=self.split_by,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                    numPartitions=self.database.connections,
                )
        return _restore_local_timestamps(reader.load())

    def read_period(
        self, spark: SparkSession, time_column: str, period: Period
    ) -> DataFrame:
        """Read only the rows in ``period``, computing the partition bounds from those rows."""
        return self.within(spark, time_column, period).read(spark)

    def within(
        self, spark: SparkSession, time_column: str, period: Period
    ) -> "DatabaseTable":
        """Return a source filtered to ``period`` in the database, independent of the JVM time zone."""
        quoted_column = self._quoted(spark, time_column)
        # Use the JDBC timestamp escape syntax, which is portable across databases.
        start, end = (
            f"{{ts '{date} 00:00:00'}}" for date in (period.start, period.end + ONE_DAY)
        )
        subquery = f"(SELECT * FROM {self.source} WHERE {quoted_column} >= {start} AND {quoted_column} < {end}) in_period"
        return replace(self, source=subquery)

    def _quoted(self, spark: SparkSession, column: str) -> str:
        column_lookup = {
            name.lower(): name
            for name in self._reader(spark, self.source).load().columns
        }
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.database.url
        )
        return dialect.quoteIdentifier(column_lookup.get(column.lower(), column))

    def _reader(self, spark: SparkSession, source: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.database.url,
            dbtable=source,
            fetchsize=self.database.fetch_size,
            preferTimestampNTZ=True,
            **self.database.properties,
        )


def get_jvm_time_zone(spark: SparkSession) -> str:
    """Return the JVM time zone, which JDBC uses to interpret naive timestamps; ``Z`` for UTC."""
    return spark._jvm.java.time.ZoneId.systemDefault().normalized().toString()


def _restore_local_timestamps(df: DataFrame) -> DataFrame:
    """Undo the conversion from the JVM time zone to UTC that is applied to timestamps on read."""
    time_zone = get_jvm_time_zone(df.sparkSession)
    if time_zone == "Z":
        return df
    ntz_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    return df.withColumns(
        {
            name: F.convert_timezone(F.lit("Z"), F.lit(time_zone), name)
            for name in ntz_columns
        }
    )
