"""Sensor archive maintenance: upsert new logger files and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics import storage
from fieldmetrics.functions.columns import first_match
from fieldmetrics.functions.dates import parse_time
from fieldmetrics.plans.sensors import quality
from fieldmetrics.plans.sensors.logger_files import merge_logger_files, uploaded_files
from fieldmetrics.plans.sensors.readings import TEMPERATURES, filter_valid_times
from fieldmetrics.sources.datasets import write_datasets
from fieldmetrics.sources.schemas import SCHEMAS
from fieldmetrics.sources.stored_tables import (
    DatedTable,
    StoredTable,
    collect_distinct_dates,
)
from fieldmetrics.sources.tables import read_table

# Deduplication keeps the row that sorts highest on these columns for each site and timestamp. Nulls
# sort lowest and seeded rows have no upload time, so uploaded rows always take precedence over them.
_PRECEDENCE_COLUMNS = ("uploaded_at", "source_file", *TEMPERATURES)
_SCHEMA = """
    site string, reading_time timestamp_ntz, temperature1 double, temperature2 double,
    source_file string, uploaded_at timestamp_ntz, was_archived boolean, reading_date date
"""


class SensorArchive:
    """Stores one reading per site and timestamp in ``readings/``; rows with no valid time go to ``unreadable/``.

    Duplicates are resolved by taking a maximum, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._seeded_marker = f"{folder}/_SEEDED"
        self._readings = DatedTable(
            spark, f"{folder}/readings", _SCHEMA, "reading_date"
        )
        self._unreadable = StoredTable(
            spark, f"{folder}/unreadable", SCHEMAS["sensor_readings"]
        )

    def seed(self, readings: DataFrame) -> None:
        """Initialize the archive from existing readings. Does nothing if it is already seeded."""
        if storage.exists(self._spark, self._seeded_marker):
            return
        self._set_aside(readings)
        seed_df = readings.withColumn("uploaded_at", F.lit(None).cast("timestamp_ntz"))
        self._readings.overwrite(
            _deduplicate_readings(_prepare_merge_candidates(seed_df, was_archived=True))
        )
        storage.touch(self._spark, self._seeded_marker)

    def merge(self, uploads: DataFrame) -> None:
        """Upsert readings from uploaded logger files, rewriting only the affected date partitions."""
        self._readings.recover()
        with storage.staged(
            merge_logger_files(uploaded_files(uploads), "uploaded_at")
        ) as parsed_df:
            self._set_aside(parsed_df)
            new_df = _prepare_merge_candidates(parsed_df, was_archived=False)
            affected_dates = collect_distinct_dates(new_df, "reading_date")
            existing_df = self._readings.read_dates(affected_dates)
            self._readings.rewrite_dates(
                affected_dates, _deduplicate_readings(existing_df.unionByName(new_df))
            )

    def read(self) -> DataFrame:
        """Return the readings, each with an ``outcome`` of ``kept``, ``inserted`` or ``replaced``."""
        outcome = first_match(
            {"kept": F.isnull("uploaded_at"), "replaced": F.col("was_archived")},
            otherwise="inserted",
        )
        return self._readings.read().select(
            "site",
            "reading_time",
            *TEMPERATURES,
            "source_file",
            outcome.alias("outcome"),
        )

    def read_unreadable(self) -> DataFrame:
        """Return the raw rows quarantined for a missing or unparseable timestamp."""
        return self._unreadable.read()

    def _set_aside(self, readings: DataFrame) -> None:
        quarantined_df = self._unreadable.read()
        invalid_df = readings.filter(parse_time("date_time").isNull()).select(
            *quarantined_df.columns
        )
        self._unreadable.append(invalid_df.exceptAll(quarantined_df))


def sensor_archive_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded logger files into the archive, seeding it from existing readings on the first run."""
    archive = SensorArchive(
        spark, storage.output_path(spark, output_dir, "sensor_archive")
    )
    archive.seed(read_table(spark, data_dir, "sensor_readings"))
    archive.merge(read_table(spark, data_dir, "logger_files"))
    return archive.read()


def sensor_reading_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the readings into ``clean/`` and ``quarantine/``, and report data quality issues per file."""
    classified_df = quality.classify_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    is_clean = F.col("verdict") == "clean"
    clean_df = classified_df.filter(is_clean).select(
        "site", "source_file", "reading_time", *TEMPERATURES
    )
    outputs = write_datasets(
        {"clean": clean_df, "quarantine": classified_df.filter(~is_clean)},
        storage.output_path(spark, output_dir, "sensor_validation"),
    )
    combined_df = outputs["quarantine"].unionByName(
        outputs["clean"], allowMissingColumns=True
    )
    return quality.file_faults(combined_df.fillna({"verdict": "clean"}))


def _prepare_merge_candidates(readings: DataFrame, was_archived: bool) -> DataFrame:
    return filter_valid_times(readings).select(
        "site",
        "reading_time",
        *_PRECEDENCE_COLUMNS,
        F.lit(was_archived).alias("was_archived"),
        F.col("reading_time").cast("date").alias("reading_date"),
    )


def _deduplicate_readings(candidates: DataFrame) -> DataFrame:
    keys = ["reading_time", "site", "reading_date"]
    return (
        candidates.groupBy(*keys)
        .agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            F.bool_or("was_archived").alias("was_archived"),
        )
        .select(*keys, "winner.*", "was_archived")
    )
