"""Schema and loader for the dashboard's CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from fieldmetrics.sources.csv_files import normalize_columns, read_csv
from fieldmetrics.sources.large_csv import read_large_csv
from fieldmetrics.sources.schemas import SCHEMAS

# Maps CSV headers, in file order, to normalized column names.
HEADERS = {
    "Row No": "row_no",
    "CustomerCode": "customer_code",
    "Sales Area Name": "sales_area_name",
    "VRegNo": "vehicle_reg",
    "Pro_Refill 6Kg": "refill_6kg",
    "Pro_Refill 13Kg": "refill_13kg",
    "Pro_Refill 50Kg": "refill_50kg",
    "Pro_Outright 6Kg": "outright_6kg",
    "Pro_Outright 13Kg": "outright_13kg",
    "Pro_Outright 50Kg": "outright_50kg",
    "TotalSales": "total_sales",
}

# Data columns, excluding the row number.
CONTENT_COLUMNS = tuple(name for name in HEADERS.values() if name != "row_no")
REFILLS = tuple(name for name in CONTENT_COLUMNS if name.startswith("refill_"))
OUTRIGHTS = tuple(name for name in CONTENT_COLUMNS if name.startswith("outright_"))
SKUS = REFILLS + OUTRIGHTS


def load_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the export with typed columns and normalized names. Codes stay strings to keep leading zeros.

    Each file is split across tasks. Pass ``multiline=False`` only if no value contains a line break;
    this skips the scans that detect multiline values.
    """
    table_schema = StructType.fromDDL(SCHEMAS["dashboard_rows"])
    csv_schema = StructType(
        [
            StructField(header, table_schema[name].dataType)
            for header, name in HEADERS.items()
        ]
    )
    df = (
        read_large_csv(spark, path, csv_schema)
        if multiline
        else read_csv(spark, path, csv_schema, False)
    )
    return normalize_columns(df, HEADERS)
