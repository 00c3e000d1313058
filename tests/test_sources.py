"""Read and round-trip tests for CSV files, CSV folders and databases. All file contents are synthetic."""

import math
import uuid
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldmetrics.functions.fields import normalize_column_name
from fieldmetrics.jobs.csv_load import run_csv_load
from fieldmetrics.plans.sales.queries import HALF_YEAR
from fieldmetrics.plans.sensors.logger_files import merge_logger_files, uploaded_files
from fieldmetrics.plans.sensors.sql import MERGED_LOGGER_FILES_SQL
from fieldmetrics.sources.csv_files import (
    normalize_columns,
    read_csv,
    write_csv,
    write_numbered_csv,
)
from fieldmetrics.sources.csv_folders import CsvFolders
from fieldmetrics.sources.database import Database
from fieldmetrics.sources.large_csv import read_large_csv
from fieldmetrics.sources.tables import SalesTables, read_table
from tests.building import (
    EDGE_CASE_STRINGS,
    parse_iso_datetime,
    make_df,
    parse_iso_date,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.sessions import MULTI_PARTITION_CONF, settings


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(" ,\"\\\r\n\t#'NAé\ufeff\U0001f525", max_size=6),
        min_size=60,
        max_size=60,
    )
)
@example(texts=[*EDGE_CASE_STRINGS, "x" * 50_000, '""', '"', "\r", "\0", "a\0b"])
def test_csv_round_trips_strings(spark, tmp_path_factory, texts):
    df = make_df(
        spark,
        "a string, n int, b string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    expected_texts = [None if text in ("", "NA") else text for text in texts]
    path = str(tmp_path_factory.mktemp("csv") / "export")
    for actual_df in (write_csv(df, path), read_large_csv(spark, path, df.schema)):
        assert_rows_equal(
            actual_df, [(text, n, text) for n, text in enumerate(expected_texts)]
        )


def test_csv_round_trips_numeric_and_temporal_types(spark, tmp_path):
    common_values = (
        parse_iso_date("2021-03-14"),
        parse_iso_datetime("2021-03-14 02:30:00.123456"),
        Decimal("-0.10"),
    )
    rows = [
        (value, *common_values)
        for value in (0.1 + 0.2, 1e-300, math.nan, -math.inf, None)
    ]
    df = make_df(
        spark, "x double, day date, time timestamp_ntz, amount decimal(18,2)", rows
    )
    assert_rows_equal(write_csv(df, f"{tmp_path}/export"), rows)


def test_numbered_csv_is_sorted_across_part_files(spark, tmp_path):
    with settings(spark, MULTI_PARTITION_CONF):
        write_numbered_csv(spark.range(200, 0, -1), f"{tmp_path}/export", ["id"])
    files = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("export/*.csv"))
    ]
    assert len(files) > 1 and {lines[0] for lines in files} == {"row_no,id"}
    assert [line for lines in files for line in lines[1:]] == [
        f"{n},{n}" for n in range(1, 201)
    ]


def test_read_csv_infers_types_and_validates_header_against_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(b"Area,Total\r\nEast,3\r\nNA,NA\r\n")
    inferred_df = read_csv(spark, str(path))
    assert inferred_df.dtypes == [("Area", "string"), ("Total", "int")]
    assert_rows_equal(inferred_df, [("East", 3), (None, None)])
    with pytest.raises(Py4JJavaError, match="does not conform"):
        read_csv(spark, str(path), "Total string, Area string").collect()


def test_csv_without_multiline_values_is_splittable(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("n,area\n" + "".join(f'{n},"East, {n}"\n' for n in range(200)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        df = read_csv(spark, str(path), "n int, area string", line_breaks=False)
        assert df.select(F.spark_partition_id()).distinct().count() > 1
        assert_rows_equal(df, [(n, f"East, {n}") for n in range(200)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_with_records_spanning_splits_is_read_in_parallel(
    spark, tmp_path, line_end
):
    areas = ["East", 'two\n"quoted"\r\n\nlines', "long\n" * 300, "a,b"]
    rows = [(n, areas[n % 4]) for n in range(40)]
    csv_records = [f'{n},"{area.replace(chr(34), 2 * chr(34))}"' for n, area in rows]
    (tmp_path / "export.csv").write_bytes(
        line_end.join(["", "n,area", "", *csv_records]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        df = read_large_csv(
            spark, f"{tmp_path}/export.csv", StructType.fromDDL("n int, area string")
        )
        actual_rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert_rows_equal([row[:2] for row in actual_rows], rows)
    assert len({row.task for row in actual_rows}) >= 10


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("area,n\n", "does not conform"),
        ('n,area\n1,"open\n2,East\n', "never closed"),
        ('n,area\n1,5" pipe\n2,East\n3,6" pipe\n', "stray quote"),
        ("n,area\nmany,East\n", "MALFORMED"),
    ],
)
def test_read_large_csv_raises_on_malformed_input(spark, tmp_path, content, complaint):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_large_csv(
            spark, f"{tmp_path}/export.csv", StructType.fromDDL("n int, area string")
        ).collect()


def test_read_large_csv_infers_same_schema_as_read_csv(spark, tmp_path):
    lines = ['n,"two\nlines",wide,late,day,time,flag,nothing']
    lines += [
        f'{n},"a\n{n},""b""",{n**5},{n},2021-03-01,2021-03-01 10:00:00,true,NA'
        for n in range(300)
    ]
    (tmp_path / "export.csv").write_text("\n".join([*lines, ",,,0.5,,,,"]))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2048", **MULTI_PARTITION_CONF}
    ):
        actual_df, expected_df = (
            read(spark, f"{tmp_path}/export.csv") for read in (read_large_csv, read_csv)
        )
        assert actual_df.select(F.spark_partition_id()).distinct().count() > 5
    assert actual_df.dtypes == expected_df.dtypes
    assert [dtype for _, dtype in actual_df.dtypes][
        :6
    ] == "int string bigint double date timestamp".split()
    assert_rows_equal(actual_df, expected_df)


def test_csv_load_infers_types_from_all_records(spark, tmp_path):
    lines = ['Row No,"Net\nSales",Code,code,Blank,Ratio,Serial']
    lines += [f'{n}, {n},007," a,""b""\n", ,1e3,{n}' for n in range(200)]
    (tmp_path / "export.csv").write_text(
        "\r\n".join([*lines, f'200,0.5,x7,"NA",NA,-Infinity,{10**30}'])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        result = run_csv_load(spark, f"{tmp_path}/export.csv", f"{tmp_path}/out")
    assert_rows_equal(
        result.columns(),
        [
            (1, "Row No", "row_no", 201, "integer"),
            (2, "Net\nSales", "net_sales", 201, "double"),
            (3, "Code", "code", 201, "string"),
            (4, "code", "code__2", 200, "string"),
            (5, "Blank", "blank", 0, "empty"),
            (6, "Ratio", "ratio", 201, "double"),
            (7, "Serial", "serial", 201, "integer"),
        ],
    )
    rows = [(n, float(n), "007", ' a,"b"\n', None, 1000.0, str(n)) for n in range(200)]
    assert_rows_equal(
        result.table(), [*rows, (200, 0.5, "x7", None, None, -math.inf, str(10**30))]
    )
    assert_rows_equal(
        result.cells().filter("record_id = 200 AND column_no IN (1, 2, 3, 5)"),
        [
            (200, 1, "row_no", "integer", 200, None, None),
            (200, 2, "net_sales", "double", None, 0.5, None),
            (200, 3, "code", "string", None, None, "x7"),
            (200, 5, "blank", "empty", None, None, None),
        ],
    )


def test_csv_load_requires_consistent_header_across_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        run_csv_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    (tmp_path / "in/b.csv").write_text("n\n")
    header_only_result = run_csv_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(header_only_result.columns(), [(1, "n", "n", 0, "empty")])
    (tmp_path / "in/c.csv").write_text("m\n1\n")
    with pytest.raises(ValueError, match="does not conform"):
        run_csv_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_excluded_folders_are_not_read_at_any_depth(spark, tmp_path, whole_file_bytes):
    root = tmp_path / "backup"
    for path in (
        "a/x.csv",
        "a/_new/y.csv",
        "a/.snapshot/x.csv",
        "a/.snapshot/_z.csv",
        "b/c/backup/x.csv",
    ):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("T1\n1\n")
    excluded = [".snapshot", "backup"]
    folders = CsvFolders(
        spark, str(root), whole_file_bytes=whole_file_bytes, excluded=excluded
    )
    assert_rows_equal(
        folders.read().records().select("file_path"), [("a/x.csv",), ("a/_new/y.csv",)]
    )


def test_headers_are_normalized_to_unique_column_names(spark):
    headers = [
        "Sales.Area Name",
        "VRegNo",
        "Battery (V)",
        "",
        "6Kg",
        "Größe",
        "Note",
        "note",
        "NOTE",
    ]
    normalized = [
        "sales_area_name",
        "vreg_no",
        "battery_v",
        "x",
        "x6kg",
        "gr_e",
        "note",
        "note",
        "note",
    ]
    df = spark.range(1).select([F.lit(0).alias(header) for header in headers])
    assert normalize_columns(df).columns == [*normalized[:-2], "note__2", "note__3"]
    headers_df = make_df(spark, "header string", [(header,) for header in headers])
    assert [
        row[0] for row in headers_df.select(normalize_column_name("header")).collect()
    ] == normalized


@pytest.fixture
def site_folders(tmp_path):
    root = tmp_path / "site data+1"
    files = {
        "roof/a.csv": "\ufeffT1,T2\n"
        + "".join(f"{n},{-n}\n" for n in range(300))
        + "T1,T2\n",
        "roof/b 100%.csv": '\r\nNote,"T2",T1\r\n' + '"x,y",2,1\r\n\r\n' * 40 + "short",
        "pool/2021/c.csv": "T2\n7\n",
        "pool/header only.csv": "T1,T2\n",
        "pool/empty.csv": "",
        "pool/skipped.CSV": "T1\n9\n",
    }
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 100], ids=["small files", "split files"]
)
def test_folders_merge_by_column_name(spark, site_folders, whole_file_bytes):
    expected = [("roof", "roof/a.csv", n, -n) for n in range(300)] + [
        ("roof", "roof/a.csv", None, None)
    ]
    expected += [("roof", "roof/b 100%.csv", 1, 2)] * 40 + [
        ("roof", "roof/b 100%.csv", None, None)
    ]
    expected += [("pool", "pool/2021/c.csv", None, 7)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        files = CsvFolders(
            spark, site_folders, strip_mark=True, whole_file_bytes=whole_file_bytes
        ).read()
        assert_rows_equal(files.merge({"T1": "int", "T2": "int"}), expected)
        assert files.merge().columns == ["folder", "file_path", "Note", "T1", "T2"]
        assert files.headers().count() == 4


@pytest.mark.parametrize("strip_mark", [False, True])
def test_bom_and_line_endings_parse_consistently_across_readers(
    spark, tmp_path, strip_mark
):
    bodies = [
        "Temperature1\r\n4\r\n5\r",
        "Temperature1\n4\r\r\n5\r\n",
        "\nTemperature1\n4\n\r",
        "Temperature1\r",
        "",
    ]
    contents = {
        f"roof/{n}.csv": text
        for n, text in enumerate(
            bom + body for bom in ("", "\ufeff") for body in bodies
        )
    }
    (tmp_path / "roof").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    uploads_df = make_df(
        spark,
        "logger_files",
        [(name, "roof", None, content) for name, content in contents.items()],
    )
    expected = merge_logger_files(uploaded_files(uploads_df, strip_mark)).collect()
    assert sorted(row.temperature1 for row in expected if row.temperature1) == sorted(
        [4, 4, 5] * (1 + strip_mark)
    )
    for whole_file_bytes in (10**6, 0):
        files = CsvFolders(
            spark,
            str(tmp_path),
            strip_mark=strip_mark,
            whole_file_bytes=whole_file_bytes,
        ).read()
        assert_rows_equal(merge_logger_files(files), expected)


def test_hidden_paths_are_read_or_raise_an_error(spark, tmp_path):
    names = ["a/x.csv", "_b/z.csv", "a/.old [1]/_older/w.csv"]
    for name in [*names, "a/_notes.txt"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("T1\n1\n")
    folders = CsvFolders(spark, str(tmp_path))
    assert_rows_equal(
        folders.read().merge().select("file_path"), [(name,) for name in names]
    )
    with pytest.raises(ValueError, match="[zw].csv"):
        folders.arrivals()
    (tmp_path / "a/_y.csv").write_text("T1\n1\n")
    with pytest.raises(ValueError, match="a/_y.csv"):
        folders.read()


def test_uploaded_file_parsing_matches_reference_sql(spark, data_dir):
    merged_df = merge_logger_files(
        uploaded_files(read_table(spark, data_dir, "logger_files"))
    )
    assert assert_matches_sql(merged_df, data_dir, MERGED_LOGGER_FILES_SQL) > 0


def test_large_upload_is_parsed_in_parallel(spark):
    content = "Year\n" + "\n".join(map(str, range(30_001)))
    uploads_df = make_df(
        spark,
        "logger_files",
        [("roof/a.csv", "roof", parse_iso_datetime("2021-08-01"), content)],
    )
    rows = (
        merge_logger_files(uploaded_files(uploads_df))
        .select("year_number", F.spark_partition_id())
        .collect()
    )
    assert sorted(year for year, _ in rows) == list(range(30_001))
    assert len({partition_id for _, partition_id in rows}) > 1


def create_embedded_database(spark, *statements: str) -> Database:
    """Create an in-memory Derby database in the driver JVM and run the given SQL statements."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()
    return Database(url, connections=3)


@pytest.fixture
def sales_database(spark):
    return create_embedded_database(
        spark,
        """CREATE TABLE orders (sale_id BIGINT, trip_id BIGINT, customer_id INT,
           trans_time TIMESTAMP, trans_amount DECIMAL(18, 2), synced_at TIMESTAMP)""",
        """INSERT INTO orders VALUES
           (-5, 1, 7, '2021-01-01 00:00:00', 0.01, NULL),
           (2, 1, NULL, '2021-06-30 23:59:59.999999', NULL, NULL),
           (3, 1, 7, '2021-07-01 00:00:00', 1, NULL),
           (4, 1, 7, NULL, 1, NULL),
           (5, NULL, 7, '2021-02-01 00:00:00', 1, NULL),
           (9000, 2, 7, '2021-02-01 00:00:00', 1, NULL)""",
    )


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def jvm_zone(spark, request):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(request.param))
    yield
    time_zone_class.setDefault(original_zone)


@pytest.mark.parametrize("jvm_zone", ["UTC"], indirect=True)
@pytest.mark.usefixtures("jvm_zone")
def test_jdbc_read_keeps_null_partition_keys_and_pushes_down_filters(
    spark, sales_database
):
    partitioned_source = sales_database.query(
        "SELECT sale_id, trip_id * 100 AS part FROM orders", split_by="part"
    )
    df = partitioned_source.read(spark)
    assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(df.select("sale_id"), [(-5,), (2,), (3,), (4,), (5,), (9000,)])
    filtered_df = (
        sales_database.table("orders")
        .read(spark)
        .filter(HALF_YEAR.holds_time("trans_time"))
    )
    assert "*GreaterThanOrEqual(TRANS_TIME" in get_executed_plan(filtered_df)


def test_jdbc_partition_bounds_ignore_ids_outside_period(spark, sales_database):
    outlier_sql = "SELECT CASE WHEN sale_id = 3 THEN 9000000 ELSE sale_id END AS id, trans_time FROM orders"
    df = sales_database.query(outlier_sql, split_by="id").read_period(
        spark, "trans_time", HALF_YEAR
    )
    assert_rows_equal(df.select("id"), [(-5,), (2,), (5,), (9000,)])
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_repr_omits_connection_credentials():
    # The URL and password are dummy test values.
    database = Database("jdbc:example://host;password=made-up", {"password": "made-up"})
    assert "made-up" not in repr(database.table("orders"))


def test_sales_tables_load_from_mixed_sources(spark, awkward_dir, sales_database):
    parquet_tables = SalesTables.read(spark, awkward_dir)
    parquet_tables.vehicles.createOrReplaceTempView("vehicle_register")
    locations = {
        name: f"{awkward_dir}/{name}.parquet" for name in parquet_tables.by_name()
    }
    locations |= {
        "sale_orders": sales_database.table("orders"),
        "vehicles": "vehicle_register",
    }
    tables = SalesTables.load(spark, locations)
    assert tables.sale_orders.dtypes == parquet_tables.sale_orders.dtypes
    assert tables.sale_orders.count() == 6
    assert_rows_equal(tables.vehicles, parquet_tables.vehicles)


@pytest.mark.usefixtures("jvm_zone")
def test_period_filter_is_pushed_down_in_any_time_zone(
    spark, awkward_dir, sales_database
):
    locations = {
        name: f"{awkward_dir}/{name}.parquet"
        for name in SalesTables.read(spark, awkward_dir).by_name()
    }
    locations["sale_orders"] = sales_database.table("orders", "sale_id")
    orders_df = SalesTables.load(spark, locations, HALF_YEAR).sale_orders
    assert_rows_equal(orders_df.select("sale_id"), [(-5,), (2,), (5,), (9000,)])
    assert all(
        f"{{ts '{bound} 00:00:00'}}" in get_executed_plan(orders_df)
        for bound in ("2021-01-01", "2021-07-01")
    )
