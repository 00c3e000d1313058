"""Builders for small test input tables. All names, numbers and malformed records are synthetic."""

import datetime as dt
import math
import random
import re
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fieldmetrics.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(18, 2),
}
Rows = Sequence[tuple | dict]

EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    " padded ",
    "007",
    'say "hi", twice',
    "back\\slash\\",
    "line\nbreak",
    "line\r\nbreak",
    "a <b> & c",
    "Émile",
    "Ａ wide",
    "\U0001f525 flame",
]


def parse_iso_datetime(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a wall-clock datetime."""
    return dt.datetime.fromisoformat(text)


def parse_iso_date(text: str) -> dt.date:
    """Parse an ISO 8601 string as a date."""
    return dt.date.fromisoformat(text)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with a DDL schema or a named input table's schema. Omitted columns are null."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_reading(
    site: str, time: str, temp1: float | None, temp2: float | None, file: str = "a.csv"
) -> tuple:
    """Build a well-formed ``sensor_readings`` row."""
    return (
        site,
        file,
        time,
        time[:10],
        f"{parse_iso_datetime(time):%B}",
        parse_iso_datetime(time).year,
        temp1,
        temp2,
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate all input tables with many nulls, duplicates, ties and boundary values, and one hot key each."""
    rng = random.Random(seed)
    return {
        **_make_edge_case_sales(rng),
        "dashboard_rows": _make_edge_case_export(rng),
        "sensor_readings": _make_edge_case_readings(rng),
        "logger_files": _make_edge_case_uploads(rng),
    }


def _make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    columns = re.findall(r"(\w+) ([a-z_]+)", schema)
    names = [name for name, _ in columns]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(n, _ARROW_TYPES[t]) for n, t in columns])
    )


def _make_edge_case_sales(rng: random.Random) -> dict[str, Rows]:
    choice = rng.choice

    def random_key(max_key: int) -> int | None:
        return rng.choices([1, rng.randint(1, max_key), None, 9999], [30, 64, 3, 3])[0]

    def random_timestamp() -> dt.datetime | None:
        dates = [
            "2020-12-31",
            "2021-01-01",
            "2021-03-14",
            "2021-03-15",
            "2021-04-20",
            "2021-05-31",
        ]
        dates += ["2021-06-01", "2021-06-30", "2021-06-30", "2021-06-30", "2021-07-01"]
        times = [
            "00:00:00",
            "02:30:00",
            "08:00:00.900",
            "13:59:59.900",
            "14:00:00.100",
            "23:59:59.999999",
        ]
        return (
            None
            if rng.random() < 0.03
            else parse_iso_datetime(f"{choice(dates)} {choice(times)}")
        )

    def random_amount() -> Decimal | None:
        return choice(
            [
                None,
                Decimal("-3.50"),
                *[Decimal("10.00")] * 4,
                Decimal("20.00"),
                Decimal("20.01"),
            ]
        )

    def random_coords() -> tuple:
        invalid_coords = [
            (None, 5.0),
            (0.0, 0.0),
            (-0.0, 0.0),
            (math.nan, 1.0),
            (91.0, 2.0),
            (1.0, math.inf),
        ]
        valid_coords = (rng.uniform(-80, 80), rng.uniform(-180, 180))
        return choice(
            [choice(invalid_coords), (0.0, 36.5), (-0.0, 36.5), *[valid_coords] * 4]
        )

    sizes = ["6KG", "13KG", "50KG", "BRN", "GRL", "LoP", "RGT", "6kg", "13KG ", None]
    materials = [
        (f"M{n}", kind, size)
        for n, size in enumerate(sizes)
        for kind in ("product", "pool")
    ]
    materials += [
        ("M0", "product", "6KG"),
        ("M1", "pool", "50KG"),
        (None, "product", "6KG"),
    ]
    codes = [
        *[f"M{n}" for n in range(10)],
        *["M0", "M1", "M2"] * 3,
        "m0",
        "M0 ",
        "",
        None,
    ]
    quantities = [None, 0, -2, 1, 1, 2, 3, 5, 40]
    models = [
        "Virtual",
        "virtual",
        "VIRTUAL",
        "RetailShop",
        "RetailSHop",
        "Retailshop",
        " STAFF ",
        None,
    ]
    models += ["Truck", " Truck", "Truck", "Van\t", "Cage & <Rack>", "Truck"]
    registrations = [
        "Home Delivery",
        None,
        "Total",
        "",
        "A<1>",
        "A<1>",
        "Ａ",
        "\U0001f525",
        "b2",
        "B2",
    ]
    names = [None, "", "Ann", " Bo "]
    regions = ["North", "North", "north", "South", "Retail Shops", None]
    phones = [
        None,
        "",
        "000",
        "N/A",
        *[f"+1 {n}" for n in range(25)],
        *[f"1-{n}" for n in range(25)],
    ]
    return {
        "sale_orders": [
            (
                n,
                random_key(40),
                random_key(60),
                random_timestamp(),
                random_amount(),
                random_timestamp(),
            )
            for n in rng.sample(range(1, 601), 600)
        ],
        "sale_details": [
            (random_key(600), choice(codes), choice(quantities), random_amount())
            for _ in range(2200)
        ],
        "refill_exchanges": [
            (random_key(600), choice(codes), choice(quantities)) for _ in range(900)
        ],
        "materials": materials,
        "stock_movements": [
            (random_key(40), random_key(8), choice([1, 1, 1, 2, None]))
            for _ in range(110)
        ],
        "terminals": [
            (1, "Yard", 0.0, 36.5),
            (2, "Yard", 0.0, 36.5),
            (3, "yard", 10.0, 179.9),
            (4, None, -40.0, -100.0),
            (5, None, None, None),
            (6, 'Gate "B", <east>', 0.0, 0.0),
            (7, "NA", math.nan, 3.0),
            (8, "Yard", 60.0, 20.0),
        ],
        "trip_plans": [
            (
                n,
                9 if n == 1 else choice([*range(1, 31), None, 99]),
                None if n % 13 == 0 else n,
            )
            + (
                choice(names),
                choice(names),
                "Lee",
                choice([None, "P1", "P2"]),
                choice(EDGE_CASE_STRINGS),
            )
            for n in range(1, 41)
        ],
        "vehicles": [
            (
                n,
                "B2" if n == 9 else choice(registrations),
                models[n - 1] if n < 15 else "Truck",
                choice([None, 5, 100]),
            )
            for n in range(1, 31)
        ],
        "outlets": [
            (
                n,
                choice([*EDGE_CASE_STRINGS, "PADDED", "émile"]),
                None,
                choice(phones),
                *random_coords(),
            )
            + (
                None if n % 17 == 0 else n,
                choice([None, "R1", "R2", "r1"]),
                choice(regions),
            )
            for n in range(1, 61)
        ],
    }


def _make_edge_case_export(rng: random.Random) -> Rows:
    choice = rng.choice
    areas = [
        *EDGE_CASE_STRINGS,
        *["Central MARKET"] * 8,
        "MarKet",
        "east 1",
        "13 Eastmarket",
        "Gaps",
    ]
    row_ids = {-(2**63), 2**63 - 1, *range(-100, 200), *range(65_500, 65_600)}
    row_ids |= {rng.getrandbits(bits) for bits in range(17, 63) for _ in range(8)}
    rows, values = [], ()
    for row_id in sorted(row_ids):
        if not values or rng.random() > 0.2:
            area = choice(areas)
            quantities = [
                choice([0, 1, 2, -13, 130]),
                rng.randint(0, 90),
                7,
                rng.randint(-3, 9),
                0,
                choice([0, 1]),
            ]
            if area == "Gaps":
                quantities[rng.randrange(6)] = None
            reported_total = choice(
                [
                    sum(filter(None, quantities)),
                    rng.randint(9, 51),
                    None if area == "Gaps" else 10,
                ]
            )
            values = (
                choice(EDGE_CASE_STRINGS),
                area,
                choice([None, "", "V13", area]),
                *quantities,
                reported_total,
            )
        rows.append((row_id, *values))
    return rng.sample(rows, len(rows))


def _make_edge_case_time_fields(rng: random.Random) -> tuple:
    choice = rng.choice
    date = choice(
        [
            "2021-02-28",
            "2021-03-01",
            "2021-03-14",
            "2021-05-31",
            "2021-06-01",
            "2021-11-07",
        ]
    )
    time = choice(
        [
            "00:00:00",
            "01:30:00",
            "02:30:00",
            "02:59:59",
            "06:00:00",
            "12:00:00",
            "18:00:01",
        ]
    )
    invalid_dates = [
        None,
        "",
        "2021-02-30",
        "2021-3-1",
        "01/03/2021",
        f"{date} ",
        f"{date}\n",
        "0000-01-01",
    ]
    invalid_times = [
        "24:00:00",
        "10:00:60",
        "10:00",
        "1:00:00",
        "10:00:00.5",
        "10:00:00Z",
        "10:00:0 ",
    ]
    invalid_timestamps = [
        *invalid_dates,
        f"{date}T{time}",
        f"2021-02-30 {time}",
        *[f"{date} {t}" for t in invalid_times],
    ]
    return (
        choice(invalid_timestamps) if rng.random() < 0.15 else f"{date} {time}",
        choice([*invalid_dates, "2021-03-02"]) if rng.random() < 0.12 else date,
        choice(["March", "March", "March", "Mar", "", None]),
    )


def _make_edge_case_readings(rng: random.Random) -> Rows:
    def random_temperature(missing_rate: float) -> float | None:
        if rng.random() < missing_rate:
            return rng.choice([None, math.nan, math.inf, -math.inf])
        edge_values = [-127.0, 85.0, -0.0, 1.015, -2.675, 0.1 + 0.2, 1e-7, 12345.675]
        return rng.choice(
            [rng.choice(edge_values), 1.01, 1.02, round(rng.uniform(-5, 40), 2)]
        )

    rows = []
    rows_per_site = {
        "rig_1": 260,
        "rig_2": 60,
        "rig_3": 14,
        "rig_8": 30,
        "RIG_1": 20,
        "": 12,
        "rig_10": 1,
    }
    for site, row_count in rows_per_site.items():
        missing_rate = 0.004 if site == "rig_1" else 0.1
        for _ in range(row_count):
            temp2 = (
                21.1
                if site == "rig_2"
                else None if site == "rig_8" else random_temperature(missing_rate)
            )
            file = rng.choice(["a.csv", "b.csv", "É.csv"])
            year = rng.choice([2021] * 9 + [None])
            rows.append(
                (
                    site,
                    file,
                    *_make_edge_case_time_fields(rng),
                    year,
                    random_temperature(missing_rate),
                    temp2,
                )
            )
    return rows + rng.sample(rows, 40)


def _make_edge_case_uploads(rng: random.Random) -> Rows:
    choice = rng.choice
    standard_columns = [
        "DateTime",
        "Date",
        "Month",
        "Year",
        "Temperature1",
        "Temperature2",
    ]
    extra_columns = [
        "",
        "Note",
        "note",
        "NOTE",
        "temperature2",
        "Temperature1",
        "2nd probeID",
        'a,"b"',
        " Date",
        "K",
    ]
    numeric_strings = [
        "20.",
        "-.5",
        "+7",
        " 3.25 ",
        "1.015",
        "1e2",
        "1e999",
        "NA",
        " NA",
        "NaN",
        "",
        " ",
        "20f",
        "0x10",
        "inf",
    ]

    def quote_field(text: str, quote_all: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or re.search('[",]', text)
            else text
        )

    def make_csv_line(columns: list[str], quote_all: bool) -> str:
        values = {
            name: (text or "").strip("\n")
            for name, text in zip(standard_columns, _make_edge_case_time_fields(rng))
        }
        values["Year"] = choice(
            ["2021", "2021", " +2021 ", "2021.0", "99999999999", "NA"]
        )
        values["Note"] = choice(["", "lid open, wiped", 'probe "B"', "back\\"])
        fields = [
            quote_field(
                values.get(name, choice([choice(numeric_strings), "21.5", "22"])),
                quote_all,
            )
            for name in columns
        ]
        return ",".join(choice([*[fields] * 6, fields[:2], [*fields, "", "reset"]]))

    truncated_csv = "Year,DateTime,Temperature1\r\n2021,2021-03-01 05:00:00,4\r\n2021,2021-03-01 05:01:00,5\r"
    uploads = [
        ("rig_1/empty.csv", "rig_1", parse_iso_datetime("2021-08-01"), ""),
        ("rig_9/h.csv", "rig_9", parse_iso_datetime("2021-08-01"), "\nDate\n"),
        (
            "rig_2/marked.csv",
            "rig_2",
            parse_iso_datetime("2021-08-20"),
            f"\ufeff{truncated_csv}",
        ),
        (
            "rig_2/_unmarked.csv",
            "rig_2",
            parse_iso_datetime("2021-08-01"),
            truncated_csv,
        ),
    ]
    for file_index in range(30):
        site = choice(["rig_1", "rig_1", "rig_2", "rig_4", "", "_a b/c+%"])
        columns = rng.sample(standard_columns, choice([5, 6, 6])) + rng.sample(
            extra_columns, choice([0, 2, 5])
        )
        rng.shuffle(columns)
        quote_all = rng.random() < 0.3
        header = ",".join(quote_field(name, quote_all) for name in columns)
        lines = [
            choice([*[make_csv_line(columns, quote_all)] * 12, "", " ", header])
            for _ in range(choice([1, 15]))
        ]
        content = choice(["\n", "\r\n"]).join(
            [*choice([[], [""]]), header, *lines, *choice([[], [""]])]
        )
        path = f"{site}/log {file_index}{choice(['.csv'] * 8 + ['.CSV', '.csv.txt'])}"
        uploads.append(
            (
                path,
                site,
                parse_iso_datetime(choice(["2021-08-01", "2021-08-20", "2021-09-10"])),
                content,
            )
        )
    return uploads
