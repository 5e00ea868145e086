"""Small input tables for tests. All orders, products, locations and corrupted text are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tierflow.schema import EXPORT_COLUMNS, EXPORT_HEADER

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RAW_FIELDS = dict.fromkeys(EXPORT_COLUMNS, pa.string()) | {"index": pa.int64()}
_TYPED_FIELDS = _RAW_FIELDS | {
    "qty": pa.int32(),
    "amount": pa.float64(),
    "b2b": pa.bool_(),
}
_LINEAGE_FIELDS = {"ingest_timestamp": _TIMESTAMP_TYPE, "source_file": pa.string()}

BRONZE_ARROW_SCHEMA = pa.schema(_RAW_FIELDS | _LINEAGE_FIELDS)
SILVER_ARROW_SCHEMA = pa.schema(
    {
        name: dtype
        for name, dtype in _TYPED_FIELDS.items()
        if name not in ("date", "unnamed_22")
    }
    | _LINEAGE_FIELDS
    | {"date": pa.date32()}
)
EXPORT_ARROW_SCHEMA = pa.schema(_TYPED_FIELDS | {"ship_postal_code": pa.float64()})
LANDING_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "landed_at": _TIMESTAMP_TYPE,
        "line_text": pa.string(),
    }
)
SCHEMAS = {
    "landing_lines": LANDING_ARROW_SCHEMA,
    "bronze_lines": BRONZE_ARROW_SCHEMA,
    "silver_lines": SILVER_ARROW_SCHEMA,
    "silver_updates": SILVER_ARROW_SCHEMA,
    "order_report": EXPORT_ARROW_SCHEMA,
}

HEADER_LINE = ",".join(EXPORT_HEADER)


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2024-02-01 00:00 UTC."""
    return datetime(2024, 2, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_bronze_row(index: int | None, order_id: str | None = "A", **overrides) -> dict:
    """Build a valid Bronze row with optional column overrides."""
    return {
        "index": index,
        "order_id": order_id,
        "date": "02-01-24",
        "status": "Shipped",
        "fulfilment": "Platform",
        "sku": "S1-M",
        "category": "Tunic",
        "courier_status": "Shipped",
        "qty": "1",
        "currency": "INR",
        "amount": "100.0",
        "ingest_timestamp": timestamp_at_hour(0),
        "source_file": "first.csv",
    } | overrides


def make_silver_row(index: int, order_id: str | None = "A", **overrides) -> dict:
    """Build a valid Silver row with optional column overrides."""
    return (
        make_bronze_row(index, order_id, date=date(2024, 2, 1), qty=1, amount=100.0)
        | overrides
    )


def table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from rows, filling missing values with null."""
    return pa.Table.from_pylist(rows, schema)


def create_bronze_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the Bronze schema."""
    return spark.createDataFrame(table(rows, BRONZE_ARROW_SCHEMA))


def create_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the Silver schema."""
    return spark.createDataFrame(table(rows, SILVER_ARROW_SCHEMA))


def csv_line(fields) -> str:
    """Format fields as one CSV line, quoting where needed."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_export_csv(rows: list[dict]) -> str:
    """Format raw rows as the contents of an export CSV file."""
    records = [csv_line(row.get(name) for name in EXPORT_COLUMNS) for row in rows]
    return "\n".join([HEADER_LINE, *records]) + "\n"


def write_data_folder(folder: Path, **rows: list[dict]) -> str:
    """Write all five tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(table(rows.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)


_EDGE_CASE_TEXT_VALUES = {
    "order_id": [
        None,
        "",
        " ",
        "o1",
        *["HOT"] * 25,
        *[f"O{number}" for number in range(45)],
    ],
    "status": [
        None,
        "",
        "Shipped",
        " shipped - lost",
        "Shipping Soon",
        "Cancelled",
        "CANCELLED ",
        "cancelled\t",
    ]
    + ["Pending", "pending - unpaid", "Unknown"],
    "fulfilment": [None, "", "Platform", "Platform", "Seller", "seller"],
    "sales_channel": [None, "Marketplace", "Own Shop"],
    "ship_service_level": [None, "Express", "Regular"],
    "sku": [
        None,
        "",
        "  ",
        "s1-m",
        "L1",
        "Ａ",
        "\U0001f9e3",
        *["S0-M"] * 12,
        *[f"S{n}-L" for n in range(18)],
    ],
    "category": [
        None,
        "",
        " ",
        "Tunic",
        "Tunic",
        "TUNIC",
        "Scarf/Wrap",
        "Kids' & Co",
        "007",
        "a=b%2F+{*}?",
        "Größe",
    ],
    "size": [None, "", "M", "XL"],
    "asin": [*[None] * 200, "", " ", "S1-L", *[f"L{number}" for number in range(25)]],
    "courier_status": [None, "", "Shipped", "Unshipped", " UNSHIPPED ", "Cancelled"],
    "currency": [None, "", "INR"],
    "ship_city": [
        None,
        "",
        " ",
        "UNKNOWN",
        "Brëvo",
        "BRËVO ",
        "Brëvo",
        'Old "Mill", East',
        "Back\\",
        "#1",
    ],
    "ship_state": [
        None,
        "",
        "Øsk",
        "øsk ",
        *[f"State {number}" for number in range(15)],
    ],
    "promotion_ids": [
        None,
        None,
        "",
        "  ",
        ",",
        "A",
        " A ,A,, b c ",
        "a,B",
        ",".join(["LONG CODE"] * 600),
    ],
    "fulfilled_by": [None, None, "Post"],
    "unnamed_22": [None],
}
_EDGE_CASE_RAW_VALUES = {
    "date": [
        None,
        "",
        "2-3-24",
        "02-30-24",
        "02-29-23",
        " 01-15-24",
        "01/15/24",
        "01 15 24",
        "01-15-75",
        "00-00-00",
    ]
    + ["12-31-23", "01-15-24", "01-31-24", "02-01-24", "02-29-24"] * 4,
    "qty": [
        None,
        "",
        "x",
        "2.0",
        "1.5",
        "-1.9",
        ".5",
        " 3 ",
        "+2",
        "1e2",
        "2147483647.9",
        "2147483648",
        "1",
        "0",
    ],
    "amount": [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,299.00",
        "1.2e3",
        " 649.5 ",
        "-5",
        "5.",
        "1d",
        "0x10",
        "٣",
    ]
    + ["399.99", "100.0"] * 3,
    "ship_postal_code": [None, "", "ZQ9 4XV", "048213.0", "130864.0", "1e30", "-0.2"],
    "b2b": [None, "", "True", " false ", "TRUE", "yes", "1"],
}
_EDGE_CASE_TYPED_VALUES = {
    "qty": [None, -1, 0, 1, 1, 1, 2, 3, 2147483647],
    "amount": [
        0.0,
        -0.0,
        -250.0,
        0.01,
        5000.0,
        90000.0,
        *[399.99, 400.0, 410.5, 380.25, 420.0] * 9,
    ],
    "b2b": [None, True, False, False],
}
_EDGE_CASE_HEADERS = {
    "plain.csv": EXPORT_HEADER,
    "_hidden name+%41 é.csv": [f" {name.upper()}" for name in EXPORT_HEADER],
    "swapped:[1].csv": [*EXPORT_HEADER[:13], "Amount", "currency", *EXPORT_HEADER[15:]],
    "short.csv": EXPORT_HEADER[:9],
    "sub/extra.csv": [
        "qty",
        *EXPORT_HEADER,
        "Gift Wrap",
        "gift-wrap",
        "Größe",
        "***",
        "",
        'Note, "internal"',
    ],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all five tables with many nulls, ties, duplicates, hot keys and slightly malformed values."""
    rng = random.Random(seed)

    def generate_rows(count: int, first_index: int, **pools: list) -> list[dict]:
        pools = {
            "source_file": ["a.csv", "b.csv", "B.csv"],
            **_EDGE_CASE_TEXT_VALUES,
            **pools,
        }
        return [
            {"index": first_index + 997 * i}
            | {name: rng.choice(pool) for name, pool in pools.items()}
            for i in range(count)
        ]

    def generate_silver_rows(
        count: int, first_index: int, hours: list[int]
    ) -> list[dict]:
        days = [
            None,
            date(2023, 10, 31),
            date(2023, 12, 31),
            *[date(2024, 1, n) for n in (1, 2, 8, 9, 30)],
        ]
        rows = generate_rows(
            count,
            first_index,
            **_EDGE_CASE_TYPED_VALUES,
            date=[*days, date(2024, 2, 1), date(2024, 2, 3)],
            ship_postal_code=[None, "", "130864"],
            ingest_timestamp=[timestamp_at_hour(hour) for hour in hours],
        )
        non_null_columns = ("status", "courier_status", "currency")
        return [
            row | {name: "Unknown" for name in non_null_columns if row[name] is None}
            for row in rows
        ]

    bronze = generate_rows(
        700,
        -5000,
        **_EDGE_CASE_RAW_VALUES,
        ingest_timestamp=[
            timestamp_at_hour(hour) for hour in (0, 23.99, 24, 48, 120, 192)
        ],
    )
    resent = [
        row | {"source_file": "resent.csv", "ingest_timestamp": timestamp_at_hour(150)}
        for row in bronze[:30]
    ]

    silver = generate_silver_rows(450, 0, [600, 650])
    silver += [
        make_silver_row(-1, "MOVED", date=date(2023, 12, 1)),
        make_silver_row(-2, "KEPT", date=date(2023, 12, 2)),
    ]
    updates = generate_silver_rows(150, 1, [590, 650, 672, 700]) + [
        make_silver_row(-3, "MOVED", ingest_timestamp=timestamp_at_hour(1))
    ]

    export_pools = _EDGE_CASE_TYPED_VALUES | {
        "amount": [None] * 8 + _EDGE_CASE_TYPED_VALUES["amount"]
    }
    export = generate_rows(
        400,
        0,
        **export_pools,
        date=_EDGE_CASE_RAW_VALUES["date"],
        ship_postal_code=[None, 130864.0],
    )

    files = {"header only.csv": [HEADER_LINE], "no header.csv": ["", "1,A", "2,B"]}
    for file_index, (name, header) in enumerate(_EDGE_CASE_HEADERS.items()):
        records = [
            [row[column] for column in EXPORT_COLUMNS]
            for row in generate_rows(40, 10 + file_index, **_EDGE_CASE_RAW_VALUES)
        ]
        files[name] = [csv_line(header), *map(csv_line, records)]
    files["ragged.csv"] = [
        HEADER_LINE,
        "",
        "  ",
        "\t",
        "3,",
        "x,C",
        HEADER_LINE,
        "4,D" + "," * 30,
        '5,"",""',
    ]
    files["ragged.csv"] += ["6,E", "6,E", "#7,F"]
    files["plain again.csv"] = files["plain.csv"]
    landing = [
        {
            "file_name": name,
            "line_no": 1 + line_index,
            "landed_at": timestamp_at_hour(335 + 24 * (file_index // 2) + line_index),
            "line_text": text,
        }
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, text in enumerate(lines)
    ]
    rng.shuffle(landing)

    return {
        "landing_lines": landing,
        "bronze_lines": bronze + resent + bronze[:20] * 3,
        "silver_lines": silver,
        "silver_updates": updates + updates[:10] + silver[-20:],
        "order_report": export + export[:10] * 2,
    }
