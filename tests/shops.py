"""Builders for small shop datasets. All names, numbers and malformed files are synthetic."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook import schema
from tillbook.operators import cleaning
from tillbook.queries.shop import RUN_TIME

LOAD_TIME = datetime(2025, 6, 2, tzinfo=UTC)

# Simulate large inputs by disabling shuffle partition coalescing and automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_POSITION_COLUMNS = ("_row_order", "_xml_order_index", "update_no")


def make_customer(
    customer_id="C1", name="Ana Vel", mobile="5550000001", region="West", **extra_fields
) -> dict:
    return {
        **dict(zip(schema.CUSTOMER_FIELDS, (customer_id, name, mobile, region))),
        **extra_fields,
    }


def line(
    order="O1",
    mobile="5550000001",
    time="2025-06-01",
    sku="P1",
    count="1",
    amount="100",
    **extra_fields,
) -> dict:
    return {
        **dict(zip(schema.ORDER_FIELDS, (order, mobile, time, sku, count, amount))),
        **extra_fields,
    }


def make_delivery(name: str, text: str, delivered_at: datetime = LOAD_TIME) -> dict:
    return {"file_name": name, "file_text": text, "delivered_at": delivered_at}


def make_order_xml(lines: Iterable[dict]) -> str:
    records = (
        "".join(f"<{tag}>{text}</{tag}>" for tag, text in row.items()) for row in lines
    )
    return (
        "<orders>\n"
        + "".join(f"<order>{record}</order>\n" for record in records)
        + "</orders>"
    )


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a raw Arrow table with its declared schema, filling in missing lineage columns."""
    fields = (field.split() for field in schema.TABLE_SCHEMAS[name].split(", "))
    lineage = {"_ingestion_timestamp": LOAD_TIME, "_source_file": "feed"}
    records = [
        {**lineage, **dict.fromkeys(_POSITION_COLUMNS, n), **row}
        for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        records, pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    )


def make_raw_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def cleaned_customers(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return cleaning.clean_customers(make_raw_df(spark, "raw_customers", rows))


def cleaned_lines(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return cleaning.clean_orders(make_raw_df(spark, "raw_order_lines", rows), RUN_TIME)


def write_raw_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in schema.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality raw tables with many ties, duplicate keys and boundary cases.

    The data is skewed, with a third of the order lines on one mobile number, and every
    type of data quality issue occurs frequently.
    """
    rng = random.Random(seed)
    choice = rng.choice
    valid_mobiles = [f"55500000{n:02d}" for n in range(30)]
    edge_case_mobiles = [
        None,
        "",
        "none",
        "+99 55500-00001",
        "05550000002",
        "555",
        "५५५०००००११",
    ]
    mobiles = valid_mobiles + edge_case_mobiles
    names = [
        None,
        "",
        " ",
        "ana vel",
        "ANA VELL",
        "Ana\u00a0Vel",
        "äna vel",
        "d'or kel-RIN 2nd",
    ]
    names += ['Bo "B"\nLin', "Иван Мир", "иван мор", "🌼 Bo", "Bo"]
    regions = ["North", " south\t", "EAST", "West", "West", "Central", "", None]
    customer_ids = [None, "", " ", "c1", "\u3000C1"] + [f"C{n}" for n in range(45)]

    def random_timestamp(first_day: int, days: int) -> datetime:
        start = datetime(2023, 11, 1, tzinfo=UTC)
        return start + timedelta(
            days=first_day + rng.randrange(days), hours=choice([0, 6, 12, 23])
        )

    def random_customer(**extra_fields) -> dict:
        return make_customer(
            choice(customer_ids),
            choice(names),
            choice(mobiles),
            choice(regions),
            **extra_fields,
        )

    customers = [
        random_customer(_ingestion_timestamp=random_timestamp(500, 290))
        for _ in range(70)
    ]
    export_times = [random_timestamp(0, 790) for _ in range(12)]
    updates = [
        random_customer(
            update_no=n,
            exported_at=choice(export_times),
            _ingestion_timestamp=random_timestamp(0, 790),
        )
        for n in range(90)
    ]

    edge_case_times = [
        None,
        "",
        "2025-02-30",
        "12:30:00",
        "01/02/2025 10:00",
        "2026-01-05T00:00:01",
    ]
    edge_case_times += [
        "2026-01-05",
        "2025-12-06T00:00Z",
        "2025-12-05T23:59:59.9999999",
        "2025-10-07",
    ]
    edge_case_numbers = [
        None,
        "",
        "0",
        "-1",
        "two",
        "NaN",
        "1,000",
        "1e3",
        " 2.50 ",
        "0.00004",
        "1e14",
    ]
    lines = []
    for order_no in range(400):
        order_time = random_timestamp(choice([0, 700]), choice([95, 95, 400]))
        time_format = choice(
            ["%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M+05:30"]
        )
        header = line(
            f"O{order_no}",
            choice([valid_mobiles[0], choice(mobiles), choice(mobiles)]),
            order_time.strftime(time_format),
            amount=choice(
                ["0.01", "99.99", "100", "500", "1000", "1234.5", "20000.01"]
            ),
        )
        for _ in range(choice([1, 2, 3, 5])):
            row = {
                **header,
                "sku_id": f"P{rng.randrange(6)}",
                "sku_count": choice(["1", "2", "2.00"]),
            }
            dirty_values = {
                "order_id": [None, "", " ", "o1", " O1"],
                "mobile_number": mobiles,
                "order_date_time": edge_case_times,
                "sku_id": [None, "", "p1", "\nP1 "],
                "sku_count": edge_case_numbers,
                "total_amount": edge_case_numbers,
            }
            row.update(
                {
                    field: choice(values)
                    for field, values in dirty_values.items()
                    if rng.random() < 0.06
                }
            )
            row["_ingestion_timestamp"] = order_time + timedelta(
                hours=choice([1, 24, 72, 73, 2000])
            )
            lines.append({**row, "_xml_order_index": len(lines)})
    xml_texts = ["", make_order_xml([line()]), make_order_xml([line(sku="P2")])]
    return {
        "order_xml_files": [
            make_delivery(f"{n}.xml", choice(xml_texts), random_timestamp(0, 1))
            for n in range(12)
        ],
        "raw_customers": customers,
        "raw_order_lines": lines + lines[:40],
        "customer_updates": updates + updates[:10],
    }
