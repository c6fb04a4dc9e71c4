"""Test data builders for small landing areas. All people, addresses and sales in the tests are synthetic."""

import datetime
import gzip
import json
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from itertools import starmap
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedloom.feeds import CSV_FEEDS, CsvFeed
from feedloom.sources.landing import FILE_SCHEMAS, RELAYED_LINES_SCHEMA, UPLOADS_SCHEMA

SCHEMAS = {
    **{f"{file_format}_files": schema for file_format, schema in FILE_SCHEMAS.items()},
    **{feed.table: feed.schema for feed in CSV_FEEDS},
    "plain_uploads": UPLOADS_SCHEMA,
    "feed_lines": RELAYED_LINES_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

Tables = Mapping[str, Iterable[tuple]]


def at(timestamp: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(timestamp)


def write_landing_tables(landing_dir: Path, tables: Tables) -> str:
    """Append rows to the tables in `landing_dir`, creating any missing tables, and return its path."""
    for name, schema in SCHEMAS.items():
        path = landing_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = [dict(zip(schema, row, strict=True)) for row in tables.get(name, ())]
            arrow_schema = pa.schema(
                {column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}
            )
            pq.write_table(
                pa.Table.from_pylist(rows, arrow_schema),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(landing_dir)


def write_landing_file(
    landing_dir: Path,
    name: str,
    content: str | bytes,
    landed_at=None,
    compress: bool = False,
) -> None:
    """Write a raw file to a landing directory."""
    content = content.encode() if isinstance(content, str) else content
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if compress else content)
    if landed_at:
        os.utime(path, (landed_at.replace(tzinfo=datetime.UTC).timestamp(),) * 2)


def raw_rows(
    file_name: str, landed_at: str, *rows: Sequence[str | None]
) -> list[tuple]:
    """Build raw table rows, with line numbers starting after the banner and header."""
    return [
        (*values, file_name, line_num, at(landed_at))
        for line_num, values in enumerate(rows, start=3)
    ]


def wrap_in_banners(*lines: str, line_end: str = "\n") -> str:
    return line_end.join(
        ["----- START OF FILE: delivery -----", *lines, "----- END OF FILE -----"]
    )


def csv_file(
    feed: CsvFeed, name: str, landed_at: str, *lines: str, header: str | None = None
) -> tuple:
    content = wrap_in_banners(
        ",".join(feed.columns) if header is None else header, *lines
    )
    return f"csv/{feed.name}/{name}", feed.name, at(landed_at), content


def xml_record(
    transaction_id="T-1",
    items=(("S-1", "1", "10.00"),),
    total="10.00",
    order="O-1",
    date="2024-03-01",
    customer="A-1",
    currency="USD",
    extra="",
) -> str:
    """Build a client A XML record. Items are (SKU, quantity, price), and None omits an element."""

    def build_element(tag: str, text: object, attributes: str = "") -> str:
        return "" if text is None else f"<{tag}{attributes}>{text}</{tag}>"

    def build_item(sku: object, quantity: object, price: object) -> str:
        values = {
            "SKU": sku,
            "Description": "Blue Mug",
            "Quantity": quantity,
            "UnitPrice": price,
        }
        return build_element("Item", "".join(starmap(build_element, values.items())))

    contact_xml = "<Name><FirstName>Ana</FirstName><LastName>Vidal</LastName></Name><Email>ana@shop.example</Email>"
    customer_xml = build_element(
        "Customer", build_element("CustomerID", customer) + contact_xml
    )
    amount_xml = build_element(
        "Amount", total, "" if currency is None else f' currency="{currency}"'
    )
    parts = [
        build_element("TransactionID", transaction_id),
        build_element(
            "Order",
            build_element("OrderID", order)
            + build_element("OrderDate", date)
            + customer_xml,
        ),
        build_element("Items", "".join(starmap(build_item, items))),
        build_element("Payment", build_element("Method", "Card") + amount_xml),
    ]
    return build_element("Transaction", "\n  ".join(["", *parts, extra]))


def json_record(
    transaction_id="T-1",
    items=(("S-1", 1, 10),),
    total=10,
    order="O-1",
    date="2024-03-01",
    customer="C-1",
    currency="USD",
) -> dict:
    """Build a client C JSON record. Items are (SKU, quantity, price)."""
    return {
        "id": transaction_id,
        "order": {
            "id": order,
            "date": date,
            "customer": {
                "id": customer,
                "name": " Bo Lind Jr",
                "email": "bo@shop.example ",
            },
        },
        "items": [
            {
                "sku": sku,
                "description": " red cup ",
                "qty": quantity,
                "price": {"amount": price, "currency": currency},
            }
            for sku, quantity, price in items
        ],
        "payment": {"method": "Wallet", "total": total},
    }


def xml_file(name: str, landed_at: str, *records: str, sender: int = 1) -> tuple:
    return (
        f"xml/{name}",
        sender,
        at(landed_at),
        wrap_in_banners("<SalesData>", *records, "</SalesData>"),
    )


def json_file(name: str, landed_at: str, *records: object, sender: int = 2) -> tuple:
    document = json.dumps(
        {"client": "ClientC", "batchTimestamp": landed_at, "transactions": records},
        indent=1,
    )
    return (
        f"json/{name}",
        sender,
        at(landed_at),
        wrap_in_banners(document + " // nightly export"),
    )
