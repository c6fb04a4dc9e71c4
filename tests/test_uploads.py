"""Test the readers for standard file formats against Python's standard library parsers."""

import csv
import gzip
import hashlib
import io
import json
import re
import zlib
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from feedloom.sources import jobs
from feedloom.sources.folders import read_files
from feedloom.steps.reading import read_lines
from tests.compare import assert_same_rows
from tests.deliveries import write_landing_file, xml_record

_RECORDS = f"{xml_record()}<Other>{xml_record()}</Other><Transaction/>"
_EXPORT = f'<SalesData client=" A " generatedAt="">{_RECORDS}</SalesData>'

# Synthetic test files, many of them intentionally malformed.
EDGE_CASE_FILES = {
    "top level+%41é.txt": b"no line end",
    "csv/quotes.txt": b'\n\nsku,name\r\n007,"a,\r\n""b""",UNKNOWN,"null",Unknown, x ,extra\r\n\r\nc\\,5" tall\n""\n',
    "csv/packed.csv": gzip.compress(b"sku\n1\n"),
    "csv/not-packed.csv.gz": b"sku\n2\xff",
    "csv/damaged.csv.gz": gzip.compress(b"sku\n3\n")[:-4],
    "csv/empty.csv": b"",
    "xml/deep/er/good.dat": gzip.compress(
        f"<?xml version='1.0'?><!-- hi -->{_EXPORT}\n<!-- bye -->".encode()
    ),
    "xml/marked.xml": _EXPORT.encode("utf-8-sig"),
    "xml/wide.xml": _EXPORT.encode("utf-16"),
    "xml/latin.xml": (
        "<?xml version='1.0' encoding='ISO-8859-1'?>" + _EXPORT.replace("T-1", "é")
    ).encode("latin-1"),
    "xml/comments.xml": _EXPORT.replace("T-1", "T <!-- a --> <!-- b --> 1").encode(),
    "xml/doctype.xml": (
        '<!DOCTYPE SalesData [<!ENTITY id "T-2">]>' + _EXPORT.replace("T-1", "&id;")
    ).encode(),
    "xml/other-case.xml": _EXPORT.replace("Email", "email")
    .replace("client", "Client")
    .encode(),
    "xml/other-root.xml": _EXPORT.replace("SalesData", "salesdata").encode(),
    "xml/two-roots.xml": (_EXPORT * 2).encode(),
    "xml/cut.xml": _EXPORT[:-3].encode(),
    "xml/empty.xml": b"",
    "json/bad-bytes.json": b'[{"id": 7, "order": {"customer": {"name": " \xff\xe2\x82a\xef\xbf\xbd"}}}, {"id": null}]',
    "json/object.json": b'{"id": "x"}',
    "json/scalars.json": gzip.compress(b'[null, "x"]'),
    "json/none.json": b"[]",
    "json/trailing.json": b"[] []",
    "json/empty.json": b"",
}


@pytest.fixture(scope="module", params=["table", "folder"])
def uploads(request, sample_dir, tmp_path_factory) -> tuple[str, dict[str, bytes]]:
    """Return a landing directory and the raw bytes of its uploads, keyed by file name."""
    if request.param == "table":
        table = pq.read_table(Path(sample_dir) / "plain_uploads.parquet")
        return sample_dir, {
            row["file_name"]: row["content"] for row in table.to_pylist()
        }
    landing_dir = tmp_path_factory.mktemp("landing area")
    for name, content in EDGE_CASE_FILES.items():
        write_landing_file(landing_dir / "uploads", name, content)
    return str(landing_dir), EDGE_CASE_FILES


def maybe_decompress(content: bytes) -> bytes | None:
    try:
        return gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content
    except (OSError, EOFError, zlib.error):
        return None


def decompress_files(files: dict[str, bytes], prefix: str) -> list[tuple[str, bytes]]:
    return [
        (name, maybe_decompress(content) or b"")
        for name, content in files.items()
        if name.startswith(prefix)
    ]


def test_scan_files(spark, uploads):
    def build_expected_row(name: str, content: bytes) -> tuple:
        metadata = (
            name,
            name.split("/")[0] if "/" in name else "",
            content.startswith(b"\x1f\x8b"),
        )
        data = maybe_decompress(content)
        if data is None:
            return *metadata, None, None, None, None
        is_utf8 = data.decode(errors="ignore").encode() == data
        return (
            *metadata,
            len(data),
            len(io.BytesIO(data).readlines()),
            is_utf8,
            hashlib.sha256(data).hexdigest(),
        )

    assert_same_rows(
        jobs.scan_files(spark, uploads[0]),
        [build_expected_row(*file) for file in uploads[1].items()],
    )


def test_read_lines(spark, uploads):
    expected = [
        (name, line_number, re.sub(r"\r?\n", "", line.decode(errors="replace")) or None)
        for name, data in decompress_files(uploads[1], "")
        for line_number, line in enumerate(io.BytesIO(data), start=1)
    ]
    assert_same_rows(read_lines(spark, uploads[0]), expected)


def test_read_csv(spark, uploads):
    expected = []
    for name, data in decompress_files(uploads[1], "csv/"):
        records = [
            record
            for record in csv.reader(
                io.StringIO(data.decode(errors="replace"), newline="")
            )
            if record
        ]
        for record in records[1:]:
            fields = (record + [""] * 6)[:6]
            expected.append(
                (
                    name,
                    *(
                        None if field in ("", "NULL", "null", "UNKNOWN") else field
                        for field in fields
                    ),
                )
            )
    assert_same_rows(jobs.read_csv(spark, uploads[0]), expected)


def test_read_xml(spark, uploads, warehouse):
    expected, unreadable = [], []
    for name, data in decompress_files(uploads[1], "xml/"):
        try:
            root = ElementTree.fromstring(data)
        except ElementTree.ParseError:
            root = ElementTree.Element("unreadable")
        if root.tag != "SalesData":
            unreadable.append((name,))
            continue
        for position, record in enumerate(root.findall("Transaction"), start=1):
            amount = record.find("Payment/Amount")
            raw_values = [root.get("client"), root.get("generatedAt")]
            raw_values += map(
                record.findtext,
                ["TransactionID", "Order/Customer/Email", "Payment/Amount"],
            )
            raw_values.append(None if amount is None else amount.get("currency"))
            values = ((text or "").strip(" \t\r\n") or None for text in raw_values)
            expected.append(
                (name, position, *values, len(record.findall("Items/Item")))
            )

    assert_same_rows(jobs.read_xml(spark, uploads[0], warehouse.root), expected)
    assert_same_rows(
        warehouse.table(
            "control/unreadable_xml_uploads", {"file_name": "string"}
        ).read(),
        unreadable,
    )


def test_read_json(spark, uploads):
    def get_nested_string(value: object, *keys: str) -> str | None:
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        return None if value is None else str(value)

    def build_expected_row(name: str, data: bytes) -> tuple:
        text = data.decode(errors="replace")
        try:
            document = json.loads(text)
        except ValueError:
            return name, False, None, None, None, None, None
        is_array = isinstance(document, list)
        first, last = (
            (document[0], document[-1]) if is_array and document else (None, None)
        )
        fields = (
            get_nested_string(first, "id"),
            get_nested_string(last, "id"),
            get_nested_string(first, "order", "customer", "name"),
        )
        return (
            name,
            True,
            text.count("\N{REPLACEMENT CHARACTER}"),
            len(document) if is_array else None,
            *fields,
        )

    assert_same_rows(
        jobs.read_json(spark, uploads[0]),
        [build_expected_row(*file) for file in decompress_files(uploads[1], "json/")],
    )


@pytest.mark.parametrize("content", [b"", b"one line"])
def test_read_files_accepts_single_file_path(spark, tmp_path, content):
    for name in ("wanted.txt", "other.txt"):
        write_landing_file(tmp_path, name, content)
    assert_same_rows(
        read_files(spark, str(tmp_path / "wanted.txt")).drop("landed_at"),
        [("wanted.txt", content)],
    )
