import io
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from feedloom.llm import warc_records
from feedloom.llm.seekable_zstd import FrameReader
from feedloom.llm.warc import (
    BundleLayout,
    read_index,
    read_records,
    resolve_revisits,
    write_archive,
)
from tests.llm.corpus import generate_text, table, with_extra_columns

SCHEMA = "page_id long, url string, html string"
# Synthetic header used to test record and header injection through a page body or URL.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
PAGES = [
    *(
        (n, f"https://example.com/{n}", generate_text(n % 150, 100))
        for n in range(10, 210)
    ),
    *(
        (1, None, None),
        (2, "https://example.com/é", ""),
        (3, "u", "😀" * 500_000),
        (4, "u", FAKE_WARC_HEADER),
    ),
    *((5, "u", "twice"), (5, "u", "twice"), (None, "u", "twice"), (0, "u", "zero")),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_extra_columns(table(spark, PAGES, SCHEMA), "kept", "payload")
    layout = BundleLayout(frame_bytes=4000, bundle_bytes=30_000)
    write_archive(
        pages_df,
        str(archive_dir),
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        layout=layout,
    )
    return archive_dir


def test_pages_round_trip_with_one_response_per_payload(spark, archive):
    records = resolve_revisits(read_records(spark, str(archive))).collect()
    expected = Counter(
        (page_id, url, (html or "").encode()) for page_id, url, html in PAGES
    )
    assert (
        Counter((record.page_id, record.url, record.payload) for record in records)
        == expected
    )
    assert len({record.record_id for record in records}) == len(PAGES)

    responses = [record for record in records if record.record_type == "response"]
    max_id_by_payload = {
        (html or "").encode(): n
        for n, _, html in sorted(PAGES, key=lambda page: page[0] or 0)
    }
    assert sorted((record.payload, record.page_id) for record in responses) == sorted(
        max_id_by_payload.items()
    )
    for record in records:
        assert record.original_page_id == (
            max_id_by_payload[record.payload]
            if record.record_type == "revisit"
            else None
        )
        assert record.payload_bytes == len(record.payload)
        assert record.payload_digest == warc_records.compute_digest(record.payload)


def test_standard_zstd_decoder_reads_bundle_records_in_order(spark, archive):
    entries = read_index(spark, str(archive)).orderBy("frame", "offset").collect()
    assert (
        max(entry.frame for entry in entries) > 3
        and max(entry.offset for entry in entries) > 0
    )
    for bundle in (archive / "bundles").iterdir():
        decoder = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        decompressed = io.BytesIO(decoder.read())
        for entry in (entry for entry in entries if entry.bundle == bundle.name):
            data = decompressed.read(entry.length)
            assert (
                data.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2024-05-06T00:00:00Z" in data
            )
            assert f"WARC-Record-ID: <{entry.record_id}>".encode() in data
        assert decompressed.read() == b""


def test_fetches_single_record_by_id(spark, archive):
    record_ids_df = (
        read_index(spark, str(archive)).where("page_id = 4").select("record_id")
    )
    assert [
        record.payload
        for record in read_records(spark, str(archive), record_ids_df).collect()
    ] == [FAKE_WARC_HEADER.encode()]


def test_small_payloads_skip_deduplication_and_orphan_bundles_are_ignored(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [
            (1, "a" + FAKE_WARC_HEADER, "abc"),
            (2, "b", "abc"),
            (3, "c", "abcd"),
            (4, "d", "abcd"),
        ],
        SCHEMA,
    )
    write_archive(pages_df, str(tmp_path / "a"), min_revisit_bytes=4)
    (tmp_path / "a" / "bundles" / "bundle-of-a-lost-task.warc.zst").write_bytes(b"half")
    records = read_records(spark, str(tmp_path / "a")).orderBy("page_id").collect()
    assert [record.record_type for record in records] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    assert records[0].url.startswith("a%0D%0A")


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(table(spark, [], SCHEMA), str(tmp_path / "a"))
    assert resolve_revisits(read_records(spark, str(tmp_path / "a"))).collect() == []


def test_detects_corruption(archive):
    # Deliberately truncate a bundle and tamper with a payload.
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(
            pa.BufferReader(next((archive / "bundles").iterdir()).read_bytes()[:-3])
        )
    record = warc_records.Record(
        "urn:x",
        "response",
        1,
        "u",
        None,
        4,
        warc_records.compute_digest(b"good"),
        b"evil",
    )
    with pytest.raises(ValueError, match="not the one"):
        warc_records.parse(warc_records.serialise(record, "2024-05-06T00:00:00Z"))
