"""Read and write web archives as seekable Zstandard bundles with random access to records.

    archive/bundles/*.warc.zst   WARC records, grouped into independent frames, followed by a seek table
    archive/index/               Parquet: each record's id, bundle, frame, and offset and length in that frame

Multi-record frames compress far better than individual records while still bounding the data read per lookup.
The index is written through Spark's commit protocol and lists every bundle in the archive, so executor
failures cannot cause missing or duplicate records.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedloom.llm import shared_files, warc_records
from feedloom.llm.batches import slice_batches
from feedloom.llm.columns import text_or_empty
from feedloom.llm.exact_dedup import mark_duplicates
from feedloom.llm.seekable_zstd import FrameReader, FrameWriter
from feedloom.llm.warc_records import RESPONSE, REVISIT, Record
from feedloom.operators.joins import lookup
from feedloom.runtime import materialize, shuffle_partitions
from feedloom.storage import filesystem

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_FRAMES_PER_READ = 4


@dataclass(frozen=True)
class BundleLayout:
    """Target uncompressed sizes for frames and bundles, and the compression level.

    Sizes are soft limits: a frame closes after the record that fills it, and a bundle after the batch that does.
    """

    frame_bytes: int = 2**20
    bundle_bytes: int = 2**32
    level: int = 3


DEFAULT_LAYOUT = BundleLayout()


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: BundleLayout = DEFAULT_LAYOUT,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to the new directory `path`.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least `min_revisit_bytes`
    are deduplicated: one row with the highest `page_id` becomes the `response`, and the rest, including duplicate
    rows, become `revisit` records that refer to it. Null ids sort lowest and are preserved. A null or empty URL
    is read back as null. Oversized pages extend their frame instead of being split. Other columns are dropped,
    and empty input produces an archive with no bundles. Only potential duplicates are shuffled.
    """
    path = filesystem.qualify_path(pages.sparkSession, path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    is_revisit = ~F.col("kept") & (F.octet_length("html") >= min_revisit_bytes)
    records = mark_duplicates(normalized, "page_id", "html").select(
        *("page_id", "url", F.col("html").cast("binary").alias("payload")),
        F.when(F.col("kept"), _payload_record_id(F.col("html"))).alias("record_id"),
        F.when(is_revisit, _payload_record_id(F.col("html"))).alias("refers_to"),
    )
    folder = f"{path}/bundles"
    index = records.mapInArrow(
        lambda batches: _write_bundles(batches, folder, warc_date, layout),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of record locations: `record_id`, `page_id`, `bundle`, `frame`, `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_records(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive into a DataFrame with the fields of `Record`, verifying each payload digest.

    Pass `requested_ids` with a `record_id` or `page_id` column to select records and read only their frames.
    Frame ranges are distributed across tasks, so large bundles are read in parallel.
    """
    folder = f"{filesystem.qualify_path(spark, path)}/bundles"
    entries = read_index(spark, path)
    if requested_ids is not None:
        entries = entries.join(
            requested_ids,
            "record_id" if "record_id" in requested_ids.columns else "page_id",
            "left_semi",
        )
    location_columns = ["bundle", "frame", "offset", "length"]
    partitioned = entries.select(location_columns).repartition(
        shuffle_partitions(spark), "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    sorted_entries = partitioned.sortWithinPartitions(location_columns)
    return sorted_entries.mapInArrow(
        lambda batches: _read_entries(batches, folder),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to add `original_page_id` and populate `payload`, if that column exists.

    Both are null for revisits whose response is missing from `records`.
    """
    records = materialize(records)
    payload_columns = [name for name in ("payload",) if name in records.columns]
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original_page_id", *payload_columns
    )
    resolved = lookup(
        revisits.drop("original_page_id", *payload_columns), originals, ["refers_to"]
    )
    return responses.withColumn(
        "original_page_id", F.lit(None).cast("long")
    ).unionByName(resolved)


def _payload_record_id(payload: Column) -> Column:
    """Derive a UUIDv8 from the payload's SHA-256, so a revisit can reference its response without a join."""
    uuid_pattern = r"\A(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(payload, 256), uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, warc_date: str, layout: BundleLayout
) -> Iterator[pa.RecordBatch]:
    bundle = writer = None
    for batch in slice_batches(batches, "payload", layout.frame_bytes):
        if writer is None:
            bundle = shared_files.generate_unique_name("bundle", ".warc.zst")
            writer = FrameWriter(
                shared_files.create(folder, bundle), layout.frame_bytes, layout.level
            )
        entries = []
        for row in batch.to_pylist():
            record = _build_record(**row)
            data = warc_records.serialise(record, warc_date)
            entries.append(
                (record.record_id, record.page_id, bundle, *writer.add(data), len(data))
            )
        if writer.plain_bytes >= layout.bundle_bytes:
            writer.close()
            writer = None
        yield _to_record_batch(entries, _INDEX_SCHEMA)
    if writer is not None:
        writer.close()


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    record_id: str | None,
    refers_to: str | None,
):
    return Record(
        record_id=record_id or uuid.uuid4().urn,
        record_type=REVISIT if refers_to else RESPONSE,
        page_id=page_id,
        url=url,
        refers_to=refers_to,
        payload_bytes=len(payload),
        payload_digest=warc_records.compute_digest(payload),
        payload=None if refers_to else payload,
    )


def _read_entries(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with shared_files.open_seekable(folder, bundle) as file:
            reader = FrameReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                spans = map(itemgetter("offset", "length"), frame_entries)
                yield _to_record_batch(
                    [
                        warc_records.parse(frame[offset : offset + length])
                        for offset, length in spans
                    ],
                    _RECORD_SCHEMA,
                )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )
