"""Read access to the landing area, where deliveries are staged before loading.

Each input type is either a directory of files or a Parquet table with one row per file. The table
format is preferable for many millions of small files.

    csv/<feed>/...   or  csv_files.parquet       banner-wrapped CSV
    xml/...          or  xml_files.parquet       client A's transactions
    json/...         or  json_files.parquet      client C's transactions
    uploads/...      or  plain_uploads.parquet   supplementary uploads in standard formats
                         feed_lines.parquet      files relayed line by line
                         raw_<feed>.parquet      CSV rows already loaded by a legacy system

Files too large for one task belong in `bulk_csv/<feed>/` and `bulk_xml/`. `sources.deliveries` reads lines and
records from both regular and bulk files. Readers that need whole-file content raise if bulk files are present.
"""

import datetime
import zlib
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds import CSV_FEEDS, CsvFeed
from feedloom.functions.binary import decode_utf8, decompress
from feedloom.functions.measures import timestamp_ntz_literal
from feedloom.model import FILE_LINEAGE, Schema, conform, to_ddl, create_empty_df
from feedloom.operators.joins import lookup, union_by_name
from feedloom.operators.periods import split_by_arrival_time
from feedloom.sources import folders
from feedloom.storage import filesystem

FILE_SCHEMAS = {
    "csv": {
        "file_name": "string",
        "feed": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
    "xml": {**FILE_LINEAGE, "content": "string"},
    "json": {**FILE_LINEAGE, "content": "string"},
}
UPLOADS_SCHEMA = {
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "content": "binary",
}
RELAYED_LINES_SCHEMA = {
    "file_name": "string",
    "line_num": "bigint",
    "line_text": "string",
}

_FILE_TABLES = (
    *(f"{file_format}_files" for file_format in FILE_SCHEMAS),
    "plain_uploads",
)
_TABLES = (*_FILE_TABLES, "feed_lines", *(feed.table for feed in CSV_FEEDS))
_INPUTS = (
    *(f"{name}.parquet" for name in _TABLES),
    *FILE_SCHEMAS,
    "bulk_csv",
    "bulk_xml",
    "uploads",
)
_FULL_SPLIT_BYTES = 128 * 1024 * 1024


class Landing:
    """Read-only view of a landing area. Files with corrupt gzip data have null content."""

    def __init__(
        self, spark: SparkSession, root: str, file_filter: Column | None = None
    ):
        # Fail fast: a load from the wrong directory would otherwise succeed and leave every table empty.
        if not any(filesystem.exists(spark, f"{root}/{name}") for name in _INPUTS):
            raise FileNotFoundError(f"There is no landing area at {root}.")
        self.spark, self.root = spark, root
        self._visible = F.lit(True) if file_filter is None else file_filter
        self._in_place = False

    def where(self, condition: Column) -> "Landing":
        """Return a copy that filters deliveries by a condition on `file_name` and `landed_at`."""
        landing = copy(self)
        landing._visible = self._visible & condition
        return landing

    def before(self, cutoff: datetime.date) -> "Landing":
        return self.where(F.col("landed_at") < timestamp_ntz_literal(cutoff))

    def since(self, cutoff: datetime.date) -> "Landing":
        return self.where(F.col("landed_at") >= timestamp_ntz_literal(cutoff))

    def in_place(self) -> "Landing":
        """Return a copy for full-scan jobs that skips repartitioning tables stored in many evenly sized files."""
        landing = copy(self)
        landing._in_place = True
        return landing

    def files(self, file_format: str) -> DataFrame:
        """Read all `csv`, `xml` or `json` deliveries as text, one row per file. Raise if any is a bulk file."""
        self._refuse_bulk(file_format)
        return self.ordinary_files(file_format)

    def ordinary_files(self, file_format: str) -> DataFrame:
        """Read only the regular files, for callers that handle `bulk_files` separately."""
        folder = f"{self.root}/{file_format}"
        if self._is_packed(f"{file_format}_files", file_format):
            files = self._packed_files(
                f"{file_format}_files", FILE_SCHEMAS[file_format]
            )
        elif filesystem.exists(self.spark, folder):
            files = _decode_files(
                folders.read_files(self.spark, folder, self.root), file_format
            )
        else:
            files = create_empty_df(self.spark, FILE_SCHEMAS[file_format])
        return files.where(self._visible)

    def empty_files(self, file_format: str) -> DataFrame:
        """Return the subset of `ordinary_files` that streaming reads skip: zero-byte files in a directory."""
        if not filesystem.exists(self.spark, folder := f"{self.root}/{file_format}"):
            return create_empty_df(self.spark, FILE_SCHEMAS[file_format])
        return _decode_files(
            folders.empty_files(self.spark, folder, self.root), file_format
        ).where(self._visible)

    def loose_files(self) -> DataFrame:
        """Read files outside the known input paths as raw bytes. Applies only to directory-based landing areas."""
        entries = (
            []
            if any(map(self.has_table, _FILE_TABLES))
            else filesystem.glob_paths(self.spark, f"{self.root}/*")
        )
        basenames = {path: path.rpartition("/")[2] for path in entries}
        unknown_paths = [
            path
            for path, name in basenames.items()
            if name not in _INPUTS and not name.startswith((".", "_"))
        ]
        scans = (
            folders.read_files(self.spark, path, self.root) for path in unknown_paths
        )
        return union_by_name([create_empty_df(self.spark, UPLOADS_SCHEMA), *scans])

    def bulk_files(self, file_format: str) -> DataFrame | None:
        """List the `csv` or `xml` bulk files without their content, or return None if there are none."""
        folder = f"{self.root}/bulk_{file_format}"
        if not filesystem.exists(self.spark, folder):
            return None
        files = _with_feed_and_sender(
            folders.list_files(self.spark, folder, self.root)
        ).where(self._visible)
        columns = [name for name in FILE_SCHEMAS[file_format] if name != "content"]
        return None if files.isEmpty() else files.select(columns)

    def bulk_lines(
        self, file_format: str, files: DataFrame, separator: str
    ) -> DataFrame:
        """Split the given `bulk_files` on `separator` into numbered lines."""
        (period_filter,) = split_by_arrival_time(files, 1)
        lines = folders.read_numbered_lines(
            self.spark,
            f"{self.root}/bulk_{file_format}",
            self.root,
            period_filter,
            separator,
        )
        return _with_feed_and_sender(
            lookup(lines, files.select("file_name"), ["file_name"], "left_semi")
        )

    def uploads(self) -> DataFrame:
        """Read the supplementary uploads as raw bytes, one row per file."""
        if self._is_packed("plain_uploads", "uploads"):
            return self._packed_files("plain_uploads", UPLOADS_SCHEMA)
        if filesystem.exists(self.spark, f"{self.root}/uploads"):
            return folders.read_files(self.spark, f"{self.root}/uploads")
        return create_empty_df(self.spark, UPLOADS_SCHEMA)

    def relayed_lines(self) -> DataFrame:
        return self._table("feed_lines", RELAYED_LINES_SCHEMA)

    def earlier_rows(self, feed: CsvFeed) -> DataFrame:
        """Read the feed's rows already loaded by a legacy system. The result is often empty."""
        return self._table(feed.table, feed.schema).where(self._visible)

    def handover_mark(self, feed: CsvFeed) -> str:
        """Return a fingerprint of the table size and file filter, used to detect changes to a feed's `earlier_rows`."""
        size_bytes = filesystem.total_bytes(
            self.spark, table_path(self.root, feed.table)
        )
        return f"{size_bytes}-{zlib.crc32(str(self._visible).encode()):08x}"

    def stream_files(self, file_format: str, **options: str) -> DataFrame:
        """Read `files` as a stream. Options such as `maxBytesPerTrigger` are passed to Spark's file source."""
        self._refuse_bulk(file_format)
        return self.stream_ordinary_files(file_format, **options)

    def stream_ordinary_files(self, file_format: str, **options: str) -> DataFrame:
        """Stream only the regular files, for callers that handle `bulk_files` separately."""
        if self._is_packed(f"{file_format}_files", file_format):
            return self._stream_table(
                f"{file_format}_files", FILE_SCHEMAS[file_format], options
            )
        files = folders.stream_files(
            self.spark, f"{self.root}/{file_format}", self.root, **options
        )
        return _decode_files(files, file_format)

    def stream_rows(self, feed: CsvFeed, **options: str) -> DataFrame:
        """Stream a feed's table of previously loaded rows."""
        return self._stream_table(feed.table, feed.schema, options)

    def has_table(self, name: str) -> bool:
        return filesystem.exists(self.spark, table_path(self.root, name))

    def _refuse_bulk(self, file_format: str) -> None:
        if self.bulk_files(file_format) is not None:
            raise ValueError(
                f"This needs whole files, and would leave out those in {self.root}/bulk_{file_format}."
            )

    def _is_packed(self, table: str, folder: str) -> bool:
        table_exists = self.has_table(table)
        if table_exists and filesystem.exists(self.spark, f"{self.root}/{folder}"):
            raise ValueError(
                f"{self.root} has both {table}.parquet and {folder}/, and one would go unread."
            )
        return table_exists

    def _table(self, name: str, schema: Schema) -> DataFrame:
        if not self.has_table(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            table_path(self.root, name)
        )

    def _stream_table(
        self, name: str, schema: Schema, options: dict[str, str]
    ) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(schema)).options(
            **folders.UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.options(**options).parquet(table_path(self.root, name))

    def _packed_files(self, name: str, schema: Schema) -> DataFrame:
        """Read a table of files, repartitioning it if it is too small to give every core a full input split,
        since parsing costs far more per byte than scanning. In `in_place` mode, also skip the shuffle when
        there is at least one Parquet file per core and none exceeds the average bytes per core.
        """
        files = self._table(name, schema)
        n_cores = self.spark.sparkContext.defaultParallelism
        bytes_per_core = (
            filesystem.total_bytes(self.spark, table_path(self.root, name)) / n_cores
        )
        is_well_partitioned = bytes_per_core >= _FULL_SPLIT_BYTES or (
            self._in_place
            and len(files.inputFiles()) >= n_cores
            and _largest_file_bytes(files) <= bytes_per_core
        )
        return files if is_well_partitioned else files.repartition(n_cores, "file_name")


def table_path(root: str, name: str) -> str:
    """Return the path of a Parquet table in the landing area."""
    return f"{root}/{name}.parquet"


def _largest_file_bytes(df: DataFrame) -> int:
    return df.select("_metadata.file_size").agg(F.max("file_size")).first()[0] or 0


def _with_feed_and_sender(files: DataFrame) -> DataFrame:
    """Extract `feed` from the `csv/<feed>/` prefix and `sender_id` from a `sender=<id>/` path segment."""
    return files.withColumns(
        {
            "feed": F.regexp_extract("file_name", r"\A[^/]+/([^/]+)/", 1),
            "sender_id": F.regexp_extract(
                "file_name", r"/sender=([0-9]+)/", 1
            ).try_cast("bigint"),
        }
    )


def _decode_files(files: DataFrame, file_format: str) -> DataFrame:
    decoded = files.withColumn("content", decode_utf8(decompress(F.col("content"))))
    return conform(_with_feed_and_sender(decoded), FILE_SCHEMAS[file_format])
