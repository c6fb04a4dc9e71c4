"""Read files in place from a directory tree, regardless of extension."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup
from feedloom.storage import filesystem

# By default, a file stream ignores files over a week older than the latest one, but deliveries can be months late.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(
    spark: SparkSession, path: str, base_path: str | None = None
) -> DataFrame:
    """Read `path` recursively into one row per file: `file_name`, `landed_at`, and raw bytes in `content`.

    File names are relative to `base_path`, which defaults to the directory being read. Spark skips names
    starting with `.` or `_`, so those prefixes can be used for in-progress uploads.
    """
    base_path = base_path or _resolve_folder(spark, path)
    scan = _scan(spark, path)
    return _to_landed_files(scan.unionByName(_find_skipped_files(scan)), base_path)


def empty_files(spark: SparkSession, path: str, base_path: str) -> DataFrame:
    """Return the `read_files` rows for zero-byte files, which Spark's batch and streaming readers both skip."""
    return _to_landed_files(_find_skipped_files(_scan(spark, path)), base_path)


def list_files(spark: SparkSession, path: str, base_path: str) -> DataFrame:
    """List `file_name` and `landed_at` for the files at or below `path`, without opening them."""
    return read_files(spark, path, base_path).drop("content")


def stream_files(
    spark: SparkSession, path: str, base_path: str | None = None, **options: str
) -> DataFrame:
    """Stream existing and new non-empty files from a directory, with the same schema as `read_files`."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    return _to_landed_files(
        reader.options(recursiveFileLookup="true", **options).load(path),
        base_path or path,
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    base_path: str,
    period_filter: Column,
    separator: str,
) -> DataFrame:
    """Return `file_name`, `landed_at`, `line_num` and `line_text` for files too large to be read whole.
    Lines are split on `separator`, and only files whose `landed_at` matches `period_filter` are opened.

    An uncompressed file is split across tasks. The first pass counts the lines in each block to compute the
    line offsets used by the second pass. This reader detects compression by file extension.
    """
    scan = spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
    landed_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    lines = scan.select("value", "_metadata", landed_at.alias("landed_at")).where(
        period_filter
    )
    lines = lines.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        "landed_at",
        F.monotonically_increasing_id().alias("read_order"),
        F.make_valid_utf8("value").alias("line_text"),
    )
    running_total = F.sum("count").over(Window.partitionBy("uri").orderBy("block"))
    offsets = (
        lines.groupBy("uri", "block")
        .count()
        .select("uri", "block", (running_total - F.col("count")).alias("offset"))
    )
    block_line_num = F.row_number().over(
        Window.partitionBy("uri", "block").orderBy("read_order")
    )
    return lookup(
        lines.withColumn("in_block", block_line_num), offsets, ["uri", "block"]
    ).select(
        _relative_path(spark, _uri_to_path(F.col("uri")), base_path).alias("file_name"),
        "landed_at",
        (F.col("offset") + F.col("in_block")).alias("line_num"),
        "line_text",
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Scan binary files, using the `_metadata` modification time so Spark pushes filters down to the file listing."""
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return scan.select(
        "path",
        F.col("_metadata.file_modification_time").alias("modificationTime"),
        "content",
    )


def _to_landed_files(scan: DataFrame, base_path: str) -> DataFrame:
    return scan.select(
        _relative_path(scan.sparkSession, F.col("path"), base_path).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def _find_skipped_files(scan: DataFrame) -> DataFrame:
    """Find input files missing from a scan's output. Skip the anti join if the row and file counts match."""
    spark = scan.sparkSession
    uris = scan._jdf.inputFiles()
    if len(uris) == scan.count():
        return scan.limit(0)
    uri_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(uris)
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, string_encoder).toDF(), spark
    )
    missing = listing.select(_uri_to_path(F.col("value")).alias("path")).join(
        scan.select("path"), "path", "left_anti"
    )
    paths = missing.toArrow()
    mtimes = pa.array(
        [filesystem.modified_millis(spark, path) for path in paths["path"].to_pylist()],
        pa.int64(),
    )
    skipped_files = spark.createDataFrame(paths.append_column("millis", mtimes))
    return skipped_files.select(
        "path",
        F.timestamp_millis("millis").alias("modificationTime"),
        F.lit(b"").alias("content"),
    )


def _uri_to_path(uri: Column) -> Column:
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"\A([^/:]+):///", "$1:/")


def _relative_path(spark: SparkSession, path: Column, base_path: str) -> Column:
    return F.substr(
        path, F.lit(len(filesystem.qualify_path(spark, base_path).rstrip("/")) + 2)
    )


def _resolve_folder(spark: SparkSession, path: str) -> str:
    qualified_path = filesystem.qualify_path(spark, path)
    return (
        qualified_path.rpartition("/")[0]
        if filesystem.is_file(spark, path)
        else qualified_path
    )
