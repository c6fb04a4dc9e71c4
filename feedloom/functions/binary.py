"""Decompress and decode binary file content."""

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b"


def is_gzip(content: Column) -> Column:
    """Check for the gzip magic bytes, regardless of file extension."""
    return F.substring(content, 1, len(GZIP_MAGIC)) == F.lit(GZIP_MAGIC)


def decompress(content: Column) -> Column:
    """Return the uncompressed file content, or null if the gzip data is corrupt.

    Spark SQL has no gunzip function, so compressed files go through a Python UDF. Other files stay in the JVM.
    """
    is_compressed = is_gzip(content)
    return F.when(is_compressed, _gunzip(F.when(is_compressed, content))).otherwise(
        content
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with one U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def _gunzip(content: Column) -> Column:
    def try_decompress(compressed: bytes | None) -> bytes | None:
        try:
            return compressed and gzip.decompress(compressed)
        except (OSError, EOFError, zlib.error):
            return None

    @F.arrow_udf("binary")
    def decompress_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(try_decompress, batch.to_pylist()), batch.type)

    return decompress_batch(content)
