"""Parse and profile standard-format files (no banners) from uncompressed or gzipped bytes in `content`."""

import re
from collections.abc import Mapping, Sequence
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import Layout
from feedloom.functions import csv_text, json_text, xml_text
from feedloom.functions.binary import decode_utf8, decompress, is_gzip

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def profile_files(files: DataFrame) -> DataFrame:
    """Profile each file's decompressed content. Content metrics are null for corrupt gzip data."""
    file_name = F.col("file_name")
    decompressed = F.col("plain")
    text = decompressed.cast("string")
    lacks_final_newline = (F.length(decompressed) > 0) & (
        F.substring(decompressed, -1, 1) != F.lit(b"\n")
    )
    return files.withColumn("plain", decompress(F.col("content"))).select(
        file_name,
        F.when(file_name.contains("/"), F.substring_index(file_name, "/", 1))
        .otherwise("")
        .alias("folder"),
        is_gzip(F.col("content")).alias("compressed"),
        F.length(decompressed).cast("bigint").alias("n_bytes"),
        (_count_occurrences(text, "\n") + lacks_final_newline.cast("int")).alias(
            "n_lines"
        ),
        F.is_valid_utf8(text).alias("valid_utf8"),
        F.sha2(decompressed, 256).alias("sha256"),
    )


def parse_csv_rows(
    files: DataFrame, columns: Sequence[str], n_header_rows: int = 1
) -> DataFrame:
    """Return `file_name` and the leading fields of each record after the header, as untrimmed strings."""
    records = csv_text.split_records(decode_utf8(decompress(F.col("content"))))
    rows = (
        files.select("file_name", F.posexplode(records).alias("index", "record"))
        .where(F.col("index") >= n_header_rows)
        .select("file_name", csv_text.split_fields(F.col("record")).alias("fields"))
    )
    values = (
        csv_text.get_field_value(F.col("fields"), index).alias(name)
        for index, name in enumerate(columns)
    )
    return rows.select("file_name", *values)


def parse_xml_documents(
    files: DataFrame, root: str, root_fields: Mapping[str, str], layout: Layout
) -> DataFrame:
    """Parse each XML file into one row with the root's fields and an `items` array of each record's fields and
    `n_items`. `well_formed` indicates whether the file is a single well-formed document rooted at `root`.
    """
    text = F.col("text")
    document = F.when(text.rlike(rf"\A<{re.escape(root)}[\s/>]"), text)
    record_fields = {**layout.fields, "n_items": f"count({layout.items})"}
    values = xml_text.read_values(document, root_fields, layout.records, record_fields)
    root_elements = files.select(
        "file_name", _extract_root_element(decompress(F.col("content"))).alias("text")
    )
    return root_elements.select("file_name", F.inline_outer(F.array(values)))


def explode_xml_documents(documents: DataFrame) -> DataFrame:
    """Explode well-formed documents from `parse_xml_documents` into one row per record, with the root's fields."""
    root_fields = documents.drop("file_name", "well_formed", "items").columns
    records = documents.where("well_formed").select(
        "*", F.posexplode("items").alias("index", "record")
    )
    return records.selectExpr(
        "file_name", "index + 1 AS record_pos", *root_fields, "record.*"
    )


def parse_json_documents(files: DataFrame) -> DataFrame:
    """Parse each JSON file into `file_name`, `n_replaced` and a variant `raw_data` column (null if invalid).

    Invalid UTF-8 bytes are replaced with U+FFFD and counted. A top-level array stays a single document
    unless it exceeds the variant size limit, in which case `json_text.parse_in_parts` splits it into rows.
    """
    decoded = files.select(
        "file_name", decode_utf8(decompress(F.col("content"))).alias("text")
    )
    files_with_counts = decoded.withColumn(
        "n_replaced", _count_occurrences(F.col("text"), REPLACEMENT_CHARACTER)
    )
    return files_with_counts.select(
        "file_name",
        "n_replaced",
        F.inline_outer(json_text.parse_in_parts(F.col("text"), "")),
    )


def _extract_root_element(content: Column) -> Column:
    """Return a well-formed document's root element as text, with comments removed and internal entities expanded.

    `from_xml` ignores content after the root element, the declared encoding and the DOCTYPE, so the
    standard library's parser handles those while the bytes are already in Python for decompression.
    """

    def extract_root(document: bytes) -> str | None:
        fragments, parser = [], expat.ParserCreate()
        parser.DefaultHandlerExpand, parser.EndDoctypeDeclHandler = (
            fragments.append,
            fragments.clear,
        )
        parser.XmlDeclHandler = parser.CommentHandler = (
            parser.ProcessingInstructionHandler
        ) = lambda *_: None
        try:
            parser.Parse(document, True)
        except (expat.ExpatError, LookupError, ValueError):
            return None
        return "".join(fragments).strip()

    @F.arrow_udf("string")
    def extract_root_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_root(document or b"") for document in documents.to_pylist()],
            pa.string(),
        )

    return extract_root_udf(content)


def _count_occurrences(text: Column, character: str) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(character))
    )
    return (removed_bytes / len(character.encode())).cast("bigint")
