"""Parse XML and JSON deliveries into their bronze format: raw XML records and parsed JSON documents.

Both parsers add a `readable` flag and emit at least one row per file, so that a load can be
reconciled against its input. `readable` is null for an XML file with no records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import Layout
from feedloom.functions import json_text, xml_text
from feedloom.functions.once import built_once, with_column_once
from feedloom.functions.text import ASCII_WHITE_SPACE


def parse_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse landed files into a `raw_data` column of XML records or JSON documents."""
    if layout.file_format == "xml":
        return with_readable_flag(split_xml(files, layout.records, layout.root))
    return parse_json_files(files, layout.records)


def rejects(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return quarantine rows for the files and records that `parse_files` could not read."""
    return (
        _xml_rejects(parsed)
        if layout.file_format == "xml"
        else _json_rejects(parsed, layout)
    )


@built_once
def xml_record_texts(tag: str) -> Column:
    """Split `content` into an array of XML record strings. A corrupt file yields a single null record."""
    content = F.col("content")
    return F.coalesce(xml_text.split_records(content, tag), F.array(content))


def split_xml(files: DataFrame, tag: str, root: str = "") -> DataFrame:
    """Explode `content` into one row per record, with a 1-based `record_pos`, the record text as `raw_data` and,
    if `root` is given, the enclosing `root_tag`."""
    records = files.select(
        "*",
        F.posexplode_outer(_extract_xml_records(tag, root)).alias(
            "record_pos", "record"
        ),
    )
    text = F.col("raw_data")
    trimmed = F.when(text.endswith(">"), text).otherwise(
        F.btrim(text, F.lit(ASCII_WHITE_SPACE))
    )
    records = records.select("*", "record.*").drop("content", "record")
    return records.withColumns(
        {"record_pos": F.col("record_pos") + 1, "raw_data": trimmed}
    )


def with_readable_flag(records: DataFrame) -> DataFrame:
    """Add a `readable` column to the output of `split_xml`, indicating whether each record is well-formed."""
    readable = F.when(
        F.col("record_pos").isNotNull(), xml_text.is_well_formed(F.col("raw_data"))
    )
    return with_column_once(records, "readable", readable)


def parse_json_files(files: DataFrame, path: str) -> DataFrame:
    """Strip banners and comments and parse JSON into `raw_data`: one row per file, or per `part` if oversized.

    `path` is the JSON path to the records. `content` is retained only on rows that are not `readable`.
    """
    parsed = files.select(
        *(name for name in files.columns if name != "content"),
        F.inline_outer(json_parts(path)),
    )
    return parsed.withColumn("readable", F.isnotnull("raw_data"))


def explode_json_elements(documents: DataFrame, layout: Layout) -> DataFrame:
    """Explode each document's records array into a variant `record` column, with file metadata and `record_pos`."""
    elements = json_text.get_typed_value(
        F.col("raw_data"), layout.records, "array<variant>"
    )
    records = documents.select(
        "file_name",
        "landed_at",
        "part",
        F.posexplode(elements).alias("index", "record"),
    )
    return records.withColumn("record_pos", F.coalesce("part", F.col("index") + 1))


@built_once
def json_parts(path: str) -> Column:
    """Parse `content` into an array of structs with `part`, `raw_data` and, if `raw_data` is null, `content`."""

    def with_content(part: Column) -> Column:
        content = F.when(
            part.raw_data.isNull(), F.coalesce(part.oversize_text, "content")
        )
        return part.withField("content", content).dropFields("oversize_text")

    return F.transform(
        json_text.parse_in_parts(
            json_text.strip_banners_and_comments(F.col("content")), path
        ),
        with_content,
    )


def _xml_rejects(parsed: DataFrame) -> DataFrame:
    is_corrupt = F.col("raw_data").isNull()
    return parsed.where(~F.col("readable")).select(
        F.lit("xml").alias("file_format"),
        "file_name",
        F.when(is_corrupt, 0)
        .otherwise(F.col("record_pos"))
        .cast("bigint")
        .alias("reject_pos"),
        F.when(is_corrupt, "damaged_file")
        .otherwise("malformed_record")
        .alias("reason"),
        F.col("raw_data").alias("raw_text"),
    )


def _json_rejects(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Return rejects for invalid files and for records in valid files that do not match the expected schema."""
    records_type = f"array<{json_text.build_struct_type({layout.items: 'variant'})}>"
    elements = json_text.get_typed_value(
        F.col("raw_data"), layout.records, records_type
    )
    items = F.col(json_text.quote_field_path("record", layout.items))
    items_not_array = (
        items.isNotNull()
        & ~F.is_variant_null(items)
        & json_text.get_typed_value(items, "", "array<variant>").isNull()
    )
    unreadable_reason = F.when(F.isnotnull("part"), "oversize_record").when(
        F.isnull("content"), "damaged_file"
    )
    reason = (
        F.when(~F.col("readable"), unreadable_reason.otherwise("invalid_document"))
        .when(F.isnotnull("index") & F.isnull("record"), "not_an_object")
        .when(items_not_array, "items_not_array")
    )
    exploded = F.posexplode_outer(elements).alias("index", "record")
    records = parsed.select("file_name", "part", "readable", "content", exploded)
    return records.where(reason.isNotNull()).select(
        F.lit("json").alias("file_format"),
        "file_name",
        F.coalesce("part", F.col("index") + 1, F.lit(0))
        .cast("bigint")
        .alias("reject_pos"),
        reason.alias("reason"),
        F.col("content").alias("raw_text"),
    )


@built_once
def _extract_xml_records(tag: str, root: str) -> Column:
    if not root:
        return F.arrays_zip(xml_record_texts(tag)).cast(
            "array<struct<raw_data: string>>"
        )
    entries = xml_text.split_records_with_roots(F.col("content"), tag, root)
    corrupt_placeholder = F.expr(
        "array(named_struct('raw_data', string(NULL), 'root_tag', string(NULL)))"
    )
    return F.coalesce(
        F.filter(entries, lambda entry: entry.raw_data.isNotNull()), corrupt_placeholder
    )
