"""Read lines and records from a landing area, covering both regular and bulk files.

A bulk file produces the same rows as it would if it were small enough to be read whole.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import Layout
from feedloom.functions.text import blank_to_null
from feedloom.sources import banner_csv, bulk_xml, documents
from feedloom.sources.landing import Landing
from feedloom.sources.lines import number_lines
from feedloom.sources.records import extract_records, read_records

Reader = Callable[[DataFrame], DataFrame]


def list_landed_files(landing: Landing, file_format: str) -> DataFrame:
    """Return one row of metadata per file, without its content."""
    return read_regular_and_bulk(
        landing, file_format, lambda files: files.drop("content"), lambda files: files
    )


def read_file_lines(landing: Landing, file_format: str) -> DataFrame:
    """Return `file_name`, 1-based `line_num` and `line_text` (null if empty) for each line."""
    lines = read_regular_and_bulk(
        landing,
        file_format,
        number_lines,
        partial(bulk_numbered_lines, landing, file_format),
    )
    return lines.select("file_name", "line_num", "line_text")


def read_csv_lines(landing: Landing, by_header: bool = False) -> DataFrame:
    """Parse regular and bulk CSV files, with the same output as `banner_csv.parse_files`."""
    return read_regular_and_bulk(
        landing,
        "csv",
        lambda files: banner_csv.parse_files(files, by_header),
        lambda files: read_bulk_csv_lines(landing, files, by_header),
    )


def read_parsed_documents(landing: Landing, layout: Layout) -> DataFrame:
    """Parse regular and bulk files, with the same output as `documents.parse_files`."""
    return read_regular_and_bulk(
        landing,
        layout.file_format,
        lambda files: documents.parse_files(files, layout),
        lambda files: documents.with_readable_flag(
            read_bulk_xml_records(landing, files, layout)
        ),
    )


def records(landing: Landing, layout: Layout) -> DataFrame:
    """Read all records for an XML or JSON layout, with the same output as `read_records`."""
    return read_regular_and_bulk(
        landing,
        layout.file_format,
        lambda files: read_records(files, layout),
        lambda files: extract_records(
            read_bulk_xml_records(landing, files, replace(layout, root="")), layout
        ),
    )


def bulk_numbered_lines(
    landing: Landing, file_format: str, files: DataFrame
) -> DataFrame:
    """Read the given bulk files as numbered lines, as in `read_file_lines`."""
    line_text = blank_to_null(F.regexp_replace("line_text", r"\r\z", ""))
    return landing.bulk_lines(file_format, files, "\n").withColumn(
        "line_text", line_text
    )


def read_bulk_csv_lines(
    landing: Landing, files: DataFrame, by_header: bool
) -> DataFrame:
    """Parse bulk files like `banner_csv.parse_files`, adding a placeholder row per file in case it has no lines."""
    lines = banner_csv.parse_bulk(landing.bulk_lines("csv", files, "\n"), by_header)
    return lines.unionByName(files, allowMissingColumns=True)


def read_bulk_xml_records(
    landing: Landing, files: DataFrame, layout: Layout
) -> DataFrame:
    """Split the given bulk files into records, with the same output as `documents.split_xml`."""
    if layout.file_format != "xml":
        raise ValueError(
            "A JSON file cannot be cut without being read from its start. Put it under json/."
        )
    chunks = landing.bulk_lines("xml", files, bulk_xml.record_separator(layout.records))
    xml_records = bulk_xml.split_xml_chunks(chunks, layout.records, layout.root)
    files_without_records = files.join(
        xml_records.where("record_pos = 1"), "file_name", "left_anti"
    )
    return xml_records.unionByName(files_without_records, allowMissingColumns=True)


def read_regular_and_bulk(
    landing: Landing, file_format: str, regular_reader: Reader, bulk_reader: Reader
) -> DataFrame:
    """Apply `regular_reader` to regular files and `bulk_reader` to any bulk file listing, then union the results."""
    rows = regular_reader(landing.ordinary_files(file_format))
    bulk_files = landing.bulk_files(file_format)
    return (
        rows
        if bulk_files is None
        else rows.union(bulk_reader(bulk_files).select(rows.columns))
    )
