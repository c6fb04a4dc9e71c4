"""Recover complete transactions from records and files that failed to load.

Truncated records are not recovered, because their missing values would be filled with defaults
that were never in the source data.
"""

import json
import re
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import Layout, TransactionFeed
from feedloom.functions import json_text
from feedloom.model import FACT_KEY, FACT_LINE, ITEM_LINEAGE
from feedloom.operators.joins import lookup
from feedloom.plans.transactions import FACT_FIELDS, deduplicate_items, line_items
from feedloom.sources.records import extract_records

_XML_TOKEN = re.compile(
    r"(?s)<!\[CDATA\[.*?\]\]>|<(/?)([^\s<>/?!]+)[^<>]*>|&(?!(?:amp|lt|gt|quot|apos|#\w+);)"
)


def salvage_items(
    rejects: DataFrame, documents: DataFrame, feed: TransactionFeed
) -> DataFrame:
    """Recover line items from a feed's quarantined `rejects` and its loaded `documents`."""
    layout = feed.layout.only(FACT_FIELDS)
    raw_rejects = rejects.where("raw_text IS NOT NULL").withColumn(
        "landed_at", F.lit(None).cast("timestamp_ntz")
    )
    if feed.file_format == "xml":
        position = F.col("reject_pos").cast("int")
        repaired = _repair_xml("raw_text")
        records = raw_rejects.select(
            "file_name",
            "landed_at",
            position.alias("record_pos"),
            repaired.alias("raw_data"),
        )
        return line_items(extract_records(records, layout), feed)
    parts = json_text.parse_in_parts(
        _extract_valid_records(
            json_text.strip_banners_and_comments(F.col("raw_text")), layout
        ),
        "",
    )
    arrays = (
        raw_rejects.where("reject_pos = 0")
        .select("file_name", "landed_at", F.inline_outer(parts))
        .drop("oversize_text")
    )
    records = extract_records(arrays, replace(layout, records=""))
    return line_items(records, feed).unionByName(
        line_items(_find_non_array_item_records(documents, layout), feed)
    )


def compare_with_fact(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Deduplicate recovered line items and set `is_missing` on those whose key is not in the fact table."""
    fact_keys = fact.select(*FACT_KEY, F.lit(True).alias("loaded"))
    joined = lookup(deduplicate_items(items), fact_keys, FACT_KEY)
    return joined.select(
        *FACT_LINE, *ITEM_LINEAGE, F.isnull("loaded").alias("is_missing")
    )


def _find_non_array_item_records(documents: DataFrame, layout: Layout) -> DataFrame:
    """Find JSON records whose items field is a single object, and wrap that object in an array."""
    item_fields = {
        name: f"{layout.items}.{path}" for name, path in layout.item_fields.items()
    }
    records = extract_records(
        documents,
        replace(layout, fields={**layout.fields, **item_fields}, item_fields={}),
    )
    with_item = records.dropna(how="all", subset=list(item_fields))
    return with_item.withColumn("items", F.array(F.struct(*item_fields))).drop(
        *item_fields
    )


def _repair_xml(column_name: str) -> Column:
    """Escape bare ampersands, and rewrite end tags that match no open element to close the innermost one."""

    def repair_record(text: str) -> str:
        tag_stack: list[str] = []

        def repair_token(token: re.Match) -> str:
            is_end_tag, name = token.groups()
            if not name:
                return "&amp;" if token[0] == "&" else token[0]
            if is_end_tag and tag_stack:
                innermost = tag_stack.pop()
                return token[0] if name in tag_stack else f"</{innermost}>"
            if not token[0].endswith("/>"):
                tag_stack.append(name)
            return token[0]

        return _XML_TOKEN.sub(repair_token, text)

    @F.arrow_udf("string")
    def repair_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(repair_record, texts.to_pylist()), pa.string())

    return repair_batch(column_name)


def _extract_valid_records(document: Column, layout: Layout) -> Column:
    """Return a JSON array string of the parseable records, with a null for each malformed section.

    After an error, parsing resumes at the next object with most of a record's keys, which rules out nested objects.
    """
    array_key = re.escape(layout.records.rpartition(".")[2])
    array_start = re.compile(
        rf'"{array_key}"\s*:\s*\[\s*' if layout.records else r"\[\s*"
    )
    separator = re.compile(r"\s*(?:,\s*|(\]))")
    record_keys = {
        path.partition(".")[0] for path in (*layout.fields.values(), layout.items)
    }

    def scan_document(text: str) -> str:
        records, errors = [], []

        def collect_keys(pairs: list[tuple]) -> set[str]:
            unique_keys = {key for key, _ in pairs}
            errors.append(len(unique_keys) < len(pairs))
            return unique_keys

        decoder = json.JSONDecoder(
            object_pairs_hook=collect_keys, parse_constant=errors.append
        )
        start = array_start.search(text)
        pos = start.end() if start else -1
        is_resyncing = False
        while pos >= 0:
            errors.clear()
            try:
                value, end = decoder.raw_decode(text, pos)
                is_record = not is_resyncing or 2 * len(value & record_keys) > len(
                    record_keys
                )
            except (ValueError, RecursionError):
                end, is_record = pos + 1, False
            if is_record or not is_resyncing:
                records.append(
                    text[pos:end] if is_record and not any(errors) else "null"
                )
            separator_match = separator.match(text, end) if is_record else None
            if separator_match and separator_match[1]:
                break
            pos = separator_match.end() if separator_match else text.find("{", end)
            is_resyncing = not separator_match
        return f"[{','.join(records)}]"

    @F.arrow_udf("string")
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan_document, texts.to_pylist()), pa.string())

    return scan_batch(document)
