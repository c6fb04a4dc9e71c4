"""Test that oversized, deeply nested and partially corrupt documents are parsed to the end."""

import json
from functools import reduce

import pytest
from pyspark.sql import functions as F

from feedloom.functions.json_text import parse_in_parts
from feedloom.plans import jobs
from feedloom.quality.jobs import (
    json_schema_drift,
    rescue_json_extras,
    rescue_xml_extras,
    xml_schema_drift,
)
from feedloom.recovery.jobs import salvage_line_items
from feedloom.sources.jobs import read_json
from feedloom.steps.nested import parse_json_column
from tests.compare import assert_same_rows, get_final_plan
from tests.deliveries import (
    at,
    json_file,
    json_record,
    write_landing_tables,
    xml_file,
    xml_record,
)

# Exceeds the JSON parser's maximum string length.
HUGE_TEXT = "x" * 20_000_001


def test_json_exceeding_parser_limits_rejects_only_oversized_record(
    spark, tmp_path, warehouse
):
    records = [
        json_record("T-1", customer='"],{'),
        {**json_record("T-2"), "scan": HUGE_TEXT},
        None,
        json_record("T-4"),
    ]
    upload = ("json/1", at("2024-01-01"), json.dumps(records).encode())
    landing_dir = write_landing_tables(
        tmp_path,
        {
            "json_files": [json_file("1", "2024-01-01", *records)],
            "plain_uploads": [upload],
        },
    )

    (file,) = jobs.ingest_json(spark, landing_dir, warehouse.root).collect()

    assert (file.valid, file.client, file.n_transactions) == (True, "ClientC", 4)
    assert json.loads(file.raw_data) == {
        "client": "ClientC",
        "batchTimestamp": "2024-01-01",
        "transactions": records,
    }
    rejects_df = warehouse.quarantine.read().select("reject_pos", "reason")
    assert_same_rows(rejects_df, [(2, "oversize_record"), (3, "not_an_object")])
    items_df = jobs.flatten_deliveries(spark, warehouse.root).select(
        "record_pos", "transaction_id", "client"
    )
    assert_same_rows(items_df, [(1, "T-1", "ClientC"), (4, "T-4", "ClientC")])
    assert_same_rows(parse_json_column(spark, landing_dir), [("json/1", True)])
    assert_same_rows(
        read_json(spark, landing_dir),
        [("json/1", True, 0, 4, "T-1", "T-4", " Bo Lind Jr")],
    )


@pytest.mark.parametrize(
    "ending", ["", "] junk", ",]", ",,1]", ', {"a": 1, "a": 2}]', ", {]"]
)
def test_malformed_oversized_document_is_invalid(spark, ending):
    # Intentionally malformed JSON.
    json_col = F.concat(
        F.lit('["'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit('"' + ending)
    )
    parts_df = spark.range(len(HUGE_TEXT), len(HUGE_TEXT) + 1).select(
        F.inline(parse_in_parts(json_col, ""))
    )
    assert_same_rows(parts_df, [(None, None, None)])


def test_salvage_continues_after_corrupt_record(spark, tmp_path):
    *metadata, text = json_file(
        "1", "2024-01-01", *(json_record(f"T-{i}") for i in range(1, 6))
    )
    # Intentionally corrupt two of the records.
    corrupt_text = text.replace('"T-2"', "T-2").replace('"T-4"', '"T-4')
    salvaged_df = salvage_line_items(
        spark,
        write_landing_tables(tmp_path, {"json_files": [(*metadata, corrupt_text)]}),
    )
    assert_same_rows(
        salvaged_df.select("transaction_id", "record_pos"),
        [("T-1", 1), ("T-3", 3), ("T-5", 5)],
    )


def test_xml_traversal_handles_any_element_name_accepted_by_loader(spark, tmp_path):
    extra = """<Shop𠮷 a='>'>x</Shop𠮷><After>a &amp; &#x62;<![CDATA[></c>]]></After><After b="/"/>"""
    landing_dir = write_landing_tables(
        tmp_path,
        {
            "xml_files": [
                xml_file("1", "2024-01-01", xml_record(extra=extra), xml_record())
            ]
        },
    )

    expected_leaves = [
        (1, "Shop𠮷", 1, "x"),
        (1, "After", 1, "a & b></c>"),
        (1, "After", 2, None),
    ]
    assert_same_rows(
        rescue_xml_extras(spark, landing_dir).drop("file_name"), expected_leaves
    )
    paths_df = (
        xml_schema_drift(spark, landing_dir)
        .where("n_records = 1")
        .selectExpr("substr(path, 13)", "n_occurrences")
    )
    assert_same_rows(
        paths_df, [("Shop𠮷", 1), ("Shop𠮷/@a", 1), ("After", 2), ("After/@b", 1)]
    )


def test_json_traversal_handles_deep_nesting_without_python_udfs(spark, tmp_path):
    record = reduce(lambda acc, _: {"a": [acc]}, range(100), True)
    landing_dir = write_landing_tables(
        tmp_path, {"json_files": [json_file("1", "2024-01-01", record)]}
    )
    paths_df = json_schema_drift(spark, landing_dir)
    extras_df = rescue_json_extras(spark, landing_dir)

    assert paths_df.count() == 200
    assert_same_rows(
        extras_df.select("path", "leaf_text"), [(".".join(["a[]"] * 100), "true")]
    )
    assert not any(
        keyword in get_final_plan(df)
        for df in (paths_df, extras_df)
        for keyword in ("Python", "Arrow")
    )
