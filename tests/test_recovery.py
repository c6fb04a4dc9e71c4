"""Round-trip recovery tests: corrupt valid input and check that the original data is recovered."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedloom.feeds import A_CUSTOMERS, A_PRODUCTS, CSV_FEEDS
from feedloom.model import FACT_LINE
from feedloom.plans.dataset import open_dataset
from feedloom.plans.jobs import medallion_full_load
from feedloom.recovery import jobs
from tests.compare import assert_same_rows
from tests.deliveries import (
    json_file,
    json_record,
    write_landing_tables,
    raw_rows,
    xml_file,
    xml_record,
)


@pytest.mark.parametrize("is_loaded", [False, True])
def test_salvages_complete_records_and_skips_truncated_records(
    spark, tmp_path, warehouse, is_loaded
):
    xml_records = [
        xml_record(
            "T-1",
            customer="Ana &amp; Bo",
            order="<![CDATA[a & </b>]]>",
            extra="<Empty/>",
        ),
        xml_record("T-2", [("S-1", "1", "2"), ("S-2", "3", "4")]),
        xml_record("T-3"),
    ]
    json_records = [json_record(f"T-{i}", customer='a "],{" // b') for i in range(1, 7)]
    valid_tables = {
        "xml_files": [xml_file("1.xml", "2024-03-01", *xml_records)],
        "json_files": [json_file("1.json", "2024-03-01", *json_records[:4])],
    }
    repairable_xml = [
        xml_records[0].replace("&amp;", "&"),
        xml_records[1].replace("</Order>", "</Ordr>"),
        xml_records[2].replace("</SKU>", "</sku>"),
    ]
    unrecoverable_xml = [
        xml_record("T-4").replace("</Items>", ""),
        xml_record("T-5").partition("<Payment>")[0],
    ]
    *truncated_metadata, full_text = json_file(
        "cut.json", "2024-03-01", json_records[0], json_records[1], json_records[4]
    )
    *duplicate_key_metadata, text = json_file(
        "repeat.json", "2024-03-01", json_records[5], json_records[2]
    )
    corrupt_tables = {
        "xml_files": [
            xml_file(
                "1.xml",
                "2024-03-01",
                *repairable_xml,
                *unrecoverable_xml,
                xml_records[2],
            )
        ],
        "json_files": [
            (*truncated_metadata, full_text[: full_text.rindex('"payment"')]),
            (
                *duplicate_key_metadata,
                text.replace('"total"', '"total": 1, "total"', 1),
            ),
            json_file(
                "lone.json",
                "2024-03-01",
                {**json_records[3], "items": json_records[3]["items"][0]},
            ),
            (
                "json/other.json",
                1,
                truncated_metadata[2],
                json.dumps({"transactions": 5})[:-1],
            ),
        ],
    }
    data_dir = write_landing_tables(tmp_path / "damaged", corrupt_tables)
    if is_loaded:
        medallion_full_load(spark, data_dir, warehouse.root)

    salvaged_df = jobs.salvage_line_items(
        spark, warehouse.root if is_loaded else data_dir
    )

    expected_df = open_dataset(
        spark, write_landing_tables(tmp_path / "sound", valid_tables)
    ).fact()
    assert_same_rows(salvaged_df.select(*FACT_LINE), expected_df.select(*FACT_LINE))
    assert_same_rows(
        salvaged_df.where("NOT is_missing").select("file_name", "record_pos"),
        [("xml/1.xml", 3)],
    )


def test_detects_column_shifts_caused_by_missing_fields(
    spark, tmp_path, large_sample_dir
):
    rng = random.Random(2)
    tables = {}
    expected_shifts = set()
    for feed in CSV_FEEDS:
        source_rows = pq.read_table(
            Path(large_sample_dir) / f"{feed.table}.parquet"
        ).to_pylist()
        rows = [
            list(row)
            for row in dict.fromkeys(tuple(row.values()) for row in source_rows)
            if None not in row
        ]
        for row in rng.sample(rows, 100):
            dropped_index = rng.randrange(1, len(feed.columns))
            del row[dropped_index]
            row.insert(len(feed.columns) - 1, None)
            shifted_fields = zip(row[dropped_index:], feed.columns[dropped_index + 1 :])
            expected_shifts |= {
                (feed.table, row[-3], row[-2], name)
                for value, name in shifted_fields
                if value.strip()
            }
        tables[feed.table] = rows

    misaligned_df = jobs.realign_short_rows(
        spark, write_landing_tables(tmp_path, tables)
    )

    detected_shifts = set(
        map(
            tuple,
            misaligned_df.select(
                "table_name", "file_name", "line_num", "belongs_in"
            ).collect(),
        )
    )
    assert len(detected_shifts & expected_shifts) >= 0.97 * len(
        detected_shifts
    ) and len(detected_shifts & expected_shifts) >= 0.95 * len(expected_shifts)


@pytest.mark.parametrize("job", [jobs.salvage_line_items, jobs.realign_short_rows])
def test_empty_input_produces_no_repairs(spark, tmp_path, job):
    assert job(spark, write_landing_tables(tmp_path, {})).isEmpty()


def test_isolated_outliers_are_not_reported_as_column_shifts(spark, awkward_dir):
    assert jobs.realign_short_rows(spark, awkward_dir).isEmpty()


def test_suggests_repairs_only_for_unambiguous_values(spark, tmp_path):
    total_repairs = {
        "12,5": "12.50",
        "-1.234,56": "-1234.56",
        "1,234.5": "1234.50",
        "$4": "4.00",
        "7.1 €": "7.10",
        " 3": "3.00",
    }
    date_repairs = {
        "01.03.2024": "2024-03-01",
        "2024/03/02": "2024-03-02",
        "2024-03-03T10:00:00Z": "2024-03-03",
    }
    records = [
        json_record(total=total)
        for total in [*total_repairs, "1,234", "$999999999", "n/a"]
    ]
    records += [
        json_record(date=date)
        for date in [*date_repairs, "01/03/2024", "30.02.2024", "soon"]
    ]
    landing_dir = write_landing_tables(
        tmp_path, {"json_files": [json_file("1.json", "2024-03-01", *records)]}
    )

    suggestions_df = jobs.suggest_value_repairs(spark, landing_dir)

    assert_same_rows(
        suggestions_df.select("delivered", "suggested"),
        (total_repairs | date_repairs).items(),
    )


def test_suggests_key_repair_only_when_exactly_one_known_key_matches(spark, tmp_path):
    customers = raw_rows(
        "1.csv", "2024-01-01", *((key, *[None] * 6) for key in ("A-10", "A-2", "a2"))
    )
    products = raw_rows("2.csv", "2024-01-01", ("007", *[None] * 5), ("?", *[None] * 5))
    records = [
        json_record("T-1", [(7, 1, 1), ("!", 1, 1), ("70", 1, 1)], customer=" a 010"),
        json_record("T-2", [("007", 1, 1)], customer="A_2"),
    ]
    files = [json_file("1.json", "2024-03-01", *records)]
    landing_dir = write_landing_tables(
        tmp_path,
        {A_CUSTOMERS.table: customers, A_PRODUCTS.table: products, "json_files": files},
    )

    suggestions_df = jobs.suggest_key_repairs(spark, landing_dir).select(
        "missing_key", "suggested_key", "n_rows"
    )

    assert_same_rows(suggestions_df, [("7", "007", 1), (" a 010", "A-10", 3)])
