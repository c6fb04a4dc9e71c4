"""Integration tests for load jobs: landing directories, reruns, failure recovery and incremental loads."""

import datetime
import gzip
import itertools
import json
import random
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedloom.errors import DataQualityError
from feedloom.feeds import A_CUSTOMERS, A_ORDERS, C_TRANSACTIONS, CSV_FEEDS
from feedloom.model import FACT_TRANSACTIONS
from feedloom.plans import jobs, medallion
from feedloom.quality.jobs import (
    csv_header_drift,
    duplicate_files,
    infer_missing_customers,
    load_balance,
    orphan_keys,
    sender_scorecard,
)
from feedloom.runtime import run_concurrently
from feedloom.sources.jobs import file_lineage
from feedloom.sources.landing import Landing
from feedloom.steps.reading import add_audit_timestamp, create_layers
from feedloom.storage.warehouse import Warehouse
from tests import awkward
from tests.compare import (
    AUDIT_COLUMNS,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    get_final_plan,
)
from tests.deliveries import (
    at,
    csv_file,
    write_landing_file,
    json_file,
    json_record,
    write_landing_tables,
    raw_rows,
    xml_file,
    xml_record,
)
from tests.stops import Stopped, stop_at_write


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_fact_rows_are_cleaned_and_deduplicated(spark, tmp_path):
    xml_files = [
        xml_file(
            "1.xml",
            "2024-03-01",
            xml_record(
                items=[("007", "-2.5", "-1.005")], total="-30", date="", order=None
            ),
        ),
        xml_file(
            "0.xml",
            "2024-03-02",
            xml_record(items=[("007", "1", "1")], total="29.99"),
            xml_record(None),
        ),
    ]
    json_files = [
        json_file(
            "1.json",
            "2024-03-01",
            json_record(None, [(None, "x", 2)], None, date="soon", customer=None),
        ),
    ]

    fact_df = jobs.fact_transactions(
        spark,
        write_landing_tables(
            tmp_path, {"xml_files": xml_files, "json_files": json_files}
        ),
    )

    from_xml = (
        "T-1",
        "UNKNOWN_ORD",
        "A-1",
        "007",
        datetime.date(1900, 1, 1),
        3,
        Decimal("1.01"),
        30,
        "USD",
        "Card",
    )
    from_json = (
        None,
        "O-1",
        "UNKNOWN_CUST",
        None,
        None,
        None,
        2,
        None,
        "USD",
        "Wallet",
    )
    expected = [
        (*from_xml, "COMPLETED", "CLIENT_A_XML"),
        (*from_json, "COMPLETED", "CLIENT_C_JSON"),
    ]
    assert_same_rows(fact_df.drop("processed_at"), expected)


def test_loading_plain_and_gzip_files_matches_loading_landing_tables(
    spark, tmp_path, awkward_dir, warehouse
):
    landing_dir = tmp_path / "landing"
    tables = awkward.tables()
    compress_flags = itertools.cycle([True, False])
    for name, _, landed_at, content in (
        *tables["csv_files"],
        *tables["xml_files"],
        *tables["json_files"],
    ):
        write_landing_file(landing_dir, name, content, landed_at, next(compress_flags))
    for feed in CSV_FEEDS:
        (landing_dir / f"{feed.table}.parquet").symlink_to(
            Path(awkward_dir) / f"{feed.table}.parquet"
        )
    mtimes_before = get_file_mtimes(landing_dir)

    totals_df = jobs.medallion_full_load(spark, str(landing_dir), warehouse.root)

    assert_matches_sql(totals_df, awkward_dir, "medallion_full_load")
    assert_matches_sql(
        warehouse.fact.read().select(*FACT_TRANSACTIONS), awkward_dir, "fact_lines"
    )
    assert_matches_sql(warehouse.quarantine.read(), awkward_dir, "load_rejects")
    assert warehouse.ledger.read().count() == sum(
        len(tables[f"{file_format}_files"]) for file_format in ("csv", "xml", "json")
    )
    assert get_file_mtimes(landing_dir) == mtimes_before


def test_corrupt_gzip_files_are_quarantined(spark, tmp_path, warehouse):
    names = ["csv/client_a_orders/1.csv.gz", "xml/1.xml.gz", "json/1.json.gz"]
    for name in names:
        # Deliberately truncate the gzip stream.
        write_landing_file(tmp_path / "landing", name, gzip.compress(b"some text")[:-5])

    jobs.medallion_full_load(spark, str(tmp_path / "landing"), warehouse.root)

    rejects_df = warehouse.quarantine.read().select("file_name", "reason")
    assert_same_rows(rejects_df, [(name, "damaged_file") for name in names])


def test_bulk_file_line_numbers_are_preserved_across_splits(
    spark, tmp_path, warehouse, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [
        '"broken' if line_num == 250 else f"O-{line_num},a\rb"
        for line_num in range(3, 500)
    ]
    write_landing_file(
        tmp_path / "landing",
        "bulk_csv/client_a_orders/dump.csv",
        "\r\n".join(["banner", "header", *lines]),
    )

    for _ in range(2):
        jobs.medallion_incremental_load(
            spark, str(tmp_path / "landing"), warehouse.root
        )

    loaded_df = (
        warehouse.raw_rows(A_ORDERS)
        .read()
        .select("order_id", "customer_id", "line_num")
    )
    assert_same_rows(
        loaded_df,
        [
            (f"O-{line_num}", "a\rb", line_num)
            for line_num in range(3, 500)
            if line_num != 250
        ],
    )
    rejects_df = warehouse.quarantine.read().select("file_name", "reject_pos")
    assert_same_rows(rejects_df, [("bulk_csv/client_a_orders/dump.csv", 250)])


def test_bulk_reads_match_whole_file_reads(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng, tables = random.Random(4), awkward.tables()
    fragments = [
        xml_record(),
        xml_record()[:70],
        "<Transaction a='1'/>",
        "<!-- ",
        " -->",
        "<!-- note -->",
        "\r\n \r\n",
    ]
    fragments += [
        "<SalesData client='one'>",
        '<SalesData client="two">',
        xml_record(extra="<!-- <Transaction> -->"),
    ]
    files = {
        name: content
        for name, *_, content in (*tables["xml_files"], *tables["csv_files"][:6])
    }
    files |= {
        f"xml/mixed-{i}.xml.gz": "".join(rng.choices(fragments, k=25)) for i in range(8)
    }
    files["xml/long.xml"] = "".join(rng.choices(fragments, k=120))
    for name, content in files.items():
        for path in (f"whole/{name}", f"cut/bulk_{name}"):
            write_landing_file(
                tmp_path, path, content, at("2024-11-01"), compress=name.endswith(".gz")
            )

    def assert_same_output(job) -> None:
        whole_file_df, bulk_df = (
            job(spark, str(tmp_path / folder)).drop(*AUDIT_COLUMNS)
            for folder in ("whole", "cut")
        )
        if "file_name" in bulk_df.columns:
            bulk_df = bulk_df.withColumn(
                "file_name", F.regexp_replace("file_name", "^bulk_", "")
            )
        assert_same_rows(bulk_df, whole_file_df)

    load_jobs = (
        jobs.ingest_xml,
        jobs.load_csv_by_header,
        jobs.load_rejects,
        jobs.flatten_deliveries,
    )
    fact_jobs = (
        jobs.fact_from_xml,
        jobs.fact_transactions,
        jobs.merge_facts,
        jobs.reload_source,
    )
    run_concurrently(
        spark,
        [
            partial(assert_same_output, job)
            for job in (*load_jobs, *fact_jobs, file_lineage, load_balance)
        ],
    )
    with pytest.raises(ValueError, match="bulk_xml"):
        Landing(spark, str(tmp_path / "cut")).files("xml")


def test_header_drift_is_consistent_for_bulk_and_whole_files(spark, tmp_path):
    files = {name: content for name, *_, content in awkward.tables()["csv_files"]}
    files |= {
        "csv/client_a_orders/nothing.csv": "",
        "csv/client_a_orders/banner-only.csv": "----- END",
    }
    for name, content in files.items():
        for path in (name, f"bulk_{name}"):
            write_landing_file(tmp_path, path, content or "")

    drift_by_file = {
        row.file_name: (row.feed, *row[2:])
        for row in csv_header_drift(spark, str(tmp_path)).collect()
    }
    whole_file_drift = {
        name: row for name, row in drift_by_file.items() if name in files
    }
    assert drift_by_file == whole_file_drift | {
        f"bulk_{name}": row for name, row in whole_file_drift.items()
    }
    assert len({verdict for _, verdict, *_ in whole_file_drift.values()}) > 2


def test_detects_duplicates_across_whole_and_bulk_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [f"<Line>{i}</Line>" for i in range(300)]
    files = {
        "xml/first.xml": "\n".join(lines),
        "bulk_xml/framed.xml": "\r\n".join(
            ["----- START", *lines[:9], "", "  ", *lines[9:], "----- END", ""]
        ),
        "bulk_xml/swapped.xml": "\n".join([lines[1], lines[0], *lines[2:]]),
        "bulk_xml/longer.xml": "\n".join([*lines, "twice", "twice"]),
        "xml/longer.xml": "\n".join([*lines, "twice", "twice", ""]),
        "xml/blank.xml": " \n",
        "bulk_xml/blank.xml": " \n",
    }
    for day, (name, content) in enumerate(files.items(), start=1):
        write_landing_file(tmp_path, name, content, at(f"2024-01-0{day}"))

    duplicates_df = duplicate_files(spark, str(tmp_path)).select(
        "file_name", "original_file_name", "delay_seconds"
    )
    expected = [
        ("bulk_xml/framed.xml", "xml/first.xml", 86_400),
        ("xml/longer.xml", "bulk_xml/longer.xml", 86_400),
    ]
    assert_same_rows(duplicates_df, expected)


@pytest.mark.parametrize(
    "table", ["raw_client_c_orders", "ledger/xml", "CLIENT_C_JSON"]
)
@pytest.mark.parametrize(
    "load", [jobs.medallion_full_load, jobs.medallion_incremental_load]
)
def test_interrupted_load_can_be_rerun(spark, awkward_dir, warehouse, load, table):
    with stop_at_write(table), pytest.raises(Stopped):
        load(spark, awkward_dir, warehouse.root)

    assert_matches_sql(
        load(spark, awkward_dir, warehouse.root), awkward_dir, "medallion_full_load"
    )
    assert_matches_sql(warehouse.quarantine.read(), awkward_dir, "load_rejects")


def test_incremental_load_matches_full_load(spark, tmp_path, awkward_dir, warehouse):
    tables = awkward.tables()
    second_batch = {
        name: rows[::2] for name, rows in tables.items() if name.endswith("_files")
    }
    landing_dir = write_landing_tables(
        tmp_path / "landing",
        {**tables, **{name: tables[name][1::2] for name in second_batch}},
    )
    jobs.medallion_full_load(spark, landing_dir, warehouse.root)
    write_landing_tables(tmp_path / "landing", second_batch)

    totals_df = jobs.medallion_incremental_load(spark, landing_dir, warehouse.root)

    assert_matches_sql(totals_df, awkward_dir, "medallion_full_load")
    assert_matches_sql(
        warehouse.fact.read().select(*FACT_TRANSACTIONS), awkward_dir, "fact_lines"
    )
    warehouse.compact()
    assert "Exchange" not in get_final_plan(warehouse.fact.read())
    assert_matches_sql(
        warehouse.fact.read().select(*FACT_TRANSACTIONS), awkward_dir, "fact_lines"
    )


def test_preparsed_rows_are_ingested_once_regardless_of_arrival_time(
    spark, tmp_path, warehouse
):
    def build_preparsed_batch(file_name: str, *keys: str) -> dict:
        return {
            A_CUSTOMERS.table: raw_rows(
                file_name, "2024-01-01", *((key, *[None] * 6) for key in keys)
            )
            * 2
        }

    customer_file = csv_file(A_CUSTOMERS, "2.csv", "2025-01-01", "from-file", "A-3")
    landing_dir = write_landing_tables(
        tmp_path / "landing",
        {"csv_files": [customer_file], **build_preparsed_batch("1.csv", "A-1", "A-2")},
    )
    create_layers(spark, landing_dir, warehouse.root)
    for batch in (
        {},
        build_preparsed_batch("3.csv", "A-4"),
        build_preparsed_batch(customer_file[0], "A-5"),
    ):
        totals_df = jobs.medallion_incremental_load(
            spark, write_landing_tables(tmp_path / "landing", batch), warehouse.root
        )

    expected = [(f"A-{i}",) for i in range(1, 6)]
    assert_same_rows(
        spark.sql("SELECT customer_id FROM bronze.raw_client_a_customers"), expected
    )
    assert_same_rows(
        spark.sql("SELECT customer_key FROM silver.dim_customers"), expected
    )
    assert_matches_sql(totals_df, landing_dir, "medallion_full_load")
    mtimes_before = get_file_mtimes(warehouse.root)
    assert_same_rows(
        jobs.medallion_incremental_load(spark, landing_dir, warehouse.root), totals_df
    )
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_empty_landing_file_keeps_its_arrival_time(spark, tmp_path):
    write_landing_file(tmp_path, "xml/sender=1/empty.xml", "", at("2024-01-01"))
    write_landing_file(
        tmp_path, "xml/sender=1/full.xml", xml_record(), at("2024-01-05")
    )
    assert [
        row.in_first_run
        for row in jobs.resume_file_load(spark, str(tmp_path)).collect()
    ] == [True, True]
    assert (
        sender_scorecard(spark, str(tmp_path)).first().longest_silence_seconds
        == 4 * 24 * 3600
    )


def test_files_arriving_between_failure_and_restart_are_loaded_once(
    spark, tmp_path, warehouse
):
    landing_dir = write_landing_tables(
        tmp_path / "landing",
        {"csv_files": [csv_file(A_ORDERS, "2.csv", "2025-01-02", "O-2")]},
    )
    with stop_at_write("ledger"), pytest.raises(Stopped):
        jobs.load_bronze_csv(spark, landing_dir, warehouse.root)
    write_landing_tables(
        tmp_path / "landing",
        {"csv_files": [csv_file(A_ORDERS, "1.csv", "2025-01-01", "O-1")]},
    )

    assert_same_rows(
        jobs.load_bronze_csv(spark, landing_dir, warehouse.root).select("c1"),
        [("O-1",), ("O-2",)],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.ingest_xml,
        jobs.ingest_json,
        jobs.dim_customers,
        jobs.dim_products,
        jobs.silver_orders,
        jobs.fact_from_json,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job):
    assert to_multiset(job(spark, awkward_dir, warehouse.root)) == to_multiset(
        job(spark, awkward_dir, warehouse.root)
    )


def test_bronze_preserves_unknown_json_fields_and_numeric_precision(spark, tmp_path):
    text = '{"link": "https://shop.example/a", "deep": [{"n": 12345678901234567.125}, null], "é": "\\u00e9"}'
    landing_dir = write_landing_tables(
        tmp_path, {"json_files": [("json/1", 1, at("2024-01-01"), text + " // note")]}
    )
    stored_json = jobs.ingest_json(spark, landing_dir).first().raw_data
    assert json.loads(stored_json, parse_float=Decimal) == json.loads(
        text, parse_float=Decimal
    )


@pytest.mark.parametrize("load", [jobs.fact_transactions, jobs.medallion_full_load])
def test_strict_load_fails_before_writing_fact_table(spark, tmp_path, warehouse, load):
    landing_dir = write_landing_tables(
        tmp_path / "landing",
        {"xml_files": [xml_file("1.xml", "2024-03-01", xml_record(total="-1.005"))]},
    )
    load(spark, landing_dir, warehouse.root, strict=True)
    mtimes_before = get_file_mtimes(warehouse.fact.path)
    write_landing_tables(
        tmp_path / "landing",
        {"json_files": [json_file("1.json", "2024-03-01", json_record(total="12,50"))]},
    )

    with pytest.raises(
        DataQualityError, match="total_amount is not_a_number in json/1.json"
    ):
        load(spark, landing_dir, warehouse.root, strict=True)

    assert get_file_mtimes(warehouse.fact.path) == mtimes_before


def test_source_reload_is_atomic_and_leaves_other_source_unchanged(
    spark, awkward_dir, warehouse
):
    initial_rows = to_multiset(
        jobs.fact_transactions(spark, awkward_dir, warehouse.root)
    )
    client_c_partition = warehouse.fact.part(C_TRANSACTIONS.client_source)
    mtimes_before = get_file_mtimes(client_c_partition.path)
    with stop_at_write("CLIENT_A_XML"), pytest.raises(Stopped):
        jobs.reload_source(spark, awkward_dir, warehouse.root)
    assert to_multiset(warehouse.fact.read().select(*FACT_TRANSACTIONS)) == initial_rows

    reloaded_df = jobs.reload_source(spark, awkward_dir, warehouse.root)
    processed_at_by_source = dict(
        reloaded_df.select("client_source", "processed_at").collect()
    )

    assert (
        processed_at_by_source["CLIENT_A_XML"] > processed_at_by_source["CLIENT_C_JSON"]
    )
    assert get_file_mtimes(client_c_partition.path) == mtimes_before


def test_interrupted_merge_resumes_after_last_completed_month(
    spark, awkward_dir, warehouse
):
    with stop_at_write("2024-12"), pytest.raises(Stopped):
        jobs.merge_facts(spark, awkward_dir, warehouse.root)

    merged_df = jobs.merge_facts(spark, awkward_dir, warehouse.root)

    assert_matches_sql(merged_df, awkward_dir, "merge_facts")
    assert len(list(Path(warehouse.fact.path).glob("*/*-2024-10-*"))) == 1


def test_customer_merge_is_atomic_and_idempotent(spark, awkward_dir, warehouse):
    with stop_at_write("full-merge"), pytest.raises(Stopped):
        jobs.merge_customers(spark, awkward_dir, warehouse.root)
    assert_matches_sql(warehouse.dim_customers.read(), awkward_dir, "dim_customers")

    merged_df = jobs.merge_customers(spark, awkward_dir, warehouse.root)
    rerun_df = jobs.merge_customers(spark, awkward_dir, warehouse.root)

    assert_same_rows(
        rerun_df,
        merged_df.replace(["inserted", "updated"], "unchanged", "merge_action"),
    )


def test_inferred_customers_are_inserted_once_and_resolve_orphan_keys(
    spark, awkward_dir, warehouse
):
    jobs.fact_transactions(spark, awkward_dir, warehouse.root)
    customers_before = to_multiset(
        jobs.dim_customers(spark, awkward_dir, warehouse.root)
    )

    inserted_counts = [
        infer_missing_customers(spark, awkward_dir, warehouse.root).count()
        for _ in range(2)
    ]

    customers_after = to_multiset(warehouse.dim_customers.read())
    assert customers_before < customers_after and inserted_counts == [
        len(customers_after) - len(customers_before),
        0,
    ]
    assert (
        orphan_keys(spark, warehouse.root).where("relation = 'fact_customer'").isEmpty()
    )


def test_warehouse_without_silver_falls_back_to_bronze(spark, awkward_dir, warehouse):
    medallion.load_bronze(
        Landing(spark, awkward_dir).before(datetime.date(2025, 1, 1)), warehouse
    )
    assert_matches_sql(orphan_keys(spark, warehouse.root), awkward_dir, "orphan_keys")


def test_customers_are_read_from_files_when_no_preparsed_rows_exist(spark, tmp_path):
    name, _, landed_at, content = csv_file(
        A_CUSTOMERS, "1.CSV", "2025-01-01", "A-1,Ana,Vidal,,,Web,y <-- new"
    )
    write_landing_file(tmp_path, name, content, landed_at)
    expected = ("A-1", "Ana", "Vidal", None, "STANDARD", True, "CLIENT_A_CSV")
    assert_same_rows(jobs.dim_customers(spark, str(tmp_path)), [expected])


def test_written_rows_have_ingestion_timestamp(spark, awkward_dir):
    started_at = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    (ingested_at,) = {
        row.ingested_at for row in add_audit_timestamp(spark, awkward_dir).collect()
    }
    assert (
        started_at
        <= ingested_at
        <= datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    )


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse(spark).root
