"""Tests for the CLI, run in-process against the shared test SparkSession."""

import pytest

from feedloom.catalog import JOBS
from feedloom.cli import main
from feedloom.sources.landing import Landing
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows
from tests.deliveries import at, write_landing_file


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_stream_then_report_then_query(spark, awkward_dir, warehouse, tmp_path, capsys):
    report_dir = str(tmp_path / "report")

    assert main(["stream", "fact_load", awkward_dir, warehouse.root]) == 0
    assert main(["compact", warehouse.root]) == 0
    assert main(["sql", warehouse.root, "SELECT min(reason) FROM quarantine"]) == 0
    assert "invalid_document" in capsys.readouterr().out
    assert main(["run", "daily_revenue", warehouse.root, "--save", report_dir]) == 0
    assert (
        main(
            ["sql", warehouse.root, "SELECT max(client_source) FROM fact_transactions"]
        )
        == 0
    )

    assert_matches_sql(spark.read.parquet(report_dir), awkward_dir, "daily_revenue")
    assert "CLIENT_C_JSON" in capsys.readouterr().out


def test_pack_copies_each_file_once_and_preserves_timestamp(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    packed_dir = str(tmp_path / "packed")
    files = awkward.tables()["xml_files"]
    for batch in (files[::2], files[1::2]):
        for name, _, landed_at, content in batch:
            write_landing_file(landing_dir, name, content, landed_at, compress=True)
        assert main(["pack", "xml", str(landing_dir), packed_dir]) == 0

    packed_df = Landing(spark, packed_dir).files("xml").drop("sender_id")
    expected = [
        (name, at(timestamp.isoformat(timespec="milliseconds")), content)
        for name, _, timestamp, content in files
    ]
    assert_same_rows(packed_df, expected)
    write_landing_file(tmp_path / "packed", "xml/stray.xml", "")
    assert main(["run", "ingest_xml", packed_dir]) == 1


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run fact_transactions {data} --strict", "Strict load stopped"),
        ("run daily_revenue {data} --strict", "does not take --strict"),
        ("run reload_source {data} --source CLIENT_Z", "Unknown source"),
        ("run daily_revenue {data}/nowhere", "no landing area"),
        ("run medallion_full_load {data}/xml_files.parquet", "no landing area"),
        ("run customers_a {data} --save {data}", "already exists"),
        ("unused {data}", "Nothing has been loaded"),
    ],
)
def test_errors_print_message_and_return_nonzero_exit_code(
    spark, awkward_dir, capsys, arguments, complaint
):
    assert main([arg.format(data=awkward_dir) for arg in arguments.split()]) == 1
    assert complaint in capsys.readouterr().err
