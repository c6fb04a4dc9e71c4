"""Test streaming queries with out-of-order data, failure recovery and live source directories."""

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.feeds import C_ORDERS, C_PAYMENTS
from feedloom.model import DIM_CUSTOMERS, FACT_TRANSACTIONS
from feedloom.sources.banner_csv import union_by_position
from feedloom.sources.landing import Landing
from feedloom.streaming import alerts, health, loads, revenue, settlement
from feedloom.streaming.runner import TriggerConfig
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.deliveries import (
    SCHEMAS,
    at,
    write_landing_file,
    json_file,
    json_record,
    write_landing_tables,
    raw_rows,
    xml_file,
    xml_record,
)
from tests.stops import stop_at_write

FILE_TABLES = ["xml_files", "json_files"]


def shuffled_batches(table_names: list[str], n_batches: int = 3) -> list[dict]:
    rng, tables = random.Random(3), awkward.tables()
    shuffled = {
        name: rng.sample(tables[name], len(tables[name])) for name in table_names
    }
    return [
        {name: rows[batch_index::n_batches] for name, rows in shuffled.items()}
        for batch_index in range(n_batches)
    ]


def chronological_batches(table_names: list[str], *cutoffs: str) -> list[dict]:
    batches = [defaultdict(list) for _ in range(len(cutoffs) + 1)]
    for name in table_names:
        for row in awkward.tables()[name]:
            landed_at = row[list(SCHEMAS[name]).index("landed_at")]
            batches[sum(landed_at >= at(cutoff) for cutoff in cutoffs)][name].append(
                row
            )
    return batches


@pytest.fixture
def run_stream(spark, tmp_path, warehouse):
    """Land each batch and run the stream to completion. If `fail_at` is set, the second batch fails once at that write."""

    def run(start_query, batches: list[dict], fail_at: str | None = None):
        for batch_index, batch in enumerate(batches):
            landing = Landing(spark, write_landing_tables(tmp_path / "landing", batch))
            if fail_at and batch_index == 1:
                with stop_at_write(fail_at), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    start_query(landing, warehouse).awaitTermination()
            query = start_query(landing, warehouse)
            query.awaitTermination()
        return query

    return run


def test_csv_rows_are_loaded_to_bronze_exactly_once(run_stream, warehouse, awkward_dir):
    run_stream(loads.start_csv_load, shuffled_batches(["csv_files"]), fail_at="ledger")

    assert_matches_sql(
        union_by_position(lambda feed: warehouse.raw_rows(feed).read()),
        awkward_dir,
        "load_bronze_csv",
    )
    expected_rejects = run_reference_sql(awkward_dir, "load_rejects").filter(
        "file_format = 'csv'"
    )
    assert_same_rows(
        warehouse.quarantine.read().drop("ingested_at"), expected_rejects.fetchall()
    )


def test_fact_and_bronze_are_independent_of_arrival_order(
    run_stream, warehouse, awkward_dir
):
    run_stream(
        loads.start_fact_load, shuffled_batches(FILE_TABLES), fail_at="ledger/xml"
    )

    assert_matches_sql(
        warehouse.fact.read().select(*FACT_TRANSACTIONS), awkward_dir, "fact_lines"
    )
    expected_records = (
        run_reference_sql(awkward_dir, "xml_records")
        .filter("well_formed")
        .select("file_name", "record_pos")
    )
    assert_same_rows(
        warehouse.raw_transactions("xml").read().select("file_name", "record_pos"),
        expected_records.fetchall(),
    )
    expected_rejects = run_reference_sql(awkward_dir, "load_rejects").filter(
        "file_format <> 'csv'"
    )
    assert_same_rows(
        warehouse.quarantine.read().drop("ingested_at"), expected_rejects.fetchall()
    )


def test_older_customer_row_never_overwrites_newer_row(
    run_stream, warehouse, awkward_dir
):
    batches = shuffled_batches(["raw_client_a_customers", "raw_client_c_customers"], 4)
    run_stream(loads.start_customer_load, batches, fail_at="current_customers")

    current_df = (
        loads.current_customers(warehouse).read().select(*DIM_CUSTOMERS, "landed_at")
    )
    assert_matches_sql(current_df, awkward_dir, "latest_customers")


def test_feed_health_counts_each_file_exactly_once(run_stream, warehouse, awkward_dir):
    run_stream(
        health.start_feed_health, shuffled_batches(FILE_TABLES), fail_at="reports"
    )
    assert_matches_sql(health.feed_health(warehouse).read(), awkward_dir, "feed_health")


@pytest.mark.parametrize(
    ("batches", "stop_at"),
    [
        (shuffled_batches(FILE_TABLES), "reports"),
        (chronological_batches(FILE_TABLES, "2024-04-01", "2024-09-01"), "lines"),
    ],
)
def test_revenue_retracts_superseded_line_items(
    run_stream, warehouse, awkward_dir, batches, stop_at
):
    run_stream(revenue.start_daily_revenue, batches, stop_at)
    assert_matches_sql(
        revenue.daily_revenue(warehouse).read(), awkward_dir, "revenue_per_day"
    )


def test_duplicate_alerts_span_batches_and_evict_expired_ids(
    run_stream, warehouse, awkward_dir
):
    batches = chronological_batches(FILE_TABLES, "2024-04-01", "2024-07-15")
    run_stream(alerts.start_duplicate_alerts, batches, fail_at="last_sightings")

    assert_matches_sql(
        alerts.duplicate_alerts(warehouse).read(), awkward_dir, "duplicate_alerts"
    )
    assert_same_rows(
        alerts.last_sightings(warehouse).read().select("transaction_id"),
        [("T-011",), ("T-012",), ("T-040",)],
    )


def test_orders_join_payments_across_batches(run_stream, warehouse, awkward_dir):
    batches = chronological_batches(
        [C_ORDERS.table, C_PAYMENTS.table], "2024-03-05", "2024-03-10"
    )
    run_stream(settlement.start_order_settlement, batches, fail_at="order_settlements")

    for _ in range(2):
        settlement.finalize_unpaid_orders(warehouse)
        assert_matches_sql(
            settlement.settlements_table(warehouse).read(),
            awkward_dir,
            "order_settlements",
        )


def test_unpaid_order_is_emitted_and_evicted_after_payment_window(
    run_stream, warehouse
):
    def make_batch(date: str) -> dict:
        order = (f"O-{date}", None, None, "COMPLETED")
        payment = (f"P-{date}", "other", None, None, None, "SETTLED")
        return {
            C_ORDERS.table: raw_rows(date, date, order),
            C_PAYMENTS.table: raw_rows(date, date, payment),
        }

    query = run_stream(
        settlement.start_order_settlement,
        [make_batch("2024-01-01"), make_batch("2024-02-01")],
    )

    assert_same_rows(
        settlement.settlements_table(warehouse).read(),
        [("O-2024-01-01", at("2024-01-01"), None, None)],
    )
    assert_same_rows(
        settlement.read_pending_orders(warehouse), [("O-2024-02-01", at("2024-02-01"))]
    )
    assert all(
        operator.numRowsRemoved > 0 for operator in query.lastProgress.stateOperators
    )


def test_events_behind_the_watermark_are_stored_as_late(run_stream, warehouse):
    def make_batch(date: str) -> dict:
        order = (date, None, None, "COMPLETED")
        payment = (f"P-{date}", date, None, None, None, "SETTLED")
        return {
            C_ORDERS.table: raw_rows(date, date, order),
            C_PAYMENTS.table: raw_rows(date, date, payment),
        }

    run_stream(
        settlement.start_order_settlement,
        [
            make_batch("2024-01-10"),
            make_batch("2024-01-07"),
            make_batch("2024-01-09T00:00:01"),
        ],
    )

    matched_df = settlement.settlements_table(warehouse).read().select("order_id")
    assert_same_rows(matched_df, [("2024-01-10",), ("2024-01-09T00:00:01",)])
    expected_late = [
        ("2024-01-07", at("2024-01-07"), None, None),
        ("2024-01-07", None, "P-2024-01-07", at("2024-01-07")),
    ]
    assert_same_rows(settlement.late_events_table(warehouse).read(), expected_late)


def test_streams_handle_empty_and_bulk_files_in_directory(spark, tmp_path, warehouse):
    write_landing_file(tmp_path / "landing", "xml/empty.xml", "", at("2024-01-01"))
    write_landing_file(tmp_path / "landing", "json/empty.json", "", at("2024-01-02"))
    landing = Landing(spark, str(tmp_path / "landing"))
    health.start_feed_health(landing, warehouse).awaitTermination()
    write_landing_file(tmp_path / "landing", "bulk_xml/large.xml", xml_record())
    loads.start_fact_load(landing, warehouse).awaitTermination()

    health_df = (
        health.feed_health(warehouse)
        .read()
        .selectExpr("day(landed_date)", "n_files", "n_unreadable")
    )
    assert_same_rows(health_df, [(1, 1, 0), (2, 1, 1)])
    assert (warehouse.ledger.read().count(), warehouse.fact.read().count()) == (3, 1)
    with pytest.raises(ValueError, match="bulk_xml"):
        revenue.start_daily_revenue(landing, warehouse)


def test_running_stream_discovers_new_files_in_directory(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"

    def land_file(
        name: str, sender: int, landed_at: datetime.datetime, content: str
    ) -> None:
        write_landing_file(
            tmp_path, "upload", content, landed_at, compress=name.endswith(".gz")
        )
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "upload").rename(landing_dir / name)

    land_file(*xml_file("sender=12/new.xml", "2024-12-01", xml_record(total="10")))
    land_file(*json_file("new.json", "2024-12-02", json_record(total=5)))
    query = loads.start_fact_load(
        Landing(spark, str(landing_dir)), warehouse, TriggerConfig("1 second")
    )
    try:
        query.processAllAvailable()
        land_file(
            *xml_file("sender=34/months-old.gz", "2024-01-01", xml_record(total="11"))
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert_same_rows(warehouse.fact.read().select("total_amount"), [(5,), (11,)])
    assert_same_rows(
        warehouse.raw_transactions("xml").read().select("sender_id"), [(12,), (34,)]
    )
