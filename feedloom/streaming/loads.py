"""Streaming loads for the bronze, fact and customer tables. All accept arbitrarily late and out-of-order data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.feeds import TRANSACTION_FEEDS, TransactionFeed
from feedloom.model import DIM_CUSTOMERS, ROW_LINEAGE
from feedloom.operators.joins import union_by_name
from feedloom.plans import customers
from feedloom.plans.bronze import BronzeLoader, CsvLoader, TransactionLoader
from feedloom.plans.silver import extend_fact
from feedloom.runtime import run_concurrently
from feedloom.sources.landing import Landing
from feedloom.storage.tables import KeyedTable
from feedloom.storage.warehouse import Warehouse
from feedloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, start


def start_csv_load(
    landing: Landing, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Route incoming CSV files to their bronze tables. The ingestion ledger is shared with the batch loads."""
    files_df = landing.stream_ordinary_files("csv", **pace.source_options)
    loader = CsvLoader(warehouse)
    loader.load_bulk(landing)
    return start(
        files_df,
        warehouse,
        "csv_load",
        pace,
        lambda batch_df, _: _load_batch(loader, landing, batch_df),
    )


def start_fact_load(
    landing: Landing, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest incoming transaction files into bronze and upsert their lines into the fact table.

    Progress is tracked the same way as in the incremental load, so either can resume from the other.
    """

    def load_feed(batch_df: DataFrame, feed: TransactionFeed) -> None:
        files_df = batch_df.where(F.col("file_format") == feed.file_format).drop(
            "file_format"
        )
        _load_batch(TransactionLoader(warehouse, feed), landing, files_df)
        extend_fact(warehouse, feed)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            warehouse.spark,
            [partial(load_feed, batch_df, feed) for feed in TRANSACTION_FEEDS],
        )

    stream_df = union_by_name(
        landing.stream_ordinary_files(file_format, **pace.source_options).withColumn(
            "file_format", F.lit(file_format)
        )
        for file_format in (feed.file_format for feed in TRANSACTION_FEEDS)
    )
    # Bulk files do not trigger a micro-batch, so load any pending ones at startup.
    for feed in TRANSACTION_FEEDS:
        TransactionLoader(warehouse, feed).load_bulk(landing)
        extend_fact(warehouse, feed)
    return start(stream_df, warehouse, "fact_load", pace, write_batch)


def current_customers(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each customer's latest record. The full-load dimension keeps the first instead."""
    latest_first = [
        F.desc(name) for name in ("landed_at", "client_source", "file_name", "line_num")
    ]
    path = warehouse.path("silver/current_customers")
    return KeyedTable(
        warehouse.spark,
        path,
        {**DIM_CUSTOMERS, **ROW_LINEAGE},
        ["customer_key"],
        latest_first,
    )


def start_customer_load(
    landing: Landing, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert incoming customer rows from both clients into `current_customers`."""
    customers_df = customers.conform_all(
        lambda feed: landing.stream_rows(feed, **pace.source_options)
    )
    return start(
        customers_df,
        warehouse,
        "customer_load",
        pace,
        current_customers(warehouse).upsert,
    )


def _load_batch(loader: BronzeLoader, landing: Landing, batch_df: DataFrame) -> None:
    """Load a micro-batch, plus the empty and bulk files that the streaming source skips."""
    loader.load(batch_df.unionByName(landing.empty_files(loader.file_format)))
    loader.load_bulk(landing)
