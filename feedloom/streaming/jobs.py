"""Jobs that replay a landing area through a streaming query and return its output.

Use them to validate a query against historical data before running it on live data.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedloom.feeds import (
    A_CUSTOMERS,
    C_CUSTOMERS,
    C_ORDERS,
    C_PAYMENTS,
    TRANSACTION_FEEDS,
    CsvFeed,
)
from feedloom.model import DIM_CUSTOMERS, FACT_TRANSACTIONS
from feedloom.plans.dataset import open_dataset
from feedloom.sources.banner_csv import union_by_position
from feedloom.sources.landing import Landing
from feedloom.streaming import alerts, health, loads, revenue, settlement
from feedloom.streaming.replay import replay

_TRANSACTION_FORMATS = tuple(feed.file_format for feed in TRANSACTION_FEEDS)


def stream_bronze_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Route incoming CSV files to their seven bronze tables, ingesting each line exactly once."""
    warehouse = replay(_files(spark, landing_dir, ["csv"]), loads.start_csv_load)
    return union_by_position(lambda feed: warehouse.raw_rows(feed).read())


def stream_fact_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest files into bronze and upsert the highest-ranked version of each line into the fact table."""
    return (
        replay(_files(spark, landing_dir), loads.start_fact_load)
        .fact.read()
        .select(*FACT_TRANSACTIONS)
    )


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of every customer from rows that may arrive out of order."""
    warehouse = replay(
        _read_feed_rows(spark, data_dir, A_CUSTOMERS, C_CUSTOMERS),
        loads.start_customer_load,
    )
    return loads.current_customers(warehouse).read().select(*DIM_CUSTOMERS, "landed_at")


def stream_feed_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Track daily volumes and reject rates per source for incoming transaction files."""
    return health.feed_health(
        replay(_files(spark, landing_dir), health.start_feed_health)
    ).read()


def stream_daily_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Update daily revenue incrementally as files arrive, retracting superseded lines."""
    return revenue.daily_revenue(
        replay(_files(spark, landing_dir), revenue.start_daily_revenue)
    ).read()


def stream_duplicate_alerts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Emit an alert whenever a duplicate transaction ID arrives within 30 days."""
    return alerts.duplicate_alerts(
        replay(_files(spark, landing_dir), alerts.start_duplicate_alerts)
    ).read()


def stream_order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join client C's completed orders to settled payments within seven days, and report unpaid orders."""
    warehouse = replay(
        _read_feed_rows(spark, data_dir, C_ORDERS, C_PAYMENTS),
        settlement.start_order_settlement,
    )
    settlement.finalize_unpaid_orders(warehouse)
    return settlement.settlements_table(warehouse).read()


def _files(
    spark: SparkSession, landing_dir: str, formats: Iterable[str] = _TRANSACTION_FORMATS
) -> dict[str, DataFrame]:
    landing = Landing(spark, landing_dir)
    return {
        f"{file_format}_files": landing.files(file_format) for file_format in formats
    }


def _read_feed_rows(
    spark: SparkSession, data_dir: str, *feeds: CsvFeed
) -> dict[str, DataFrame]:
    dataset = open_dataset(spark, data_dir)
    return {feed.table: dataset.rows(feed) for feed in feeds}
