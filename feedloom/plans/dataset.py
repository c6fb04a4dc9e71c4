"""Source-independent access to the data model's tables.

Jobs read their inputs through a `Dataset`, so the same job can derive tables on the fly from a
landing area or read stored tables from a loaded warehouse.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedloom.feeds import C_PAYMENTS, TRANSACTION_FEEDS, CsvFeed, TransactionFeed
from feedloom.model import FACT_KEY, FACT_LINE, ITEM_LINEAGE
from feedloom.operators.joins import union_by_name
from feedloom.plans import customers, orders, products, transactions
from feedloom.plans.transactions import ALL_FIELDS, DEDUPE_FIELDS, FACT_FIELDS
from feedloom.runtime import materialize
from feedloom.sources import banner_csv, deliveries, documents
from feedloom.sources.landing import Landing
from feedloom.sources.records import extract_records
from feedloom.storage.tables import Table
from feedloom.storage.warehouse import Warehouse, is_warehouse


class Dataset(ABC):
    """Base class that lazily derives every table from bronze rows and transaction records.

    `fields` lists the fields to parse from the records, because Spark cannot prune them automatically.
    """

    @abstractmethod
    def rows(self, feed: CsvFeed) -> DataFrame:
        """Return a CSV feed's rows with all fields as strings."""

    @abstractmethod
    def documents(self, feed: TransactionFeed) -> DataFrame:
        """Return a transaction feed's well-formed XML records or valid JSON documents in `raw_data`."""

    @abstractmethod
    def rejects(self, feed: TransactionFeed) -> DataFrame:
        """Return a transaction feed's quarantined records."""

    @abstractmethod
    def records(
        self, feed: TransactionFeed, fields: Collection[str] = ALL_FIELDS
    ) -> DataFrame:
        """Return a transaction feed's records with all fields as strings."""

    def parsed_once(self, fields: Collection[str]) -> "Dataset":
        """Return a dataset that materializes only `fields`, for jobs that read both headers and line items."""
        return _ParsedData(self, fields)

    def customer_deliveries(self) -> DataFrame:
        return customers.conform_all(self.rows)

    def product_deliveries(self) -> DataFrame:
        return products.conform_all(self.rows)

    def dim_customers(self) -> DataFrame:
        return customers.dimension(self.customer_deliveries())

    def dim_products(self) -> DataFrame:
        return products.dimension(self.product_deliveries())

    def orders(self) -> DataFrame:
        return orders.get_latest_orders(orders.conform_all(self.rows))

    def payments(self) -> DataFrame:
        return orders.get_latest_payments(self.rows(C_PAYMENTS))

    def headers(self, fields: Collection[str] = ALL_FIELDS) -> DataFrame:
        return union_by_name(
            transactions.headers(self.records(feed, fields), feed)
            for feed in TRANSACTION_FEEDS
        )

    def line_items(
        self,
        fields: Collection[str] = FACT_FIELDS,
        feeds: Sequence[TransactionFeed] = TRANSACTION_FEEDS,
    ) -> DataFrame:
        def extract_line_items(feed: TransactionFeed) -> DataFrame:
            return transactions.line_items(
                self.records(feed, (*fields, *(column.name for column in feed.added))),
                feed,
            )

        return union_by_name(map(extract_line_items, feeds))

    def fact(
        self, fields: Collection[str] = FACT_FIELDS, feed: TransactionFeed | None = None
    ) -> DataFrame:
        """Return deduplicated fact rows for one or all feeds, with their key, total, lineage and `fields`."""
        items_df = self.line_items(
            (*DEDUPE_FIELDS, *fields), [feed] if feed else TRANSACTION_FEEDS
        )
        return transactions.deduplicate_items(items_df).select(_fact_columns(fields))

    def stored_fact(self, fields: Collection[str]) -> DataFrame:
        """Materialize the fact key and `fields` for jobs that read them more than once."""
        return materialize(self.fact(fields).select(*FACT_KEY, *fields))

    def totals(
        self, fields: Collection[str] = FACT_FIELDS, feed: TransactionFeed | None = None
    ) -> DataFrame:
        """Aggregate fact rows to one row per transaction, with its total and any header-level `fields`."""
        return transactions.totals(self.fact(fields, feed))


class LandedData(Dataset):
    """Tables derived from a landing area. A CSV feed is read from its files unless a preloaded table exists."""

    def __init__(self, landing: Landing):
        self.landing = landing

    def rows(self, feed: CsvFeed) -> DataFrame:
        return (
            self.landing.earlier_rows(feed)
            if self.landing.has_table(feed.table)
            else self.file_rows(feed)
        )

    def file_rows(self, feed: CsvFeed) -> DataFrame:
        """Read the rows from a feed's pending files."""
        return banner_csv.select_feed_rows(
            deliveries.read_csv_lines(self.landing), feed
        )

    def documents(self, feed: TransactionFeed) -> DataFrame:
        return self._parsed(feed).where("readable").drop("readable", "content")

    def rejects(self, feed: TransactionFeed) -> DataFrame:
        return documents.rejects(self._parsed(feed), feed.layout)

    def records(
        self, feed: TransactionFeed, fields: Collection[str] = ALL_FIELDS
    ) -> DataFrame:
        return deliveries.records(self.landing, feed.layout.only(fields))

    def _parsed(self, feed: TransactionFeed) -> DataFrame:
        return deliveries.read_parsed_documents(
            self.landing, replace(feed.layout, root="")
        )


class BronzeData(Dataset):
    """Tables derived from the bronze layer, optionally limited to rows written after the versions in `since`."""

    def __init__(self, warehouse: Warehouse, since: Mapping[str, int] | None = None):
        self.warehouse = warehouse
        self._since = since or {}

    def rows(self, feed: CsvFeed) -> DataFrame:
        return self._read(self.warehouse.raw_rows(feed)).select(*feed.schema)

    def documents(self, feed: TransactionFeed) -> DataFrame:
        return self._read(self.warehouse.raw_transactions(feed.file_format)).drop(
            "ingested_at"
        )

    def rejects(self, feed: TransactionFeed) -> DataFrame:
        return (
            self.warehouse.quarantine.part(feed.file_format).read().drop("ingested_at")
        )

    def records(
        self, feed: TransactionFeed, fields: Collection[str] = ALL_FIELDS
    ) -> DataFrame:
        return extract_records(self.documents(feed), feed.layout.only(fields))

    def _read(self, table: Table) -> DataFrame:
        return table.written_after(self._since.get(table.path, 0))


class SilverData(BronzeData):
    """Tables read from the stored star schema where available, and otherwise derived from bronze."""

    def parsed_once(self, fields: Collection[str]) -> Dataset:
        return self

    def dim_customers(self) -> DataFrame:
        table = self.warehouse.dim_customers
        return table.read() if table.version() else super().dim_customers()

    def dim_products(self) -> DataFrame:
        table = self.warehouse.dim_products
        return table.read() if table.version() else super().dim_products()

    def fact(
        self, fields: Collection[str] = FACT_FIELDS, feed: TransactionFeed | None = None
    ) -> DataFrame:
        if not self._has_fact():
            return super().fact(fields, feed)
        table = self.warehouse.fact
        return (
            (table.part(feed.client_source) if feed else table)
            .read()
            .select(_fact_columns(fields))
        )

    def stored_fact(self, fields: Collection[str]) -> DataFrame:
        return (
            self.fact(fields).select(*FACT_KEY, *fields)
            if self._has_fact()
            else super().stored_fact(fields)
        )

    def _has_fact(self) -> bool:
        return any(partition.version() for partition in self.warehouse.fact.parts())


class _ParsedData(Dataset):
    def __init__(self, source: Dataset, fields: Collection[str]):
        self.source = source
        self.parsed = {
            feed: materialize(source.records(feed, fields))
            for feed in TRANSACTION_FEEDS
        }

    def rows(self, feed: CsvFeed) -> DataFrame:
        return self.source.rows(feed)

    def documents(self, feed: TransactionFeed) -> DataFrame:
        return self.source.documents(feed)

    def rejects(self, feed: TransactionFeed) -> DataFrame:
        return self.source.rejects(feed)

    def records(
        self, feed: TransactionFeed, fields: Collection[str] = ALL_FIELDS
    ) -> DataFrame:
        return self.parsed[feed]


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open `data_dir` as a warehouse if it is one, otherwise as a landing area."""
    if is_warehouse(spark, data_dir):
        return SilverData(Warehouse(spark, data_dir))
    return LandedData(Landing(spark, data_dir))


def open_raw_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Like `open_dataset`, but bypass the stored silver layer, for jobs that rebuild it."""
    if is_warehouse(spark, data_dir):
        return BronzeData(Warehouse(spark, data_dir))
    return LandedData(Landing(spark, data_dir))


def _fact_columns(fields: Collection[str]) -> list[str]:
    required_columns = {"client_source", *DEDUPE_FIELDS, *fields}
    return [*(name for name in FACT_LINE if name in required_columns), *ITEM_LINEAGE]
