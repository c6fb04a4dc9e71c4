"""Jobs that load the bronze and silver layers.

Jobs that write data take an `output_dir` for the warehouse and return rows read back from it. If it
is omitted, they write to a new directory in the shared scratch space.
"""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.errors import MappingError
from feedloom.feeds import (
    A_CUSTOMERS,
    A_TRANSACTIONS,
    C_CUSTOMERS,
    C_TRANSACTIONS,
    TRANSACTION_FEEDS,
    AddedColumn,
    TransactionFeed,
    transaction_feed,
)
from feedloom.model import FACT_KEY, FACT_LINE, FACT_TRANSACTIONS, MONEY
from feedloom.operators.joins import lookup, union_by_name
from feedloom.plans import (
    amendments,
    bronze,
    customers,
    medallion,
    onboarding,
    orders,
    products,
    silver,
    transactions,
)
from feedloom.plans.dataset import (
    BronzeData,
    LandedData,
    open_dataset,
    open_raw_dataset,
)
from feedloom.plans.dictionary import build_data_dictionary
from feedloom.plans.flattening import delivered_items
from feedloom.plans.routing import DEFAULT_ROUTES, Route, load_by_routes
from feedloom.runtime import run_concurrently
from feedloom.sources import banner_csv
from feedloom.sources.deliveries import read_csv_lines
from feedloom.sources.landing import Landing
from feedloom.storage.warehouse import Warehouse, is_warehouse

MID_YEAR = datetime.date(2024, 7, 1)
LAST_QUARTER = datetime.date(2024, 10, 1)
DEMO_SENDERS = (1, 2)
DRIFTED_FIELDS = (
    AddedColumn("shipping_method", "string", "Shipping/Method", "shipping.method"),
    AddedColumn("fee_amount", MONEY, "Payment/Fees/Amount", "payment.fee"),
    AddedColumn("warranty_months", "bigint", "Items/Item/Warranty/Months"),
)


def medallion_full_load(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all landed files through bronze into the star schema and return control totals.

    If `output_dir` is set, the tables are also registered in the Spark catalog, e.g. as `silver.fact_transactions`.
    """
    warehouse = Warehouse(spark, output_dir)
    medallion.run_full_load(Landing(spark, landing_dir), warehouse, strict)
    if output_dir:
        warehouse.publish_names()
    return medallion.compute_control_totals(warehouse)


def medallion_incremental_load(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = LAST_QUARTER,
) -> DataFrame:
    """Incrementally load new files through bronze into the star schema and return control totals.

    An empty warehouse is initialized from files landed before `cutoff`, then the rest are loaded incrementally.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, output_dir)
    if not is_warehouse(spark, warehouse.root):
        medallion.run_incremental_load(landing.before(cutoff), warehouse)
    medallion.run_incremental_load(landing, warehouse)
    if output_dir:
        warehouse.publish_names()
    return medallion.refresh_control_totals(warehouse)


def load_bronze_csv(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV files by column position into the seven string-typed bronze tables, quarantining bad lines."""
    return _load_csv(
        Landing(spark, landing_dir), Warehouse(spark, output_dir), by_header=False
    )


def load_csv_by_header(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new CSV files by header name to tolerate reordered, added or dropped columns."""
    return _load_csv(
        Landing(spark, landing_dir), Warehouse(spark, output_dir), by_header=True
    )


def ingest_xml(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest records from new XML files into bronze and return all records, including quarantined ones."""
    loaded_df, quarantined_df = _ingest(spark, landing_dir, output_dir, A_TRANSACTIONS)
    well_formed_df = loaded_df.selectExpr(
        "file_name", "record_pos", "raw_data", "true AS well_formed", "ingested_at"
    )
    malformed_df = quarantined_df.selectExpr(
        "file_name", "CAST(reject_pos AS int)", "raw_text", "false", "ingested_at"
    )
    return well_formed_df.union(malformed_df)


def ingest_json(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new JSON files into bronze as parsed documents and list all files, including quarantined ones."""
    loaded_df, quarantined_df = _ingest(spark, landing_dir, output_dir, C_TRANSACTIONS)
    return bronze.describe_json_files(loaded_df, quarantined_df, C_TRANSACTIONS.layout)


def load_rejects(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rejected records, with their source location and reason, to `control/landing_rejects`."""
    landing = Landing(spark, landing_dir)
    rejects_df = union_by_name(
        [
            banner_csv.rejects(read_csv_lines(landing)),
            *map(LandedData(landing).rejects, TRANSACTION_FEEDS),
        ]
    )
    return Warehouse(spark, output_dir).publish(
        "control/landing_rejects", rejects_df.hint("rebalance")
    )


def customers_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform client A's customer rows to the canonical schema, with one row per file and line."""
    return (
        customers.conform_client_a(open_dataset(spark, data_dir).rows(A_CUSTOMERS))
        .drop("repairs")
        .distinct()
    )


def customers_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform client C's customer rows to the canonical schema, with one row per file and line."""
    return (
        customers.conform_client_c(open_dataset(spark, data_dir).rows(C_CUSTOMERS))
        .drop("repairs")
        .distinct()
    )


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension for both clients, one row per key."""
    table = Warehouse(spark, output_dir).dim_customers
    return silver.replace_client_rows(
        table, open_raw_dataset(spark, data_dir).dim_customers()
    )


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension for both clients, one row per SKU, with repaired prices."""
    table = Warehouse(spark, output_dir).dim_products
    return silver.replace_client_rows(
        table, open_raw_dataset(spark, data_dir).dim_products()
    )


def silver_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest state of both clients' orders with typed columns."""
    deliveries = orders.conform_all(open_dataset(spark, data_dir).rows)
    return Warehouse(spark, output_dir).publish(
        "silver/orders", orders.summarize_orders(deliveries)
    )


def silver_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest state of client C's payments with typed columns."""
    return Warehouse(spark, output_dir).publish(
        "silver/payments", open_dataset(spark, data_dir).payments()
    )


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, with a validity period for each version."""
    history_df = customers.build_history(
        open_dataset(spark, data_dir).customer_deliveries()
    )
    return Warehouse(spark, output_dir).publish("silver/customer_history", history_df)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's list price history from successive catalog deliveries."""
    return products.build_price_history(
        open_dataset(spark, data_dir).product_deliveries()
    )


def transaction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every delivered transaction header, with its customer and lineage, before deduplication."""
    return open_dataset(spark, data_dir).headers()


def fact_from_xml(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite client A's fact partition with the repaired, deduplicated line items from its XML records."""
    return _load_source(spark, data_dir, output_dir, A_TRANSACTIONS, strict)


def fact_from_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite client C's fact partition with the repaired, deduplicated line items from its JSON documents."""
    return _load_source(spark, data_dir, output_dir, C_TRANSACTIONS, strict)


def fact_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish both clients' line items as one typed fact table with an audit timestamp."""
    warehouse = Warehouse(spark, output_dir)
    silver.load_fact(warehouse, open_raw_dataset(spark, data_dir), strict=strict)
    return warehouse.fact.read().select(*FACT_TRANSACTIONS)


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's versions with their effective dates, for point-in-time reporting."""
    return transactions.history(open_dataset(spark, data_dir).line_items())


def merge_customers(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending customer files into the stored dimension, building it first if it does not exist."""
    dataset = LandedData(Landing(spark, landing_dir))
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.dim_customers.version():
        silver.replace_client_rows(warehouse.dim_customers, dataset.dim_customers())
    return silver.merge_customers(warehouse, customers.conform_all(dataset.file_rows))


def merge_facts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = LAST_QUARTER,
) -> DataFrame:
    """Merge files landed since `cutoff` into the fact table month by month, keeping the top-ranked row per key.

    A source that has not been loaded yet is initialized from files landed before `cutoff`.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, output_dir)
    _initialize_fact(landing.before(cutoff), warehouse)
    increment = landing.since(cutoff)
    run_concurrently(
        spark,
        [
            partial(silver.merge_fact_by_month, warehouse, increment, feed)
            for feed in TRANSACTION_FEEDS
        ],
    )
    return silver.with_merge_action(
        warehouse.fact.read(),
        union_by_name(partition.baseline() for partition in warehouse.fact.parts()),
    )


def reload_source(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    source: str = A_TRANSACTIONS.client_source,
    cutoff: datetime.date = MID_YEAR,
) -> DataFrame:
    """Backfill one source's fact partition from all its files, leaving other partitions unchanged.

    A source that has not been loaded yet is initialized from files landed before `cutoff`.
    """
    feed = transaction_feed(source)
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, output_dir)
    _initialize_fact(landing.before(cutoff), warehouse)
    silver.load_fact(warehouse, LandedData(landing), [feed])
    return warehouse.fact.read().select(*FACT_TRANSACTIONS)


def resume_file_load(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = MID_YEAR,
) -> DataFrame:
    """Simulate recovery from an interrupted bronze load and return the ledger reconciled with the stored data.

    The first run loads the transaction files landed before `cutoff`. The second sees all files and is
    aborted after writing its rows. The third must produce the same result as an uninterrupted load.
    """
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, output_dir)

    def simulate_recovery(feed: TransactionFeed) -> DataFrame:
        loader = bronze.TransactionLoader(warehouse, feed)
        loader.load_landed(landing.before(cutoff))
        n_initial_loads = loader.n_loads()
        if (
            batch := next(
                loader.pending(landing.ordinary_files(feed.file_format)), None
            )
        ) is not None:
            loader.write_rows(loader.parse(batch))
        loader.load_landed(landing)
        ledger_df = bronze.audit_ledger(warehouse, feed.file_format)
        return ledger_df.withColumn(
            "in_first_run", F.col("load_num") <= n_initial_loads
        )

    ledger_df = union_by_name(
        run_concurrently(
            spark, [partial(simulate_recovery, feed) for feed in TRANSACTION_FEEDS]
        )
    )
    return ledger_df.select(
        "file_format", "file_name", "in_first_run", "n_loaded", "n_rejected", "status"
    )


def onboard_client_feed(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    mapping: str | None = None,
) -> DataFrame:
    """Load a new client's feeds into the star schema using a mapping file and return a load summary.

    If `mapping` is omitted, the bundled example runs as a demo in a scratch warehouse. It reads the
    built-in clients' files, so it would double-count their sales in a real warehouse.
    """
    if output_dir and not mapping:
        raise MappingError(
            "Onboarding into a warehouse needs the client's own mapping."
        )
    client_mapping = onboarding.read_mapping(mapping or onboarding.EXAMPLE_MAPPING)
    return onboarding.onboard_client(
        Landing(spark, landing_dir), Warehouse(spark, output_dir), client_mapping
    )


def publish_catalog(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full load, publish the twelve tables as `bronze.*` and `silver.*`, and return their data dictionary."""
    warehouse = Warehouse(spark, output_dir)
    medallion.run_full_load(Landing(spark, landing_dir), warehouse)
    warehouse.publish_names()
    return build_data_dictionary(spark)


def route_landed_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    routes: Sequence[Route] = DEFAULT_ROUTES,
) -> DataFrame:
    """Route files from a mixed landing area into bronze by name and pattern, and report unmatched files."""
    return load_by_routes(
        Landing(spark, landing_dir), Warehouse(spark, output_dir), routes
    )


def flatten_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten bronze documents to item level, keeping source values and each export's client and timestamp."""
    dataset = BronzeData(
        _open_or_load_warehouse(spark, data_dir, output_dir, with_fact=False)
    )
    return union_by_name(
        delivered_items(dataset.documents(feed), feed) for feed in TRANSACTION_FEEDS
    )


def retract_deliveries(
    spark: SparkSession,
    loaded_dir: str,
    output_dir: str | None = None,
    senders: Sequence[int] = (),
    files: Sequence[str] = (),
) -> DataFrame:
    """Retract files by sender or name, so that each affected fact row falls back to its next-ranked version.

    `loaded_dir` is a warehouse, or a landing area that is loaded first. `senders` or `files` is required,
    except for a demo run from a landing area into a scratch warehouse, which defaults to `DEMO_SENDERS`.
    """
    if not (senders or files) and (output_dir or is_warehouse(spark, loaded_dir)):
        raise ValueError("Name the senders or the files to take back.")
    warehouse = _open_or_load_warehouse(spark, loaded_dir, output_dir)
    should_retract = F.col("sender_id").isin(
        *senders or (() if files else DEMO_SENDERS)
    ) | F.col("file_name").isin(*files)
    before_df = warehouse.fact.read()

    def retract_feed_files(feed: TransactionFeed) -> DataFrame:
        amendments.retract_files(
            warehouse,
            feed,
            warehouse.raw_transactions(feed.file_format).read().where(should_retract),
        )
        return (
            warehouse.withdrawn.part(feed.file_format)
            .read()
            .withColumn("client_source", F.lit(feed.client_source))
        )

    retracted_files_df = union_by_name(
        run_concurrently(
            spark, [partial(retract_feed_files, feed) for feed in TRANSACTION_FEEDS]
        )
    )
    retracted_keys_df = before_df.join(
        retracted_files_df, ["client_source", "file_name"], "left_semi"
    ).selectExpr(*FACT_KEY, "true AS lost")
    after_df = lookup(warehouse.fact.read(), retracted_keys_df, FACT_KEY)
    return after_df.select(
        *FACT_LINE, "file_name", F.isnotnull("lost").alias("replaced")
    )


def promote_drifted_fields(
    spark: SparkSession,
    loaded_dir: str,
    output_dir: str | None = None,
    columns: Sequence[AddedColumn] = DRIFTED_FIELDS,
) -> DataFrame:
    """Add fields introduced by schema drift to the fact table and backfill them from bronze.

    `loaded_dir` is a warehouse, or a landing area that is loaded first.
    """
    warehouse = _open_or_load_warehouse(spark, loaded_dir, output_dir)
    amendments.add_columns(warehouse, columns)
    return warehouse.fact.read().select(
        *FACT_LINE, *(column.name for column in warehouse.added_columns())
    )


def _open_or_load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, with_fact: bool = True
) -> Warehouse:
    """Open the warehouse at `data_dir` or, if it is a landing area, load its transactions into a warehouse."""
    if is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir)
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def load_feed(feed: TransactionFeed) -> None:
        bronze.TransactionLoader(warehouse, feed).load_landed(landing)
        if with_fact:
            silver.extend_fact(warehouse, feed)

    run_concurrently(spark, [partial(load_feed, feed) for feed in TRANSACTION_FEEDS])
    return warehouse


def _load_csv(landing: Landing, warehouse: Warehouse, by_header: bool) -> DataFrame:
    bronze.CsvLoader(warehouse, by_header).load_landed(landing)
    return banner_csv.union_by_position(lambda feed: warehouse.raw_rows(feed).read())


def _ingest(
    spark: SparkSession, landing_dir: str, output_dir: str | None, feed: TransactionFeed
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, output_dir)
    loader = bronze.TransactionLoader(warehouse, feed)
    loader.load_landed(Landing(spark, landing_dir))
    return warehouse.raw_transactions(feed.file_format).read(), loader.quarantine.read()


def _load_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: TransactionFeed,
    strict: bool,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    silver.load_fact(warehouse, open_raw_dataset(spark, data_dir), [feed], strict)
    return warehouse.fact.part(feed.client_source).read().select(*FACT_LINE)


def _initialize_fact(landing: Landing, warehouse: Warehouse) -> None:
    missing_feeds = [
        feed
        for feed in TRANSACTION_FEEDS
        if not warehouse.fact.part(feed.client_source).version()
    ]
    silver.load_fact(warehouse, LandedData(landing), missing_feeds)
