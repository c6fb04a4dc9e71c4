"""Data quality jobs for deliveries and loads.

`data_dir` may be a landing area or a loaded warehouse. Jobs that inspect whole files require the
landing area.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds import A_TRANSACTIONS, C_TRANSACTIONS, TRANSACTION_FEEDS
from feedloom.model import DIM_CUSTOMERS, DIM_PRODUCTS
from feedloom.operators.joins import union_by_name
from feedloom.plans import customers, products, silver, transactions
from feedloom.plans.dataset import LandedData, open_dataset
from feedloom.plans.transactions import CUSTOMER_FIELDS, DEDUPE_FIELDS, HEADER_FIELDS
from feedloom.quality import (
    arrivals,
    audit,
    drift,
    duplicates,
    integrity,
    profile,
    reconcile,
)
from feedloom.runtime import materialize, run_concurrently
from feedloom.sources import deliveries
from feedloom.sources.landing import Landing
from feedloom.storage.warehouse import Warehouse


def line_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered line item with its original signs and whether it was kept in the fact table."""
    fields = (*DEDUPE_FIELDS, "description", "quantity", "unit_price")
    return audit.get_item_outcomes(open_dataset(spark, data_dir).line_items(fields))


def load_balance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile each transaction file's record and item counts between landing and the fact table."""
    data = LandedData(Landing(spark, landing_dir))
    tasks = [
        partial(audit.file_balance, data.records(feed, DEDUPE_FIELDS), feed)
        for feed in TRANSACTION_FEEDS
    ]
    return union_by_name(run_concurrently(spark, tasks))


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows changed by each repair rule."""
    data = open_dataset(spark, data_dir)
    deduplicated = {
        "fact_transactions": transactions.deduplicate_items(data.line_items()),
        "dim_customers": customers.keep_first_deliveries(data.customer_deliveries()),
        "dim_products": products.first_deliveries(data.product_deliveries()),
    }
    return union_by_name(
        audit.count_repairs(table_name, df) for table_name, df in deduplicated.items()
    )


def validate_fact_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered value that violates the fact table's types and would fail a strict load."""
    return silver.find_type_violations(open_dataset(spark, data_dir)).drop("delivered")


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the bronze CSV tables before any cleaning."""
    return profile.profile_columns(
        profile.unpivot_fields(open_dataset(spark, data_dir).rows)
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the format patterns in each bronze CSV column to help detect new date or number formats."""
    return profile.profile_value_patterns(
        profile.unpivot_fields(open_dataset(spark, data_dir).rows)
    )


def extract_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate inline notes from field values across all bronze CSV tables."""
    return profile.annotations(
        profile.unpivot_fields(open_dataset(spark, data_dir).rows)
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys delivered more than once, and list their conflicting attributes."""
    data = open_dataset(spark, data_dir)
    return duplicates.find_conflicting_keys(
        "dim_customers", DIM_CUSTOMERS, data.customer_deliveries()
    ).unionByName(
        duplicates.find_conflicting_keys(
            "dim_products", DIM_PRODUCTS, data.product_deliveries()
        )
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transactions, distinguishing resends from conflicting copies."""
    return duplicates.find_duplicate_transactions(
        open_dataset(spark, data_dir).headers(HEADER_FIELDS)
    )


def duplicate_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Detect transaction files that were uploaded again under another name."""
    landing = Landing(spark, landing_dir)

    def compute_digests(file_format: str) -> DataFrame:
        if landing.bulk_files(file_format) is None:
            files = duplicates.with_body_digest(landing.ordinary_files(file_format))
        else:
            lines = deliveries.read_file_lines(landing, file_format)
            files = duplicates.with_line_digest(
                deliveries.list_landed_files(landing, file_format), lines
            )
        return files.withColumn("file_format", F.lit(file_format))

    return duplicates.find_duplicate_files(
        union_by_name(compute_digests(feed.file_format) for feed in TRANSACTION_FEEDS)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments settled twice under different ids, which deduplication by key cannot catch."""
    return duplicates.find_duplicate_charges(open_dataset(spark, data_dir).payments())


def xml_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover every element and attribute path in the XML feed, and whether silver uses it."""
    return drift.xml_paths(
        open_dataset(spark, data_dir).documents(A_TRANSACTIONS), A_TRANSACTIONS.layout
    )


def rescue_xml_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paths and text values of undeclared XML elements, which silver ignores."""
    return drift.extract_undeclared_xml_fields(
        open_dataset(spark, data_dir).documents(A_TRANSACTIONS), A_TRANSACTIONS.layout
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover every path and value type in the JSON feed, and flag paths whose type varies."""
    return drift.discover_json_paths(
        open_dataset(spark, data_dir).documents(C_TRANSACTIONS), C_TRANSACTIONS.layout
    )


def rescue_json_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paths and text values of undeclared JSON keys, which silver ignores."""
    return drift.extract_undeclared_json_fields(
        open_dataset(spark, data_dir).documents(C_TRANSACTIONS), C_TRANSACTIONS.layout
    )


def csv_header_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check each pending CSV file's header and structure before a positional load can misalign its columns."""
    landing = Landing(spark, landing_dir)

    def summarize_bulk(files: DataFrame) -> DataFrame:
        return drift.bulk_csv_outlines(
            files, deliveries.bulk_numbered_lines(landing, "csv", files)
        )

    return drift.compare_csv_headers(
        deliveries.read_regular_and_bulk(
            landing, "csv", drift.csv_outlines, summarize_bulk
        )
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity across the fact table, dimensions, orders and payments."""
    data = open_dataset(spark, data_dir)
    known_keys = integrity.get_known_keys(
        data.dim_customers(), data.dim_products(), data.orders()
    )
    fact = data.fact(["customer_key", "order_id"])
    return integrity.find_orphan_keys(
        fact, data.orders(), data.payments(), known_keys
    ).drop("domain")


def infer_missing_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add customers found only in transactions to the stored dimension, and return those added."""
    data = open_dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.dim_customers.version():
        silver.replace_client_rows(warehouse.dim_customers, data.dim_customers())
    existing = warehouse.dim_customers.read()
    fields = ("customer_key", *CUSTOMER_FIELDS)
    data = data.parsed_once((*DEDUPE_FIELDS, *fields))
    missing = materialize(
        integrity.find_missing_customers(
            data.fact(["customer_key"]), data.headers(fields), existing
        )
    )
    silver.write_dimension(
        warehouse.dim_customers,
        integrity.add_inferred_customers(existing, missing),
        "inferred",
    )
    return missing


def recover_fact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing transaction dates, customers and SKUs from the order files and the catalog."""
    data = open_dataset(spark, data_dir)
    items = data.line_items(
        (*DEDUPE_FIELDS, "order_id", "order_date", "customer_key", "description")
    )
    return integrity.find_recoverable_fields(
        transactions.deduplicate_items(items), data.orders(), data.dim_products()
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with transactions, flagging unmatched records and sales on orders that are not completed."""
    data = open_dataset(spark, data_dir)
    return reconcile.reconcile_orders_with_transactions(
        data.orders(), data.totals(["order_id", "customer_key", "order_date"])
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile client C's billed amounts with settlements and refunds, per order and currency."""
    data = open_dataset(spark, data_dir)
    return reconcile.reconcile_bills_with_payments(
        data.totals(["order_id", "currency"], C_TRANSACTIONS), data.payments()
    )


def price_variance_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line item's sale price with the list price as of its order date."""
    data = open_dataset(spark, data_dir)
    fact = data.stored_fact(["order_date", "unit_price", "currency"])
    return reconcile.compare_with_list_prices(fact, data.product_deliveries())


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of transaction numbers that have no readable record."""
    return arrivals.find_sequence_gaps(
        open_dataset(spark, data_dir).headers(["transaction_id"])
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction arrival lag per source and order month."""
    return arrivals.compute_arrival_lags(
        open_dataset(spark, data_dir).headers(["transaction_id", "order_date"])
    )


def sender_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank transaction file senders by their faulty records, and report each one's longest gap between deliveries."""
    data = LandedData(Landing(spark, landing_dir))
    return arrivals.score_senders(
        union_by_name(
            transactions.with_header(data.records(feed, HEADER_FIELDS), feed)
            for feed in TRANSACTION_FEEDS
        )
    )
