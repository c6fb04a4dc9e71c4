"""Steps that filter, tag, conform, union and deduplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds import A_CUSTOMERS, C_CUSTOMERS, C_PAYMENTS
from feedloom.functions.text import is_non_empty, is_footer
from feedloom.model import DIM_CUSTOMERS
from feedloom.plans import customers, orders, products
from feedloom.plans.dataset import open_dataset, open_raw_dataset


def drop_csv_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop footer lines that were loaded as client A's customer rows."""
    return (
        open_dataset(spark, data_dir)
        .rows(A_CUSTOMERS)
        .where(~is_footer(F.col("customer_id")).eqNullSafe(True))
    )


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop client A's customer rows that have no id."""
    return (
        open_dataset(spark, data_dir)
        .rows(A_CUSTOMERS)
        .where(is_non_empty("customer_id"))
    )


def drop_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop client C's customer rows that have a placeholder or missing name."""
    return customers.without_placeholders(
        open_dataset(spark, data_dir).rows(C_CUSTOMERS)
    )


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag both clients' product catalog rows with their source."""
    return products.union_catalogs(open_dataset(spark, data_dir).rows)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw payment row to the canonical column names and types."""
    return orders.conform_payments(open_dataset(spark, data_dir).rows(C_PAYMENTS))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both clients' conformed customers, keeping duplicates."""
    return open_dataset(spark, data_dir).customer_deliveries().select(*DIM_CUSTOMERS)


def dedupe_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction lines, returning the top-ranked row per key with its total and lineage."""
    return open_raw_dataset(spark, data_dir).fact(fields=())
