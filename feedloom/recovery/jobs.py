"""Recovery jobs. `data_dir` is a loaded warehouse or a landing area."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.feeds import TRANSACTION_FEEDS
from feedloom.operators.joins import union_by_name
from feedloom.plans import silver
from feedloom.plans.dataset import open_dataset
from feedloom.quality import integrity
from feedloom.recovery import salvage, shifts, values


def salvage_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover line items from quarantined records and files, and flag those missing from the fact table."""
    data = open_dataset(spark, data_dir)
    items = union_by_name(
        salvage.salvage_items(data.rejects(feed), data.documents(feed), feed)
        for feed in TRANSACTION_FEEDS
    )
    return salvage.compare_with_fact(items, data.fact(fields=()))


def realign_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV rows with a missing field, and identify the correct column for each shifted value."""
    return shifts.find_shifted_values(open_dataset(spark, data_dir))


def suggest_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for numbers and dates that were parsed as null because of their format, such as `12,50`."""
    return values.reparse_malformed_values(
        silver.find_type_violations(open_dataset(spark, data_dir))
    )


def suggest_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended customer, product or order for misspelled foreign keys."""
    data = open_dataset(spark, data_dir)
    known_keys = integrity.get_known_keys(
        data.dim_customers(), data.dim_products(), data.orders()
    )
    orphans = integrity.find_orphan_keys(
        data.fact(["customer_key", "order_id"]),
        data.orders(),
        data.payments(),
        known_keys,
    )
    return values.match_orphan_keys(orphans, known_keys)
