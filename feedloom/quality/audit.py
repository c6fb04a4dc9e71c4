"""Audit line item outcomes and the repairs applied when loading silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import TransactionFeed
from feedloom.functions.measures import ratio, sum_or_zero
from feedloom.model import FACT_KEY, ITEM_LINEAGE
from feedloom.operators.joins import lookup
from feedloom.plans.transactions import deduplicate_items, line_items, is_fact_eligible
from feedloom.runtime import materialize
from feedloom.sources.records import count_items

_AUDIT_COLUMNS = (
    "transaction_id",
    "sku",
    "description",
    "signed_quantity",
    "signed_unit_price",
    "signed_total",
)


def get_item_outcomes(items: DataFrame) -> DataFrame:
    """Return each delivered line item with its `outcome` and the location of the copy kept in the fact table."""
    items = materialize(
        items.select(
            "client_source", *ITEM_LINEAGE, *_AUDIT_COLUMNS, "total_amount", "eligible"
        )
    )
    lineage = F.struct(*ITEM_LINEAGE)
    is_eligible = F.col("eligible")
    deduplicated = deduplicate_items(items).select(*FACT_KEY, lineage.alias("kept"))
    return lookup(items, deduplicated, FACT_KEY).select(
        "client_source",
        *ITEM_LINEAGE,
        *_AUDIT_COLUMNS,
        F.when(~is_eligible, "no_id")
        .when(lineage == F.col("kept"), "kept")
        .otherwise("duplicate")
        .alias("outcome"),
        F.when(is_eligible, F.col("kept.file_name")).alias("kept_file_name"),
        F.when(is_eligible, F.col("kept.record_pos")).alias("kept_record_pos"),
    )


def file_balance(records: DataFrame, feed: TransactionFeed) -> DataFrame:
    """Count records and items per file, breaking items down by outcome: missing id, duplicate or kept."""
    records = materialize(records)
    is_readable = F.col("readable")
    n_items = F.when(is_readable, count_items())
    delivered_counts = records.groupBy("file_name").agg(
        F.count_if(is_readable).alias("n_records"),
        F.count_if(~is_readable).alias("n_unreadable"),
        F.count_if(n_items == 0).alias("n_itemless"),
        sum_or_zero(n_items).alias("n_items"),
        sum_or_zero(F.when(~is_fact_eligible(feed), n_items)).alias("n_no_id"),
    )
    kept_counts = (
        deduplicate_items(line_items(records, feed)).groupBy("file_name").count()
    )
    n_kept = F.coalesce("count", F.lit(0))
    return delivered_counts.join(kept_counts, "file_name", "left").select(
        F.lit(feed.client_source).alias("client_source"),
        *delivered_counts.columns,
        (F.col("n_items") - F.col("n_no_id") - n_kept).alias("n_duplicate"),
        n_kept.alias("n_kept"),
    )


def count_repairs(table_name: str, df: DataFrame) -> DataFrame:
    """Count the rows flagged in a table's `repairs` struct, per source and repair rule."""
    rules = df.schema["repairs"].dataType.names
    counts = df.groupBy("client_source").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(f"repairs.{rule}").alias(rule) for rule in rules),
    )
    return counts.unpivot(
        ["client_source", "n_rows"], rules, "rule", "n_repaired"
    ).select(
        F.lit(table_name).alias("table_name"),
        "client_source",
        "rule",
        "n_repaired",
        "n_rows",
        ratio(F.col("n_repaired"), F.col("n_rows")).alias("share"),
    )
