"""Conform each client's customer rows and build the customer dimension."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import A_CUSTOMERS, C_CUSTOMERS, CsvFeed
from feedloom.functions.casts import parse_boolean
from feedloom.functions.text import (
    clean,
    is_usable_key,
    or_default,
    valid_email,
    strip_inline_note,
    word,
)
from feedloom.model import DEFAULT_SEGMENT, DIM_CUSTOMERS, ROW_LINEAGE
from feedloom.operators.dedupe import keep_first, keep_last
from feedloom.operators.history import build_scd2_history
from feedloom.operators.joins import union_by_name

# The customer name that client C uses for placeholder rows.
PLACEHOLDER_NAME = "Unknown User"

ATTRIBUTES = ["first_name", "last_name", "email", "customer_segment", "is_active"]


def conform_client_a(raw_df: DataFrame) -> DataFrame:
    """Map client A's rows (separate first and last names, loyalty tier) to the canonical schema."""
    return _conform(
        raw_df,
        A_CUSTOMERS,
        first_name=strip_inline_note("first_name"),
        last_name=strip_inline_note("last_name"),
        segment=clean("loyalty_tier"),
        default_segment=DEFAULT_SEGMENT,
        active=word(strip_inline_note("is_active"), 1),
    )


def conform_client_c(raw_df: DataFrame, keep_unnamed: bool = False) -> DataFrame:
    """Map client C's rows (full name, segment) to the canonical schema.

    Placeholder rows are dropped. Rows with a null name are also dropped unless `keep_unnamed` is set.
    Only the first two words of a name are kept.
    """
    full_name = strip_inline_note("customer_name")
    return _conform(
        without_placeholders(raw_df, keep_unnamed),
        C_CUSTOMERS,
        first_name=word(full_name, 1),
        last_name=word(full_name, 2),
        segment=strip_inline_note("segment"),
        default_segment=None,
        active=strip_inline_note("is_active"),
    )


def without_placeholders(raw_df: DataFrame, keep_unnamed: bool = False) -> DataFrame:
    """Filter out client C's placeholder rows, and rows with a null name unless `keep_unnamed` is set."""
    return raw_df.where(
        or_default(F.col("customer_name") != PLACEHOLDER_NAME, keep_unnamed)
    )


def conform_all(read_rows: Callable[[CsvFeed], DataFrame]) -> DataFrame:
    """Conform and union both clients' customer rows, with lineage and `repairs`. Duplicates are retained."""
    return union_by_name(
        [
            conform_client_a(read_rows(A_CUSTOMERS)),
            conform_client_c(read_rows(C_CUSTOMERS)),
        ]
    )


def keep_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate on the customer key for a full load, keeping the first row by source, file and line."""
    return keep_first(
        deliveries, ["customer_key"], ["client_source", "file_name", "line_num"]
    )


def dimension(deliveries: DataFrame) -> DataFrame:
    """Build the customer dimension with one row per key, taking all attributes from the same source row."""
    return keep_first_deliveries(deliveries).select(*DIM_CUSTOMERS)


def upsert_deliveries(current_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivered row for each customer key into the dimension."""
    latest_df = keep_last(
        deliveries, ["customer_key"], ["landed_at", "file_name", "line_num"]
    ).select(*DIM_CUSTOMERS)
    combined_df = current_df.withColumn("_is_change", F.lit(False)).unionByName(
        latest_df.withColumn("_is_change", F.lit(True))
    )
    return keep_last(combined_df, ["customer_key"], ["_is_change"]).drop("_is_change")


def with_merge_action(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Mark each dimension row as `inserted`, `updated` or `unchanged` relative to `before_df`."""
    values = F.struct(*ATTRIBUTES, "client_source")
    old_values = F.col("_old")
    action = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values == values, "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(
        before_df.select("customer_key", values.alias("_old")), "customer_key", "left"
    )
    return joined_df.select(*DIM_CUSTOMERS, action.alias("merge_action"))


def build_history(deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per client and customer, with contiguous, non-overlapping validity periods."""
    return build_scd2_history(
        deliveries, ["client_source", "customer_key"], ATTRIBUTES
    ).select(
        *DIM_CUSTOMERS,
        F.col("version_num").cast("int"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _conform(
    raw_df: DataFrame,
    feed: CsvFeed,
    *,
    first_name: Column,
    last_name: Column,
    segment: Column,
    default_segment: str | None,
    active: Column,
) -> DataFrame:
    source_email = strip_inline_note("email")
    email = valid_email(source_email)
    is_active = parse_boolean(active)
    repairs = F.struct(
        ((source_email != "") & email.isNull()).alias("invalid_email"),
        ((active != "") & is_active.isNull()).alias("invalid_boolean"),
        (segment.isNull() & F.lit(default_segment is not None)).alias(
            "default_segment"
        ),
    )
    return raw_df.where(is_usable_key(F.col("customer_id"))).select(
        strip_inline_note("customer_id").alias("customer_key"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        email.alias("email"),
        F.upper(or_default(segment, default_segment)).alias("customer_segment"),
        is_active.alias("is_active"),
        F.lit(feed.client_source).alias("client_source"),
        *ROW_LINEAGE,
        repairs.alias("repairs"),
    )
