"""Detect duplicate keys, transactions, files and payments."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.measures import (
    interval,
    has_multiple_values,
    interval_to_seconds,
)
from feedloom.functions.text import extract_file_body, is_banner, is_blank, is_non_empty
from feedloom.model import UNKNOWN_ORDER, Schema
from feedloom.operators.joins import lookup
from feedloom.operators.ordered import scan_in_order
from feedloom.plans.orders import SETTLED
from feedloom.runtime import materialize

DOUBLE_CHARGE_WINDOW = datetime.timedelta(hours=72)

_HEX_DIGITS_PER_LONG = 15


def find_conflicting_keys(
    dimension: str, schema: Schema, deliveries: DataFrame
) -> DataFrame:
    """Find dimension keys delivered more than once, and list the columns whose values differ."""
    key, *attributes = schema
    variants = (
        deliveries.select(*schema, "file_name", "line_num")
        .distinct()
        .groupBy(*schema)
        .count()
    )
    key_stats = variants.groupBy(F.col(key).alias("business_key")).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_variants"),
        F.concat_ws(
            ",",
            *(F.when(has_multiple_values(name), name) for name in sorted(attributes))
        ).alias("differing_columns"),
    )
    return key_stats.where("n_rows > 1").select(
        F.lit(dimension).alias("dimension"), "*"
    )


def find_duplicate_transactions(headers: DataFrame) -> DataFrame:
    """Find transactions with multiple records, distinguishing `conflicting` copies from harmless resends."""
    compared_columns = (
        "order_id",
        "customer_key",
        "order_date",
        "total_amount",
        "payment_method",
        "n_items",
    )
    transactions = (
        headers.where(is_non_empty("transaction_id"))
        .groupBy("client_source", "transaction_id")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("file_name").alias("n_files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
            has_multiple_values(*compared_columns).alias("conflicting"),
        )
    )
    return transactions.where("n_copies > 1")


def with_body_digest(files: DataFrame) -> DataFrame:
    """Replace `content` with a SHA-256 `digest` of its body, ignoring banners, blank lines and line endings."""
    return files.withColumn(
        "digest", F.sha2(extract_file_body(F.col("content")), 256)
    ).drop("content")


def with_line_digest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a `digest` of each file's body, computed from its numbered lines. Files with no body are dropped.

    Each line is hashed with its position in the body, and the hashes are XORed in any order, so no task needs a
    whole file. These digests can be compared with each other, but not with those of `with_body_digest`.
    """
    text = F.col("line_text")
    body = (
        lines.where(~is_blank(text) & ~is_banner(text))
        .withColumn("hash", F.sha2(text, 256))
        .drop("line_text")
    )
    numbered = scan_in_order(
        body, ["file_name"], ["line_num"], running={"place": F.lit(1)}
    )
    hashed = numbered.withColumn("hash", F.sha2(F.concat_ws(" ", "place", "hash"), 256))
    chunks = (
        F.substring("hash", 1 + i * _HEX_DIGITS_PER_LONG, _HEX_DIGITS_PER_LONG)
        for i in range(4)
    )
    digest = F.concat_ws(
        "-", *(F.bit_xor(F.conv(chunk, 16, 10).cast("long")) for chunk in chunks)
    )
    return files.join(
        hashed.groupBy("file_name").agg(digest.alias("digest")), "file_name"
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files whose body `digest` matches that of an earlier file with the same `file_format`."""
    delivery = F.struct("landed_at", "file_name", "sender_id")
    digests = materialize(files)
    originals = (
        digests.where(F.col("digest") != F.sha2(F.lit(""), 256))
        .groupBy("file_format", "digest")
        .agg(F.min(delivery).alias("original"), F.count("*").alias("n_files"))
        .where("n_files > 1")
    )
    with_original = lookup(digests, originals, ["file_format", "digest"], "inner")
    return with_original.where("file_name != original.file_name").select(
        "file_format",
        "file_name",
        F.col("original.file_name").alias("original_file_name"),
        interval_to_seconds(F.col("landed_at") - F.col("original.landed_at")).alias(
            "delay_seconds"
        ),
        F.col("sender_id").eqNullSafe(F.col("original.sender_id")).alias("same_sender"),
    )


def find_duplicate_charges(
    payments: DataFrame, window: datetime.timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Find settled payments within `window` of the previous one for the same order, method, currency and amount."""
    charges = payments.where(
        (F.col("status") == SETTLED)
        & (F.col("amount") > 0)
        & F.col("currency").isNotNull()
        & (F.col("order_id") != UNKNOWN_ORDER)
    )
    order_by = ["first_landed_at", "payment_id"]
    with_previous = scan_in_order(
        charges,
        ["order_id", "payment_method", "currency", "amount"],
        order_by,
        previous={"earlier": F.struct(*order_by)},
    )
    gap = F.col("first_landed_at") - F.col("earlier.first_landed_at")
    return with_previous.where(gap <= interval(window)).select(
        "payment_id",
        F.col("earlier.payment_id").alias("previous_payment_id"),
        "order_id",
        "amount",
        "currency",
        interval_to_seconds(gap).alias("gap_seconds"),
    )
