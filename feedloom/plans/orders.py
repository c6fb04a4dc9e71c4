"""Conform orders and payments and resolve each to its latest state."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import A_ORDERS, C_ORDERS, C_PAYMENTS, CsvFeed
from feedloom.functions.casts import parse_currency, parse_date, parse_money
from feedloom.functions.text import clean, is_usable_key, or_default
from feedloom.model import DEFAULTS, ORDERS, PAYMENTS, ROW_LINEAGE
from feedloom.operators.dedupe import keep_last
from feedloom.operators.joins import union_by_name

# Order and payment statuses used by downstream jobs.
COMPLETED = "COMPLETED"
SETTLED = "SETTLED"
FAILED = "FAILED"
REFUNDED = "REFUNDED"

_ORDER_KEY = ("client_source", "order_id")
_RECENCY_COLUMNS = ("landed_at", "file_name", "line_num")


def conform_orders(raw_df: DataFrame, feed: CsvFeed) -> DataFrame:
    """Clean and cast raw order rows without deduplicating. Supports streaming DataFrames."""
    typed_df = raw_df.select(
        F.lit(feed.client_source).alias("client_source"),
        clean("order_id").alias("order_id"),
        or_default(clean("customer_id"), DEFAULTS["customer_key"]).alias(
            "customer_key"
        ),
        parse_date(_clean_or_default("order_date")).alias("order_date"),
        F.upper(clean("order_status")).alias("order_status"),
        (
            clean("channel")
            if "channel" in feed.columns
            else F.lit(None).cast("string")
        ).alias("channel"),
        *ROW_LINEAGE,
    )
    return typed_df.where(is_usable_key(F.col("order_id")))


def conform_payments(raw_df: DataFrame) -> DataFrame:
    """Clean and cast raw payment rows without deduplicating. Supports streaming DataFrames.

    Negative amounts are treated as sign errors and made positive, except on refunds.
    """
    status = F.upper(clean("status"))
    amount = parse_money(clean("amount"))
    typed_df = raw_df.select(
        clean("payment_id").alias("payment_id"),
        _clean_or_default("order_id").alias("order_id"),
        _clean_or_default("payment_method").alias("payment_method"),
        F.when(status == REFUNDED, amount).otherwise(F.abs(amount)).alias("amount"),
        parse_currency(_clean_or_default("currency")).alias("currency"),
        status.alias("status"),
        F.lit(C_PAYMENTS.client_source).alias("client_source"),
        *ROW_LINEAGE,
    )
    return typed_df.where(is_usable_key(F.col("payment_id")))


def conform_all(read_feed: Callable[[CsvFeed], DataFrame]) -> DataFrame:
    """Conform and union both clients' order deliveries."""
    return union_by_name(
        conform_orders(read_feed(feed), feed) for feed in (A_ORDERS, C_ORDERS)
    )


def get_latest_orders(deliveries: DataFrame) -> DataFrame:
    """Return the latest record for each client and order."""
    return keep_last(deliveries, _ORDER_KEY, _RECENCY_COLUMNS).drop(*ROW_LINEAGE)


def summarize_orders(deliveries: DataFrame) -> DataFrame:
    """Like `get_latest_orders`, but add the first landing time and delivery count, at the cost of an extra shuffle."""
    return _get_latest_state(deliveries.distinct(), _ORDER_KEY).select(*ORDERS)


def get_latest_payments(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each payment, with its first landing time."""
    return _get_latest_state(conform_payments(raw_df), ["payment_id"]).select(*PAYMENTS)


def _get_latest_state(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [
        name
        for name in deliveries.columns
        if name not in keys and name not in ROW_LINEAGE
    ]
    summary_df = deliveries.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*_RECENCY_COLUMNS)).alias("latest"),
        F.min("landed_at").alias("first_landed_at"),
        F.count("*").alias("n_deliveries"),
    )
    return summary_df.select("*", "latest.*")


def _clean_or_default(name: str) -> Column:
    return or_default(clean(name), DEFAULTS[name])
