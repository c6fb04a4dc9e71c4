"""Steps that clean or cast one field. Each returns lineage columns, the raw value (`delivered`) and the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds import (
    A_CUSTOMERS,
    A_ORDERS,
    A_PRODUCTS,
    C_CUSTOMERS,
    C_PAYMENTS,
    C_TRANSACTIONS,
    CsvFeed,
)
from feedloom.functions import casts, text
from feedloom.model import DEFAULT_SEGMENT, DEFAULTS, ITEM_LINEAGE
from feedloom.plans.dataset import open_dataset
from feedloom.plans.transactions import explode_items

_RAW_VALUE_COLUMN = "delivered"


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from client A's customer ids."""
    return _transform_column(
        spark, data_dir, A_CUSTOMERS, "customer_id", value=F.trim(_RAW_VALUE_COLUMN)
    )


def strip_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split client A's order channels into the value and its trailing inline note."""
    value = text.strip_inline_note(_RAW_VALUE_COLUMN)
    note = text.note_of(F.col(_RAW_VALUE_COLUMN))
    return _transform_column(
        spark, data_dir, A_ORDERS, "channel", value=value, note=note
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert payment statuses that are empty after cleaning to null."""
    return _transform_column(
        spark, data_dir, C_PAYMENTS, "status", value=text.clean(_RAW_VALUE_COLUMN)
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer ids in client A's orders with the default customer key."""
    customer_key = text.or_default(
        text.clean(_RAW_VALUE_COLUMN), DEFAULTS["customer_key"]
    )
    return _transform_column(
        spark, data_dir, A_ORDERS, "customer_id", value=customer_key
    )


def normalize_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase client A's loyalty tiers, filling missing values with the default segment."""
    segment = F.upper(text.or_default(text.clean(_RAW_VALUE_COLUMN), DEFAULT_SEGMENT))
    return _transform_column(
        spark, data_dir, A_CUSTOMERS, "loyalty_tier", value=segment
    )


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split client C's customer names into first and last name, using the first two words."""
    full_name = text.strip_inline_note(_RAW_VALUE_COLUMN)
    first_name = text.word(full_name, 1)
    last_name = text.word(full_name, 2)
    return _transform_column(
        spark,
        data_dir,
        C_CUSTOMERS,
        "customer_name",
        first_name=first_name,
        last_name=last_name,
    )


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate client A's email addresses, replacing malformed ones with null."""
    return _transform_column(
        spark,
        data_dir,
        A_CUSTOMERS,
        "email",
        value=text.valid_email(text.strip_inline_note(_RAW_VALUE_COLUMN)),
    )


def parse_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the various spellings of client C's `is_active` customer flag as booleans."""
    return _transform_column(
        spark,
        data_dir,
        C_CUSTOMERS,
        "is_active",
        value=casts.parse_boolean(text.strip_inline_note(_RAW_VALUE_COLUMN)),
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payment amounts as exact decimals, preserving the sign."""
    return _transform_column(
        spark,
        data_dir,
        C_PAYMENTS,
        "amount",
        value=casts.parse_money(text.strip_inline_note(_RAW_VALUE_COLUMN)),
    )


def repair_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the absolute value of client A's list prices and flag those that were negative."""
    signed_price = casts.parse_money(text.strip_inline_note(_RAW_VALUE_COLUMN))
    return _transform_column(
        spark,
        data_dir,
        A_PRODUCTS,
        "unit_price",
        value=F.abs(signed_price),
        was_negative=signed_price < 0,
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse client A's order dates. Missing dates get the default and malformed dates become null."""
    order_date = casts.parse_date(
        text.or_default(text.clean(_RAW_VALUE_COLUMN), DEFAULTS["order_date"])
    )
    return _transform_column(spark, data_dir, A_ORDERS, "order_date", value=order_date)


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse client C's item quantities as integers, preserving the sign."""
    items_df = explode_items(
        open_dataset(spark, data_dir).records(C_TRANSACTIONS, ["quantity"])
    )
    raw_quantity = F.col("quantity")
    return items_df.select(
        *ITEM_LINEAGE,
        raw_quantity.alias(_RAW_VALUE_COLUMN),
        casts.parse_quantity(raw_quantity).alias("value")
    )


def _transform_column(
    spark: SparkSession, data_dir: str, feed: CsvFeed, column: str, **results: Column
) -> DataFrame:
    source_df = open_dataset(spark, data_dir).rows(feed)
    return source_df.select(
        "file_name", "line_num", F.col(column).alias(_RAW_VALUE_COLUMN)
    ).withColumns(results)
