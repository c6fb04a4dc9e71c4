"""Build the product dimension and price history from both clients' catalogs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import A_PRODUCTS, C_PRODUCTS, CsvFeed
from feedloom.functions.casts import parse_currency, parse_money
from feedloom.functions.text import clean, is_usable_key
from feedloom.model import DIM_PRODUCTS, MONEY, ROW_LINEAGE
from feedloom.operators.dedupe import keep_first
from feedloom.operators.history import build_scd2_history
from feedloom.operators.joins import union_by_name


def union_catalogs(read_feed: Callable[[CsvFeed], DataFrame]) -> DataFrame:
    """Union both clients' raw catalog rows, tagging each with its `client_source`."""
    feeds = (A_PRODUCTS, C_PRODUCTS)
    return union_by_name(
        read_feed(feed).withColumn("client_source", F.lit(feed.client_source))
        for feed in feeds
    )


def conform(raw_df: DataFrame) -> DataFrame:
    """Clean and cast catalog rows tagged with `client_source`, recording their `repairs`. Does not deduplicate."""
    price_text = clean("unit_price")
    price = parse_money(price_text)
    repairs = F.struct(
        (price < 0).alias("negative_price"),
        (price_text.isNotNull() & price.isNull()).alias("invalid_price"),
    )
    typed_df = raw_df.select(
        *(clean(name).alias(name) for name in ("sku", "product_name", "category")),
        F.abs(price).alias("unit_price"),
        parse_currency(clean("currency")).alias("currency"),
        "client_source",
        *ROW_LINEAGE,
        repairs.alias("repairs"),
    )
    return typed_df.where(is_usable_key(F.col("sku")))


def conform_all(read_feed: Callable[[CsvFeed], DataFrame]) -> DataFrame:
    """Union and conform both clients' product deliveries."""
    return conform(union_catalogs(read_feed))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by SKU as a full load does, keeping the first row by source, file and line."""
    return keep_first(deliveries, ["sku"], ["client_source", "file_name", "line_num"])


def dimension(deliveries: DataFrame) -> DataFrame:
    """Build the product dimension with one row per SKU, including inactive and placeholder products."""
    return first_deliveries(deliveries).select(*DIM_PRODUCTS)


def filter_valid_prices(deliveries: DataFrame) -> DataFrame:
    """Keep rows with a non-null list price and currency."""
    return deliveries.where(
        F.col("unit_price").isNotNull() & F.col("currency").isNotNull()
    )


def build_price_history(deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 list price history per client and SKU, with the change from the previous period."""
    history_df = build_scd2_history(
        filter_valid_prices(deliveries),
        ["client_source", "sku"],
        ["unit_price", "currency"],
    )
    price_change = F.when(
        F.col("currency") == F.col("replaced.currency"),
        F.col("unit_price") - F.col("replaced.unit_price"),
    )
    output_columns = (
        "client_source",
        "sku",
        "valid_from",
        "valid_to",
        "unit_price",
        "currency",
    )
    return history_df.select(
        *output_columns, price_change.cast(MONEY).alias("price_change")
    )
