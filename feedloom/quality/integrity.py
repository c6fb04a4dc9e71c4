"""Check referential integrity and recover missing values from other feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import is_non_empty
from feedloom.model import (
    DIM_CUSTOMERS,
    FACT_KEY,
    UNKNOWN_CUSTOMER,
    UNKNOWN_ORDER,
    extract_client,
    is_known_date,
)
from feedloom.operators.dedupe import keep_last
from feedloom.operators.joins import lookup, union_by_name

_EMBEDDED_CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "client_source")


def get_known_keys(
    customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return every `key` that a foreign key can reference, with the `domain` in which it is unique."""
    return union_by_name(
        table.select(_key_domain(key).alias("domain"), F.col(key).alias("key"))
        for table, key in (
            (customers, "customer_key"),
            (products, "sku"),
            (orders, "order_id"),
        )
    )


def find_orphan_keys(
    fact: DataFrame, orders: DataFrame, payments: DataFrame, known_keys: DataFrame
) -> DataFrame:
    """Find foreign keys with no match in their domain, per relation and source. Nulls and placeholders are ignored.

    References are aggregated per key before the join to `known_keys`, so hot keys do not skew it.
    """
    references = union_by_name(
        [
            _explode_foreign_keys(
                fact,
                fact_customer="customer_key",
                fact_product="sku",
                fact_order="order_id",
            ),
            _explode_foreign_keys(orders, order_customer="customer_key"),
            _explode_foreign_keys(payments, payment_order="order_id"),
        ]
    ).where(~F.col("missing_key").isin(UNKNOWN_CUSTOMER, UNKNOWN_ORDER))
    key_counts = references.groupBy(
        "relation", "client_source", "domain", "missing_key"
    ).count()
    orphans = key_counts.join(
        known_keys.withColumnRenamed("key", "missing_key"),
        ["domain", "missing_key"],
        "left_anti",
    )
    return orphans.selectExpr(
        "relation", "client_source", "domain", "missing_key", "count AS n_rows"
    )


def find_missing_customers(
    fact: DataFrame, headers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find fact table customers missing from the dimension, with the details embedded in their latest record."""
    fact_customers = fact.groupBy("customer_key").agg(F.count("*").alias("n_fact_rows"))
    missing = fact_customers.join(customers, "customer_key", "left_anti")
    latest = keep_last(
        headers.where(F.col("customer_key") != UNKNOWN_CUSTOMER),
        ["customer_key"],
        ["landed_at", "client_source", "file_name", "record_pos"],
    )
    return missing.join(latest, "customer_key", "left").select(
        "customer_key", *_EMBEDDED_CUSTOMER_COLUMNS, "n_fact_rows"
    )


def add_inferred_customers(
    customers: DataFrame, missing_customers: DataFrame
) -> DataFrame:
    """Append the result of `find_missing_customers` to the dimension, leaving their segment and activity null."""
    return customers.unionByName(missing_customers, allowMissingColumns=True).select(
        *DIM_CUSTOMERS
    )


def find_recoverable_fields(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Look up the missing dates, customers and SKUs of deduplicated line items in the same client's other feeds.

    Dates and customers come from the order. A SKU is recovered if exactly one product name matches the description.
    """
    is_date_missing = ~is_known_date("order_date")
    is_sku_missing = ~is_non_empty("sku")
    is_customer_missing = F.col("customer_key") == UNKNOWN_CUSTOMER
    client = extract_client().alias("client")
    order_lookup = orders.where(F.col("order_id") != UNKNOWN_ORDER).select(
        client,
        "order_id",
        F.when(~is_date_missing, F.col("order_date")).alias("known_date"),
        F.when(~is_customer_missing, F.col("customer_key")).alias("known_customer"),
    )
    sku_lookup = (
        products.where(F.col("product_name").isNotNull())
        .groupBy(client, F.lower(F.trim("product_name")).alias("name"))
        .agg(F.min("sku").alias("known_sku"), F.count("*").alias("n_products"))
        .where("n_products = 1")
    )
    normalized_name = F.lower(F.trim("description")).alias("name")
    incomplete = items.where(
        is_date_missing | is_customer_missing | is_sku_missing
    ).select("*", client, normalized_name)
    return lookup(
        lookup(incomplete, order_lookup, ["client", "order_id"]),
        sku_lookup,
        ["client", "name"],
    ).select(
        *FACT_KEY,
        F.when(is_date_missing, F.col("known_date")).alias("recovered_date"),
        F.when(is_customer_missing, F.col("known_customer")).alias(
            "recovered_customer_key"
        ),
        F.when(is_sku_missing, F.col("known_sku")).alias("recovered_sku"),
    )


def _key_domain(key: str) -> Column:
    """Return the domain in which a key is looked up. Order ids are per client, while both dimensions are shared."""
    return (
        F.concat(F.lit("order_id of "), extract_client())
        if key == "order_id"
        else F.lit(key)
    )


def _explode_foreign_keys(table: DataFrame, **keys_by_relation: str) -> DataFrame:
    references = (
        F.struct(
            F.lit(relation).alias("relation"),
            _key_domain(key).alias("domain"),
            F.col(key).alias("missing_key"),
        )
        for relation, key in keys_by_relation.items()
    )
    return table.select("client_source", F.inline(F.array(*references)))
