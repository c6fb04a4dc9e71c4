"""Fuzzy matching of customers and products across two sources."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import is_non_empty
from feedloom.model import MONEY
from feedloom.operators.joins import lookup, tiled_join
from feedloom.operators.similarity import find_best_matches, match_within_one_edit
from feedloom.runtime import materialize

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def find_similar_customers(
    customers: DataFrame, source_a: str, source_c: str
) -> DataFrame:
    """Return all cross-source customer pairs with the same last name and first names at most one edit apart.

    Matching runs on distinct lowercased names, and only the matches are joined back to accounts.
    """
    normalized = materialize(
        customers.where(
            is_non_empty("first_name") & is_non_empty("last_name")
        ).selectExpr(
            "client_source",
            "customer_key",
            "lower(email) AS email",
            "lower(last_name) AS block",
            "lower(first_name) AS text",
        )
    )
    side_a, side_c = (
        normalized.where(F.col("client_source") == source)
        for source in (source_a, source_c)
    )
    accounts_a = side_a.selectExpr(
        "block", "text AS left", "customer_key AS customer_key_a", "email AS email_a"
    )
    accounts_c = side_c.selectExpr(
        "block", "text AS right", "customer_key AS customer_key_c", "email AS email_c"
    )
    matched_a = materialize(
        lookup(
            accounts_a,
            match_within_one_edit(side_a, side_c),
            ["block", "left"],
            "inner",
        )
    )
    return tiled_join(matched_a, accounts_c, ["block", "right"]).selectExpr(
        "customer_key_a",
        "customer_key_c",
        "distance AS name_distance",
        "email_a = email_c AS same_email",
    )


def find_similar_products(
    products: DataFrame,
    source_a: str,
    source_c: str,
    threshold: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Match each `source_c` product to the closest `source_a` product by Jaccard similarity of name tokens.

    Products with no match at or above `threshold` are dropped. Ties are broken by the lowest SKU.
    """
    tokens = F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(F.lower("product_name"), F.lit(WORD_PATTERN), 0)
        )
    )
    offer = F.struct("sku", "unit_price", "currency")
    offers = materialize(
        products.select("client_source", tokens.alias("tokens"), offer.alias("offer"))
    )
    with_tokens = offers.where(F.size("tokens") > 0)
    side_a, side_c = (
        with_tokens.where(F.col("client_source") == source)
        for source in (source_a, source_c)
    )

    best_matches = find_best_matches(
        side_c, side_a.selectExpr("tokens", "offer AS partner"), threshold
    )
    matched = lookup(side_c, best_matches, ["tokens"], "inner").withColumnsRenamed(
        {"offer": "c", "partner": "a"}
    )
    price_diff = F.when(
        F.col("c.currency") == F.col("a.currency"),
        F.col("c.unit_price") - F.col("a.unit_price"),
    )
    return matched.select(
        F.col("c.sku").alias("sku_c"),
        F.col("a.sku").alias("sku_a"),
        "similarity",
        price_diff.cast(MONEY).alias("price_difference"),
    )
