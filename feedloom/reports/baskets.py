"""Market basket analysis: products that are frequently bought together."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.measures import ratio
from feedloom.functions.text import is_non_empty
from feedloom.operators.itemsets import find_frequent_itemsets


def find_frequent_sku_sets(
    fact: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return each source's SKU sets that occur in at least `min_baskets` transactions and meet `min_support`."""
    basket_items = fact.where(
        is_non_empty("transaction_id") & is_non_empty("sku")
    ).selectExpr("client_source AS scope", "transaction_id AS basket", "sku AS item")
    return find_frequent_itemsets(
        basket_items, max_size, min_baskets, min_support
    ).select(
        F.col("scope").alias("client_source"),
        F.array_join("items", "|").alias("skus"),
        F.size("items").alias("n_skus"),
        "n_baskets",
        ratio(F.col("n_baskets"), F.col("n_in_scope")).alias("support"),
    )
