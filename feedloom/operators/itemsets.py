"""Exact mining of size-bounded frequent itemsets using pattern growth.

MLlib's FP-growth cannot limit itemset size, so a few identical baskets of a hundred items would
make it enumerate every subset. Here itemsets grow one item at a time, and each basket keeps only
the items that can still extend the prefix. Counts are partially aggregated before each shuffle.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup, union_by_name
from feedloom.runtime import materialize, materialize_to_scratch


def find_frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find the itemsets of 2 to `max_size` items that meet `min_baskets` and `min_support` within a scope.

    `basket_items` has distinct rows of `scope`, `basket` and `item`. The result has `scope`, the sorted
    `items`, `n_baskets` (baskets containing the itemset) and `n_in_scope` (all baskets in the scope).

    Only frequent items are collected into arrays. Their number per scope is bounded by the mean basket
    size divided by `min_support`, regardless of the size of any single basket.
    """
    basket_items = materialize(basket_items)
    n_baskets = F.col("n_baskets")
    meets_support = (
        n_baskets * min_support.denominator
        >= F.col("n_in_scope") * min_support.numerator
    )
    is_frequent = (n_baskets >= min_baskets) & meets_support
    scope_sizes = basket_items.groupBy("scope").agg(
        F.count_distinct("basket").alias("n_in_scope")
    )
    item_counts = lookup(
        basket_items.groupBy("scope", "item").agg(F.count("*").alias("n_baskets")),
        scope_sizes,
        ["scope"],
    )
    baskets = materialize(
        lookup(
            basket_items,
            materialize_to_scratch(item_counts.where(is_frequent)),
            ["scope", "item"],
            "inner",
        )
        .groupBy("scope", "n_in_scope", "basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .where(F.size("rest") > 1)
        .groupBy("scope", "n_in_scope", "rest")
        .agg(F.count("*").alias("weight"))
    )

    levels = []
    prefixes = baskets.withColumn("stem", F.slice("rest", 1, 0))
    for _ in range(2, max_size + 1):
        prefixes = _extend_prefixes(
            _prune_infrequent_items(prefixes, levels[-1]) if levels else prefixes
        )
        counts = (
            prefixes.withColumn("item", F.explode("rest"))
            .groupBy("scope", "n_in_scope", "stem", "item")
            .agg(F.sum("weight").alias("n_baskets"))
        )
        levels.append(materialize_to_scratch(counts.where(is_frequent)))
    return union_by_name(levels).selectExpr(
        "scope", "array_append(stem, item) AS items", "n_baskets", "n_in_scope"
    )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Emit one row per item in `rest`, appending it to the prefix `stem` and keeping only later items in `rest`."""
    exploded = prefixes.where(F.size("rest") > 1).select(
        "*", F.posexplode("rest").alias("index", "item")
    )
    return exploded.withColumns(
        {
            "stem": F.array_append("stem", F.col("item")),
            "rest": F.slice("rest", F.col("index") + 2, F.size("rest")),
        }
    ).drop("index", "item")


def _prune_infrequent_items(
    prefixes: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Drop items that are infrequent together with the prefix, since no superset can be frequent either."""
    extensions = frequent_itemsets.groupBy("scope", "stem").agg(
        F.collect_list("item").alias("allowed")
    )
    joined = lookup(
        prefixes.where("size(rest) > 1"),
        extensions.where("size(allowed) > 1"),
        ["scope", "stem"],
        "inner",
    )
    return joined.withColumn(
        "rest", F.sort_array(F.array_intersect("rest", "allowed"))
    ).drop("allowed")
