"""Naive Bayes classifier that predicts a product's category from the words in its name.

The model is stored as a table of counts, so it scales to any number of categories and words. This matters
because rows with missing fields shift unrelated values into the category column, making its cardinality
unbounded. Categories are scored one-vs-rest, and the one with the highest odds is predicted.

A category's log odds are a baseline, which assumes it shares no words with the name, plus a gain per shared
word. The baseline ranking depends only on category size and word count, and gains are always positive.
A category with no shared words therefore cannot outscore the top baseline category, and only those are pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.matching.lookalikes import WORD_PATTERN
from feedloom.operators.dedupe import keep_first
from feedloom.operators.joins import lookup, tiled_join
from feedloom.runtime import materialize_to_scratch
from feedloom.storage.tables import Table
from feedloom.storage.warehouse import Warehouse

PLACEHOLDER_CATEGORY = "Unknown"

# Example counts per word and category. Every example includes the empty word, so its counts are the category sizes.
MODEL_SCHEMA = {"word": "string", "category": "string", "n": "bigint"}

_HOLDOUT_MODULUS = 5
# Number of pseudo-examples used to smooth a category's word frequency toward the global frequency.
_PRIOR_EXAMPLES = 20


def get_model_table(warehouse: Warehouse) -> Table:
    return warehouse.table("models/product_category", MODEL_SCHEMA)


def assign_data_split(products: DataFrame) -> DataFrame:
    """Split labelled products into `holdout` and `train` by SKU hash and mark the rest `unlabelled`. Drop null names."""
    category = F.col("category")
    data_split = (
        F.when(category.isNull() | (category == PLACEHOLDER_CATEGORY), "unlabelled")
        .when(F.crc32(F.col("sku").cast("binary")) % _HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("train")
    )
    named_products = products.where(F.isnotnull("product_name"))
    return named_products.select(
        "sku", "product_name", "category", data_split.alias("data_role")
    )


def train(examples: DataFrame) -> DataFrame:
    """Build the count table (`MODEL_SCHEMA`) from examples with `product_name` and `category` columns."""
    return _words(examples).groupBy("word", "category").agg(F.count("*").alias("n"))


def predict(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category` and `confidence` to named products. Both are null if the model is empty.

    Out-of-vocabulary words are ignored. Ties are broken by category name in ascending order.
    """
    is_word = F.col("word") != ""
    total = model.where(~is_word).agg(F.sum("n").alias("n_examples"))
    category_sizes = (
        model.where(~is_word)
        .select("category", F.col("n").alias("n_inside"))
        .crossJoin(total)
    )
    word_counts = (
        model.groupBy("word").agg(F.sum("n").alias("n_anywhere")).crossJoin(total)
    )
    known_words = materialize_to_scratch(
        lookup(
            _words(products.select("product_name").distinct()),
            word_counts,
            ["word"],
            "inner",
        )
    )
    absent_log_ratio = _word_log_ratio(F.lit(0))
    present_log_ratio = _word_log_ratio(F.col("n"))
    name_stats = known_words.groupBy("product_name").agg(
        F.count_if(is_word).alias("n_words"),
        F.sum(F.when(is_word, absent_log_ratio).otherwise(0)).alias("if_absent"),
    )

    gains = lookup(model.where(is_word), word_counts, ["word"]).withColumn(
        "gain", present_log_ratio - absent_log_ratio
    )
    query_words = known_words.where(is_word).select("product_name", "word")
    matched_gains = tiled_join(
        query_words, gains.select("word", "category", "gain"), ["word"]
    ).drop("word")
    candidates = matched_gains.unionByName(
        _predict_baseline(name_stats, category_sizes).withColumn("gain", F.lit(0))
    )
    total_gains = candidates.groupBy("product_name", "category").agg(
        F.sum("gain").alias("gain")
    )

    log_odds = _category_baseline_score() + (F.col("if_absent") + F.col("gain")).cast(
        "double"
    )
    scored = lookup(
        lookup(total_gains, category_sizes, ["category"]), name_stats, ["product_name"]
    ).withColumn("log_odds", log_odds)
    predictions = keep_first(scored, ["product_name"], [F.desc("log_odds"), "category"])
    output_exprs = (
        "category AS predicted_category",
        "1 / (1 + exp(-log_odds)) AS confidence",
    )
    return lookup(
        products,
        predictions.selectExpr("product_name", *output_exprs),
        ["product_name"],
    )


def _words(products: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(rf"{WORD_PATTERN}|\z"), 0
    )
    return products.withColumn("word", F.explode(F.array_distinct(words)))


def _predict_baseline(name_stats: DataFrame, category_sizes: DataFrame) -> DataFrame:
    """Return the top category for each product name, assuming no category contains any of its words."""
    candidates = (
        name_stats.select("n_words")
        .distinct()
        .crossJoin(keep_first(category_sizes, ["n_inside"], ["category"]))
    )
    top_categories = keep_first(
        candidates, ["n_words"], [_category_baseline_score().desc(), "category"]
    )
    return lookup(name_stats, top_categories, ["n_words"], "inner").select(
        "product_name", "category"
    )


def _word_log_ratio(n: Column) -> Column:
    """Return the log ratio of a word's in-category count `n` to its count elsewhere, as a decimal for order-independent sums."""
    smoothed_count = n + _PRIOR_EXAMPLES * F.col("n_anywhere") / F.col("n_examples")
    return F.log(smoothed_count / (F.col("n_anywhere") - n + 0.5)).cast(
        "decimal(17,14)"
    )


def _category_baseline_score() -> Column:
    """Return a category's prior log odds plus a per-word term that normalizes `_word_log_ratio` counts to rates."""
    n_inside = F.col("n_inside")
    n_outside = F.col("n_examples") - F.col("n_inside") + 0.5
    return F.log(n_inside / n_outside) + F.col("n_words") * F.log(
        n_outside / (n_inside + _PRIOR_EXAMPLES)
    )
