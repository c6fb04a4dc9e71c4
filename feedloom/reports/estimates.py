"""Approximate aggregations and sampling. All sketches are fixed-size and mergeable across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.model import MONEY_SUM
from feedloom.operators.joins import lookup
from feedloom.operators.ordered import scan_in_order
from feedloom.reports.customers import filter_known_purchases
from feedloom.runtime import materialize, materialize_to_scratch

GRAINS = ("month", "quarter", "year")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of about 0.8% in at most 16 kB.
_HLL_LOG_REGISTERS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# This many counters keep the frequency error below 0.1% of the row count.
_TRACKED_KEYS = 4096
_HOT_KEY_MIN_SHARE = 0.0075


def build_daily_buyer_sketches(fact: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of the customers per source and day."""
    # Keys are hashed first because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_key"), _HLL_LOG_REGISTERS)
    by_day = filter_known_purchases(fact).groupBy("client_source", "order_date")
    return by_day.agg(F.count("*").alias("n_lines"), sketch.alias("buyers"))


def estimate_buyers_per_period(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Estimate distinct customers per period by merging the sketches from `build_daily_buyer_sketches`."""
    buyer_count = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        sketches.withColumn("grain", F.explode(F.lit(list(grains))))
        .groupBy(
            "client_source",
            "grain",
            F.expr("trunc(order_date, grain)").alias("period_start"),
        )
        .agg(F.sum("n_lines").alias("n_lines"), buyer_count.alias("approx_customers"))
    )


def estimate_amount_quantiles(totals: DataFrame) -> DataFrame:
    """Estimate quantiles of transaction totals per source, currency and payment method, without interpolation."""
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        totals.where(F.isnotnull("total_amount"))
        .groupBy("client_source", "currency", "payment_method")
        .agg(
            F.count("*").alias("n_transactions"),
            F.min("total_amount").alias("min_total"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("total_amount").alias("max_total"),
        )
    )


def hot_keys(
    fact: DataFrame, columns: Sequence[str] = ("customer_key", "sku")
) -> DataFrame:
    """Find hot keys per source and column: every value in at least 1% of non-null rows, and none below 0.5%."""
    values = fact.unpivot("client_source", list(columns), "column_name", "value").where(
        F.isnotnull("value")
    )
    top_k = F.expr(
        f"approx_top_k(value, {round(2 / _HOT_KEY_MIN_SHARE)}, {_TRACKED_KEYS})"
    )
    group_cols = ["client_source", "column_name"]
    column_stats = values.groupBy(*group_cols).agg(
        top_k.alias("top"), F.count("*").alias("n_rows")
    )
    top_keys = column_stats.select(
        *group_cols, F.inline("top").alias("key_value", "approx_count"), "n_rows"
    )
    return top_keys.where(F.col("approx_count") >= _HOT_KEY_MIN_SHARE * F.col("n_rows"))


def monetary_unit_sample(totals: DataFrame, n_points: int = 100) -> DataFrame:
    """Draw a deterministic audit sample of transactions, weighted by amount.

    Per source and currency, `n_points` sampling points are spaced evenly over the running total, ordered
    by transaction id. `hits` is the number of points that fall within a selected transaction's interval.
    """
    group_cols = ["client_source", "currency"]
    amount = F.col("total_amount").cast(MONEY_SUM)
    population = materialize(
        totals.where((amount > 0) & F.isnotnull("currency")).select(
            *group_cols, "transaction_id", "total_amount"
        )
    )
    cumulative = scan_in_order(
        population, group_cols, ["transaction_id"], running={"running_total": amount}
    )
    group_totals = materialize_to_scratch(
        population.groupBy(*group_cols).agg(F.sum(amount).alias("whole"))
    )
    hits = F.expr(
        f"({n_points} * running_total) div whole - ({n_points} * (running_total - total_amount)) div whole"
    )
    return (
        lookup(cumulative, group_totals, group_cols)
        .withColumn("hits", hits.cast("int"))
        .where("hits > 0")
        .drop("whole")
    )
