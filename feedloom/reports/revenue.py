"""Revenue reports. Revenue is always quantity times unit price, as transaction totals repeat on every fact row."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.measures import (
    line_amount,
    month_start,
    ratio,
    sum_money,
    sum_or_zero,
)
from feedloom.functions.text import blank_to_null, is_non_empty
from feedloom.model import UNKNOWN_CUSTOMER, extract_client, is_known_date
from feedloom.operators.dedupe import keep_last, keep_top_n
from feedloom.operators.joins import lookup, lookup_as_of
from feedloom.plans.orders import FAILED, REFUNDED, SETTLED
from feedloom.plans.transactions import deduplicate_per_period
from feedloom.runtime import materialize

REVENUE_FIELDS = ("order_date", "quantity", "unit_price", "currency")
DAY_KEY = ["client_source", "currency", "order_date"]


def aggregate_by_day(fact: DataFrame) -> DataFrame:
    """Aggregate sales per source, currency and order date, with trailing seven-day revenue.

    The window runs over daily aggregates, so each partition is bounded by the number of days.
    """
    daily_sales = fact.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct(blank_to_null("transaction_id")).alias("n_transactions"),
        sum_or_zero("quantity").alias("units"),
        sum_money(line_amount()).alias("revenue"),
    )
    window_7d = (
        Window.partitionBy("client_source", "currency")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sales.withColumn(
        "revenue_7d",
        F.when(F.isnotnull("order_date"), F.sum("revenue").over(window_7d)),
    )


def aggregate_by_segment_and_category(line_items: DataFrame) -> DataFrame:
    """Aggregate sales per currency over all grouping sets of source, segment and category.

    `subtotal_level` is a bitmask of the rolled-up columns, which distinguishes subtotals from real nulls.
    Line items are pre-aggregated per customer so that the eightfold expansion applies to fewer rows.
    """
    dims = ["client_source", "customer_segment", "category"]
    customer_sales = line_items.groupBy("currency", *dims, "customer_key").agg(
        F.count("*").alias("n_lines"), F.sum("line_amount").alias("revenue")
    )
    grouping_sets = [
        ["currency", *subset]
        for size in range(len(dims) + 1)
        for subset in combinations(dims, size)
    ]
    totals = customer_sales.groupingSets(grouping_sets, "currency", *dims).agg(
        F.grouping_id().cast("int").alias("subtotal_level"),
        F.sum("n_lines").alias("n_lines"),
        F.count_distinct(F.nullif("customer_key", F.lit(UNKNOWN_CUSTOMER))).alias(
            "n_customers"
        ),
        sum_money("revenue").alias("revenue"),
    )
    return totals.select(
        "currency", "subtotal_level", *dims, "n_lines", "n_customers", "revenue"
    )


def aggregate_by_segment_as_of(
    fact: DataFrame, customer_deliveries: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the latest customer segment each client had delivered as of the order date.

    `customer_known` is false if the customer's first record arrived after the order date, or never.
    """
    key_cols = ["client", "customer_key"]
    date_col = "order_date"
    sales = (
        fact.where(is_known_date(date_col))
        .groupBy(
            "client_source",
            extract_client().alias("client"),
            "customer_key",
            date_col,
            "currency",
        )
        .agg(F.count("*").alias("n_lines"), F.sum(line_amount()).alias("revenue"))
    )
    segment_updates = customer_deliveries.withColumns(
        {
            "client": extract_client(),
            date_col: F.col("landed_at").cast("date"),
            "state": F.struct("customer_segment"),
        }
    )
    segment_history = keep_last(
        segment_updates, [*key_cols, date_col], ["landed_at", "file_name", "line_num"]
    )
    month = month_start(date_col).alias("order_month")
    is_known = F.isnotnull("state").alias("customer_known")
    return (
        lookup_as_of(materialize(sales), segment_history, key_cols, date_col, "state")
        .groupBy("client_source", month, "currency", is_known, "state.customer_segment")
        .agg(F.sum("n_lines").alias("n_lines"), sum_money("revenue").alias("revenue"))
    )


def rank_best_sellers(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` SKUs by revenue per month, currency and category, with their revenue share."""
    group_cols = ["order_month", "currency", "category"]
    sales = (
        fact.where(
            is_non_empty("sku")
            & line_amount().isNotNull()
            & F.isnotnull("currency")
            & is_known_date("order_date")
        )
        .groupBy(month_start("order_date").alias("order_month"), "currency", "sku")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    sales = materialize(sales.join(products.select("sku", "category"), "sku", "left"))
    top_skus = keep_top_n(sales, group_cols, [F.desc("revenue"), "sku"], n, "place")
    group_totals = sales.groupBy(*group_cols).agg(F.sum("revenue").alias("whole"))
    share = ratio(F.col("revenue"), F.col("whole")).alias("share")
    return lookup(top_skus, group_totals, group_cols).select(
        *group_cols, "place", "sku", "units", "revenue", share
    )


def compute_restatements(line_items: DataFrame) -> DataFrame:
    """Compare each month's revenue at month-end close with its final revenue across all files.

    All months are computed in one pass. A version of a line item counts toward the close of its order
    month if it had landed by then and had not been superseded.
    """
    versions = deduplicate_per_period(line_items, month_start("landed_at")).withColumn(
        "order_month", month_start("order_date")
    )
    is_final = F.isnull("beaten")
    valid_at_close = (F.col("arrived") <= F.col("order_month")) & (
        is_final | (F.col("beaten") > F.col("order_month"))
    )
    monthly = (
        versions.where(is_known_date("order_date") & (valid_at_close | is_final))
        .groupBy("client_source", "order_month", "currency")
        .agg(
            F.count_if(valid_at_close).alias("closed_lines"),
            F.count_if(is_final).alias("final_lines"),
            sum_money(F.when(valid_at_close, line_amount())).alias("closed_revenue"),
            sum_money(F.when(is_final, line_amount())).alias("final_revenue"),
        )
    )
    return monthly.withColumn(
        "restatement", F.col("final_revenue") - F.col("closed_revenue")
    )


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Summarize settled, failed and refunded payments by month first landed, payment method and currency."""

    def has_status(status: str) -> Column:
        return F.col("status") == status

    monthly = payments.groupBy(
        month_start("first_landed_at").alias("landed_month"),
        "payment_method",
        "currency",
    ).agg(
        F.count("*").alias("n_payments"),
        F.count_if(has_status(SETTLED)).alias("n_settled"),
        F.count_if(has_status(FAILED)).alias("n_failed"),
        F.count_if(has_status(REFUNDED)).alias("n_refunded"),
        sum_money(F.when(has_status(SETTLED), F.col("amount"))).alias("settled"),
        sum_money(F.when(has_status(REFUNDED), F.abs("amount"))).alias("refunded"),
    )
    return monthly.withColumns(
        {
            "net": F.col("settled") - F.col("refunded"),
            "failure_rate": ratio(
                F.col("n_failed"), F.col("n_settled") + F.col("n_failed")
            ),
        }
    )
