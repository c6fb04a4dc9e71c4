"""Reporting jobs. `data_dir` is a loaded warehouse, or a landing area to derive the star schema from."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.dataset import open_dataset
from feedloom.plans.transactions import DEDUPE_FIELDS
from feedloom.reports import baskets, customers, estimates, revenue, star
from feedloom.storage.warehouse import Warehouse


def star_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized table of all line items with their customer and product attributes."""
    dataset = open_dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    fact = dataset.stored_fact(star.LINE_FIELDS)
    return star.publish_star_view(
        warehouse, fact, dataset.dim_customers(), dataset.dim_products()
    )


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the fact table up to one row per transaction and reconcile each total with its line items."""
    return star.reconcile_totals(open_dataset(spark, data_dir).fact())


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and trailing seven-day revenue per source and currency."""
    return revenue.aggregate_by_day(
        open_dataset(spark, data_dir).fact(revenue.REVENUE_FIELDS)
    )


def revenue_by_segment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue by source, customer segment and product category, with all subtotals."""
    dataset = open_dataset(spark, data_dir)
    line_items = star.denormalize_fact(
        dataset.fact(star.LINE_FIELDS), dataset.dim_customers(), dataset.dim_products()
    )
    return revenue.aggregate_by_segment_and_category(line_items)


def revenue_by_segment_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by customer segment as of the order date, rather than the stored segment."""
    dataset = open_dataset(spark, data_dir)
    return revenue.aggregate_by_segment_as_of(
        dataset.fact(star.LINE_FIELDS), dataset.customer_deliveries()
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products per category, month and currency, with their share of revenue."""
    dataset = open_dataset(spark, data_dir)
    return revenue.rank_best_sellers(
        dataset.fact(revenue.REVENUE_FIELDS), dataset.dim_products()
    )


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving files and corrections changed each month's revenue after month-end close."""
    return revenue.compute_restatements(
        open_dataset(spark, data_dir).line_items(
            (*DEDUPE_FIELDS, *revenue.REVENUE_FIELDS)
        )
    )


def payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly failure rates, refunds and net receipts per payment method and currency."""
    return revenue.summarize_payments(open_dataset(spark, data_dir).payments())


def customer_value(
    spark: SparkSession,
    data_dir: str,
    report_date: datetime.date = customers.REPORT_DATE,
) -> DataFrame:
    """Compute each customer's recency, number of purchases and spend, and rank them by spend."""
    totals = open_dataset(spark, data_dir).totals(customers.SPENDING_FIELDS)
    return customers.with_spend_rank(customers.compute_rfm(totals, report_date))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention for cohorts defined by first-purchase month."""
    return customers.compute_cohort_retention(
        open_dataset(spark, data_dir).fact(["customer_key", "order_date"])
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of two to four products that are frequently bought together."""
    return baskets.find_frequent_sku_sets(open_dataset(spark, data_dir).fact(["sku"]))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per month, quarter and year from stored daily HyperLogLog sketches."""
    sketches = estimates.build_daily_buyer_sketches(
        open_dataset(spark, data_dir).fact(["customer_key", "order_date"])
    )
    return estimates.estimate_buyers_per_period(
        Warehouse(spark, output_dir).publish("reports/daily_buyers", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of transaction totals, to set thresholds for manual review."""
    return estimates.estimate_amount_quantiles(
        open_dataset(spark, data_dir).totals(["currency", "payment_method"])
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot customer keys and SKUs in each feed, such as walk-in accounts and placeholders."""
    return estimates.hot_keys(open_dataset(spark, data_dir).fact(["customer_key"]))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of transactions, weighted by amount."""
    return estimates.monetary_unit_sample(
        open_dataset(spark, data_dir).totals(["currency"])
    )
