"""Customer value (RFM) and cohort retention reports."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.measures import month_start, ratio, sum_money
from feedloom.model import UNKNOWN_CUSTOMER, UNKNOWN_DATE, is_known_date
from feedloom.operators.ordered import rank_descending

REPORT_DATE = datetime.date(2024, 12, 31)
SPENDING_FIELDS = ("customer_key", "order_date", "currency")


def filter_known_purchases(fact: DataFrame) -> DataFrame:
    """Return the fact rows with a known customer and order date."""
    return fact.where(
        (F.col("customer_key") != UNKNOWN_CUSTOMER) & is_known_date("order_date")
    )


def compute_rfm(
    totals: DataFrame, report_date: datetime.date = REPORT_DATE
) -> DataFrame:
    """Compute recency, transaction count and spend per source, customer and currency.

    Transactions with an unknown date or one after `report_date` are excluded from the date metrics only.
    """
    order_date = F.col("order_date")
    valid_date = F.when(
        (order_date > F.lit(UNKNOWN_DATE)) & (order_date <= F.lit(report_date)),
        order_date,
    )
    return (
        totals.where(F.col("customer_key") != UNKNOWN_CUSTOMER)
        .groupBy("client_source", "customer_key", "currency")
        .agg(
            F.count("*").alias("n_transactions"),
            sum_money("total_amount").alias("spend"),
            F.min(valid_date).alias("first_order_date"),
            F.max(valid_date).alias("last_order_date"),
            F.datediff(F.lit(report_date), F.max(valid_date)).alias("recency_days"),
        )
    )


def with_spend_rank(customers: DataFrame) -> DataFrame:
    """Rank the output of `compute_rfm` by descending spend within each source and currency. Ties share a rank."""
    return rank_descending(
        customers, ["client_source", "currency"], "spend", "spend_rank"
    )


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first-purchase month.

    The collected sets and window partitions stay small, as both are bounded by the number of months.
    """
    cohort_cols = ["client_source", "cohort_month"]
    months = F.collect_set(month_start("order_date")).alias("months")
    customers = (
        filter_known_purchases(fact)
        .groupBy("client_source", "customer_key")
        .agg(months)
    )
    activity = customers.selectExpr(
        "client_source", "array_min(months) AS cohort_month", "explode(months) AS month"
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = activity.groupBy(*cohort_cols, months_since).agg(
        F.count("*").alias("n_active")
    )
    cohorts = counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy(*cohort_cols))
    )
    return cohorts.withColumn(
        "retention", ratio(F.col("n_active"), F.col("cohort_size"))
    )
