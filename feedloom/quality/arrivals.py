"""Completeness, timeliness and validity checks for incoming transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.measures import (
    month_start,
    ratio,
    sum_or_zero,
    interval_to_seconds,
)
from feedloom.functions.text import is_non_empty
from feedloom.model import UNKNOWN_CUSTOMER, UNKNOWN_ORDER, is_known_date
from feedloom.operators.dedupe import keep_first
from feedloom.operators.ordered import rank_descending, scan_in_order
from feedloom.sources.records import is_first_in_file

LATE_AFTER_DAYS = 7

_TRAILING_NUMBER = r"(?<![0-9])([0-9]{1,18})\z"


def find_sequence_gaps(headers: DataFrame) -> DataFrame:
    """Find gaps in each source's sequence of numeric transaction ID suffixes."""
    sequence_number = F.regexp_extract(
        F.trim("transaction_id"), _TRAILING_NUMBER, 1
    ).try_cast("bigint")
    sequence_df = (
        headers.select("client_source", sequence_number.alias("number"))
        .where("number IS NOT NULL")
        .distinct()
    )
    lagged_df = scan_in_order(
        sequence_df, ["client_source"], ["number"], previous={"before": F.col("number")}
    )
    return lagged_df.where("number - before > 1").selectExpr(
        "client_source",
        "before + 1 AS gap_start",
        "number - 1 AS gap_end",
        "number - before - 1 AS n_missing",
    )


def compute_arrival_lags(
    headers: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag in days from order date to a transaction's first arrival, per source and order month.

    Percentiles are exact. They are computed from a histogram with one bucket per day, so the date range bounds its size.
    """
    group_keys = ["client_source", "order_month"]
    lag = F.col("lag")
    frequency = F.col("count")
    first_arrivals = keep_first(
        headers.where(is_non_empty("transaction_id")),
        ["client_source", "transaction_id"],
        ["landed_at", "file_name", "record_pos"],
    )
    histogram_df = (
        first_arrivals.where(is_known_date("order_date"))
        .withColumn("order_month", month_start("order_date"))
        .withColumn("lag", F.datediff(F.col("landed_at").cast("date"), "order_date"))
        .groupBy(*group_keys, "lag")
        .count()
    )
    n_valid_lags = F.sum(F.when(lag >= 0, frequency))
    month_window = Window.partitionBy(*group_keys)
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": n_valid_lags.over(month_window.orderBy("lag")),
            "out_of": n_valid_lags.over(month_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("out_of") * percent, lag))

    return cumulative_df.groupBy(*group_keys).agg(
        F.sum(frequency).alias("n_transactions"),
        sum_or_zero(F.when(lag < 0, frequency)).alias("n_future"),
        sum_or_zero(F.when(lag > late_after_days, frequency)).alias("n_late"),
        compute_percentile(50).alias("median_lag"),
        compute_percentile(95).alias("p95_lag"),
        F.max(F.when(lag >= 0, lag)).alias("max_lag"),
    )


def score_senders(records: DataFrame) -> DataFrame:
    """Rank each source's senders by fault rate and compute their longest gap between deliveries.

    `records` is the output of `with_header`, so files with no readable records are also counted.
    """
    sender_keys = ["client_source", "sender_id"]
    is_readable = F.col("readable")
    is_faulty = (
        ~is_non_empty("transaction_id")
        | (F.col("order_id") == UNKNOWN_ORDER)
        | (F.col("customer_key") == UNKNOWN_CUSTOMER)
        | ~is_known_date("order_date")
        | F.isnull("total_amount")
        | (F.col("n_items") == 0)
    )
    count_conditions = {
        "n_files": is_first_in_file(),
        "n_records": is_readable,
        "n_faulty": is_readable & is_faulty,
    }
    count_columns = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    arrivals_df = records.groupBy(*sender_keys, "landed_at").agg(*count_columns)
    lagged_df = scan_in_order(
        arrivals_df, sender_keys, ["landed_at"], previous={"before": F.col("landed_at")}
    )
    max_gap_seconds = F.coalesce(
        F.max(interval_to_seconds(F.col("landed_at") - F.col("before"))),
        F.when(F.sum("n_files") > 1, 0),
    )
    sender_stats_df = lagged_df.groupBy(*sender_keys).agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        ratio(F.sum("n_faulty"), F.sum("n_records")).alias("fault_rate"),
        max_gap_seconds.alias("longest_silence_seconds"),
    )
    ranked_df = rank_descending(
        sender_stats_df, ["client_source"], "fault_rate", "fault_rank"
    )
    return ranked_df.select(
        *sender_keys,
        *count_conditions,
        "fault_rate",
        "fault_rank",
        "longest_silence_seconds",
    )
