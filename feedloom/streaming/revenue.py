"""Incremental daily revenue, with retractions for lines superseded by a higher-ranked version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.feeds import TRANSACTION_FEEDS
from feedloom.functions.measures import line_amount, sum_money, sum_or_zero
from feedloom.model import (
    FACT_KEY,
    FACT_LINE,
    ITEM_LINEAGE,
    MONEY_SUM,
    fact_dedupe_order,
)
from feedloom.operators.joins import lookup, union_by_name
from feedloom.plans.silver import parse_fact_candidates
from feedloom.plans.transactions import DEDUPE_FIELDS
from feedloom.reports.revenue import DAY_KEY, REVENUE_FIELDS
from feedloom.runtime import cached
from feedloom.sources.landing import Landing
from feedloom.storage.tables import KeyedTable, Table
from feedloom.storage.warehouse import Warehouse
from feedloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

DAILY_REVENUE_SCHEMA = {
    **{name: FACT_LINE[name] for name in DAY_KEY},
    "n_lines": "bigint",
    "units": "bigint",
    "revenue": MONEY_SUM,
}

_QUERY_NAME = "daily_revenue"
_FIELDS = (*DEDUPE_FIELDS, *REVENUE_FIELDS)
_COUNTED_LINES_SCHEMA = {
    **{name: FACT_LINE[name] for name in ("client_source", *_FIELDS)},
    **ITEM_LINEAGE,
}


def daily_revenue(warehouse: Warehouse) -> Table:
    return warehouse.table("reports/daily_revenue", DAILY_REVENUE_SCHEMA)


def start_daily_revenue(
    landing: Landing, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that keeps `daily_revenue` equal to fact table revenue over all files processed.

    A state table tracks which version of each line has been counted. Revenue is committed with the
    batch label before the state table is updated, which makes batch retries idempotent.
    """
    revenue_table = daily_revenue(warehouse)
    state_path = warehouse.path(f"streams/{_QUERY_NAME}/lines")
    state_table = KeyedTable(
        warehouse.spark,
        state_path,
        _COUNTED_LINES_SCHEMA,
        FACT_KEY,
        fact_dedupe_order(),
        sort_key="transaction_id",
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(state_table.winners(batch_df)) as incoming_df:
            if batch_label != revenue_table.last_label():
                existing_df = lookup(
                    state_table.near(incoming_df),
                    incoming_df.select(*FACT_KEY),
                    FACT_KEY,
                    "left_semi",
                )
                revenue_table.replace(
                    _aggregate_daily(
                        _compute_deltas(incoming_df, existing_df).unionByName(
                            revenue_table.read()
                        )
                    ),
                    batch_label,
                )
            state_table.upsert(incoming_df, batch_label)

    lines_df = union_by_name(
        parse_fact_candidates(
            landing.stream_files(feed.file_format, **pace.source_options), feed, _FIELDS
        )
        for feed in TRANSACTION_FEEDS
    )
    return start(
        lines_df.select(*_COUNTED_LINES_SCHEMA),
        warehouse,
        _QUERY_NAME,
        pace,
        write_batch,
    )


def _compute_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return a positive delta for each new row ranked first for its key, and a negative one for the row it replaces.

    The window is bounded: each key has one incoming row and at most one existing row per stored batch.
    """
    is_new = F.col("is_new")
    versions_df = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.withColumn("is_new", F.lit(False))
    )
    dedupe_window = Window.partitionBy(*FACT_KEY).orderBy(*fact_dedupe_order(), is_new)
    rank = F.row_number().over(dedupe_window)
    sign = F.when((rank == 1) & is_new, 1).when(
        (rank == 2) & F.lag(is_new).over(dedupe_window), -1
    )
    signed_df = versions_df.withColumn("n_lines", sign).where(F.isnotnull("n_lines"))
    return signed_df.withColumn(
        "quantity", F.col("quantity") * F.col("n_lines")
    ).select(
        *DAY_KEY,
        "n_lines",
        F.col("quantity").alias("units"),
        line_amount().alias("revenue"),
    )


def _aggregate_daily(df: DataFrame) -> DataFrame:
    daily_df = df.groupBy(*DAY_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        sum_or_zero("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )
    return daily_df.where("n_lines > 0")
