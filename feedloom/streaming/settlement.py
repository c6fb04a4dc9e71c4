"""Match client C's completed orders to settled payments with a watermarked stream-stream join."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.feeds import C_ORDERS, C_PAYMENTS
from feedloom.functions.measures import as_utc_timestamp, interval
from feedloom.model import UNKNOWN_ORDER, create_empty_df
from feedloom.plans.orders import COMPLETED, SETTLED, conform_orders, conform_payments
from feedloom.runtime import cached, run_concurrently
from feedloom.sources.landing import Landing
from feedloom.storage.tables import Table
from feedloom.storage.warehouse import Warehouse
from feedloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    get_late_event_watermark,
    start,
)

PAYMENT_TERM = datetime.timedelta(hours=168)
ALLOWED_LATENESS = datetime.timedelta(days=1)

SETTLEMENTS_SCHEMA = {
    "order_id": "string",
    "order_landed_at": "timestamp_ntz",
    "payment_id": "string",
    "payment_landed_at": "timestamp_ntz",
}

_QUERY_NAME = "order_settlement"
_ORDER_EVENT_COLUMNS = ["order_id", "order_landed_at"]
# Spark adds intervals in the session time zone, so retain state slightly past the payment term to allow for DST.
_DST_MARGIN = datetime.timedelta(hours=2)


def settlements_table(warehouse: Warehouse) -> Table:
    return warehouse.table("reports/order_settlements", SETTLEMENTS_SCHEMA)


def late_events_table(warehouse: Warehouse) -> Table:
    """Return the table of orders and payments that arrived too late to join. Each row fills only its side's columns."""
    return warehouse.table("reports/late_settlement_events", SETTLEMENTS_SCHEMA)


def start_order_settlement(
    landing: Landing,
    warehouse: Warehouse,
    pace: TriggerConfig = AVAILABLE_NOW,
    lateness: datetime.timedelta = ALLOWED_LATENESS,
    n_shards: int = 8,
) -> StreamingQuery:
    """Start a query that appends matching orders and payments that landed within `PAYMENT_TERM` of each
    other, and orders whose term expired without a payment.

    `lateness` is the watermark delay; later rows go to `late_events_table`. Events that can no longer
    match are evicted from state. The join is salted: payments are hashed into `n_shards` shards and each
    order is replicated to all of them, so it is unpaid only if unmatched in every shard. `n_shards` must
    not change for the lifetime of the checkpoint.
    """

    def select_events(df: DataFrame, side: str, *id_columns: str) -> DataFrame:
        time_columns = F.col("landed_at").alias(f"{side}_landed_at"), as_utc_timestamp(
            "landed_at"
        ).alias("time")
        return df.select(*id_columns, *time_columns)

    def watermark_and_deduplicate(df: DataFrame, side: str) -> DataFrame:
        renamed_df = df.withColumnRenamed("time", f"{side}_time")
        return renamed_df.withWatermark(
            f"{side}_time", f"{lateness.total_seconds():.0f} seconds"
        ).distinct()

    orders_df = conform_orders(
        landing.stream_rows(C_ORDERS, **pace.source_options), C_ORDERS
    )
    orders_df = select_events(
        orders_df.where(F.col("order_status") == COMPLETED), "order", "order_id"
    )
    payments_df = conform_payments(
        landing.stream_rows(C_PAYMENTS, **pace.source_options)
    )
    is_settled_order_payment = (F.col("status") == SETTLED) & (
        F.col("order_id") != UNKNOWN_ORDER
    )
    payments_df = select_events(
        payments_df.where(is_settled_order_payment), "payment", "order_id", "payment_id"
    )
    watermarked_orders_df = watermark_and_deduplicate(orders_df, "order")
    watermarked_payments_df = watermark_and_deduplicate(
        payments_df, "payment"
    ).withColumnRenamed("order_id", "paid_order_id")

    join_interval = interval(PAYMENT_TERM + _DST_MARGIN)
    joined_df = watermarked_orders_df.withColumn(
        "shard", F.explode(F.lit(list(range(n_shards))))
    ).join(
        watermarked_payments_df.withColumn(
            "paid_shard", F.pmod(F.hash("payment_id"), n_shards)
        ),
        [
            F.col("order_id") == F.col("paid_order_id"),
            F.col("shard") == F.col("paid_shard"),
            F.col("payment_time") >= F.col("order_time") - join_interval,
            F.col("payment_time") <= F.col("order_time") + join_interval,
            F.abs(F.col("payment_landed_at") - F.col("order_landed_at"))
            <= interval(PAYMENT_TERM),
        ],
        "left",
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as cached_df:
            # All replicas of an order share its event time, so they expire in the same batch.
            shard_counts_df = (
                cached_df.where("time IS NULL").groupBy(*SETTLEMENTS_SCHEMA).count()
            )
            outputs = {
                settlements_table(warehouse): shard_counts_df.where(
                    F.isnotnull("payment_id") | (F.col("count") == n_shards)
                ),
                late_events_table(warehouse): cached_df.where(
                    F.col("time")
                    <= get_late_event_watermark(warehouse, _QUERY_NAME, batch_label)
                ).distinct(),
            }
            run_concurrently(
                warehouse.spark,
                [
                    partial(table.append, df, batch_label)
                    for table, df in outputs.items()
                ],
            )
        for table in outputs:
            table.merge_batches()

    # The join silently drops late events, so union in every input event with its `time` to detect them.
    all_events_df = orders_df.unionByName(payments_df, allowMissingColumns=True)
    result_df = joined_df.select(*SETTLEMENTS_SCHEMA).unionByName(
        all_events_df, allowMissingColumns=True
    )
    return start(result_df, warehouse, _QUERY_NAME, pace, write_batch)


def finalize_unpaid_orders(warehouse: Warehouse) -> None:
    """Record the orders from `read_pending_orders` as unpaid. Call only when no more payments can arrive."""
    unpaid_df = read_pending_orders(warehouse).withColumns(
        dict.fromkeys(["payment_id", "payment_landed_at"], F.lit(None))
    )
    table = settlements_table(warehouse)
    table.append(unpaid_df, f"closing-{table.version()}")


def read_pending_orders(warehouse: Warehouse) -> DataFrame:
    """Read unpaid orders that are still within their payment term from the join's state store."""
    table = settlements_table(warehouse)
    if table.last_label(_QUERY_NAME) is None:
        return create_empty_df(warehouse.spark, SETTLEMENTS_SCHEMA).select(
            *_ORDER_EVENT_COLUMNS
        )
    checkpoint = checkpoint_path(warehouse, _QUERY_NAME)
    operators_df = warehouse.spark.read.format("state-metadata").load(checkpoint)
    join_operator = operators_df.where(
        F.col("operatorName") == "symmetricHashJoin"
    ).first()
    state_df = warehouse.spark.read.format("statestore").load(
        checkpoint, operatorId=join_operator.operatorId, joinSide="left"
    )
    orders_df = (
        state_df.select("value.*").where("shard = 0").select(*_ORDER_EVENT_COLUMNS)
    )
    return orders_df.join(table.read(), _ORDER_EVENT_COLUMNS, "left_anti")
