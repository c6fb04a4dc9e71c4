"""Alerts for duplicate transaction ids that arrive within a time window of their previous occurrence."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.feeds import TRANSACTION_FEEDS, TransactionFeed
from feedloom.functions.measures import interval, timestamp_ntz_literal
from feedloom.functions.text import is_non_empty
from feedloom.model import MONEY
from feedloom.operators.joins import lookup, union_by_name
from feedloom.operators.ordered import scan_in_order
from feedloom.plans import transactions
from feedloom.runtime import cached
from feedloom.sources.landing import Landing
from feedloom.sources.records import read_records
from feedloom.storage.tables import KeyedTable, Table
from feedloom.storage.warehouse import Warehouse
from feedloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

DUPLICATE_WINDOW = datetime.timedelta(hours=720)
# Extra retention beyond the window, so that evicting expired ids does not rewrite the state table on every batch.
GRACE_PERIOD = datetime.timedelta(days=1)

_QUERY_NAME = "duplicate_alerts"
_TRANSACTION_KEY = ["client_source", "transaction_id"]
_ARRIVAL_ORDER = ["landed_at", "file_name", "record_pos"]
_RECORD_SCHEMA = {
    "client_source": "string",
    "file_name": "string",
    "record_pos": "int",
    "transaction_id": "string",
    "landed_at": "timestamp_ntz",
}
_OCCURRENCE_SCHEMA = {**_RECORD_SCHEMA, "total_amount": MONEY}


def duplicate_alerts(warehouse: Warehouse) -> Table:
    schema = {
        **_RECORD_SCHEMA,
        "previous_file_name": "string",
        "total_changed": "boolean",
    }
    return warehouse.table("reports/duplicate_alerts", schema)


def last_sightings(warehouse: Warehouse) -> KeyedTable:
    """Return the stream's state table, which holds the latest record for each recently seen id."""
    path = warehouse.path(f"streams/{_QUERY_NAME}/last_sightings")
    latest_first = [F.desc(name) for name in _ARRIVAL_ORDER]
    return KeyedTable(
        warehouse.spark,
        path,
        _OCCURRENCE_SCHEMA,
        _TRANSACTION_KEY,
        latest_first,
        sort_key="transaction_id",
    )


def start_duplicate_alerts(
    landing: Landing, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that appends an alert for each record whose id was last seen within `DUPLICATE_WINDOW`.

    Each source's files must arrive in `landed_at` order. State is stored in a table rather than in per-key
    operator state, so that duplicates of a single id can be distributed across tasks.
    """
    alerts_table = duplicate_alerts(warehouse)
    state_table = last_sightings(warehouse)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as occurrences_df:
            high_watermarks = dict(
                occurrences_df.groupBy("client_source")
                .agg(F.max("landed_at"))
                .collect()
            )
            if label != state_table.last_label():
                keys_df = occurrences_df.select(*_TRANSACTION_KEY).distinct()
                last_seen_df = state_table.winners(
                    lookup(
                        state_table.near(keys_df),
                        keys_df,
                        _TRANSACTION_KEY,
                        "left_semi",
                    )
                )
                alerts_table.append(
                    _find_duplicates(occurrences_df, last_seen_df), label
                )
                state_table.upsert(
                    occurrences_df.where(
                        _is_within_age(high_watermarks, DUPLICATE_WINDOW)
                    ),
                    label,
                )
        alerts_table.merge_batches()
        if (
            not state_table.candidates()
            .where(~_is_within_age(high_watermarks, DUPLICATE_WINDOW + GRACE_PERIOD))
            .isEmpty()
        ):
            state_table.fold(retain=_is_within_age(high_watermarks, DUPLICATE_WINDOW))

    def read_occurrences(feed: TransactionFeed) -> DataFrame:
        files_df = landing.stream_files(feed.file_format, **pace.source_options)
        records_df = read_records(files_df, feed.layout.only(_OCCURRENCE_SCHEMA))
        return (
            transactions.headers(records_df, feed)
            .where(is_non_empty("transaction_id"))
            .select(*_OCCURRENCE_SCHEMA)
        )

    return start(
        union_by_name(map(read_occurrences, TRANSACTION_FEEDS)),
        warehouse,
        _QUERY_NAME,
        pace,
        process_batch,
    )


def _find_duplicates(occurrences_df: DataFrame, last_seen_df: DataFrame) -> DataFrame:
    history_df = occurrences_df.withColumn("is_new", F.lit(True)).unionByName(
        last_seen_df, allowMissingColumns=True
    )
    occurrence = F.struct("landed_at", "file_name", "total_amount")
    with_previous_df = scan_in_order(
        history_df, _TRANSACTION_KEY, _ARRIVAL_ORDER, previous={"earlier": occurrence}
    )
    is_within_window = F.col("landed_at") - F.col("earlier.landed_at") <= interval(
        DUPLICATE_WINDOW
    )
    return with_previous_df.where(F.col("is_new") & is_within_window).selectExpr(
        *_RECORD_SCHEMA,
        "earlier.file_name AS previous_file_name",
        "NOT total_amount <=> earlier.total_amount AS total_changed",
    )


def _is_within_age(
    high_watermarks: dict[str, datetime.datetime], max_age: datetime.timedelta
) -> Column:
    """Return whether a record landed at most `max_age` before its source's high watermark, if it has one."""
    is_recent = F.lit(True)
    for source, high_watermark in high_watermarks.items():
        is_recent &= (F.col("client_source") != source) | (
            F.col("landed_at") >= timestamp_ntz_literal(high_watermark - max_age)
        )
    return is_recent
