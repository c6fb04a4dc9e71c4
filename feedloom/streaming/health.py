"""Daily volume and reject rate metrics for incoming transaction files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.feeds import TRANSACTION_FEEDS, TransactionFeed
from feedloom.functions.measures import ratio, sum_or_zero
from feedloom.operators.joins import union_by_name
from feedloom.sources.landing import Landing
from feedloom.sources.records import count_records
from feedloom.storage.tables import Table
from feedloom.storage.warehouse import Warehouse
from feedloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

_COUNT_COLUMNS = ("n_files", "n_bytes", "n_records", "n_unreadable", "n_barren_files")
FEED_HEALTH_SCHEMA = {
    "client_source": "string",
    "landed_date": "date",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "reject_rate": "double",
}


def feed_health(warehouse: Warehouse) -> Table:
    return warehouse.table("reports/feed_health", FEED_HEALTH_SCHEMA)


def start_feed_health(
    landing: Landing, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that maintains `feed_health`. State is one row per source and day, so no watermark is
    needed and late files are always counted. The file source skips empty files, so they are added from a listing.
    """

    def write_batch(daily_df: DataFrame, batch_label: str) -> None:
        directory_feeds = [
            feed
            for feed in TRANSACTION_FEEDS
            if not landing.has_table(f"{feed.file_format}_files")
        ]
        if empty_file_metrics := [
            _compute_file_metrics(landing.empty_files(feed.file_format), feed)
            for feed in directory_feeds
        ]:
            daily_df = _aggregate_daily(union_by_name([daily_df, *empty_file_metrics]))
        reject_rate = ratio(
            F.col("n_unreadable"), F.col("n_records") + F.col("n_unreadable")
        )
        feed_health(warehouse).replace(
            daily_df.withColumn("reject_rate", reject_rate), batch_label
        )

    streams = {
        feed: landing.stream_files(feed.file_format, **pace.source_options)
        for feed in TRANSACTION_FEEDS
    }
    metrics_df = union_by_name(
        _compute_file_metrics(files_df, feed) for feed, files_df in streams.items()
    )
    return start(
        _aggregate_daily(metrics_df),
        warehouse,
        "feed_health",
        pace,
        write_batch,
        output_mode="complete",
    )


def _compute_file_metrics(files_df: DataFrame, feed: TransactionFeed) -> DataFrame:
    return count_records(
        files_df.withColumn("n_bytes", F.octet_length("content")), feed.layout
    ).selectExpr(
        f"'{feed.client_source}' AS client_source",
        "date(landed_at) AS landed_date",
        *(
            "1 AS n_files",
            "n_bytes",
            "n_records",
            "n_unreadable",
            "int(n_records = 0) AS n_barren_files",
        ),
    )


def _aggregate_daily(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("client_source", "landed_date").agg(
        *(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS)
    )
