"""Shared trigger, checkpoint and `foreachBatch` helpers for streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available data and stops.
    `source_options`, such as `maxBytesPerTrigger`, are passed to Spark's file source.
    """

    interval: str | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def trigger(self) -> dict[str, object]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def checkpoint_path(warehouse: Warehouse, query_name: str) -> str:
    """Return a query's checkpoint location. The checkpoint must be kept with the query's output tables."""
    return warehouse.path(f"streams/{query_name}/checkpoint")


def get_late_event_watermark(
    warehouse: Warehouse, query_name: str, batch_label: str
) -> Column:
    """Return the event-time cutoff for dropping late rows in a batch, which is the previous batch's watermark."""
    if (batch_id := int(batch_label.removeprefix(f"{query_name}-"))) == 0:
        return F.timestamp_millis(F.lit(0))
    offset_log_df = warehouse.spark.read.text(
        f"{checkpoint_path(warehouse, query_name)}/offsets/{batch_id - 1}"
    )
    (watermark_ms,) = offset_log_df.agg(
        F.max(F.get_json_object("value", "$.batchWatermarkMs"))
    ).first()
    return F.timestamp_millis(F.lit(int(watermark_ms)))


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    pace: TriggerConfig,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and a label that is stable across retries."""
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path(warehouse, query_name))
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"{query_name}-{batch_id}")
        )
        .trigger(**pace.trigger)
        .start()
    )
