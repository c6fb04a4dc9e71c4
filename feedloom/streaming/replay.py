"""Replay historical data through a streaming query to simulate live ingestion."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.joins import union_by_name
from feedloom.operators.periods import split_by_arrival_time
from feedloom.runtime import estimated_bytes, run_concurrently, scratch_folder
from feedloom.sources.landing import Landing, table_path
from feedloom.storage.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 1024 * 1024
_MIN_PARTITIONS = 4


def replay(
    tables: Mapping[str, DataFrame],
    start_query: Callable[[Landing, Warehouse], StreamingQuery],
    n_batches: int = 3,
) -> Warehouse:
    """Replay landing tables through a query in batches and return the temporary warehouse it wrote to.

    Batches are roughly equal in size and ordered by `landed_at`; rows with the same timestamp share a
    batch. The query stops after each batch and restarts from its checkpoint.
    """
    spark = next(iter(tables.values())).sparkSession
    landing_dir = scratch_folder(spark, "inbox")
    warehouse = Warehouse(spark)
    n_bytes = sum(map(estimated_bytes, tables.values()))
    stream_session = _session_with_partition_limit(
        spark, max(_MIN_PARTITIONS, n_bytes // _BYTES_PER_PARTITION)
    )

    for batch_filter in split_by_arrival_time(
        union_by_name(df.select("landed_at") for df in tables.values()), n_batches
    ):
        batches = {
            table_path(landing_dir, name): df.where(batch_filter)
            for name, df in tables.items()
        }
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, path, mode="append")
                for path, df in batches.items()
            ],
        )
        start_query(
            Landing(stream_session, landing_dir),
            Warehouse(stream_session, warehouse.root),
        ).awaitTermination()
    return warehouse


def _session_with_partition_limit(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Create a separate session with capped shuffle partitions, as streaming never coalesces state partitions."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), max_partitions),
    )
    return session
