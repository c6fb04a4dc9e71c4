"""Runtime helpers for shared scratch space, checkpointing, caching and concurrent actions."""

import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedloom.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MIN_PARTITION_BYTES = 4 * 1024 * 1024

_checkpoint_lock = threading.Lock()
_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder inside the shared one that `spark.checkpoint.dir` names.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if shared_dir:
            if not (current_dir or "").startswith(
                filesystem.qualify_path(spark, shared_dir) + "/"
            ):
                sc.setCheckpointDir(shared_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch space."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, unless already materialized, so that they survive executor loss."""
    if rows in _materialized:
        return rows
    checkpoint_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _materialized.add(checkpointed)
    return checkpointed


def materialize_to_scratch(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch space, giving the optimizer accurate size statistics.

    Spark can then broadcast a small result without first shuffling the other side of the join. Iterative
    algorithms need this too: a checkpoint keeps its plan's size estimate, which every self-join squares,
    so after a dozen iterations the optimizer spends hours on big-integer multiplication.
    """
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the size of the source files, or of the cache once populated."""
    return rows.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse across actions, and unpersist on exit. Lost blocks are recomputed.

    The result is coalesced based on its cached size, so a small batch does not produce many small files.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows.coalesce(
            min(estimated_bytes(rows) // _MIN_PARTITION_BYTES + 1, 2**31 - 1)
        )
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    All actions finish before the first failure, if any, is raised.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
