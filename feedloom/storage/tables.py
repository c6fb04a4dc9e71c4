"""Parquet tables with atomic writes.

Spark's overwrite mode deletes before it writes, and its append mode duplicates rows when a job is
rerun. Here every write goes to a new numbered folder and is committed by adding a marker file:

    ledger/00000001-full-reset/      full snapshot of the table
    ledger/00000002-batch-load-1/    appended batch
    ledger/00000011-merged-2-9/      compaction that supersedes batches 2 to 9
    ledger/00000012-batch-load-10/   interrupted write with no marker, ignored by readers

Nothing is ever deleted, so readers are isolated from writers. A table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.model import (
    INGESTED_AT,
    PROCESSED_AT,
    Schema,
    conform,
    to_ddl,
    create_empty_df,
)
from feedloom.operators.dedupe import keep_first
from feedloom.operators.joins import lookup, union_by_name
from feedloom.operators.ranges import build_range_filter
from feedloom.storage import filesystem

Check = Callable[[DataFrame], None]

PUBLISHED_MARKER = "_PUBLISHED"
BATCHES_PER_COMPACTION = 8

_AUDIT_COLUMNS = (*INGESTED_AT, *PROCESSED_AT)
_FULL, _BATCH, _MERGED = "full", "batch", "merged"
_COMPACTION = "fold"
_SMALL_BATCH_RATIO = 0.1
_BYTES_WORTH_SKIPPING = 64 * 1024 * 1024


@dataclass(frozen=True)
class _Write:
    path: str
    number: int
    kind: str
    label: str

    @classmethod
    def at(cls, path: str) -> "_Write":
        number, kind, label = path.rsplit("/", 1)[1].split("-", 2)
        return cls(path, int(number), kind, label)

    @property
    def span(self) -> tuple[int, int]:
        """The inclusive range of write numbers that this write covers."""
        return (
            tuple(map(int, self.label.split("-")))
            if self.kind == _MERGED
            else (self.number, self.number)
        )


class Table:
    """A table with a declared schema. It is empty until the first write.

    Columns are matched by name. A missing `ingested_at` or `processed_at` audit column is set to
    the write time. Compaction sorts rows by `sort_key` to enable data skipping in `near`.
    `after_write` is called after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        sort_key: str | None = None,
        after_write: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sort_key = sort_key
        self._after_write = after_write

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not change the result."""
        return self._scan(self._live_writes())

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose `sort_key` is in `keys_df`, pruning large tables by key range."""
        writes = self._live_writes()
        df = self._scan(writes)
        return (
            df.where(build_range_filter(keys_df, self.sort_key))
            if sum(self._sizes(writes)) > _BYTES_WORTH_SKIPPING
            else df
        )

    def baseline(self) -> DataFrame:
        """Return the snapshot from the last overwrite, excluding later batches."""
        return self._scan(
            [
                write
                for write in self._writes_since_replaced()[:1]
                if write.kind == _FULL
            ]
        )

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every commit except batch merges."""
        return max((write.span[1] for write in self._live_writes()), default=0)

    def replaced_after(self, version: int) -> bool:
        """Return whether the table was overwritten after `version`, which may have removed rows."""
        return any(
            write.kind == _FULL and write.number > version
            for write in self._live_writes()
        )

    def written_after(self, version: int) -> DataFrame:
        """Return the rows written after `version`, plus any older rows compacted with them."""
        return self._scan(
            [write for write in self._live_writes() if write.span[1] > version]
        )

    def replace(
        self, df: DataFrame, label: str = "load", check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows.

        `check` validates the written data before the commit. If it raises, the table is unchanged.
        """
        return self._write(df, _FULL, label, check)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch and return its stored rows. It supersedes an earlier batch with the same
        label, so retries are idempotent."""
        return self._write(df, _BATCH, label, None)

    def merge_batches(self) -> None:
        """Compact recent batches once enough accumulate and the newer ones total at least the size of the oldest.

        This keeps both the folder count and the number of rewrites per row logarithmic. The newest batch
        is excluded so that it can still be retried.
        """
        writes = self._live_writes()[:-1]
        sizes = self._sizes(writes) if len(writes) >= BATCHES_PER_COMPACTION else []
        for start in range(len(sizes) - BATCHES_PER_COMPACTION + 1):
            if writes[start].kind != _FULL and sizes[start] <= sum(sizes[start + 1 :]):
                # Extend the range backward to cover earlier attempts of retried batches.
                span = f"{writes[start - 1].span[1] + 1 if start else 1}-{writes[-1].span[1]}"
                self._write(
                    self._sorted(self.winners(self._scan(writes[start:]))),
                    _MERGED,
                    span,
                    None,
                )
                return

    def winners(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged. Subclasses override this to deduplicate."""
        return df

    def conform(self, df: DataFrame) -> DataFrame:
        """Add missing audit timestamps and conform `df` to the table schema."""
        missing_audit_columns = [
            name
            for name in _AUDIT_COLUMNS
            if name in self.schema and name not in df.columns
        ]
        return conform(
            df.withColumns(dict.fromkeys(missing_audit_columns, F.localtimestamp())),
            self.schema,
        )

    def labels(self) -> set[str]:
        """Return the labels of the writes that make up the table, or an empty set if it was never written."""
        return {
            write.label
            for write in self._writes_since_replaced()
            if write.kind != _MERGED
        }

    def last_label(self, prefix: str = "") -> str | None:
        """Return the latest of the `labels` that starts with `prefix`, minus the prefix. Stops at the first match."""
        for write in self._finished_newest_first():
            is_compaction = write.kind == _MERGED or write.label == _COMPACTION
            if not is_compaction and write.label.startswith(prefix):
                return write.label.removeprefix(prefix)
            if not is_compaction and write.kind == _FULL:
                break
        return None

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot."""
        return [write.path for write in self._live_writes()]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and abandoned writes, which a retention job can delete.

        The batch preceding a full compaction is excluded, because its label records load progress.
        """
        live_writes = self._live_writes()
        latest_number = max((write.number for write in live_writes), default=0)
        retained_numbers = {
            write.number - 1 for write in live_writes if write.label == _COMPACTION
        } | {write.number for write in live_writes}
        return [
            write.path
            for write in self._all_writes()
            if write.number < latest_number and write.number not in retained_numbers
        ]

    def _write(
        self, df: DataFrame, kind: str, label: str, check: Check | None
    ) -> DataFrame:
        next_number = max((write.number for write in self._all_writes()), default=0) + 1
        write = _Write.at(
            f"{self.path}/{next_number:08d}-{kind}-{validate_folder_name(label)}"
        )
        self.conform(df).write.parquet(write.path)
        stored_df = self._scan([write])
        if check:
            check(stored_df)
        filesystem.make_empty_file(self.spark, f"{write.path}/{PUBLISHED_MARKER}")
        if self._after_write:
            self._after_write()
        return stored_df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.sort_key) if self.sort_key else df

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        if not writes:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(write.path for write in writes)
        )

    def _sizes(self, writes: Sequence[_Write]) -> list[int]:
        return [filesystem.total_bytes(self.spark, write.path) for write in writes]

    def _all_writes(self) -> list[_Write]:
        return [
            _Write.at(path)
            for path in filesystem.glob_paths(self.spark, f"{self.path}/[0-9]*-*-*")
        ]

    def _is_finished(self, write: _Write) -> bool:
        return filesystem.exists(self.spark, f"{write.path}/{PUBLISHED_MARKER}")

    def _finished_newest_first(self) -> Iterator[_Write]:
        return filter(self._is_finished, reversed(self._all_writes()))

    def _writes_since_replaced(self) -> list[_Write]:
        writes = []
        for write in self._finished_newest_first():
            writes.append(write)
            if write.kind == _FULL and write.label != _COMPACTION:
                break
        return writes[::-1]

    def _live_writes(self) -> list[_Write]:
        """Return the current snapshot's writes, oldest data first, without opening superseded folders."""
        live_writes, merged_spans = [], []
        for write in reversed(self._all_writes()):
            is_retried = write.kind == _BATCH and any(
                later.label == write.label for later in live_writes
            )
            if is_retried or any(
                first <= write.span[1] <= last for first, last in merged_spans
            ):
                continue
            if self._is_finished(write):
                live_writes.append(write)
                if write.kind == _FULL:
                    break
                merged_spans += [write.span] if write.kind == _MERGED else []
        return sorted(live_writes, key=lambda write: write.span)


class KeyedTable(Table):
    """A merge-on-read table with one row per key: the first by `order` among all rows ever upserted.

    An upsert writes only its own batch, and reads deduplicate by key. Small batches are compacted
    together, and the base data is rewritten only once they exceed its size, so an upsert's cost is
    roughly proportional to its batch. Upserts are idempotent and independent of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        order: Sequence[Column],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.keys, self.order = keys, order

    def read(self) -> DataFrame:
        """Return the deduplicated snapshot. While batches are small, only rows with keys in them are ranked.
        Spark broadcasts those keys if the file sizes allow, which avoids shuffling the remaining rows.
        """
        writes = self._live_writes()
        if len(writes) <= 1:
            return self._scan(writes)
        base_bytes, *batch_bytes = self._sizes(writes)
        if sum(batch_bytes) > base_bytes * _SMALL_BATCH_RATIO:
            return self.winners(self._scan(writes))
        base_df = self._scan(writes[:1])
        updates_df = self._scan(writes[1:])
        join_base = partial(lookup, base_df, updates_df.select(*self.keys), self.keys)
        return join_base("left_anti").unionByName(
            self.winners(join_base("left_semi").unionByName(updates_df))
        )

    def candidates(self) -> DataFrame:
        """Return all stored rows, including superseded ones. Filter them before calling `winners`."""
        return super().read()

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, keeping the first row per key by `order`."""
        return keep_first(df, self.keys, self.order)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert a batch, then compact the table if needed."""
        self.append(self.winners(self.conform(df)), label)
        base_bytes, *batch_bytes = self._sizes(self._live_writes())
        if len(batch_bytes) > 1 and sum(batch_bytes) > base_bytes:
            self.fold()
        else:
            self.merge_batches()

    def is_folded(self) -> bool:
        """Return whether the table is fully compacted, with no superseded rows."""
        return len(self._live_writes()) <= 1

    def fold(self, retain: Column | None = None) -> None:
        """Fully compact the table so reads need no shuffle, dropping superseded rows and any that fail `retain`."""
        df = self.read()
        self.replace(
            self._sorted(df if retain is None else df.where(retain)), _COMPACTION
        )


class PartitionedTable:
    """A table whose partitions, such as one per source, are read and written independently."""

    def __init__(
        self, spark: SparkSession, path: str, open_part: Callable[[str], Table]
    ):
        self.spark = spark
        self.path = path
        self._open_part = open_part

    def part(self, name: str) -> Table:
        return self._open_part(f"{self.path}/{validate_folder_name(name)}")

    def parts(self) -> list[Table]:
        return [
            self._open_part(path)
            for path in filesystem.glob_paths(self.spark, f"{self.path}/*")
        ]

    def read(self) -> DataFrame:
        return union_by_name(
            partition.read() for partition in self.parts() or [self.part("empty")]
        )


def validate_folder_name(name: str) -> str:
    """Return `name` if it is a safe path segment, otherwise raise `ValueError`."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(
            f"{name!r} must consist of letters, digits, '_' and '-', and start with a letter or digit."
        )
    return name
