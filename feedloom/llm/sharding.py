"""Sharding that preserves the corpus's source mixture, using proportional stratified interleaving.

Each source's rows are ranked in a seeded random order. Dividing the rank by the source's size spreads every
source evenly over the interval from 0 to 1, so sorting all rows by that fraction interleaves the sources
proportionally. The sorted rows are then split into equal ranges. Any contiguous range, including any shard or
shard prefix, matches the corpus's mixture to within a few rows.

No task sorts a whole source or a whole shard: the interval is partitioned into bands whose sizes can be derived
from the source sizes alone, and each band's rows are numbered independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.columns import unused_column_names
from feedloom.llm.ranking import shuffle_groups
from feedloom.runtime import shuffle_partitions

_BANDS_PER_TASK = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    source_column: str = "source",
    keys: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's index within its shard, consecutive from 0.

    Shard row counts differ by at most one. The result depends on the sources, `keys` and `seed`, not on the
    partitioning. Text content is ignored, so duplicates may be assigned to different shards.

    A null source is treated as a separate source. Null keys are shuffled like any others. Rows with equal keys,
    including duplicate rows, each get their own slot. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}.")
    temp_columns = unused_column_names(
        docs, "rank", "size", "fraction", "band", "before", "total", "position"
    )
    (
        rank_column,
        size_column,
        fraction_column,
        band_column,
        offset_column,
        total_column,
        position_column,
    ) = temp_columns
    n_bands = _BANDS_PER_TASK * shuffle_partitions(docs.sparkSession)
    source = F.struct(F.col(source_column).alias("source"))
    ranking = shuffle_groups(docs, source, keys, seed, rank_column, size_column)

    with_fraction = ranking.rows.withColumn(
        fraction_column,
        _fractional_position(source, F.col(rank_column), F.col(size_column), seed),
    )
    banded_df = with_fraction.withColumn(
        band_column, F.floor(F.col(fraction_column) * n_bands)
    )
    # Safe to broadcast: at most one row per band, regardless of corpus size.
    band_offsets = F.broadcast(
        _compute_band_offsets(ranking.buckets, n_bands, seed).toDF(
            band_column, offset_column, total_column
        )
    )
    rank_in_band = (
        F.row_number().over(
            Window.partitionBy(band_column).orderBy(fraction_column, source)
        )
        - 1
    )
    positioned_df = banded_df.join(band_offsets, band_column).withColumn(
        position_column, F.col(offset_column) + rank_in_band
    )

    shard = F.call_function(
        "div", F.col(position_column) * n_shards, F.col(total_column)
    )
    shard_start = F.call_function(
        "div", shard * F.col(total_column) + (n_shards - 1), F.lit(n_shards)
    )
    return positioned_df.withColumns(
        {"shard": shard.cast("int"), "slot": F.col(position_column) - shard_start}
    ).drop(*temp_columns)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`. A shard's files, sorted by name, are in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _fractional_position(
    source: Column, rank: Column, size: Column, seed: int
) -> Column:
    """Return a row's position between 0 and 1. A per-source phase offset keeps small sources from clustering."""
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), source), 11) / float(2**53)
    return (rank + phase) / size


def _compute_band_offsets(buckets: DataFrame, n_bands: int, seed: int) -> DataFrame:
    """Compute each band's row offset and the total row count from bucket counts, without scanning the documents."""
    ranks = buckets.select(
        "group",
        "group_size",
        F.explode(F.expr("sequence(first_rank, first_rank + n_rows - 1)")),
    )
    band = F.floor(
        _fractional_position(F.col("group"), F.col("col"), F.col("group_size"), seed)
        * n_bands
    )
    band_counts = ranks.groupBy(band.alias("band")).count()
    offset = F.sum("count").over(Window.orderBy("band")) - F.col("count")
    return band_counts.select("band", offset, F.sum("count").over(Window.partitionBy()))
