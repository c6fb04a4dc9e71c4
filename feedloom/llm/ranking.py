"""Seeded random ranking within groups, without sorting a whole group in a single task.

Rows are ordered by a hash whose leading bits split each group into evenly sized buckets. Bucket sizes are
computed first, so a row's rank is the row count of the preceding buckets plus its index within its own bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.columns import unused_column_names
from feedloom.runtime import shuffle_partitions, materialize_to_scratch

_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class Ranking:
    """Ranked `rows`, and `buckets` with one row per bucket: `group`, `first_rank`, `n_rows` and `group_size`."""

    rows: DataFrame
    buckets: DataFrame


def shuffle_groups(
    df: DataFrame,
    group: Column,
    keys: Sequence[Column | str],
    seed: int,
    rank_column: str,
    group_size_column: str,
) -> Ranking:
    """Add `rank_column`, consecutive from 0 within each non-null `group`, and `group_size_column`.

    The order depends only on `keys` and `seed`, not on the partitioning. Rows with equal keys get
    consecutive ranks and are sorted in a single task, so keys should be mostly unique to avoid skew.
    """
    group_column, hash_column, bucket_column, first_rank_column = temp_columns = (
        unused_column_names(df, "group", "draw", "bucket", "first_rank")
    )
    n_bits = (_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    hashed_df = df.withColumns(
        {group_column: group, hash_column: F.xxhash64(F.lit(seed), *keys)}
    )
    hashed_df = hashed_df.withColumn(
        bucket_column, F.shiftright(hash_column, 64 - n_bits)
    )

    group_window = Window.partitionBy("group")
    bucket_counts = (
        hashed_df.groupBy(group_column, bucket_column)
        .count()
        .toDF("group", "bucket", "n_rows")
    )
    window_sums = {
        "first_rank": F.sum("n_rows").over(group_window.orderBy("bucket"))
        - F.col("n_rows"),
        "group_size": F.sum("n_rows").over(group_window),
    }
    buckets = materialize_to_scratch(bucket_counts.withColumns(window_sums))

    bucket_offsets = buckets.drop("n_rows").toDF(
        group_column, bucket_column, first_rank_column, group_size_column
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy(group_column, bucket_column).orderBy(hash_column, *keys)
        )
        - 1
    )
    ranked_df = hashed_df.join(
        bucket_offsets, [group_column, bucket_column]
    ).withColumn(rank_column, F.col(first_rank_column) + rank_in_bucket)
    return Ranking(ranked_df.drop(*temp_columns), buckets.drop("bucket"))
