"""Lag, lead, running sums and ranks over groups of any size.

A plain window sorts a whole group in one task, so it is used only after a count has ruled out skew.
Otherwise the rows are range-partitioned by (keys, order), windows run within each range, and the
few groups that cross a range boundary are corrected using one summary row per group and range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup
from feedloom.runtime import materialize, shuffle_partitions

_RANGE_COLUMN = "_range"
_BUCKETS_PER_TASK = 16
_MIN_ROWS_PER_TASK = 100_000


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag, lead and running-sum columns within each group of `keys`.

    Each mapping pairs an output column name with an expression: `previous` computes its lag,
    `following` its lead, and `running` its cumulative sum including the current row. The `order`
    columns are sorted ascending and must uniquely identify each row within a group.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    df = materialize(df)
    if (n_ranges := _choose_range_count(df, keys)) > 1:
        return _scan_in_ranges(df, n_ranges, keys, order, previous, following, running)
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            **{name: F.lag(value).over(window) for name, value in previous.items()},
            **{name: F.lead(value).over(window) for name, value in following.items()},
            **{
                name: F.sum(value).over(running_window)
                for name, value in running.items()
            },
        }
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the group with a greater `value_col`, or null for a null value.

    Only distinct values are sorted, so heavily repeated values add no sorting cost.
    """
    df = materialize(df)
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_ties"))
    )
    cumulative_counts = scan_in_order(
        value_counts.withColumn("_negated", -F.col(value_col)),
        keys,
        ["_negated"],
        running={"_at_least": F.col("_ties")},
    )
    ranks = cumulative_counts.select(
        *keys, value_col, (F.col("_at_least") - F.col("_ties") + 1).alias(rank_col)
    )
    return lookup(df, ranks, [*keys, value_col])


def _choose_range_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of ranges: one per task if a group may exceed the mean rows per task, otherwise 1.

    Rows are counted per hash bucket rather than per key to keep the shuffle small.
    """
    max_tasks = shuffle_partitions(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    bucket_counts = df.groupBy(
        F.pmod(F.hash(*keys), max_tasks * _BUCKETS_PER_TASK)
    ).count()
    n_rows, max_bucket_size = (
        bucket_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_tasks = min(max_tasks, max(n_cores, n_rows // _MIN_ROWS_PER_TASK))
    return n_tasks if max_bucket_size * n_tasks > n_rows else 1


def _scan_in_ranges(
    df: DataFrame,
    n_ranges: int,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, Column],
    following: Mapping[str, Column],
    running: Mapping[str, Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable for downstream reads.
    partitioned = materialize(
        df.repartitionByRange(n_ranges, *keys, *order).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )

    sort_key = F.struct(*order)
    summaries = (
        _get_boundary_group_rows(partitioned, keys)
        .groupBy(_RANGE_COLUMN, *keys)
        .agg(
            *(
                F.max_by(value, sort_key).alias(name)
                for name, value in previous.items()
            ),
            *(
                F.min_by(value, sort_key).alias(name)
                for name, value in following.items()
            ),
            *(F.sum(value).alias(name) for name, value in running.items()),
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(_RANGE_COLUMN)
    carry_struct = F.struct(
        *(F.lag(name).over(summary_window).alias(name) for name in previous),
        *(F.lead(name).over(summary_window).alias(name) for name in following),
        *(
            F.sum(name)
            .over(summary_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
            for name in running
        ),
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of data size.
    carry_df = F.broadcast(
        summaries.select(_RANGE_COLUMN, *keys, carry_struct.alias("_carry"))
    )

    local_window = Window.partitionBy(_RANGE_COLUMN, *keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = F.col("_carry")
    columns = {}
    for offset_fn, values in ((F.lag, previous), (F.lead, following)):
        at_boundary = offset_fn(_RANGE_COLUMN).over(local_window).isNull()
        for name, value in values.items():
            columns[name] = F.when(at_boundary, carry[name]).otherwise(
                offset_fn(value).over(local_window)
            )
    for name, value in running.items():
        local_sum = F.sum(value).over(running_window)
        columns[name] = F.coalesce(
            (local_sum + carry[name]).cast(summaries.schema[name].dataType),
            local_sum,
            carry[name],
        )
    repartitioned = partitioned.repartitionById(n_ranges, _RANGE_COLUMN)
    return (
        lookup(repartitioned, carry_df, [_RANGE_COLUMN, *keys])
        .withColumns(columns)
        .drop(_RANGE_COLUMN, "_carry")
    )


def _get_boundary_group_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of each range's first and last group, the only groups that can span ranges."""
    group_key = F.struct(*keys)
    # Safe to broadcast: one row per shuffle partition.
    bounds = F.broadcast(
        df.groupBy(_RANGE_COLUMN).agg(
            F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
        )
    )
    return lookup(df, bounds, [_RANGE_COLUMN], "inner").where(
        (group_key == F.col("_first")) | (group_key == F.col("_last"))
    )
