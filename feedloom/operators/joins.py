"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.runtime import shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that `rows` is not broadcast.

    Spark estimates a stored table's size from its files. Keys such as file names and line numbers compress
    so well that millions of them fit under the broadcast threshold, then take hundreds of MB in one process.
    """
    return rows.hint("merge")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with few rows per key, using null-safe equality.

    No join hint is applied. Adaptive query execution (AQE) broadcasts `table` if its runtime size allows,
    and otherwise splits skewed partitions across tasks. Splitting requires both sides to be read directly
    from shuffles, which is not the case for a plain join to a table just grouped by the same keys.
    Null-safe join keys always get their own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_as_of(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the key's latest change on or before each row's `date_col`, or null if there is none.

    `changes` must have at most one row per key and date. Values are forward-filled over distinct dates
    only, so a key's window is bounded by its number of dates rather than its row count. `rows` is read
    twice, so materialize it first if it is expensive to compute.
    """
    lookup_dates = (
        rows.select(*keys, date_col).distinct().withColumn("_asked", F.lit(True))
    )
    timeline = lookup_dates.unionByName(
        changes.select(*keys, date_col, value_col), allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = (
        timeline.withColumn(value_col, F.last(value_col, ignorenulls=True).over(window))
        .where("_asked")
        .drop("_asked")
    )
    return lookup(rows, filled, [*keys, date_col])


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int = 2000
) -> DataFrame:
    """Perform a null-safe, many-to-many inner join, salting hot keys on both sides.

    Small inputs can produce a huge output, which adaptive query execution does not detect. A key with
    more than `tile_side` rows on either side is split into tiles of about that many rows per side,
    and the tiles are assigned to partitions round-robin. Both inputs are read twice.
    """
    tagged = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    grid_sizes = tagged.groupBy(*keys).agg(
        F.ceil(F.count_if("_is_left") / tile_side).alias("_height"),
        F.ceil(F.count_if(~F.col("_is_left")) / tile_side).alias("_width"),
    )
    hot_keys = grid_sizes.where("_height * _width > 1")
    height, width = (F.coalesce(name, F.lit(1)) for name in ("_height", "_width"))
    n_partitions = shuffle_partitions(left.sparkSession)

    def partition_by_tile(rows: DataFrame, tile_ids: Column) -> DataFrame:
        tiled = lookup(rows, hot_keys, keys).select(
            *rows.columns, F.explode(tile_ids).alias("_tile")
        )
        partition_id = F.pmod(F.hash(*keys) + F.col("_tile"), n_partitions).cast("int")
        return tiled.withColumns(
            {"_keys": F.struct(*keys), "_task": partition_id}
        ).repartitionById(n_partitions, "_task")

    # Tile IDs are row-major. A left row is replicated across one grid row, and a right row across one grid column.
    grid_row = F.pmod(F.xxhash64(*left.columns), height)
    grid_col = F.pmod(F.xxhash64(*right.columns), width)
    left_tiled = partition_by_tile(
        left, F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    )
    right_tiled = partition_by_tile(
        right, F.sequence(grid_col, height * width - 1, width)
    ).drop(*keys)
    join_keys = ["_task", "_keys", "_tile"]
    return left_tiled.join(right_tiled, join_keys).drop(*join_keys)
