"""Deduplication, top-N selection and uniqueness checks by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.errors import DataQualityError


def keep_top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`. Null keys compare equal.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each task
    shuffles at most `n` rows per key regardless of skew.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order` with all its columns."""
    return keep_top_n(rows, keys, order, 1, "_place").drop("_place")


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest values in the `order` columns."""
    return keep_first(rows, keys, [F.desc(name) for name in order])


def require_unique_key(rows: DataFrame, key: str) -> None:
    """Raise `DataQualityError` if `key` contains nulls or duplicates."""
    violations = (
        rows.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    )
    if row := violations.first():
        raise DataQualityError(
            f"{key} must be filled and unique, but {row[key]!r} is in {row['count']} row(s)."
        )
