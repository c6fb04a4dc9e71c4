"""Convert a set of keys into a pushdown predicate for skipping files and row groups."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.runtime import materialize

_PREFIX_LENGTHS = (*range(24), *range(24, 129, 4))


def build_range_filter(df: DataFrame, key: str, max_ranges: int = 64) -> Column:
    """Build a range predicate that covers every value of the string column `key` in `df`.

    Keys with a common prefix share a range, using the longest prefix that `max_ranges` allows. A batch of new IDs
    with a few outliers therefore yields separate narrow ranges instead of one wide range spanning them all.
    """
    value = F.col(key)
    exploded = df.select(
        value, F.explode(F.lit(list(_PREFIX_LENGTHS))).alias("n")
    ).where(value.isNotNull())
    bounds = F.min(key).alias("low"), F.max(key).alias("high")
    ranges = materialize(exploded.groupBy("n", F.left(value, "n")).agg(*bounds))
    (prefix_length,) = (
        ranges.groupBy("n")
        .count()
        .where(F.col("count") <= max_ranges)
        .agg(F.max("n"))
        .first()
    )
    selected_ranges = ranges.where(F.col("n") == prefix_length).collect()
    return reduce(
        or_,
        (value.between(row.low, row.high) for row in selected_ranges),
        value.isNull(),
    )
