"""Detect CSV rows with a missing field that shifted the following values one column to the left.

Column value distributions are estimated from rows whose last column is populated. In the other rows,
each value is scored against its own column and the next, and the missing field is placed where shifting
all later values maximizes the likelihood. Scores use value frequency, backing off to format pattern frequency.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.feeds import CSV_FEEDS, CsvFeed
from feedloom.functions.text import clean, is_usable_key, to_format_pattern
from feedloom.operators.joins import lookup, union_by_name
from feedloom.plans.dataset import Dataset
from feedloom.runtime import materialize

_ROW_KEY = ["table_name", "file_name", "line_num"]
_COLUMN_KEY = ["table_name", "position"]


def find_shifted_values(dataset: Dataset, min_odds: float = 1000.0) -> DataFrame:
    """Return the values that belong one column to the right, with their row's `missing_column` and `log_odds`."""
    cells = union_by_name(
        _unpivot_fields(dataset.rows(feed), feed) for feed in CSV_FEEDS
    )
    incomplete = cells.where("NOT is_complete").distinct()
    candidates = incomplete.withColumn("moved", F.explode(F.lit([0, 1]))).withColumn(
        "position", F.expr("position + moved")
    )
    signed_likelihood = F.expr("if(moved = 1, likelihood, -likelihood)")
    gains = (
        _with_likelihood(candidates, cells.where("is_complete"))
        .groupBy(*_ROW_KEY, "column_name", "next_column", "value")
        .agg(
            F.min("position").alias("position"), F.sum(signed_likelihood).alias("gain")
        )
    )

    # Window partitions are small: each is bounded by the table's column count.
    row_window = Window.partitionBy(*_ROW_KEY)
    gaps = gains.withColumn(
        "log_odds", F.sum("gain").over(row_window.orderBy(F.desc("position")))
    )
    best_gaps = gaps.withColumn(
        "gap", F.max(F.struct("log_odds", "position", "column_name")).over(row_window)
    )
    return best_gaps.where(
        (F.col("gap.log_odds") >= math.log(min_odds))
        & F.expr("position >= gap.position")
    ).selectExpr(
        *_ROW_KEY,
        "column_name",
        "value",
        "next_column AS belongs_in",
        "gap.column_name AS missing_column",
        "gap.log_odds"
    )


def _unpivot_fields(raw_df: DataFrame, feed: CsvFeed) -> DataFrame:
    """Unpivot to one row per populated field, excluding the leading key, which cannot be shifted."""
    key_col, *value_cols = feed.columns
    position = F.col("position")
    value = F.col("value")
    cells = raw_df.where(is_usable_key(F.col(key_col))).select(
        F.lit(feed.table).alias("table_name"),
        "file_name",
        "line_num",
        F.isnotnull(value_cols[-1]).alias("is_complete"),
        F.posexplode(F.array(*value_cols)).alias("position", "value"),
    )
    derived_cols = {
        "column_name": F.get(F.lit(value_cols), position),
        "next_column": F.get(F.lit(value_cols), position + 1),
        "spelling": F.lower(value),
        "shape": to_format_pattern(value),
    }
    return (
        cells.withColumn("value", clean(value))
        .where(value.isNotNull())
        .withColumns(derived_cols)
    )


def _with_likelihood(candidates: DataFrame, reference_cells: DataFrame) -> DataFrame:
    """Add the log `likelihood` of each value in the column at its `position`."""
    counts = materialize(
        reference_cells.groupBy(*_COLUMN_KEY, "shape", "spelling").count()
    )
    for count_col, keys in {
        "n_column": [],
        "n_shape": ["shape"],
        "n_spelling": ["spelling"],
    }.items():
        totals = counts.groupBy(*_COLUMN_KEY, *keys).agg(
            F.sum("count").alias(count_col)
        )
        candidates = lookup(candidates, totals, [*_COLUMN_KEY, *keys])

    def estimate_probability(count_col: str, prior: Column) -> Column:
        return (F.zeroifnull(count_col) + prior) / (F.zeroifnull("n_column") + 1)

    return candidates.withColumn(
        "likelihood",
        F.log(
            estimate_probability(
                "n_spelling", estimate_probability("n_shape", F.lit(0.5))
            )
        ),
    )
