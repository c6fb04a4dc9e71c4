"""Profile the bronze CSV tables before any cleaning."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import CSV_FEEDS, CsvFeed
from feedloom.functions.measures import ratio, sum_or_zero
from feedloom.functions.text import (
    NOTE_MARKER,
    blank_to_null,
    clean,
    note_of,
    to_format_pattern,
)
from feedloom.operators.joins import lookup, union_by_name
from feedloom.runtime import materialize

CELL_KEY = ["table_name", "file_name", "line_num", "column_name"]


def unpivot_fields(read_rows: Callable[[CsvFeed], DataFrame]) -> DataFrame:
    """Unpivot the business columns of all seven tables to one row per field, with its location and `value`."""
    return union_by_name(
        read_rows(feed)
        .unpivot(["file_name", "line_num"], list(feed.columns), "column_name", "value")
        .selectExpr(f"'{feed.table}' AS table_name", "*")
        for feed in CSV_FEEDS
    )


def annotations(fields: DataFrame) -> DataFrame:
    """Split fields containing an inline note into value and note, deduplicated per file and line."""
    value = F.col("value")
    annotated = fields.where(value.contains(NOTE_MARKER)).distinct()
    return annotated.select(
        *CELL_KEY,
        clean(value).alias("clean_value"),
        blank_to_null(note_of(value)).alias("note"),
    )


def profile_value_patterns(fields: DataFrame) -> DataFrame:
    """List each column's format patterns, with their share of its non-null values and an example."""
    column_key = ["table_name", "column_name"]
    value = F.col("value")
    pattern_counts = materialize(
        fields.where(value.isNotNull())
        .groupBy(*column_key, to_format_pattern(value).alias("shape"))
        .agg(F.count("*").alias("n_values"), F.min(value).alias("example"))
    )
    totals = pattern_counts.groupBy(*column_key).agg(
        F.sum("n_values").alias("n_in_column")
    )
    share = ratio(F.col("n_values"), F.col("n_in_column")).alias("share")
    return lookup(pattern_counts, totals, column_key).select(
        *column_key, "shape", "n_values", share, "example"
    )


def profile_columns(fields: DataFrame) -> DataFrame:
    """Compute exact statistics on each column's raw values, including the columns of empty tables.

    Rows are aggregated by value first, so each distinct value is examined once and a hot value is a single row.
    """
    declared_columns = F.array(
        *(
            F.struct(
                F.lit(feed.table).alias("name"),
                F.lit(list(feed.columns)).alias("columns"),
            )
            for feed in CSV_FEEDS
        )
    )
    zero_counts = (
        fields.sparkSession.range(1, numPartitions=1)
        .select(F.inline(declared_columns))
        .selectExpr("name", "explode(columns)", "CAST(NULL AS string)", "0L")
    )
    value_counts = (
        fields.groupBy("table_name", "column_name", "value").count().union(zero_counts)
    )

    value, count = F.col("value"), F.col("count")
    is_blank = F.trim(value) == ""
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("negated"), value))
    )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, count))

    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(count).alias("n_rows"),
        count_rows_where(value.isNull()).alias("n_null"),
        count_rows_where(is_blank).alias("n_blank"),
        count_rows_where(~is_blank & (F.trim(value) != value)).alias("n_padded"),
        count_rows_where(value.contains(NOTE_MARKER)).alias("n_noted"),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["negated"], F.lit(0)).alias("top_count"),
    )
