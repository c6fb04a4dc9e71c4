"""Exact deduplication by two-pass Bloom filtering.

The first pass scans every text and builds a filter of the hashes that occur more than once. The second
probes it: the few candidate duplicates are shuffled and compared by SHA-256, and all other rows go from
the scan straight to the output. A false positive only causes that row to be shuffled unnecessarily.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm import bloom
from feedloom.llm.columns import unused_column_names, text_digest, text_or_empty
from feedloom.runtime import materialize, shuffle_partitions

DEDUP_COLUMNS = ("keep_id", "group_size", "kept")

_SALTS_PER_TASK = 4


def mark_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    marks: tuple[str, str, str] = DEDUP_COLUMNS,
    max_filter_words: int = bloom.MAX_WORDS,
) -> DataFrame:
    """Group identical texts and mark the row with the largest id in each group as kept.

    Adds `keep_id`, `group_size` and `kept`, or the column names given in `marks`.

    Texts are compared in full without normalization, and null text equals the empty string. Null ids sort first.
    Exactly one row per group is kept, even if several share the largest id; duplicate rows all count towards
    `group_size`. Empty input produces empty output.

    `max_filter_words` limits the size of the broadcast Bloom filter. With up to six duplicated texts per word,
    the false positive rate is about 1%. The setting affects only performance, never the result.
    """
    keep_id_column, group_size_column, kept_column = marks
    text_hash = F.xxhash64(text_or_empty(text_column))
    candidates, unique_docs = bloom.build_duplicate_filter(
        docs, text_hash, max_filter_words
    ).split(docs, text_hash)
    unique_marks = {
        keep_id_column: F.col(id_column),
        group_size_column: F.lit(1).cast("long"),
        kept_column: F.lit(True),
    }
    return unique_docs.withColumns(unique_marks).union(
        _mark_duplicate_groups(candidates, id_column, text_column, marks)
    )


def drop_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, with only the input columns."""
    *_, kept_column = marks = tuple(unused_column_names(docs, *DEDUP_COLUMNS))
    return (
        mark_duplicates(docs, id_column, text_column, marks=marks)
        .where(F.col(kept_column))
        .drop(*marks)
    )


def _mark_duplicate_groups(
    candidates: DataFrame, id_column: str, text_column: str, marks: tuple[str, str, str]
) -> DataFrame:
    """Group candidate duplicates by digest and add the `marks` columns.

    Each row is materialized with a unique row id, used to salt its group and break ties. This spreads a large
    group across tasks, even if its document ids are all equal or null.
    """
    digest, row_id, salt, survivor, group_size = temp_columns = unused_column_names(
        candidates, "digest", "serial", "salt", "keeper", "size"
    )
    n_salts = _SALTS_PER_TASK * shuffle_partitions(candidates.sparkSession)
    key_columns = {
        digest: text_digest(text_column),
        row_id: F.monotonically_increasing_id(),
    }
    salted = materialize(candidates.withColumns(key_columns)).withColumn(
        salt, F.pmod(F.xxhash64(row_id), F.lit(n_salts))
    )

    digest_window = Window.partitionBy(digest)
    sort_key = F.struct(F.col(id_column).alias("id"), row_id)
    partial_aggs = salted.groupBy(digest, salt).agg(
        F.max(sort_key).alias(survivor), F.count("*").alias(group_size)
    )
    group_aggs = partial_aggs.withColumns(
        {
            survivor: F.max(survivor).over(digest_window),
            group_size: F.sum(group_size).over(digest_window),
        }
    )

    mark_values = (
        F.col(survivor).id,
        F.col(group_size),
        F.col(survivor)[row_id] == F.col(row_id),
    )
    return (
        salted.join(group_aggs, [digest, salt])
        .withColumns(dict(zip(marks, mark_values, strict=True)))
        .drop(*temp_columns)
    )
