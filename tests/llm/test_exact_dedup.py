from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedloom.llm import bloom
from feedloom.llm.exact_dedup import drop_duplicates, mark_duplicates
from tests.llm.corpus import (
    UNCOALESCED_SHUFFLE_CONF,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    get_executed_plan,
    table,
    with_extra_columns,
)

LONG_TEXT = "word " * 400_000
ROWS = [
    *((n, "hot") for n in range(100, 400)),
    *((n, f"text {n % 450}") for n in range(400, 1000)),
    *(
        (1, None),
        (2, ""),
        (3, "Case"),
        (4, "case"),
        (5, "case "),
        (6, LONG_TEXT),
        (7, LONG_TEXT),
        (8, LONG_TEXT + "!"),
    ),
    *(
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (None, "nameless"),
        (None, "nameless"),
        (9, "same id"),
    ),
]


@pytest.mark.parametrize(
    "max_filter_words", [bloom.MAX_WORDS, 1], ids=["roomy filter", "overfull filter"]
)
def test_keeps_one_row_with_max_id_per_group(spark, max_filter_words):
    docs_df = with_extra_columns(table(spark, ROWS), "KEPT", "_digest", "_hash", "word")
    marked_rows = mark_duplicates(docs_df, max_filter_words=max_filter_words).collect()

    groups = defaultdict(list)
    for row in marked_rows:
        groups[row.text or ""].append(row)
    assert Counter((row.doc_id, row.text) for row in marked_rows) == Counter(ROWS)
    for rows in groups.values():
        max_id = max(
            (row.doc_id for row in rows if row.doc_id is not None), default=None
        )
        assert {(row.keep_id, row.group_size) for row in rows} == {(max_id, len(rows))}
        assert [row.doc_id for row in rows if row.kept] == [max_id]
    assert_extra_columns_preserved(marked_rows, "_digest", "_hash", "word")


def test_drop_duplicates_preserves_columns(spark):
    docs_df = with_extra_columns(
        table(spark, [(1, "a"), (2, "a"), (3, None)]), "kept", "keep_id"
    )
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(map(tuple, deduped_df.collect())) == [
        (2, "a", "mine", "mine", "mine"),
        (3, None, "mine", "mine", "mine"),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_hot_key_is_spread_across_partitions(spark, configure, doc_id):
    configure(UNCOALESCED_SHUFFLE_CONF)
    marked_df = mark_duplicates(table(spark, [(doc_id, "hot")] * 3000)).withColumn(
        "task", F.spark_partition_id()
    )
    rows = marked_df.collect()
    assert Counter((row.keep_id, row.group_size, row.kept) for row in rows) == {
        (doc_id, 3000, True): 1,
        (doc_id, 3000, False): 2999,
    }
    assert max(Counter(row.task for row in rows).values()) < 750


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(table(spark, [])).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).union(spark.range(500))
    candidates_df, _ = bloom.build_duplicate_filter(df, F.xxhash64("id")).split(
        df, F.xxhash64("id")
    )
    candidate_counts = Counter(row.id < 500 for row in candidates_df.collect())
    assert candidate_counts[True] == 1000 and candidate_counts[False] < 20


def test_unique_texts_avoid_shuffle_and_python_udfs(documents):
    marked_df = mark_duplicates(documents)
    assert_no_python_udfs(marked_df)
    assert (
        "Exchange hashpartitioning"
        not in get_executed_plan(marked_df).partition("documents.parquet")[0]
    )
