from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    table,
    with_extra_columns,
)

SCHEMA = "doc_id long, source string"
SOURCES = (
    ["hot"] * 1500 + ["middling"] * 603 + ["small"] * 17 + [None] * 80 + ["single"]
)
ROWS = [*enumerate(SOURCES), (7, "hot"), (7, "hot"), (None, "hot"), (None, None)]


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    return shards


def test_shards_and_their_prefixes_preserve_source_distribution(spark):
    rows = assign_shards(
        with_extra_columns(
            table(spark, ROWS, SCHEMA), "Shard", "_rank", "_band", "count"
        ),
        8,
    ).collect()
    shards = group_by_shard(rows)

    assert Counter((row.doc_id, row.source) for row in rows) == Counter(ROWS)
    assert sorted(shards) == list(range(8))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for shard in shards.values():
        assert [row.slot for row in shard] == list(range(len(shard)))
        for prefix_length in (20, 100, len(shard)):
            source_counts = Counter(row.source for row in shard[:prefix_length])
            for source, n_rows in Counter(source for _, source in ROWS).items():
                assert (
                    abs(source_counts[source] - prefix_length * n_rows / len(ROWS)) < 3
                )
    assert_extra_columns_preserved(rows, "_rank", "_band", "count")


def test_assignment_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = table(spark, enumerate(SOURCES), SCHEMA)
    baseline = set(assign_shards(docs_df, 3).collect())
    configure({"spark.sql.shuffle.partitions": "13"})
    assert set(assign_shards(docs_df.repartition(5), 3).collect()) == baseline
    assert set(assign_shards(docs_df, 3, seed=1).collect()) != baseline


def test_single_source_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    sharded_df = assign_shards(
        spark.range(8000).selectExpr("id AS doc_id", "'only' AS source"), 1
    )
    assert_no_python_udfs(sharded_df)
    assert (
        max(
            Counter(
                row[0]
                for row in sharded_df.select(F.spark_partition_id(), "slot").collect()
            ).values()
        )
        < 2400
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    rows = assign_shards(table(spark, ROWS[:n_rows], SCHEMA), 8).collect()
    assert len({row.shard for row in rows}) == n_rows and all(
        row.slot == 0 for row in rows
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(table(spark, ROWS, SCHEMA), 0)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(table(spark, ROWS[:100], SCHEMA), 2), str(tmp_path / "shards")
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(50))
