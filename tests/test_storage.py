"""Test table storage: atomic writes, retries, upserts and retention."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedloom.errors import DataQualityError
from feedloom.feeds import A_ORDERS
from feedloom.model import to_ddl
from feedloom.operators.dedupe import require_unique_key
from feedloom.storage import tables
from feedloom.storage.tables import KeyedTable
from tests.compare import assert_same_rows, get_final_plan

SCHEMA = {"id": "int", "value": "string"}


def rows(spark, ids: range, value: str):
    return spark.range(ids.start, ids.stop, numPartitions=1).select(
        F.lit(value).alias("value"), "id"
    )


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.table("silver/things", SCHEMA)
    assert (table.read().dtypes, table.read().count(), table.version()) == (
        list(SCHEMA.items()),
        0,
        0,
    )


def test_retried_batch_replaces_previous_attempt(spark, warehouse):
    table = warehouse.table("silver/things", SCHEMA)
    table.append(rows(spark, range(1), "kept"), "monday")
    table.append(rows(spark, range(1, 3), "first try"), "tuesday")
    table.append(rows(spark, range(1, 2), "second try"), "tuesday")

    assert_same_rows(table.read(), [(0, "kept"), (1, "second try")])
    assert_same_rows(table.written_after(1), [(1, "second try")])


def test_failed_validation_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("silver/things", SCHEMA)
    table.replace(rows(spark, range(1), "old"))

    with pytest.raises(DataQualityError):
        table.replace(
            rows(spark, range(2), "same"),
            check=lambda df: require_unique_key(df, "value"),
        )

    assert_same_rows(table.read(), [(0, "old")])


def test_replace_preserves_previous_snapshot_and_its_files(spark, warehouse):
    table = warehouse.table("silver/things", SCHEMA)
    snapshot_df = table.replace(rows(spark, range(1), "old"))
    table.replace(snapshot_df.withColumn("value", F.upper("value")))

    assert_same_rows(snapshot_df, [(0, "old")])
    assert_same_rows(table.read(), [(0, "OLD")])
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "00000001-full-load"
    ]


def test_compaction_is_deferred_until_upserts_exceed_base_size(spark, warehouse):
    table = KeyedTable(
        spark, warehouse.path("silver/things"), SCHEMA, ["id"], [F.desc("value")]
    )
    table.replace(rows(spark, range(2000), "b"))
    table.upsert(rows(spark, range(2), "c"), "better")
    table.upsert(rows(spark, range(1, 3), "a"), "worse")
    assert_same_rows(table.read().where("id < 3"), [(0, "c"), (1, "c"), (2, "b")])
    assert table.unused_folders() == []

    table.upsert(rows(spark, range(1000, 4000), "a"), "large")

    assert_same_rows(
        table.read().groupBy("value").count(), [("c", 2), ("b", 1998), ("a", 2000)]
    )
    assert "Exchange" not in get_final_plan(table.read())
    assert {"better", "worse", "large"} <= table.labels()


def test_read_after_small_upsert_shuffles_only_upserted_keys(spark, warehouse):
    table = KeyedTable(
        spark, warehouse.path("silver/things"), SCHEMA, ["id"], [F.desc("value")]
    )
    table.replace(rows(spark, range(20_000), "b").replace(0, None))
    table.upsert(
        spark.createDataFrame(
            [(None, "c"), (1, "a"), (2, "c"), (-1, "a")], to_ddl(SCHEMA)
        ),
        "light",
    )

    assert_same_rows(
        table.read().where("NOT id > 3 OR id IS NULL"),
        zip([None, -1, 1, 2, 3], "cabcb"),
    )
    assert table.read().count() == 20_001
    above_exchange, _, below_exchange = get_final_plan(table.read()).partition(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftAnti" in above_exchange
        and "LeftSemi" in below_exchange
        and "hashpartitioning" not in below_exchange
    )


def test_small_batches_are_compacted_without_rewriting_base(
    spark, warehouse, monkeypatch
):
    table = KeyedTable(
        spark,
        warehouse.path("silver/things"),
        SCHEMA,
        ["id"],
        [F.desc("value")],
        sort_key="value",
    )
    table.replace(rows(spark, range(100_000), "a"))
    (base_folder,) = table.folders()
    for i in range(70):
        table.upsert(rows(spark, range(i, i + 2), f"b{i:02}"), f"small-{i}")
        assert table.folders()[0] == base_folder and len(table.folders()) <= 12

    assert_same_rows(
        table.read().where("value > 'a'"), [(i, f"b{min(i, 69):02}") for i in range(71)]
    )
    assert table.last_label("small-") == "69"
    assert_same_rows(table.written_after(table.version()), [])
    monkeypatch.setattr(tables, "_BYTES_WORTH_SKIPPING", 0)
    pruned_df = table.near(
        rows(spark, range(1), "b07").union(rows(spark, range(1), "b60"))
    )
    assert {row.value for row in pruned_df.collect()} == {
        "b07",
        "b60",
    } and "PushedFilters: [Or(" in get_final_plan(pruned_df)


def test_compacted_batches_have_no_duplicates_after_retries(spark, warehouse):
    table = warehouse.table("silver/things", SCHEMA)
    for i in range(10):
        for attempt in ("first try", "kept"):
            table.append(rows(spark, range(i, i + 1), attempt), f"day-{i}")
            table.merge_batches()

    assert_same_rows(table.read(), [(i, "kept") for i in range(10)])
    assert len(table.folders()) == 3 and not set(table.folders()) & set(
        table.unused_folders()
    )


def test_rejects_path_traversal_in_batch_label(spark, warehouse):
    with pytest.raises(ValueError, match="letters, digits"):
        warehouse.table("silver/things", SCHEMA).append(
            rows(spark, range(1), "x"), "../elsewhere"
        )


def test_layers_can_be_queried_and_reset(spark, warehouse):
    orders_df = spark.range(1).selectExpr(
        *(f"NULL AS {name}" for name in A_ORDERS.schema)
    )
    warehouse.raw_rows(A_ORDERS).append(orders_df, "one")
    warehouse.register_views()
    assert_same_rows(
        spark.sql("SELECT count(ingested_at) FROM raw_client_a_orders"), [(1,)]
    )

    warehouse.reset()

    assert [table.read().count() for table in warehouse.core_tables().values()] == [
        0
    ] * 12
