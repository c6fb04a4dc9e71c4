"""Test query plans for scan pruning, parsing, shuffles and skew handling."""

import re
from unittest import mock

import pytest

from feedloom.catalog import JOBS
from feedloom.feeds import A_ORDERS, A_TRANSACTIONS
from feedloom.functions.json_text import MAX_PARSE_BYTES
from feedloom.operators.joins import lookup
from feedloom.plans import medallion
from feedloom.plans.dataset import BronzeData
from feedloom.plans.jobs import MID_YEAR
from feedloom.runtime import checkpoint_folder
from feedloom.sources.landing import Landing
from feedloom.storage.warehouse import Warehouse
from tests.compare import assert_same_rows, get_final_plan
from tests.deliveries import (
    at,
    csv_file,
    write_landing_file,
    write_landing_tables,
    raw_rows,
)


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse(spark)
    JOBS["medallion_full_load"](spark, awkward_dir, warehouse.root)
    return warehouse


def test_fact_uses_single_shuffle_with_map_side_deduplication(loaded):
    plan = get_final_plan(BronzeData(loaded).fact())
    assert plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "name",
    ["transaction_records", "daily_revenue", "month_end_restatement", "orphan_keys"],
)
def test_documents_are_parsed_once_in_jvm(spark, awkward_dir, name):
    plan = get_final_plan(JOBS[name](spark, awkward_dir))
    assert re.search(
        r"(?s)CASE WHEN RLIKE\(raw_data.* THEN .*from_xml\(.* ELSE .*from_xml\(", plan
    )
    assert re.search(
        rf"(?s)CASE WHEN .*octet_length\(.* > {MAX_PARSE_BYTES}\)+ THEN .*parseJson\(",
        plan,
    )
    assert (
        plan.count("from_xml("),
        plan.count("parseJson("),
        plan.count("Python"),
    ) == (2, 2, 0)


def test_report_prunes_columns_of_stored_fact(spark, loaded):
    plan = get_final_plan(JOBS["cohort_retention"](spark, loaded.root))
    assert (
        "ReadSchema: struct<customer_key:string,order_date:date,client_source:string>"
        in plan
    )
    assert "from_xml" not in plan and "row_number" not in plan


@pytest.mark.parametrize("name", ["star_view", "price_variance_asof"])
def test_stored_fact_is_not_checkpointed_or_cached(spark, loaded, name):
    df_class = type(spark.range(0))
    with mock.patch.object(df_class, "checkpoint") as checkpoint, mock.patch.object(
        df_class, "persist"
    ) as persist:
        assert JOBS[name](spark, loaded.root).count() == loaded.fact.read().count()
    assert not checkpoint.called and not persist.called


@pytest.mark.parametrize("is_rerun", [False, True])
def test_full_load_avoids_broadcast_joins_even_for_small_files(
    spark, tmp_path, warehouse, is_rerun
):
    file = csv_file(A_ORDERS, "1.csv", "2024-03-01", "O-1,from file", "O-2,from file")
    preparsed_rows = raw_rows(
        file[0], "2024-03-01", ("O-1", "handed over", None, None, None)
    )
    landing = Landing(
        spark,
        write_landing_tables(
            tmp_path / "landing",
            {"csv_files": [file], A_ORDERS.table: preparsed_rows * 2},
        ),
    )
    if is_rerun:
        medallion.run_full_load(landing, warehouse)
    df_class = type(spark.range(0))

    with mock.patch.object(
        df_class, "join", autospec=True, side_effect=df_class.join
    ) as join_spy:
        medallion.run_full_load(landing, warehouse)

    joined_dfs = [
        df_class.join(*call.args, **call.kwargs) for call in join_spy.call_args_list
    ]
    assert joined_dfs and not any(
        "Broadcast" in df._jdf.queryExecution().sparkPlan().toString()
        for df in joined_dfs
    )
    orders_df = warehouse.raw_rows(A_ORDERS).read().select("order_id", "customer_id")
    assert_same_rows(orders_df, [("O-1", "handed over"), ("O-2", "from file")])


def test_landed_at_filter_is_pushed_down_to_scan(spark, awkward_dir):
    files_df = (
        Landing(spark, awkward_dir).before(MID_YEAR).files(A_TRANSACTIONS.file_format)
    )
    assert "LessThan(landed_at,2024-07-01T00:00)" in get_final_plan(files_df)


def test_landed_at_filter_skips_older_files_without_opening_them(
    spark, tmp_path, configure
):
    write_landing_file(tmp_path, "xml/old.xml", "too long to be read", at("2024-01-01"))
    write_landing_file(tmp_path, "xml/new.xml", "short", at("2024-12-01"))
    configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    files_df = Landing(spark, str(tmp_path)).since(MID_YEAR).files("xml")
    assert [row.content for row in files_df.collect()] == ["short"]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_splits_skewed_partition_when_joining_an_aggregate(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    assert "skew=true" in get_final_plan(
        lookup(df, df.groupBy("key").count().where("count > 0"), ["key"], how)
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(cluster_session)
