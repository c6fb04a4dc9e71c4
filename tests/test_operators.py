"""Tests for operators against brute-force results on skewed data, where one key has at least a third of the rows."""

import datetime
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.errors import DataQualityError
from feedloom.operators.components import with_component
from feedloom.operators.dedupe import require_unique_key
from feedloom.operators.itemsets import find_frequent_itemsets
from feedloom.operators.joins import lookup_as_of, tiled_join
from feedloom.operators.ordered import rank_descending, scan_in_order
from feedloom.operators.periods import split_by_arrival_time
from feedloom.operators.similarity import (
    find_best_matches,
    find_signature_matches,
    match_within_one_edit,
)
from tests.compare import assert_same_rows

TOKEN_SETS_SCHEMA = "partner int, tokens array<string>"


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Disable partition coalescing so that groups span partitions even with small inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize(
    ("n_rows", "hot_keys"), [(0, []), (3, []), (300, []), (300, ["hot", "hot", None])]
)
def test_scan_in_order_matches_window_functions(spark, chance, n_rows, hot_keys):
    rows = [
        (chance.choice([*hot_keys, f"k{n % 60}"]), n, chance.choice([None, 1, 5]))
        for n in range(n_rows)
    ]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("position")
    scan_kwargs = {
        "previous": {"a": value},
        "following": {"b": value},
        "running": {"c": value},
    }

    scanned_df = scan_in_order(df, ["key"], ["position"], **scan_kwargs)

    assert_same_rows(
        scanned_df,
        df.select("*", *(f(value).over(window) for f in (F.lag, F.lead, F.sum))),
    )


def test_scan_in_order_distributes_hot_key_across_tasks(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    scanned_df = scan_in_order(df, ["key"], ["id"], running={"place": F.lit(1)})
    hot_key_rows = [
        row
        for row in scanned_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    ]
    assert (
        all(row.place == row.id // 3 + 1 for row in hot_key_rows)
        and len({row.task for row in hot_key_rows}) > 1
    )


def test_rank_descending_gives_ties_equal_rank_and_skips_nulls(spark, chance):
    rows = [
        (
            chance.choice(["hot", None]),
            chance.choice([None, 0, 0, chance.randrange(30)]),
        )
        for _ in range(200)
    ]

    def expected_rank(key, value):
        return (
            None
            if value is None
            else 1 + sum(k == key and v is not None and v > value for k, v in rows)
        )

    ranked_df = rank_descending(
        spark.createDataFrame(rows, "key string, value int"), ["key"], "value", "rank"
    )
    assert_same_rows(ranked_df, [(*row, expected_rank(*row)) for row in rows])


def test_lookup_as_of_returns_latest_change_on_or_before_date(spark):
    days = [datetime.date(2024, 1, day) for day in range(1, 6)]
    df = spark.createDataFrame(
        [*product("ab", days), ("a", days[2]), ("a", None)], "key string, day date"
    )
    changes_df = spark.createDataFrame(
        [("a", days[1], 10), ("a", days[3], 20)], "key string, day date, price int"
    )
    expected = [
        *zip("aaaaa", days, [None, 10, 10, 20, 20]),
        ("a", days[2], 10),
        ("a", None, None),
    ]
    assert_same_rows(
        lookup_as_of(df, changes_df, ["key"], "day", "price"),
        expected + [("b", day, None) for day in days],
    )


def test_tiled_join_returns_all_matches_and_distributes_hot_key(spark):
    left_df = spark.range(90).selectExpr("if(id < 60, NULL, id) AS key", "id AS one")
    right_df = spark.range(70).selectExpr("if(id < 40, NULL, id) AS key", "id AS other")

    joined_df = tiled_join(left_df, right_df, ["key"], tile_side=10)

    assert_same_rows(
        joined_df,
        [*product([None], range(60), range(40)), *((n, n, n) for n in range(60, 70))],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_connected_components_of_chain_star_and_isolated_nodes(spark, chance):
    chain = chance.sample(range(100), 100)
    edges = [
        (member, f"link-{n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "hub") for member in range(100, 300)] + [
        (300, None),
        (301, None),
        (302, "own"),
        (302, "own"),
    ]

    components_df = with_component(
        spark.createDataFrame(edges, "member int, shared string"),
        "member",
        "shared",
        "least",
    )

    assert_same_rows(
        components_df,
        [(m, shared, 0 if m < 100 else 100 if m < 300 else m) for m, shared in edges],
    )


def test_long_chain_is_one_connected_component(spark):
    edges_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS member", "explode(array(id, id + 1)) AS shared"
    )
    components_df = with_component(edges_df, "member", "shared", "least")
    assert_same_rows(
        components_df.select("least").distinct(), edges_df.agg(F.min("member"))
    )


def test_frequent_itemsets_match_brute_force(spark, chance):
    baskets = [
        sorted({"hot", *chance.sample("abcdefghij", chance.randrange(6))})
        for _ in range(90)
    ]
    baskets += (
        [list("klmnopqrstuv")] * 5
        + [[f"rare-{n:02d}" for n in range(20)]]
        + [["a"]] * 4
    )
    basket_items = [
        ("shop", basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )

    itemsets_df = find_frequent_itemsets(
        spark.createDataFrame(basket_items, "scope string, basket int, item string"),
        4,
        3,
        Fraction(1, 20),
    )

    assert_same_rows(
        [
            (tuple(row["items"]), row.n_baskets, row.n_in_scope)
            for row in itemsets_df.collect()
        ],
        [(subset, n, 100) for subset, n in support_counts.items() if n >= 5],
    )


def test_pairs_within_one_edit_match_brute_force(spark):
    words = [
        "".join(letters)
        for length in range(4)
        for letters in product("aé𝒳", repeat=length)
    ]
    df = spark.createDataFrame(
        [("block", word) for word in words * 2], "block string, text string"
    )

    def is_within_one_edit(a: str, b: str) -> bool:
        prefix_len = next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        return (
            a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
            or a[prefix_len:] == b[prefix_len + 1 :]
        )

    expected = [
        ("block", a, b, int(a != b))
        for a, b in product(words, repeat=2)
        if is_within_one_edit(a, b)
    ]
    assert_same_rows(match_within_one_edit(df, df), expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_best_jaccard_matches_agree_with_brute_force(spark, chance, threshold):
    def random_token_set(side: str) -> frozenset:
        common = {
            f"w{n}" for n in range(chance.randrange(1, 24)) if chance.random() < 0.9
        }
        return frozenset(
            common
            | {
                chance.choice(
                    [f"w{chance.randrange(26)}", f"{side}{chance.randrange(3)}"]
                )
            }
        )

    left, right = (
        [random_token_set(side) for _ in range(400)] for side in ("left", "right")
    )
    expected = {}
    for tokens in left:
        neg_similarity, match_id = min(
            (-Fraction(len(tokens & candidate), len(tokens | candidate)), n)
            for n, candidate in enumerate(right)
        )
        if -neg_similarity >= threshold:
            expected[tokens] = match_id, float(-neg_similarity)
    input_dfs = (
        spark.createDataFrame(list(enumerate(map(sorted, side))), TOKEN_SETS_SCHEMA)
        for side in (left, right)
    )

    matches = find_best_matches(*input_dfs, threshold).collect()

    assert {
        frozenset(tokens): (match_id, similarity)
        for tokens, match_id, similarity in matches
    } == expected


@pytest.mark.parametrize("n_common", [10, 30])
def test_large_near_duplicate_cluster_is_matched_without_enumerating_pairs(
    spark, n_common
):
    def build_near_duplicates(start: int):
        tokens_expr = f"sort_array(transform(array_append(sequence(-{n_common}L, -1L), id), n -> string(n)))"
        return spark.range(start, start + 20_000).selectExpr(
            "id AS partner", f"{tokens_expr} AS tokens"
        )

    matches_df = find_best_matches(
        build_near_duplicates(0), build_near_duplicates(10_000), Fraction(4, 5)
    )

    summary_df = matches_df.groupBy("similarity").agg(F.count("*"), F.max("partner"))
    assert_same_rows(
        summary_df, [(1.0, 10_000, 19_999), (n_common / (n_common + 2), 10_000, 10_000)]
    )


def test_large_token_sets_match_at_exact_threshold(spark, chance):
    token_sets = [
        [f"w{n}" for n in chance.sample(range(2000), size)]
        for size in range(15, 400, 5)
    ]
    full_df, subset_df = (
        spark.createDataFrame(
            [
                (n, sorted(tokens[len(tokens) * dropped_fifths // 5 :]))
                for n, tokens in enumerate(token_sets)
            ],
            TOKEN_SETS_SCHEMA,
        )
        for dropped_fifths in (0, 1)
    )
    for left_df, right_df in ((full_df, subset_df), (subset_df, full_df)):
        assert_same_rows(
            find_best_matches(left_df, right_df, Fraction(4, 5)).drop("tokens"),
            [(n, 0.8) for n in range(len(token_sets))],
        )


def test_unrelated_large_sets_produce_few_candidate_pairs(spark, chance):
    def count_candidate_pairs(n_sets: int) -> int:
        sides = (
            [(n, 16, sorted(chance.sample(range(2000), 16))) for n in range(n_sets)]
            for _ in range(2)
        )
        input_dfs = (
            spark.createDataFrame(side, "kind long, size int, core array<int>")
            for side in sides
        )
        return find_signature_matches(*input_dfs, Fraction(4, 5)).count()

    # Each set has 35 signatures, so the join input grows linearly with the number of sets, with almost no output rows.
    assert count_candidate_pairs(1000) < 10 and count_candidate_pairs(4000) < 40


def test_arrival_periods_cover_null_and_extreme_timestamps(spark):
    timestamps = [
        datetime.datetime(year, 1, 1, 0, 0, 0, micros)
        for year in (1600, 2024, 2300, 9999)
        for micros in (1, 3)
    ]
    for n_timestamps in (6, 8):
        df = spark.createDataFrame(
            [(ts,) for ts in (None, *timestamps[:n_timestamps])],
            "landed_at timestamp_ntz",
        )
        assert (
            sum(df.where(period).count() for period in split_by_arrival_time(df, 3))
            == n_timestamps + 1
        )


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_require_unique_key_rejects_duplicate_or_null_keys(spark, keys):
    with pytest.raises(DataQualityError, match="filled and unique"):
        require_unique_key(
            spark.createDataFrame([(key,) for key in keys], "key string"), "key"
        )
