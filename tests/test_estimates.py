"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import datetime
from collections import Counter, defaultdict

from feedloom.reports import estimates, jobs
from tests.compare import run_reference_sql


def test_distinct_buyers_per_period(spark, sample_dir):
    buyers_by_period = defaultdict(list)
    lines = run_reference_sql(sample_dir, "fact_lines").filter(
        "customer_key <> 'UNKNOWN_CUST' AND order_date <> '1900-01-01'"
    )
    for source, date, customer in lines.select(
        "client_source", "order_date", "customer_key"
    ).fetchall():
        for grain, months in (("month", 1), ("quarter", 3), ("year", 12)):
            buyers_by_period[
                source,
                grain,
                datetime.date(date.year, (date.month - 1) // months * months + 1, 1),
            ].append(customer)

    rows = jobs.approx_distinct_customers(spark, sample_dir).collect()

    assert {row[:3]: row.n_lines for row in rows} == {
        period: len(keys) for period, keys in buyers_by_period.items()
    }
    for row in rows:
        exact_count = len(set(buyers_by_period[row[:3]]))
        assert abs(row.approx_customers - exact_count) <= max(0.05 * exact_count, 2)


def test_daily_sketches_have_bounded_size_and_count_empty_string_key(spark):
    fact_df = spark.range(300_001).selectExpr(
        "if(id = 0, 'tiny', 'large') AS client_source",
        "date_add(DATE '2024-01-01', int(id % 2)) AS order_date",
        "if(id = 0, '', string(id div 2)) AS customer_key",
    )
    sketches_df = estimates.build_daily_buyer_sketches(fact_df)

    yearly_buyers = dict(
        estimates.estimate_buyers_per_period(sketches_df, ["year"])
        .select("client_source", "approx_customers")
        .collect()
    )

    assert max(len(row.buyers) for row in sketches_df.collect()) < 20_000
    assert (
        yearly_buyers["tiny"] == 1
        and abs(yearly_buyers["large"] - 150_000) < 0.05 * 150_000
    )


def assert_quantiles(rows, totals_by_key: dict[tuple, list]) -> None:
    assert {row[:3] for row in rows} == totals_by_key.keys()
    for row in rows:
        sorted_totals = sorted(totals_by_key[row[:3]])
        n = len(sorted_totals)
        assert (row.n_transactions, row.min_total, row.max_total) == (
            n,
            sorted_totals[0],
            sorted_totals[-1],
        )
        for name, quantile in estimates.QUANTILES.items():
            ranks = [
                rank
                for rank, total in enumerate(sorted_totals, start=1)
                if total == row[name]
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1


def group_by_key(rows) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def test_quantiles_on_sample_data(spark, sample_dir):
    totals = run_reference_sql(sample_dir, "transaction_totals").filter(
        "total_amount IS NOT NULL"
    )
    expected = totals.select(
        "client_source", "currency", "payment_method", "total_amount"
    ).fetchall()
    assert_quantiles(
        jobs.approx_amount_quantiles(spark, sample_dir).collect(),
        group_by_key(expected),
    )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    totals_df = spark.range(100_000).selectExpr(
        "'A' AS client_source",
        "string(NULL) AS currency",
        "'Card' AS payment_method",
        "CAST(pmod(xxhash64(id), 9999999999) / 100 AS decimal(10,2)) AS total_amount",
    )
    assert_quantiles(
        estimates.estimate_amount_quantiles(totals_df).collect(),
        group_by_key(totals_df.collect()),
    )


def assert_hot_keys(rows, fact_rows) -> None:
    keys = [
        (source, column, value)
        for source, *values in fact_rows
        for column, value in zip(("customer_key", "sku"), values)
        if value is not None
    ]
    key_counts = Counter(keys)
    group_sizes = Counter(key[:2] for key in keys)
    assert {row[:3] for row in rows} >= {
        key for key, n in key_counts.items() if n >= 0.01 * group_sizes[key[:2]]
    }
    for row in rows:
        assert row.n_rows == group_sizes[row[:2]]
        assert (
            key_counts[row[:3]]
            >= 0.005 * row.n_rows
            >= abs(row.approx_count - key_counts[row[:3]])
        )


def test_hot_keys_on_sample_data(spark, sample_dir):
    fact_rows = (
        run_reference_sql(sample_dir, "fact_lines")
        .select("client_source", "customer_key", "sku")
        .fetchall()
    )
    assert_hot_keys(jobs.approx_hot_keys(spark, sample_dir).collect(), fact_rows)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    fact_df = spark.range(100_000).selectExpr(
        "'A' AS client_source",
        "if(id % 100 = 0, '', string(id)) AS customer_key",
        "if(id < 5, NULL, string(id % 100)) AS sku",
    )
    assert_hot_keys(estimates.hot_keys(fact_df).collect(), fact_df.collect())
