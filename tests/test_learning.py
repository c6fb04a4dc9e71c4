"""Tests for the ML models: holdout accuracy, model persistence and degenerate inputs."""

import datetime
import math
import random
import zlib
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.feeds import A_PRODUCTS, C_PAYMENTS
from feedloom.learning import (
    anomalies,
    categories,
    forecast,
    jobs,
    payment_risk,
    segments,
)
from feedloom.learning.store import load_model
from feedloom.model import DIM_CUSTOMERS, DIM_PRODUCTS, to_ddl, create_empty_df
from feedloom.plans.dataset import open_dataset
from tests.compare import assert_same_rows, run_reference_sql
from tests.deliveries import write_landing_tables, raw_rows

PAYMENT_SCHEMA = (
    "payment_method string, amount decimal(10,2), currency string, failed boolean"
)


def test_category_model_is_accurate_on_holdout_and_reloadable(
    spark, large_sample_dir, warehouse
):
    result = jobs.predict_product_category(
        spark, large_sample_dir, warehouse.root
    ).toPandas()

    holdout = result[result.data_role == "holdout"]
    assert (holdout.category == holdout.predicted_category).mean() >= 0.8
    assert set(result.predicted_category) <= set(
        result[result.data_role == "train"].category
    )
    assert result.confidence.between(0, 1).all()
    unseen_df = spark.createDataFrame(
        [("Zed Teapot",), ("ZED TEAPOT",), ("?!",)], "product_name string"
    )
    title_case, upper_case, no_tokens = categories.predict(
        unseen_df, categories.get_model_table(warehouse).read()
    ).collect()
    assert (
        title_case[1:] == upper_case[1:]
        and title_case.predicted_category == "Kitchen"
        and no_tokens.confidence < 0.5
    )


def test_category_model_trains_on_single_example_without_tokens(spark):
    train_df = spark.createDataFrame(
        [("?!", "Garden")], "product_name string, category string"
    )
    (row,) = categories.predict(train_df, categories.train(train_df)).collect()
    assert row.predicted_category == "Garden" and 0.5 < row.confidence <= 1


def test_category_model_retains_all_labels_and_full_vocabulary(spark):
    words_df = spark.range(100_000).selectExpr(
        "concat('w', id) AS product_name", "string(id % 1000) AS category"
    )
    train_df = words_df.groupBy("category").agg(
        F.array_join(F.collect_list("product_name"), " ").alias("product_name")
    )

    predictions_df = categories.predict(words_df, categories.train(train_df))

    assert predictions_df.where("predicted_category = category").count() == 100_000


def reference_confidences(
    name: str, examples: list[tuple[str, str]]
) -> dict[str, float]:
    confidences = {}
    for category in {category for _, category in examples}:
        positives = [text.split() for text, label in examples if label == category]
        negatives = [text.split() for text, label in examples if label != category]
        odds = len(positives) / (len(negatives) + 0.5)
        for word in set(name.split()):
            positive_count, negative_count = (
                sum(word in words for words in docs) for docs in (positives, negatives)
            )
            if positive_count + negative_count:
                likelihood = (
                    positive_count
                    + 20 * (positive_count + negative_count) / len(examples)
                ) / (len(positives) + 20)
                odds *= likelihood / ((negative_count + 0.5) / (len(negatives) + 0.5))
        confidences[category] = odds / (1 + odds)
    return confidences


def assert_best_categories(
    spark, names: set[str], examples: list[tuple[str, str]]
) -> dict[str, str]:
    model = categories.train(
        spark.createDataFrame(examples, "product_name string, category string")
    )
    rows = categories.predict(
        spark.createDataFrame(list(zip(names)), "product_name string"), model
    ).collect()
    assert len(rows) == len(names)
    for name, category, confidence in rows:
        expected = reference_confidences(name, examples)
        max_confidence = max(expected.values())
        assert category == min(
            label
            for label, value in expected.items()
            if math.isclose(value, max_confidence, rel_tol=1e-12)
        )
        assert confidence == pytest.approx(max_confidence)
    return {row.product_name: row.predicted_category for row in rows}


def test_majority_class_does_not_dominate_minority_classes_with_shared_words(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(12)]
    minority_examples = [
        (" ".join(rng.sample(words, 3)), f"small-{n}") for n in range(20)
    ]
    examples = [(" ".join(rng.sample(words, 2)), "hot") for _ in range(800)]
    examples += [("steel", "hot"), ("pan", "hot")] * 100 + [("steel pan", "pans")] * 50
    examples += [
        example for example in minority_examples for _ in range(rng.randint(1, 30))
    ]
    names = {name for name, _ in examples} | {
        "",
        "unseen",
        "steel unseen pan",
        " ".join(words),
    }

    assert assert_best_categories(spark, names, examples)["steel pan"] == "pans"


def test_category_can_be_predicted_without_matching_words(spark):
    examples = [("mug", "Kitchen"), ("hose", "Garden")] * 20 + [
        ("odd", f"stray-{n}") for n in range(10)
    ]

    assert assert_best_categories(spark, {"odd"}, examples) == {"odd": "Garden"}


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def collect_predictions(subdir: str, flip_labels: bool) -> list:
        products, payments = [], []
        for i in range(200):
            sku, is_odd = f"S-{i}", i % 2 == 1
            is_garden = is_odd != (flip_labels and zlib.crc32(sku.encode()) % 5 == 0)
            products.append(
                (
                    sku,
                    "hose" if is_odd else "mug",
                    "Garden" if is_garden else "Kitchen",
                    "1",
                    "USD",
                    "true",
                )
            )
            for month, failed in (("02", i % 3 == 0), ("12", flip_labels)):
                payment = (
                    f"P-{month}-{i}",
                    "O-1",
                    "Card",
                    str(i),
                    "USD",
                    "FAILED" if failed else "SETTLED",
                )
                payments += raw_rows(f"{month}-{i}", f"2024-{month}-01", payment)
        tables = {
            A_PRODUCTS.table: raw_rows("1", "2024-01-01", *products),
            C_PAYMENTS.table: payments,
        }
        data_dir = write_landing_tables(tmp_path / subdir, tables)
        return [
            *jobs.predict_product_category(spark, data_dir).drop("category").collect(),
            *jobs.predict_payment_failure(spark, data_dir).drop("failed").collect(),
        ]

    baseline = collect_predictions("honest", flip_labels=False)
    assert sum(row.data_role == "holdout" for row in baseline) > 200
    assert_same_rows(collect_predictions("flipped", flip_labels=True), baseline)


def test_payment_model_meets_holdout_auc_and_calibration_targets_and_is_reloadable(
    spark, large_sample_dir, warehouse
):
    scored_df = jobs.predict_payment_failure(spark, large_sample_dir, warehouse.root)
    holdout = scored_df.where("data_role = 'holdout'").toPandas()

    n_failed = holdout.failed.sum()
    ranks = holdout.failure_probability.rank()
    area_under_roc = (ranks[holdout.failed].mean() - (n_failed + 1) / 2) / (
        len(holdout) - n_failed
    )
    assert area_under_roc >= 0.68
    assert abs(holdout.failure_probability.mean() - holdout.failed.mean()) <= 0.03
    unseen_df = spark.createDataFrame([("Barter", None, None, False)], PAYMENT_SCHEMA)
    model = load_model(warehouse, payment_risk.MODEL_NAME)
    assert 0 < payment_risk.predict(unseen_df, model).first().failure_probability < 1


@pytest.mark.parametrize("failed", [False, True])
def test_payment_model_trained_on_single_class_predicts_that_class(spark, failed):
    train_df = spark.createDataFrame(
        [("Card", Decimal(5), "USD", failed)], PAYMENT_SCHEMA
    )
    scored_df = payment_risk.predict(train_df, payment_risk.train(train_df))
    assert scored_df.first().failure_probability == pytest.approx(
        float(failed), abs=0.05
    )


def test_clusters_are_compact_and_numbered_by_spend(spark, sample_dir):
    result = jobs.cluster_customers(spark, sample_dir).toPandas()
    points = result[list(segments.RFM_FEATURES)].to_numpy()
    centroids = result.groupby("cluster_id")[list(segments.RFM_FEATURES)].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)

    customers = run_reference_sql(sample_dir, "customer_value").filter(
        "currency = 'USD' AND recency_days IS NOT NULL"
    )
    expected = customers.select(
        "client_source, customer_key, ln(1 + recency_days), ln(1 + n_transactions), ln(1 + spend)"
    )
    assert_same_rows(result.iloc[:, :5].itertuples(index=False), expected.fetchall())
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.log_spend.is_monotonic_increasing
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.cluster_id - 1]
    )
    assert (distances.argmin(axis=1) == result.cluster_id - 1).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_distinct", [2, 6])
def test_few_distinct_points_produce_no_empty_clusters(spark, n_distinct):
    spending_df = spark.range(500).selectExpr(
        "'A' AS client_source",
        "string(id) AS customer_key",
        "'USD' AS currency",
        "3 AS recency_days",
        "1 AS n_transactions",
        f"least(id, {n_distinct - 1}) AS spend",
    )
    assignments = (
        segments.segment_customers(spending_df)
        .select("log_spend", "cluster_id")
        .distinct()
        .collect()
    )
    assert len(assignments) == n_distinct
    assert {row.cluster_id for row in assignments} == set(
        range(1, min(n_distinct, 5) + 1)
    )


def test_december_forecast_is_within_error_bounds(spark, large_sample_dir):
    result = jobs.forecast_order_volume(spark, large_sample_dir).toPandas()

    assert result.groupby("client_source").size().tolist() == [31, 31]
    for _, days in result.groupby("client_source"):
        assert (
            days.actual_orders - days.expected_orders
        ).abs().sum() <= 0.25 * days.actual_orders.sum()
        assert (
            days.actual_orders.between(days.lower_bound, days.upper_bound).sum() >= 20
        )
        assert (
            days.upper_bound - days.lower_bound
        ).mean() <= 1.2 * days.expected_orders.mean()


def test_forecast_horizon_actuals_do_not_leak_into_forecast(spark):
    history = [
        ("steady", forecast.HISTORY_FROM + datetime.timedelta(days))
        for days in range(335)
    ] * 3
    horizon_orders = [
        (source, forecast.FORECAST_TO) for source in ("steady", "new")
    ] * 50
    orders_df = spark.createDataFrame(
        [*history, *horizon_orders, ("undated", None)],
        "client_source string, order_date date",
    )

    last_day_df = (
        forecast.forecast_daily_orders(orders_df)
        .where(F.col("order_date") == forecast.FORECAST_TO)
        .drop("order_date")
    )

    assert_same_rows(
        last_day_df,
        [("steady", 50, 3, 3, 3), ("new", 50, 0, 0, 0), ("undated", 0, 0, 0, 0)],
    )


def test_flags_injected_anomalies_but_not_regular_bulk_orders(spark):
    rng, lines = random.Random(5), []

    def add_sale(
        transaction_id: str,
        customer_key: str,
        quantity: int,
        price: int = 10,
        total: int | None = None,
        sku: str = "mug",
    ) -> None:
        amounts = Decimal(price), Decimal(total or quantity * price)
        lines.append(
            ("A", transaction_id, sku, customer_key, quantity, *amounts, "USD")
        )

    for i in range(600):
        add_sale(f"usual-{i}", f"customer-{i % 10}", rng.randint(1, 3))
    for i in range(60):
        add_sale(f"wholesale-{i}", "wholesaler", rng.randint(25, 30))
    # Synthetic anomalies, each of which passes type validation.
    add_sale("bad-quantity", "customer-1", 30)
    add_sale("bad-price", "customer-2", 1, price=100)
    add_sale("bad-total", "customer-3", 2, total=2000)
    add_sale("bad-product", "customer-4", 2, sku="anvil")
    base_ddl = "client_source string, transaction_id string, sku string, customer_key string, quantity bigint"
    amounts_ddl = (
        "unit_price decimal(10,2), total_amount decimal(10,2), currency string"
    )
    fact_df = spark.createDataFrame(lines, f"{base_ddl}, {amounts_ddl}")
    category_by_sku = {"mug": "Kitchen", "anvil": "Tools"}
    product_rows = [
        (sku, sku, category, Decimal(10), "USD", "A")
        for sku, category in category_by_sku.items()
    ]
    products_df = spark.createDataFrame(product_rows, to_ddl(DIM_PRODUCTS))

    scores_df = anomalies.score_transactions(
        fact_df, create_empty_df(spark, DIM_CUSTOMERS), products_df
    )

    flagged = dict(
        scores_df.where("is_anomaly").select("transaction_id", "main_signal").collect()
    )
    assert flagged.pop("bad-quantity") in ("amount", "quantity")
    assert flagged == {
        "bad-price": "price",
        "bad-total": "balance",
        "bad-product": "product",
    }


def test_detects_inflated_quantities_even_when_totals_reconcile(
    spark, large_sample_dir
):
    dataset = open_dataset(spark, large_sample_dir)
    # Simulate a dropped decimal point: multiply quantities and total by 100 in about 1% of transactions.
    is_inflated = F.crc32(F.col("transaction_id").cast("binary")) % 100 == 0
    factor = F.when(is_inflated, 100).otherwise(1)
    fact_df = dataset.fact().withColumns(
        {name: F.try_multiply(name, factor) for name in ("quantity", "total_amount")}
    )

    scores_df = anomalies.score_transactions(
        fact_df, dataset.dim_customers(), dataset.dim_products()
    )

    result = (
        scores_df.withColumn("is_inflated", is_inflated)
        .where("quantity_score IS NOT NULL")
        .toPandas()
    )
    is_flagged = result.quantity_score >= anomalies.ANOMALY_THRESHOLD
    assert (
        result.is_inflated[is_flagged].mean() >= 0.95
        and is_flagged[result.is_inflated].mean() >= 0.9
    )
    assert result.main_signal.value_counts(normalize=True).max() < 0.5


def test_every_transaction_gets_a_finite_score(spark, awkward_dir):
    scores = jobs.transaction_anomaly_scores(spark, awkward_dir).collect()
    expected = run_reference_sql(awkward_dir, "transaction_totals").select(
        "client_source", "transaction_id"
    )
    assert_same_rows([row[:2] for row in scores], expected.fetchall())
    assert all(math.isfinite(row.anomaly_score) for row in scores)


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_product_category,
        jobs.predict_payment_failure,
        jobs.cluster_customers,
        jobs.forecast_order_volume,
        jobs.transaction_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_landing_tables(tmp_path, {})).collect() == []
