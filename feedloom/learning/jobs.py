"""Jobs that train and apply models. `data_dir` is a loaded warehouse or a landing area."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.learning import anomalies, categories, forecast, payment_risk, segments
from feedloom.learning.store import save_model
from feedloom.plans.dataset import open_dataset
from feedloom.reports.customers import SPENDING_FIELDS, compute_rfm
from feedloom.runtime import materialize
from feedloom.storage.warehouse import Warehouse


def predict_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a product name classifier, then predict a category for each product."""
    products = materialize(
        categories.assign_data_split(open_dataset(spark, data_dir).dim_products())
    )
    counts = categories.train(products.where("data_role = 'train'"))
    model = categories.get_model_table(Warehouse(spark, output_dir)).replace(counts)
    return categories.predict(products, model).drop("product_name")


def predict_payment_failure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a payment failure model, then score the training and holdout payments."""
    payments = materialize(
        payment_risk.with_data_role(open_dataset(spark, data_dir).payments())
    )
    if model := payment_risk.train(payments.where("data_role = 'train'")):
        save_model(Warehouse(spark, output_dir), payment_risk.MODEL_NAME, model)
    return payment_risk.predict(payments, model).select(
        "payment_id", "data_role", "failed", "failure_probability"
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioral segments across both clients, whose own tiers are not comparable."""
    return segments.segment_customers(
        compute_rfm(open_dataset(spark, data_dir).totals(SPENDING_FIELDS))
    )


def forecast_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each client's daily order count to help detect missing or duplicate data deliveries."""
    return forecast.forecast_daily_orders(open_dataset(spark, data_dir).orders())


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions by how unusual their amounts, quantities and products are for the customer."""
    dataset = open_dataset(spark, data_dir)
    fact = dataset.fact(["customer_key", "quantity", "unit_price", "currency"])
    return anomalies.score_transactions(
        fact, dataset.dim_customers(), dataset.dim_products()
    )
