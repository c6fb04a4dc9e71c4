"""Matching jobs. `data_dir` points to a loaded warehouse or a landing area."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.feeds import A_CUSTOMERS, A_PRODUCTS, C_CUSTOMERS, C_PRODUCTS
from feedloom.matching import groups, linkage, lookalikes
from feedloom.plans.dataset import open_dataset
from feedloom.storage.warehouse import Warehouse


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts that are transitively linked by shared email addresses."""
    return groups.build_identity_clusters(
        open_dataset(spark, data_dir).customer_deliveries()
    )


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked transactions and orders that must be reconciled together."""
    return groups.settlement_groups(
        open_dataset(spark, data_dir).headers(["transaction_id", "order_id"])
    )


def match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate customer matches between clients A and C, allowing for a typo in the first name."""
    customers = open_dataset(spark, data_dir).dim_customers()
    return lookalikes.find_similar_customers(
        customers, A_CUSTOMERS.client_source, C_CUSTOMERS.client_source
    )


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match client C's products to client A's catalog by name and compare their list prices."""
    products = open_dataset(spark, data_dir).dim_products()
    return lookalikes.find_similar_products(
        products, A_PRODUCTS.client_source, C_PRODUCTS.client_source
    )


def learned_customer_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a record linkage model to customer accounts and write one golden record per person.

    `silver/customer_links` maps every account to its person key.
    """
    warehouse = Warehouse(spark, output_dir)
    accounts = linkage.with_features(
        linkage.build_account_profiles(
            open_dataset(spark, data_dir).customer_deliveries()
        )
    )
    model = linkage.fit(linkage.count_agreements(accounts))
    links = warehouse.publish(
        "silver/customer_links", linkage.link_accounts(accounts, model)
    )
    return warehouse.publish(
        "silver/golden_customers", linkage.build_golden_records(accounts, links)
    )
