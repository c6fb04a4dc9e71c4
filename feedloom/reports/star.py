"""Denormalized and transaction-level views of the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.errors import DataQualityError
from feedloom.functions.measures import line_amount
from feedloom.model import FACT_KEY, MONEY_SUM
from feedloom.operators.joins import lookup
from feedloom.plans import transactions
from feedloom.storage.warehouse import Warehouse

LINE_FIELDS = ("customer_key", "order_date", "quantity", "unit_price", "currency")


def denormalize_fact(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join the fact table to the customer and product dimensions. Unmatched rows get null attributes."""
    match_flag = F.lit(True)
    customers = customers.select(
        "customer_key",
        "customer_segment",
        "is_active",
        match_flag.alias("customer_found"),
    )
    products = products.select(
        "sku", "product_name", "category", match_flag.alias("product_found")
    )
    return lookup(lookup(fact, customers, ["customer_key"]), products, ["sku"]).select(
        *FACT_KEY,
        *LINE_FIELDS,
        line_amount().alias("line_amount"),
        "customer_segment",
        "is_active",
        "product_name",
        "category",
        *(
            F.isnotnull(flag).alias(flag)
            for flag in ("customer_found", "product_found")
        ),
    )


def publish_star_view(
    warehouse: Warehouse, fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Publish the denormalized fact to `reports/star_view`, failing if the joins change the row count. Reads `fact` twice."""

    def validate_row_count(stored_df: DataFrame) -> None:
        if (n_stored := stored_df.count()) != (n_expected := fact.count()):
            raise DataQualityError(
                f"The reporting table has {n_stored} rows, but the fact has {n_expected}."
            )

    return warehouse.publish(
        "reports/star_view",
        denormalize_fact(fact, customers, products),
        validate_row_count,
    )


def reconcile_totals(fact: DataFrame) -> DataFrame:
    """Return one row per transaction, comparing its total with the sum of its line items if all have an amount."""
    amount = line_amount()
    totals = transactions.totals(
        fact,
        F.count("*").alias("n_lines"),
        F.when(F.count(amount) == F.count("*"), F.sum(amount)).alias("line_total"),
    )
    difference = (F.col("total_amount") - F.col("line_total")).cast(MONEY_SUM)
    status = (
        F.when(difference == 0, "balanced")
        .when(difference > 0, "over")
        .when(difference < 0, "under")
    )
    return totals.withColumns(
        {"difference": difference, "status": status.otherwise("unknown")}
    )
