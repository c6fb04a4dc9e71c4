"""Reconcile sales with orders, payments and list prices.

Both sides of each full join are reduced to one row per key first to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.measures import sum_money
from feedloom.model import (
    FACT_KEY,
    MONEY,
    UNKNOWN_CUSTOMER,
    UNKNOWN_ORDER,
    extract_client,
    is_known_date,
)
from feedloom.operators.dedupe import keep_last
from feedloom.operators.joins import lookup_as_of
from feedloom.plans.orders import COMPLETED, REFUNDED, SETTLED
from feedloom.plans.products import filter_valid_prices


def reconcile_orders_with_transactions(
    orders: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return a `verdict` per client and order id found on either side. Unknown customers and dates never mismatch."""
    is_known_order = F.col("order_id") != UNKNOWN_ORDER
    client = extract_client().alias("client")
    compared_columns = {
        "customer": F.nullif("customer_key", F.lit(UNKNOWN_CUSTOMER)),
        "date": F.when(is_known_date("order_date"), F.col("order_date")),
    }
    known_orders = orders.where(is_known_order).select(
        client,
        "order_id",
        "order_status",
        F.lit(True).alias("has_order"),
        *(value.alias(name) for name, value in compared_columns.items()),
    )
    sales_by_order = (
        totals.where(is_known_order)
        .groupBy(client, "order_id")
        .agg(
            F.count("*").alias("n_transactions"),
            *(
                F.min(value).alias(f"least_{name}")
                for name, value in compared_columns.items()
            ),
            *(
                F.max(value).alias(f"greatest_{name}")
                for name, value in compared_columns.items()
            ),
        )
    )

    def has_mismatch(name: str) -> Column:
        return (F.col(f"least_{name}") != F.col(name)) | (
            F.col(f"greatest_{name}") != F.col(name)
        )

    verdict = (
        F.when(F.isnull("has_order"), "no_order")
        .when(F.isnull("n_transactions"), "no_transaction")
        .when(~F.col("order_status").eqNullSafe(COMPLETED), "not_completed")
        .when(has_mismatch("customer"), "customer_mismatch")
        .when(has_mismatch("date"), "date_mismatch")
        .otherwise("matched")
    )
    return known_orders.join(sales_by_order, ["client", "order_id"], "full").select(
        "client",
        "order_id",
        "order_status",
        F.coalesce("n_transactions", F.lit(0)).alias("n_transactions"),
        verdict.alias("verdict"),
    )


def reconcile_bills_with_payments(totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile billed, settled and refunded amounts per order and currency. Refunds do not affect the balance."""
    status = F.col("status")
    balance = F.col("billed") - F.col("settled")
    entries = totals.select(
        "order_id", "currency", "transaction_id", "total_amount"
    ).unionByName(
        payments.select("order_id", "currency", "payment_id", "amount", "status"),
        allowMissingColumns=True,
    )
    order_totals = (
        entries.where(F.col("order_id") != UNKNOWN_ORDER)
        .groupBy("order_id", "currency")
        .agg(
            F.count("transaction_id").alias("n_transactions"),
            F.count("payment_id").alias("n_payments"),
            sum_money("total_amount").alias("billed"),
            sum_money(F.when(status == SETTLED, F.col("amount"))).alias("settled"),
            sum_money(F.when(status == REFUNDED, F.abs("amount"))).alias("refunded"),
            F.count_if(status == SETTLED).alias("n_settled"),
        )
    )
    verdict = (
        F.when(F.col("n_transactions") == 0, "unbilled")
        .when(F.col("n_settled") == 0, "unpaid")
        .when(balance == 0, "paid")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return order_totals.withColumns({"balance": balance, "verdict": verdict}).drop(
        "n_settled"
    )


def compare_with_list_prices(
    fact: DataFrame, product_deliveries: DataFrame
) -> DataFrame:
    """Compare each fact row's unit price with its client's list price as of the order date."""
    client = extract_client().alias("client")
    price_history = filter_valid_prices(product_deliveries).select(
        "*", client, F.col("landed_at").cast("date").alias("day")
    )
    list_prices = keep_last(
        price_history, ["client", "sku", "day"], ["landed_at", "file_name", "line_num"]
    ).withColumn("listed", F.struct("unit_price", "currency"))
    as_of_date = F.when(is_known_date("order_date"), F.col("order_date")).alias("day")
    items = fact.select(
        *FACT_KEY, "order_date", "unit_price", "currency", client, as_of_date
    )

    same_currency = F.col("currency").eqNullSafe(F.col("listed.currency"))
    variance = F.when(
        same_currency, F.col("unit_price") - F.col("listed.unit_price")
    ).cast(MONEY)
    verdict = (
        F.when(F.isnull("listed"), "no_list_price")
        .when(~same_currency, "other_currency")
        .when(F.isnull("unit_price"), "no_price")
        .when(variance == 0, "at_list")
        .when(variance > 0, "above_list")
        .otherwise("below_list")
    )
    return lookup_as_of(items, list_prices, ["client", "sku"], "day", "listed").select(
        *FACT_KEY,
        "order_date",
        "unit_price",
        F.col("listed.unit_price").alias("list_price"),
        variance.alias("variance"),
        verdict.alias("verdict"),
    )
