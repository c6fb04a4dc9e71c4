"""End-to-end medallion pipeline: landing to bronze, bronze to silver, and control totals."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import (
    A_CUSTOMERS,
    A_PRODUCTS,
    C_CUSTOMERS,
    C_PRODUCTS,
    TRANSACTION_FEEDS,
    TransactionFeed,
)
from feedloom.functions.measures import sum_money, sum_or_zero
from feedloom.model import MONEY_SUM, conform
from feedloom.operators.joins import union_by_name
from feedloom.plans import customers, products, silver, validation
from feedloom.plans.bronze import CsvLoader, TransactionLoader
from feedloom.plans.dataset import BronzeData, Dataset
from feedloom.runtime import run_concurrently
from feedloom.sources.landing import Landing
from feedloom.storage.tables import PartitionedTable, Table
from feedloom.storage.warehouse import Warehouse

CONTROL_TOTALS_SCHEMA = {
    "layer": "string",
    "table_name": "string",
    "n_rows": "bigint",
    "n_keys": "bigint",
    "n_emails": "bigint",
    "sum_unit_price": MONEY_SUM,
    "sum_quantity": "bigint",
}


def run_full_load(landing: Landing, warehouse: Warehouse, strict: bool = False) -> None:
    """Rebuild the warehouse from all landed files.

    Bronze is reset first, while each silver table keeps its existing rows until the new ones are fully written.
    If `strict` is set, a type violation in the fact data fails the load before silver is modified. Rerun the
    load after a failure.
    """
    warehouse.reset(["bronze"])
    load_bronze(landing.in_place(), warehouse)
    if strict:
        validation.require_no_violations(
            silver.find_type_violations(BronzeData(warehouse))
        )
    _write_silver(warehouse, silver.rebuild_fact)


def run_incremental_load(landing: Landing, warehouse: Warehouse) -> None:
    """Load only new files, producing the same warehouse state as a full load.

    New rows are merged into the fact and dimension tables. Tables with no new data are not written.
    """
    warehouse.create()
    load_bronze(landing, warehouse)
    _write_silver(warehouse, silver.extend_fact)


def load_bronze(landing: Landing, warehouse: Warehouse) -> None:
    """Ingest new files of every format into bronze."""
    loaders = [
        *(TransactionLoader(warehouse, feed) for feed in TRANSACTION_FEEDS),
        CsvLoader(warehouse, handover=landing),
    ]
    run_concurrently(
        warehouse.spark, [partial(loader.load_landed, landing) for loader in loaders]
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute one row of totals per stored core table: row count, distinct count of the first column
    and, for silver tables with those columns, email count and sums of unit price and quantity.
    """
    return union_by_name(
        _compute_table_totals(*key, table.read())
        for key, table in warehouse.core_tables().items()
    )


def refresh_control_totals(warehouse: Warehouse) -> DataFrame:
    """Like `compute_control_totals`, but cache results in `control/totals` and recompute only for changed tables."""
    totals_table = warehouse.table(
        "control/totals", {**CONTROL_TOTALS_SCHEMA, "state": "string"}
    )
    tables = warehouse.core_tables()
    states = {
        key: f"{key[1]} {_get_table_versions(table)}" for key, table in tables.items()
    }
    unchanged_df = totals_table.read().where(F.col("state").isin(*states.values()))
    cached_states = {row.state for row in unchanged_df.collect()}
    recomputed_dfs = [
        _compute_table_totals(*key, tables[key].read()).withColumn(
            "state", F.lit(state)
        )
        for key, state in states.items()
        if state not in cached_states
    ]
    return (
        totals_table.replace(
            union_by_name([unchanged_df, *recomputed_dfs]).repartition(1)
        )
        if recomputed_dfs
        else unchanged_df
    ).drop("state")


def _compute_table_totals(layer: str, table_name: str, df: DataFrame) -> DataFrame:
    silver_measures = {
        "email": F.count("email").alias("n_emails"),
        "unit_price": sum_money("unit_price").alias("sum_unit_price"),
        "quantity": sum_or_zero("quantity").alias("sum_quantity"),
    }
    totals_df = df.agg(
        F.lit(layer).alias("layer"),
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_distinct(df.columns[0]).alias("n_keys"),
        *(
            measure
            for column, measure in silver_measures.items()
            if layer == "silver" and column in df.columns
        ),
    )
    missing_columns = {
        column: F.lit(None)
        for column in CONTROL_TOTALS_SCHEMA
        if column not in totals_df.columns
    }
    return conform(totals_df.withColumns(missing_columns), CONTROL_TOTALS_SCHEMA)


def _get_table_versions(table: Table | PartitionedTable) -> list[int]:
    return [
        partition.version()
        for partition in (
            table.parts() if isinstance(table, PartitionedTable) else [table]
        )
    ]


def _write_silver(
    warehouse: Warehouse, write_fact: Callable[[Warehouse, TransactionFeed], None]
) -> None:
    dimensions = (
        (
            warehouse.dim_customers,
            (A_CUSTOMERS, C_CUSTOMERS),
            Dataset.customer_deliveries,
            customers.dimension,
        ),
        (
            warehouse.dim_products,
            (A_PRODUCTS, C_PRODUCTS),
            Dataset.product_deliveries,
            products.dimension,
        ),
    )
    write_tasks = [
        *(partial(write_fact, warehouse, feed) for feed in TRANSACTION_FEEDS),
        *(
            partial(silver.update_dimension, warehouse, *dimension)
            for dimension in dimensions
        ),
    ]
    run_concurrently(warehouse.spark, write_tasks)
