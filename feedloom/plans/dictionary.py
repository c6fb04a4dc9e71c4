"""Data dictionary for the warehouse tables published to the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds import CSV_FEEDS
from feedloom.model import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_TRANSACTIONS,
    RAW_TRANSACTIONS,
)
from feedloom.operators.joins import union_by_name

# Columns that downstream consumers can rely on. The tables also have lineage columns.
DOCUMENTED_COLUMNS = {
    **{("bronze", feed.table): feed.columns for feed in CSV_FEEDS},
    **{
        ("bronze", f"raw_transactions_{file_format}"): (
            "raw_data",
            "file_name",
            "ingested_at",
        )
        for file_format in RAW_TRANSACTIONS
    },
    ("silver", "dim_customers"): tuple(DIM_CUSTOMERS),
    ("silver", "dim_products"): tuple(DIM_PRODUCTS),
    ("silver", "fact_transactions"): tuple(FACT_TRANSACTIONS),
}


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """Return each documented column's data type, row count and non-null count, queried through the catalog.

    The type of `raw_data` is not guaranteed, so it is reported as null.
    """

    def profile_table(layer: str, table_name: str) -> DataFrame:
        df = spark.table(f"{layer}.{table_name}")
        column_types = dict(df.dtypes) | {"raw_data": None}
        entries = (
            F.struct(
                F.lit(column),
                F.lit(column_types[column]).cast("string"),
                F.count("*"),
                F.count(column),
            )
            for column in DOCUMENTED_COLUMNS[layer, table_name]
        )
        return df.agg(F.array(*entries).alias("entries")).select(
            F.lit(layer), F.lit(table_name), F.inline("entries")
        )

    columns = ("layer", "table_name", "column_name", "data_type", "n_rows", "n_filled")
    return union_by_name(
        profile_table(*key).toDF(*columns) for key in DOCUMENTED_COLUMNS
    )
