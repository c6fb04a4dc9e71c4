"""The canonical data model: table schemas and defaults for missing values."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]

# Defaults applied in the silver layer when a feed omits a value.
UNKNOWN_ORDER = "UNKNOWN_ORD"
UNKNOWN_CUSTOMER = "UNKNOWN_CUST"
UNKNOWN_DATE = datetime.date(1900, 1, 1)
DEFAULT_SEGMENT = "STANDARD"
DEFAULTS = {
    "order_id": UNKNOWN_ORDER,
    "customer_key": UNKNOWN_CUSTOMER,
    "order_date": UNKNOWN_DATE.isoformat(),
    "currency": "USD",
    "payment_method": "UNKNOWN",
    "transaction_status": "COMPLETED",
}

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(38,2)"


def string_columns(*names: str) -> dict[str, str]:
    """Build a schema of string columns with the given names."""
    return dict.fromkeys(names, "string")


ROW_LINEAGE = {
    "file_name": "string",
    "line_num": "bigint",
    "landed_at": "timestamp_ntz",
}
FILE_LINEAGE = {
    "file_name": "string",
    "sender_id": "bigint",
    "landed_at": "timestamp_ntz",
}
ITEM_LINEAGE = {"file_name": "string", "record_pos": "int", "item_pos": "int"}
INGESTED_AT = {"ingested_at": "timestamp_ntz"}
PROCESSED_AT = {"processed_at": "timestamp_ntz"}

# `root_tag` is the start tag of the record's root element, including attributes. `part` is null unless a JSON
# file is too large for one variant: 0 for the document without its records, then each record's position.
RAW_TRANSACTIONS = {
    "xml": {
        **FILE_LINEAGE,
        "record_pos": "int",
        "raw_data": "string",
        "root_tag": "string",
        **INGESTED_AT,
    },
    "json": {**FILE_LINEAGE, "part": "int", "raw_data": "variant", **INGESTED_AT},
}
QUARANTINE = {
    **string_columns("file_format", "file_name"),
    "reject_pos": "bigint",
    **string_columns("reason", "raw_text"),
    **INGESTED_AT,
}
LEDGER = {
    **string_columns("file_format", "file_name"),
    "load_num": "int",
    "n_loaded": "bigint",
    "n_rejected": "bigint",
}

DIM_CUSTOMERS = {
    **string_columns(
        "customer_key", "first_name", "last_name", "email", "customer_segment"
    ),
    "is_active": "boolean",
    "client_source": "string",
}
DIM_PRODUCTS = {
    **string_columns("sku", "product_name", "category"),
    "unit_price": MONEY,
    **string_columns("currency", "client_source"),
}
FACT_LINE = {
    **string_columns("transaction_id", "order_id", "customer_key", "sku"),
    "order_date": "date",
    "quantity": "bigint",
    "unit_price": MONEY,
    "total_amount": MONEY,
    **string_columns(
        "currency", "payment_method", "transaction_status", "client_source"
    ),
}
FACT_TRANSACTIONS = {**FACT_LINE, **PROCESSED_AT}
FACT_KEY = ["client_source", "transaction_id", "sku"]
# SQL equivalent of `fact_dedupe_order`.
FACT_DEDUPE_ORDER = f"total_amount DESC NULLS LAST, {', '.join(ITEM_LINEAGE)}"
ORDERS = {
    **string_columns("client_source", "order_id", "customer_key"),
    "order_date": "date",
    **string_columns("order_status", "channel"),
    "first_landed_at": "timestamp_ntz",
    "n_deliveries": "bigint",
}
PAYMENTS = {
    **string_columns("payment_id", "order_id", "payment_method"),
    "amount": MONEY,
    **string_columns("currency", "status", "client_source"),
    "first_landed_at": "timestamp_ntz",
}


def fact_dedupe_order() -> list[Column]:
    """Return the sort order for deduplicating fact rows: highest total first, then file name and position."""
    return [F.desc_nulls_last("total_amount"), *map(F.col, ITEM_LINEAGE)]


def extract_client(source_col: str = "client_source") -> Column:
    """Extract the client from a source tag, e.g. `A` from CLIENT_A_CSV or CLIENT_A_XML."""
    return F.regexp_replace(source_col, r"^CLIENT_|_(CSV|XML|JSON)$", "")


def is_known_date(date_col: str) -> Column:
    """Check that a date is neither null nor the `UNKNOWN_DATE` sentinel. The result is never null."""
    return F.col(date_col).isNotNull() & (F.col(date_col) != F.lit(UNKNOWN_DATE))


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select a schema's columns by name and cast them to its types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )
