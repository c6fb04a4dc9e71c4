"""Steps that parse XML and JSON and flatten them into records and line items with raw string values."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds import A_TRANSACTIONS, C_TRANSACTIONS, TransactionFeed
from feedloom.functions.json_text import strip_comment, get_typed_value
from feedloom.model import ITEM_LINEAGE, MONEY
from feedloom.plans.dataset import open_dataset
from feedloom.plans.transactions import explode_items
from feedloom.sources import deliveries
from feedloom.sources.documents import explode_json_elements
from feedloom.sources.landing import Landing
from feedloom.sources.records import count_items

_RECORD_LINEAGE = ("file_name", "record_pos")
_ITEM_COLUMNS = (
    *(
        "transaction_id",
        "order_id",
        "customer_key",
        "order_date",
        "payment_method",
        "total_amount",
    ),
    *("sku", "description", "quantity", "unit_price", "currency"),
)


def strip_line_comments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Strip `//` comments from each line of the JSON files, preserving `//` inside strings."""
    lines_df = deliveries.read_file_lines(Landing(spark, landing_dir), "json")
    return lines_df.withColumn("value", strip_comment(F.col("line_text")))


def parse_xml_column(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse each XML record and flag whether it is well-formed."""
    parsed_df = deliveries.read_parsed_documents(
        Landing(spark, landing_dir), A_TRANSACTIONS.layout
    )
    return parsed_df.where(F.isnotnull("record_pos")).select(
        *_RECORD_LINEAGE, F.col("readable").alias("well_formed")
    )


def parse_json_column(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse each JSON file and flag whether it is valid."""
    parsed_df = deliveries.read_parsed_documents(
        Landing(spark, landing_dir), C_TRANSACTIONS.layout
    )
    return parsed_df.where("zeroifnull(part) = 0").select(
        "file_name", F.col("readable").alias("valid")
    )


def explode_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per well-formed XML record, with its id and item count."""
    return _summarize_records(spark, data_dir, A_TRANSACTIONS)


def explode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction in the valid JSON documents, with its id and item count."""
    return _summarize_records(spark, data_dir, C_TRANSACTIONS)


def explode_xml_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per XML line item, with its price and parent transaction columns."""
    return _read_items(spark, data_dir, A_TRANSACTIONS)


def explode_json_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per JSON line item, with its price and parent transaction columns."""
    return _read_items(spark, data_dir, C_TRANSACTIONS)


def extract_xml_element_text(
    spark: SparkSession, data_dir: str, path: str = "Order/Customer/CustomerID"
) -> DataFrame:
    """Extract the text of the element at `path` from each XML record."""
    return _read_xml_values(spark, data_dir, path)


def extract_xml_attribute(
    spark: SparkSession,
    data_dir: str,
    path: str = "Payment/Amount",
    name: str = "currency",
) -> DataFrame:
    """Extract the attribute `name` of the element at `path` from each XML record."""
    return _read_xml_values(spark, data_dir, f"{path}/@{name}")


def json_path(
    spark: SparkSession, data_dir: str, path: str = "payment.total", kind: str = MONEY
) -> DataFrame:
    """Extract the value at `path` from each element of the JSON transaction arrays, as type `kind`."""
    records_df = explode_json_elements(
        open_dataset(spark, data_dir).documents(C_TRANSACTIONS), C_TRANSACTIONS.layout
    )
    return records_df.select(
        *_RECORD_LINEAGE, get_typed_value(F.col("record"), path, kind).alias("value")
    )


def _summarize_records(
    spark: SparkSession, data_dir: str, feed: TransactionFeed
) -> DataFrame:
    records_df = (
        open_dataset(spark, data_dir)
        .records(feed, ["transaction_id", "sku"])
        .where("readable")
    )
    return records_df.select(
        *_RECORD_LINEAGE, "transaction_id", count_items().alias("n_items")
    )


def _read_items(spark: SparkSession, data_dir: str, feed: TransactionFeed) -> DataFrame:
    records_df = open_dataset(spark, data_dir).records(feed, _ITEM_COLUMNS)
    return explode_items(records_df).select(*ITEM_LINEAGE, *_ITEM_COLUMNS)


def _read_xml_values(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    feed = replace(
        A_TRANSACTIONS, layout=replace(A_TRANSACTIONS.layout, fields={"value": path})
    )
    return (
        open_dataset(spark, data_dir)
        .records(feed, ["value"])
        .where("readable")
        .select(*_RECORD_LINEAGE, "value")
    )
