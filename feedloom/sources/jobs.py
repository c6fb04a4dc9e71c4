"""Jobs that read a landing area without loading the star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds import A_TRANSACTIONS, PRODUCT_COLUMNS
from feedloom.functions.json_text import build_struct_type, get_typed_value
from feedloom.operators.joins import union_by_name
from feedloom.runtime import materialize
from feedloom.sources import deliveries, lines, uploads
from feedloom.sources.landing import FILE_SCHEMAS, Landing
from feedloom.storage.warehouse import Warehouse

# Root element of a well-formed sales export, its attributes, and the fields extracted from each record.
EXPORT_ROOT = "SalesData"
EXPORT_ROOT_FIELDS = {"client": "@client", "generated_at": "@generatedAt"}
EXPORT_LAYOUT = replace(
    A_TRANSACTIONS.layout,
    fields={
        "transaction_id": "TransactionID",
        "email": "Order/Customer/Email",
        "amount": "Payment/Amount",
        "currency": "Payment/Amount/@currency",
    },
)


def scan_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile each upload, uncompressed or gzipped: size, line count, encoding and checksum."""
    return uploads.profile_files(Landing(spark, landing_dir).uploads())


def read_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the uploaded price lists, which are standard CSV, into string columns."""
    return uploads.parse_csv_rows(
        _read_uploads(spark, landing_dir, "csv"), PRODUCT_COLUMNS
    )


def read_xml(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the records of well-formed XML uploads, along with the root element's attributes.

    Unreadable files are listed in `control/unreadable_xml_uploads`.
    """
    files = _read_uploads(spark, landing_dir, "xml")
    documents = materialize(
        uploads.parse_xml_documents(
            files, EXPORT_ROOT, EXPORT_ROOT_FIELDS, EXPORT_LAYOUT
        )
    )
    unreadable_files = documents.where("NOT well_formed").select("file_name")
    Warehouse(spark, output_dir).publish(
        "control/unreadable_xml_uploads", unreadable_files
    )
    return uploads.explode_xml_documents(documents)


def read_json(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each JSON upload as one parsed document in `bronze/json_uploads`, and return a per-file summary."""
    documents = uploads.parse_json_documents(_read_uploads(spark, landing_dir, "json"))
    bronze = Warehouse(spark, output_dir).publish("bronze/json_uploads", documents)
    element_type = build_struct_type({"id": "string", "order.customer.name": "string"})
    elements = get_typed_value(F.col("raw_data"), "", f"array<{element_type}>")
    parts = bronze.withColumn(
        "elements",
        F.coalesce(elements, F.when(F.col("part") > 0, F.array(F.lit(None)))),
    )
    sort_key = F.when(F.array_size("elements") > 0, F.zeroifnull("part"))
    first_element = F.min_by(F.try_element_at("elements", F.lit(1)), sort_key)
    last_element = F.max_by(F.try_element_at("elements", F.lit(-1)), sort_key)
    is_valid = F.count("raw_data") > 0
    return parts.groupBy("file_name").agg(
        is_valid.alias("valid"),
        F.when(is_valid, F.max("n_replaced")).alias("n_replaced"),
        F.sum(F.array_size("elements")).alias("n_elements"),
        first_element["id"].alias("first_id"),
        last_element["id"].alias("last_id"),
        first_element["order"]["customer"]["name"].alias("first_customer_name"),
    )


def file_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Split every landed file into numbered lines, so that any value can be traced to its source file and line."""
    landing = Landing(spark, landing_dir)
    numbered_lines = union_by_name(
        deliveries.read_file_lines(landing, file_format).select(
            F.lit(file_format).alias("file_format"), "*"
        )
        for file_format in FILE_SCHEMAS
    )
    return numbered_lines.withColumn("kind", lines.classify_line(F.col("line_text")))


def reassemble_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reassemble the XML and JSON files that were relayed line by line, and report missing lines."""
    return lines.reassemble(Landing(spark, landing_dir).relayed_lines())


def _read_uploads(spark: SparkSession, landing_dir: str, folder: str) -> DataFrame:
    return (
        Landing(spark, landing_dir)
        .uploads()
        .where(F.col("file_name").startswith(f"{folder}/"))
    )
