"""Steps that ingest landing files into bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.feeds import A_ORDERS, C_ORDERS, C_PAYMENTS
from feedloom.functions.binary import decode_utf8, decompress
from feedloom.functions.text import is_banner, is_blank, tokens_to_null
from feedloom.model import ORDERS, ROW_LINEAGE
from feedloom.plans import medallion, orders
from feedloom.plans.bronze import CsvLoader
from feedloom.plans.dataset import open_dataset
from feedloom.sources import banner_csv, deliveries
from feedloom.sources.banner_csv import POSITIONAL_COLUMNS
from feedloom.sources.landing import Landing
from feedloom.sources.lines import number_lines
from feedloom.storage.warehouse import Warehouse


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every upload, plain or gzip, as numbered lines, without splitting fields or unescaping."""
    content = decode_utf8(decompress(F.col("content"))).alias("content")
    return number_lines(
        Landing(spark, landing_dir).uploads().select("file_name", content)
    )


def drop_banners(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drop banner lines from the JSON files."""
    return _read_lines(spark, landing_dir, "json").where(
        ~is_banner(F.col("line_text")).eqNullSafe(True)
    )


def drop_blank_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drop XML lines that are empty or contain only spaces."""
    return _read_lines(spark, landing_dir, "xml").where(~is_blank(F.col("line_text")))


def read_banner_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse the rows after each CSV file's banner and header, returning one row per unquoted field."""
    lines_df = banner_csv.parse_lines(_read_lines(spark, landing_dir, "csv"))
    fields_df = lines_df.select(
        "file_name", "line_num", F.posexplode("fields").alias("index", "delivered")
    )
    return fields_df.selectExpr(
        "file_name", "line_num", "index + 1 AS field_pos", "delivered"
    )


def null_tokens(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Convert CSV fields that match a missing-value token to null."""
    return read_banner_csv(spark, landing_dir).withColumn(
        "value", tokens_to_null(F.col("delivered"))
    )


def load_positional(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Map each CSV row to its feed's columns by position, without writing anything."""
    column_count = F.size(banner_csv.expected_columns())
    columns = (
        F.when(column_count > index, F.col(name)).alias(name)
        for index, name in enumerate(POSITIONAL_COLUMNS)
    )
    return (
        _read_parsed_csv(spark, landing_dir)
        .where("readable")
        .select("feed", *ROW_LINEAGE, *columns)
    )


def skip_bad_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the rows that would be loaded and skipped in each CSV file."""
    is_readable = F.col("readable")
    return (
        _read_parsed_csv(spark, landing_dir)
        .groupBy("file_name")
        .agg(
            F.count_if(is_readable).alias("n_loaded"),
            F.count_if(~is_readable).alias("n_skipped"),
            F.min(F.when(~is_readable, F.col("line_num"))).alias("first_skipped_line"),
        )
    )


def create_layers(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or reset the twelve core tables, seed bronze with the preloaded rows, and return row counts."""
    landing = Landing(spark, landing_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.reset()
    CsvLoader(warehouse, handover=landing).take_over()
    if output_dir:
        warehouse.publish_names()
    return medallion.compute_control_totals(warehouse).select(
        "layer", "table_name", "n_rows"
    )


def append_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each client's order deliveries to one typed table, matching columns by name."""
    dataset = open_dataset(spark, data_dir)
    schema = {
        **{name: ORDERS[name] for name in ("order_id", "order_date", "client_source")},
        **ROW_LINEAGE,
    }
    table = Warehouse(spark, output_dir).table("silver/order_deliveries", schema)
    for feed in (A_ORDERS, C_ORDERS):
        table.append(orders.conform_orders(dataset.rows(feed), feed), feed.name)
    return table.read()


def add_audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment rows to a scratch bronze table, which adds the `ingested_at` audit column."""
    return (
        Warehouse(spark)
        .raw_rows(C_PAYMENTS)
        .replace(open_dataset(spark, data_dir).rows(C_PAYMENTS))
    )


def _read_lines(spark: SparkSession, landing_dir: str, file_format: str) -> DataFrame:
    return deliveries.read_file_lines(Landing(spark, landing_dir), file_format)


def _read_parsed_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    return deliveries.read_csv_lines(Landing(spark, landing_dir))
