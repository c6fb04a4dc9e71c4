"""Route files from a mixed landing area to bronze tables by file name, regardless of folder layout."""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom import feeds
from feedloom.feeds import CSV_FEEDS, TRANSACTION_FEEDS
from feedloom.functions.binary import decode_utf8, decompress
from feedloom.model import conform
from feedloom.operators.joins import union_by_name
from feedloom.plans.bronze import BronzeLoader, CsvLoader, TransactionLoader
from feedloom.runtime import run_concurrently
from feedloom.sources.landing import FILE_SCHEMAS, Landing
from feedloom.storage.warehouse import Warehouse

_FORMAT_BY_TABLE = {
    **{feed.table: "csv" for feed in CSV_FEEDS},
    **{
        f"raw_transactions_{feed.file_format}": feed.file_format
        for feed in TRANSACTION_FEEDS
    },
}


class Route(NamedTuple):
    """A rule that routes files matching `pattern` to the bronze `table`, or skips them if `table` is None.

    Matching is case-sensitive and uses the full name without a trailing `.gz`. `*` matches any text, including slashes.
    """

    pattern: str
    table: str | None


DEFAULT_ROUTES = (
    Route("*/upload_*", None),
    Route("xml/*", "raw_transactions_xml"),
    Route("json/*", "raw_transactions_json"),
    *(Route(f"csv/{feed.name}/*", feed.table) for feed in CSV_FEEDS),
    # File names the two clients use for single-file deliveries. Client C's folder is named client_b.
    Route("Customer.csv", feeds.A_CUSTOMERS.table),
    Route("Orders.csv", feeds.A_ORDERS.table),
    Route("Products.csv", feeds.A_PRODUCTS.table),
    Route("client_b/Customer.CSV", feeds.C_CUSTOMERS.table),
    Route("client_b/Order.csv", feeds.C_ORDERS.table),
    Route("client_b/Product.csv", feeds.C_PRODUCTS.table),
    Route("client_b/Payments.csv", feeds.C_PAYMENTS.table),
)


def load_by_routes(
    landing: Landing, warehouse: Warehouse, routes: Sequence[Route]
) -> DataFrame:
    """Load each new file using the first matching route, and return a report of all files, routed or not.

    File names are not unique across landing sources, so a file from outside its format's own source is stored in
    bronze with the source name as a prefix, e.g. `plain_uploads/xml/1.xml`.
    """
    if unknown_tables := {route.table for route in routes} - {None, *_FORMAT_BY_TABLE}:
        raise ValueError(
            f"No file can be routed to {sorted(unknown_tables)}; the bronze tables are {list(_FORMAT_BY_TABLE)}."
        )
    sources = {
        f"{file_format}_files": landing.files(file_format)
        for file_format in FILE_SCHEMAS
    }
    for name, files in (
        ("plain_uploads", landing.uploads()),
        ("loose_files", landing.loose_files()),
    ):
        sources[name] = files.withColumn(
            "content", decode_utf8(decompress(F.col("content")))
        )
    routed_df = union_by_name(
        _route_files(name, files, _resolve_target_table(routes))
        for name, files in sources.items()
    )

    def run_loader(loader: BronzeLoader) -> None:
        matching_files = routed_df.where(F.col("file_format") == loader.file_format)
        loader.load(conform(matching_files, FILE_SCHEMAS[loader.file_format]))

    loaders = [
        CsvLoader(warehouse),
        *(TransactionLoader(warehouse, feed) for feed in TRANSACTION_FEEDS),
    ]
    run_concurrently(
        warehouse.spark, [partial(run_loader, loader) for loader in loaders]
    )
    return routed_df.join(
        _count_stored_rows(loaders), ["file_format", "file_name"], "left"
    ).select(
        *("source_table", F.col("landed_name").alias("file_name"), "target_table"),
        *(
            F.zeroifnull(count_column).alias(count_column)
            for count_column in ("n_loaded", "n_rejected")
        ),
    )


def _resolve_target_table(routes: Sequence[Route]) -> Column:
    file_name = F.regexp_replace("file_name", r"\.gz\z", "")
    target_table = F.lit(None).cast("string")
    for pattern, table in reversed(routes):
        is_match = file_name.rlike(
            rf"(?s)\A{'.*'.join(map(re.escape, pattern.split('*')))}\z"
        )
        target_table = F.when(is_match, table).otherwise(target_table)
    return target_table


def _route_files(source: str, files: DataFrame, target_table: Column) -> DataFrame:
    table = F.col("target_table")
    file_format = F.coalesce(
        *(
            F.when(table == name, table_format)
            for name, table_format in _FORMAT_BY_TABLE.items()
        )
    )
    prefix = F.when(F.concat(file_format, F.lit("_files")) != source, f"{source}/")
    return files.withColumn("target_table", target_table).select(
        *(
            F.lit(source).alias("source_table"),
            F.col("file_name").alias("landed_name"),
            table,
            "landed_at",
        ),
        file_format.alias("file_format"),
        F.concat_ws("", prefix, "file_name").alias("file_name"),
        F.regexp_replace(table, "^raw_", "").alias("feed"),
        (
            F.col("sender_id")
            if "sender_id" in files.columns
            else F.lit(None).cast("bigint").alias("sender_id")
        ),
        F.coalesce("content", F.lit("")).alias("content"),
    )


def _count_stored_rows(loaders: Sequence[BronzeLoader]) -> DataFrame:
    """Count loaded and rejected rows per file. JSON records with an invalid structure are still loaded to bronze."""

    def get_load_statuses(loader: BronzeLoader) -> DataFrame:
        loaded_dfs = [
            table.read().selectExpr("file_name", "true AS is_loaded")
            for table in loader.tables()
        ]
        rejected_df = loader.quarantine.read().where(
            ~F.col("reason").isin("not_an_object", "items_not_array")
        )
        status_df = union_by_name(
            [*loaded_dfs, rejected_df.selectExpr("file_name", "false AS is_loaded")]
        )
        return status_df.withColumn("file_format", F.lit(loader.file_format))

    by_file = union_by_name(map(get_load_statuses, loaders)).groupBy(
        "file_format", "file_name"
    )
    return by_file.agg(
        F.count_if("is_loaded").alias("n_loaded"),
        F.count_if(~F.col("is_loaded")).alias("n_rejected"),
    )
