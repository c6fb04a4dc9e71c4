"""Spark catalog views that let plain SQL query a table's current rows without this library.

Each is a permanent view over the table's live folders. It is replaced after every write in a single
catalog operation, so readers see the snapshot from either before or after that write.
"""

import threading

from pyspark.sql import SparkSession

from feedloom.model import FACT_DEDUPE_ORDER
from feedloom.storage import filesystem
from feedloom.storage.tables import KeyedTable, PartitionedTable, Table

# A table's partitions are written concurrently, and each write replaces the same view.
_lock = threading.RLock()


def create_schema(spark: SparkSession, schema_name: str, location: str) -> None:
    filesystem.make_folder(spark, location)
    with _lock:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {_quote_sql_string(filesystem.qualify_path(spark, location))}"
        )


def register_view(view_name: str, table: Table | PartitionedTable) -> None:
    """Create or replace a view over the table's current snapshot."""
    with _lock:
        partitions = (
            (table.parts() or [table.part("empty")])
            if isinstance(table, PartitionedTable)
            else [table]
        )
        query = "\nUNION ALL ".join(
            f"({_build_select_sql(partition)})" for partition in partitions
        )
        table.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} COMMENT {_quote_sql_string(_view_comment(table))} AS {query}"
        )


def refresh_view(view_name: str, table: Table | PartitionedTable) -> None:
    """Re-register the view if it exists and points to this table."""
    catalog = table.spark.catalog
    with _lock:
        if catalog.tableExists(view_name) and catalog.getTable(
            view_name
        ).description == _view_comment(table):
            register_view(view_name, table)


def _build_select_sql(table: Table) -> str:
    folders = table.folders()
    if not folders:
        null_columns = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.schema.items()
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    pattern = f"{folders[0].rpartition('/')[0]}/{{{','.join(folder.rpartition('/')[2] for folder in folders)}}}"
    source = f"parquet.`{pattern.replace('`', '``')}`"
    if isinstance(table, KeyedTable) and len(folders) > 1:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(table.keys)} ORDER BY {FACT_DEDUPE_ORDER}, processed_at)"
        source = f"(SELECT *, {row_number_sql} AS place FROM {source}) WHERE place = 1"
    return f"SELECT {', '.join(table.schema)} FROM {source}"


def _view_comment(table: Table | PartitionedTable) -> str:
    return f"The current rows of {filesystem.qualify_path(table.spark, table.path)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
