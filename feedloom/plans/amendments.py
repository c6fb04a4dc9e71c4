"""Amend a loaded warehouse using its stored data: retract files and add columns to the fact table.

Landed files are not re-read. Each step is idempotent, so an interrupted call can be rerun to completion.
"""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from feedloom.feeds import TRANSACTION_FEEDS, AddedColumn, TransactionFeed
from feedloom.model import FACT_KEY
from feedloom.operators.joins import lookup
from feedloom.plans import silver, transactions
from feedloom.plans.bronze import TransactionLoader
from feedloom.plans.dataset import BronzeData
from feedloom.runtime import run_concurrently, materialize_to_scratch
from feedloom.storage.warehouse import Warehouse

# Intermediate columns used between bronze and the fact table, besides the source fields and fact columns.
_RESERVED_NAMES = (
    *(
        "eligible",
        "index",
        "invalid",
        "item",
        "items",
        "landed_at",
        "part",
        "place",
        "raw_data",
        "readable",
        "record",
    ),
    *(
        "repairs",
        "root_tag",
        "sender_id",
        "signed_quantity",
        "signed_total",
        "signed_unit_price",
        "well_formed",
    ),
)


def retract_files(
    warehouse: Warehouse, feed: TransactionFeed, files: DataFrame
) -> None:
    """Remove the files in `file_name` from a feed's bronze, quarantine and fact tables, and skip them in future loads.

    A fact row from a retracted file is replaced by its highest-ranked remaining duplicate, if any.
    """
    registry = warehouse.withdrawn.part(feed.file_format)
    if not (new_files := files.select("file_name").subtract(registry.read())).isEmpty():
        registry.append(new_files, f"request-{registry.version() + 1}")
    retracted_files = registry.read()
    loader = TransactionLoader(warehouse, feed)

    def select_retracted(df: DataFrame) -> DataFrame:
        return df.join(retracted_files, "file_name", "left_semi")

    def drop_retracted(df: DataFrame) -> DataFrame:
        return df.join(retracted_files, "file_name", "left_anti")

    loader.abandon()
    silver.extend_fact(warehouse, feed)
    for table in (loader.quarantine, *loader.tables()):
        if not select_retracted(table.read()).isEmpty():
            table.replace(drop_retracted(table.read()), "withdrawal")

    fact = warehouse.fact.part(feed.client_source)
    if not select_retracted(fact.candidates()).isEmpty():
        affected_keys = materialize_to_scratch(
            select_retracted(fact.read()).select(*FACT_KEY)
        )
        replacements = lookup(
            silver.get_eligible_items(warehouse, BronzeData(warehouse), feed),
            affected_keys,
            FACT_KEY,
            "left_semi",
        )
        updated = drop_retracted(fact.read()).unionByName(
            fact.conform(transactions.deduplicate_items(replacements))
        )
        fact.replace(updated, silver.bronze_version_label(warehouse, feed))


def add_columns(warehouse: Warehouse, columns: Sequence[AddedColumn]) -> None:
    """Add fact columns, backfilling each row from its bronze record and item. Future loads also populate them.

    Each source is rewritten with the new columns, which stay hidden from readers until a final write declares them all.
    """
    existing_columns = warehouse.added_columns()
    if not (
        new_columns := [
            column
            for column in dict.fromkeys(columns)
            if column not in existing_columns
        ]
    ):
        return
    used_names = {
        *warehouse.fact.part("any").schema,
        *transactions.ALL_FIELDS,
        *_RESERVED_NAMES,
    }
    for column in new_columns:
        if column.name in used_names or not re.fullmatch(
            "[a-z][a-z0-9_]*", column.name
        ):
            raise ValueError(
                f"{column.name!r} is taken, or is not a name of small letters, digits and underscores."
            )
        if column.kind not in transactions.CONVERSIONS:
            raise ValueError(
                f"The type of {column.name} must be one of {list(transactions.CONVERSIONS)}."
            )
        used_names.add(column.name)
    added_columns = (*existing_columns, *new_columns)

    def backfill(feed: TransactionFeed) -> None:
        deduped = transactions.deduplicate_items(
            BronzeData(warehouse).line_items(feeds=[feed.widened(added_columns)])
        )
        warehouse.fact_with(added_columns).part(feed.client_source).replace(
            deduped, silver.bronze_version_label(warehouse, feed)
        )

    if any(_has_missing_bronze_files(warehouse, feed) for feed in TRANSACTION_FEEDS):
        raise ValueError(
            "The fact was not loaded through bronze, so there is nothing to fill new columns from."
        )
    run_concurrently(
        warehouse.spark, [partial(backfill, feed) for feed in TRANSACTION_FEEDS]
    )
    warehouse.declare_columns(added_columns)


def _has_missing_bronze_files(warehouse: Warehouse, feed: TransactionFeed) -> bool:
    fact = warehouse.fact.part(feed.client_source).read()
    bronze = warehouse.raw_transactions(feed.file_format).read()
    return (
        not fact.select("file_name")
        .distinct()
        .subtract(bronze.select("file_name").distinct())
        .isEmpty()
    )
