"""Onboard a new client into the star schema from a mapping file, with no code changes.

See `example_mapping.toml` for the format. The client's files use the same readers and repair
rules as the built-in feeds. A rerun overwrites only that client's rows.
"""

import re
import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.errors import MappingError
from feedloom.feeds import BUILT_IN_CLIENTS, Layout, TransactionFeed
from feedloom.functions.casts import parse_boolean
from feedloom.functions.text import clean, is_usable_key, or_default, valid_email, word
from feedloom.model import (
    DEFAULTS,
    INGESTED_AT,
    extract_client,
    create_empty_df,
    string_columns,
)
from feedloom.operators.joins import union_by_name
from feedloom.plans import customers, products, silver, transactions
from feedloom.runtime import materialize, run_concurrently
from feedloom.sources import banner_csv, documents
from feedloom.sources.landing import FILE_SCHEMAS, Landing
from feedloom.sources.lines import number_lines
from feedloom.sources.records import is_first_in_file, read_records
from feedloom.storage.warehouse import Warehouse

EXAMPLE_MAPPING = str(Path(__file__).with_name("example_mapping.toml"))

# Columns a mapping can populate in each table. The first is the key and must be mapped.
MAPPABLE_COLUMNS = {
    "dim_customers": ("customer_key", "customer_name", *customers.ATTRIBUTES),
    "dim_products": ("sku", "product_name", "category", "unit_price", "currency"),
    "fact_transactions": transactions.ALL_FIELDS,
}
_KEY_CONFLICT_SCHEMA = string_columns("table_name", "key", "held_by")


@dataclass(frozen=True)
class MappedFeed:
    """A feed that loads the files under `folder` into one star schema table, parsed with `layout`."""

    client: str
    table: str
    folder: str
    layout: Layout
    defaults: Mapping[str, str]
    require_id: bool

    @property
    def client_source(self) -> str:
        return f"CLIENT_{self.client}_{self.layout.file_format.upper()}"


def read_mapping(path: str) -> list[MappedFeed]:
    """Read and validate a mapping file."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    client = config.get("client", "")
    if not re.fullmatch(r"[A-Z0-9_]+", client):
        raise MappingError(
            "`client` must be a name of capital letters, digits and underscores."
        )
    if client in BUILT_IN_CLIENTS:
        raise MappingError(f"There already is a client {client}.")
    feeds = [_build_mapped_feed(client, **feed) for feed in config.get("feeds", [])]
    if not feeds or len({(feed.table, feed.client_source) for feed in feeds}) < len(
        feeds
    ):
        raise MappingError(
            "Declare at least one feed, and at most one per table and format."
        )
    return feeds


def onboard_client(
    landing: Landing, warehouse: Warehouse, feeds: Sequence[MappedFeed]
) -> DataFrame:
    """Load one client's feeds through bronze, where the files are stored unparsed.

    Returns a report with per-feed counts of files, readable and unreadable records, and stored rows. Also publishes
    `rejects`, including their raw text, and `taken_keys`, the keys skipped because another client already owns them.
    """
    output_dir = f"control/onboarding/{feeds[0].client}"
    files = run_concurrently(
        warehouse.spark,
        [partial(_load_bronze, landing, warehouse, feed) for feed in feeds],
    )
    read_tasks = [
        partial(materialize, read_records(df, feed.layout))
        for feed, df in zip(feeds, files)
    ]
    parsed = list(zip(feeds, run_concurrently(warehouse.spark, read_tasks)))
    by_table = {
        table: [pair for pair in parsed if pair[0].table == table]
        for table in MAPPABLE_COLUMNS
    }
    load_tasks = [
        partial(_TABLE_LOADERS[table], warehouse, pairs)
        for table, pairs in by_table.items()
        if pairs
    ]
    issues = {
        "rejects": union_by_name(map(_get_rejects, feeds, files)),
        "taken_keys": union_by_name(
            [
                create_empty_df(warehouse.spark, _KEY_CONFLICT_SCHEMA),
                *_find_key_conflicts(warehouse, parsed),
            ]
        ),
    }
    publish_tasks = [
        partial(warehouse.publish, f"{output_dir}/{name}", df.hint("rebalance"))
        for name, df in issues.items()
    ]
    run_concurrently(warehouse.spark, [*load_tasks, *publish_tasks])
    return warehouse.publish(
        f"{output_dir}/report",
        union_by_name(_build_feed_report(warehouse, *pair) for pair in parsed),
    )


def _build_mapped_feed(
    client: str,
    table: str = "",
    folder: str = "",
    defaults: Mapping[str, str] | None = None,
    require_id: bool = True,
    **layout_settings,
) -> MappedFeed:
    file_format = folder.partition("/")[0]
    if table not in MAPPABLE_COLUMNS:
        raise MappingError(f"Each feed needs a `table` from {list(MAPPABLE_COLUMNS)}.")
    if file_format not in FILE_SCHEMAS:
        raise MappingError("Each feed needs a `folder` under csv, xml or json.")
    try:
        layout = Layout(file_format, **layout_settings)
    except TypeError as error:
        raise MappingError(f"Feed {folder}: {error}") from error
    columns = MAPPABLE_COLUMNS[table]
    defaults = defaults or {}
    is_fact = table == "fact_transactions"
    unknown_columns = {*layout.fields, *layout.item_fields} - set(columns)
    unknown_columns |= set(defaults) - set(DEFAULTS if is_fact else columns)
    checks = {
        f"{table} cannot take {sorted(unknown_columns)}": unknown_columns,
        f"`fields` must map the key {columns[0]}": columns[0] not in layout.fields,
        "a column cannot be in both `fields` and `item_fields`": layout.fields.keys()
        & layout.item_fields.keys(),
        "`item_fields` are needed for transactions, and only there": is_fact
        != bool(layout.item_fields),
        "`items` must give the path of the items": is_fact
        and file_format != "csv"
        and not layout.items,
        "`records` must name the record tag": file_format == "xml"
        and not layout.records,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise MappingError(f"Feed {folder}: {'; '.join(errors)}.")
    return MappedFeed(
        client, table, folder.rstrip("/") + "/", layout, defaults, require_id
    )


def _load_bronze(landing: Landing, warehouse: Warehouse, feed: MappedFeed) -> DataFrame:
    files = landing.files(feed.layout.file_format).where(
        F.col("file_name").startswith(feed.folder)
    )
    table = f"bronze/raw_{feed.client_source.lower()}_{feed.table}"
    return warehouse.table(
        table, {**FILE_SCHEMAS[feed.layout.file_format], **INGESTED_AT}
    ).replace(files)


def _clean_records(feed: MappedFeed, records: DataFrame) -> DataFrame:
    """Select every mappable column from a dimension feed's readable records, cleaned and with defaults applied."""
    null_string = F.lit(None).cast("string")
    value_columns = (
        or_default(
            clean(name) if name in feed.layout.fields else null_string,
            feed.defaults.get(name),
        ).alias(name)
        for name in MAPPABLE_COLUMNS[feed.table]
    )
    lineage = ["file_name", F.col("record_pos").alias("line_num"), "landed_at"]
    return records.where("readable").select(
        *value_columns, F.lit(feed.client_source).alias("client_source"), *lineage
    )


def _load_customers(
    warehouse: Warehouse, parsed: Sequence[tuple[MappedFeed, DataFrame]]
) -> None:
    full_name = F.col("customer_name")
    deliveries = union_by_name(_clean_records(*pair) for pair in parsed).where(
        is_usable_key(F.col("customer_key"))
    )
    typed_df = deliveries.withColumns(
        {
            "first_name": F.coalesce("first_name", word(full_name, 1)),
            "last_name": F.coalesce("last_name", word(full_name, 2)),
            "email": valid_email(F.col("email")),
            "customer_segment": F.upper("customer_segment"),
            "is_active": parse_boolean(F.col("is_active")),
        }
    )
    silver.replace_client_rows(
        warehouse.dim_customers,
        customers.dimension(typed_df),
        {feed.client for feed, _ in parsed},
    )


def _load_products(
    warehouse: Warehouse, parsed: Sequence[tuple[MappedFeed, DataFrame]]
) -> None:
    typed_df = products.conform(union_by_name(_clean_records(*pair) for pair in parsed))
    silver.replace_client_rows(
        warehouse.dim_products,
        products.dimension(typed_df),
        {feed.client for feed, _ in parsed},
    )


def _load_transactions(
    warehouse: Warehouse, parsed: Sequence[tuple[MappedFeed, DataFrame]]
) -> None:
    for feed, records in parsed:
        transaction_feed = TransactionFeed(
            feed.client_source,
            feed.layout,
            feed.require_id,
            {**DEFAULTS, **feed.defaults},
        )
        deduplicated_df = transactions.deduplicate_items(
            transactions.line_items(records, transaction_feed)
        )
        warehouse.fact.part(feed.client_source).replace(deduplicated_df)


_TABLE_LOADERS: dict[str, Callable] = {
    "dim_customers": _load_customers,
    "dim_products": _load_products,
    "fact_transactions": _load_transactions,
}


def _get_rejects(feed: MappedFeed, files: DataFrame) -> DataFrame:
    layout = feed.layout
    if layout.file_format == "csv":
        lines = banner_csv.parse_lines(number_lines(files), layout.header_line)
        rejects = banner_csv.rejects(
            lines.withColumns(
                {"reason": F.lit("bad_quote"), "raw_text": F.col("line_text")}
            )
        )
    else:
        rejects = documents.rejects(documents.parse_files(files, layout), layout)
    return rejects.withColumn("table_name", F.lit(feed.table))


def _find_key_conflicts(
    warehouse: Warehouse, parsed: Sequence[tuple[MappedFeed, DataFrame]]
) -> Iterator[DataFrame]:
    for feed, records in parsed:
        if feed.table != "fact_transactions":
            key = F.col(MAPPABLE_COLUMNS[feed.table][0]).alias("key")
            other_clients_df = (
                warehouse.core_tables()["silver", feed.table]
                .read()
                .where(extract_client() != feed.client)
            )
            key_owners = other_clients_df.select(
                F.lit(feed.table).alias("table_name"),
                key,
                F.col("client_source").alias("held_by"),
            )
            yield key_owners.join(
                _clean_records(feed, records).select(key), "key", "left_semi"
            )


def _build_feed_report(
    warehouse: Warehouse, feed: MappedFeed, records: DataFrame
) -> DataFrame:
    target_df = (
        warehouse.core_tables()["silver", feed.table]
        .read()
        .where(F.col("client_source") == feed.client_source)
    )
    source_df = records.select(is_first_in_file().alias("opens_file"), "readable")
    return source_df.unionByName(
        target_df.select(F.lit(True).alias("stored")), allowMissingColumns=True
    ).agg(
        F.lit(feed.table).alias("table_name"),
        F.lit(feed.client_source).alias("client_source"),
        F.count_if("opens_file").alias("n_files"),
        F.count_if("readable").alias("n_records"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        F.count_if("stored").alias("n_rows"),
    )
