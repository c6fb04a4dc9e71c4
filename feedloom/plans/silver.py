"""Write the star schema with full loads or incremental merges."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.feeds import BUILT_IN_CLIENTS, TRANSACTION_FEEDS, CsvFeed, TransactionFeed
from feedloom.functions.measures import month_start, timestamp_ntz_literal
from feedloom.model import FACT_KEY, FACT_LINE, extract_client
from feedloom.operators.dedupe import require_unique_key
from feedloom.operators.joins import lookup, hint_sort_merge, union_by_name
from feedloom.plans import customers, transactions, validation
from feedloom.plans.dataset import BronzeData, Dataset, LandedData
from feedloom.plans.transactions import FACT_FIELDS
from feedloom.runtime import run_concurrently, materialize_to_scratch
from feedloom.sources.deliveries import list_landed_files
from feedloom.sources.landing import Landing
from feedloom.sources.records import read_records
from feedloom.storage.tables import Table
from feedloom.storage.warehouse import Warehouse

# Writes from bronze are labelled with the bronze versions processed so far (the high-water mark).
_BRONZE_VERSION_PREFIX = "bronze-"


def write_dimension(table: Table, df: DataFrame, label: str) -> DataFrame:
    """Overwrite a dimension and return the stored rows. Fails if the key (first column) has nulls or duplicates."""
    return table.replace(
        df, label, partial(require_unique_key, key=next(iter(table.schema)))
    )


def replace_client_rows(
    table: Table,
    df: DataFrame,
    clients: Collection[str] = BUILT_IN_CLIENTS,
    label: str = "load",
) -> DataFrame:
    """Replace the given clients' rows via `write_dimension`. Other clients' rows are kept and win key conflicts."""
    if table.version():
        other_clients_df = table.read().where(~extract_client().isin(*clients))
        df = other_clients_df.unionByName(
            df.join(
                hint_sort_merge(other_clients_df), next(iter(table.schema)), "left_anti"
            )
        )
    return write_dimension(table, df, label)


def update_dimension(
    warehouse: Warehouse,
    table: Table,
    feeds: Sequence[CsvFeed],
    deliveries_of: Callable[[Dataset], DataFrame],
    dimension: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally update a dimension from the bronze tables of `feeds`, recomputing only keys with new deliveries.

    Falls back to a full rebuild if bronze has since been overwritten or another job wrote the dimension last.
    """
    key = next(iter(table.schema))
    bronze_tables = list(map(warehouse.raw_rows, feeds))
    label = _BRONZE_VERSION_PREFIX + "-".join(
        str(source.version()) for source in bronze_tables
    )
    deliveries = deliveries_of(BronzeData(warehouse))
    last_label = table.last_label(_BRONZE_VERSION_PREFIX)
    last_versions = (
        dict(
            zip(
                (source.path for source in bronze_tables),
                map(int, last_label.split("-")),
                strict=True,
            )
        )
        if last_label
        else {}
    )
    if not last_versions or any(
        source.replaced_after(last_versions[source.path]) for source in bronze_tables
    ):
        replace_client_rows(table, dimension(deliveries), label=label)
    elif not (
        affected_keys := deliveries_of(BronzeData(warehouse, last_versions)).select(key)
    ).isEmpty():
        affected_keys = materialize_to_scratch(affected_keys.distinct())
        updates_df = dimension(deliveries.join(affected_keys, key, "left_semi"))
        replace_client_rows(
            table,
            table.read().join(affected_keys, key, "left_anti").unionByName(updates_df),
            label=label,
        )


def load_fact(
    warehouse: Warehouse,
    dataset: Dataset,
    feeds: Sequence[TransactionFeed] = TRANSACTION_FEEDS,
    strict: bool = False,
) -> None:
    """Overwrite the fact partitions of the given feeds, leaving other sources' files untouched.

    Values that cannot be cast to their column's type become null. With `strict`, they fail the load
    before anything is written.
    """
    if strict:
        validation.require_no_violations(find_type_violations(dataset, feeds))

    def load_feed(feed: TransactionFeed) -> None:
        warehouse.fact.part(feed.client_source).replace(
            transactions.deduplicate_items(get_eligible_items(warehouse, dataset, feed))
        )

    run_concurrently(warehouse.spark, [partial(load_feed, feed) for feed in feeds])


def get_eligible_items(
    warehouse: Warehouse, dataset: Dataset, feed: TransactionFeed
) -> DataFrame:
    """Return a feed's line items that are eligible for the fact table, including any columns added to its schema."""
    return dataset.line_items(feeds=[feed.widened(warehouse.added_columns())]).where(
        "eligible"
    )


def bronze_version_label(warehouse: Warehouse, feed: TransactionFeed) -> str:
    """Return the write label that marks a feed's fact partition as up to date with bronze."""
    return f"{_BRONZE_VERSION_PREFIX}{warehouse.raw_transactions(feed.file_format).version()}"


def rebuild_fact(warehouse: Warehouse, feed: TransactionFeed) -> None:
    """Rebuild a feed's fact partition from all of its bronze data."""
    deduplicated_df = transactions.deduplicate_items(
        get_eligible_items(warehouse, BronzeData(warehouse), feed)
    )
    warehouse.fact.part(feed.client_source).replace(
        deduplicated_df, bronze_version_label(warehouse, feed)
    )


def extend_fact(warehouse: Warehouse, feed: TransactionFeed) -> None:
    """Upsert a feed's bronze rows added since the last `rebuild_fact` or `extend_fact` into the fact table."""
    bronze_table = warehouse.raw_transactions(feed.file_format)
    fact_table = warehouse.fact.part(feed.client_source)
    if bronze_table.version() > (
        last_version := int(fact_table.last_label(_BRONZE_VERSION_PREFIX) or 0)
    ):
        new_data = BronzeData(warehouse, {bronze_table.path: last_version})
        fact_table.upsert(
            get_eligible_items(warehouse, new_data, feed),
            bronze_version_label(warehouse, feed),
        )


def find_type_violations(
    dataset: Dataset, feeds: Sequence[TransactionFeed] = TRANSACTION_FEEDS
) -> DataFrame:
    """Return the values that would fail a strict load."""
    return union_by_name(
        validation.find_violations(dataset.records(feed, validation.TYPED_FIELDS), feed)
        for feed in feeds
    )


def merge_customers(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert conformed deliveries into the stored dimension and return it with each row's `merge_action`."""
    before_df = warehouse.dim_customers.read()
    after_df = write_dimension(
        warehouse.dim_customers,
        customers.upsert_deliveries(before_df, deliveries),
        "merge",
    )
    return customers.with_merge_action(after_df, before_df)


def parse_fact_candidates(
    files: DataFrame, feed: TransactionFeed, fields: Collection[str] = FACT_FIELDS
) -> DataFrame:
    """Parse files and return the line items eligible for the fact table."""
    records = read_records(files, feed.layout.only(fields))
    return transactions.line_items(records, feed).where("eligible")


def merge_fact_by_month(
    warehouse: Warehouse, landing: Landing, feed: TransactionFeed
) -> None:
    """Merge landed files into the fact table in one batch per arrival month, oldest first.

    Each batch reads only its own files and is labelled with its month and a hash of its file names,
    so a restart skips completed months but reprocesses any month that has new files.
    """
    table = warehouse.fact.part(feed.client_source)
    landed_at = F.col("landed_at")
    months_df = (
        list_landed_files(landing, feed.file_format)
        .where(landed_at.isNotNull())
        .groupBy(month_start("landed_at"))
        .agg(
            F.min(landed_at),
            F.max(landed_at),
            F.hex(F.bit_xor(F.xxhash64("file_name"))),
        )
    )
    committed_labels = table.labels()
    for month, start_time, end_time, digest in sorted(months_df.collect()):
        label = f"{month:%Y-%m}-{digest}"
        if label not in committed_labels:
            batch = landing.where(
                landed_at.between(
                    timestamp_ntz_literal(start_time), timestamp_ntz_literal(end_time)
                )
            )
            table.upsert(get_eligible_items(warehouse, LandedData(batch), feed), label)


def with_merge_action(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Tag each fact row as `inserted`, `replaced` (by a row from another file) or `kept`, relative to `before_df`."""
    old_file = F.col("_old_file")
    action = (
        F.when(old_file.isNull(), "inserted")
        .when(old_file == F.col("file_name"), "kept")
        .otherwise("replaced")
    )
    joined_df = lookup(
        after_df,
        before_df.select(*FACT_KEY, F.col("file_name").alias("_old_file")),
        FACT_KEY,
    )
    return joined_df.select(*FACT_LINE, "file_name", action.alias("merge_action"))
