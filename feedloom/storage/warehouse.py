"""The bronze, silver and reporting layers under one root folder."""

from collections.abc import Collection, Sequence
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import model
from feedloom.feeds import CSV_FEEDS, AddedColumn, CsvFeed
from feedloom.runtime import run_concurrently, scratch_folder
from feedloom.storage import filesystem, names
from feedloom.storage.tables import (
    PUBLISHED_MARKER,
    Check,
    KeyedTable,
    PartitionedTable,
    Table,
)

LAYERS = ("bronze", "silver")

_ADDED_COLUMNS = "control/fact_columns", {
    "columns": f"array<struct<{': string, '.join(AddedColumn._fields)}: string>>"
}
_CATALOG = "catalog"


class Warehouse:
    """Provides access to the stored tables. The root defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark, "warehouse")
        self._added_at: dict[int, tuple[AddedColumn, ...]] = {0: ()}

    def raw_rows(self, feed: CsvFeed) -> Table:
        """Return the bronze table that stores a CSV feed's fields as raw strings."""
        return self._core_table(
            "bronze", feed.table, {**feed.schema, **model.INGESTED_AT}
        )

    def raw_transactions(self, file_format: str) -> Table:
        """Return the bronze table of well-formed XML records (as text) or valid JSON documents (as variants)."""
        return self._core_table(
            "bronze",
            f"raw_transactions_{file_format}",
            model.RAW_TRANSACTIONS[file_format],
        )

    @property
    def dim_customers(self) -> Table:
        return self._core_table("silver", "dim_customers", model.DIM_CUSTOMERS)

    @property
    def dim_products(self) -> Table:
        return self._core_table("silver", "dim_products", model.DIM_PRODUCTS)

    @property
    def fact(self) -> PartitionedTable:
        """The line item fact table, partitioned by source. Lineage columns are kept as tie-breakers for merges."""
        return self.fact_with(self.added_columns())

    def fact_with(self, added_columns: Sequence[AddedColumn]) -> PartitionedTable:
        """Return the fact table with `added_columns` in its schema, whether or not they have been declared."""
        open_partition = partial(
            KeyedTable,
            self.spark,
            schema={
                **model.FACT_TRANSACTIONS,
                **model.ITEM_LINEAGE,
                **{column.name: column.kind for column in added_columns},
            },
            keys=model.FACT_KEY,
            order=[*model.fact_dedupe_order(), F.col("processed_at")],
            sort_key="order_date",
            after_write=partial(self._refresh_name, "silver", "fact_transactions"),
        )
        return PartitionedTable(
            self.spark, self.path("silver/fact_transactions"), open_partition
        )

    def added_columns(self) -> tuple[AddedColumn, ...]:
        """Return the columns added to the fact table through schema evolution."""
        table = self.table(*_ADDED_COLUMNS)
        if (version := table.version()) not in self._added_at:
            self._added_at[version] = tuple(
                starmap(AddedColumn, table.read().first().columns)
            )
        return self._added_at[version]

    def declare_columns(self, added_columns: Sequence[AddedColumn]) -> None:
        """Replace the fact table's list of added columns for all sources at once."""
        columns = F.array(*(F.struct(*map(F.lit, column)) for column in added_columns))
        self.table(*_ADDED_COLUMNS).replace(
            self.spark.range(1).select(columns.alias("columns"))
        )
        self._refresh_name("silver", "fact_transactions")

    @property
    def quarantine(self) -> PartitionedTable:
        """Input rejected during loading, partitioned by file format."""
        return self.partitioned_table("control/quarantine", model.QUARANTINE)

    @property
    def ledger(self) -> PartitionedTable:
        """The files ingested into bronze, partitioned by file format."""
        return self.partitioned_table(
            "control/ledger", model.LEDGER, sort_key="file_name"
        )

    @property
    def withdrawn(self) -> PartitionedTable:
        """Withdrawn files that must not be ingested again, partitioned by file format."""
        return self.partitioned_table(
            "control/withdrawn", model.string_columns("file_name")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: model.Schema) -> Table:
        return Table(self.spark, self.path(name), schema)

    def partitioned_table(
        self, name: str, schema: model.Schema, **options
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self.path(name),
            partial(Table, self.spark, schema=schema, **options),
        )

    def publish(
        self, name: str, df: DataFrame, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table `name` with the data and schema of `df`, and return the stored rows."""
        return self.table(name, dict(df.dtypes)).replace(df, check=check)

    def core_tables(self) -> dict[tuple[str, str], Table | PartitionedTable]:
        """Return the nine bronze and three silver tables, keyed by layer and name."""
        tables = [
            *map(self.raw_rows, CSV_FEEDS),
            *map(self.raw_transactions, model.RAW_TRANSACTIONS),
            self.dim_customers,
            self.dim_products,
            self.fact,
        ]
        return {tuple(table.path.split("/")[-2:]): table for table in tables}

    def create(self) -> None:
        """Create the core table folders, preserving any existing data."""
        for table in self.core_tables().values():
            filesystem.make_folder(self.spark, table.path)

    def reset(self, layers: Collection[str] = LAYERS) -> None:
        """Create the core tables and truncate those in `layers`. Bronze includes the ledger and quarantine."""
        self.create()
        tables = [
            table for (layer, _), table in self.core_tables().items() if layer in layers
        ]
        if "bronze" in layers:
            tables += [self.ledger, self.quarantine]
        partitions = [
            partition
            for t in tables
            for partition in (t.parts() if isinstance(t, PartitionedTable) else [t])
        ]
        written_partitions = [
            partition for partition in partitions if partition.version()
        ]
        run_concurrently(
            self.spark,
            [
                partial(t.replace, model.create_empty_df(self.spark, t.schema), "reset")
                for t in written_partitions
            ],
        )

    def publish_names(self) -> None:
        """Give the core tables their names in Spark's catalog, such as `silver.fact_transactions`.

        Every later write keeps the names current, until another warehouse takes them over.
        """
        for layer in LAYERS:
            names.create_schema(self.spark, layer, self.path(f"{_CATALOG}/{layer}"))
        for (layer, name), table in self.core_tables().items():
            names.register_view(f"{layer}.{name}", table)

    def register_views(self) -> None:
        """Register current snapshots of the core tables, quarantine and ledger as temporary views."""
        for table in (*self.core_tables().values(), self.quarantine, self.ledger):
            table.read().createOrReplaceTempView(table.path.rpartition("/")[2])

    def compact(self) -> None:
        """Fully compact each fact table partition that has uncompacted batches."""
        run_concurrently(
            self.spark,
            [
                partition.fold
                for partition in self.fact.parts()
                if not partition.is_folded()
            ],
        )

    def unused_folders(self) -> list[str]:
        """Return `Table.unused_folders` for every table, including non-core tables."""
        marker_lists = (
            filesystem.glob_paths(
                self.spark, self.path(f"{table_glob}/*-*/{PUBLISHED_MARKER}")
            )
            for table_glob in ("*/*", "*/*/*")
        )
        table_paths = sorted(
            {marker.rsplit("/", 2)[0] for markers in marker_lists for marker in markers}
        )
        return [
            folder
            for path in table_paths
            for folder in Table(self.spark, path, {}).unused_folders()
        ]

    def _core_table(self, layer: str, name: str, schema: model.Schema) -> Table:
        refresh_view = partial(self._refresh_name, layer, name)
        return Table(
            self.spark, self.path(f"{layer}/{name}"), schema, after_write=refresh_view
        )

    def _refresh_name(self, layer: str, name: str) -> None:
        if filesystem.exists(self.spark, self.path(_CATALOG)):
            names.refresh_view(f"{layer}.{name}", self.core_tables()[layer, name])


def is_warehouse(spark: SparkSession, root: str) -> bool:
    """Whether anything has been loaded under `root`."""
    return any(filesystem.exists(spark, f"{root}/{layer}") for layer in LAYERS)
