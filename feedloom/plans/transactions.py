"""Transform raw, string-typed transaction records into typed and repaired line items.

The same rules apply to every feed and format. A feed only defines its field paths, its defaults
and whether a transaction ID is required. There is no shuffle before the final deduplication.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.feeds import AddedColumn, TransactionFeed
from feedloom.functions.casts import (
    parse_boolean,
    parse_currency,
    parse_date,
    parse_money,
    parse_quantity,
)
from feedloom.functions.once import built_once
from feedloom.functions.text import (
    blank_to_null,
    is_non_empty,
    or_default,
    valid_email,
    word,
)
from feedloom.model import FACT_KEY, FACT_LINE, ITEM_LINEAGE, MONEY, fact_dedupe_order
from feedloom.operators.dedupe import keep_first
from feedloom.sources.records import count_items

# Groups of fields to parse. DEDUPE_FIELDS determine which duplicate of a line item is kept.
# Headers need one item field so that their items can be counted.
DEDUPE_FIELDS = ("transaction_id", "sku", "total_amount")
HEADER_FIELDS = (
    *DEDUPE_FIELDS,
    "order_id",
    "customer_key",
    "order_date",
    "payment_method",
)
CUSTOMER_FIELDS = ("first_name", "last_name", "customer_name", "email")
FACT_FIELDS = tuple(name for name in FACT_LINE if name != "client_source")
ALL_FIELDS = (*FACT_FIELDS, *CUSTOMER_FIELDS, "description")

# Parsers for added columns, by target type. They follow the same rules as the built-in fact columns.
CONVERSIONS = {
    "string": lambda text: text,
    "bigint": lambda text: F.abs(parse_quantity(text)),
    MONEY: lambda text: F.abs(parse_money(text)),
    "date": parse_date,
    "boolean": parse_boolean,
}

_HEADER_COLUMNS = (
    "order_id",
    "customer_key",
    "order_date",
    "currency",
    "payment_method",
    "total_amount",
)
_SIGNED_COLUMNS = {
    "quantity": "signed_quantity",
    "unit_price": "signed_unit_price",
    "total_amount": "signed_total",
}

# Map each repair rule to the column it modifies.
_SIGN_RULES = {
    "negative_quantity": "quantity",
    "negative_price": "unit_price",
    "negative_total": "total_amount",
}
_DEFAULT_RULES = {
    "default_order": "order_id",
    "default_customer": "customer_key",
    "default_date": "order_date",
    "default_currency": "currency",
    "default_method": "payment_method",
}


def headers(records: DataFrame, feed: TransactionFeed) -> DataFrame:
    """Return one typed row per readable record, with its embedded customer and lineage. Does not deduplicate."""
    return with_header(records.where("readable"), feed).drop("readable")


def with_header(records: DataFrame, feed: TransactionFeed) -> DataFrame:
    """Like `headers`, but keep unreadable rows and the `readable` flag, for jobs that also report on files."""
    n_items = count_items() if "items" in records.columns else F.lit(None).cast("int")
    return _add_missing_fields(records).select(
        *_typed_header(feed), n_items.alias("n_items"), "readable"
    )


def explode_items(records: DataFrame) -> DataFrame:
    """Explode readable records into one row of raw strings per item, with `item_pos` and the record's columns."""
    # With an inner explode, Catalyst would add a non-empty filter that evaluates the array two more times.
    exploded_df = records.where("readable").select(
        "*", F.posexplode_outer("items").alias("index", "item")
    )
    numbered_df = exploded_df.where("index IS NOT NULL").selectExpr(
        "*", "index + 1 AS item_pos", "item.*"
    )
    return numbered_df.drop("readable", "items", "index", "item")


def line_items(records: DataFrame, feed: TransactionFeed) -> DataFrame:
    """Convert every delivered item to a fact row, before filtering or deduplication.

    In addition to the fact and lineage columns, each row has its `description`, the original signed
    numeric values, a struct of the `repairs` applied, and an `eligible` flag for the fact table.
    """
    return (
        _add_missing_fields(explode_items(records))
        .select("*", *_signed_numbers())
        .select(*_typed_line(feed))
    )


def is_fact_eligible(feed: TransactionFeed) -> Column:
    """Return whether a record has a transaction ID, or true if the feed does not require one."""
    return F.isnotnull("transaction_id") if feed.require_id else F.lit(True)


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate eligible line items, keeping the highest-priority row per source, transaction and SKU."""
    return keep_first(items.where("eligible"), FACT_KEY, fact_dedupe_order())


def deduplicate_per_period(items: DataFrame, period: Column) -> DataFrame:
    """Keep the highest-priority row per line item and arrival `period`, adding `arrived` (its period)
    and `beaten` (the earliest period in which a higher-priority row arrived).

    The dropped rows could never have been current, so the window has at most one row per period regardless of resends.
    """
    deduplicated_df = keep_first(
        items.where("eligible").withColumn("arrived", period),
        [*FACT_KEY, "arrived"],
        fact_dedupe_order(),
    )
    higher_priority_window = (
        Window.partitionBy(*FACT_KEY)
        .orderBy(*fact_dedupe_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return deduplicated_df.withColumn(
        "beaten", F.min("arrived").over(higher_priority_window)
    )


def history(items: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the rows a daily load would have kept. Each is valid from its
    landing date until the date a higher-priority row landed (exclusive)."""
    versions_df = deduplicate_per_period(items, F.col("landed_at").cast("date")).where(
        "beaten IS NULL OR beaten > arrived"
    )
    return versions_df.selectExpr(
        *FACT_LINE, "file_name", "arrived AS valid_from", "beaten AS valid_to"
    )


def totals(fact_df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate to one row per transaction with an ID, with its header columns and any line-level `measures`.

    The fact table repeats the total on every line, so it must never be summed there. Lines can come from
    different deliveries, so the header is taken from the line with the highest total, then the lowest SKU.
    """
    header = F.struct(*(name for name in _HEADER_COLUMNS if name in fact_df.columns))
    sort_key = F.struct(
        F.isnull("total_amount"), -F.col("total_amount"), F.isnull("sku"), "sku"
    )
    by_transaction = fact_df.where(is_non_empty("transaction_id")).groupBy(
        "client_source", "transaction_id"
    )
    aggregated_df = by_transaction.agg(
        F.min_by(header, sort_key).alias("lead"), *measures
    )
    return aggregated_df.select(
        *("lead.*" if name == "lead" else name for name in aggregated_df.columns)
    )


@built_once
def _typed_header(feed: TransactionFeed) -> tuple[Column, ...]:
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    if "customer_name" in feed.layout.fields:
        first_name, last_name = (
            word(F.trim("customer_name"), position) for position in (1, 2)
        )
    return (
        F.lit(feed.client_source).alias("client_source"),
        *map(
            F.col,
            ("file_name", "record_pos", "sender_id", "landed_at", "transaction_id"),
        ),
        _value_or_default(feed, "order_id").alias("order_id"),
        _value_or_default(feed, "customer_key").alias("customer_key"),
        parse_date(_value_or_default(feed, "order_date")).alias("order_date"),
        F.abs(parse_money(F.col("total_amount"))).alias("total_amount"),
        _value_or_default(feed, "payment_method").alias("payment_method"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        valid_email(F.trim("email")).alias("email"),
    )


@built_once
def _signed_numbers() -> tuple[Column, ...]:
    return (
        parse_quantity(F.col("quantity")).alias("signed_quantity"),
        parse_money(F.col("unit_price")).alias("signed_unit_price"),
        parse_money(F.col("total_amount")).alias("signed_total"),
    )


@built_once
def _typed_line(feed: TransactionFeed) -> tuple[Column, ...]:
    typed_columns = {
        **{name: _value_or_default(feed, name) for name in feed.defaults},
        **{
            name: F.abs(signed_column)
            for name, signed_column in _SIGNED_COLUMNS.items()
        },
        "order_date": parse_date(_value_or_default(feed, "order_date")),
        "currency": parse_currency(_value_or_default(feed, "currency")),
        "client_source": F.lit(feed.client_source),
    }
    repairs = F.struct(
        *(
            (F.col(_SIGNED_COLUMNS[name]) < 0).alias(rule)
            for rule, name in _SIGN_RULES.items()
        ),
        *(
            _raw_value(name).isNull().alias(rule)
            for rule, name in _DEFAULT_RULES.items()
        ),
    )
    return (
        *(
            typed_columns[name].alias(name) if name in typed_columns else F.col(name)
            for name in FACT_LINE
        ),
        *map(
            F.col,
            (*ITEM_LINEAGE, "landed_at", "description", *_SIGNED_COLUMNS.values()),
        ),
        *(
            _convert_added_column(feed, column).alias(column.name)
            for column in feed.added
        ),
        repairs.alias("repairs"),
        is_fact_eligible(feed).alias("eligible"),
    )


def _convert_added_column(feed: TransactionFeed, column: AddedColumn) -> Column:
    is_mapped = column.name in (*feed.layout.fields, *feed.layout.item_fields)
    return CONVERSIONS[column.kind](
        F.col(column.name) if is_mapped else F.lit(None).cast("string")
    )


def _raw_value(name: str) -> Column:
    """Return a field's raw string, or null if missing. Blank values count as missing only for `order_date`."""
    return blank_to_null(name) if name == "order_date" else F.col(name)


def _value_or_default(feed: TransactionFeed, name: str) -> Column:
    return or_default(_raw_value(name), feed.defaults[name])


def _add_missing_fields(df: DataFrame) -> DataFrame:
    """Add null columns for fields that the feed does not provide or that were not read."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS string) AS {name}"
            for name in ALL_FIELDS
            if name not in existing_columns
        ),
    )
