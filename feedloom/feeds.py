"""Declarative client feed definitions. Onboarding a client only requires a new definition."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from feedloom.model import DEFAULTS, ROW_LINEAGE, Schema, string_columns

# Source CSV files have a banner on line 1 and the header on line 2.
CSV_HEADER_LINE = 2


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed, loaded by column position into a bronze table of string columns."""

    name: str
    client_source: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def schema(self) -> Schema:
        return {**string_columns(*self.columns), **ROW_LINEAGE}


@dataclass(frozen=True)
class Layout:
    """A mapping from columns to their locations in a source file.

    `records` is the XML record tag or the path of the JSON array of records. `fields` maps column
    names to paths within a record, and `item_fields` to paths within each element of `items`. XML
    paths are slash-separated and may end in `@attribute`, JSON paths are dot-separated, and CSV paths
    are column names in the header on line `header_line`. Values in `null_tokens` are read as null.
    `root` is the XML element enclosing the records; its attributes are preserved in bronze.
    """

    file_format: str
    records: str = ""
    fields: Mapping[str, str] = field(default_factory=dict, hash=False)
    items: str = ""
    item_fields: Mapping[str, str] = field(default_factory=dict, hash=False)
    null_tokens: Collection[str] = field(default=(), hash=False)
    header_line: int = CSV_HEADER_LINE
    root: str = ""

    def only(self, columns: Collection[str]) -> "Layout":
        """Return a copy of the layout pruned to `columns`, so the parser can skip the rest."""
        return replace(
            self,
            fields={
                name: path for name, path in self.fields.items() if name in columns
            },
            item_fields={
                name: path for name, path in self.item_fields.items() if name in columns
            },
        )

    def xml_paths(self) -> list[str]:
        """Return all field paths of an XML layout, relative to the record element."""
        return [
            *self.fields.values(),
            *(f"{self.items}/{path}" for path in self.item_fields.values()),
        ]


class AddedColumn(NamedTuple):
    """A further column of the fact, of type `string`, `bigint`, `decimal(10,2)`, `date` or `boolean`.

    Its paths start at the record, and one through the items gives each line its own item's value. A feed for whose
    format there is no path leaves the column null.
    """

    name: str
    kind: str
    xml_path: str = ""
    json_path: str = ""


@dataclass(frozen=True)
class TransactionFeed:
    """A transaction feed and the rules for loading its line items into the fact table."""

    client_source: str
    layout: Layout
    require_id: bool = True
    defaults: Mapping[str, str] = field(default_factory=DEFAULTS.copy, hash=False)
    added: tuple[AddedColumn, ...] = ()

    @property
    def file_format(self) -> str:
        return self.layout.file_format

    def widened(self, added_columns: tuple[AddedColumn, ...]) -> "TransactionFeed":
        """Return a copy of the feed that also reads `added_columns`."""
        fields = dict(self.layout.fields)
        item_fields = dict(self.layout.item_fields)
        for column in added_columns:
            path, separator = (
                (column.xml_path, "/")
                if self.file_format == "xml"
                else (column.json_path, ".")
            )
            if path.startswith(self.layout.items + separator):
                item_fields[column.name] = path.removeprefix(
                    self.layout.items + separator
                )
            elif path:
                fields[column.name] = path
        return replace(
            self,
            layout=replace(self.layout, fields=fields, item_fields=item_fields),
            added=added_columns,
        )


BUILT_IN_CLIENTS = ("A", "C")

# The seven CSV feeds, with columns in source file order.
PRODUCT_COLUMNS = (
    "sku",
    "product_name",
    "category",
    "unit_price",
    "currency",
    "is_active",
)
A_CUSTOMERS = CsvFeed(
    "client_a_customers",
    "CLIENT_A_CSV",
    (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "loyalty_tier",
        "signup_source",
        "is_active",
    ),
)
A_ORDERS = CsvFeed(
    "client_a_orders",
    "CLIENT_A_CSV",
    ("order_id", "customer_id", "order_date", "order_status", "channel"),
)
A_PRODUCTS = CsvFeed("client_a_products", "CLIENT_A_CSV", PRODUCT_COLUMNS)
C_CUSTOMERS = CsvFeed(
    "client_c_customers",
    "CLIENT_C_CSV",
    ("customer_id", "customer_name", "email", "segment", "is_active"),
)
C_ORDERS = CsvFeed(
    "client_c_orders",
    "CLIENT_C_CSV",
    ("order_id", "customer_id", "order_date", "order_status"),
)
C_PRODUCTS = CsvFeed("client_c_products", "CLIENT_C_CSV", PRODUCT_COLUMNS)
C_PAYMENTS = CsvFeed(
    "client_c_payments",
    "CLIENT_C_CSV",
    ("payment_id", "order_id", "payment_method", "amount", "currency", "status"),
)
CSV_FEEDS = (
    A_CUSTOMERS,
    A_ORDERS,
    A_PRODUCTS,
    C_CUSTOMERS,
    C_ORDERS,
    C_PRODUCTS,
    C_PAYMENTS,
)

A_TRANSACTIONS = TransactionFeed(
    "CLIENT_A_XML",
    Layout(
        "xml",
        root="SalesData",
        records="Transaction",
        fields={
            "transaction_id": "TransactionID",
            "order_id": "Order/OrderID",
            "order_date": "Order/OrderDate",
            "customer_key": "Order/Customer/CustomerID",
            "first_name": "Order/Customer/Name/FirstName",
            "last_name": "Order/Customer/Name/LastName",
            "email": "Order/Customer/Email",
            "payment_method": "Payment/Method",
            "total_amount": "Payment/Amount",
            "currency": "Payment/Amount/@currency",
        },
        items="Items/Item",
        item_fields={
            "sku": "SKU",
            "description": "Description",
            "quantity": "Quantity",
            "unit_price": "UnitPrice",
        },
    ),
)
C_TRANSACTIONS = TransactionFeed(
    "CLIENT_C_JSON",
    Layout(
        "json",
        records="transactions",
        fields={
            "transaction_id": "id",
            "order_id": "order.id",
            "order_date": "order.date",
            "customer_key": "order.customer.id",
            "customer_name": "order.customer.name",
            "email": "order.customer.email",
            "payment_method": "payment.method",
            "total_amount": "payment.total",
        },
        items="items",
        item_fields={
            "sku": "sku",
            "description": "description",
            "quantity": "qty",
            "unit_price": "price.amount",
            "currency": "price.currency",
        },
    ),
    require_id=False,
)
TRANSACTION_FEEDS = (A_TRANSACTIONS, C_TRANSACTIONS)


def transaction_feed(client_source: str) -> TransactionFeed:
    """Look up a transaction feed by its source tag."""
    feeds_by_source = {feed.client_source: feed for feed in TRANSACTION_FEEDS}
    if client_source not in feeds_by_source:
        raise ValueError(
            f"Unknown source {client_source!r}; expected one of {sorted(feeds_by_source)}."
        )
    return feeds_by_source[client_source]
