"""Tests for onboarding a synthetic third client whose file layouts differ from the two built-in clients."""

import datetime
from decimal import Decimal

import pytest

from feedloom.errors import MappingError
from feedloom.model import FACT_LINE, string_columns
from feedloom.plans import jobs, onboarding
from tests.compare import assert_same_rows, to_multiset, run_reference_sql
from tests.deliveries import write_landing_file

MAPPING = """
client = "NORD"

[[feeds]]
table = "dim_customers"
folder = "json/nord/kunden"
null_tokens = ["n/a"]
defaults = { customer_segment = "basis" }
fields = { customer_key = "nr", customer_name = "person.name", email = "person.mail", is_active = "aktiv" }

[[feeds]]
table = "dim_products"
folder = "xml/nord/artikel"
records = "Artikel"
defaults = { currency = "EUR" }
fields = { sku = "@nr", product_name = "Name", unit_price = "Preis" }

[[feeds]]
table = "fact_transactions"
folder = "csv/nord"
header_line = 1
defaults = { currency = "EUR", transaction_status = "BOOKED" }
fields = { transaction_id = "Bon", order_date = "Tag", total_amount = "Summe" }
item_fields = { sku = "Artikel", quantity = "Menge" }
"""
FILES = {
    "json/nord/kunden/1.json": (
        '[{"nr": 1, "person": {"name": "Ida Moe", "mail": "n/a"}, "aktiv": true}, {"nr": "A-1"}, 5]'
    ),
    "xml/nord/artikel/1.xml": '<Artikel nr="N1"><Name>Krug</Name><Preis>-4.5</Preis></Artikel><Artikel nr="N2"/>',
    "csv/nord/1.csv": 'ARTIKEL,Menge,Bon,Summe,Tag\nN1,1,B1,4.5,2024-05-01\nN1,-2,B1,9,2024-05-01\nN1,1,,1,\n"N1,1',
}


def test_onboarding_is_idempotent_and_preserves_existing_clients(
    spark, tmp_path, awkward_dir, warehouse
):
    for name, content in FILES.items():
        write_landing_file(tmp_path / "landing", name, content)
    write_landing_file(tmp_path, "nord.toml", MAPPING)
    existing_customers = to_multiset(
        jobs.dim_customers(spark, awkward_dir, warehouse.root)
    )

    for _ in range(2):
        report_df = jobs.onboard_client_feed(
            spark,
            str(tmp_path / "landing"),
            warehouse.root,
            str(tmp_path / "nord.toml"),
        )

    customer = ("1", "Ida", "Moe", None, "BASIS", True, "CLIENT_NORD_JSON")
    assert_same_rows(warehouse.dim_customers.read(), [*existing_customers, customer])
    products = [
        ("N1", "Krug", None, Decimal("4.5"), "EUR"),
        ("N2", None, None, None, "EUR"),
    ]
    assert_same_rows(warehouse.dim_products.read().drop("client_source"), products)
    keys = ("B1", "UNKNOWN_ORD", "UNKNOWN_CUST", "N1")
    fact_line = (
        *keys,
        datetime.date(2024, 5, 1),
        2,
        None,
        9,
        "EUR",
        "UNKNOWN",
        "BOOKED",
    )
    assert_same_rows(
        warehouse.fact.read().select(*FACT_LINE), [(*fact_line, "CLIENT_NORD_CSV")]
    )
    counts = [
        ("dim_customers", 1, 2, 1, 1),
        ("dim_products", 1, 2, 0, 2),
        ("fact_transactions", 1, 3, 1, 1),
    ]
    assert_same_rows(report_df.drop("client_source"), counts)

    def read_table(name: str, *columns: str):
        return warehouse.table(name, string_columns(*columns)).read()

    assert_same_rows(
        read_table("control/onboarding/NORD/taken_keys", "key", "held_by"),
        [("A-1", "CLIENT_A_CSV")],
    )
    rejects_df = read_table("control/onboarding/NORD/rejects", "reason", "raw_text")
    assert_same_rows(rejects_df, [("not_an_object", None), ("bad_quote", '"N1,1')])
    assert_same_rows(
        read_table("bronze/raw_client_nord_csv_fact_transactions", "content"),
        [(FILES["csv/nord/1.csv"],)],
    )

    jobs.medallion_full_load(spark, awkward_dir, warehouse.root)
    assert customer in to_multiset(warehouse.dim_customers.read())
    assert (
        warehouse.dim_products.read().where("client_source = 'CLIENT_NORD_XML'").count()
        == 2
    )
    assert warehouse.fact.read().where("client_source = 'CLIENT_NORD_CSV'").count() == 1


def test_example_mapping_matches_builtin_xml_feed(spark, sample_dir, warehouse):
    with pytest.raises(MappingError, match="own mapping"):
        jobs.onboard_client_feed(spark, sample_dir, warehouse.root)

    report_df = jobs.onboard_client_feed(
        spark, sample_dir, warehouse.root, onboarding.EXAMPLE_MAPPING
    )

    assert [row.n_rows > 0 for row in report_df.collect()] == [True] * 4
    compared_columns = [
        name for name in FACT_LINE if name not in ("currency", "client_source")
    ]
    expected = (
        run_reference_sql(sample_dir, "fact_from_xml")
        .select(*compared_columns)
        .fetchall()
    )
    assert_same_rows(
        warehouse.fact.part("CLIENT_PARTNER_XML").read().select(*compared_columns),
        expected,
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ('"NORD"', '"../nord"', "capital letters"),
        ('"NORD"', '"A"', "already"),
        ('"dim_products"', '"dim_stores"', "needs a `table`"),
        ("product_name =", "colour =", "cannot take .'colour'"),
        ('sku = "@nr", ', "", "must map the key sku"),
        ('records = "Artikel"', "", "record tag"),
        ("header_line", "header_row", "header_row"),
    ],
)
def test_invalid_mapping_raises_descriptive_error(tmp_path, old, new, complaint):
    write_landing_file(tmp_path, "faulty.toml", MAPPING.replace(old, new))
    with pytest.raises(MappingError, match=complaint):
        onboarding.read_mapping(str(tmp_path / "faulty.toml"))
