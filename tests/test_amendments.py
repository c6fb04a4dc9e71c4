"""End-to-end tests for catalog publishing, file routing, retractions and schema evolution."""

import gzip
from decimal import Decimal

import pytest

from feedloom.feeds import A_CUSTOMERS, A_TRANSACTIONS, C_CUSTOMERS, AddedColumn
from feedloom.model import FACT_LINE, FACT_TRANSACTIONS
from feedloom.plans import jobs
from feedloom.plans.routing import Route
from feedloom.storage.warehouse import Warehouse
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.deliveries import (
    at,
    csv_file,
    write_landing_file,
    json_file,
    json_record,
    write_landing_tables,
    xml_file,
    xml_record,
)
from tests.stops import Stopped, stop_at_write


def test_catalog_tables_return_current_rows_after_each_load_type(
    spark, tmp_path, awkward_dir, warehouse
):
    tables = awkward.tables()
    reader_session = spark.newSession()
    landing_dir = write_landing_tables(
        tmp_path / "landing", {**tables, "xml_files": tables["xml_files"][1::2]}
    )
    jobs.publish_catalog(spark, landing_dir, warehouse.root)
    write_landing_tables(tmp_path / "landing", {"xml_files": tables["xml_files"][::2]})

    for load_job in (
        jobs.medallion_incremental_load,
        jobs.reload_source,
        jobs.publish_catalog,
    ):
        result_df = load_job(spark, landing_dir, warehouse.root)
        fact_df = reader_session.sql("SELECT * FROM silver.fact_transactions")
        assert_matches_sql(
            fact_df.select(*FACT_TRANSACTIONS), awkward_dir, "fact_lines"
        )

    entries = {(row.table_name, row.column_name): row for row in result_df.collect()}
    row_counts = (
        run_reference_sql(awkward_dir, "medallion_full_load")
        .select("layer", "table_name", "n_rows")
        .fetchall()
    )
    assert len(entries) == 71 and {
        (row.layer, row.table_name, row.n_rows) for row in entries.values()
    } == set(row_counts)
    assert entries["dim_products", "unit_price"].data_type == "decimal(10,2)"
    assert entries["raw_transactions_json", "raw_data"].data_type is None


def test_catalog_tables_are_readable_when_empty_and_point_to_last_published_warehouse(
    spark, awkward_dir, warehouse
):
    previous_warehouse = Warehouse(spark)
    previous_warehouse.publish_names()
    warehouse.publish_names()
    jobs.dim_customers(spark, awkward_dir, previous_warehouse.root)
    assert [
        spark.table(".".join(name)).count() for name in warehouse.core_tables()
    ] == [0] * 12


def test_routing_uses_only_file_name_and_is_idempotent(spark, tmp_path, warehouse):
    *_, customers_csv = csv_file(A_CUSTOMERS, "", "2025-01-01", "A-1", "A-2", '"broken')
    # The last upload is deliberately truncated.
    uploads = {
        "Customer.csv.gz": gzip.compress(customers_csv.encode()),
        "customer.csv": b"",
        "xml/upload_1": b"",
    }
    uploads |= {
        "xml/1": xml_record().encode(),
        "json/cut.gz": gzip.compress(b"{}")[:-5],
    }
    tables = {
        "csv_files": [
            ("client_b/Order.csv", "no such feed", at("2025-01-01"), customers_csv)
        ],
        "xml_files": [
            xml_file(
                "1", "2024-01-01", xml_record(), xml_record(), xml_record(extra="&")
            )
        ],
        "json_files": [json_file("1", "2024-01-01", json_record(), None)],
        "plain_uploads": [
            (name, at("2025-01-01"), content) for name, content in uploads.items()
        ],
    }
    landing_dir = write_landing_tables(tmp_path / "landing", tables)
    expected = [
        ("csv_files", "client_b/Order.csv", "raw_client_c_orders", 2, 1),
        ("xml_files", "xml/1", "raw_transactions_xml", 2, 1),
        ("json_files", "json/1", "raw_transactions_json", 1, 0),
        ("plain_uploads", "Customer.csv.gz", "raw_client_a_customers", 2, 1),
        ("plain_uploads", "customer.csv", None, 0, 0),
        ("plain_uploads", "xml/upload_1", None, 0, 0),
        ("plain_uploads", "xml/1", "raw_transactions_xml", 1, 0),
        ("plain_uploads", "json/cut.gz", "raw_transactions_json", 0, 1),
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.route_landed_files(spark, landing_dir, warehouse.root), expected
        )


def test_routes_match_files_in_nested_directories(spark, tmp_path):
    *_, customers_csv = csv_file(C_CUSTOMERS, "", "2025-01-01", "C-1")
    for name in ("kunden.txt", "nord/kunden-2.txt.gz", "xml/other"):
        write_landing_file(tmp_path, name, customers_csv, compress=name.endswith(".gz"))

    routed_df = jobs.route_landed_files(
        spark, str(tmp_path), routes=[Route("*kunden*.txt", C_CUSTOMERS.table)]
    )

    expected = [("kunden.txt", 1), ("nord/kunden-2.txt.gz", 1), ("xml/other", 0)]
    assert_same_rows(routed_df.select("file_name", "n_loaded"), expected)
    with pytest.raises(ValueError, match="raw_stores"):
        jobs.route_landed_files(spark, str(tmp_path), routes=[Route("*", "raw_stores")])


@pytest.mark.parametrize("table", ["full-withdrawal", "CLIENT_A_XML"])
def test_retraction_falls_back_to_next_ranked_duplicate_and_survives_full_load(
    spark, tmp_path, warehouse, table
):
    files = [
        xml_file(
            str(n), "2024-01-01", xml_record(total=n), xml_record(f"only-{n}", total=n)
        )
        for n in (1, 2, 3)
    ]
    landing_dir = write_landing_tables(tmp_path / "landing", {"xml_files": files})
    jobs.retract_deliveries(spark, landing_dir, warehouse.root, files=["xml/3"])
    with stop_at_write(table), pytest.raises(Stopped):
        jobs.retract_deliveries(spark, warehouse.root, files=["xml/2"])

    fact_df = jobs.retract_deliveries(spark, warehouse.root, files=["xml/2"])

    lines_df = fact_df.select("transaction_id", "total_amount", "replaced")
    assert_same_rows(lines_df, [("T-1", 1, True), ("only-1", 1, False)])
    jobs.medallion_full_load(spark, landing_dir, warehouse.root)
    assert_same_rows(
        warehouse.fact.read().select(*FACT_LINE), fact_df.select(*FACT_LINE)
    )
    assert_same_rows(
        warehouse.raw_transactions("xml").read().select("file_name"), [("xml/1",)] * 2
    )
    with pytest.raises(ValueError, match="Name the senders"):
        jobs.retract_deliveries(spark, warehouse.root)


def test_promoted_columns_are_added_atomically_and_populated_by_later_loads(
    spark, tmp_path, warehouse
):
    def make_shipping_tables(name: str, method: str) -> dict:
        record = xml_record(
            name, extra=f"<Shipping><Method>{method}</Method></Shipping>"
        )
        return {"xml_files": [xml_file(name, "2024-01-01", record)]}

    fee_file = json_file(
        "1", "2024-01-01", {**json_record("3"), "payment": {"fee": "-1.005"}}
    )
    landing_dir = write_landing_tables(
        tmp_path / "landing",
        {**make_shipping_tables("1", "Air"), "json_files": [fee_file]},
    )
    with stop_at_write("fact_columns"), pytest.raises(Stopped):
        jobs.promote_drifted_fields(spark, landing_dir, warehouse.root)
    assert "fee_amount" not in warehouse.fact.read().columns

    jobs.promote_drifted_fields(spark, warehouse.root)
    jobs.medallion_incremental_load(
        spark,
        write_landing_tables(tmp_path / "landing", make_shipping_tables("2", "Sea")),
        warehouse.root,
    )

    version = warehouse.fact.part(A_TRANSACTIONS.client_source).version()
    for fact_df in (
        jobs.promote_drifted_fields(spark, warehouse.root),
        spark.table("silver.fact_transactions"),
    ):
        promoted_df = fact_df.select("transaction_id", "shipping_method", "fee_amount")
        assert_same_rows(
            promoted_df,
            [("1", "Air", None), ("2", "Sea", None), ("3", None, Decimal("1.01"))],
        )
    assert warehouse.fact.part(A_TRANSACTIONS.client_source).version() == version
    for column in (
        AddedColumn("sku", "string"),
        AddedColumn("fee_amount", "string"),
        AddedColumn("x", "map"),
    ):
        with pytest.raises(ValueError, match=column.name):
            jobs.promote_drifted_fields(spark, warehouse.root, columns=[column])


def test_flattened_items_keep_their_root_attributes_and_raw_values(spark, tmp_path):
    roots = [
        "",
        "<SalesData client=' A &amp; B ' generatedAt=''>",
        "<!-- <SalesData client='no'> -->",
        "<SalesData/>",
    ]
    xml_row = (
        "xml/1",
        1,
        at("2024-01-01"),
        "".join(root + xml_record() for root in roots),
    )
    items = '[{"sku": " ", "qty": 2.0, "price": {"amount": 1.5e8}}, {"sku": [1], "qty": true, "price": 0e0}]'
    json_row = (
        "json/1",
        1,
        at("2024-01-01"),
        f'{{"client": "C", "transactions": [{{"items": {items}}}]}}',
    )

    flattened_df = jobs.flatten_deliveries(
        spark,
        write_landing_tables(
            tmp_path, {"xml_files": [xml_row], "json_files": [json_row]}
        ),
    )

    expected_xml = [
        (client, None, "S-1", "1", "10.00") for client in (None, "A & B", "A & B", None)
    ]
    expected_json = [
        ("C", None, " ", "2", "150000000"),
        ("C", None, None, "true", None),
    ]
    assert_same_rows(
        flattened_df.select("client", "exported_at", "sku", "quantity", "unit_price"),
        expected_xml + expected_json,
    )
