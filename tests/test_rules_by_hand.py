"""Test data quality checks and reports against hand-computed results, covering each verdict and boundary condition."""

import datetime
from decimal import Decimal

import pytest

from feedloom.catalog import JOBS
from feedloom.feeds import (
    A_CUSTOMERS,
    A_ORDERS,
    A_PRODUCTS,
    C_CUSTOMERS,
    C_ORDERS,
    C_PAYMENTS,
    C_PRODUCTS,
)
from tests.compare import assert_same_rows
from tests.deliveries import (
    at,
    csv_file,
    json_file,
    json_record,
    write_landing_tables,
    raw_rows,
    xml_file,
    xml_record,
)

day = datetime.date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends landing data, runs a job on all data landed so far, and selects output columns."""

    def land_and_run(name: str, columns: str, *tables: dict):
        return JOBS[name](
            spark, write_landing_tables(tmp_path, merge_tables(*tables))
        ).selectExpr(*columns.split())

    return land_and_run


def merge_tables(*tables: dict) -> dict:
    return {
        name: [row for table in tables for row in table.get(name, ())]
        for table in tables
        for name in table
    }


def make_xml_tables(
    *records: str, name: str = "1", landed_at: str = "2024-03-02", sender: int = 1
) -> dict:
    return {"xml_files": [xml_file(name, landed_at, *records, sender=sender)]}


def documents(*records: object) -> dict:
    return {"json_files": [json_file("1", "2024-03-02", *records)]}


def rows(feed, *values: tuple, landed_at: str = "2024-01-01") -> dict:
    padded = ((*row, *[None] * (len(feed.columns) - len(row))) for row in values)
    return {feed.table: raw_rows(landed_at, landed_at, *padded)}


def make_payment(
    name: str,
    order: str | None,
    amount: str,
    status: str = "SETTLED",
    currency: str = "USD",
) -> tuple:
    return name, order, "Card", amount, currency, status


def test_reconcile_orders(run):
    statuses = {"none": "COMPLETED", "open": "pending", "blank": None}
    statuses |= dict.fromkeys(["who", "when", "ok"], "completed")
    orders = rows(
        A_ORDERS,
        *(
            (order_id, "A-1", "2024-03-01", status)
            for order_id, status in statuses.items()
        ),
    )
    sales = make_xml_tables(
        *(
            xml_record(order_id, order=order_id)
            for order_id in ("stray", "open", "blank", "ok")
        ),
        xml_record("1", order="who", customer="A-2", date="2024-03-02"),
        xml_record("2", order="when", date="2024-03-02"),
        xml_record("3", order="ok", customer=None, date=None),
        xml_record("4", order=None),
    )
    expected = [
        *(
            ("A", "stray", 1, "no_order"),
            ("C", "ok", 1, "no_order"),
            ("A", "none", 0, "no_transaction"),
        ),
        *(
            ("A", "open", 1, "not_completed"),
            ("A", "blank", 1, "not_completed"),
            ("A", "who", 1, "customer_mismatch"),
        ),
        *(("A", "when", 1, "date_mismatch"), ("A", "ok", 2, "matched")),
    ]
    sales |= documents(json_record(order="ok"))
    assert_same_rows(
        run(
            "reconcile_orders", "client order_id n_transactions verdict", orders, sales
        ),
        expected,
    )


def test_reconcile_payments(run):
    sales = documents(
        *(
            json_record(name, order=name)
            for name in ("failed", "halves", "short", "over", "euro")
        )
    )
    payments = rows(
        C_PAYMENTS,
        *(
            make_payment("1", "failed", "10", "FAILED"),
            make_payment("2", "halves", "5"),
            make_payment("3", "halves", "-5"),
        ),
        *(
            make_payment("4", "halves", "-4", "REFUNDED"),
            make_payment("5", "short", "9.99"),
            make_payment("6", "over", "10.005"),
        ),
        *(
            make_payment("7", "euro", "10", currency="EUR"),
            make_payment("8", None, "10"),
        ),
    )
    expected = [
        *(
            ("failed", 0, 10, "unpaid"),
            ("halves", 4, 0, "paid"),
            ("short", 0, Decimal("0.01"), "underpaid"),
        ),
        *(
            ("over", 0, Decimal("-0.01"), "overpaid"),
            ("euro", 0, 10, "unpaid"),
            ("euro", 0, -10, "unbilled"),
        ),
    ]
    assert_same_rows(
        run("reconcile_payments", "order_id refunded balance verdict", sales, payments),
        expected,
    )
    expected_outcomes = [("USD", 7, Decimal("36.00"), 1 / 6), ("EUR", 1, 10, 0.0)]
    assert_same_rows(
        run("payment_outcomes", "currency n_payments net failure_rate"),
        expected_outcomes,
    )


def test_double_charges(run):
    initial = rows(
        C_PAYMENTS,
        make_payment("b", "O", "5"),
        make_payment("a", "O", "5"),
        make_payment("x", "O", "5", "FAILED"),
    )
    non_duplicates = (
        make_payment("y", "O", "6"),
        make_payment("z", None, "5"),
        make_payment("zz", None, "5"),
    )
    unrelated = rows(C_PAYMENTS, *non_duplicates, landed_at="2024-01-02")
    at_cutoff = rows(
        C_PAYMENTS,
        make_payment("c", "O", "5"),
        make_payment("a", "O", "5"),
        landed_at="2024-01-04",
    )
    after_cutoff = rows(
        C_PAYMENTS, make_payment("d", "O", "5"), landed_at="2024-01-07T00:00:00.000001"
    )
    result_df = run(
        "double_charges",
        "payment_id previous_payment_id gap_seconds",
        initial,
        unrelated,
        at_cutoff,
        after_cutoff,
    )
    assert_same_rows(result_df, [("b", "a", 0), ("c", "b", 72 * 3600)])


def test_late_arrivals(run):
    dates = [
        "2024-03-21",
        "2024-03-20",
        "2024-03-18",
        "2024-03-13",
        "2024-03-12",
        "2024-04-01",
        None,
    ]
    initial = make_xml_tables(
        *(xml_record(str(i), date=date) for i, date in enumerate(dates)),
        landed_at="2024-03-20T23:59",
    )
    resent = make_xml_tables(
        xml_record("1", date="2024-03-01"),
        xml_record("6"),
        name="0",
        landed_at="2024-06-01",
    )
    lags_df = run(
        "late_arrivals",
        "order_month n_transactions n_future n_late median_lag p95_lag max_lag",
        initial,
        resent,
    )
    assert_same_rows(
        lags_df,
        [
            (day("2024-03-01"), 5, 1, 1, 2, 8, 8),
            (day("2024-04-01"), 1, 1, 0, None, None, None),
        ],
    )


def test_repair_counts(run):
    sales = make_xml_tables(
        xml_record("1", [("S", "-1", "2")], total="-2", order=None),
        xml_record("1", [("S", "1", "-2")], total="1", date=None),
        xml_record("2", [("S", "-0.4", "2")], order="UNKNOWN_ORD", currency=None),
    )
    customers = rows(
        A_CUSTOMERS,
        ("1", "A", "B", "a@b", "standard", None, "maybe"),
        ("2", "A", "B", " ", None),
    )
    products = rows(
        A_PRODUCTS, ("1", "Mug", None, "-1"), ("2", "Mug", None, "1,5"), ("3", "Mug")
    )
    counts_df = run(
        "repair_counts", "rule n_repaired n_rows", sales, customers, products
    )
    two_row_rules = (
        "negative_quantity",
        "negative_total",
        "default_order",
        "default_currency",
    )
    two_row_rules += ("invalid_email", "invalid_boolean", "default_segment")
    expected = [
        *((rule, 1, 2) for rule in two_row_rules),
        ("negative_price", 1, 3),
        ("invalid_price", 1, 3),
    ]
    expected_no_repairs = [
        (rule, 0, 2)
        for rule in (
            "negative_price",
            "default_customer",
            "default_date",
            "default_method",
        )
    ]
    assert_same_rows(counts_df, expected + expected_no_repairs)


def test_customer_history_and_conflicts(run):
    tiers_by_month = {
        "01": ["silver", "gold"],
        "02": ["GOLD <-- checked"],
        "03": ["silver"],
        "04": ["gold"],
    }
    batches = (
        rows(
            A_CUSTOMERS,
            *(("1", "A", "B", None, tier) for tier in tiers),
            landed_at=f"2024-{month}-01",
        )
        for month, tiers in tiers_by_month.items()
    )
    history_df = run(
        "customer_history",
        "version_num customer_segment valid_from valid_to is_current",
        *batches,
    )
    expected = [
        (1, "GOLD", at("2024-01-01"), at("2024-03-01"), False),
        (2, "SILVER", at("2024-03-01"), at("2024-04-01"), False),
        (3, "GOLD", at("2024-04-01"), None, True),
    ]
    assert_same_rows(history_df, expected)
    products = rows(
        A_PRODUCTS, ("S", "Mug", None, "1"), ("S", " Mug", None, "-1"), ("T", "Mug")
    )
    conflicts_df = run(
        "key_conflicts", "business_key n_rows n_variants differing_columns", products
    )
    assert_same_rows(conflicts_df, [("1", 5, 2, "customer_segment"), ("S", 2, 1, "")])


def test_price_history_and_asof_variance(run):
    prices = {
        "03-01T23:00": ("10", "USD"),
        "03-02": ("-10", "USD"),
        "03-03": ("12", "USD"),
        "03-05": ("12", "EUR"),
    }
    batches = (
        rows(A_PRODUCTS, ("S", "Mug", None, *price), landed_at=f"2024-{time}")
        for time, price in prices.items()
    )
    history_df = run(
        "product_price_history", "unit_price day(valid_to) price_change", *batches
    )
    assert_same_rows(history_df, [(10, 3, None), (12, 5, 2), (12, None, None)])

    cases = {
        "no_list_price": ("2024-02-29", "10", None),
        "at_list": ("2024-03-01", "10", 0),
        "above_list": ("2024-03-02", "11", 1),
        "below_list": ("2024-03-03", "11", -1),
        "no_price": ("2024-03-04", None, None),
        "other_currency": ("2024-03-05", None, None),
    }
    sales = make_xml_tables(
        *(
            xml_record(name, [("S", "1", price)], date=date)
            for name, (date, price, _) in cases.items()
        )
    )
    expected = [(name, name, variance) for name, (*_, variance) in cases.items()]
    assert_same_rows(
        run("price_variance_asof", "transaction_id verdict variance", sales), expected
    )


def test_transaction_id_gaps(run):
    sales = make_xml_tables(
        *(
            xml_record(txn_id, items=())
            for txn_id in ("T-003", "X4", "T-4", "6", "T-10", "T-7x", "1" * 19, None)
        )
    )
    assert_same_rows(
        run("transaction_id_gaps", "gap_start gap_end n_missing", sales),
        [(5, 5, 1), (7, 9, 3)],
    )


def test_duplicate_transactions_and_files(run):
    records = (
        xml_record("same", total="5"),
        xml_record("same", total="-5", extra="<Note/>"),
        xml_record("differs"),
    )
    files = (
        make_xml_tables(*records, name="b"),
        make_xml_tables(
            *records, "  ", name="a", landed_at="2024-03-02T00:00:01.9", sender=2
        ),
        make_xml_tables(
            xml_record("differs", total=None), xml_record("once"), name="c"
        ),
    )
    duplicates_df = run(
        "duplicate_transactions",
        "transaction_id n_copies n_files min_total conflicting",
        *files,
    )
    assert_same_rows(
        duplicates_df, [("same", 4, 2, 5, False), ("differs", 3, 3, 10, True)]
    )
    duplicate_files_df = run(
        "duplicate_files", "file_name original_file_name delay_seconds same_sender"
    )
    assert_same_rows(duplicate_files_df, [("xml/a", "xml/b", 1, False)])


def test_line_item_audit_load_balance_and_sender_scorecard(run):
    items = [("S", "1", "1"), ("S", "-2.5", "1"), ("T", "1", "1")]
    sales = make_xml_tables(
        xml_record("1", items),
        xml_record(None),
        xml_record("2", ()),
        xml_record(extra="&"),
    )
    audit_df = run(
        "line_item_audit",
        "record_pos item_pos signed_quantity outcome",
        sales,
        make_xml_tables(name="2", sender=2),
    )
    assert_same_rows(
        audit_df,
        [
            (1, 1, 1, "kept"),
            (1, 2, -3, "duplicate"),
            (1, 3, 1, "kept"),
            (2, 1, 1, "no_id"),
        ],
    )
    balance_df = run(
        "load_balance",
        "n_records n_unreadable n_itemless n_items n_no_id n_duplicate n_kept",
    )
    assert_same_rows(balance_df, [(3, 1, 1, 4, 1, 1, 2), (0,) * 7])
    scorecard_df = run(
        "sender_scorecard",
        "sender_id n_faulty fault_rate fault_rank longest_silence_seconds",
    )
    assert_same_rows(scorecard_df, [(1, 2, 2 / 3, 1, None), (2, 0, None, None, None)])


def test_validate_fact_types(run):
    valid = xml_record(
        items=[("S", "-0.5", "99999999.994")], date="2024-02-29", total=""
    )
    invalid = xml_record(
        None,
        [("S", "1e19", "99999999.995")],
        "12,50",
        date="2023-02-29",
        currency="EURO",
    )
    expected = [
        (0, "order_date", "bad_date"),
        (0, "total_amount", "not_a_number"),
        (0, "currency", "too_long"),
    ]
    expected += [(1, "quantity", "overflow"), (1, "unit_price", "overflow")]
    assert_same_rows(
        run(
            "validate_fact_types",
            "item_pos column_name reason",
            make_xml_tables(valid, invalid),
        ),
        expected,
    )


def test_csv_header_drift(run):
    headers = {
        "no_header": "",
        "exact": " ORDER_ID,customer_id,order_date,order_status",
        "extended": "order_id,customer_id,order_date,order_status,note",
        "incomplete": "order_id,order_date,note",
        "reordered": "customer_id,order_id,order_date,order_status",
    }
    files = [
        csv_file(C_ORDERS, name, "2025-01-01", "1,2,3,4", '"x', header=header)
        for name, header in headers.items()
    ]
    result_df = run(
        "csv_header_drift",
        "verdict missing_columns extra_columns n_rows n_short n_long",
        {"csv_files": files},
    )
    expected = [
        *(
            ("no_header", ",".join(C_ORDERS.columns), "", 1, 0, 1),
            ("exact", "", "", 1, 0, 0),
        ),
        *(
            ("extended", "", "note", 1, 1, 0),
            ("incomplete", "customer_id,order_status", "note", 1, 0, 1),
        ),
        ("reordered", "", "", 1, 0, 0),
    ]
    assert_same_rows(result_df, expected)


def test_orphan_keys_and_fact_field_recovery(run):
    reference_tables = (
        rows(A_CUSTOMERS, ("A-1",)),
        rows(A_PRODUCTS, ("S-1", " BLUE MUG")),
        rows(C_PRODUCTS, ("S-2", "Blue Mug")),
        rows(A_ORDERS, ("O-1", "A-9", "2024-02-02")),
        rows(C_PAYMENTS, make_payment("P", "O-1", "1")),
    )
    sales = make_xml_tables(
        xml_record("1", [("s-1", "1", "1")], order="O-2", customer="a-1"),
        xml_record("2", [(None, "1", "1")], date="x", customer=None),
    )
    expected = [
        ("fact_customer", "a-1"),
        ("fact_product", "s-1"),
        ("fact_order", "O-2"),
    ]
    expected += [("order_customer", "A-9"), ("payment_order", "O-1")]
    assert_same_rows(
        run("orphan_keys", "relation missing_key", sales, *reference_tables), expected
    )
    recovered_df = run(
        "recover_fact_fields",
        "transaction_id recovered_date recovered_customer_key recovered_sku",
    )
    assert_same_rows(recovered_df, [("2", day("2024-02-02"), "A-9", "S-1")])


def test_totals_revenue_and_customers(run):
    sales = make_xml_tables(
        xml_record("balanced", [("S", "2", "3"), ("T", "1", "4")], date="2024-01-31"),
        xml_record("over", [("S", "1", "9")], date="2024-02-06"),
        xml_record(
            "under", [("T", "1", "11")], total="5", date="2024-02-07", customer="A-2"
        ),
        xml_record(
            "unknown", [("S", None, "1")], total="15", date="2025-01-01", customer="A-2"
        ),
    )
    expected_differences = [
        ("balanced", 0),
        ("over", 1),
        ("under", -6),
        ("unknown", None),
    ]
    assert_same_rows(
        run("transaction_totals", "status difference", sales), expected_differences
    )
    revenue_df = run("daily_revenue", "day(order_date) revenue revenue_7d")
    assert_same_rows(revenue_df, [(31, 10, 10), (6, 9, 19), (7, 11, 20), (1, 0, 0)])
    customer_value_df = run(
        "customer_value", "customer_key spend recency_days spend_rank"
    )
    assert_same_rows(customer_value_df, [("A-1", 20, 329, 1), ("A-2", 20, 328, 1)])
    assert_same_rows(
        run("cohort_retention", "month(cohort_month) months_since"),
        [(1, 0), (1, 1), (2, 0), (2, 11)],
    )
    top_products_df = run("top_products", "month(order_month) place sku share")
    assert_same_rows(
        top_products_df,
        [(1, 1, "S", 0.6), (1, 2, "T", 0.4), (2, 1, "T", 0.55), (2, 2, "S", 0.45)],
    )


def test_month_end_restatement(run):
    on_time = make_xml_tables(
        xml_record("moved"), xml_record("stays"), landed_at="2024-03-31T23:59:59"
    )
    redated_record = xml_record("moved", total="11", date="2024-04-01")
    late = make_xml_tables(
        redated_record,
        xml_record("new", [("S", "1", "3")]),
        name="2",
        landed_at="2024-04-01",
    )
    result_df = run(
        "month_end_restatement",
        "month(order_month) closed_revenue final_revenue restatement",
        on_time,
        late,
    )
    assert_same_rows(result_df, [(3, 20, 13, -7), (4, 10, 10, 0)])


def test_settlement_groups_and_customer_identity_clusters(run):
    edges = [
        ("T-2", "O-1"),
        ("T-1", "O-1"),
        ("T-1", "O-2"),
        ("O-1", "O-3"),
        ("T-4", None),
        ("T-5", None),
    ]
    sales = make_xml_tables(
        *(xml_record(txn_id, order=order_id) for txn_id, order_id in edges)
    )
    groups_df = run(
        "settlement_groups", "transaction_id group_id n_orders tangled", sales
    )
    singletons = [
        ("O-1", "O-1", 1, False),
        ("T-4", "T-4", 0, False),
        ("T-5", "T-5", 0, False),
    ]
    assert_same_rows(
        groups_df, [("T-1", "T-1", 2, True), ("T-2", "T-1", 2, True), *singletons]
    )

    emails = [
        ("2", "a@x.example"),
        ("2", "b@x.example"),
        ("3", "B@x.example"),
        ("4", None),
    ]
    a_customers = rows(A_CUSTOMERS, *((key, "", "", email) for key, email in emails))
    c_customers = rows(C_CUSTOMERS, ("1", "Bo", "a@x.example"))
    clusters_df = run(
        "customer_identity_clusters",
        "customer_key cluster_key n_emails cross_client",
        a_customers,
        c_customers,
    )
    assert_same_rows(
        clusters_df, [*((key, "1", 2, True) for key in "123"), ("4", "4", 0, False)]
    )


def test_raw_orders_are_profiled_and_conformed(run):
    initial = rows(
        A_ORDERS,
        ("1", "A", "2024-01-01", "pending", "Web"),
        ("----- END",),
        ("2", " ", "1/2/24"),
    )
    latest = rows(
        A_ORDERS,
        (" 1", None, None, "completed", "Mobile App <-- a <-- b"),
        landed_at="2024-02-01",
    )
    orders_df = run(
        "silver_orders",
        "order_id customer_key order_date order_status channel n_deliveries",
        initial,
        latest,
    )
    expected = [("1", "UNKNOWN_CUST", day("1900-01-01"), "COMPLETED", "Mobile App", 2)]
    assert_same_rows(orders_df, [*expected, ("2", "UNKNOWN_CUST", None, None, None, 1)])
    assert_same_rows(
        run("extract_annotations", "column_name clean_value note"),
        [("channel", "Mobile App", "a <-- b")],
    )
    profile_df = run(
        "bronze_profile", "column_name n_null n_blank n_padded n_distinct top_value"
    ).where("n_distinct > 0")
    expected = [("order_id", 0, 0, 1, 4, " 1"), ("customer_id", 2, 1, 0, 2, " ")]
    assert_same_rows(profile_df.where("column_name LIKE '%id'"), expected)
