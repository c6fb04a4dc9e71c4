"""Edge-case data for a small landing area. All values are synthetic, and many are deliberately malformed."""

import gzip

from feedloom.feeds import (
    A_CUSTOMERS,
    A_ORDERS,
    A_PRODUCTS,
    C_CUSTOMERS,
    C_ORDERS,
    C_PAYMENTS,
    C_PRODUCTS,
)
from tests.deliveries import (
    Tables,
    at,
    wrap_in_banners,
    csv_file,
    json_file,
    json_record,
    raw_rows,
    xml_file,
    xml_record,
)

_BASKET_ITEMS = [(f"B-{index}", 1, 2) for index in range(5)]
_LONG_NAME = "one two three four five six seven eight nine"


def _xml_files() -> list[tuple]:
    duplicate_record = xml_record("T-010", _BASKET_ITEMS)
    return [
        xml_file(
            "b.xml",
            "2024-03-02 10:00",
            xml_record(
                "T-001",
                [
                    ("007", "-2.5", "1.005"),
                    ("007", "9", "9"),
                    (None, "x", "12,50"),
                    ("", "1", "1"),
                ],
                "-20",
            ),
            xml_record(None),
            xml_record("  ", order=None),
            xml_record(
                "T-002", [], total="99999999.995", date="2024-02-30", currency="Dollars"
            ),
            xml_record(
                " T-005\t", order="", customer=None, date="", currency=None, total=None
            ),
            xml_record(
                "T-006",
                [("a&amp;b&#233;", "99999999999999999999", "<![CDATA[3.5]]>")],
                date="1.3.2024",
                currency=" eur ",
            ),
            xml_record(
                "T-007",
                extra="<Audit k='1'><TransactionID>X</TransactionID><N>007</N><N/></Audit><payment>no</payment>",
            ),
            f"<!-- {xml_record('T-900')} -->",
            xml_record("T-901", customer="a & b"),
            xml_record("T-902").replace("</Order>", "</Ordr>"),
            xml_record("T-903").removesuffix("</Transaction>"),
            xml_record("T-008", order="O-2")
            .replace("<Transaction>", '<Transaction rev="2">')
            .replace("SKU>", "sku>"),
            xml_record("T-009", order="O-2", currency="GBP").replace(
                "currency", "Currency"
            ),
            "<Transaction/>",
        ),
        xml_file(
            "a.XML",
            "2024-04-01 10:00",
            xml_record("T-001", [("007", "4", "5")], "20.00", "O-2", "2024-03-05"),
        ),
        xml_file(
            "c.txt",
            "2024-10-05 00:00",
            xml_record("T-001", [("007", "5", "5"), ("S-2", "1", "1")], "26", "O-3"),
        ),
        xml_file(
            "d.xml",
            "2024-12-01 00:00",
            xml_record("T-011", _BASKET_ITEMS),
            xml_record("T-012", _BASKET_ITEMS, date="2025-02-01"),
        ),
        ("xml/e.xml", 3, at("2024-07-01 00:00"), duplicate_record),
        (
            "xml/f.xml",
            3,
            at("2024-07-01 00:00"),
            wrap_in_banners("  ", *duplicate_record.split("\n"), line_end="\r\n"),
        ),
        ("xml/g.xml", 4, at("2024-07-31 00:00:00.000001"), duplicate_record + "\n"),
        (
            "xml/cut.xml",
            5,
            at("2024-05-01 00:00"),
            "</SalesData>\r<!-- open\n"
            + xml_record("T-020")
            + duplicate_record[:60]
            + " \n",
        ),
        ("xml/empty.xml", 6, at("2024-05-01 00:00"), ""),
        ("xml/frame.xml", 6, at("2024-05-03 00:00:01.5"), wrap_in_banners("")),
    ]


def _json_files() -> list[tuple]:
    invalid = [
        "",
        "{} {}",
        '{"a": 1, "a": 2}',
        '{"transactions": [{"id": "T',
        "[1,]",
        "1], [2",
        "NaN",
    ]
    valid_but_empty = [
        "null",
        "[]",
        '{"client": 5, "transactions": {"id": "T-1"}}',
        '{"Transactions": [{}]}',
    ]
    zero_record_payloads = invalid + valid_but_empty
    return [
        json_file(
            "b.json",
            "2024-03-09 08:00",
            json_record(
                "T-001",
                [("S-1", -2.5, "12345678.125"), ("", "3", "$4"), (None, None, None)],
                "-7.005",
            ),
            None,
            "text",
            json_record(None, total=1),
            json_record(
                None, total=2, order=None, customer=None, date=None, currency=None
            ),
            json_record("", order="", customer="", date="", currency=""),
            json_record(
                17, date="2024-3-1", currency="euros", total=250000000, customer="ghost"
            ),
            json_record("T-1234567890123456789", order="O-2", date="2024-03-02"),
            {**json_record("T-030"), "items": {"sku": "S-1"}},
            {
                **json_record("T-031"),
                "items": None,
                "link": 'https://shop.example/"a"//b\\',
            },
            {
                "id": "T-032",
                "order": "none",
                "items": [5, None, {"sku": 42, "price": 3}],
                "payment": {"Total": 1},
            },
            {"tags": [[1, True], {"deep": None}]},
        ),
        json_file(
            "a.json",
            "2024-04-08 08:00",
            json_record("T-001", [("S-1", 1, 3)], None),
            json_record("T-040", order="O-4"),
        ),
        json_file(
            "c.json",
            "2024-11-02 08:00",
            json_record(
                "T-040", [("S-1", 3, 4)], 12, "O-4", "2024-04-01", currency="EUR"
            ),
        ),
        *(
            (f"json/odd-{index}.txt", 7, at("2024-08-01"), text)
            for index, text in enumerate(zero_record_payloads)
        ),
    ]


def _csv_files() -> list[tuple]:
    return [
        csv_file(
            A_CUSTOMERS,
            "1.csv",
            "2025-01-02",
            "A-9,Loses,To,the@earlier.example,GOLD,Web,true",
            'A-1,"Ana ""N""","Vidal, Jr.",ana@shop.example,UNKNOWN,Web,off <-- moved',
            "   ",
            'A-7,5" tall,Unknown,"NULL","",null',
            'A-8,"never closed,x',
            'A-8,"closed"late,x',
            "-5,back\\slash,b,c,d,e,1,extra,fields",
            ",,,",
        ),
        csv_file(
            C_CUSTOMERS,
            "1.csv",
            "2025-01-02",
            "C-1,Bo Lind,bo@shop.example,vip,Y",
            "A-1,Ana Late,,,",
        ),
        csv_file(
            A_PRODUCTS,
            "swapped.csv",
            "2025-01-03",
            "Pot,S-9,x,-3",
            header=" Product_Name ,SKU,sku,unit_price,colour",
        ),
        csv_file(
            C_PRODUCTS,
            "headless.csv",
            "2025-01-03",
            "S-8,Pan,Kitchen,4,USD,true",
            header="",
        ),
        csv_file(
            A_ORDERS,
            "wide.csv",
            "2025-01-03",
            "O-9,A-1,,,,x",
            header=",".join([*A_ORDERS.columns, "note"]).upper(),
        ),
        csv_file(
            C_ORDERS,
            "reversed.csv",
            "2025-01-03",
            "PENDING,,C-1,O-9",
            header=",".join(reversed(C_ORDERS.columns)),
        ),
        (
            "csv/client_c_payments/crlf.csv",
            C_PAYMENTS.name,
            at("2025-01-04"),
            "x\r\npayment_id\r\nP-9,a\rb\r\n\r\nP-8\r",
        ),
        ("csv/client_c_payments/empty.csv", C_PAYMENTS.name, at("2025-01-05"), ""),
        (
            "csv/client_z_notes/1.csv",
            "client_z_notes",
            at("2025-01-05"),
            wrap_in_banners("a,b", '"1,2'),
        ),
    ]


def _customers() -> Tables:
    client_a = raw_rows(
        "csv/client_a_customers/1.csv",
        "2024-01-01",
        (
            " A-1 ",
            " Ana",
            "Vidal <-- checked <-- twice",
            "Ana@Shop.example",
            "gold",
            "Web",
            "yes please",
        ),
        ("A-2", "", None, "two@@shop.example", " ", None, "maybe"),
        ("A-3", "Zoë", "LIND", "chain@shop.example", None, "Web", "0<--"),
        ("a-3", "Bo", "Lind", "x@shop.example\n", "\tgold", "Web", None),
        ("  ", "Spaces", "Only", None, None, None, None),
        ("", "No", "Key", None, None, None, None),
        (None, "No", "Key <--", None, None, None, None),
        ("----- END OF FILE -----", *[None] * 6),
    )
    tier_updates = [
        ("2024-02-01", "silver"),
        ("2024-03-01", "silver"),
        ("2024-04-01", "gold"),
    ]
    for landed_at, tier in tier_updates:
        rows = [
            ("A-1", "Ana", "Vidal", "Ana@Shop.example", value, "Web", "t")
            for value in ("overruled", tier)
        ]
        client_a += raw_rows(f"a/{landed_at}.csv", landed_at, *rows)
    client_c = raw_rows(
        "c/1.csv",
        "2024-04-01",
        ("C-1", "Bo Lind", "bo@shop.example", "VIP", "TRUE"),
        ("C-2", "Zoe Lind Third", "ana@shop.EXAMPLE", "", "yes please"),
        ("C-2", "Zoe  Lind", "CHAIN@shop.example", None, "n <-- left"),
        ("C-3", "Unknown User", None, None, None),
        ("C-4", "Unknown User ", None, None, None),
        ("C-5", None, None, None, None),
        ("C-6", "Ob Lind", None, None, None),
        ("A-2", "Mononym", None, "new", "1"),
    )
    return {
        A_CUSTOMERS.table: client_a + client_a[:2],
        C_CUSTOMERS.table: client_c + client_c[:1],
    }


def _products() -> Tables:
    client_a = raw_rows(
        "a/1.csv",
        "2024-01-01",
        ("007", "Blue Mug", "Kitchen", "-5.005", "USD", "true"),
        ("S-1", "Big Red Tea Cup", "Unknown", "10", "USD", "false <-- old"),
        ("S-2", "cup, TEA red: big", None, "$3", "Dollars", None),
        ("S-3", f"{_LONG_NAME} ten", " ", "100000000", None, None),
        (" <-- no key", "?!", None, None, None, None),
    )
    price_updates = [
        ("2024-02-01", "-10", "USD"),
        ("2024-03-01 08:00", "9", "USD"),
        ("2024-03-01 23:00", "11", "USD"),
        ("2024-06-01", "11", "usd"),
    ]
    for landed_at, price, currency in price_updates:
        client_a += raw_rows(
            f"a/{landed_at}.csv",
            landed_at,
            ("S-1", "Big Red Tea Cup", None, price, currency, None),
        )
    client_c = raw_rows(
        "c/1.csv",
        "2024-03-01",
        ("S-1", "Shared Key", "Garden", "3", "USD", None),
        ("K-1", "Red Cup", "Kitchen", "0", "USD", None),
        ("K-2", "big red tea cup 小型", "Kitchen", "12.5", "USD", None),
        ("K-3", f"{_LONG_NAME} eleven", "Garden", "1", "EUR", None),
        ("K-4", "?!", None, None, None, None),
    )
    return {A_PRODUCTS.table: client_a + client_a[:1], C_PRODUCTS.table: client_c}


def _orders_and_payments() -> Tables:
    orders_a = raw_rows(
        "a/1.csv",
        "2024-03-01",
        ("O-1", "A-1", "2024-03-01", "pending", "Web"),
        ("O-1", "A-1", " 2024-03-01", "completed", "Web <-- paid"),
        ("O-2", "nobody", "01.03.2024", "COMPLETED", ""),
        ("O-3", None, None, None, None),
        ("UNKNOWN_ORD", "A-1", "2024-01-01", "COMPLETED", None),
    )
    orders_c = raw_rows(
        "c/1.csv",
        "2024-03-08",
        *((f"O-{number}", "C-1", "2024-03-01", "COMPLETED") for number in (1, 2, 5)),
    ) + raw_rows(
        "c/2.csv",
        "2024-06-01",
        ("O-5", "C-1", "", "COMPLETED"),
        ("O-6", "C-1", "", "CANCELLED"),
    )
    payments = []
    for index, (landed_at, *values) in enumerate(
        [
            (
                "2024-02-29 23:59:59.999999",
                "P-1",
                "O-1",
                "Card",
                "-10",
                None,
                "settled",
            ),
            ("2024-03-01", "P-2", "O-1", "Card", "10.00", "USD", "SETTLED <-- again"),
            ("2024-03-04", "P-3", "O-1", "Card", "10", "USD", "SETTLED"),
            ("2024-03-15", "P-4", "O-1", "Card", "10", "USD", "SETTLED"),
            ("2024-03-15 00:00:00.000001", "P-5", "O-2", None, "4", "USD", "SETTLED"),
            ("2024-04-01", "P-6", "O-2", "Card", "1", "Dollars", "FAILED"),
            ("2024-05-01", "P-6", "O-2", "Card", "-4.005", "USD", "refunded"),
            ("2024-05-02", "P-7", None, "Card", "1,5", "EUR", None),
        ]
    ):
        payments += raw_rows(f"p/{index}.csv", landed_at, values)
    return {
        A_ORDERS.table: orders_a * 2,
        C_ORDERS.table: orders_c * 2,
        C_PAYMENTS.table: payments * 2,
    }


def tables() -> Tables:
    relayed_lines = [
        ("json/a", 9000, '"b": "//kept \\" //" } // cut'),
        ("json/a", 1, "----- START -----"),
        ("json/a", 2, "// only a comment"),
        ("json/a", 2, "// only a comment"),
        ("json/a", 3, '  "open // string'),
        ("xml/a", 2, "<a>//kept</a>"),
        ("xml/a", 3, "  "),
        ("xml/blank", 1, None),
    ]
    return {
        "xml_files": _xml_files(),
        "json_files": _json_files(),
        "csv_files": _csv_files(),
        "plain_uploads": [("csv/1.gz", at("2024-01-01"), gzip.compress(b"sku\n1\n"))],
        "feed_lines": relayed_lines,
        **_customers(),
        **_products(),
        **_orders_and_payments(),
    }
