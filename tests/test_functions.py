"""Tests for column expressions, checked against fixed cases and the standard library's parsers."""

import csv
import datetime
import decimal
import gzip
import io
import json
import random
import re
from collections.abc import Callable, Sequence
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions import binary, casts, csv_text, json_text, text, xml_text


def evaluate(
    spark,
    expression: Callable[[Column], Column],
    values: Sequence,
    arrow_type=pa.string(),
) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def assert_maps(spark, expression: Callable[[Column], Column], cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def text_lists_strategy(*pieces: str, max_pieces: int = 12):
    return st.lists(
        st.lists(st.sampled_from(pieces), max_size=max_pieces).map("".join),
        min_size=100,
        max_size=150,
    )


def test_clean_strips_notes_and_trims_only_spaces(spark):
    cases = {
        " two words  <-- note": "two words",
        "\tx ": "\tx",
        "<-- a": None,
        "a <- b": "a <- b",
        None: None,
    }
    assert_maps(spark, text.clean, cases)
    assert_maps(
        spark, text.note_of, {"a <-- b <-- c ": "b <-- c", "a<--": "", "a": None}
    )


def test_null_tokens_require_exact_case_sensitive_match(spark):
    cases = {
        "": None,
        "NULL": None,
        "null": None,
        "UNKNOWN": None,
        "Unknown": "Unknown",
        " NULL": " NULL",
    }
    assert_maps(spark, text.tokens_to_null, cases)


def test_email_validation_requires_full_match(spark):
    invalid = [
        "a@shop",
        "a@@shop.example",
        "a@shop.example\n",
        "é@shop.example",
        "x a@shop.example",
        "",
    ]
    assert_maps(
        spark,
        text.valid_email,
        {"A.b+c@Shop.example": "A.b+c@Shop.example", **dict.fromkeys(invalid)},
    )


def test_parses_booleans(spark):
    assert_maps(
        spark,
        casts.parse_boolean,
        {"ON": True, "y": True, "Off": False, "0": False, "2": None, "": None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_round_half_away_from_zero_and_overflow_to_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    amounts = {
        "-1.005": "-1.01",
        ".5": "0.50",
        "+7.": "7",
        "1.5E2": "150",
        "99999999.994": "99999999.99",
    }
    malformed = ["99999999.995", "1e999", "12,50", "$1", " 1", "NaN", "-", "", "٣"]
    expected = {
        raw_value: decimal.Decimal(amount) for raw_value, amount in amounts.items()
    }
    assert_maps(spark, casts.parse_money, {**expected, **dict.fromkeys(malformed)})
    limit = 2**63
    quantities = {
        "2.5": 3,
        "-2.5": -3,
        "0.49": 0,
        str(limit - 1): limit - 1,
        str(limit): None,
        str(-limit): None,
    }
    assert_maps(spark, casts.parse_quantity, quantities)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    malformed = [
        "2023-02-29",
        "2024-2-3",
        "2024-02-03T00:00",
        "0000-01-01",
        "03.02.2024",
        "2024",
    ]
    assert_maps(
        spark,
        casts.parse_date,
        {"2024-02-29": datetime.date(2024, 2, 29), **dict.fromkeys(malformed)},
    )


@given(text_lists_strategy("a", " ", "\n", "\r", "\r\n"))
def test_splits_lines_on_lf_or_crlf(spark, contents):
    expected = [
        re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", content)) if content else []
        for content in contents
    ]
    assert evaluate(spark, text.split_lines, contents) == expected


@given(text_lists_strategy("a", "\\", ",", ",", '"', '"', "\n", "\r\n", max_pieces=16))
def test_csv_records_match_csv_module(spark, contents):
    def parse_csv(content: Column) -> Column:
        return F.transform(csv_text.split_records(content), csv_text.split_fields)

    expected = [
        [row for row in csv.reader(io.StringIO(content, newline="")) if row]
        for content in contents
    ]
    assert evaluate(spark, parse_csv, contents) == expected


@given(text_lists_strategy("a", ",", '"', '""', " "))
def test_csv_quote_validation_matches_strict_reader(spark, lines):
    def is_valid_csv(line: str) -> bool:
        try:
            list(csv.reader([line], strict=True))
        except csv.Error:
            return False
        return True

    assert evaluate(spark, csv_text.is_well_quoted, lines) == list(
        map(is_valid_csv, lines)
    )


@given(
    text_lists_strategy(
        "{", "}", "[", "]", '"a"', ":", ",", "1", "null", " ", '{"a":1', max_pieces=5
    )
)
def test_strict_json_requires_single_value_without_duplicate_keys(spark, texts):
    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def is_valid_json(candidate: str) -> bool:
        try:
            json.loads(candidate, object_pairs_hook=reject_duplicate_keys)
        except ValueError:
            return False
        return True

    actual = evaluate(
        spark, lambda value: json_text.parse_strict(value).isNotNull(), texts
    )
    assert actual == list(map(is_valid_json, texts))


def test_unpaired_surrogates_in_json_are_replaced_without_error(spark):
    cases = {
        r'["\ud83d\ude00", "\\ud800", "a\uD800", "\udc00b"]': '["😀","\\\\ud800","a\ufffd","\ufffdb"]',
        r'{"\ud800": 1, "\ud801": 2}': None,
    }
    assert_maps(spark, lambda value: F.to_json(json_text.parse_strict(value)), cases)


def test_json_comments_are_stripped_only_outside_strings(spark):
    unchanged = ['"https://shop.example"', r'"a\" // b"', '"never closed // c', "1 / 2"]
    assert_maps(
        spark,
        json_text.strip_comment,
        {r'"a\\" // b': r'"a\\" ', '// "a"': "", **dict(zip(unchanged, unchanged))},
    )


@given(
    text_lists_strategy(
        "<a>",
        "</a>",
        "<A>",
        "</A>",
        "<b/>",
        "<b c='1'>",
        "</b>",
        "x",
        "&",
        "&lt;",
        "<![CDATA[<]]>",
        max_pieces=4,
    )
)
def test_xml_well_formedness_matches_expat(spark, bodies):
    def is_well_formed(record: str) -> bool:
        try:
            expat.ParserCreate().Parse(record, True)
        except expat.ExpatError:
            return False
        return True

    records = [f"<r>{body}</r>" for body in bodies]
    expected = list(map(is_well_formed, records))
    fields = {"text": "a", "attribute": "b/@c"}
    assert evaluate(spark, xml_text.is_well_formed, records) == expected
    assert (
        evaluate(
            spark,
            lambda record: xml_text.read_values(record, fields)["well_formed"],
            records,
        )
        == expected
    )


def test_illegal_characters_and_attributes_make_xml_malformed(spark):
    bodies = [
        "\x01",
        "\uffff",
        "\ufffe",
        "&#0;",
        "&nbsp;",
        "]]>",
        '<a b="1" b="2"/>',
        '<a b="<"/>',
        "<1a/>",
    ]
    assert_maps(
        spark,
        xml_text.is_well_formed,
        {f"<r>{body}</r>": False for body in bodies} | {None: False},
    )


def test_xml_values_are_extracted_by_exact_path(spark):
    cases = {
        "<r><a><b> 007 </b></a></r>": "007",
        "<r><a><b>first</b><b>second</b></a></r>": "first",
        "<r><a><B>other case</B><b>x &amp; <![CDATA[<B>]]></b></a></r>": "x & <B>",
        "<r><a><b unit='kg'>1<note>ignored</note></b></a></r>": "1",
        "<r><b>too high</b><a><c><b>too deep</b></c></a></r>": None,
        "<r><a>only text</a></r>": None,
        "<r><a><b>\n</b></a></r>": None,
    }
    assert_maps(
        spark,
        lambda record: xml_text.read_values(record, {"value": "a/b"})["value"],
        cases,
    )


def random_element(rng: random.Random, name: str, depth: int) -> str:
    texts = ["007", " x ", "\n  ", "&lt;b&gt;", "&#233;", "<![CDATA[<B>1</B>]]>"]
    attributes = rng.choice(
        ["", "", "", ' u="1"', ' u=" &amp;> "', ' U="2"', " v='3' u='4'", "\n"]
    )
    children = rng.choices(
        ["a", "b", "c", "A", "B", "z"], [8, 8, 4, 1, 1, 2], k=rng.randint(0, 2 * depth)
    )
    content = [random_element(rng, child, depth - 1) for child in children]
    content += rng.choices(texts, k=rng.randint(0, 2))
    rng.shuffle(content)
    return (
        f"<{name}{attributes}>{''.join(content)}</{name}>"
        if content
        else f"<{name}{attributes}/>"
    )


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
@pytest.mark.parametrize("paths", [["a/b", "c"], ["b", "b/@u"], ["@u", "a", "a/c/@u"]])
def test_xml_values_match_element_tree(spark, configure, case_sensitive, paths):
    configure({"spark.sql.caseSensitive": case_sensitive})
    rng = random.Random(5)
    records = [random_element(rng, "r", rng.randint(1, 3)) for _ in range(3000)]

    def get_expected_value(node: ElementTree.Element | None, path: str) -> str | None:
        step, _, rest = path.partition("/")
        if node is None or step.startswith("@"):
            return None if node is None else node.get(step[1:], "").strip() or None
        if step:
            return get_expected_value(node.find(step), rest)
        return (
            "".join(
                piece or "" for piece in [node.text, *(child.tail for child in node)]
            ).strip()
            or None
        )

    def parse_xml(record: Column) -> Column:
        return xml_text.read_values(
            record,
            {f"f{i}": path for i, path in enumerate(paths)},
            "a/a",
            {"value": "b"},
        )

    for record, row in zip(records, evaluate(spark, parse_xml, records), strict=True):
        root, (well_formed, *values, items) = ElementTree.fromstring(record), row
        assert well_formed and values == [
            get_expected_value(root, path) for path in paths
        ], record
        assert [item.value for item in items or ()] == [
            get_expected_value(item, "b") for item in root.findall("a/a")
        ], record


def test_regexes_handle_very_long_values(spark):
    body = 'x\\"' * 200_000
    assert evaluate(spark, json_text.strip_comment, [f'"{body}"// gone']) == [
        f'"{body}"'
    ]
    assert evaluate(
        spark,
        lambda line: F.size(csv_text.split_fields(line)),
        ['"' + '"",' * 200_000 + '",b'],
    ) == [2]
    record = "<T>" + "<a>1</a>" * 100_000 + "</T>"
    content = record + "<!--" * 100_000
    assert evaluate(
        spark, lambda value: xml_text.split_records(value, "T"), [content]
    ) == [[record]]


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\xbf\xc2\xe0\xed\xa0\xf0\xf4\x90\xff")).map(
            bytes
        ),
        min_size=50,
    )
)
def test_invalid_utf8_replacement_matches_python(spark, contents):
    expected = [content.decode(errors="replace") for content in contents]
    assert evaluate(spark, binary.decode_utf8, contents, pa.binary()) == expected


def test_gzip_is_detected_by_content(spark):
    compressed = gzip.compress(b"text")
    # The last two inputs are deliberately truncated and corrupted, respectively.
    contents = [
        b"",
        b"text",
        compressed,
        compressed * 2,
        compressed[:-3],
        compressed[:-8] + bytes(8),
    ]
    assert evaluate(spark, binary.decompress, contents, pa.binary()) == [
        b"",
        b"text",
        b"text",
        b"texttext",
        None,
        None,
    ]
