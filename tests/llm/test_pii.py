"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from feedloom.llm.identifiers import find_candidate_spans, find_seed_spans
from feedloom.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from tests.llm.corpus import (
    UNCOALESCED_SHUFFLE_CONF,
    assert_extra_columns_preserved,
    generate_text,
    table,
    with_extra_columns,
)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(map(int, str(int(d) * (1 + i % 2))))
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_pii_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: (span[0], list(rules).index(span[2])))


def detect_pii_by_text(spark, texts, **options) -> dict[str, list[tuple]]:
    rows = find_personal_data(table(spark, enumerate(texts)), **options).collect()
    return {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    }


def test_seed_spans_match_reference_regexes():
    rng = random.Random(5)
    fragments = [
        "a",
        "é",
        "😀",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "+1",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "4111 1111",
        "٣",
    ]
    kind_counts = Counter()
    for _ in range(30_000):
        text = "".join(
            rng.choices([*fragments, "1.2.", "4111111111111111"], k=rng.randint(0, 14))
        )
        assert find_seed_spans(text) == reference_pii_spans(text)
        kind_counts.update(span.kind for span in find_seed_spans(text))
    assert len(kind_counts) == 4 and min(kind_counts.values()) > 50


def test_adversarial_texts_are_scanned_in_linear_time():
    start_time = time.process_time()
    for unit in ("a", "1", "a@", "1.", "1 ", "+1 ", "(1)", "1-", "a.", "1\n"):
        text = unit * 100_000 + "@x"
        list(find_candidate_spans(text, find_seed_spans(text)))
    assert time.process_time() - start_time < 20


def test_learned_patterns_find_identifiers_missed_by_regexes(spark):
    local_numbers = [f"020 7946 {n:04}" for n in range(15)]
    seed_texts = [
        f"{generate_text(n, 5)} please ring +44 20 7946 {n + 500:04} {generate_text(n + 1, 5)}"
        for n in range(80)
    ]
    one_hop_texts = [
        text
        for number in local_numbers
        for text in (f"So please ring {number}", f"Switchboard: {number}")
    ]
    two_hop_text = "Switchboard: 0113-496-0000"
    non_pii_text = "Invoice 020 7946 9999 is due. So please ring tomorrow"
    texts = [*seed_texts, *one_hop_texts, two_hop_text, non_pii_text]

    pii_by_text = detect_pii_by_text(spark, texts)
    assert all(pii_by_text[text] == [("phone", text[-13:])] for text in one_hop_texts)
    assert pii_by_text[two_hop_text] == [("phone", "0113-496-0000")]
    assert pii_by_text[non_pii_text] == []
    assert (
        detect_pii_by_text(spark, texts, bootstrap=BootstrapConfig(iterations=1))[
            two_hop_text
        ]
        == []
    )


def test_bootstrapping_follows_entire_pattern_chain(spark):
    texts, numbers = [], [f"+44 20 7946 {n:04}" for n in range(100)]
    for step, (keyword, size) in enumerate(
        {"ring": 70, "dial": 45, "fax": 27, "mobile": 13, "pager": 1}.items()
    ):
        next_numbers = [f"0113-496-{step}{n:03}" for n in range(size)]
        texts += [
            f"{keyword} {keyword} {number} {keyword} {keyword}"
            for number in (*numbers, *next_numbers)
        ]
        numbers = next_numbers
    non_pii_text = "Invoice 020 7946 9999 is due"

    rows = redact_personal_data(
        table(spark, enumerate([*texts, non_pii_text]))
    ).collect()
    assert len(rows) == len(texts) + 1
    assert [row.text for row in rows if "[PHONE]" not in row.text] == [non_pii_text]


def test_patterns_are_not_learned_from_duplicate_values_or_mixed_kinds(spark):
    same_value_texts = [f"{n} write to jo@example.com" for n in range(50)]
    mixed_kind_texts = [
        f"see also {value}"
        for n in range(40)
        for value in (f"u{n}@example.com", f"192.0.2.{n}")
    ]
    pii_by_text = detect_pii_by_text(
        spark,
        [
            *same_value_texts,
            *mixed_kind_texts,
            "write to PO-12345",
            "see also ISO-8601",
        ],
    )
    assert pii_by_text["write to PO-12345"] == pii_by_text["see also ISO-8601"] == []


def test_known_identifiers_seed_a_custom_kind(spark):
    known_df = table(
        spark,
        [*(("account", f"ac-{n:05}") for n in range(20)), (None, "x")],
        "kind string, value string",
    )
    pii_by_text = detect_pii_by_text(
        spark, [f"Your customer number: AC-{n:05}." for n in range(25)], known=known_df
    )
    assert sorted(pii_by_text.values()) == [
        [("account", f"AC-{n:05}")] for n in range(25)
    ]


def test_only_texts_with_learned_spans_are_shuffled(spark, configure, tmp_path):
    configure(UNCOALESCED_SHUFFLE_CONF)
    texts = [
        *(f"Please ring +44 20 7946 {n:04}" for n in range(200)),
        "Please ring 020 7946 0999 or jo@example.com",
    ]
    table(spark, enumerate(texts)).coalesce(1).write.parquet(
        path := str(tmp_path / "documents")
    )
    rows = (
        redact_personal_data(spark.read.parquet(path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.text for row in rows) == {
        "Please ring [PHONE]": 200,
        "Please ring [PHONE] or [EMAIL]": 1,
    }
    assert sorted(Counter(row.task for row in rows).values()) == [1, 200]


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_text = generate_text(6, 200_000)
    redactions = {
        None: None,
        "": "",
        "Version 2.0 of 2024-05-06": "Version 2.0 of 2024-05-06",
        "😀 jo@example.com, 192.0.2.1": "😀 [EMAIL], [IP]",
        "192.0.2.1@example.com 4111-1111-1111-1111": "[EMAIL] [CARD]",
        long_text + " +1 (202) 555-0100": long_text + " [PHONE]",
    }
    docs_df = with_extra_columns(
        table(spark, [(None, text) for text in redactions] * 2),
        "SPANS",
        "_text_key",
        "kind",
    )
    rows = find_personal_data(docs_df).collect()
    assert len(rows) == 2 * len(redactions)
    assert all(
        [span[:3] for span in row.spans] == find_seed_spans(row.text or "")
        for row in rows
    )
    assert_extra_columns_preserved(rows, "_text_key", "kind")

    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert Counter(row.text for row in redacted_df.collect()) == Counter(
        [*redactions.values()] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(table(spark, [])).collect() == []
