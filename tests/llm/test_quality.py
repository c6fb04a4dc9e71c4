import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.llm import jobs
from feedloom.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from feedloom.llm.text_counts import character_counts
from tests.llm.corpus import (
    COMMON_WORDS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    get_executed_plan,
    generate_text,
    table,
    with_extra_columns,
)

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def references(spark):
    """Fit references on a corpus where a third of the English documents are the same synthetic junk text."""
    rows = [
        (generate_text(n, 300, language), language)
        for n in range(40)
        for language in COMMON_WORDS
    ]
    return fit_references(
        table(
            spark,
            [*rows, *[("#$% " * 100, "en")] * 20, (generate_text(0, 99), "rare")],
            SCHEMA,
        )
    )


def reference_quality_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    occurrences = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if occurrences[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_brute_force(spark, references):
    rng = random.Random(4)
    fragments = [
        "a",
        "b",
        "ab",
        "A",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x85",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        generate_text(1, 150_000),
        "x " * 100_000,
        "y" * 500_000,
    ]
    for row in evaluate_quality(
        table(spark, ((text, "en") for text in texts), SCHEMA), references
    ).collect():
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_quality_counts(
            row.text or ""
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_low_quality_texts_are_rejected_with_expected_reason(spark, references):
    clean_text = generate_text(100, 200)
    passage = " ".join(generate_text(101, 25).split())
    reasons = {
        (clean_text, "en"): None,
        (generate_text(102, 50, "de"), "de"): None,
        (generate_text(102, 49, "de"), "de"): "too_short",
        (f"{passage} {passage} {generate_text(103, 50)}", "en"): None,
        (f"{passage} {passage} {generate_text(103, 49)}", "en"): "repetitive",
        (clean_text.upper(), "en"): "characters",
        (clean_text.replace(" ", "$$$ "), "en"): "characters",
        (" ".join(word for word in clean_text.split() if len(word) > 5), "en"): "words",
        (generate_text(104, 200, "de"), "en"): "words",
        (clean_text, None): None,
        (clean_text, "rare"): None,
        (None, None): "too_short",
    }
    docs_df = with_extra_columns(
        table(spark, [*reasons, *reasons], SCHEMA), "Kept", "_verdict", "language"
    )
    rows = evaluate_quality(docs_df, references).collect()
    assert Counter(((row.text, row.lang), row.reason) for row in rows) == Counter(
        [*reasons.items()] * 2
    )
    assert all(row.kept == (row.reason is None) for row in rows)
    assert_extra_columns_preserved(rows, "_verdict", "language")

    filtered_df = drop_low_quality(docs_df, references)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.kept for row in rows
    )


def test_unfitted_languages_fall_back_to_nearest_reference(spark, references):
    """The low-quality texts and the Hebrew-script text are synthetic."""
    clean_text = generate_text(100, 200)
    german_text = generate_text(104, 200, "de")
    caseless_text = re.sub(
        "[a-z]", lambda match: chr(0x5D0 + ord(match[0]) - ord("a")), clean_text.lower()
    )
    keywords = " ".join(word for word in clean_text.split() if len(word) > 5)
    low_quality_texts = (clean_text.upper(), clean_text.replace(" ", "$$$ "))
    reasons = {
        **{
            (text, language): "characters"
            for text in low_quality_texts
            for language in (None, "rare")
        },
        **{(german_text, language): None for language in (None, "rare", "de")},
        (keywords, None): "words",
        (caseless_text, "rare"): None,
    }
    rows = {
        (row.text, row.lang): row
        for row in evaluate_quality(table(spark, reasons, SCHEMA), references).collect()
    }
    assert [rows[key].reason for key in reasons] == [*reasons.values()]
    assert (
        rows[german_text, None].word_distance == rows[german_text, "de"].word_distance
    )


def test_falls_back_to_corpus_reference_when_no_language_is_fitted(spark):
    """The all-uppercase texts are synthetic."""
    clean_rows = [
        (generate_text(n, 200), f"rare-{n}" if n % 2 else None) for n in range(8)
    ]
    uppercase_rows = [
        (generate_text(9, 200).upper(), language) for language in (None, "rare-1")
    ]
    assert set(
        drop_low_quality(table(spark, [*clean_rows, *uppercase_rows], SCHEMA)).collect()
    ) == set(clean_rows)


def test_references_are_robust_to_low_quality_documents(references):
    by_language = {row.language: row for row in references.collect()}
    assert {
        language: set(row.common_words) for language, row in by_language.items()
    } == {language: set(words) for language, words in COMMON_WORDS.items()}
    assert by_language["en"].char_shares[0] > 0.8 and by_language["en"].word_shares[
        -1
    ] == pytest.approx(2 / 3, abs=0.02)


def test_distances_and_character_counts_match_known_values(spark):
    pairs = [([1, 1], [5, 5]), ([1, 0], [0, 2]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distance_cols = (
        jensen_shannon_distance(F.lit(left), F.lit(right)) for left, right in pairs
    )
    *distances, class_counts = (
        spark.range(1)
        .select(*distance_cols, character_counts(F.lit("abé \nÀ語語語12$#.\0")))
        .first()
    )
    assert distances == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]
    assert class_counts == [3, 2, 1, 3, 2, 2, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [], SCHEMA)).collect() == []


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    assert_no_python_udfs(verdicts_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(verdicts_df)
    rows = verdicts_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
