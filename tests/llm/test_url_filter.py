import random
import re

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm.jobs import URL_RULES
from feedloom.llm.url_filter import DigestArray, UrlIndex, build_index, classify_urls
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    get_executed_plan,
    table,
    with_extra_columns,
)

RULES_SCHEMA = "verdict string, host string, path string"

CASES = {
    "https://example.com/en/a": ("example.com", "/en/a", "example.com/en/", "block"),
    "HTTP://Blog.EXAMPLE.com/en/?q=/fr/": (
        "blog.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/#x": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com?/en/": ("example.com", "", None, "allow"),
    "https://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "x://É.net/fr/\nhttp://b": ("É.net", "/fr/\nhttp://b", "net/fr/", "block"),
    "http://"
    + "a." * 2000
    + "net/es/": ("a." * 2000 + "net", "/es/", "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_urls_df(spark, urls):
    return table(spark, ((url,) for url in urls), "url string")


def test_classifies_known_urls_without_shuffle(spark):
    pages_df = with_extra_columns(
        make_urls_df(spark, [*CASES, *CASES]), "Host", "verdict", "_decision"
    )
    classified_df = classify_urls(
        pages_df, build_index(table(spark, URL_RULES, RULES_SCHEMA))
    )
    rows = classified_df.collect()
    assert [(row.url, (row.host, row.path, row.rule, row.verdict)) for row in rows] == [
        *CASES.items()
    ] * 2
    assert_extra_columns_preserved(rows, "_decision")
    assert "Exchange" not in get_executed_plan(classified_df)


def test_multi_file_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)

    def random_host_and_path() -> tuple[str, str]:
        path = "".join(rng.choices("/ab", k=rng.randint(0, 4)))
        return (
            ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(2, 4))),
            path and "/" + path,
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(200)
    ]
    build_index(
        table(spark, rules, RULES_SCHEMA), str(tmp_path / "my index"), rules_per_file=40
    )
    index = UrlIndex.open(spark, str(tmp_path / "my index"))
    assert len(index.files) > 3

    for row in classify_urls(
        make_urls_df(
            spark, ["h://" + "".join(random_host_and_path()) for _ in range(2000)]
        ),
        index,
    ).collect():
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for verdict, host, path in rules
            if re.search(rf"(^|\.){re.escape(host)}$", row.host)
            and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, 0, None, "allow")
        )[2:]


def test_digest_collision_does_not_cause_false_match():
    digests = DigestArray(
        pa.record_batch({"digest": [-3, 7, 7, 7], "key": ["x", "a", "b", "c"]})
    )
    positions = digests.find(
        np.array([7, 7, 7, -3, 8, -9]), pa.array(["c", "a", "stranger", "a", "c", "x"])
    )
    assert positions.tolist() == [3, 1, -1, -1, -1, -1]


def test_irregular_rules_are_normalized_or_never_match(spark):
    rules = [
        ("block", "A.org", None),
        ("block", "b.org", "docs"),
        ("block", None, "/"),
        ("block", "c.org/x", ""),
    ]
    pages_df = make_urls_df(
        spark, ["h://a.org", "h://b.org/docs2", "h://c.org/x", "h:///"]
    )
    classified_df = classify_urls(
        pages_df, build_index(table(spark, rules, RULES_SCHEMA))
    )
    assert [row.rule for row in classified_df.collect()] == [
        "a.org",
        "b.org/docs",
        None,
        None,
    ]


def test_handles_empty_index_and_empty_input(spark):
    index = build_index(table(spark, [], RULES_SCHEMA))
    assert (
        classify_urls(make_urls_df(spark, ["h://a.com/"]), index, default="block")
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(make_urls_df(spark, []), index).collect() == []


def test_rejects_unknown_verdicts_and_oversized_indexes(spark):
    with pytest.raises(ValueError, match="2 rule"):
        build_index(
            table(spark, [("deny", "a.com", "/"), (None, "b.com", "/")], RULES_SCHEMA)
        )
    with pytest.raises(ValueError, match="max_index_bytes"):
        classify_urls(
            make_urls_df(spark, []),
            build_index(table(spark, URL_RULES, RULES_SCHEMA)),
            max_index_bytes=10,
        )
