"""Suggest corrections for values and keys with formatting errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.casts import parse_date, parse_money, parse_quantity
from feedloom.operators.joins import lookup

# Each rule is (full-match pattern, pattern to strip, decimal separator). `1,234` is ambiguous,
# so no rule matches it.
_NUMBER_RULES = {
    "padding": (r"\s*[+-]?\d+(\.\d+)?\s*", r"\s", "."),
    "currency_symbol": (
        r"[+-]?\p{Sc} ?[+-]?\d+(\.\d+)?|[+-]?\d+(\.\d+)? ?\p{Sc}",
        r"[\p{Sc} ]",
        ".",
    ),
    "grouping": (r"[+-]?\d{1,3}(,\d{3})++\.\d+", ",", "."),
    "decimal_comma": (r"[+-]?(\d+|\d{1,3}(\.\d{3})++),\d{1,2}", r"\.", ","),
}
# Each rule is (full-match pattern, replacement producing yyyy-MM-dd). dd/MM/yyyy and MM/dd/yyyy
# are ambiguous, so no rule matches them.
_DATE_RULES = {
    "padding": (r"\s*(\d{4}-\d\d-\d\d)\s*", "$1"),
    "time_of_day": (r"(\d{4}-\d\d-\d\d)[T ]\d\d:\d\d\S*", "$1"),
    "day_first": (r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1"),
    "year_first": (r"(\d{4})[./](\d\d)[./](\d\d)", "$1-$2-$3"),
}


def reparse_malformed_values(violations: DataFrame) -> DataFrame:
    """Return the malformed numbers and dates that parse unambiguously, with the `suggested` value and its `rule`."""
    raw_value = F.col("delivered")
    reason = F.col("reason")

    def apply_rule(rule: str, pattern: str, normalized: Column) -> Column:
        return F.when(
            raw_value.rlike(rf"\A(?:{pattern})\z"),
            F.struct(F.lit(rule).alias("rule"), normalized.alias("text")),
        )

    numbers = (
        apply_rule(
            rule,
            pattern,
            F.translate(
                F.regexp_replace(raw_value, strip_pattern, ""), decimal_sep, "."
            ),
        )
        for rule, (pattern, strip_pattern, decimal_sep) in _NUMBER_RULES.items()
    )
    dates = (
        apply_rule(rule, pattern, F.regexp_replace(raw_value, pattern, repl))
        for rule, (pattern, repl) in _DATE_RULES.items()
    )
    first_match = F.when(reason == "not_a_number", F.coalesce(*numbers)).when(
        reason == "bad_date", F.coalesce(*dates)
    )
    normalized = F.col("reading.text")
    suggested = (
        F.when(reason == "bad_date", parse_date(normalized).cast("string"))
        .when(
            F.col("column_name") == "quantity",
            parse_quantity(normalized).cast("string"),
        )
        .otherwise(parse_money(normalized).cast("string"))
    )
    parsed = violations.withColumn("reading", first_match).select(
        "*", "reading.rule", suggested.alias("suggested")
    )
    return parsed.where("suggested IS NOT NULL").drop("reading", "reason")


def match_orphan_keys(orphans: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the orphan keys that match exactly one known key, ignoring case, punctuation, spaces and
    leading zeros, with that key as `suggested_key`."""
    candidates = (
        known_keys.groupBy("domain", _normalize_key("key"))
        .agg(F.min("key").alias("suggested_key"), F.count("*").alias("n_keys"))
        .where("n_keys = 1 AND skeleton != ''")
    )
    matched = lookup(
        orphans.select("*", _normalize_key("missing_key")),
        candidates,
        ["domain", "skeleton"],
        "inner",
    )
    return matched.select(
        "relation", "client_source", "missing_key", "suggested_key", "n_rows"
    )


def _normalize_key(key: str) -> Column:
    return F.upper(
        F.regexp_replace(key, r"(?<![0-9])0+(?=[0-9])|[^\p{L}0-9]+", "")
    ).alias("skeleton")
