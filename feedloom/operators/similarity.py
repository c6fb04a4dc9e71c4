"""Exact similarity joins. Candidates are generated by joining on signatures that any similar pair must share."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.measures import ratio, has_multiple_values
from feedloom.operators.dedupe import keep_first
from feedloom.operators.joins import lookup, tiled_join
from feedloom.runtime import materialize

_SIGNATURE_TOKENS = 4


def match_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return `block`, `left`, `right` and `distance` for string pairs in the same block within edit distance 1.

    Both inputs have `block` and `text`. Matching strings become equal after deleting at most one code point
    from each. Inputs are deduplicated first, so the alphabet size bounds how many strings share a signature.
    """
    text = F.col("text")
    positions = F.sequence(F.lit(0), F.length(text))
    deletion_hashes = F.transform(
        positions,
        lambda i: F.xxhash64(F.concat(F.left(text, i), F.substr(text, i + 2))),
    )

    def with_signatures(df: DataFrame, side: str) -> DataFrame:
        signature = F.explode(F.array_distinct(deletion_hashes)).alias("signature")
        return (
            df.select("block", "text")
            .distinct()
            .select("block", text.alias(side), signature)
        )

    candidates = with_signatures(left, "left").join(
        with_signatures(right, "right"), ["block", "signature"]
    )
    scored = candidates.select(
        "block", "left", "right", F.levenshtein("left", "right", 1).alias("distance")
    )
    return scored.where("distance >= 0").distinct()


def find_best_matches(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each distinct set in `left`, return the `partner` and `similarity` of the set in `right` with the
    highest Jaccard similarity, if it meets `threshold`. Ties are broken by the lowest `partner`.

    Both inputs have `tokens`, a sorted, non-empty array without duplicates, and `right` has `partner`. The
    threshold must be strictly between 0 and 1. Both inputs are read twice.
    """
    is_short = F.size("tokens") < _min_long_set_size(threshold)
    may_match_long = F.size("tokens") >= math.ceil(
        _min_long_set_size(threshold) * threshold
    )
    left = left.select("tokens").distinct()
    candidates = _find_subset_candidates(
        left.where(is_short), right.where(is_short), threshold
    ).unionByName(
        _find_rare_token_candidates(
            left.where(may_match_long), right.where(may_match_long), threshold
        )
    )
    n_shared = F.col("n_shared")
    union_size = F.size("tokens") + F.col("partner_size") - n_shared
    matches = candidates.where(
        n_shared * threshold.denominator >= union_size * threshold.numerator
    )
    scored = matches.select(
        "tokens", "partner", ratio(n_shared, union_size).alias("similarity")
    )
    return keep_first(scored, ["tokens"], [F.desc("similarity"), "partner"])


def find_signature_matches(
    queries: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `kind` and `other_kind` per shared signature, with `may_suffice` true if size and position filters pass.

    The inputs have `kind` (an ID), `size` and `core` (the tokens that may be shared, rarest first). A signature
    combines four of the rarest, which unrelated sets seldom share. To limit signatures for large sets, tokens are
    hashed into classes and combined only within a class: of 3c + 1 shared tokens, four must fall in one of c classes.
    See Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016).
    """
    num, denom = threshold.as_integer_ratio()
    size = F.col("size")
    other_size = F.col("other_size")

    def get_level(n_tokens: Column) -> Column:
        """Return log2 of the number of token classes, which is determined by the target set's size."""
        slack_per_class = max(
            _SIGNATURE_TOKENS,
            math.ceil(2 * (_signature_size(threshold) - 1) * (1 / threshold - 1)),
        )
        return F.ceil(
            F.log2(
                F.greatest(_n_spare(n_tokens, threshold) / slack_per_class, F.lit(1))
            )
        ).cast("int")

    levels = F.sequence(
        get_level(F.floor(size * num / denom)), get_level(F.floor(size * denom / num))
    )
    left = _generate_signatures(
        queries.withColumn("level", F.explode(levels)), threshold
    )
    right = _generate_signatures(
        targets.withColumn("level", get_level(size)), threshold
    )
    right = right.withColumnsRenamed(
        {name: f"other_{name}" for name in ("kind", "size", "most_shared")}
    )
    may_meet_threshold = (
        F.least("most_shared", "other_most_shared") * (num + denom)
        >= (size + other_size) * num
    )
    return tiled_join(left, right, ["signature"]).select(
        "kind", "other_kind", may_meet_threshold.alias("may_suffice")
    )


def _generate_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit each `signature` of a set with an overlap upper bound that holds if it is among the first shared."""
    n_classes = F.expr("shiftleft(1, level)")
    required_overlap = n_classes * (_signature_size(threshold) - 1) + 1
    prefix_length = (
        _n_spare(F.col("size"), threshold)
        + required_overlap
        - (F.col("size") - F.size("core"))
    )
    entries = F.transform(
        F.slice("core", 1, F.greatest(prefix_length, F.lit(0))),
        lambda token, index: F.struct(
            F.xxhash64(token).alias("hash"),
            (F.size("core") - index - 1).alias("n_after"),
        ),
    )
    classes = sets.withColumn("rest", entries).withColumn(
        "class", F.explode(F.sequence(F.lit(0), n_classes - 1))
    )
    class_entries = F.filter(
        "rest", lambda entry: F.pmod(entry.hash, n_classes) == F.col("class")
    )
    signatures = classes.select(
        "kind",
        "size",
        "level",
        class_entries.alias("rest"),
        F.xxhash64("level").alias("signature"),
    )
    for _ in range(_signature_size(threshold)):
        signatures = signatures.selectExpr(
            "kind",
            "size",
            "level",
            "rest",
            "signature",
            "posexplode(rest) AS (place, entry)",
        )
        remaining = F.slice("rest", F.col("place") + 2, F.size("rest"))
        signatures = signatures.withColumns(
            {"signature": F.xxhash64("signature", "entry.hash"), "rest": remaining}
        )
    max_overlap = F.least(F.col("size"), required_overlap + F.col("entry.n_after"))
    return signatures.select(
        "signature", "kind", "size", max_overlap.alias("most_shared")
    )


def _min_long_set_size(threshold: Fraction) -> int:
    """Return the smallest set size that can meet `threshold` with more than two unmatched tokens."""
    return math.ceil(3 / (1 - threshold))


def _signature_size(threshold: Fraction) -> int:
    """Return the number of tokens per signature, reduced at low thresholds where a match may share too few."""
    return min(_SIGNATURE_TOKENS, math.ceil(_min_long_set_size(threshold) * threshold))


def _n_spare(size: Column, threshold: Fraction) -> Column:
    """Return how many tokens can be unmatched while a set still shares a `threshold` fraction of its tokens."""
    slack = 1 - threshold
    return F.floor(size * slack.numerator / slack.denominator).cast("int")


def _find_subset_candidates(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find candidates for sets that allow at most two unmatched tokens, without enumerating pairs.

    Each set emits every subset that could be its intersection with a match. Of the right sets that emit
    a subset, only the smallest can be the best match, so a group of near-duplicates reduces to one row.
    """
    size = F.size("tokens")
    max_unmatched = _n_spare(size, threshold)
    first = F.col("first")
    second = F.col("second")

    def explode_subsets(sets: DataFrame) -> DataFrame:
        """Generate subsets by removing the tokens at 1-based positions `first` and `second` (0 removes nothing)."""
        return (
            sets.withColumn(
                "first",
                F.explode(
                    F.sequence(F.lit(0), F.when(max_unmatched > 0, size).otherwise(0))
                ),
            )
            .withColumn(
                "n_before",
                F.when((max_unmatched > 1) & (first > 0), first - 1).otherwise(0),
            )
            .withColumn("second", F.explode(F.sequence(F.lit(0), "n_before")))
            .withColumn(
                "subset",
                F.filter("tokens", lambda _, index: ~(index + 1).isin(first, second)),
            )
        )

    right_subsets = explode_subsets(right).select(
        "subset", size.alias("partner_size"), "partner"
    )
    best_per_subset = keep_first(right_subsets, ["subset"], ["partner_size", "partner"])
    matched = lookup(
        explode_subsets(left).select("tokens", "subset"),
        best_per_subset,
        ["subset"],
        "inner",
    )
    return matched.select(
        "tokens", "partner", "partner_size", F.size("subset").alias("n_shared")
    )


def _find_rare_token_candidates(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find candidates for long sets using `find_signature_matches`, scoring each pair once.

    Sets with an exact match skip the search, and sets with the same `size` and `core` are searched once.
    """
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    sets = materialize(
        combined.groupBy("tokens").agg(
            F.max("is_left").alias("is_left"), F.min("partner").alias("partner")
        )
    )
    exact_matches = sets.where("is_left AND partner IS NOT NULL").selectExpr(
        "tokens", "partner", "size(tokens) AS partner_size", "size(tokens) AS n_shared"
    )
    sets_with_core = materialize(_with_shared_tokens(sets.select("tokens", "partner")))
    set_groups = sets_with_core.groupBy("is_seeking", "core", "size").agg(
        F.min("partner").alias("partner")
    )
    set_groups = materialize(
        set_groups.withColumn("kind", F.monotonically_increasing_id())
    )
    queries = set_groups.where("is_seeking").drop("partner")
    targets = set_groups.where("NOT is_seeking")

    pairs = (
        find_signature_matches(queries, targets, threshold)
        .where("may_suffice")
        .select("kind", "other_kind")
        .distinct()
    )
    target_lookup = targets.selectExpr(
        "kind AS other_kind", "core AS other", "size AS partner_size", "partner"
    )
    pairs = lookup(
        lookup(pairs, queries, ["kind"], "inner"),
        target_lookup,
        ["other_kind"],
        "inner",
    ).selectExpr(
        "core",
        "size",
        "partner",
        "partner_size",
        "size(array_intersect(core, other)) AS n_shared",
    )
    best_matches = keep_first(
        pairs,
        ["core", "size"],
        [F.expr("n_shared / (size + partner_size)").desc(), "partner"],
    )
    matched = lookup(
        sets_with_core.where("is_seeking").drop("partner"),
        best_matches,
        ["core", "size"],
        "inner",
    )
    return matched.select(*exact_matches.columns).unionByName(exact_matches)


def _with_shared_tokens(sets: DataFrame) -> DataFrame:
    """Add each set's `size` and `core` (its tokens that occur on both sides of the join, rarest first).
    `is_seeking` marks the query sets, which have a null `partner`."""
    sets = sets.selectExpr(
        "*",
        "partner IS NULL AS is_seeking",
        "size(tokens) AS size",
        "sha2(to_json(tokens), 256) AS set_id",
    )
    tokens = sets.select("set_id", "is_seeking", F.explode("tokens").alias("token"))
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("n_sets"),
        has_multiple_values("is_seeking").alias("on_both_sides"),
    )
    shared = lookup(tokens, token_stats.where("on_both_sides"), ["token"], "inner")
    rarest_first = F.sort_array(F.collect_list(F.struct("n_sets", "token")))
    return sets.join(
        shared.groupBy("set_id").agg(rarest_first["token"].alias("core")), "set_id"
    ).drop("set_id")
