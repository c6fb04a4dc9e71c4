"""Unsupervised probabilistic record linkage of customer accounts, without enumerating pairs.

Uses the Fellegi-Sunter (1969) model, fitted by expectation-maximization. Each account pair belongs to one
of three classes: same person, same household or unrelated. Each class has its own probabilities of agreeing
on first initial, first name, last name and mailbox. Unrelated accounts agree at the value's frequency, so a
rare name is strong evidence and a shared office mailbox is not. Conflicting mailboxes count against a match,
a missing mailbox is neutral, and placeholder names are treated as missing.

All pairs are covered by aggregate counts. A group of n accounts that agree on a set of features contains
n(n-1)/2 pairs, and inclusion-exclusion gives the number of pairs that agree on exactly those features.
The cost is linear in the number of accounts, regardless of how many share a value.
"""

import math
from collections import Counter
from dataclasses import astuple, dataclass
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import blank_to_null
from feedloom.operators.components import with_component
from feedloom.operators.joins import lookup
from feedloom.plans.customers import ATTRIBUTES
from feedloom.runtime import materialize

FEATURES = ("initial", "first", "last", "mailbox")

# All valid non-empty agreement patterns. Matching first names imply matching initials.
PATTERNS = [
    pattern
    for size in range(1, len(FEATURES) + 1)
    for pattern in combinations(FEATURES, size)
    if "initial" in pattern or "first" not in pattern
]

# A pair's matching features, each with its u-probability: the probability that an unrelated account shares the value.
Agreement = tuple[tuple[str, float], ...]
# Marker added to an agreement when both accounts have a mailbox to compare.
HAVE_MAILBOXES = "have_mailboxes"

# A name consisting only of these words (case-insensitive) is a placeholder.
PLACEHOLDER_WORDS = (
    *(
        "anonymous",
        "cash",
        "client",
        "customer",
        "default",
        "guest",
        "in",
        "n/a",
        "name",
        "no",
        "none",
        "null",
    ),
    *("test", "unknown", "user", "walk"),
)

# Matches a suffix after a comma, or any non-letter character.
_NON_NAME_PATTERN = r",.*|[^\p{L}\p{M}]"
_NAME_COLUMNS = ATTRIBUTES[:2]
_PRIOR_PAIRS = 20
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinkageModel:
    """Class proportions over all pairs and per-class agreement probabilities. Defaults are the priors."""

    person_share: float
    household_share: float
    person_initial: float = 0.97
    person_first_given_initial: float = 0.9
    person_last: float = 0.9
    person_mailbox: float = 0.85
    household_last: float = 0.5

    def class_weights(self, u_probs: dict):
        """Return the joint probability of each class and agreement on exactly the features in `u_probs`.

        Values in `u_probs` may be numbers or Spark columns.
        """

        def likelihood(feature: str, rate: float) -> float:
            return rate if feature in u_probs else 1 - rate

        person = self.person_share * likelihood("initial", self.person_initial)
        person *= (
            likelihood("first", self.person_first_given_initial)
            if "initial" in u_probs
            else 1
        )
        person *= likelihood("last", self.person_last)
        name_u_prob = u_probs.get("first", u_probs.get("initial", 1.0))
        household = (
            name_u_prob * self.household_share * likelihood("last", self.household_last)
        )
        if "mailbox" in u_probs or HAVE_MAILBOXES in u_probs:
            person = person * likelihood("mailbox", self.person_mailbox)
            household = household * likelihood("mailbox", 1.0)
        unrelated = name_u_prob * u_probs.get("last", 1.0) * u_probs.get("mailbox", 1.0)
        return (
            person,
            household,
            unrelated * (1 - self.person_share - self.household_share),
        )

    def match_probability(self, u_probs: dict):
        """Return the posterior probability that a pair agreeing on exactly these features is the same person."""
        person, household, unrelated = self.class_weights(u_probs)
        return person / (person + household + unrelated)


def build_account_profiles(deliveries: DataFrame) -> DataFrame:
    """Return one row per customer key with each attribute's latest known value and the latest `landed_at`."""
    recency = F.struct("landed_at", "client_source", "file_name", "line_num")
    cleaned = deliveries.withColumns(
        {name: F.when(~_is_placeholder(), F.col(name)) for name in _NAME_COLUMNS}
    )
    return cleaned.groupBy("customer_key").agg(
        *_latest_non_empty_attributes(recency), F.max("landed_at").alias("landed_at")
    )


def with_features(profiles: DataFrame) -> DataFrame:
    """Add each feature and its `<feature>_chance`, the probability that another account shares the value by chance.

    The probability is null for values that are unique to one account.
    """
    first, last = (
        blank_to_null(F.regexp_replace(F.lower(name), _NON_NAME_PATTERN, ""))
        for name in _NAME_COLUMNS
    )
    mailbox = F.regexp_replace(F.lower("email"), r"\+[^@]*", "")
    values = (F.left(first, F.lit(1)), first, last, mailbox)
    accounts = materialize(profiles.withColumns(dict(zip(FEATURES, values))))
    frequencies = materialize(_compute_value_frequencies(accounts))
    for feature in FEATURES:
        feature_freqs = frequencies.where(F.col("feature") == feature)
        accounts = lookup(
            accounts,
            feature_freqs.selectExpr(
                f"value AS {feature}", f"chance AS {feature}_chance"
            ),
            [feature],
        )
    return materialize(accounts)


def count_agreements(accounts: DataFrame) -> dict[Agreement, int]:
    """Return the exact number of account pairs per agreement, including pairs with no matching features."""
    size_aggs = F.count("*").alias("n"), F.count("mailbox").alias("n_with_mailbox")
    blocks = (
        _assign_blocks(accounts)
        .groupBy("pattern", "values", "chances")
        .agg(*size_aggs)
        .where("n > 1")
    )
    n_ordered_pairs = (
        F.expr(f"sum(CAST({n} AS decimal(19,0)) * ({n} - 1))")
        for n in ("n", "n_with_mailbox")
    )
    pair_counts, mailbox_pair_counts = (
        Counter({(): math.comb(n, 2)}) for n in accounts.agg(*size_aggs).first()
    )
    for pattern_id, u_probs, *counts in (
        blocks.groupBy("pattern", "chances").agg(*n_ordered_pairs).collect()
    ):
        agreement = tuple(zip(PATTERNS[pattern_id], u_probs))
        pair_counts[agreement], mailbox_pair_counts[agreement] = (
            int(count) // 2 for count in counts
        )
    with_mailboxes = {
        (*agreement, (HAVE_MAILBOXES, 1.0)): n
        for agreement, n in _to_exact_counts(mailbox_pair_counts).items()
    }
    return dict(
        sorted(
            (
                with_mailboxes | _to_exact_counts(pair_counts - mailbox_pair_counts)
            ).items()
        )
    )


def fit(agreement_counts: dict[Agreement, int]) -> LinkageModel:
    """Fit the model to the output of `count_agreements`, starting from about one related pair per ten accounts."""
    n_pairs = max(sum(agreement_counts.values()), 1)
    prior_share = 0.1 / math.sqrt(2 * n_pairs)
    prior = model = LinkageModel(person_share=prior_share, household_share=prior_share)

    def estimate_rate(n_agreeing: float, n_total: float, prior_rate: float) -> float:
        return (n_agreeing + _PRIOR_PAIRS * prior_rate) / (n_total + _PRIOR_PAIRS)

    for _ in range(_MAX_ITERATIONS):
        person, household = _compute_expected_pairs(model, agreement_counts)
        previous = model
        model = LinkageModel(
            person_share=(person["any"] + prior.person_share) / (n_pairs + 1),
            household_share=(household["any"] + prior.household_share) / (n_pairs + 1),
            person_initial=estimate_rate(
                person["initial"], person["any"], prior.person_initial
            ),
            person_first_given_initial=estimate_rate(
                person["first"], person["initial"], prior.person_first_given_initial
            ),
            person_last=estimate_rate(person["last"], person["any"], prior.person_last),
            person_mailbox=estimate_rate(
                person["mailbox"], person["any"], prior.person_mailbox
            ),
            household_last=estimate_rate(
                household["last"], household["any"], prior.household_last
            ),
        )
        if all(
            math.isclose(new, old, rel_tol=1e-4)
            for new, old in zip(astuple(model), astuple(previous))
        ):
            break
    return model


def link_accounts(
    accounts: DataFrame, model: LinkageModel, threshold: float = 0.9
) -> DataFrame:
    """Return each account's `person_key` and the `match_probability` of its strongest link (null if unlinked).

    A block is linked only if its lowest-scoring pair meets `threshold`. This prevents accounts with the same
    name but different mailboxes from being linked transitively through an account with no mailbox.
    """

    def score_match(extra_features: dict[str, float]) -> Column:
        def score_pattern(pattern_id: int, pattern: tuple[str, ...]) -> Column:
            u_probs = {
                feature: F.get("chances", index)
                for index, feature in enumerate(pattern)
            }
            return F.when(
                F.col("evidence.pattern") == pattern_id,
                model.match_probability(u_probs | extra_features),
            )

        return F.coalesce(*starmap(score_pattern, enumerate(PATTERNS)))

    block_members = _assign_blocks(accounts).withColumn(
        "evidence", F.struct("pattern", "values")
    )
    candidates = block_members.where(score_match({}) >= threshold)
    has_mailbox_conflict = F.min("mailbox") != F.max("mailbox")
    min_probability = F.when(
        has_mailbox_conflict, score_match({HAVE_MAILBOXES: 1.0})
    ).otherwise(score_match({}))
    blocks = candidates.groupBy("evidence", "chances").agg(
        F.count("*").alias("n"), min_probability.alias("probability")
    )
    matched_blocks = blocks.where(
        (F.col("n") > 1) & (F.col("probability") >= threshold)
    ).select("evidence", "probability")
    matched_members = lookup(
        candidates.select("customer_key", "evidence"),
        matched_blocks,
        ["evidence"],
        "inner",
    )
    edges = matched_members.unionByName(
        accounts.select("customer_key"), allowMissingColumns=True
    )
    components = with_component(edges, "customer_key", "evidence", "person_key")
    return components.groupBy("customer_key", "person_key").agg(
        F.max("probability").alias("match_probability")
    )


def build_golden_records(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per person, taking each attribute from the most recently delivered account that has a value."""
    return (
        accounts.join(links, "customer_key")
        .groupBy("person_key")
        .agg(
            *_latest_non_empty_attributes(F.struct("landed_at", "customer_key")),
            F.count("*").alias("n_accounts"),
            F.min("match_probability").alias("least_match_probability"),
        )
    )


def _to_exact_counts(inclusive_counts: Counter) -> dict[Agreement, int]:
    """Convert counts of pairs agreeing on at least a feature set to counts of pairs agreeing on exactly that set."""
    exact_counts = Counter(inclusive_counts)
    for agreement in sorted(exact_counts, key=len, reverse=True):
        for n_features in range(len(agreement)):
            for subset in exact_counts.keys() & combinations(agreement, n_features):
                exact_counts[subset] -= exact_counts[agreement]
    return dict(+exact_counts)


def _is_placeholder() -> Column:
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *_NAME_COLUMNS)), F.lit(r"[\p{L}\p{M}/]+"), 0
    )
    return F.forall(words, lambda word: word.isin(*PLACEHOLDER_WORDS))


def _latest_non_empty_attributes(recency: Column) -> list[Column]:
    return [
        F.max_by(name, F.when(F.col(name).cast("string") != "", recency)).alias(name)
        for name in ATTRIBUTES
    ]


def _compute_value_frequencies(accounts: DataFrame) -> DataFrame:
    """Estimate the relative frequency (`chance`) of each `feature` and `value` shared by multiple accounts.

    Counts are rounded to powers of two to bound the number of distinct agreements. A value that occurs
    exactly twice often belongs to one person, so its raw count is unreliable. Such values use a Good-Turing
    estimate instead, based on how many values of that feature occur three times rather than twice.
    """
    count = F.col("count")
    values = accounts.unpivot([], list(FEATURES), "feature", "value").where(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy("feature", "value").count().where(count > 1)
    good_turing_count = F.least(
        (3 * F.count_if(count == 3) + 1) / (F.count_if(count == 2) + 1), F.lit(2.0)
    )
    estimates = lookup(
        value_counts,
        value_counts.groupBy("feature").agg(good_turing_count.alias("if_twice")),
        ["feature"],
    )
    frequency = F.when(count == 2, F.col("if_twice")).otherwise(
        F.pow(2.0, F.round(F.log2(count)))
    )
    return estimates.select(
        "feature", "value", (frequency / max(accounts.count(), 1)).alias("chance")
    )


def _assign_blocks(accounts: DataFrame) -> DataFrame:
    """Return one row per account and agreement pattern, with the blocking `values` and their `chances`.

    A pattern is included only if each of its values also occurs in another account.
    """
    block_structs = (
        F.struct(
            F.lit(pattern_id).alias("pattern"),
            F.array(*pattern).alias("values"),
            F.array(*(f"{feature}_chance" for feature in pattern)).alias("chances"),
        )
        for pattern_id, pattern in enumerate(PATTERNS)
    )
    block_members = accounts.select(
        "customer_key", "mailbox", F.inline(F.array(*block_structs))
    )
    return block_members.where(F.forall("chances", F.isnotnull))


def _compute_expected_pairs(
    model: LinkageModel, agreement_counts: dict[Agreement, int]
) -> tuple[Counter, Counter]:
    """Compute expected same-person and same-household pair counts (E-step), in total (`any`) and per matching feature."""
    person, household = Counter(), Counter()
    for agreement, n_pairs in agreement_counts.items():
        weights = model.class_weights(u_probs := dict(agreement))
        for feature in ("any", *u_probs):
            person[feature] += n_pairs * weights[0] / sum(weights)
            household[feature] += n_pairs * weights[1] / sum(weights)
    return person, household
