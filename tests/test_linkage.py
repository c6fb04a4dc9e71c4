"""Tests for learned record linkage on a synthetic population with known ground truth."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from feedloom.feeds import A_CUSTOMERS
from feedloom.matching import linkage
from feedloom.matching.jobs import learned_customer_linkage
from feedloom.plans.dataset import open_dataset
from tests.deliveries import write_landing_tables, raw_rows

PLACEHOLDERS = {
    2: ("WALK-IN", "customer"),
    8: (" unknown", "user "),
    49: ("Test", "User 2"),
    700: ("Guest", "Customer"),
}


@pytest.fixture(scope="module")
def population(tmp_path_factory) -> str:
    """Generate accounts keyed `<person>/<account>`, with noisy duplicates, shared emails and placeholder names."""
    rng = random.Random(11)

    def random_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=6)).title()

    first_names, last_names, initial_accounts, later_accounts = (
        [random_name() for _ in range(400)],
        [random_name() for _ in range(3000)],
        [],
        [],
    )
    for person in range(1200):
        first, last, email = (
            rng.choice(first_names),
            rng.choice(last_names),
            f"p{person}@mail.example",
        )
        initial_accounts.append(
            (
                f"{person}/1",
                first,
                last,
                email if person < 1100 else "desk@office.example",
                "GOLD",
            )
        )
        if person < 240:
            variants = [
                (first.upper(), f"{last}, Jr.", email.replace("@", "+shop@"))
            ] * 3
            variants += [
                (first[:-1], last, email),
                (first, random_name(), email),
                (first, last, None),
            ]
            later_accounts.append((f"{person}/2", *variants[person % 6], "SILVER"))
        elif person < 340:
            relative = rng.choice(first_names), rng.choice([last, random_name()])
            later_accounts.append((f"relative of {person}/1", *relative, email, None))
    for size, placeholder in PLACEHOLDERS.items():
        emails = (f"g{size}-{i}@mail.example" if i % 2 else None for i in range(size))
        later_accounts += [
            (f"guest {size}-{i}/1", *placeholder, email, None)
            for i, email in enumerate(emails)
        ]
    later_accounts += [
        (f"namesake {i}/1", "Ulla", "Quist", f"u{i}@mail.example", None)
        for i in range(2)
    ]
    later_accounts.append(("namesake 2/1", "Ulla", "Quist", None, None))
    rows = [
        row
        for landed_at, accounts in (
            ("2024-01-01", initial_accounts),
            ("2024-02-01", later_accounts),
        )
        for row in raw_rows(
            landed_at, landed_at, *((*account, "Web", "true") for account in accounts)
        )
    ]
    return write_landing_tables(
        tmp_path_factory.mktemp("population"), {A_CUSTOMERS.table: rows}
    )


def pairs_within_groups(groups: dict[str, str]) -> set[tuple[str, str]]:
    members = defaultdict(list)
    for account, group in sorted(groups.items()):
        members[group].append(account)
    return {pair for accounts in members.values() for pair in combinations(accounts, 2)}


def test_links_duplicate_accounts_but_not_households_offices_or_guests(
    spark, population, warehouse
):
    golden_records = {
        row.person_key: row
        for row in learned_customer_linkage(spark, population, warehouse.root).collect()
    }

    links_table = warehouse.table(
        "silver/customer_links", {"customer_key": "string", "person_key": "string"}
    )
    links = dict(links_table.read().collect())
    predicted_pairs = pairs_within_groups(links)
    true_pairs = pairs_within_groups(
        {account: account.partition("/")[0] for account in links}
    )
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs) and len(
        predicted_pairs & true_pairs
    ) >= 0.9 * len(true_pairs)
    assert {key: row.n_accounts for key, row in golden_records.items()} == Counter(
        links.values()
    )
    assert (golden_records["5/1"].email, golden_records["5/1"].customer_segment) == (
        "p5@mail.example",
        "SILVER",
    )
    assert not [
        pair
        for pair in predicted_pairs
        if any(account.startswith(("guest", "namesake")) for account in pair)
    ]


def test_sample_accounts_with_placeholder_names_are_not_merged(
    spark, large_sample_dir, warehouse
):
    golden_df = learned_customer_linkage(spark, large_sample_dir, warehouse.root)

    links_df = warehouse.table(
        "silver/customer_links", {"customer_key": "string", "person_key": "string"}
    ).read()
    deliveries_df = open_dataset(spark, large_sample_dir).customer_deliveries()
    placeholder_links = links_df.join(
        deliveries_df.where("lower(first_name) = 'unknown'"),
        "customer_key",
        "left_semi",
    ).collect()
    assert (
        len({row.person_key for row in placeholder_links})
        == len(placeholder_links)
        >= 8
    )
    assert golden_df.where("n_accounts > 1").count() > 100


def test_agreement_counts_match_brute_force(spark, population):
    accounts_df = linkage.with_features(
        linkage.build_account_profiles(
            open_dataset(spark, population).customer_deliveries()
        )
    )
    features = [
        [(name, row[name], row[f"{name}_chance"]) for name in linkage.FEATURES]
        for row in accounts_df.collect()
    ]

    def get_agreement_pattern(left_features: list, right_features: list) -> tuple:
        shared = [
            (left[0], left[2])
            for left, right in zip(left_features, right_features)
            if left == right and left[1] is not None
        ]
        return (
            (*shared, (linkage.HAVE_MAILBOXES, 1.0))
            if left_features[-1][1] and right_features[-1][1]
            else tuple(shared)
        )

    expected = Counter(
        get_agreement_pattern(*pair) for pair in combinations(features, 2)
    )

    assert linkage.count_agreements(accounts_df) == expected


@pytest.mark.parametrize("n_accounts", [0, 1])
def test_handles_too_few_accounts_for_training(spark, tmp_path, n_accounts):
    rows = raw_rows("1.csv", "2024-01-01", *[("A-1", *[None] * 6)] * n_accounts)
    assert (
        learned_customer_linkage(
            spark, write_landing_tables(tmp_path, {A_CUSTOMERS.table: rows})
        ).count()
        == n_accounts
    )
