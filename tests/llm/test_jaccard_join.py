import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm.jaccard_blocks import Block, BlockMember, ties
from feedloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from feedloom.llm.shingles import PrefixFilter, shingle_sets
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    table,
    with_extra_columns,
)

SMALL_BLOCK_SIMILARITY = SimilarityConfig(width=2, threshold=0.6, block_texts=3)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def reference_jaccard_join(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    sets = [get_shingles(text, similarity.width) for text in texts]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and Fraction(*pair[2:]) >= Fraction(str(similarity.threshold))
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate distinct texts by repeatedly applying small edits. Many share a common passage."""
    rng = random.Random(seed)
    texts = [
        (generate_text(0, 30) + " ") * (n % 2) + generate_text(n, rng.randint(1, 70))
        for n in range(1, 25)
    ]
    for _ in range(300):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(1, 4)):
            i = rng.randrange(len(words) + 1)
            words[i : i + rng.randint(0, 2)] = rng.choices(
                ["the", "of", "OF", "é"], k=rng.randint(0, 2)
            )
        texts.append(" ".join(words))
    return rng.sample(sorted(set(texts)), len(set(texts)))


def make_block(texts: list[str], threshold: Fraction, n_orders: int) -> Block:
    tokens, offsets = shingle_sets(pa.array(texts), 3)
    members = [
        BlockMember(0, False, node, shingles)
        for node, shingles in enumerate(np.split(tokens, offsets[1:-1]))
    ]
    return Block(members, PrefixFilter(threshold, n_orders, np.zeros(1, np.uint8)))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85), SMALL_BLOCK_SIMILARITY],
    ids=["usual blocks", "tiny blocks"],
)
def test_components_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.width)
    labels = list(range(len(texts)))
    for a, b, *_ in reference_jaccard_join(texts, similarity):
        labels = [
            min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
            for label in labels
        ]
    expected = [
        (len(get_shingles(text, similarity.width)), label, labels.count(label))
        for text, label in zip(texts, labels)
    ]

    rows = (
        group_near_duplicates(table(spark, enumerate(texts)), similarity)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_shingles, row.component_id, row.component_size) for row in rows
    ] == expected


def test_similar_pairs_match_brute_force(spark):
    texts = generate_near_duplicates(9)
    pairs = find_similar_pairs(
        table(spark, enumerate(texts + texts[:9])), SMALL_BLOCK_SIMILARITY
    ).collect()
    assert sorted(map(tuple, pairs)) == reference_jaccard_join(
        texts, SMALL_BLOCK_SIMILARITY
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    numbers = [str(n) for n in range(24)]
    n_long_shingles = len(get_shingles(long_text, 5))
    rows = [
        *((1, None, 0, 1), (2, "", 0, 2), (3, " \n", 0, 3), (None, "", 0, None)),
        *(
            (4, "a B", 1, 4),
            (5, " A\tb\n", 1, 4),
            (6, "a b c", 1, 6),
            (7, "É", 1, 7),
            (8, "é", 1, 8),
        ),
        *(
            (9, "twice", 1, 9),
            (9, "twice", 1, 9),
            (None, "twice", 1, 9),
            (9, "same id", 1, 9),
        ),
        *(
            (10, long_text + " more", n_long_shingles + 1, 10),
            (11, long_text, n_long_shingles, 10),
        ),
        # Sharing 16 of 20 shingles exactly meets the threshold.
        *(
            (12, " ".join(numbers), 20, 12),
            (13, " ".join(numbers[:20]), 16, 12),
            (14, " ".join(numbers[5:]), 15, 14),
        ),
    ]
    docs_df = with_extra_columns(
        table(spark, (row[:2] for row in rows)),
        "Component_Id",
        "_text_key",
        "node",
        "id",
    )
    grouped_rows = group_near_duplicates(docs_df).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_shingles, row.component_id) for row in grouped_rows
    ) == Counter(rows)
    assert_extra_columns_preserved(grouped_rows, "_text_key", "node", "id")

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, None, 4, 6, 7, 8, 9, 9, 10, 12, 14]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []


def test_each_additional_token_order_prunes_candidates():
    texts = [
        f"{generate_text(n % 40, 8)} {generate_text(n + 100, 60)}" for n in range(400)
    ]
    n_candidates = [
        sum(
            len(block.candidates(member.tokens, index))
            for index, member in enumerate(block.residents)
        )
        for block in (
            make_block(texts, Fraction(4, 5), n_orders) for n_orders in (1, 2, 3)
        )
    ]
    assert n_candidates[0] > n_candidates[1] > n_candidates[2]


def test_long_prefix_mismatch_bound_holds_for_similar_sets():
    for threshold in (Fraction(1, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)):
        prefix_filter = PrefixFilter(threshold, 1, np.zeros(1, np.uint8))
        for size in range(1, 300):
            full_set = np.arange(size)
            subset = full_set[size - math.ceil(threshold * size) :]
            for left, right in ((full_set, subset), (subset, full_set)):
                prefix, max_unmatched = prefix_filter.long_prefix(left)
                assert (
                    len(set(prefix) - set(prefix_filter.long_prefix(right)[0]))
                    <= max_unmatched
                )


def test_near_duplicate_cluster_avoids_all_pairs_comparison(monkeypatch):
    block = make_block(
        [f"{generate_text(0, 100)} {n}" for n in range(400)], Fraction(4, 5), 3
    )
    verified = []
    verify = block.verify
    monkeypatch.setattr(
        block,
        "verify",
        lambda tokens, others: verified.extend(others) or verify(tokens, others),
    )
    assert sorted(ties(block, iter(()))) == [(node, 0) for node in range(1, 400)]
    assert len(verified) < 2 * 400


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
