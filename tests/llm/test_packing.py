import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedloom.llm import jobs
from feedloom.llm.packing import assemble_sequences, pack_pieces
from feedloom.llm.packing_plan import SumIndex, best_fit_decreasing, plan_patterns
from feedloom.llm.tokenizing import TextEncoder, tokenize_and_chunk
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    table,
    with_extra_columns,
)

CHUNKS_SCHEMA = "doc_id long, piece int, length long"


def reference_chunks(tokenizer: Tokenizer, rows, max_length: int) -> Counter:
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            chunks[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    return chunks


def count_valid_sequences(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        *starts, end = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == starts and end <= capacity
    return len(sequences)


def n_sequences(patterns) -> int:
    return sum(pattern.n_sequences for pattern in patterns)


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [(jobs.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_on_edge_case_texts(tokenizer_dir, name, is_wordwise):
    rng = random.Random(8)
    fragments = [
        *"aZéÿİΣß語😀1.,!&'<  \n",
        "'s",
        "́",
        "̸",
        "\xa0",
        "\x1c",
        "\x85",
        "क़",
        "<|endoftext|>",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(6000)]
    tokenizer_json = (tokenizer_dir / name).read_text()
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.is_wordwise == is_wordwise
    actual = [
        ids for batch in encoder.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sum_index_finds_complement_when_one_exists():
    rng = random.Random(9)
    for _ in range(500):
        lengths, gap = rng.choices(range(1, 16), k=rng.randint(1, 7)), rng.randint(
            1, 30
        )
        sizes = [
            size
            for size in (1, 2, 3)
            if any(sum(subset) == gap for subset in combinations(lengths, size))
        ]
        complement = SumIndex(Counter(lengths), 30).take_complement(gap)
        if sizes:
            assert (sum(complement), len(complement)) == (gap, sizes[0]) and Counter(
                complement
            ) <= Counter(lengths)
        else:
            assert complement is None


def test_plan_assigns_every_chunk_exactly_once_at_any_scale():
    rng = random.Random(10)
    for _ in range(300):
        histogram = {
            rng.randint(1, 50): rng.choice([1, 2, 7, 10**12])
            for _ in range(rng.randint(0, 12))
        }
        assigned = Counter()
        for length_counts, count in plan_patterns(histogram, 50):
            assert 0 < sum(length_counts.elements()) <= 50 and count > 0
            assigned.update({length: n * count for length, n in length_counts.items()})
        assert assigned == histogram


def test_exact_complements_beat_best_fit_alone():
    histogram = {40: 6, 30: 12}
    assert (
        n_sequences(plan_patterns(histogram, 100))
        == 6
        < n_sequences(best_fit_decreasing(histogram, 100))
    )


def test_sample_is_chunked_correctly_and_packed_near_optimally(
    spark, sample_dir, documents, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_TOKENIZER))
    expected = reference_chunks(
        tokenizer, documents.select("doc_id", "text").collect(), jobs.SEQUENCE_LENGTH
    )
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lower_bound = math.ceil(sum(row.length for row in rows) / jobs.SEQUENCE_LENGTH)
    assert count_valid_sequences(rows, jobs.SEQUENCE_LENGTH) <= lower_bound + 1


def test_edge_case_rows_are_packed_into_sequences(spark, tokenizer_dir):
    tokenizer_path = str(tokenizer_dir / jobs.WORD_TOKENIZER)
    docs = [
        (1, None),
        (2, ""),
        (None, "a " * 15),
        (3, "a " * 16),
        (4, "twice"),
        (4, "twice"),
        (5, generate_text(1, 5000)),
    ]
    chunks_df = tokenize_and_chunk(
        with_extra_columns(table(spark, docs), "id", "length"), tokenizer_path, 16, 1
    )
    packed_df = pack_pieces(
        with_extra_columns(chunks_df, "Offset", "_rank", "sequence"), 16
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == reference_chunks(
        Tokenizer.from_file(tokenizer_path), docs, 16
    )
    assert_extra_columns_preserved(rows, "_rank", "sequence")

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(rows, 16)
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )


def test_packing_is_independent_of_partitioning(spark, configure):
    chunks_df = table(
        spark, [(n, 0, 9 if n % 3 else 1 + n % 40) for n in range(900)], CHUNKS_SCHEMA
    )
    baseline = set(pack_pieces(chunks_df, 64).collect())
    configure({"spark.sql.shuffle.partitions": "13"})
    assert set(pack_pieces(chunks_df.repartition(5), 64).collect()) == baseline


def test_empty_input_returns_no_rows(spark):
    assert jobs.packing_manifest(table(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(table(spark, [(1, 0, length)], CHUNKS_SCHEMA), 16)
