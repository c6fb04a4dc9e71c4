import random
import struct

import pyarrow as pa
import pytest
import sentencepiece

from feedloom.llm import jobs
from feedloom.llm.piece_model import PieceKind, PieceModel
from feedloom.llm.sentence_pieces import PieceTransducer, decode, encode
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    get_executed_plan,
    generate_text,
    table,
    with_extra_columns,
)

TEXT_FRAGMENTS = [*"aabbceht", "the", "ing", " ", " ", "    ", "\n", "\t", "▁"]
TEXT_FRAGMENTS += ["é", "é", "ﬁ", "Ａ", "語", "𠮷", "\0", "</s>", "12"]


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return tokenizer_dir / jobs.PIECE_MODEL


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_random_model(
    seed: int, is_bpe: bool, rules: str, extra_kind: int = PieceKind.CONTROL
) -> bytes:
    """Serialize a model with random pieces and scores. Unlike in a trained model, BPE scores tie and ignore length."""
    rng = random.Random(seed)
    texts = sorted(
        {*"abc▁"}
        | {"".join(rng.choices("aabbc▁", k=rng.randint(2, 4))) for _ in range(70)}
    )
    pieces = [("<unk>", 0.0, PieceKind.UNKNOWN), ("<s>", 0.0, extra_kind)]
    pieces += [
        (
            text,
            -float(rng.randint(1, 9) if is_bpe else rng.randint(1, 2**16) / 2**12),
            1,
        )
        for text in texts
    ]
    entries = (
        encode_field(1, text.encode()) + encode_field(2, score) + encode_field(3, kind)
        for text, score, kind in pieces
    )
    vocab_bytes = b"".join(encode_field(1, entry) for entry in entries)
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=seed % 2 == 0,
        escape_whitespaces=True,
        remove_extra_whitespaces=seed < 2,
    )
    return (
        vocab_bytes
        + encode_field(2, encode_field(3, 1 + is_bpe))
        + encode_field(3, normalizer.serialized_normalizer_spec())
    )


def assert_matches_sentencepiece(model: bytes, texts: list[str]) -> None:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    transducer = PieceTransducer(PieceModel.parse(model))
    ids = pa.concat_arrays(list(transducer.encode(pa.array(texts))))
    assert ids.to_pylist() == processor.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        processor.decode(token_ids) or "" for token_ids in ids.to_pylist()
    ]


def random_texts(n_texts: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(n_texts)
    ]


def test_matches_sentencepiece_on_edge_case_texts(model_file):
    runs = [
        unit * n for unit in (" ", "a", "-", "ab", "語") for n in (*range(40), 2000)
    ]
    assert_matches_sentencepiece(model_file.read_bytes(), random_texts(3000) + runs)


@pytest.mark.parametrize("is_bpe", [True, False], ids=["bpe", "unigram"])
@pytest.mark.parametrize(
    ("seed", "rules"),
    [(0, "nmt_nfkc"), (1, "identity"), (2, "identity"), (3, "identity")],
)
def test_matches_sentencepiece_on_random_models(seed, is_bpe, rules):
    assert_matches_sentencepiece(
        make_random_model(seed, is_bpe, rules), random_texts(500)
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(make_random_model(0, True, "identity", PieceKind.USER_DEFINED))


def test_matches_sentencepiece_on_sample_documents(
    spark, sample_dir, documents, model_file
):
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    encoded_df = jobs.piece_encodings(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(encoded_df)
    expected = {
        row.doc_id: (processor.encode(row.text), True) for row in documents.collect()
    }
    assert {
        row.doc_id: (row.ids, row.round_trips) for row in encoded_df.collect()
    } == expected


def test_edge_case_rows_round_trip(spark, model_file):
    texts = [None, "", " ", "</s>", "twice", "twice", generate_text(8, 100_000)]
    docs_df = with_extra_columns(
        table(spark, ((None, text) for text in texts)), "IDS", "_encoded"
    )
    rows = decode(
        encode(docs_df, str(model_file)), str(model_file), text_column="decoded"
    ).collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert_extra_columns_preserved(rows, "_encoded")
    assert encode(table(spark, []), str(model_file)).collect() == []


def test_decodes_edge_case_token_ids(spark, model_file):
    bos_id, eos_id, the_id, byte_offset = 1, 2, 272, 3
    expected = {
        (): "",
        (bos_id, the_id, the_id, eos_id): "the the",
        (the_id, None, -1, 32_000): "the ⁇  ⁇  ⁇ ",
        (
            byte_offset + 0xC3,
            byte_offset + 0xA9,
            byte_offset + 0xE8,
            byte_offset + 0xAA,
        ): "é��",
    }
    ids_df = table(
        spark, [*((list(ids),) for ids in expected), (None,)], "ids array<long>"
    )
    assert [row.text for row in decode(ids_df, str(model_file)).collect()] == [
        *expected.values(),
        "",
    ]
