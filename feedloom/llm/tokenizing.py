"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from feedloom.llm.batches import (
    array_from_bytes,
    encode_by_word,
    slice_batches,
    list_sizes,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from feedloom.llm.columns import text_or_empty

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_BATCH_BYTES = 40 * 2**20
_ENCODE_BATCH_SIZE = 256
_PUNCTUATION = '!"#$%&)*,.:;?'

# Normalizer and pre-tokenizer config of a tokenizer that drops whitespace and ends a word after each run of letters.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per chunk of at most `max_length` tokens.

    The output has the id column, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (token ids packed as little-endian int32). All other columns are dropped.

    Each text is encoded without special tokens, then `eos_token_id` is appended, so a null or empty text yields
    only that token. Documents longer than `max_length` are split, and only the last chunk may be shorter. Rows
    with null or duplicate ids are chunked independently. Empty input returns an empty DataFrame.

    `tokenizer_file` is a JSON file from the `tokenizers` library and only needs to exist on the driver.
    """
    if max_length < 1:
        raise ValueError(f"A piece must hold at least one id, not {max_length}.")
    # Safe to broadcast: the vocabulary does not grow with the corpus.
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            doc_ids = batch["id"]
            for encoded in encoder.encode(batch["text"]):
                yield _build_chunk_batch(doc_ids, encoded, max_length, eos_token_id)
                doc_ids = doc_ids[len(encoded) :]

    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


class TextEncoder:
    """Encode text as token ids using the `tokenizers` library.

    If the tokenizer config shows that words are encoded independently, each distinct word in a batch is encoded
    only once, which is several times faster. Otherwise, each text is encoded in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.is_wordwise = _is_wordwise(config)
        if self.is_wordwise:
            suffix = config["model"]["end_of_word_suffix"]
            vocabulary = config["model"]["vocab"]
            self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in batches, preserving input order."""
        if self.is_wordwise:
            return encode_by_word(pc.ascii_split_whitespace(texts), self._encode_words)
        return (
            self._encode_each(texts[i : i + _ENCODE_BATCH_SIZE].to_pylist())
            for i in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting off trailing punctuation to reduce the number of distinct values.

        This is safe because the tokenizer already treats punctuation after a letter as a separate word.
        """
        separated = pc.replace_substring_regex(
            words, f"([A-Za-zÀ-ÖØ-öø-ÿ])([{_PUNCTUATION}]+)$", r"\1 \2"
        )
        encoded = encode_by_word(pc.split_pattern(separated, " "), self._encode_parts)
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        order = np.argsort(~is_alpha, kind="stable")
        sorted_parts = parts.take(order).to_numpy(zero_copy_only=False).tolist()
        n_alpha = int(is_alpha.sum())
        alpha_batches = [
            sorted_parts[i : min(i + _ENCODE_BATCH_SIZE, n_alpha)]
            for i in range(0, n_alpha, _ENCODE_BATCH_SIZE)
        ]
        encoded = pa.concat_arrays(
            [
                *map(self._encode_together, alpha_batches),
                self._encode_each(sorted_parts[n_alpha:]),
            ]
        )
        return encoded.take(np.argsort(order, kind="stable"))

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as a single string and split the result at end-of-word tokens.

        Each word yields at least one such token, so the boundaries are unambiguous when the counts match.
        Otherwise, fall back to encoding each word separately.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.int32)
        word_ends = np.flatnonzero(self._ends_word[token_ids]) + 1
        return (
            build_list_array(token_ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return build_list_array(
            np.fromiter(chain.from_iterable(encoded), np.int32), sizes_to_offsets(sizes)
        )


def _is_wordwise(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step == _WORDWISE_SPLIT
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(string.whitespace + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, eos_token_id: int
) -> pa.RecordBatch:
    sizes = list_sizes(encoded).astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(sizes), eos_token_id
    ).astype("<i4", copy=False)
    n_chunks = sizes // max_length + 1
    doc_index = np.repeat(np.arange(len(sizes)), n_chunks)
    chunk_index = concat_ranges(np.zeros_like(sizes), n_chunks)
    start = chunk_index * max_length
    length = np.minimum(sizes[doc_index] + 1 - start, max_length)
    packed_ids = array_from_bytes(
        token_ids, sizes_to_offsets(length) * token_ids.itemsize, pa.binary()
    )
    columns = {
        "piece": chunk_index.astype(np.int32),
        "start": start,
        "length": length,
        "ids": packed_ids,
    }
    return pa.record_batch({"id": doc_ids.take(doc_index), **columns})
