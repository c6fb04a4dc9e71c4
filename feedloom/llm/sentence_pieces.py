"""SentencePiece encoding and decoding as a cascade of weighted finite-state transducers.

    text  o  normaliser  o  (pieces | fallback)*  o  merge acceptor   ->   shortest path   ->   token ids

Here `o` is composition and `|` is union. A model is compiled once and distributed to the executors. Unigram
models weight each piece by its negated score and use no acceptor. BPE models store the weights in the acceptor.
Both produce the same token ids as the SentencePiece library. Decoding inverts the piece transducer. Neither
operation requires a shuffle.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import batches
from feedloom.llm.batches import (
    array_to_bytes,
    array_from_bytes,
    list_sizes,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    chunk_by_size,
)
from feedloom.llm.columns import unused_column_names, text_or_empty
from feedloom.llm.piece_automata import Arcs, Lexicon, MergeAcceptor, shortest_path
from feedloom.llm.piece_model import SPACE_MARK, PieceKind, PieceModel
from feedloom.llm.sharing import Shared

# Unigram models score an out-of-vocabulary character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_BATCH_BYTES = 40 * 2**20
_LATTICE_BYTES = 2**17


def encode(
    df: DataFrame,
    model_file: str,
    text_column: str = "text",
    ids_column: str = "ids",
    *,
    verify: bool = False,
) -> DataFrame:
    """Add a column of token ids for each row's full text, without BOS or EOS tokens.

    With `verify`, also decode the ids and add `round_trips`, which is true if the result equals the input. It is
    false if normalisation changes the text or if the text contains U+2581, which every model treats as a space.

    Null or empty text yields an empty list. Control strings such as `</s>` are treated as plain text. Rows are encoded
    independently, including duplicates, and empty input yields empty output. Only the calling machine needs `model_file`.
    """
    shared_transducer = _load_shared_transducer(df, model_file)

    @F.arrow_udf("ids array<int>, round_trips boolean")
    def encode_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            chunk
            for batch in text_batches
            for chunk in _chunk_texts(batch.cast(pa.string()), _BATCH_BYTES)
        ):
            for ids in shared_transducer.value.encode(texts):
                source_texts = texts[: len(ids)]
                texts = texts[len(ids) :]
                round_trips = (
                    pc.equal(shared_transducer.value.decode(ids), source_texts)
                    if verify
                    else pa.nulls(len(ids), pa.bool_())
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["ids", "round_trips"]
                )

    (temp_column,) = unused_column_names(df, "encoded")
    output_columns = {ids_column: F.col(temp_column).ids} | (
        {"round_trips": F.col(temp_column).round_trips} if verify else {}
    )
    return (
        df.withColumn(temp_column, encode_udf(text_or_empty(text_column)))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def decode(
    df: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Add a column of text decoded from each list of token ids.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids
    decode as the unknown piece. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    shared_transducer = _load_shared_transducer(df, model_file)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return shared_transducer.value.decode(ids)

    return df.withColumn(
        text_column, decode_udf(F.col(ids_column).try_cast("array<int>"))
    )


class PieceTransducer:
    """A SentencePiece model compiled for encoding and decoding."""

    def __init__(self, model: PieceModel) -> None:
        pieces = model.ids_of(PieceKind.NORMAL)
        scores = np.array(model.scores)
        self._squeezes_spaces = model.squeezes_spaces
        self._adds_leading_space = model.adds_leading_space
        self._rules = Lexicon(
            {source: rule_id for rule_id, source in enumerate(model.rewrites)}
        )
        self._replacements = list(model.rewrites.values())

        self._acceptor = MergeAcceptor(pieces, model.scores) if model.is_bpe else None
        self._lexicon = Lexicon(self._acceptor.reachable if self._acceptor else pieces)
        self._fallback = len(scores)
        unigram_weights = -np.append(
            scores, scores[list(pieces.values())].min() - _UNKNOWN_PENALTY
        )
        self._weights = np.zeros(len(scores) + 1) if model.is_bpe else unigram_weights
        self._keeps_words_apart = not any(" " in piece.lstrip(" ") for piece in pieces)

        (self._unknown,) = model.ids_of(PieceKind.UNKNOWN).values()
        byte_piece_ids = model.ids_of(PieceKind.BYTE)
        self._byte_ids = np.array(
            [
                byte_piece_ids[f"<0x{byte:02X}>"]
                for byte in range(256 * model.byte_fallback)
            ]
        )
        self._surfaces = pa.array(
            [*_surfaces(model, is_first=False), *_surfaces(model, is_first=True)],
            pa.binary(),
        )
        self._starts_text = np.array(model.kinds) != PieceKind.CONTROL
        if model.squeezes_spaces and " " in pieces:
            self._starts_text[pieces[" "]] = False

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in batches, preserving input order."""
        return batches.encode_by_word(
            self._words(self._normalise(texts)), self._encode_words
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(list_sizes(id_lists))
        ids = np.where((ids >= 0) & (ids < self._fallback), ids, self._unknown)
        start_candidates = np.append(np.flatnonzero(self._starts_text[ids]), len(ids))
        n_leading = (
            np.minimum(
                start_candidates[np.searchsorted(start_candidates, offsets[:-1])] + 1,
                offsets[1:],
            )
            - offsets[:-1]
        )
        ids[concat_ranges(offsets[:-1], n_leading)] += len(self._surfaces) // 2
        data, byte_offsets = array_to_bytes(self._surfaces.take(ids))
        text_bytes = array_from_bytes(data, byte_offsets[offsets], pa.binary())
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                value.decode(errors="surrogateescape")
                for value in text_bytes.to_pylist()
            )
            return pa.array(re.sub("[\udc80-\udcff]", "�", text) for text in texts)

    def _normalise(self, texts: pa.Array) -> pa.Array:
        prefix = pc.if_else(pc.equal(texts, ""), "", " " * self._adds_leading_space)
        if self._replacements:
            texts = pa.concat_arrays(
                [self._rewrite(chunk) for chunk in _chunk_texts(texts, _LATTICE_BYTES)]
            )
        if self._squeezes_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, " {2,}", " "), " ")
        texts = pc.replace_substring(
            pc.binary_join_element_wise(prefix, texts, ""), SPACE_MARK, " "
        )
        return pc.ascii_rtrim(texts, " ") if self._squeezes_spaces else texts

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the normalisation rules using leftmost-longest matching."""
        joined, code_points, offsets = _to_code_points(texts)
        arcs = self._rules.compose(code_points, offsets)
        characters, last_end = list(joined), 0
        for start, end, rule_id in np.column_stack(arcs)[
            np.lexsort((-arcs.end, arcs.start))
        ].tolist():
            if start >= last_end:
                characters[start:end], last_end = [
                    self._replacements[rule_id],
                    *[""] * (end - start - 1),
                ], end
        return pa.array(
            (
                "".join(characters[a:b])
                for a, b in zip(offsets, offsets[1:], strict=False)
            ),
            pa.string(),
        )

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split before each run of spaces so repeated words reuse their encoding, unless a piece spans a word boundary."""
        data, offsets = array_to_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            is_space = data == ord(" ")
            np.greater(is_space[1:], is_space[:-1], out=is_word_start[1:-1])
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return build_list_array(
            array_from_bytes(data, word_offsets, pa.string()),
            np.searchsorted(word_offsets, offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = map(self._best_ids, _chunk_texts(words, _LATTICE_BYTES))
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def _best_ids(self, words: pa.Array) -> pa.ListArray:
        _, code_points, offsets = _to_code_points(words)
        arcs = self._lexicon.compose(code_points, offsets)
        is_piece = np.zeros(len(code_points), bool)
        is_piece[arcs.start[arcs.end - arcs.start == 1]] = True
        unknown_positions = np.flatnonzero(~is_piece).astype(np.int32)
        fallback_arcs = Arcs(
            unknown_positions,
            unknown_positions + 1,
            np.full_like(unknown_positions, self._fallback),
        )
        lattice = Arcs(*map(np.concatenate, zip(fallback_arcs, arcs, strict=True)))
        path = shortest_path(lattice, len(code_points), self._weights, self._acceptor)

        is_fallback = path.label == self._fallback
        n_ids = np.ones(len(path.label), np.int64)
        if len(self._byte_ids):
            fallback_code_points = code_points[path.start[is_fallback]]
            n_ids[is_fallback] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], fallback_code_points, "right"
            )
            fallback_ids = self._byte_ids[
                np.frombuffer(
                    fallback_code_points.tobytes().decode("utf-32-le").encode(),
                    np.uint8,
                )
            ]
        else:
            # Collapse consecutive unknown characters into a single unknown piece.
            n_ids[1:][
                is_fallback[1:] & is_fallback[:-1] & ~np.isin(path.start[1:], offsets)
            ] = 0
            fallback_ids = self._unknown
        ids = np.repeat(path.label, n_ids)
        id_offsets = sizes_to_offsets(n_ids)
        ids[concat_ranges(id_offsets[:-1][is_fallback], n_ids[is_fallback])] = (
            fallback_ids
        )
        return build_list_array(ids, id_offsets[np.searchsorted(path.start, offsets)])


def _load_shared_transducer(df: DataFrame, model_file: str) -> Shared[PieceTransducer]:
    """Compile the model and share it with the executors. Its size is bounded by the vocabulary."""
    return Shared(df.sparkSession, _compile_model(Path(model_file).read_bytes()))


@lru_cache(maxsize=4)
def _compile_model(model: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(model))


def _surfaces(model: PieceModel, is_first: bool) -> Iterator[bytes]:
    """Yield the decoded bytes of each token id. With `is_first`, strip the leading space added by the normaliser."""
    strip_leading_space = is_first and (
        model.adds_leading_space or model.squeezes_spaces
    )
    for piece, kind in zip(model.pieces, model.kinds, strict=True):
        if kind == PieceKind.NORMAL:
            yield piece.removeprefix(" " * strip_leading_space).encode()
        elif kind == PieceKind.BYTE:
            yield bytes.fromhex(piece[3:5])
        else:
            yield model.unknown_surface.encode() if kind == PieceKind.UNKNOWN else b""


def _chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    return (
        texts[start:stop]
        for start, stop in chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def _to_code_points(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the concatenated texts, their code points and the code point offsets of each text."""
    joined = array_to_bytes(texts)[0].tobytes().decode()
    return (
        joined,
        np.frombuffer(joined.encode("utf-32-le"), "<i4"),
        sizes_to_offsets(pc.utf8_length(texts).to_numpy()),
    )
