"""Word shingling and prefix filtering for set similarity.

Each shingle is encoded as a token: a 57-bit hash in the low bits, with 6 bits for its length above. Two 10,000-word
texts have a token collision less than once in a billion comparisons, which overcounts their overlap by one.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedloom.llm.batches import list_sizes, sizes_to_offsets, concat_ranges

_HASH_BITS = 57
_LONGEST = 63


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct tokens in ascending order, and the per-text offsets.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer than `width` words produces a
    single shingle of all its words, and a text with no words produces none. Longer shingles have smaller tokens.
    """
    hashes, lengths, n_words = _words(texts)
    # Pad each text with empty words so that its windows do not overlap the next text.
    starts = sizes_to_offsets(n_words + width - 1)
    word_positions = concat_ranges(starts[:-1], n_words)
    n_windows = max(starts[-1] - width + 1, 0)
    word_hashes = np.zeros(starts[-1], np.uint64)
    word_lengths = np.zeros(starts[-1], np.int64)
    word_hashes[word_positions], word_lengths[word_positions] = hashes, lengths

    shingle_hashes = np.zeros(n_windows, np.uint64)
    shingle_lengths = np.zeros(n_windows, np.int64)
    for offset in range(width):
        shingle_hashes = _splitmix64_finalize(
            shingle_hashes + word_hashes[offset : offset + n_windows]
        )
        shingle_lengths += word_lengths[offset : offset + n_windows]
    inverted_lengths = np.maximum(_LONGEST - 4 * shingle_lengths // width, 0)
    tokens = inverted_lengths << _HASH_BITS | (
        shingle_hashes >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)

    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return _deduplicate_per_text(
        tokens[concat_ranges(starts[:-1], n_shingles)], sizes_to_offsets(n_shingles)
    )


@dataclass(frozen=True)
class PrefixFilter:
    """Computes set prefixes under multiple global token orderings.

    Two sets with similarity of at least `threshold` share a prefix token under any ordering. Every ordering puts
    frequent tokens last according to `commonness`, a table of small scores indexed by token modulo table size.
    Ordering 0 breaks ties by putting long shingles first, as they rarely recur by chance. Each additional
    ordering breaks ties with a different pseudorandom permutation.
    """

    threshold: Fraction
    n_orders: int
    commonness: np.ndarray

    def commonness_of(self, tokens: np.ndarray) -> np.ndarray:
        return self.commonness[tokens & (len(self.commonness) - 1)]

    def prefix(self, tokens: np.ndarray, order: int, n_extra: int = 0) -> np.ndarray:
        """Return a prefix under `order` long enough that any similar set contains `n_extra` + 1 of its tokens.

        `tokens` must be distinct and sorted in ascending order.
        """
        sort_keys = self.commonness_of(tokens)
        if order:
            tie_breakers = _splitmix64_finalize(
                tokens.view(np.uint64) + np.uint64(order)
            )
            sort_keys = sort_keys.astype(np.uint64) << np.uint64(
                56
            ) | tie_breakers >> np.uint64(8)
        return tokens[
            np.argsort(sort_keys, kind="stable")[
                : self._n_spare(len(tokens)) + n_extra + 1
            ]
        ]

    def long_prefix(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the order-0 prefix extended by about a tenth of the set, and its maximum number of unmatched tokens.

        The remaining tokens also appear in the long prefix of any similar set, even the smallest possible one.
        """

        def count_extra_tokens(size: int) -> int:
            return size * self.threshold.numerator // (8 * self.threshold.denominator)

        prefix = self.prefix(tokens, 0, count_extra_tokens(len(tokens)))
        return prefix, len(prefix) - 1 - count_extra_tokens(
            len(tokens) - self._n_spare(len(tokens))
        )

    def reach(self, size: int, n_prefix: int) -> np.ndarray:
        """For each prefix token, return the maximum size of a similar set if that is the first shared token."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (size - np.arange(n_prefix)) * (
            numerator + denominator
        ) // numerator - size

    def is_similar(self, n_shared: np.ndarray, n_union: np.ndarray) -> np.ndarray:
        return (
            n_shared * self.threshold.denominator >= n_union * self.threshold.numerator
        )

    def _n_spare(self, size: int) -> int:
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and byte length of every word, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = encoded.indices.to_numpy()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()[codes]
    is_word = lengths > 0
    return (
        hashes[codes[is_word]],
        lengths[is_word],
        np.diff(sizes_to_offsets(is_word)[sizes_to_offsets(list_sizes(word_lists))]),
    )


def _deduplicate_per_text(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for text_tokens in np.split(tokens, offsets[1:-1]):
        text_tokens.sort()
    is_first_occurrence = np.append(np.diff(tokens, prepend=-1) != 0, True)
    is_first_occurrence[offsets] = True
    return (
        tokens[is_first_occurrence[:-1]],
        sizes_to_offsets(is_first_occurrence)[offsets],
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a permutation of the 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
