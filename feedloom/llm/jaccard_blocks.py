"""Per-block processing for the Jaccard join: prefix-filter under every token ordering, then verify candidates.

A block's residents are the build side and fit in memory. Its visitors are the probe side, which is
unbounded and therefore streamed.
"""

from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedloom.llm.batches import sizes_to_offsets, concat_ranges
from feedloom.llm.shingles import PrefixFilter

_ROWS_PER_BATCH = 10_000


class BlockMember(NamedTuple):
    block: int
    is_visitor: bool
    node: int
    tokens: np.ndarray


class Block:
    """The residents' token sets, with an inverted index of their prefixes for each token ordering."""

    def __init__(
        self, residents: list[BlockMember], prefix_filter: PrefixFilter
    ) -> None:
        self.residents = residents
        self.filters = prefix_filter
        self._sizes = np.array([len(member.tokens) for member in residents])
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        self._tokens, self._codes = np.unique(
            np.concatenate([m.tokens for m in residents]), return_inverse=True
        )
        self._indexes = [self._index(order) for order in range(prefix_filter.n_orders)]

    def candidates(self, tokens: np.ndarray, resident_limit: int) -> np.ndarray:
        """Return resident indices below `resident_limit` that pass every ordering's prefix and positional filters."""
        is_candidate = np.arange(len(self._sizes)) < resident_limit
        for order, (indexed_tokens, resident_indices, max_sizes) in enumerate(
            self._indexes
        ):
            if not is_candidate.any():
                break
            prefix = self.filters.prefix(tokens, order)
            hit_starts = np.searchsorted(indexed_tokens, prefix)
            n_hits = np.searchsorted(indexed_tokens, prefix, "right") - hit_starts
            hits = concat_ranges(hit_starts, n_hits)
            probe_max_sizes = np.repeat(
                self.filters.reach(len(tokens), len(prefix)), n_hits
            )
            hits = hits[
                (self._sizes[resident_indices[hits]] <= probe_max_sizes)
                & (len(tokens) <= max_sizes[hits])
            ]
            is_candidate &= (
                np.bincount(resident_indices[hits], minlength=len(is_candidate)) > 0
            )
        return np.flatnonzero(is_candidate)

    def verify(
        self, tokens: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidates that meet the similarity threshold, with their intersection and union sizes."""
        positions = np.searchsorted(self._tokens, tokens)
        in_probe_set = np.zeros(len(self._tokens), bool)
        in_probe_set[positions[self._tokens.take(positions, mode="clip") == tokens]] = (
            True
        )
        sizes = self._sizes[candidates]
        candidate_codes = self._codes[concat_ranges(self._starts[candidates], sizes)]
        n_shared = np.add.reduceat(
            in_probe_set[candidate_codes], sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        n_union = sizes + len(tokens) - n_shared
        is_similar = self.filters.is_similar(n_shared, n_union)
        return candidates[is_similar], n_shared[is_similar], n_union[is_similar]

    def _index(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefixes = [
            self.filters.prefix(member.tokens, order) for member in self.residents
        ]
        lengths = list(map(len, prefixes))
        tokens = np.concatenate(prefixes)
        resident_indices = np.repeat(np.arange(len(prefixes)), lengths)
        max_sizes = np.concatenate(list(map(self.filters.reach, self._sizes, lengths)))
        sort_indices = np.argsort(tokens)
        return (
            tokens[sort_indices],
            resident_indices[sort_indices],
            max_sizes[sort_indices],
        )


def ties(block: Block, visitors: Iterator[BlockMember]) -> Iterator[tuple[int, int]]:
    """Yield about one edge per member, giving the same connected components as all similar pairs in the block.

    Once a member matches a resident, the rest of that resident's component does not need to be verified.
    """
    n_residents = len(block.residents)
    roots = np.arange(n_residents)

    def merge_matching_components(tokens: np.ndarray, resident_limit: int) -> list[int]:
        pending = block.candidates(tokens, resident_limit)
        matched_roots = []
        batch_size = 2
        while len(pending):
            matched_roots += set(
                roots[block.verify(tokens, pending[:batch_size])[0]].tolist()
            )
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            pending = (
                pending[~np.isin(roots[pending], matched_roots)]
                if len(pending)
                else pending
            )
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = min(matched_roots)
        return matched_roots

    for index, member in enumerate(block.residents):
        roots[index] = min(
            merge_matching_components(member.tokens, index), default=index
        )
    for member, root in zip(block.residents, roots.tolist(), strict=True):
        if member.node != block.residents[root].node:
            yield member.node, block.residents[root].node
    for member in visitors:
        for root in merge_matching_components(member.tokens, n_residents):
            yield member.node, block.residents[root].node


def links(
    block: Block, visitors: Iterator[BlockMember]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield every similar node pair that includes a resident, with its intersection and union sizes."""
    for resident_limit, member in chain(
        enumerate(block.residents), ((len(block.residents), m) for m in visitors)
    ):
        matches = block.verify(
            member.tokens, block.candidates(member.tokens, resident_limit)
        )
        for index, n_shared, n_union in zip(*matches, strict=True):
            yield member.node, block.residents[index].node, n_shared, n_union


def compare_blocks(
    batches: Iterator[pa.RecordBatch],
    prefix_filter: PrefixFilter,
    compare_fn: Callable,
    output_columns: list[str],
) -> Iterator[pa.RecordBatch]:
    """Apply `ties` or `links` to rows with the `BlockMember` fields, sorted by block with residents first."""

    def iter_edges() -> Iterator[tuple]:
        for _, members in groupby(_iter_members(batches), attrgetter("block")):
            residents, visitors = [], iter(())
            for member in members:
                if member.is_visitor:
                    visitors = chain([member], members)
                    break
                residents.append(member)
            if residents:
                yield from compare_fn(Block(residents, prefix_filter), visitors)

    edges = iter_edges()
    while chunk := list(islice(edges, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), names=output_columns)


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockMember]:
    for batch in batches:
        metadata_rows = zip(
            *(batch[name].to_pylist() for name in BlockMember._fields[:-1]), strict=True
        )
        for metadata, tokens in zip(metadata_rows, batch["tokens"], strict=True):
            yield BlockMember(*metadata, np.frombuffer(tokens.as_py(), np.int64))
