"""The two finite-state machines used for SentencePiece encoding, and shortest-path search over their composition.

Operations are vectorized over all positions in a batch of inputs. Weights are in the tropical semiring: they
are summed along a path, the minimum-weight path is selected, and an infinite weight means there is no arc.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from feedloom.llm.batches import sizes_to_offsets

_CODE_POINT_BITS = 21
_MEMO_BITS = 21


class Arcs(NamedTuple):
    """Arcs between input positions, each with an output label, ordered by increasing length."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray


class Lexicon:
    """A deterministic trie-based transducer that maps each vocabulary string to its label."""

    def __init__(self, labels: Mapping[str, int]) -> None:
        transitions: dict[int, int] = {}
        final_labels = {}
        for text, label in labels.items():
            state = 0
            for character in text:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            final_labels[state] = label
        # The n-th transition leads to state n + 1.
        self._transitions = pd.Index(list(transitions), dtype=np.int64)
        self._labels = np.full(len(transitions) + 1, -1, np.int32)
        self._labels[list(final_labels)] = list(final_labels.values())

    def compose(self, symbols: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Compose this transducer's closure with the inputs delimited by `offsets`, returning one arc per match."""
        is_end = np.zeros(len(symbols) + 1, bool)
        is_end[offsets] = True
        pos = np.arange(len(symbols), dtype=np.int32)
        state = np.zeros(len(symbols), np.int64)
        matches = [(pos[:0],) * 3]
        while len(pos):
            state = (
                self._transitions.get_indexer(state << _CODE_POINT_BITS | symbols[pos])
                + 1
            )
            pos, label = pos + 1, self._labels[state]
            accepted = np.flatnonzero(label >= 0)
            matches.append(
                (pos[accepted] - len(matches), pos[accepted], label[accepted])
            )
            active = np.flatnonzero((state > 0) & ~is_end[pos])
            pos, state = pos[active], state[active]
        return Arcs(*map(np.concatenate, zip(*matches, strict=True)))


class MergeAcceptor:
    """An acceptor for exactly the piece sequences that BPE produces. Its state is the previous piece.

    BPE scores represent merge order, so summing them cannot identify the correct encoding. Instead, a sequence is
    the BPE encoding if and only if every adjacent pair, re-encoded in isolation, yields the same two pieces.
    Arc weights are 0 for such pairs and infinity otherwise, and are computed lazily.
    """

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]) -> None:
        if (
            missing_chars := {character for piece in pieces for character in piece}
            - pieces.keys()
        ):
            raise ValueError(
                f"The character {min(missing_chars)!r} is part of a piece without being one."
            )
        # Reserve a sentinel label that never merges, for out-of-vocabulary characters and the start of the input.
        self._n_labels = len(scores) + 1
        ranks = {piece: -scores[label] for piece, label in pieces.items()}
        merges = {
            pieces[piece[:split]] * self._n_labels + pieces[piece[split:]]: rank
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_ranks = np.array([*merges.values(), np.inf])

        histories = [[(np.inf, len(scores), len(scores))]] * self._n_labels
        self.reachable = {}
        for piece, label in pieces.items():
            history = _merge_history(piece, ranks)
            if history[-1][1] == piece:
                histories[label] = [
                    (rank, pieces[first], pieces[last]) for rank, first, last in history
                ]
                self.reachable[piece] = label
        self._first_step = sizes_to_offsets(np.array(list(map(len, histories))))
        steps = (step for history in histories for step in history)
        self._next_rank, self._first_part, self._last_part = map(
            np.array, zip(*steps, strict=True)
        )
        self._memo: np.ndarray | None = None

    def weights(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the transition weight of each label from the corresponding state in `prev_labels`."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1)
        pairs = prev_labels.astype(np.int64) * self._n_labels + labels
        slots = (pairs * 0x9E3779B1 >> 16) & (2**_MEMO_BITS - 1)
        entries = self._memo[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            codes, unique_pairs = pd.factorize(pairs[cache_misses])
            entries[cache_misses] = (
                unique_pairs << 1
                | self._merge_across(*np.divmod(unique_pairs, self._n_labels))
            )[codes]
            self._memo[slots[cache_misses]] = entries[cache_misses]
        return np.array([0, np.inf])[entries & 1]

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merge histories and return whether a merge across the boundary ever takes priority."""
        crosses_boundary = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pair_idx):
            boundary_key = (
                self._last_part[left] * self._n_labels + self._first_part[right]
            )
            boundary_rank = self._merge_ranks[self._merges.get_indexer(boundary_key)]
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            # Break rank ties in favor of the leftmost merge.
            crosses_boundary[pair_idx] = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            active = ~crosses_boundary[pair_idx] & (
                np.minimum(left_rank, right_rank) < np.inf
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
        return crosses_boundary


def shortest_path(
    arcs: Arcs, n_symbols: int, weights: np.ndarray, acceptor: MergeAcceptor | None
) -> Arcs:
    """Return the minimum-weight path from the first position to the last, given the weight of each label.

    Every path passes through the cut points (positions that no arc spans), so the segments between them are
    searched in parallel. The acceptor leaves one live state per position, so one backpointer per position is
    enough. Ties between arcs into the same position go to the longest arc.
    """
    sentinel_label = len(weights) - 1
    positions = np.arange(n_symbols + 1)
    max_end = np.zeros(n_symbols + 1, np.int32)
    np.maximum.at(max_end, arcs.start + 1, arcs.end)
    is_cut = np.maximum.accumulate(max_end) <= positions
    depth = arcs.end - np.maximum.accumulate(positions * is_cut)[arcs.start]
    by_depth = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )

    # Distance and acceptor state for paths leaving each position. Both keep their initial values at cut points.
    distance = np.zeros(n_symbols + 1)
    state = np.full(n_symbols + 1, sentinel_label, np.int32)
    min_distance = np.full(n_symbols + 1, np.inf)
    best_arc = np.zeros(n_symbols + 1, np.int64)
    bounds = sizes_to_offsets(np.bincount(depth))[1:].tolist()
    for lo, hi in zip(bounds, bounds[1:], strict=False):
        arc_idx = by_depth[lo:hi]
        start = arcs.start[arc_idx]
        end = arcs.end[arc_idx]
        label = arcs.label[arc_idx]
        total = (
            distance[start]
            + weights[label]
            + (acceptor.weights(state[start], label) if acceptor else 0)
        )
        reachable = np.flatnonzero(total < np.inf)
        arc_idx = arc_idx[reachable]
        end = end[reachable]
        total = total[reachable]
        np.minimum.at(min_distance, end, total)
        np.maximum.at(best_arc, end, arc_idx * (total == min_distance[end]))
        end = end[~is_cut[end]]
        distance[end], state[end] = min_distance[end], arcs.label[best_arc[end]]

    on_path = is_cut.copy()
    pos = np.flatnonzero(is_cut)[1:]
    while len(pos):
        pos = arcs.start[best_arc[pos]]
        pos = pos[~is_cut[pos]]
        on_path[pos] = True
    path_arcs = best_arc[on_path][1:]
    return Arcs(*(column[path_arcs] for column in arcs))


def _merge_history(
    piece: str, ranks: Mapping[str, float]
) -> list[tuple[float, str, str]]:
    """Run BPE on `piece` and return (next merge rank, first part, last part) before each merge and after the last."""
    parts, history = list(piece), []
    while True:
        merges = (
            (ranks.get(parts[pos] + parts[pos + 1], np.inf), pos)
            for pos in range(len(parts) - 1)
        )
        rank, pos = min(merges, default=(np.inf, 0))
        history.append((rank, parts[0], parts[-1]))
        if rank == np.inf:
            return history
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
