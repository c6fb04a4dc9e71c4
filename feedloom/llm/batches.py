"""Arrow and NumPy helpers for the operators that work on batches of texts inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORDS_PER_BATCH = 300_000


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in `column` come to about `max_bytes` at most, plus one text."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive runs (start, stop) whose sizes, without the last, add up to less than `limit`."""
    run_of_item = sizes_to_offsets(sizes)[:-1] // limit
    cuts = [*np.flatnonzero(np.diff(run_of_item, prepend=-1)).tolist(), len(sizes)]
    return zip(cuts, cuts[1:], strict=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and at last where they end."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, all in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The strings or binary values between byte `offsets` of an array, without copying it."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def array_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `cut_bytes`, for an array without nulls."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Make one list of each run of lists between two `offsets`."""
    return build_list_array(
        lists.flatten(), sizes_to_offsets(list_sizes(lists))[offsets]
    )


def encode_by_word(
    words: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """The ids of texts that are given as their words, a few texts at a time. Each distinct word is encoded once."""
    sizes = list_sizes(words)
    coded = words.flatten().dictionary_encode()
    del words
    ids = encode(coded.dictionary)
    offsets = sizes_to_offsets(sizes)
    for start, stop in chunk_by_size(sizes, _WORDS_PER_BATCH):
        own = offsets[start : stop + 1]
        yield concat_lists(ids.take(coded.indices[own[0] : own[-1]]), own - own[0])
