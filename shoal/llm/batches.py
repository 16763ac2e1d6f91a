"""Executor-side helpers for size-bounded batches, ragged arrays, word splitting and grouping sorted rows."""

import ctypes
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this size, because the intermediate arrays are several times larger than the input.
SLICE_BYTES = 4_500_000


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and both Arrow and NumPy retain freed memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total weight of at most `max_weight`. Oversized rows get their own slice."""
    cumulative = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - weights[start] + max_weight, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each value in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` in `column`. Oversized rows get their own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]
        release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary column, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged numeric array as a binary column with one value per run."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_binary_column(
    column: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_binary_column` back into values and offsets."""
    data, offsets = get_bytes_and_offsets(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text i consists of `dictionary[codes[offsets[i]:offsets[i + 1]]]`."""

    dictionary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, vocabulary: pa.Array | None = None) -> EncodedWords:
    """Split texts on ASCII whitespace. The dictionary starts with the distinct `vocabulary` words, in order."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = byte_lengths(words) > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        offsets = lengths_to_offsets(non_empty)[offsets]
    encoded = (
        words if vocabulary is None else pa.concat_arrays([vocabulary, words])
    ).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[len(encoded) - len(words) :],
        offsets,
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of the runs of equal keys in a non-empty batch, using null-safe equality."""
    changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(previous.is_null(), current.is_null()),
        )
        changed |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], changed, [True]]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_bytes: float = math.inf
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align batches sorted by `keys` to group boundaries, yielding each batch with its group offsets.

    A group is split across batches only if it exceeds `max_bytes`.
    """
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = group_offsets(combined, keys)
        pending = combined[offsets[-2] :]
        if pending.nbytes > max_bytes:
            pending = None
            yield combined, offsets
        elif len(offsets) > 2:
            yield combined[: offsets[-2]], offsets[:-1]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
    release_memory()
