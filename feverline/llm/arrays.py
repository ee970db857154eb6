"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the vocabulary, a vocabulary index per occurrence, and the word count per text."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    lengths: np.ndarray


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the text in ``column`` exceeds ``max_bytes`` by at most one row per batch."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
                // max_bytes
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(slice_ids)) + 1, batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, for tables in which each row is a full unit of work."""
    return (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(batch.num_rows)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a binary column and the offsets of its values in that buffer."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices between consecutive offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_lowercase_words(texts: pa.Array) -> EncodedWords:
    """Lowercase A-Z in UTF-8 texts, split on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    flat_tokens = tokens.flatten().view(pa.binary())
    is_word = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.filter(is_word).dictionary_encode()
    word_counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hashes(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value in a binary column."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def compute_digests(values: Iterable[np.ndarray | memoryview]) -> pa.StructArray:
    """Compute a 128-bit hash of each buffer, returned as a ``frames.KEY_TYPE`` column."""
    digest_halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<i8")
    return pa.StructArray.from_arrays(
        [digest_halves[::2], digest_halves[1::2]], ["high", "low"]
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
