"""Split strings into overlapping segments so that identical windows fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et al., 2004). It depends
only on the window's contents, and adjacent windows usually share it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from feverline.llm.arrays import concat_ranges

# Process windows in chunks that fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Byte ranges of strings. ``recurs`` flags segments whose anchor repeats, which may contain duplicate windows."""

    owner: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, slack: int
) -> Segments:
    """Assign every window of ``length`` bytes to exactly one segment of at most ``length + slack`` bytes.

    Anchors are hashes of ``length - slack`` bytes.
    """
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    recurrences = [np.empty(0, np.int64)]
    for first_window, minimizers, recurs in _iter_minimizers(data, length, slack):
        is_change = np.append(first_window == 0, minimizers[1:] != minimizers[:-1])
        change_points.append(first_window + np.flatnonzero(is_change))
        anchors.append(minimizers[is_change])
        recurrences.append(first_window + np.flatnonzero(recurs))
    change_points, anchors, recurrences = map(
        np.concatenate, (change_points, anchors, recurrences)
    )

    boundaries = np.sort(np.concatenate([change_points, offsets]))
    string_idx = np.searchsorted(offsets[:-1], boundaries[:-1], side="right") - 1
    run_start = boundaries[:-1]
    run_end = np.minimum(boundaries[1:], offsets[string_idx + 1] - length + 1)
    segment_counts = np.maximum(-((run_start - run_end) // (slack + 1)), 0)

    run_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    first_window = run_start[run_idx] + concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    ) * (slack + 1)
    last_window = np.minimum(first_window + slack, run_end[run_idx] - 1)
    string_start = offsets[string_idx[run_idx]]
    return Segments(
        string_idx[run_idx],
        first_window - string_start,
        last_window + length - string_start,
        anchors[np.searchsorted(change_points, first_window, side="right") - 1],
        np.searchsorted(recurrences, first_window)
        < np.searchsorted(recurrences, last_window),
    )


def _iter_minimizers(
    data: np.ndarray, length: int, slack: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, minimizers and recurrence mask of each chunk. Chunks overlap by one window.

    The mask is true where a window's leftmost hash occurs again as the next window's minimizer.
    """
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        hashes = (
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length].astype(
                np.uint64
            )
            + 1
        )
        for shift in _doubling_shifts(length - slack):
            mixed = hashes[:-shift] * _HASH_MULTIPLIER
            mixed ^= mixed >> 29
            mixed += hashes[shift:]
            hashes = mixed
        minimizers = hashes = (hashes * _HASH_MULTIPLIER).view(np.int64)
        for shift in _doubling_shifts(slack + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        yield chunk_start, minimizers, hashes[: len(minimizers) - 1] == minimizers[1:]


def _doubling_shifts(span: int) -> Iterator[int]:
    """Yield the successive shifts at which to combine an array with itself to aggregate windows of ``span`` values."""
    covered = 1
    while covered < span:
        yield min(covered, span - covered)
        covered *= 2
