"""Find long repeated substrings in a block of strings using the Burrows-Wheeler transform (Beller et al., 2013)."""

import numpy as np

from feverline.llm.arrays import lengths_to_offsets, concat_ranges


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the byte positions that start a ``length``-byte window occurring more than once.

    String i spans ``offsets[i]`` to ``offsets[i + 1]`` and represents ``copy_counts[i]`` identical strings.
    """
    num_strings = len(copy_counts)
    sizes = np.diff(offsets)
    # End each string with a unique terminator that sorts before all bytes, so no common prefix spans two strings.
    text = np.insert(
        data.astype(np.uint32) + num_strings, offsets[1:], np.arange(num_strings)
    )
    suffix_array = build_suffix_array(text)
    is_full_match = (
        build_lcp_array(text[suffix_array - 1], num_strings, length) == length
    )

    is_repeated = np.empty(len(text), bool)
    is_repeated[suffix_array] = is_full_match[:-1] | is_full_match[1:]
    is_repeated = is_repeated[text >= num_strings]
    is_repeated[
        concat_ranges(
            offsets[:-1],
            np.where(copy_counts > 1, np.maximum(sizes - length + 1, 0), 0),
        )
    ] = True
    return is_repeated


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must have fewer than 2**21 symbols and end in a unique one.

    Each suffix's position is packed into one integer with as many ranks as fit, so each iteration needs a single sort.
    """
    size = len(text)
    if size >= 1 << 21:
        raise ValueError(f"a block of {size} symbols is too large to sort")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = text.astype(np.uint32)
    max_rank = int(text.max())
    prefix_length = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.astype(np.uint64)
        for slot in range(1, ranks_per_key):
            shifted_ranks = ranks[slot * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()

        suffix_array = (keys & (2**position_bits - 1)).view(np.int64)
        keys >>= position_bits
        new_ranks = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)
        max_rank = int(new_ranks.max(initial=0))
        prefix_length = prefix_length * ranks_per_key
        if max_rank == size - 1:
            return suffix_array
        ranks[suffix_array[0]], ranks[suffix_array[1:]] = 0, new_ranks


def build_lcp_array(bwt: np.ndarray, num_terminators: int, max_lcp: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array from a Burrows-Wheeler transform.

    Entry i is the LCP length of the sorted suffixes i - 1 and i, capped at ``max_lcp``.

    Suffixes that share an n-symbol prefix form an interval. If no interval of a shorter prefix ended at the same index,
    the LCP there is n - 1. Only those intervals are extended backwards, by every symbol that precedes one of their
    suffixes. LCP values are therefore found in increasing order, and the search can stop at ``max_lcp``.
    """
    size = len(bwt)
    # Intervals are never extended by a terminator, so all terminators can share a symbol, which enables a radix sort.
    symbols = (np.maximum(bwt, num_terminators - 1) - (num_terminators - 1)).astype(
        np.uint16
    )
    sort_order = np.argsort(symbols, kind="stable").astype(np.int32)
    boundaries = np.unique(lengths_to_offsets(np.bincount(symbols)))
    # For each row: its index after backward extension (LF mapping), and the previous and next rows with its symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sort_order] = np.arange(size, dtype=np.int32)
    prev_occurrence[sort_order[1:]], next_occurrence[sort_order[:-1]] = (
        sort_order[:-1],
        sort_order[1:],
    )
    (
        prev_occurrence[sort_order[boundaries[:-1]]],
        next_occurrence[sort_order[boundaries[1:] - 1]],
    ) = (-1, size)
    (
        prev_occurrence[sort_order[:num_terminators]],
        next_occurrence[sort_order[:num_terminators]],
    ) = (size, -1)

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    boundaries = np.concatenate([np.arange(num_terminators), boundaries[1:]])
    lcp[boundaries] = 0
    starts, ends = boundaries[:-1], boundaries[1:]
    for prefix_length in range(1, max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_occurrences = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_occurrences = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        # Intervals within an iteration are disjoint, so sorting starts and ends separately pairs them correctly.
        starts = np.sort(lf_mapping[first_occurrences])
        ends = np.sort(lf_mapping[last_occurrences]) + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        if not len(starts):
            break
        lcp[ends] = prefix_length
    return lcp
