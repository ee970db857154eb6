"""Word shingles, SuperMinHash signatures (Ertl, 2017) and bitsets for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from feverline.llm.arrays import (
    hashes,
    split_lowercase_words,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_mix,
)

_ELEMENTS_PER_PASS = 1 << 16
# Each signature slot is a fixed-point value: an integer rank followed by this many fractional bits.
_FRACTION_BITS = 48
# The increment of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the shingle count per text.

    A text with fewer than ``shingle_size`` words has one shingle, and a text without words has none.
    """
    vocabulary, codes, lengths = split_lowercase_words(texts)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = lengths_to_offsets(lengths + shingle_size)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = hashes(vocabulary)[codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _GAMMA
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    shingles = rolling_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], np.diff(
        lengths_to_offsets(is_first_occurrence)[offsets]
    )


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of ``n_slots`` minima per set. Slots match with probability equal to the Jaccard index.

    Each element seeds a permutation of the slots, and its candidate value for the j-th slot is j plus a random
    fraction. An element that is the minimum in one slot is thus unlikely to be the minimum in another, which lowers
    the variance. Permutations are generated in lockstep, and a set stops early once none of its slots can decrease.
    """
    signatures = np.full((len(sizes), n_slots), np.iinfo(np.uint64).max)
    all_set_ids = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(elements), _ELEMENTS_PER_PASS):
        seeds, set_ids = (
            values[start : start + _ELEMENTS_PER_PASS]
            for values in (elements, all_set_ids)
        )
        seeds = splitmix64_mix(seeds)
        min_set_id = set_ids[0]
        max_set_id = set_ids[-1]
        permutations = np.tile(
            np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(seeds)
        )
        row_offsets = np.arange(len(seeds)) * n_slots
        for rank in range(n_slots):
            random_bits = splitmix64_mix(seeds + rank * _GAMMA % 2**64)
            # One Fisher-Yates step: the high bits select one of the remaining slots, and the low bits are the fraction.
            swap_offsets = ((random_bits >> _FRACTION_BITS) * (n_slots - rank)) >> (
                64 - _FRACTION_BITS
            )
            swap_idx = row_offsets + rank + swap_offsets.astype(np.intp)
            candidates = (rank << _FRACTION_BITS) | (
                random_bits & (2**_FRACTION_BITS - 1)
            )
            np.minimum.at(
                signatures.ravel(),
                set_ids * n_slots + permutations[swap_idx],
                candidates,
            )
            permutations[swap_idx] = permutations[row_offsets + rank]

            is_set_active = (
                signatures[min_set_id : max_set_id + 1].max(axis=1) >> _FRACTION_BITS
            ) > rank
            active_mask = is_set_active[set_ids - min_set_id]
            seeds = seeds[active_mask]
            set_ids = set_ids[active_mask]
            row_offsets = row_offsets[active_mask]
            if not len(seeds):
                break
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Equal values in different bands produce different keys."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64_mix(keys * _GAMMA + values)
    return keys.view(np.int64)


def build_membership_bitsets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitset per set. Elements found in only one set are omitted, as they cannot be in any intersection."""
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    element_mask = is_shared[codes]
    bit_idx = lengths_to_offsets(is_shared)[codes[element_mask]].astype(np.uint64)
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (np.repeat(np.arange(len(sizes)), sizes)[element_mask], bit_idx >> 6),
        1 << (bit_idx & 63),
    )
    return bitsets
