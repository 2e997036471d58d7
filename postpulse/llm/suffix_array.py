"""Suffix arrays and longest previous factors (LPF) over the text within a single task.

Based on Crochemore and Ilie, "Computing longest previous factor in linear time and applications" (2008): among
all earlier suffixes, the longest match is the nearest predecessor or the nearest successor in suffix order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from postpulse.llm.arrays import lengths_to_offsets, to_byte_buffer, concat_ranges

# Larger suffix arrays are built in sections, hash-partitioned by the leading bytes of each suffix.
SUFFIXES_PER_SECTION = 200_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Return the sort order and the longest common prefix (LCP) length of each adjacent pair.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().astype(np.int64)
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(starts) - 1, depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    depth: int,
    min_length: int = 1,
) -> np.ndarray:
    """Return the length of each suffix's longest common prefix with any suffix of smaller rank, capped at ``depth``.

    Matches shorter than ``min_length`` bytes are pruned and reported as 0.
    """
    order, lcp = sort_suffixes(data, starts, depth)
    left_matches = _match_with_previous_smaller(ranks[order], lcp, min_length)
    right_matches = _match_with_previous_smaller(
        ranks[order[::-1]], lcp[::-1], min_length
    )[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[order] = np.maximum(left_matches, right_matches)
    return factors


def mark_repeated_windows(
    segments: pa.Array, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Flag each ``length``-byte window that also occurs in a segment of smaller rank, in segment order.

    Identical segments are deduplicated before building the suffix array, keeping their smallest rank.
    """
    encoded = segments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = to_byte_buffer(encoded.dictionary)
    window_counts = np.diff(offsets) - length + 1
    min_ranks = np.full(len(window_counts), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, codes, ranks)

    starts = concat_ranges(offsets[:-1], window_counts)
    suffix_ranks = np.repeat(min_ranks, window_counts)
    n_sections = len(starts) // SUFFIXES_PER_SECTION + 1
    sections = (window_hashes(data, starts, min(length, 16)) % n_sections).astype(
        np.int32
    )
    seen = np.zeros(len(starts), bool)
    for section in np.flatnonzero(np.bincount(sections)):
        indices = np.flatnonzero(sections == section)
        seen[indices] = (
            longest_previous_factors(
                data, starts[indices], suffix_ranks[indices], length, length
            )
            == length
        )

    in_duplicate_segment = np.repeat(ranks > min_ranks[codes], window_counts[codes])
    return (
        in_duplicate_segment
        | seen[
            concat_ranges(
                lengths_to_offsets(window_counts)[codes], window_counts[codes]
            )
        ]
    )


def window_hashes(
    data: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each start offset."""
    words = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = np.uint64(width)
    for offset in range(0, width, 8):
        word = words[offset:][starts]
        hashes = mix_bits(
            hashes ^ (word if width - offset >= 8 else word << 8 * (8 - width + offset))
        )
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> 32
    return values


def _match_with_previous_smaller(
    ranks: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix of smaller rank.

    The search is vectorised with pointer jumping: each suffix skips the entries its candidate has ruled out.
    """
    candidate = np.arange(len(ranks)) - 1
    match_len = np.concatenate([[0], lcp])
    active = np.flatnonzero(match_len >= min_length)
    while len(active := active[ranks[candidate[active]] >= ranks[active]]):
        skipped = candidate[active]
        match_len[active], candidate[active] = (
            np.minimum(match_len[active], match_len[skipped]),
            candidate[skipped],
        )
        active = active[match_len[active] >= min_length]
    return np.where(match_len >= min_length, match_len, 0)
