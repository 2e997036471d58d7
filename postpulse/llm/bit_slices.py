"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Each block of 64 fingerprints is transposed into bit planes: plane p is a word holding bit p of each fingerprint.
The 64 distance counters use the same layout, one word per counter bit, and accumulate by carry-save addition.
Counters are biased to overflow when the distance exceeds the radius, and a block is pruned once all have overflowed.
"""

from collections.abc import Iterator

import numpy as np

from postpulse.llm.arrays import batch_slices, concat_ranges

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_BLOCKS_PER_BATCH = 8_192
_PRUNE_INTERVAL_PLANES = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``lane`` of ``planes[p, block]`` is bit p of ``fingerprints[64 * block + lane]``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) with ``starts[i] <= j < ends[i]`` and Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    n_blocks = np.where(ends > starts, (ends - 1 >> 6) - (starts >> 6) + 1, 0)
    for batch in batch_slices(n_blocks, _BLOCKS_PER_BATCH):
        probe_idx = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        blocks = concat_ranges(starts[batch] >> 6, n_blocks[batch])
        lane_masks = _lane_mask_from(
            starts[probe_idx] - 64 * blocks
        ) & ~_lane_mask_from(ends[probe_idx] - 64 * blocks)
        active_idx, lane_masks = _match_within_radius(
            planes, fingerprints[probe_idx], blocks, lane_masks, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(lane_masks))
        yield probe_idx[active_idx][match_idx], 64 * blocks[active_idx][
            match_idx
        ] + lane


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block pairs that match within ``radius``. Probes must be signed."""
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    active_idx = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ (probes << 63 - p >> 63).view(np.uint64)
            for p in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PRUNE_INTERVAL_PLANES == 0:
            keep = np.flatnonzero(lane_masks)
            active_idx, probes, blocks, lane_masks = (
                active_idx[keep],
                probes[keep],
                blocks[keep],
                lane_masks[keep],
            )
            counters = [counter[keep] for counter in counters]
            if not len(keep):
                break
    return active_idx, lane_masks


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(
        start_lane < 64,
        _ALL_LANES_MASK << np.clip(start_lane, 0, 63).astype(np.uint64),
        np.uint64(0),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
