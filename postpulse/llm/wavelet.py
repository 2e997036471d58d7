"""A wavelet matrix that stores token ids as bit planes and supports access, count and search without decoding.

Based on Claude, Navarro and Ordonez, "The wavelet matrix" (2015). Each plane holds one bit of every symbol,
most significant first. Between planes the symbols are stably partitioned, zeros first, so rank maps a position
in one plane to the same symbol in the next, and select maps it back. Token ids are mapped to symbols by
descending frequency, which minimises the number of planes and keeps the upper ones sparse.
"""

from dataclasses import dataclass

import numpy as np

from postpulse.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([2**bits - 1 for bits in range(65)], np.uint64)
_SELECT_BATCH_SIZE = 1 << 16


class BitPlane:
    """A rank/select bit vector stored in 512-bit blocks, with the cumulative popcount before each block."""

    def __init__(self, content: bytes, size: int):
        self.content, self.size = content, size
        self._blocks = np.frombuffer(content, "<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.zeros = size - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a plane from a boolean array, padded by at least one bit so that rank is defined at the end."""
        padded_size = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(padded_size, b"\0"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self._blocks.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_masks = _LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        return self._ones_before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & prefix_masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        word_idx, ranks_in_word = _locate_in_counts(
            np.bitwise_count(words), ranks - block_ranks[block_idx]
        )
        bits = np.unpackbits(
            words[np.arange(len(words)), word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return (
            _BLOCK_BITS * block_idx
            + 64 * word_idx
            + _locate_in_counts(bits, ranks_in_word)[0]
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions in this plane to positions in the next, for symbols with the given bits."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """An index over a non-empty sequence of token ids. ``alphabet`` maps each symbol to its token id."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol[ids], []
        for shift in reversed(range(max((len(alphabet) - 1).bit_length(), 1))):
            bits = symbols & 1 << shift != 0
            planes.append(BitPlane.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet.astype(np.int32), planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, starting from the last plane."""
        symbols = np.zeros(len(self), np.min_scalar_type(len(self.alphabet) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            reordered = symbols
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(~bits)] = reordered[: plane.zeros]
            symbols[np.flatnonzero(bits)] = reordered[plane.zeros :] | 1 << shift
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[symbols]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in the range ``[start, end)``."""
        lo, hi = self._narrow(
            self._bits_of(token_id), start, len(self) if end is None else end
        )
        return hi - lo

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        bits = self._bits_of(token_id)
        positions = np.arange(*self._narrow(bits, 0, len(self)))
        for batch in np.split(
            positions, range(_SELECT_BATCH_SIZE, len(positions), _SELECT_BATCH_SIZE)
        ):
            for plane, bit in zip(reversed(self.planes), reversed(bits)):
                batch[:] = plane.select(bit, batch - bit * plane.zeros)
        return positions

    def _bits_of(self, token_id: int) -> list[int]:
        """Return the bits of a token's symbol, one per plane, or an empty list if the token does not occur."""
        symbols = np.flatnonzero(self.alphabet == token_id).tolist()
        return [
            symbol >> shift & 1
            for symbol in symbols
            for shift in reversed(range(len(self.planes)))
        ]

    def _narrow(self, bits: list[int], start: int, end: int) -> list[int]:
        """Map ``[start, end)`` through all planes to the contiguous range that holds a symbol's occurrences."""
        bounds = np.array([start, end if bits else start])
        for plane, bit in zip(self.planes, bits):
            bounds = plane.descend(bit, bounds)
        return bounds.tolist()


def _locate_in_counts(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the column containing the item of the given rank and its rank within that column."""
    is_before = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )
