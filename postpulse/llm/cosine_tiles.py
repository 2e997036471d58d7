"""Finds similar vector pairs between two tiles, pruning most pairs before their cosine is fully computed.

Unit vectors are rotated so that their leading dimensions carry the most variance. Given a partial dot product,
the remainder is bounded by the product of the two residual norms (Cauchy-Schwarz). Vectors that cannot reach
the threshold with any other vector are pruned, and a block exits early once no candidates remain.
"""

from collections.abc import Iterator

import numpy as np

_BLOCK_ROWS = 256
_PRUNING_STEPS = 4
# Much larger than the rounding error of the rotation, so the bound never prunes a true match.
COSINE_TOLERANCE = 1e-9


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length."""
    vectors = rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Tile:
    """Non-zero vectors and their projections onto the columns of ``axes``, split into one chunk per pruning step."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray | None):
        self.vectors = rescale(vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit_vectors = self.vectors / self.norms[:, None]
        self.steps = np.array_split(
            unit_vectors if axes is None else unit_vectors @ axes,
            _PRUNING_STEPS,
            axis=1,
        )
        squared_norms = [np.square(chunk).sum(axis=1) for chunk in self.steps]
        self.rests = [
            np.sqrt(sum(squared_norms[step:], np.zeros(len(unit_vectors))))
            for step in range(1, _PRUNING_STEPS + 1)
        ]

    def blocks(self) -> list[np.ndarray]:
        """Split the row indices into blocks whose matrix products fit in the CPU cache."""
        return np.split(
            np.arange(len(self.norms)), range(_BLOCK_ROWS, len(self.norms), _BLOCK_ROWS)
        )


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, the index pairs with cosine >= ``threshold``. A self-comparison yields each pair once."""
    right_blocks = right.blocks()
    for block_index, left_block in enumerate(left.blocks()):
        for right_block in right_blocks[block_index if left is right else 0 :]:
            rows, columns = prune_candidates(
                left, right, left_block, right_block, threshold
            )
            if len(rows):
                dot_products = left.vectors[rows] @ right.vectors[columns].T
                is_match = (
                    dot_products / np.outer(left.norms[rows], right.norms[columns])
                    >= threshold
                )
                match_rows, match_columns = np.nonzero(
                    is_match & (rows[:, None] < columns) if left is right else is_match
                )
                yield rows[match_rows], columns[match_columns]


def prune_candidates(
    left: Tile, right: Tile, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``rows`` of ``left`` and ``columns`` of ``right`` whose cosine upper bound reaches ``threshold``."""
    partial_dots = (
        np.where(rows[:, None] < columns, 0.0, -np.inf)
        if left is right and rows[-1] >= columns[0]
        else 0.0
    )
    for step in range(_PRUNING_STEPS):
        partial_dots = (
            partial_dots + left.steps[step][rows] @ right.steps[step][columns].T
        )
        is_candidate = (
            partial_dots + np.outer(left.rests[step][rows], right.rests[step][columns])
            >= threshold - COSINE_TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = partial_dots[row_mask][:, column_mask]
        if not len(rows):
            break
    return rows, columns
