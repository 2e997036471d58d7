"""Text segments, and their serialisation for the shuffle that co-locates them with their candidate matches.

A window is a substring of the minimum length that counts as a repeat. Its anchor is its minimizer, the n-gram
with the smallest hash, so equal windows have equal anchors. Adjacent windows usually share an anchor, and are
shuffled together as one segment.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    batch_slices,
    concat_ranges,
    find_run_offsets,
)
from postpulse.llm.suffix_array import mix_bits, mark_repeated_windows, window_hashes

# An OPEN segment is compared with all others of its anchor, and a CROWDED (salted) one with only a subset.
# A REPEAT is a confirmed duplicate.
OPEN, CROWDED, REPEAT = range(3)
SEGMENT_DTYPE = np.dtype(
    [
        ("block", "i4"),
        ("position", "i4"),
        ("windows", "i1"),
        ("rank", "i8"),
        ("state", "i1"),
    ]
)
PACKED_SEGMENTS_SCHEMA = (
    "target INT, block ARRAY<INT>, position ARRAY<INT>, windows ARRAY<TINYINT>, rank ARRAY<BIGINT>,"
    " state ARRAY<TINYINT>, text BINARY"
)
_MAX_SEGMENT_WINDOWS = 64
_ANCHOR_BYTES = 24
_STEP_BYTES = 1 << 16


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment the texts delimited by ``offsets``, returning each segment's position, window count and anchor hash."""
    ngram_size = min(_ANCHOR_BYTES, (window_size + 1) // 2)
    windows_per_text = np.maximum(np.diff(offsets) - window_size + 1, 0)
    is_window = np.repeat(
        np.tile([True, False], len(windows_per_text)),
        np.column_stack(
            [windows_per_text, np.diff(offsets) - windows_per_text]
        ).ravel(),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[:-1] + windows_per_text] = True

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - window_size + 1, _STEP_BYTES):
        batch = data[start : start + _STEP_BYTES + window_size - 1]
        min_hashes = _sliding_minimum(
            window_hashes(batch, slice(len(batch) - ngram_size + 1), ngram_size),
            window_size - ngram_size + 1,
        )
        is_start = is_boundary[start : start + len(min_hashes) + 1].copy()
        is_start[find_run_offsets(min_hashes)] = True
        boundaries = np.flatnonzero(is_start)
        valid_indices = np.flatnonzero(is_window[start + boundaries[:-1]])
        results.append(
            (
                start + boundaries[valid_indices],
                np.diff(boundaries)[valid_indices],
                mix_bits(min_hashes[boundaries[valid_indices]]),
            )
        )
    positions, window_counts, anchors = map(np.concatenate, zip(*results))

    # Cap the segment length, since periodic text can keep the same anchor indefinitely.
    n_splits = -(-window_counts // _MAX_SEGMENT_WINDOWS)
    split_offsets = (
        concat_ranges(np.zeros_like(n_splits), n_splits) * _MAX_SEGMENT_WINDOWS
    )
    window_counts = np.minimum(
        np.repeat(window_counts, n_splits) - split_offsets, _MAX_SEGMENT_WINDOWS
    )
    return (
        np.repeat(positions, n_splits) + split_offsets,
        window_counts,
        np.repeat(anchors, n_splits),
    )


@dataclass(frozen=True)
class Segments:
    """A batch of segments: their location metadata in ``places``, and their ``texts``. Repeats store no text."""

    places: np.ndarray
    texts: pa.Array
    length: int

    @classmethod
    def cut(
        cls,
        metadata: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        window_size: int,
    ) -> "Segments":
        """Extract the segments whose texts begin at ``starts`` in ``data``."""
        sizes = _segment_byte_lengths(metadata, window_size)
        buffers = [
            data[concat_ranges(starts[batch_slice], sizes[batch_slice])]
            for batch_slice in batch_slices(sizes, _STEP_BYTES)
        ]
        return cls(
            metadata,
            to_binary_array(
                np.concatenate([data[:0], *buffers]), lengths_to_offsets(sizes)
            ),
            window_size,
        )

    @classmethod
    def receive(cls, packed_segments: pa.Table, window_size: int) -> "Segments":
        """Deserialise segments packed by ``send``."""
        columns = [
            flatten_list_column(packed_segments, name) for name in SEGMENT_DTYPE.names
        ]
        metadata = np.asarray(
            np.rec.fromarrays(columns, dtype=SEGMENT_DTYPE), SEGMENT_DTYPE
        )
        offsets = lengths_to_offsets(_segment_byte_lengths(metadata, window_size))
        sizes = np.diff(
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(packed_segments["state"]).to_numpy()
                )
            ]
        ).tolist()
        codec = pa.Codec("zstd")
        texts = (
            codec.decompress(text.as_buffer(), size)
            for text, size in zip(packed_segments["text"], sizes)
            if size
        )
        return cls(
            metadata,
            to_binary_array(np.frombuffer(b"".join(texts), np.uint8), offsets),
            window_size,
        )

    def send(self, targets: np.ndarray) -> pa.Table:
        """Serialise to one ``PACKED_SEGMENTS_SCHEMA`` row per distinct target.

        Texts are compressed here because the shuffle compresses them poorly.
        """
        order = np.argsort(targets, kind="stable")
        sorted_segments = self.take(order)
        packed_segments = pack_by_target(
            targets[order],
            {name: sorted_segments.places[name] for name in SEGMENT_DTYPE.names},
        )
        data, offsets = to_byte_buffer(sorted_segments.texts)
        codec = pa.Codec("zstd")
        target_offsets = offsets[find_run_offsets(targets[order])].tolist()
        texts = [
            codec.compress(data[start:end], asbytes=True)
            for start, end in pairwise(target_offsets)
        ]
        return packed_segments.append_column("text", pa.array(texts, pa.binary()))

    def send_home(self) -> pa.Table:
        """Serialise the segments with their source blocks as targets."""
        return self.send(self.places["block"])

    def take(self, indices: np.ndarray) -> "Segments":
        """Return the segments at the given indices."""
        return Segments(self.places[indices], self.texts.take(indices), self.length)

    def in_state(self, *states: int) -> "Segments":
        """Return the segments in any of the given states."""
        return self.take(np.flatnonzero(np.isin(self.places["state"], states)))

    def sift(self) -> tuple["Segments", np.ndarray]:
        """Split into repeated and non-repeated subsegments, and return them with their parent segment indices."""
        is_repeat = mark_repeated_windows(self.texts, self.places["rank"], self.length)
        is_start = np.zeros(len(is_repeat) + 1, bool)
        is_start[find_run_offsets(is_repeat)] = is_start[
            lengths_to_offsets(self.places["windows"])
        ] = True
        boundaries = np.flatnonzero(is_start)
        return self._split(boundaries, is_repeat[boundaries[:-1]])

    def single_windows(self) -> "Segments":
        """Split into one segment per window."""
        n_windows = int(self.places["windows"].sum())
        return self._split(np.arange(n_windows + 1), np.zeros(n_windows, bool))[0]

    def _split(
        self, boundaries: np.ndarray, is_repeat: np.ndarray
    ) -> tuple["Segments", np.ndarray]:
        window_offsets = lengths_to_offsets(self.places["windows"])
        parent_indices = (
            np.searchsorted(window_offsets, boundaries[:-1], side="right") - 1
        )
        split_offsets = boundaries[:-1] - window_offsets[parent_indices]
        metadata = self.places[parent_indices]
        metadata["position"] += split_offsets
        metadata["windows"] = np.diff(boundaries)
        metadata["state"][is_repeat], metadata["rank"][is_repeat] = REPEAT, 0
        data, offsets = to_byte_buffer(self.texts)
        return (
            Segments.cut(
                metadata, data, offsets[parent_indices] + split_offsets, self.length
            ),
            parent_indices,
        )


def pack_by_target(targets: np.ndarray, columns: Mapping[str, np.ndarray]) -> pa.Table:
    """Pack values into one row of lists per run of ``targets``, which shuffles much faster than a row per value."""
    offsets = find_run_offsets(targets).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values))
        for name, values in columns.items()
    }
    return pa.table({"target": targets[offsets[:-1]].astype(np.int32), **list_columns})


def flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def _segment_byte_lengths(metadata: np.ndarray, window_size: int) -> np.ndarray:
    return np.where(
        metadata["state"] == REPEAT,
        0,
        metadata["windows"].astype(np.int64) + window_size - 1,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
