"""Removal of spans that already occur in an earlier document, using longest-previous-factor arrays.

A single task cannot sort the suffixes of a whole corpus, but only suffixes that begin with the same window
need to be compared. Documents are hash-partitioned into blocks, and their suffixes into buckets by anchor (see
``segments``). The steps are:

1. Blocks report their anchors, and buckets respond with those that occur more than once. All other text is
   guaranteed to be unique and is not shuffled further.
2. Each block marks its local repeats, so that heavily duplicated text is shuffled once per block, and sends
   the remaining segments to their buckets.
3. Each bucket marks the repeats among its segments. A hot anchor, which has too many segments for one task,
   is salted across several buckets.
4. The few unresolved windows of hot anchors are repartitioned by their full content and checked again.
5. Blocks remove the repeats from their documents.

Repeats are marked (``Segments.sift``) by building the suffix array of a task's segments and flagging the
suffixes whose longest previous factor covers a window. The first occurrence has no such factor at any step, so
it is always kept.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    batch_slices,
)
from postpulse.llm.corpus import (
    document_sort_key,
    require,
    get_shuffle_partitions,
    text_or_empty,
)
from postpulse.llm.segments import (
    CROWDED,
    OPEN,
    PACKED_SEGMENTS_SCHEMA,
    SEGMENT_DTYPE,
    REPEAT,
    Segments,
    find_anchors,
    pack_by_target,
    flatten_list_column,
)
from postpulse.llm.suffix_array import window_hashes

MIN_SPAN_BYTES = 50
BLOCK_BYTES = 4 << 20
# An anchor with more segments than this is salted across several buckets.
HOT_ANCHOR_THRESHOLD = 20_000

_PREFILTER_WINDOWS = 2_000_000
_REPORTS_SCHEMA = "target INT, tags ARRAY<INT>, counts ARRAY<INT>, sender INT"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_SPAN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte inside a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges in order,
    and the ``kept`` bytes. ``kept`` is binary, since a range may end inside a character. Substrings are matched
    against the original input and never cross document boundaries.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other, so duplicate
    rows get identical results, and a null id sorts last. Other columns are dropped, and empty input returns no
    rows. ``block_bytes`` and ``hot_threshold`` control task size and do not change the result.
    """
    require(
        min(min_bytes, block_bytes, hot_threshold) > 0,
        "Lengths and sizes must be positive.",
    )
    total_bytes = documents.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    finder = _RepeatedSpanFinder(
        min_bytes,
        max(get_shuffle_partitions(documents), math.ceil(total_bytes / block_bytes)),
        hot_threshold,
    )

    def group_by_target(df: DataFrame) -> GroupedData:
        return df.repartitionById(finder.tasks, "target").groupBy("target")

    def group_into_blocks() -> GroupedData:
        """Group documents by block. Every call builds the same plan, so Spark shuffles the texts only once."""
        block_id = F.pmod(
            F.xxhash64(document_sort_key(), text_or_empty()), F.lit(finder.tasks)
        ).cast("int")
        columns = (
            block_id,
            F.col("doc_id").cast("long"),
            text_or_empty().cast("binary"),
        )
        return group_by_target(
            documents.select(*columns).toDF("target", "doc_id", "text")
        )

    reports = group_into_blocks().applyInArrow(
        lambda block: finder.report_anchors(block), _REPORTS_SCHEMA
    )
    shared_anchors = group_by_target(reports).applyInArrow(
        lambda bucket: finder.answer_shared(bucket), _REPORTS_SCHEMA
    )
    block_results = (
        group_into_blocks()
        .cogroup(group_by_target(shared_anchors))
        .applyInArrow(
            lambda left, right: finder.sift_block(left, right), PACKED_SEGMENTS_SCHEMA
        )
    )
    bucket_results = group_by_target(block_results).applyInArrow(
        lambda bucket: finder.sift_bucket(bucket), PACKED_SEGMENTS_SCHEMA
    )
    repeats = group_by_target(bucket_results).applyInArrow(
        lambda bucket: finder.sift_bucket(bucket), PACKED_SEGMENTS_SCHEMA
    )
    return (
        group_into_blocks()
        .cogroup(group_by_target(repeats))
        .applyInArrow(lambda left, right: finder.cut_out(left, right), _RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    """The steps that run on executors. ``tasks`` is the number of both blocks and buckets."""

    length: int
    tasks: int
    crowd: int

    def report_anchors(self, block: pa.Table) -> pa.Table:
        """Count this block's segments per anchor, and route the counts to the anchors' buckets."""
        anchors, counts = np.unique(
            self._segments(*to_byte_buffer(_sort_block(block)["text"]))[2],
            return_counts=True,
        )
        return _build_report(block, anchors >> 32, anchors, counts)

    def answer_shared(self, reports: pa.Table) -> pa.Table:
        """Return to each block its anchors that have multiple segments, with the number of salts for each."""
        tags = flatten_list_column(reports, "tags")
        senders = np.repeat(
            reports["sender"].to_numpy(),
            pc.list_value_length(reports["tags"]).to_numpy(),
        )
        tag_indices = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(tag_indices, flatten_list_column(reports, "counts"))[
            tag_indices
        ]
        shared_indices = np.flatnonzero(totals > 1)
        return _build_report(
            reports,
            senders[shared_indices],
            tags[shared_indices],
            np.ceil(totals[shared_indices] / self.crowd),
        )

    def sift_block(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Mark the repeats within a block, and route its other segments with shared anchors to their buckets."""
        block = _sort_block(block)
        data, offsets = to_byte_buffer(block["text"])
        positions, window_counts, anchors = self._segments(data, offsets)
        buckets = np.repeat(
            responses["sender"].to_numpy(),
            pc.list_value_length(responses["tags"]).to_numpy(),
        )
        shared_anchors = buckets.astype(np.int64) << 32 | flatten_list_column(
            responses, "tags"
        ).astype(np.uint32)
        anchor_indices = (
            pc.index_in(anchors, pa.array(shared_anchors)).fill_null(-1).to_numpy()
        )
        positions, window_counts, anchors, anchor_indices = (
            values[anchor_indices >= 0]
            for values in (positions, window_counts, anchors, anchor_indices)
        )
        n_salts = flatten_list_column(responses, "counts")[anchor_indices]

        metadata = np.empty(len(positions), SEGMENT_DTYPE)
        metadata["block"], metadata["position"], metadata["windows"] = (
            block["target"][0].as_py(),
            positions,
            window_counts,
        )
        metadata["rank"] = _document_ranks(block)[
            np.searchsorted(offsets, positions, side="right") - 1
        ]
        metadata["state"] = np.where(n_salts > 1, CROWDED, OPEN)
        targets = (
            (anchors >> 32) + (metadata["block"] + positions) % n_salts
        ) % self.tasks

        is_singleton = np.bincount(anchor_indices)[anchor_indices] == 1
        packed_tables = [
            Segments.cut(
                metadata[is_singleton], data, positions[is_singleton], self.length
            ).send(targets[is_singleton])
        ]
        local_candidates = np.flatnonzero(~is_singleton)
        for batch_slice in batch_slices(
            window_counts[local_candidates], _PREFILTER_WINDOWS
        ):
            batch_indices = local_candidates[batch_slice]
            subsegments, parent_indices = Segments.cut(
                metadata[batch_indices], data, positions[batch_indices], self.length
            ).sift()
            is_repeat = subsegments.places["state"] == REPEAT
            packed_tables.append(
                subsegments.send(
                    np.where(
                        is_repeat,
                        subsegments.places["block"],
                        targets[batch_indices][parent_indices],
                    )
                )
            )
        return pa.concat_tables(packed_tables)

    def sift_bucket(self, packed_segments: pa.Table) -> pa.Table:
        """Route repeats to their source blocks, and the unresolved windows of salted anchors by content hash."""
        segments = Segments.receive(packed_segments, self.length)
        subsegments, _ = segments.in_state(OPEN, CROWDED).sift()
        unresolved = subsegments.in_state(CROWDED).single_windows()
        unresolved.places["state"] = OPEN
        data, offsets = to_byte_buffer(unresolved.texts)
        rerouted = unresolved.send(
            window_hashes(data, offsets[:-1], self.length) % self.tasks
        )
        return pa.concat_tables(
            [
                segments.in_state(REPEAT).send_home(),
                subsegments.in_state(REPEAT).send_home(),
                rerouted,
            ]
        )

    def cut_out(self, block: pa.Table, packed_repeats: pa.Table) -> pa.Table:
        """Merge a block's repeats into maximal ranges, and remove those ranges from its documents."""
        block = _sort_block(block)
        data, offsets = to_byte_buffer(block["text"])
        starts = flatten_list_column(packed_repeats, "position").astype(np.int64)
        starts, ends = np.sort(starts), np.sort(
            starts + flatten_list_column(packed_repeats, "windows") + self.length - 1
        )
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        row_indices = row_indices[is_gap[:-1]]

        run_lengths = np.diff(
            np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], ends - offsets[row_indices]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ).cast(pa.binary()),
            }
        )

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find segments, reducing each anchor to its bucket and a 32-bit tag. Collisions only add candidates to check."""
        positions, window_counts, hashes = find_anchors(data, offsets, self.length)
        return (
            positions,
            window_counts,
            ((hashes >> 32) % self.tasks << 32 | hashes & 0xFFFFFFFF).astype(np.int64),
        )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically, so that byte positions match in every step regardless of shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _document_ranks(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _build_report(
    source: pa.Table, targets: np.ndarray, tags: np.ndarray, counts: np.ndarray
) -> pa.Table:
    report = pack_by_target(
        targets, {"tags": tags.astype(np.int32), "counts": counts.astype(np.int32)}
    )
    return report.append_column("sender", pa.repeat(source["target"][0], len(report)))
