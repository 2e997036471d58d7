"""Near-duplicate clustering with SimHash fingerprints.

Identical fingerprints are collapsed into one node. The 64 bits are split into enough groups that similar
fingerprints match exactly on several (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
Each combination of groups defines a bucket key, and ``bit_slices`` compares fingerprints within buckets.
Skewed buckets are split into slices, and pairs of slices are compared in separate tasks. Each task returns
a spanning forest rather than every matching pair.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import UnionFind, batch_slices, find_run_offsets
from postpulse.llm.bit_slices import find_hamming_pairs
from postpulse.llm.classes import assign_component_ids
from postpulse.llm.corpus import (
    join_results,
    broadcast_or_salted_join,
    lower_ascii,
    require,
    row_key,
    get_shuffle_partitions,
    temp_column_name,
    text_or_empty,
)
from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.runtime import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SLICE_ROWS = 4_096

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_HASH_TABLES = 128
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
# When comparing two slices, one is the probe side (_ASKS) and the other the candidate side (_ANSWERS).
# When a slice is compared with itself, its rows are on both sides.
_ASKS, _BOTH, _ANSWERS = range(3)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add each text's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 shingle hashes; a text shorter than a shingle counts as one shingle. Fingerprints
    are connected if their Hamming distance is at most ``max_distance``. ``slice_rows`` does not affect the result.

    A null text or one without words has fingerprint 0, which is matched like any other. Each row is clustered
    by its own text, and ``component_id`` is null only if every id in the component is null. Other columns are
    preserved unless they share a name with an output column. Empty input returns no rows.
    """
    clusters = _cluster_documents(documents, shingle_words, max_distance, slice_rows)
    return join_results(
        documents, clusters.select("row_key", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_duplicates`` cluster, and drop duplicate rows."""
    key = temp_column_name()
    clusters = _cluster_documents(documents, shingle_words, max_distance, SLICE_ROWS)
    representatives = clusters.filter("doc_id <=> component_id").select(
        F.col("row_key").alias(key)
    )
    # Matching the join key types exactly lets the join and the deduplication share a single shuffle of the texts.
    keyed = documents.withColumn(
        key, row_key().cast(representatives.schema[key].dataType)
    )
    return keyed.join(representatives, key).dropDuplicates([key]).drop(key)


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``row_key``, ``doc_id`` and SimHash ``fingerprint`` of each row."""
    words = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    starts = F.slice(
        "words", 1, F.greatest(F.size("words") - (shingle_words - 1), F.lit(1))
    )
    hashes = F.transform(
        starts,
        lambda _, i: F.xxhash64(
            F.array_join(F.slice("words", i + 1, shingle_words), " ")
        ),
    )
    tokenized = documents.select(
        row_key(), F.col("doc_id").cast("long"), words.alias("words")
    )
    return tokenized.select(
        "row_key",
        "doc_id",
        F.arrow_udf(_majority_bits, "long")(hashes).alias("fingerprint"),
    )


def bucket_masks(n_fingerprints: int, max_distance: int, bucket_rows: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    More bit groups produce more and wider masks, which gives smaller buckets at the cost of a larger shuffle.
    """
    n_groups = max_distance + 1
    while (
        n_fingerprints > bucket_rows * 2 ** (64 * (n_groups - max_distance) / n_groups)
        and math.comb(n_groups + 1, max_distance) <= _MAX_HASH_TABLES
    ):
        n_groups += 1
    group_subsets = combinations(range(n_groups), n_groups - max_distance)
    masks = (
        sum(1 << bit for bit in range(64) if bit % n_groups in subset)
        for subset in group_subsets
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def find_near_duplicate_edges(
    nodes: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``, with the same connectivity as all matching pairs."""
    masks = bucket_masks(nodes.count(), max_distance, math.ceil(slice_rows / 4))
    buckets = (
        F.xxhash64(F.lit(table), F.col("node").bitwiseAND(F.lit(mask)))
        for table, mask in enumerate(masks)
    )
    entries = nodes.select("node", F.explode(F.array(*buckets)).alias("bucket"))
    slice_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    cells = (
        broadcast_or_salted_join(
            entries, materialize(slice_counts.filter("slices > 1")), "bucket", "left"
        )
        .selectExpr("node", "bucket", "coalesce(slices, 1) AS slices")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .select(
            F.expr("xxhash64(bucket, least(own, other), greatest(own, other)) AS cell"),
            _comparison_role(),
            "node",
        )
    )
    # Sort into a total order so that a retried task produces the same spanning forest.
    sorted_cells = cells.repartition(
        get_shuffle_partitions(nodes), "cell"
    ).sortWithinPartitions("cell", "role", "node")
    return sorted_cells.mapInArrow(
        lambda batches: _find_cell_edges(batches, max_distance),
        "source BIGINT, target BIGINT",
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, slice_rows: int
) -> DataFrame:
    require(0 <= max_distance < 64, "The distance must be from 0 to 63 bits.")
    require(shingle_words > 0 and slice_rows > 0, "Lengths and sizes must be positive.")
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words).distinct()
    )
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    components = assign_component_ids(
        nodes, find_near_duplicate_edges(nodes, max_distance, slice_rows)
    ).withColumnRenamed("node", "fingerprint")
    return salted_lookup_join(
        fingerprints,
        components,
        ["fingerprint"],
        hot=find_hot_keys(fingerprints, "fingerprint"),
    )


def _comparison_role() -> Column:
    return F.expr(
        f"CASE WHEN own < other THEN {_ASKS} WHEN own = other THEN {_BOTH} ELSE {_ANSWERS} END AS role"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each text's hashes, one byte at a time using a per-text histogram."""
    lengths = pc.list_value_length(hashes).to_numpy()
    result = np.zeros((len(hashes), 8), np.uint8)
    for batch_slice in batch_slices(lengths + 256, 1 << 17):
        counts = lengths[batch_slice]
        hash_bytes = (
            hashes[batch_slice].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        )
        bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
        for byte_idx in range(8):
            votes = (
                np.bincount(
                    bin_offsets + hash_bytes[:, byte_idx], minlength=256 * len(counts)
                ).reshape(-1, 256)
                @ _BYTE_TO_BITS
            )
            result[batch_slice, byte_idx] = np.packbits(
                2 * votes > counts[:, None], bitorder="little"
            )
    return pa.array(result.view("<i8").ravel())


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        cells, roles, nodes = (column.to_numpy() for column in batch.columns)
        cell_offsets = find_run_offsets(cells)
        candidates = np.append(np.flatnonzero(roles != _ASKS), len(nodes))
        candidate_starts = candidates[
            np.searchsorted(candidates, np.arange(len(nodes)), side="right")
        ]
        candidate_ends = np.where(
            roles == _ANSWERS, 0, np.repeat(cell_offsets[1:], np.diff(cell_offsets))
        )
        forest = UnionFind(len(nodes))
        for pairs in find_hamming_pairs(
            nodes, candidate_starts, candidate_ends, max_distance
        ):
            forest.join(*pairs)
        yield pa.record_batch(
            [nodes[endpoints] for endpoints in forest.edges()], ["source", "target"]
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell spans two batches. A cell holds at most two slices."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = find_run_offsets(rows["cell"].to_numpy())[-2]
        pending = [rows[last_cell_start:]]
        if last_cell_start:
            yield rows[:last_cell_start]
    yield from pending
