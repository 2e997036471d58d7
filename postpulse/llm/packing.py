"""Packs tokenised documents into training sequences, splitting only those that exceed the sequence length.

Packing is global across the corpus: ``packing_plan`` turns the histogram of chunk lengths into patterns, and
each chunk is assigned a slot by its index among the chunks of the same length.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import lengths_to_offsets, to_binary_array, concat_ranges
from postpulse.llm.corpus import (
    broadcast_or_salted_join,
    require,
    get_shuffle_partitions,
)
from postpulse.llm.encoding import CachingEncoder, TokenizerFile, valid_utf8_text
from postpulse.llm.packing_plan import PackingPattern, plan_sequences
from postpulse.runtime import materialize

MAX_SEQUENCE_LENGTH = 1_024

_CHUNKS_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)
_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first", "end", "each", "first_sequence", "first_offset"], pa.int64()
    )
)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    with_ids: bool = True,
) -> DataFrame:
    """Encode each full text with a ``.json`` tokenizer, append ``eos_token_id``, and assign it to a sequence.

    A document over ``capacity`` tokens is split into chunks of that length, of which the first may be shorter.
    Returns one row per chunk: ``doc_id``, the chunk index ``piece``, ``start`` in its document, ``length``, the
    checksum ``ids_crc32``, the ``ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset``.
    With ``with_ids=False`` only the layout is kept, which is far less data to store and shuffle.

    A null or empty text yields only the EOS token. Every row is packed regardless of its id, including
    duplicates. Other columns are dropped, and empty input returns no rows.
    """
    require(
        eos_token_id >= 0 and capacity > 0,
        "The end id cannot be negative, nor a sequence empty.",
    )
    tokenizer_file = TokenizerFile(documents.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, token_ids, offsets in tokenizer_file.load(
                CachingEncoder
            ).documents(batch["text"], eos_token_id):
                chunks = _split_into_chunks(
                    batch["doc_id"][row_slice], token_ids, np.diff(offsets), capacity
                )
                yield chunks if with_ids else chunks.drop_columns("ids")

    texts = documents.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    chunks = materialize(
        texts.mapInArrow(
            tokenize_and_chunk,
            f"{_CHUNKS_SCHEMA}, ids BINARY" if with_ids else _CHUNKS_SCHEMA,
        )
    )
    return assign_chunks_to_sequences(chunks, capacity)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialised chunks with ``doc_id``, ``piece`` and ``length`` columns."""
    patterns = plan_sequences(
        dict(chunks.groupBy("length").count().collect()), capacity
    )
    slots = chunks.sparkSession.createDataFrame(_build_slot_table(patterns))
    assigned = broadcast_or_salted_join(
        _index_chunks_by_length(chunks), slots, "length"
    ).filter("number >= first AND number < end")
    return assigned.selectExpr(
        *chunks.columns,
        "first_sequence + (number - first) div each AS sequence_id",
        "first_offset + (number - first) % each * length AS offset",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the chunks' ``doc_ids`` and ``lengths`` for an attention mask."""
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (ahead, ids) -> concat(ahead, ids)) AS ids"
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ends = (
        doc_lengths[doc_indices]
        - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    offsets = lengths_to_offsets(ends - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": np.array(
                [zlib.crc32(chunk) for chunk in np.split(token_ids, offsets[1:-1])],
                np.int64,
            ),
            "ids": to_binary_array(token_ids, offsets).cast(pa.binary()),
        }
    )


def _index_chunks_by_length(chunks: DataFrame) -> DataFrame:
    """Index the chunks of each length from 0. Most chunks can have the same length, so salt to avoid skew."""
    salted = chunks.withColumn(
        "share",
        F.pmod(F.xxhash64(*chunks.columns), F.lit(get_shuffle_partitions(chunks))),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_count.alias("ahead"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "share").orderBy(*chunks.columns)
    )
    return salted.join(offsets, ["length", "share"]).withColumn(
        "number", F.col("ahead") + row_number - 1
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Return one row per pattern and length, with its range of chunk indices and the first chunk's position."""
    rows, next_index, sequence_id = [], Counter(), 0
    for chunks, n_sequences in patterns:
        offset = 0
        for length, per_sequence in chunks:
            rows.append(
                (
                    length,
                    next_index[length],
                    next_index[length] + per_sequence * n_sequences,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_index[length] += per_sequence * n_sequences
            offset += per_sequence * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOTS_SCHEMA)).T), _SLOTS_SCHEMA
    )
