"""Storage for a tokenised corpus as a directory of searchable shards.

``shards/`` holds one single-row, Zstandard-compressed Parquet file per shard, so Spark commits each shard
exactly once even if tasks fail or are retried, and any Parquet reader can open it. The schema is:

=============== ======================================================================
``part``        the ``doc_id`` range partition that the shard belongs to
``first_token`` the token offset of the shard within that partition
``n_tokens``    the number of tokens in the shard
``doc_ids``     its document ids in order; documents never span shards
``lengths``     the token count of each document
``alphabet``    the token id of each wavelet matrix symbol
``planes``      the bit planes, most significant first, in little-endian bit order
=============== ======================================================================

``parts/`` is written last and stores the start offset of each partition in the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import lengths_to_offsets, to_binary_array
from postpulse.llm.corpus import document_sort_key, broadcast_or_salted_join, require
from postpulse.llm.encoding import CachingEncoder, TokenizerFile, valid_utf8_text
from postpulse.llm.wavelet import BitPlane, WaveletMatrix

SHARD_TOKENS = 4 << 20

_SHARD_SCHEMA = (
    "part INT, first_token BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>,"
    " alphabet ARRAY<INT>, planes ARRAY<BINARY>"
)


@dataclass(frozen=True)
class Shard:
    """An in-memory shard. Document n spans the token positions from ``bounds[n]`` to ``bounds[n + 1]``, exclusive."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Read a shard file without Spark, for example from a training job."""
        return cls.from_row(pq.read_table(path), 0)

    @classmethod
    def from_row(cls, table: pa.Table | pa.RecordBatch, row_idx: int) -> "Shard":
        """Deserialise a shard from one row of an Arrow table or record batch."""
        doc_ids, lengths, alphabet, planes = (
            table[name][row_idx].values
            for name in ("doc_ids", "lengths", "alphabet", "planes")
        )
        bounds = lengths_to_offsets(lengths.to_numpy())
        planes = [BitPlane(plane.as_py(), int(bounds[-1])) for plane in planes]
        return cls(doc_ids, bounds, WaveletMatrix(alphabet.to_numpy(), planes))


@dataclass(frozen=True)
class TokenShards:
    """Shards in a ``folder`` accessible to all executors. Positions are zero-based token offsets in the corpus."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Encode each full text with a ``.json`` tokenizer, append ``end_id``, and write shards in ``doc_id`` order.

        The folder must not already contain shards. A shard ends with the document that takes it to at least
        ``shard_tokens`` tokens. A null or empty text is encoded as just ``end_id``. Every row is stored, including
        duplicates: rows with the same id are ordered by text hash, and null ids sort last. Other columns are
        dropped, and empty input produces a folder with no shards.
        """
        require(
            end_id >= 0 and shard_tokens > 0,
            "The end id cannot be negative, nor a shard empty.",
        )
        tokenizer_file = TokenizerFile(self.spark, tokenizer)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _build_shards(
                batches, tokenizer_file.load(CachingEncoder), end_id, shard_tokens
            )

        sort_keys = (document_sort_key(), F.xxhash64("text"))
        texts = documents.select(
            F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
        )
        partitioned = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("part", F.spark_partition_id())
        )
        options = {
            "maxRecordsPerFile": 1,
            "compression": "zstd",
            "parquet.enable.dictionary": False,
        }
        partitioned.mapInArrow(encode_partition, _SHARD_SCHEMA).write.options(
            **options
        ).parquet(f"{self.folder}/shards")

        part_sizes = self._shards().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.folder}/parts"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def decode(shard: Shard, start: int) -> Iterator[list]:
            ids = to_binary_array(shard.tokens.ids(), shard.bounds).cast(pa.binary())
            yield [shard.doc_ids, start + shard.bounds[:-1], np.diff(shard.bounds), ids]

        return self._ask(
            decode, doc_id="BIGINT", start="BIGINT", n_tokens="BIGINT", ids="BINARY"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position`` and ``token_id`` for each given position, skipping those that are out of range."""
        query_positions = np.array(positions, np.int64)

        def look_up_tokens(shard: Shard, start: int) -> Iterator[list]:
            shard_positions = query_positions[
                (query_positions >= start)
                & (query_positions < start + len(shard.tokens))
            ]
            yield [shard_positions, shard.tokens.access(shard_positions - start)]

        return self._ask(look_up_tokens, position="BIGINT", token_id="INT")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each given ``token_id`` with its ``count`` in the corpus."""
        unique_ids = np.unique(np.array(token_ids, np.int32))

        def count_in_shard(shard: Shard, _: int) -> Iterator[list]:
            yield [
                unique_ids,
                np.array(
                    [shard.tokens.count(token_id) for token_id in unique_ids], np.int64
                ),
            ]

        return (
            self._ask(count_in_shard, token_id="INT", count="BIGINT")
            .groupBy("token_id")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id``, ``position``, ``doc_id`` and in-document ``offset`` for each occurrence of these ids."""

        def find_occurrences(shard: Shard, start: int) -> Iterator[list]:
            for token_id in set(token_ids):
                positions = shard.tokens.occurrences(token_id)
                doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
                ids = np.full(len(positions), token_id, np.int32)
                yield [
                    ids,
                    start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.bounds[doc_indices],
                ]

        return self._ask(
            find_occurrences,
            token_id="INT",
            position="BIGINT",
            doc_id="BIGINT",
            offset="BIGINT",
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _ask(
        self, query_fn: Callable[[Shard, int], Iterator[list]], **column_types: str
    ) -> DataFrame:
        """Apply ``query_fn`` to every shard and its start position. ``column_types`` defines the output schema."""

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, start in enumerate(batch["start"].to_pylist()):
                    for columns in query_fn(Shard.from_row(batch, row_idx), start):
                        yield pa.record_batch(columns, list(column_types))

        part_offsets = self.spark.read.schema("part INT, part_start BIGINT").parquet(
            f"{self.folder}/parts"
        )
        shards = broadcast_or_salted_join(
            self._shards(), part_offsets, "part"
        ).selectExpr("*", "part_start + first_token AS start")
        return shards.mapInArrow(
            query_partition,
            ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: CachingEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_tokens, written_tokens = [], 0, 0
    for batch in batches:
        for batch_slice, ids, bounds in encoder.documents(batch["text"], end_id):
            part = batch["part"][0]
            doc_ids = batch["doc_id"][batch_slice]
            while len(doc_ids):
                n_docs = min(
                    np.searchsorted(bounds, bounds[0] + shard_tokens - buffered_tokens),
                    len(doc_ids),
                )
                buffer.append(
                    (
                        doc_ids[:n_docs],
                        np.diff(bounds[: n_docs + 1]),
                        ids[bounds[0] : bounds[n_docs]],
                    )
                )
                buffered_tokens += int(bounds[n_docs] - bounds[0])
                doc_ids = doc_ids[n_docs:]
                bounds = bounds[n_docs:]
                if buffered_tokens >= shard_tokens:
                    yield _build_shard_row(part, written_tokens, *zip(*buffer))
                    buffer, buffered_tokens, written_tokens = (
                        [],
                        0,
                        written_tokens + buffered_tokens,
                    )
    if buffer:
        yield _build_shard_row(part, written_tokens, *zip(*buffer))


def _build_shard_row(
    part: pa.Scalar, first_token: int, doc_ids: tuple, lengths: tuple, ids: tuple
) -> pa.RecordBatch:
    tokens = WaveletMatrix.of(np.concatenate(ids))
    list_values = {
        "doc_ids": pa.concat_arrays(doc_ids),
        "lengths": np.concatenate(lengths),
        "alphabet": tokens.alphabet,
        "planes": [plane.content for plane in tokens.planes],
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    return pa.record_batch(
        {
            "part": [part],
            "first_token": [first_token],
            "n_tokens": [len(tokens)],
            **columns,
        }
    )
