"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs many times a text's size in memory, so long texts are encoded in overlapping chunks.
Tokens near a chunk boundary may be wrong. Two chunks are spliced only at a token that appears in both at
the same offsets and is stable, meaning that the spliced result provably equals the unchunked encoding:

* With byte-pair encoding, a token sequence is the encoding of its text if and only if every adjacent pair
  is the encoding of its own text. When splicing at a shared token, every adjacent pair comes from one chunk.
* A tokenizer with a pre-tokenization step splits words from left to right and encodes each independently.
  From a word start shared by both chunks, the later chunk therefore finds the correct word boundaries.

If the overlap contains no such token, it is doubled until it does or reaches the start of the text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.llm.corpus import require, text_or_empty, expand_struct
from postpulse.llm.encoding import TokenizerFile, valid_utf8_text, load_tokenizer

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_TOKEN_DTYPE = np.dtype([("id", "i4"), ("start", "i4"), ("end", "i4"), ("stable", "?")])
# Maximum distance at which a chunk boundary can affect normalisation and pre-tokenization.
_EDGE_CHARS = 4


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, plus the chunking metrics ``n_chunks`` and ``n_widenings``.

    ``tokenizer`` is the path to a Hugging Face tokenizers ``.json`` file or a SentencePiece BPE ``.model``.
    BOS and EOS tokens are not counted, and a null or empty text has no tokens. Rows are processed
    independently with no shuffle, so ids, duplicate rows and other columns do not affect the counts.
    """
    require(
        tokenizer.endswith((".json", ".model")),
        "The tokenizer must be a .json or a .model file.",
    )
    require(
        chunk_chars > 0 and overlap_chars > 0,
        "Chunks and overlaps need at least one character.",
    )
    tokenizer_cls = (
        SentencePieceTokenizer if tokenizer.endswith(".model") else HuggingFaceTokenizer
    )
    tokenizer_file = TokenizerFile(documents.sparkSession, tokenizer)

    @F.arrow_udf("n_tokens BIGINT, n_chunks BIGINT, n_widenings BIGINT")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer_file.load(tokenizer_cls)
        for texts in batches:
            results = (
                encode_in_chunks(encoder, text.as_py(), chunk_chars, overlap_chars)
                for text in texts
            )
            counts = np.array(
                [(len(ids), *metrics) for ids, *metrics in results], np.int64
            ).reshape(-1, 3)
            yield pa.StructArray.from_arrays(
                list(counts.T), ["n_tokens", "n_chunks", "n_widenings"]
            )

    with_byte_counts = documents.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    return expand_struct(with_byte_counts, count_tokens_udf(valid_utf8_text()))


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece BPE model. Any token far enough from the chunk boundaries is stable."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._margin = _EDGE_CHARS + max(
            map(len, self._model.id_to_piece(list(range(len(self._model)))))
        )

    def ids(self, text: str) -> np.ndarray:
        return self._model.encode_as_numpy(text)

    def tokens(self, text: str, start: int, end: int) -> np.ndarray:
        # The model prepends a space to every text. A newline stops it from merging with a later chunk's first word.
        prefix = "\n" if start else ""
        encoding = self._model.encode_as_offset_mapping(prefix + text[start:end])
        tokens = _build_token_array(
            encoding["ids"], encoding["offsets"], start - len(prefix)
        )
        tokens["stable"] = (tokens["end"] > tokens["start"]) & _is_within_span(
            tokens, start + self._margin, end - self._margin
        )
        return tokens


class HuggingFaceTokenizer:
    """Wrapper for a Hugging Face tokenizer. A word's first token is stable, except in a chunk's outermost words."""

    def __init__(self, content: bytes):
        self._model = load_tokenizer(content)
        added_tokens = self._model.get_added_tokens_decoder().values()
        self._margin = _EDGE_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def ids(self, text: str) -> np.ndarray:
        return np.array(
            self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def tokens(self, text: str, start: int, end: int) -> np.ndarray:
        encoding = self._model.encode(text[start:end], add_special_tokens=False)
        tokens = _build_token_array(encoding.ids, encoding.offsets, start)
        tokens["stable"][np.flatnonzero(np.diff(encoding.word_ids))[:-1] + 1] = True
        tokens["stable"] &= _is_within_span(
            tokens, start + self._margin, end - self._margin
        )
        return tokens


class ChunkedEncoding(NamedTuple):
    """A text's token ids, with the number of chunks used and the number of times the overlap was widened."""

    ids: np.ndarray
    chunks: int
    widenings: int


def encode_in_chunks(
    tokenizer: SentencePieceTokenizer | HuggingFaceTokenizer,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> ChunkedEncoding:
    """Encode the full text in overlapping chunks.

    Loop invariant: the accumulated tokens are the exact encoding of the text processed so far.
    """
    if len(text) <= chunk_chars:
        return ChunkedEncoding(tokenizer.ids(text), 1, 0)
    parts, left, encoded_end = [], tokenizer.tokens(text, 0, chunk_chars), chunk_chars
    n_chunks = 1
    n_widenings = 0
    overlap = overlap_chars
    while encoded_end < len(text):
        while parts and not (left["start"][:1] <= encoded_end - overlap).any():
            left = np.concatenate([parts.pop(), left])
        start = int(
            left["start"].max(initial=0, where=left["start"] <= encoded_end - overlap)
        )
        end = encoded_end + max(chunk_chars, overlap)
        right = tokenizer.tokens(text, start, end)
        if splice_point := _find_splice_point(left, right) if start else (0, 0):
            parts.append(left[: splice_point[0]])
            left, encoded_end, n_chunks, overlap = (
                right[splice_point[1] :],
                end,
                n_chunks + 1,
                overlap_chars,
            )
        else:
            n_widenings = n_widenings + 1
            overlap = 2 * overlap
    return ChunkedEncoding(
        np.concatenate([part["id"] for part in (*parts, left)]), n_chunks, n_widenings
    )


def _find_splice_point(left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
    """Return the index in each chunk of the first stable token they share, or None if there is none."""
    left_stable = np.flatnonzero(left["stable"])
    right_stable = np.flatnonzero(right["stable"])
    _, left_idx, right_idx = np.intersect1d(
        left["start"][left_stable], right["start"][right_stable], return_indices=True
    )
    return next(
        (
            (i, j)
            for i, j in zip(left_stable[left_idx], right_stable[right_idx])
            if left[i] == right[j]
        ),
        None,
    )


def _build_token_array(
    ids: list[int], offsets: list[tuple[int, int]], base_offset: int
) -> np.ndarray:
    tokens = np.zeros(len(ids), _TOKEN_DTYPE)
    tokens["id"] = ids
    tokens["start"], tokens["end"] = (
        np.array(offsets, np.int32).reshape(-1, 2).T + base_offset
    )
    return tokens


def _is_within_span(tokens: np.ndarray, start: int, end: int) -> np.ndarray:
    return (tokens["start"] >= start) & (tokens["end"] <= end)
