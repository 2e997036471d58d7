"""Tokenizer file loading and fast encoding of full texts."""

import os
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_binary_array,
    batch_slices,
)
from postpulse.llm.corpus import text_or_empty

Loaded = TypeVar("Loaded")

ID_TYPE = np.dtype("<u4")
_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 80 << 20
_WORDS_PER_CALL = 1_024
# Latin, Greek and Cyrillic letters.
_LETTERS = [char for char in map(chr, range(0x530)) if char.isalpha()]
# UTF-8 lead bytes of all whitespace characters. Some other characters match too.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Covers every kind of split point, adjacent to input that tokenizers tend to special-case.
_PROBE_TEXT = (
    "It's a test,  isn't it.\nOf the U.S., 1,000.5 ...\n\nΟΔΟΣ é \u0301a\t b\xa0\nend.' s, 字 \r\nx,y iPhone McDonald"
    " YouTube naïve Straße École déjà Москва "
    + "".join(f"the{mark} " for mark in string.punctuation)
)


class TokenizerFile:
    """A tokenizer file that is broadcast to executors, so they do not need a local copy.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
        self._shared = spark.sparkContext.broadcast({"content": content})

    def load(self, loader: Callable[[bytes], Loaded]) -> Loaded:
        """Apply ``loader`` to the file contents inside a task. Each Python worker caches the result for later tasks."""
        cache = self._shared.value
        if "loaded" not in cache:
            cache["loaded"] = loader(cache["content"])
        return cache["loaded"]


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a ``.json`` tokenizer, single-threaded by default and with truncation and padding disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingEncoder:
    """Encodes texts with a ``.json`` tokenizer, caching the token ids of each distinct word.

    Texts are split where word-based tokenizers would split them anyway: before the last space or newline
    preceding a word, after that newline, and between a letter and a punctuation mark. Uncached words made up
    only of letters go directly to the tokenizer's model, using a precomputed per-character normalization map.
    If this does not reproduce the tokenizer's output on a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, content: bytes):
        self._tokenizer = load_tokenizer(content)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._spelling = _spelling(self._tokenizer)
        self._plain_word = (
            f"^ ?[{''.join(map(chr, self._spelling)).strip()}]+$"
            if self._spelling
            else "^$"
        )

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)],
        )
        self._is_mark = np.isin(
            np.arange(256),
            list(map(ord, set(string.punctuation).difference("'", *added_tokens))),
        )
        probe = _PROBE_TEXT + "".join(
            f"a  {token} b{token}.\n\n{token}" for token in added_tokens
        )
        self._by_word = True
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._by_word = self._encode(pa.array([probe]))[0].tolist() == expected_ids
        self._words, self._ids = self._words[:0], self._ids[:0]

    def documents(
        self, texts: pa.Array, eos_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (input slice, token ids, offsets) for each batch of a few megabytes, appending ``eos_id`` to each text."""
        for batch_slice in batch_slices(
            pc.binary_length(texts).to_numpy(), _BATCH_BYTES
        ):
            ids, offsets = self._encode(texts[batch_slice])
            yield batch_slice, np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            separators = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            separators = separators[
                self._begins_word.take(data[separators + 1])
                & ~is_boundary[separators + 1]
            ]
            punctuation = (
                np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A"))) + 1
            )
            is_boundary[separators] = is_boundary[
                separators[data[separators] == ord("\n")] + 1
            ] = True
            is_boundary[
                punctuation[
                    self._is_mark[data[punctuation]] & _IS_LETTER[data[punctuation - 1]]
                ]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffer(
            self._ids_of(words.dictionary.view(pa.large_string())).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. A full cache evicts its newer half, as frequent words are cached early."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = (
            np.asarray(
                pc.match_substring_regex(words.take(misses), self._plain_word), bool
            )
            & self._by_word
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        new_ids = [
            encode(
                words.take(indices[start : start + _WORDS_PER_CALL])
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for indices, encode in (
                (plain_misses, self._encode_plain),
                (other_misses, self._encode_any),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        new_indices = np.concatenate([plain_misses, other_misses])
        cache_indices[new_indices] = len(self._words) + np.arange(len(new_indices))
        self._words = pa.concat_arrays([self._words, words.take(new_indices)])
        self._ids = pa.concat_arrays([self._ids, *new_ids])

        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        return token_ids

    def _encode_plain(self, words: list[str]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        return _pack_ids(
            [
                [token.id for token in tokenize(word.translate(char_map))]
                for word in words
            ]
        )

    def _encode_any(self, words: list[str]) -> pa.Array:
        return _pack_ids(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    words, add_special_tokens=False
                )
            ]
        )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        words = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else []
        )
        return words[0][0] if len(words) == 1 else ""

    probe_words = {ord(letter): pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    char_map = {
        code_point: word[1:-1]
        for code_point, word in probe_words.items()
        if word[:1] == word[-1:] == "a"
    }
    return (
        char_map | {ord(" "): pre_tokenize(" a")[:-1]}
        if char_map and pre_tokenize(" a")
        else {}
    )


def _pack_ids(ids: list[list[int]]) -> pa.Array:
    return to_binary_array(
        np.fromiter(chain.from_iterable(ids), ID_TYPE),
        lengths_to_offsets(list(map(len, ids))),
    )
