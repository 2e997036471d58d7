"""Tests for token encoding, chunk splicing, wavelet matrix shards and sequence packing."""

import json
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from postpulse.llm.encoding import CachingEncoder
from postpulse.llm.packing import assemble_sequences, pack_documents
from postpulse.llm.packing_plan import best_fit_decreasing, plan_sequences
from postpulse.llm.token_counts import (
    SentencePieceTokenizer,
    HuggingFaceTokenizer,
    count_tokens,
    encode_in_chunks,
)
from postpulse.llm.token_shards import Shard, TokenShards
from postpulse.llm.wavelet import WaveletMatrix
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*" \n\t\r.,'!a1Σé字😀▁\u0301\u00a0\u2003\x85\x1c"]
FRAGMENTS += ["  ", "'s", "'ll", "the", " Word", "<|endoftext|>", "a" * 40]
fragment_text = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
edge_case_text = st.lists(
    fragment_text | st.text(" \n", max_size=3) | st.text(max_size=3), max_size=8
).map("".join)
lengths_and_capacity = st.integers(1, 60).flatmap(
    lambda capacity: st.tuples(st.lists(st.integers(1, capacity)), st.just(capacity))
)


@cache
def loaded(kind, name):
    return kind(Path(plain.tokenizer_path(name)).read_bytes())


def load_chunked_tokenizer(name):
    return loaded(
        SentencePieceTokenizer if name == PIECES else HuggingFaceTokenizer, name
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_text, min_size=1, max_size=4))
@example(texts=["blank lines at the end\n\n", "and ahead of\n\n<|endoftext|>"])
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ((_, ids, offsets),) = loaded(CachingEncoder, name).documents(pa.array(texts), 2)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*plain.encoder(name)(t), 2] for t in texts
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_character_encoding_matches_reference_tokenizer(name):
    texts = [f"{char}{char} x{char} {char}Y{char}!" for char in map(chr, range(0x600))]
    ((_, ids, _),) = loaded(CachingEncoder, name).documents(pa.array(texts), 2)
    assert ids.tolist() == [
        token_id for text in texts for token_id in (*plain.encoder(name)(text), 2)
    ]


def test_unsplittable_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(Path(plain.tokenizer_path(BYTES)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    ((_, ids, _),) = CachingEncoder(path.read_bytes()).documents(
        pa.array(["One, two.\nThree"]), 2
    )
    assert ids[:-1].tolist() == plain.encoder(str(path))("One, two.\nThree")


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(deadline=None, max_examples=200)
@given(
    parts=st.lists(edge_case_text, max_size=6),
    chunk_size=st.integers(5, 200),
    overlap=st.integers(1, 80),
)
def test_chunked_encoding_matches_full_text_encoding(name, parts, chunk_size, overlap):
    text = "".join(parts) * 3
    assert encode_in_chunks(
        load_chunked_tokenizer(name), text, chunk_size, overlap
    ).ids.tolist() == plain.encoder(name)(text)


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@pytest.mark.parametrize(
    "unit", ["a", " ", "ab", "=", "\n", "1", "字", "\U0001f9ea", "the "]
)
def test_chunked_encoding_handles_long_repeated_runs(name, unit):
    text = "Start " + unit * 5_001 + " end"
    assert encode_in_chunks(
        load_chunked_tokenizer(name), text, 500, 64
    ).ids.tolist() == plain.encoder(name)(text)


def test_overlap_is_widened_only_when_alignment_fails(documents):
    texts = [
        generate_text(random.Random(1), 2_000),
        "word " * 150 + "a" * 3_000 + " word" * 300,
    ]
    normal_row, repetitive_row = (
        count_tokens(documents(*texts), BYTES, 1_000, 100).orderBy("doc_id").collect()
    )
    assert (
        normal_row.n_chunks > 10
        and normal_row.n_widenings == 0 < repetitive_row.n_widenings
    )
    assert [normal_row.n_tokens, repetitive_row.n_tokens] == [
        len(plain.encoder(BYTES)(text)) for text in texts
    ]


def test_invalid_utf8_bytes_are_counted_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(malformed_df, PIECES).select("n_tokens").first()[0] == len(
        plain.encoder(PIECES)("a�b")
    )


@settings(deadline=None)
@given(
    size=st.sampled_from([1, 63, 64, 511, 512, 513, 3_000]),
    vocab_size=st.sampled_from([1, 2, 5, 256, 257, 70_000]),
)
def test_wavelet_matrix_queries_match_source_array(size, vocab_size):
    ids = np.random.default_rng(size + vocab_size).integers(vocab_size, size=size)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.ids().tolist() == matrix.access(np.arange(size)).tolist() == ids.tolist()
    )
    for token_id in (*ids[:5], ids[-1], vocab_size):
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert (
            matrix.count(token_id, size // 3, size // 2)
            == (ids[size // 3 : size // 2] == token_id).sum()
        )


def test_wavelet_matrix_supports_more_than_16_bit_planes():
    ids = np.random.default_rng(0).permutation(70_000)
    assert WaveletMatrix.of(ids).ids().tolist() == ids.tolist()


def test_shards_support_read_count_and_search(spark, documents, tmp_path):
    texts = [generate_text(random.Random(seed), 40 * seed) for seed in range(12)]
    encoded = [[*plain.encoder(BYTES)(text), 2] for text in texts]
    token_stream = [token_id for ids in encoded for token_id in ids]
    shards = TokenShards(spark, str(tmp_path))
    shards.write(documents(*texts).repartition(4), BYTES, 2, shard_tokens=900)

    assert [
        unpack_token_ids(row.ids)
        for row in shards.documents().orderBy("start").collect()
    ] == encoded
    assert dict(shards.tokens_at([0, 901, 5_000, len(token_stream), -1]).collect()) == {
        n: token_stream[n] for n in (0, 901, 5_000)
    }
    assert dict(shards.counts([2, 13, 50_000]).collect()) == {
        n: token_stream.count(n) for n in (2, 13, 50_000)
    }
    occurrences = shards.occurrences([13]).orderBy("position").collect()
    assert [row.position for row in occurrences] == [
        position for position, token_id in enumerate(token_stream) if token_id == 13
    ]
    assert all(encoded[row.doc_id][row.offset] == 13 for row in occurrences)

    loaded_shards = sorted(
        map(Shard.open, (tmp_path / "shards").glob("*.parquet")),
        key=lambda shard: shard.doc_ids[0].as_py(),
    )
    assert (
        len(loaded_shards) > 3
        and np.concatenate([shard.tokens.ids() for shard in loaded_shards]).tolist()
        == token_stream
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        shards.write(documents("again"), BYTES, 2)


@settings(deadline=None, max_examples=300)
@given(lengths_and_capacity)
def test_packing_plan_places_each_piece_exactly_once(case):
    lengths, capacity = case
    placed_counts = Counter()
    for pattern, num_sequences in plan_sequences(Counter(lengths), capacity):
        assert (
            num_sequences > 0
            and 0 < sum(length * count for length, count in pattern) <= capacity
        )
        for length, count in pattern:
            placed_counts[length] += count * num_sequences
    assert placed_counts == Counter(lengths)
    assert sum(
        n for _, n in best_fit_decreasing(Counter(lengths), capacity)
    ) == plain.best_fit_decreasing(lengths, capacity)


@pytest.mark.parametrize(
    ("counts", "capacity", "fewest"),
    [({51: 6, 27: 6, 26: 6, 23: 12}, 100, 9), ({44: 2, 32: 2, 24: 2}, 100, 2)],
)
def test_exact_fit_packing_uses_fewer_sequences_than_best_fit_decreasing(
    counts, capacity, fewest
):
    assert (
        sum(n for _, n in plan_sequences(counts, capacity))
        == fewest
        < sum(n for _, n in best_fit_decreasing(counts, capacity))
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**12 // (length + 50) for length in range(1, 1_025)}
    patterns = plan_sequences(counts, 1_024)
    lower_bound = sum(length * count for length, count in counts.items()) / 1_024
    assert len(patterns) < 4_000 and sum(n for _, n in patterns) < 1.001 * lower_bound


def test_packed_sequences_preserve_all_document_tokens_in_order(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(random.Random(seed), seed) for seed in range(30)),
        *["same"] * 40,
    ]
    pieces_df = pack_documents(documents(*texts), BYTES, 2, capacity=32)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(pieces_df).collect()
    }
    reconstructed = [[] for _ in texts]
    for row in pieces_df.orderBy("piece").collect():
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == [[*plain.encoder(BYTES)(text or ""), 2] for text in texts]
