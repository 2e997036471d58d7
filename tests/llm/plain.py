"""Plain-Python reference implementations that compute the expected output of the corpus jobs."""

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(name):
    """Return a function that encodes a full text in a single call to the tokenizer's own library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def to_multiset(result):
    """Return the rows of a DataFrame or list as a multiset, for order-independent comparison."""
    return Counter(map(tuple, result if isinstance(result, list) else result.collect()))


def get_document_texts(documents):
    return [(row["doc_id"], row["text"] or "") for row in documents]


def rank(doc_id):
    return float("inf") if doc_id is None else doc_id


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def find_connected_components(ids, edges):
    """Return, for each row, the smallest id in its connected component."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component), key=rank) for component in components
    ]


def token_counts(documents, tokenizer):
    counts = [
        (doc_id, len(text.encode()), len(encoder(tokenizer)(text)))
        for doc_id, text in get_document_texts(documents)
    ]
    return [(*row, row[2] > 4096) for row in counts]


def flag_duplicate_bytes(documents, min_length=50):
    """Yield each row's id, its bytes and a mask of the bytes in substrings that also occur in an earlier document."""
    contents = sorted(
        ((doc_id, text.encode()) for doc_id, text in get_document_texts(documents)),
        key=lambda row: rank(row[0]),
    )
    first_doc_by_substring = {}
    for doc_id, content in contents:
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - min_length + 1):
            if (
                first_doc_by_substring.setdefault(
                    content[start : start + min_length], doc_id
                )
                != doc_id
            ):
                duplicate_mask[start : start + min_length] = True
        yield doc_id, np.frombuffer(content, np.uint8), duplicate_mask


def suffix_array_dedup(documents):
    return [
        (
            doc_id,
            len(content),
            duplicate_mask.sum(),
            len(re.findall(b"\1+", duplicate_mask.tobytes())),
            sha256(content[~duplicate_mask]),
        )
        for doc_id, content, duplicate_mask in flag_duplicate_bytes(documents)
    ]


def decontamination(documents, benchmark, ngram_size=13):
    def split_words(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").translate(_ASCII_LOWERCASE_TABLE),
            )
        )

    items_by_ngram = defaultdict(set)
    for item in benchmark:
        words = split_words(item["text"])
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            items_by_ngram[words[start : start + ngram_size]].add(item["item_id"])
    rows, sizes = [], set(map(len, items_by_ngram))
    for doc_id, text in get_document_texts(documents):
        words = split_words(text)
        hit_positions = set()
        matched_items = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in items_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_items |= items_by_ngram[words[start : start + size]] - {
                        None
                    }
        digest = sha256(",".join(sorted(map(str, matched_items))).encode())
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_items),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return rows


def filter_repeated_lines(documents, min_documents=10):
    """Return each row's id, all of its lines and the lines retained after deduplication."""

    def normalize_line(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(_ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    doc_lines = [
        (doc_id, text.split("\n")) for doc_id, text in get_document_texts(documents)
    ]
    for doc_id, lines in doc_lines:
        for line in filter(normalize_line, lines):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    return [
        (
            doc_id,
            lines,
            [
                line
                for line in lines
                if len(doc_ids_by_line[normalize_line(line)]) < min_documents
            ],
        )
        for doc_id, lines in doc_lines
    ]


def line_dedup(documents):
    return [
        (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            sha256("\n".join(retained_lines).encode()),
        )
        for doc_id, lines, retained_lines in filter_repeated_lines(documents)
    ]


def embedding_near_dedup(embeddings, threshold=0.93):
    groups = defaultdict(dict)
    for i, row in enumerate(embeddings):
        vector = np.array(row["embedding"] or [], float)
        if row["label"] is not None and np.isfinite(vector).all() and vector.any():
            groups[row["label"], len(vector)][i] = vector / np.linalg.norm(vector)
    pairs = (
        (a, b, group[a] @ group[b])
        for group in groups.values()
        for a, b in combinations(group, 2)
    )
    edges = [(a, b) for a, b, cosine in pairs if cosine >= threshold]
    ids = [row["vec_id"] for row in embeddings]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = find_connected_components(ids, edges)
    return [
        (vec_id, degrees[i], component_ids[i], vec_id == component_ids[i])
        for i, vec_id in enumerate(ids)
    ]


def compute_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def simhash_near_dedup(documents, max_distance=4):
    ids = [row["doc_id"] for row in documents]
    fingerprints = [compute_simhash(text) for _, text in get_document_texts(documents)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in zip(
            ids, fingerprints, find_connected_components(ids, edges)
        )
    ]


def split_into_pieces(documents, tokenizer, capacity=1024):
    """Return ``(doc_id, piece, start, length, checksum)`` rows, with the short piece of a long document first."""
    rows = []
    for doc_id, text in get_document_texts(documents):
        token_ids = [*encoder(tokenizer)(text), 2]
        for piece, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            rows.append(
                (doc_id, piece, start, end - start, crc32(token_ids[start:end]))
            )
    return rows


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences that best-fit-decreasing bin packing needs."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def count_sequences(layout, capacity=1024):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for row in sorted(layout, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
