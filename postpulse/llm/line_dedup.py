"""Removal of lines that many documents share, such as menus, notices and licence headers.

Most lines of a corpus occur once, and shuffling them to find that out is the main cost. Line hashes are
therefore first added to two Bloom filters: one of the bits set at least once, and a duplicate filter of the
bits set at least twice. A line whose bits are not all in the duplicate filter is guaranteed to be unique. Only
the remaining candidates are shuffled, to get exact document counts and to find their first occurrence.

The Bloom filters are blocked: all bits of a line fall in one 64-bit word. Each filter is stored as a table of
such words and can have any size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import concat_ranges, find_run_offsets
from postpulse.llm.corpus import (
    join_results,
    fits_broadcast,
    lower_ascii,
    require,
    row_key,
    get_shuffle_partitions,
    temp_column_name,
    text_or_empty,
)
from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.runtime import materialize

MIN_DOCUMENTS = 10
# Gives a false positive rate of about one in 200 unique lines.
BITS_PER_LINE = 16

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# A line sets one bit in each 16-bit quarter of its word.
_HASH_SHIFTS = range(0, 64, 16)
_FILTER_WORDS_PER_TASK = 1_000_000
_FILTER_SCHEMA = "word BIGINT, once BIGINT, twice BIGINT"


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = 1,
    keep_first: bool = False,
    with_counts: bool = True,
    bits_per_line: float = BITS_PER_LINE,
) -> DataFrame:
    """Remove from ``text`` every line whose key occurs in at least ``min_documents`` documents.

    The key is the line with ASCII whitespace trimmed and A to Z lowercased. Lines with keys shorter than
    ``min_chars`` code points are kept. With ``keep_first``, so is a key's first occurrence in the document with
    the smallest id. ``with_counts`` adds ``n_lines`` and ``n_dropped``. ``bits_per_line`` affects only speed.

    A null or empty text counts as one empty line and is unchanged. Rows with the same id, or a null id, count
    as one document, and duplicate rows get identical results. Other columns pass through unless an output
    column has the same name. Empty input returns no rows.
    """
    require(min_documents >= 2, "A repeated line is in at least two documents.")
    require(min_chars > 0 and bits_per_line > 0, "Lengths and sizes must be positive.")
    candidates = materialize(find_candidate_lines(documents, min_chars, bits_per_line))
    location = F.struct("row_key", "line_no")
    repeated_keys = (
        candidates.groupBy("key", "row_key.id")
        .agg(F.min(location).alias("first"))
        .groupBy("key")
        .agg(F.min("first").alias("first"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_documents)
    )
    duplicates = salted_lookup_join(
        candidates,
        materialize(repeated_keys),
        ["key"],
        hot=find_hot_keys(candidates, "key"),
    )
    if keep_first:
        duplicates = duplicates.filter(location != F.col("first"))
    lines_col = temp_column_name()
    dropped_col = temp_column_name()
    dropped_df = materialize(
        duplicates.groupBy("row_key").agg(F.collect_set("line_no").alias(dropped_col))
    )

    kept_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col),
        lambda i: F.get(lines_col, i),
    )
    output_cols = {
        "text": F.when(F.isnull(dropped_col), F.col("text")).otherwise(
            F.array_join(kept_lines, "\n")
        )
    }
    if with_counts:
        output_cols["n_lines"] = F.size(lines_col).cast("long")
        output_cols["n_dropped"] = F.zeroifnull(F.array_size(dropped_col)).cast("long")
    return (
        join_results(documents, dropped_df)
        .withColumn(lines_col, _split_lines())
        .withColumns(output_cols)
        .drop(lines_col, dropped_col)
    )


def find_candidate_lines(
    documents: DataFrame, min_chars: int = 1, bits_per_line: float = BITS_PER_LINE
) -> DataFrame:
    """Return ``row_key``, ``line_no`` and ``key`` of lines whose key is in multiple rows, plus a few false positives."""
    n_lines = documents.agg(F.sum(F.size(_split_lines()))).first()[0] or 1
    n_words = math.ceil(n_lines * bits_per_line / 64)
    keys = F.transform(_split_lines(), _normalize_line)

    def add_filter_bits(lines: DataFrame) -> DataFrame:
        hashed = lines.filter(F.length("key") >= min_chars).withColumn(
            "hash", F.xxhash64("key")
        )
        bits_expr = " | ".join(
            f"shiftleft(1L, {shift} + int(shiftright(hash, {shift // 4}) & 15))"
            for shift in _HASH_SHIFTS
        )
        return hashed.selectExpr(
            *lines.columns,
            f"shiftrightunsigned(hash, 16) % {n_words} AS word",
            f"{bits_expr} AS bits",
        )

    duplicate_filter = _build_duplicate_filter(
        add_filter_bits(
            documents.select(F.explode(F.array_distinct(keys)).alias("key"))
        ),
        n_words,
    )
    lines = add_filter_bits(
        documents.select(row_key(), "text").select(
            "row_key", F.posexplode(keys).alias("line_no", "key")
        )
    )
    if fits_broadcast(duplicate_filter):
        return (
            lines.join(F.broadcast(duplicate_filter), "word")
            .filter("twice & bits = bits")
            .select("row_key", "line_no", "key")
        )

    # The filter is too large to broadcast. Probe it without the keys, then fetch keys for the candidates only.
    probes = lines.drop("key")
    candidates = salted_lookup_join(
        probes, duplicate_filter, ["word"], hot=find_hot_keys(probes, "word")
    ).filter("twice & bits = bits")
    line_numbers = candidates.groupBy("row_key").agg(
        F.collect_set("line_no").alias("numbers")
    )
    texts = (
        documents.select(row_key(), "text")
        .join(line_numbers, "row_key")
        .withColumn("lines", _split_lines())
    )
    candidate_keys = F.transform(
        "numbers",
        lambda i: F.struct(
            i.alias("line_no"), _normalize_line(F.col("lines")[i]).alias("key")
        ),
    )
    return texts.select("row_key", F.inline(candidate_keys))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _normalize_line(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(_WHITE_SPACE)))


def _build_duplicate_filter(keys: DataFrame, n_words: int) -> DataFrame:
    """Build partial filters per task, merge them per shard, and return the words that can match a duplicate line."""
    partial_filters = keys.selectExpr("word", "bits AS once", "0L AS twice").mapInArrow(
        _build_partial_filters, _FILTER_SCHEMA
    )
    n_shards = max(
        get_shuffle_partitions(keys), math.ceil(n_words / _FILTER_WORDS_PER_TASK)
    )
    merged_filters = partial_filters.repartition(n_shards, "word").mapInArrow(
        _merge_partial_filters, _FILTER_SCHEMA
    )
    can_match_line = " AND ".join(
        f"shiftright(twice, {shift}) & 65535 != 0" for shift in _HASH_SHIFTS
    )
    return materialize(merged_filters.filter(can_match_line).select("word", "twice"))


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _FILTER_WORDS_PER_TASK:
            yield _merge_filter_words(buffered)
            buffered = []
    if buffered:
        yield _merge_filter_words(buffered)


def _merge_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    merged = []
    for partial_filter in _build_partial_filters(batches):
        merged = [_merge_filter_words([*merged, partial_filter])]
    yield from merged


def _merge_filter_words(filters: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge the rows of each word pairwise. A bit set in ``once`` in both rows is also set in ``twice``."""
    rows = pa.concat_batches(filters)
    order = np.argsort(rows["word"].to_numpy())
    word, once, twice = (column.to_numpy()[order] for column in rows.columns)
    while len(run_lengths := np.diff(find_run_offsets(word))) < len(word):
        is_right = concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 1
        right = np.flatnonzero(is_right)
        twice[right - 1] |= twice[right] | once[right - 1] & once[right]
        once[right - 1] |= once[right]
        word = word[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return pa.record_batch([word, once, twice], schema=rows.schema)
