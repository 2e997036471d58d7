"""Detects benchmark passages in training documents by winnowing, using only built-in Spark functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003):
the fingerprint of each sliding window is the minimum hash of its word n-grams. A document that contains a
benchmark window also contains that window's fingerprint, so the fingerprint join never misses a shared
passage of that length. Each hit is then expanded to full windows, which are verified by exact match.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.corpus import (
    join_results,
    broadcast_if_small,
    broadcast_or_salted_join,
    lower_ascii,
    require,
    row_key,
    temp_column_name,
    text_or_empty,
)
from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.runtime import materialize

WINDOW_WORDS = 13
NGRAM_WORDS = 6
# A document is contaminated if at least 1 in N of its words falls inside a matched window.
CONTAMINATION_ONE_IN = 20

# Matches runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contamination_one_in: int = CONTAMINATION_ONE_IN,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching
    ignores punctuation and ASCII case. Adds ``n_words``, ``hit_words`` (0-based positions of the words inside
    any matched window), their count ``n_hit``, the sorted ``item_ids`` of the matched windows, and
    ``contaminated``. ``ngram_words`` only affects performance.

    Null and empty texts have no words in either input. Items with a null id still match but are omitted from
    ``item_ids``, and duplicate items are listed once. Each row is evaluated on its own text, regardless of its
    id. Other columns are preserved unless an output column has the same name. An empty benchmark flags nothing.
    """
    with_word_counts = documents.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    )
    overlaps = _find_contamination(
        documents, benchmark, window_words, contamination_one_in, ngram_words
    )
    defaults = {
        "hit_words": F.array(),
        "n_hit": F.lit(0),
        "item_ids": F.array(),
        "contaminated": F.lit(False),
    }
    return join_results(with_word_counts, overlaps).withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contamination_one_in: int = CONTAMINATION_ONE_IN,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    join_key = temp_column_name()
    overlaps = _find_contamination(
        documents, benchmark, window_words, contamination_one_in, NGRAM_WORDS
    )
    contaminated_keys = overlaps.filter("contaminated").select(
        F.col("row_key").alias(join_key)
    )
    return (
        documents.withColumn(join_key, row_key())
        .join(broadcast_if_small(contaminated_keys), join_key, "left_anti")
        .drop(join_key)
    )


def _find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    contamination_one_in: int,
    ngram_words: int,
) -> DataFrame:
    """Compute overlap statistics for each ``row_key`` that matches at least one benchmark window."""
    require(
        min(window_words, contamination_one_in, ngram_words) > 0,
        "Lengths and ratios must be positive.",
    )
    windows = materialize(_benchmark_windows(benchmark, window_words))
    spans = sorted(span for (span,) in windows.select("span").distinct().collect()) or [
        window_words
    ]
    ngram_sizes = {span: min(span, ngram_words) for span in spans}

    hits = broadcast_or_salted_join(
        _document_fingerprints(documents, ngram_sizes),
        _benchmark_fingerprints(windows, ngram_sizes),
        "fingerprint",
    )
    phrases = materialize(_expand_hits_to_windows(hits, documents))
    matches = salted_lookup_join(
        phrases,
        windows.select("phrase", "item_id"),
        ["phrase"],
        hot=find_hot_keys(phrases, "phrase"),
    )
    hit_positions = F.flatten(
        F.transform(
            F.collect_set("window"),
            lambda window: F.sequence(window.first, window.last),
        )
    )
    overlaps = matches.groupBy("row_key", "n_words").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    with_hit_counts = overlaps.withColumn("n_hit", F.size("hit_words").cast("long"))
    return materialize(
        with_hit_counts.withColumn(
            "contaminated", contamination_one_in * F.col("n_hit") >= F.col("n_words")
        ).drop("n_words")
    )


def _words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _ngram_hashes(words: Column, span: int, ngram_size: int) -> Column:
    return _sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(F.lit(span), word)),
        ngram_size,
        F.xxhash64,
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements. Each step merges two windows into one up to twice as wide."""
    shifts = [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]

    def merge_windows(windows: Column, shift: Column) -> Column:
        count = F.greatest(F.size(windows) - shift, F.lit(0))
        return F.zip_with(
            F.slice(windows, 1, count),
            F.slice(windows, shift + 1, count),
            lambda a, b: combine(a, b),
        )

    return F.aggregate(F.lit(shifts), values, merge_windows) if shifts else values


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and window, with ``span``, the number of leading words to fingerprint.

    Short items need a shorter span. Rounding it down to a power of two limits the winnowing passes per document.
    """
    items = benchmark.select("item_id", _words()).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - (window_words - 1), F.lit(1))
    )
    exploded_windows = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    span_expr = f"if(size(words) = {window_words}, {window_words}, shiftleft(1, length(bin(size(words))) - 1)) AS span"
    windows = items.select("item_id", exploded_windows.alias("words")).distinct()
    return windows.selectExpr(
        "item_id", "words", "array_join(words, ' ') AS phrase", span_expr
    )


def _benchmark_fingerprints(
    windows: DataFrame, ngram_sizes: dict[int, int]
) -> DataFrame:
    """Return each fingerprint with its window ``lengths`` and ``reach``, the number of window starts it can cover."""

    def fingerprint_span(span: int) -> DataFrame:
        span_windows = windows.filter(F.col("span") == span).withColumn(
            "leading", F.slice("words", 1, span)
        )
        return span_windows.select(
            F.array_min(_ngram_hashes(F.col("leading"), span, ngram_sizes[span])).alias(
                "fingerprint"
            ),
            F.size("words").alias("length"),
            F.lit(span - ngram_sizes[span] + 1).alias("reach"),
        )

    by_fingerprint = reduce(
        DataFrame.union, map(fingerprint_span, ngram_sizes)
    ).groupBy("fingerprint")
    return materialize(
        by_fingerprint.agg(
            F.collect_set("length").alias("lengths"), F.max("reach").alias("reach")
        )
    )


def _document_fingerprints(
    documents: DataFrame, ngram_sizes: dict[int, int]
) -> DataFrame:
    """Return the minimum hash of each window, emitted once with the ``start`` of the first window it covers."""

    def select_fingerprints(span: int) -> Column:
        def emit_if_new(min_hash: Column, index: Column) -> Column:
            is_unchanged = (F.get(f"minima_{span}", index - 1) == min_hash) & (
                F.get(f"hashes_{span}", index - 1) != min_hash
            )
            return F.when(is_unchanged, None).otherwise(
                F.struct(index.alias("start"), min_hash.alias("fingerprint"))
            )

        return F.array_compact(F.transform(f"minima_{span}", emit_if_new))

    minima = {
        f"minima_{span}": _sliding_reduce(
            F.col(f"hashes_{span}"), span - ngram_sizes[span] + 1, F.least
        )
        for span in ngram_sizes
    }
    return (
        documents.select(row_key(), _words())
        .withColumns(
            {
                f"hashes_{span}": _ngram_hashes(F.col("words"), span, size)
                for span, size in ngram_sizes.items()
            }
        )
        .withColumns(minima)
        .select("row_key", F.inline(F.concat(*map(select_fingerprints, ngram_sizes))))
    )


def _expand_hits_to_windows(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Expand each hit into its candidate windows and their phrases. Only documents with hits are re-tokenized."""
    candidates = materialize(
        hits.selectExpr(
            "row_key", "lengths", "explode(sequence(start, start + reach - 1)) AS first"
        )
        .selectExpr("row_key", "first", "explode(lengths) AS length")
        .groupBy("row_key")
        .agg(
            F.expr("collect_set(struct(first, first + length - 1 AS last)) AS windows")
        )
    )
    texts = documents.select(row_key(), "text").join(
        broadcast_if_small(candidates.select("row_key")), "row_key"
    )
    tokenized = texts.join(candidates, "row_key").select("row_key", "windows", _words())

    def extract_phrase(window: Column) -> Column:
        words = F.slice("words", window.first + 1, window.last - window.first + 1)
        n_words = F.size("words").alias("n_words")
        return F.struct(
            window.alias("window"), F.array_join(words, " ").alias("phrase"), n_words
        )

    in_bounds_windows = F.filter(
        "windows", lambda window: window.last < F.size("words")
    )
    return tokenized.select(
        "row_key", F.inline(F.transform(in_bounds_windows, extract_phrase))
    )
