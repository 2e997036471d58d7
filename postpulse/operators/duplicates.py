"""Duplicate detection by post id and by content.

The collector deduplicates sequentially: in arrival order, a row is dropped if its id or its content
hash belongs to an earlier *accepted* row. Keys of dropped rows are not recorded, so of (a, x), (b, x),
(a, y) and (b, y) the first and the last are kept; two ``dropDuplicates`` calls would lose the last.

That rule is a greedy matching between ids and hashes, which has an exact parallel form (Blelloch,
Fineman and Shun, "Greedy sequential maximal independent set and matching are parallel on average",
SPAA 2012). The algorithm runs on the keys only; post text is never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import is_non_empty, evaluate_once, to_sql_literals
from postpulse.functions.numbers import floor_div
from postpulse.functions.text import content_hash
from postpulse.operators import bloom
from postpulse.operators.components import connected_components
from postpulse.operators.groups import (
    count_with_hot_keys,
    find_hot_keys,
    salted_lookup_join,
)
from postpulse.operators.running import OrderedGroups, total
from postpulse.runtime import materialize

# Maximum number of rows of one connected component that a task processes per round.
MAX_ROWS_PER_TASK = 500_000
# Maximum row count of a broadcast table. These tables hold only numbers, at most 72 bytes per row.
BROADCAST_ROWS = 2_000_000
# Batches up to this size look up their keys with an IN filter, so that Parquet can skip the rest of the history.
NAMED_ROWS = 250
# Stop iterating when a pass leaves more than this fraction of its rows unresolved.
_STALL_RATIO = 0.75

# Maps each kind of seen key to the column that holds it.
KEY_COLUMNS = {"id": "id_key", "hash": "content_hash"}


def id_key() -> Column:
    """Return the id as a deduplication key, or null if it is empty."""
    return F.when(is_non_empty("id"), F.col("id"))


def with_dedup_keys(events: DataFrame) -> DataFrame:
    """Add ``id_key`` and ``content_hash``; each is null if the id or text is null or empty."""
    return events.select(
        "*",
        id_key().alias("id_key"),
        evaluate_once(content_hash(F.col("text"))).alias("content_hash"),
    )


def explode_keys(keyed_df: DataFrame, *carry: Column | str) -> DataFrame:
    """Unpivot the key columns into one ``kind`` and ``seen_key`` row per non-null key."""
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in KEY_COLUMNS.items()
    )
    return keyed_df.select(
        F.expr(f"stack(2, {stack_args}) AS (kind, seen_key)"), *carry
    ).filter("seen_key IS NOT NULL")


def first_per_key(keyed_df: DataFrame, key: str, *carry: str) -> DataFrame:
    """Return the lowest-``seq`` row per ``key`` with its number of ``copies``. Null keys never match."""
    null_key_seq = F.when(F.col(key).isNull(), F.col("seq"))
    return (
        keyed_df.groupBy(key, null_key_seq.alias("_alone"))
        .agg(
            F.min("seq").alias("seq"),
            *(F.min_by(column, "seq").alias(column) for column in carry),
            F.count("*").alias("copies"),
        )
        .drop("_alone")
    )


def get_dedup_candidates(keyed_df: DataFrame) -> DataFrame:
    """Return the first ``seq`` and the number of ``copies`` per key pair; later copies are never accepted."""
    null_key_seq = F.when(F.coalesce(*KEY_COLUMNS.values()).isNull(), F.col("seq"))
    key_pairs = keyed_df.groupBy(*KEY_COLUMNS.values(), null_key_seq).agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies")
    )
    return materialize(key_pairs.select("seq", *KEY_COLUMNS.values(), "copies"))


def find_accepted_keys(
    keyed_df: DataFrame,
    seen: DataFrame | None = None,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return ``seq``, ``id_key`` and ``content_hash`` of the rows that the collector's rule accepts."""
    return resolve_candidates(get_dedup_candidates(keyed_df), seen, task_rows)


def resolve_candidates(
    candidates: DataFrame,
    seen: DataFrame | None = None,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return ``seq`` and the keys of the accepted rows, given the output of ``get_dedup_candidates``.

    Each pass accepts the rows that are the earliest for all of their keys and drops the rows that
    share a key with them. That resolves most data at once, but only one link of a chain of edits and
    copies, so when progress stalls the remaining connected components are processed sequentially.
    """
    accepted = []
    unresolved = candidates.drop("copies")
    max_unresolved, hot = count_with_hot_keys(unresolved, *KEY_COLUMNS.values())
    if seen is not None:
        unresolved = materialize(
            _anti_join_keys(
                unresolved, _prefilter_seen_keys(seen, unresolved, max_unresolved), hot
            )
        )

    while True:
        accepted.append(materialize(_earliest_for_all_keys(unresolved)))
        with_any_key = unresolved.dropna("all", subset=list(KEY_COLUMNS.values()))
        unresolved = _anti_join_keys(with_any_key, explode_keys(accepted[-1]), hot)
        previous_count = max_unresolved
        if max_unresolved > task_rows:
            unresolved = materialize(unresolved)
            max_unresolved = unresolved.count()
        if (
            max_unresolved <= task_rows
            or max_unresolved > _STALL_RATIO * previous_count
        ):
            break

    if max_unresolved > task_rows:
        accepted.extend(_resolve_components_in_rounds(unresolved, task_rows, hot))
    else:
        accepted.append(
            materialize(_resolve_components(unresolved.withColumn("chain", F.lit(0))))
        )
    return reduce(DataFrame.unionByName, accepted)


def filter_accepted(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the ``rows`` whose ``seq`` was accepted. A small accepted set is broadcast to avoid a shuffle."""
    accepted_seqs = accepted.select("seq")
    return rows.join(
        (
            F.broadcast(accepted_seqs)
            if accepted_seqs.count() <= BROADCAST_ROWS
            else accepted_seqs
        ),
        "seq",
        "left_semi",
    )


def flag_duplicates(
    keyed_df: DataFrame, accepted: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Add ``is_duplicate``, its ``reason`` and the ``first_seq`` of the row that owns the key.

    An id match takes precedence over a content match. Keys in ``seen``, which must be distinct, are
    treated as older than every row and have no ``first_seq``.
    """
    is_duplicate = {kind: _is_duplicate_key(kind) for kind in KEY_COLUMNS}
    return _join_key_owners(keyed_df, accepted, seen, list(KEY_COLUMNS)).select(
        *keyed_df.columns,
        (is_duplicate["id"] | is_duplicate["hash"]).alias("is_duplicate"),
        F.when(is_duplicate["id"], "id")
        .when(is_duplicate["hash"], "content")
        .alias("reason"),
        F.when(is_duplicate["id"], F.col("_id_holder"))
        .when(is_duplicate["hash"], F.col("_hash_holder"))
        .alias("first_seq"),
    )


def flag_known_ids(rows: DataFrame, accepted: DataFrame, seen: DataFrame) -> DataFrame:
    """Add ``id_is_known``: whether ``flag_duplicates`` would flag the row by ``id_key``. Does not read the text."""
    keyed_df = rows.withColumn("content_hash", F.lit(None).cast("string"))
    return _join_key_owners(keyed_df, accepted, seen, ["id"]).select(
        *rows.columns, _is_duplicate_key("id").alias("id_is_known")
    )


def explode_cached_keys(caches: DataFrame) -> DataFrame:
    """Return one ``kind``, ``seen_key`` and ``cache_id`` row per non-empty element of the key caches."""
    key_arrays = caches.selectExpr(
        "stack(2, 'id', ids, 'hash', hashes) AS (kind, listed)", "cache_id"
    )
    return key_arrays.selectExpr(
        "kind", "explode(listed) AS seen_key", "cache_id"
    ).filter(is_non_empty("seen_key"))


def explode_cached_ids(caches: DataFrame) -> DataFrame:
    """Return the non-empty cached ids, including duplicates, without reading the much larger hashes."""
    return caches.select(F.explode("ids").alias("id")).filter(is_non_empty("id"))


def distinct_cached_keys(caches: DataFrame) -> DataFrame:
    """Return the distinct seen keys across all key caches."""
    return explode_cached_keys(caches).select("kind", "seen_key").distinct()


def filter_unseen_keys(keys: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the ``keys`` that have no match of the same kind in ``seen``."""
    return keys.join(seen, ["kind", "seen_key"], "left_anti")


def key_counts(seen: DataFrame) -> DataFrame:
    """Return a single row with the id and hash counts of ``seen``, which must be distinct."""
    return seen.selectExpr(
        "count_if(kind = 'id') AS unique_ids",
        "count_if(kind = 'hash') AS unique_hashes",
    )


def _join_key_owners(
    keyed_df: DataFrame,
    accepted: DataFrame,
    seen: DataFrame | None,
    kinds: Sequence[str],
) -> DataFrame:
    batch_size, hot = count_with_hot_keys(
        keyed_df, *(KEY_COLUMNS[kind] for kind in kinds)
    )
    owners = explode_keys(accepted, "seq")
    if seen is not None:
        owners = owners.unionByName(
            _prefilter_seen_keys(seen, keyed_df, batch_size), allowMissingColumns=True
        )
    for kind in kinds:
        lookup_df = owners.filter(F.col("kind") == kind).selectExpr(
            f"seen_key AS {KEY_COLUMNS[kind]}",
            f"seq AS _{kind}_holder",
            f"true AS _{kind}_held",
        )
        keyed_df = salted_lookup_join(
            keyed_df, lookup_df, [KEY_COLUMNS[kind]], "left", hot
        )
    return keyed_df


def _is_duplicate_key(kind: str) -> Column:
    return F.expr(f"coalesce(_{kind}_holder < seq, _{kind}_held, false)")


def _prefilter_seen_keys(
    seen: DataFrame, batch: DataFrame, batch_size: int
) -> DataFrame:
    """Prefilter the seen keys to those that may be in the batch, to avoid shuffling the full history."""
    if batch_size <= NAMED_ROWS:
        return seen.filter(
            f"seen_key IN ({to_sql_literals({key for _, key in explode_keys(batch).collect()})})"
        )
    num_blocks = bloom.required_blocks(len(KEY_COLUMNS) * batch_size)
    if num_blocks > BROADCAST_ROWS:
        return seen
    bloom_filter = F.broadcast(
        bloom.build_filter(explode_keys(batch), "seen_key", num_blocks)
    )
    return bloom.probe_filter(seen, "seen_key", bloom_filter, num_blocks).filter(
        "maybe_seen"
    )


def _anti_join_keys(rows: DataFrame, keys: DataFrame, hot: Sequence[int]) -> DataFrame:
    """Return the rows that match none of ``keys``."""
    for kind, column in KEY_COLUMNS.items():
        lookup_df = (
            keys.filter(F.col("kind") == kind)
            .selectExpr(f"seen_key AS {column}")
            .dropna()
        )
        rows = salted_lookup_join(rows, lookup_df, [column], "left_anti", hot)
    return rows


def _earliest_for_all_keys(rows: DataFrame) -> DataFrame:
    first_by_id, first_by_hash = (
        first_per_key(rows, column).drop("copies") for column in KEY_COLUMNS.values()
    )
    return first_by_id.join(first_by_hash, "seq")


def _resolve_components_in_rounds(
    unresolved: DataFrame, task_rows: int, hot: Sequence[int]
) -> list[DataFrame]:
    """Resolve all connected components in parallel, at most ``task_rows`` rows of each per round.

    Components are computed on 64-bit hashes of the keys. A collision only merges two components,
    which does not affect the result. The rows are written once, partitioned by round.
    """
    edges = unresolved.selectExpr(
        "*",
        "xxhash64(coalesce(id_key, content_hash)) AS source",
        "xxhash64(coalesce(content_hash, id_key)) AS target",
    )
    components = connected_components(edges, task_rows).selectExpr(
        "node AS source", "component"
    )
    component_rows = salted_lookup_join(
        edges, components, ["source"], "left", find_hot_keys(edges, "source")
    ).select(*unresolved.columns, F.coalesce("component", "source").alias("chain"))
    component_groups = OrderedGroups(["chain"], ["seq"])
    numbered = component_groups.running(
        component_groups.slice_evenly(component_rows), position=total(F.lit(1))
    )
    round_col = floor_div(F.col("position") - 1, task_rows)
    pending = materialize(
        numbered.select(*component_rows.columns, round_col.alias("turn")), "turn"
    )
    accepted = []
    for round_no, row_count in sorted(pending.groupBy("turn").count().collect()):
        rows = pending.filter(F.col("turn") == round_no)
        if accepted:
            rows = _anti_join_keys(
                rows,
                _prefilter_seen_keys(
                    explode_keys(reduce(DataFrame.unionByName, accepted)),
                    rows,
                    row_count,
                ),
                hot,
            )
        accepted.append(materialize(_resolve_components(rows)))
    return accepted


def _resolve_components(component_rows: DataFrame) -> DataFrame:
    """Deduplicate sequentially within each component (``chain``); different components share no key."""
    rows = component_rows.select("chain", "id_key", "content_hash", "seq")
    sorted_rows = rows.repartition("chain").sortWithinPartitions("chain", "seq")
    return sorted_rows.mapInArrow(_accept_in_order, rows.schema).drop("chain")


def _accept_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_component, accepted_keys = None, set()
    for batch in batches:
        keep_mask = []
        for component, *row_keys, _ in zip(*batch.to_pydict().values()):
            if component != current_component:
                current_component = component
                accepted_keys = set()
            indexed_keys = [
                indexed_key
                for indexed_key in enumerate(row_keys)
                if indexed_key[1] is not None
            ]
            keep_mask.append(accepted_keys.isdisjoint(indexed_keys))
            if keep_mask[-1]:
                accepted_keys.update(indexed_keys)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
