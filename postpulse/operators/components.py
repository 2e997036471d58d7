"""Connected components of an undirected graph.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): every node merges into the neighbour with the smallest hash. Each
iteration removes a constant fraction of the nodes on average, regardless of topology, so long chains
need only O(log n) iterations. Once the remaining edges fit in one task, union-find resolves them.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.runtime import materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` that has a neighbour to a ``component``, identified by one of its node IDs.

    ``edges`` must have the non-null columns ``source`` and ``target``.
    """
    edges = materialize(_simplify_graph(edges))
    mappings = []
    while edges.count() > max_edges_per_task:
        mappings.append(materialize(_merge_into_neighbours(edges, seed=len(mappings))))
        hot_keys = find_hot_keys(edges, "source", "target")
        edges = materialize(
            _simplify_graph(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", mappings[-1], hot_keys),
                    "target",
                    mappings[-1],
                    hot_keys,
                )
            )
        )

    remaining_edges = edges.toDF("node", "component")
    components = remaining_edges.repartition(1).mapInArrow(
        _union_find, remaining_edges.schema
    )
    for mapping_df in reversed(mappings):
        components = materialize(
            _relabel_nodes(
                mapping_df,
                "component",
                components,
                find_hot_keys(mapping_df, "component"),
            )
        )
    return components


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_df = edges.selectExpr(
        "explode(array(source, target)) AS node", "source", "target"
    )
    candidates_df = endpoints_df.selectExpr(
        "node", "explode(array(source, target)) AS candidate"
    )
    representative = F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate"))
    return candidates_df.groupBy("node").agg(representative.alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, components: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmatched nodes unchanged."""
    joined_df = salted_lookup_join(
        df,
        components.select("node", "component").toDF(column, "_merged"),
        [column],
        "left",
        hot_keys,
    )
    return joined_df.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find_root, edge))
            parent[max_root] = min_root
    if parent:
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], schema=schema
        )
