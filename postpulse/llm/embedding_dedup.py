"""Exact near-duplicate clustering of embeddings, using a tiled comparison along the principal axes.

Identical vectors are collapsed into one node. The nodes of each label are sorted along the first principal
axis and split into tiles, so even a very large label is distributed across many tasks. ``cosine_tiles``
compares two tiles only if they are close enough on that axis. Each comparison returns match counts and a
spanning forest instead of every matching pair. No match is missed, so the cost within a label is quadratic
unless the first axis separates its vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import UnionFind
from postpulse.llm.classes import assign_component_ids
from postpulse.llm.corpus import join_results, require, get_shuffle_partitions
from postpulse.llm.cosine_tiles import (
    COSINE_TOLERANCE,
    Tile,
    l2_normalize,
    find_similar_pairs,
)
from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.operators.running import OrderedGroups, total
from postpulse.runtime import limit_partitions, materialize

COSINE_THRESHOLD = 0.93
# Scalar values per tile, e.g. 4,096 vectors of 64 dimensions.
TILE_VALUES = 1 << 18

_VALID_EMBEDDING_FILTER = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""
_MATCHES_SCHEMA = "node BIGINT, links BIGINT, linked_to BIGINT"


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) that share a label and have cosine >= ``threshold``.

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the smallest ``vec_id`` in
    the connected component) and ``kept`` (true for the row with that id). Cosines are computed in double
    precision, and identical vectors have cosine 1. ``tile_values`` controls task size, not the result.

    A row has no matches if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions never match. Duplicate rows match each other.
    ``component_id`` is null only if the component has no non-null id. Other columns are preserved unless an
    output column has the same name. Empty input returns no rows.
    """
    require(
        -1 <= threshold <= 1 and tile_values > 0,
        "The threshold must be a cosine, and a tile not empty.",
    )
    content = F.struct("label", "embedding")
    digest = F.unhex(F.sha2(F.to_json(content), 256))
    join_key = F.struct(
        F.col("vec_id").cast("long").alias("id"), digest.alias("digest")
    )
    valid_rows = materialize(
        embeddings.filter(_VALID_EMBEDDING_FILTER).select(
            join_key.alias("row_key"), "label", "embedding"
        )
    )
    nodes = materialize(
        valid_rows.groupBy("row_key.digest", "label", "embedding")
        .agg(F.min("row_key.id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"width": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )

    axes = embeddings.sparkSession.sparkContext.broadcast(compute_principal_axes(nodes))
    tile_pairs = _candidate_tile_pairs(
        _build_tiles(nodes, axes, tile_values),
        reach=math.sqrt(2 - 2 * threshold + COSINE_TOLERANCE),
    )
    matches = materialize(
        tile_pairs.mapInArrow(
            lambda batches: _compare_tile_pairs(batches, axes.value, threshold),
            _MATCHES_SCHEMA,
        )
    )

    edges = matches.filter("linked_to IS NOT NULL").selectExpr(
        "node AS source", "linked_to AS target"
    )
    components = (
        assign_component_ids(
            nodes.select("node", "digest", "first_id", "copies"), edges
        )
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
    )
    keys = valid_rows.select("row_key", "row_key.digest")
    results = salted_lookup_join(
        keys.distinct(), components, ["digest"], hot=find_hot_keys(keys, "digest")
    ).drop("digest")
    defaults = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": F.coalesce("component_id", join_key["id"]),
    }
    clustered = join_results(embeddings, results, join_key).withColumns(defaults)
    return clustered.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def compute_principal_axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Run PCA on the normalized vectors of the most common ``width``; axes are columns, by descending variance.

    Vectors of any other width are compared without rotation, which is still exact but slower.
    """
    width, count = nodes.groupBy("width").count().orderBy(
        F.desc("count"), "width"
    ).first() or (0, 0)
    if not count:
        return {}

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width))
        for batch in batches:
            unit_vectors = l2_normalize(_to_matrix(batch["embedding"], width))
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    vectors = limit_partitions(
        nodes.filter(F.col("width") == width).select("embedding")
    )
    moment_sums = (
        vectors.mapInArrow(accumulate_moments, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    moments = (
        moment_sums.sort_by("cell")[1].to_numpy().reshape(width + 1, width) / count
    )
    return {
        width: np.linalg.eigh(moments[:-1] - np.outer(moments[-1], moments[-1]))
        .eigenvectors[:, ::-1]
        .copy()
    }


def _build_tiles(nodes: DataFrame, axes: Broadcast, tile_values: int) -> DataFrame:
    """Return one row per label, width and ``tile``, with its ``members`` and their range on the first axis."""

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        widths = pc.list_value_length(vectors).to_numpy()
        coordinates = np.empty(len(vectors))
        for width in np.unique(widths).tolist():
            unit_vectors = l2_normalize(
                _to_matrix(vectors.filter(widths == width), width)
            )
            coordinates[widths == width] = (
                unit_vectors @ axes.value[width][:, 0]
                if width in axes.value
                else unit_vectors[:, 0]
            )
        return pa.array(coordinates)

    groups = OrderedGroups(["label", "width"], ["lead", "node"])
    projected = nodes.select(
        "label",
        "width",
        "node",
        "copies",
        "embedding",
        project_onto_first_axis("embedding").alias("lead"),
    )
    return materialize(
        groups.running(groups.slice_evenly(projected), place=total(F.lit(1)))
        .groupBy(
            "label",
            "width",
            F.expr(f"(place - 1) div greatest({tile_values} div width, 1) AS tile"),
        )
        .agg(
            F.expr("collect_list(struct(node, copies, embedding)) AS members"),
            F.min("lead").alias("low"),
            F.max("lead").alias("high"),
        )
    )


def _candidate_tile_pairs(tiles: DataFrame, reach: float) -> DataFrame:
    """Pair each tile with itself and with every later tile that starts within ``reach`` of its end."""
    left_keys = ["label", "width", "tile"]
    right_keys = ["label", "width", "other"]
    num_partitions = get_shuffle_partitions(tiles)
    right_tiles = tiles.withColumnRenamed("tile", "other")
    pairs = (
        tiles.select(
            *left_keys,
            "high",
            F.max("tile").over(Window.partitionBy("label", "width")).alias("last"),
        )
        .repartition(num_partitions, *left_keys)
        .selectExpr(*left_keys, "high", "explode(sequence(tile, last)) AS other")
        .join(right_tiles.select(*right_keys, "low"), right_keys)
        .filter(F.col("low") - F.col("high") <= reach)
    )
    return (
        pairs.join(
            tiles.selectExpr(*left_keys, "members AS left").hint("merge"), left_keys
        )
        .repartition(num_partitions, *right_keys)
        .join(
            right_tiles.selectExpr(*right_keys, "members AS right").hint("merge"),
            right_keys,
        )
        .selectExpr("width", "left", "if(tile = other, NULL, right) AS right")
    )


def _compare_tile_pairs(
    batches: Iterator[pa.RecordBatch], axes: dict, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, yield every matched node with its number of matching rows and its spanning forest edge."""
    for batch in batches:
        for width, *sides in zip(
            batch["width"].to_pylist(), batch["left"], batch["right"]
        ):
            sides = [side.values for side in sides if side.is_valid]
            tiles = [
                Tile(_to_matrix(side.field("embedding"), width), axes.get(width))
                for side in sides
            ]
            nodes, copies = (
                np.concatenate([side.field(name) for side in sides])
                for name in ("node", "copies")
            )
            link_counts = np.zeros(len(nodes), np.int64)
            union_find = UnionFind(len(nodes))
            for left, right in find_similar_pairs(tiles[0], tiles[-1], threshold):
                right = right + len(nodes) - len(sides[-1])
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                union_find.join(left, right)
            members, roots = union_find.edges()
            linked_to = nodes.copy()
            linked_to[members] = nodes[roots]
            matches = {
                "node": nodes,
                "links": link_counts,
                "linked_to": pa.array(linked_to, mask=linked_to == nodes),
            }
            yield pa.record_batch(matches).filter(link_counts > 0)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)
