"""Cluster near-duplicates using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.components import connected_components
from postpulse.operators.groups import find_hot_keys, salted_lookup_join
from postpulse.runtime import materialize


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Replace each node's ``first_id`` with ``component_id``, the minimum ``first_id`` in its connected component.

    ``nodes_df`` has one row per ``node``, and ``edges_df`` references nodes in its ``source`` and ``target`` columns.
    """
    components_df = materialize(
        connected_components(edges_df).join(nodes_df.select("node", "first_id"), "node")
    )
    min_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    mapping_df = salted_lookup_join(
        components_df,
        min_ids_df,
        ["component"],
        hot=find_hot_keys(components_df, "component"),
    )
    joined_df = nodes_df.join(mapping_df.select("node", "component_id"), "node", "left")
    return joined_df.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    ).drop("first_id")
