"""Group duplicates into connected components using similarity edges between distinct contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from dockwise.llm.frames import checkpoint_sized_like, skew_join
from dockwise.operators.components import connected_components


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each distinct `node` with its component's `root` and `component_id` (minimum `first_id`).

    `links` has the endpoints `node` and `other`, and a `locality` key that tends to be the same
    within a component.
    """
    endpoints = col("node").cast("string").alias("a"), col("other").cast(
        "string"
    ).alias("b")
    edges = links.where(col("node") != col("other")).select(*endpoints, "locality")
    components = connected_components(edges, "locality")
    node_components = components.withColumn("node", col("node").cast("bigint"))
    linked_nodes = checkpoint_sized_like(
        nodes.select("node", "first_id").join(node_components, "node"), nodes
    )
    aggregations = F.min("first_id").alias("component_id"), count("*").alias("members")
    component_stats = linked_nodes.groupBy("component").agg(*aggregations)
    labels = skew_join(linked_nodes, component_stats, "component", "members").drop(
        "first_id", "members"
    )
    component_columns = {
        "component_id": coalesce("component_id", "first_id"),
        "root": coalesce(col("component").cast("bigint"), "node"),
    }
    return (
        nodes.join(labels, "node", "left")
        .withColumns(component_columns)
        .drop("component")
    )
