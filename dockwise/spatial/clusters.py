"""Cluster stations by finding the connected components of a proximity graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    stack,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from dockwise.functions import geo, variants
from dockwise.functions.availability import no_bikes
from dockwise.functions.geo import COORDINATES
from dockwise.operators.components import connected_components
from dockwise.operators.groups import join_totals, with_group_aggregates
from dockwise.runtime import reliable_checkpoint
from dockwise.spatial.index import SpatialIndex
from dockwise.spatial.search import find_group_pairs_within_radius, find_linked_patches
from dockwise.transforms.stations import POLL_KEY

# Side length of a region. Its edges go to one task, which resolves most clusters in the first pass.
_REGION_IN_PATCHES = 1000


def with_cluster(df: DataFrame, keys: Sequence[str], radius_m: float) -> DataFrame:
    """Add an opaque `cluster` id shared by rows with equal keys connected by hops within the radius.

    Graph nodes are patches (small grid cells), not rows, so a dense patch costs the same as one station.
    """

    def encode_node_id(patch: Column) -> Column:
        return variants.to_json(struct(*keys, patch.alias("patch")))

    index = SpatialIndex(df, keys, radius_m)
    region = xxhash64(
        *keys, transform("a", lambda coord: floor(coord / _REGION_IN_PATCHES))
    )
    edges = find_linked_patches(index).select(
        encode_node_id(col("a")).alias("a"),
        encode_node_id(col("b")).alias("b"),
        region.alias("region"),
    )
    nodes = df.withColumn(
        "node", encode_node_id(index.patch(geo.location_from_columns()))
    )
    return join_totals(
        nodes, connected_components(edges, "region"), ["node"], "left"
    ).select(*df.columns, coalesce("component", "node").alias("cluster"))


def walk_clusters(stations: DataFrame, radius_m: float = 300) -> DataFrame:
    """Return each station's cluster within its city, across networks, with the cluster's size."""
    locations = stations.select("station_id", "city", "capacity", *COORDINATES)
    return with_group_aggregates(
        with_cluster(locations.where(geo.is_mappable()), ["city"], radius_m),
        ["cluster"],
        cluster_id=F.min("station_id"),
        cluster_stations=count("*"),
        cluster_capacity=F.sum("capacity"),
    ).drop("cluster", "capacity", *COORDINATES)


def empty_zones(
    readings: DataFrame, stations: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Return, per poll, each cluster of two or more stations that were all without bikes."""
    locations = stations.where(geo.is_mappable()).select("station_id", *COORDINATES)
    empty_readings = readings.where(no_bikes()).select(
        "station_id", *POLL_KEY, "available_docks"
    )
    return (
        with_cluster(
            reliable_checkpoint(empty_readings.join(locations, "station_id")),
            POLL_KEY,
            radius_m,
        )
        .groupBy(*POLL_KEY, "cluster")
        .agg(
            F.min("station_id").alias("zone_id"),
            count("*").alias("stations"),
            F.sum("available_docks").alias("free_docks"),
        )
        .where("stations >= 2")
        .drop("cluster")
    )


def resolve_station_lineages(
    stations: DataFrame, readings: DataFrame, radius_m: float = 25
) -> DataFrame:
    """Map each station id to the current id of the same physical station.

    Two ids in a network are linked if they are within the radius and the last reading of one
    precedes the first reading of the other.
    """
    active_periods = readings.groupBy("station_id").agg(
        F.min("snapshot_at").alias("first_at"),
        F.max("snapshot_at").alias("last_at"),
        count("*").alias("readings"),
    )
    locations = stations.where(geo.is_mappable()).select(
        "station_id", "network", *COORDINATES
    )
    nodes = reliable_checkpoint(locations.join(active_periods, "station_id"))
    components = connected_components(
        _build_successor_edges(nodes, radius_m), "network"
    )
    members = nodes.join(
        components.withColumnRenamed("node", "station_id"), "station_id", "left"
    )
    return with_group_aggregates(
        members.withColumn("lineage", coalesce("component", "station_id")),
        ["lineage"],
        current_id=min_by("station_id", struct(-unix_micros("last_at"), "station_id")),
        lineage_ids=count("*"),
        lineage_readings=F.sum("readings"),
        first_seen=F.min("first_at"),
    ).select(
        "station_id", "current_id", "lineage_ids", "lineage_readings", "first_seen"
    )


def _build_successor_edges(nodes: DataFrame, radius_m: float) -> DataFrame:
    """Return a sparse edge list (`a`, `b`) with the same connected components as the full graph.

    For two groups within the radius, an id that ends before any id in the other group starts also
    ends before that group's latest start, and the reverse holds for the earliest end. Edges to
    those two hub ids are therefore sufficient, however many ids share a location.
    """

    def build_event(time_column: str) -> Column:
        return struct(col(time_column).alias("at"), col("station_id").alias("id"))

    initial_hubs = struct(
        build_event("last_at").alias("ender"), build_event("first_at").alias("beginner")
    )
    index = SpatialIndex(
        nodes, ["network"], radius_m, initial_hubs, merge=_aggregate_hubs
    )
    pairs, locations = find_group_pairs_within_radius(
        index, _precedes("one", "other") | _precedes("other", "one")
    )
    both_directions = stack(lit(2), "one", "other", "other", "one").alias(
        "group", "facing"
    )
    directed_pairs = pairs.select("network", both_directions)
    hub_edges = directed_pairs.where(_precedes("group", "facing")).select(
        "network", "group.label.ender.id", "facing.label.beginner.id"
    )

    best_hubs = directed_pairs.groupBy("network", "group").agg(
        _aggregate_hubs(col("facing.label")).alias("best")
    )
    linked_hub_ids = array(
        when(col("best.ender.at") < col("first_at"), col("best.ender.id")),
        when(col("last_at") < col("best.beginner.at"), col("best.beginner.id")),
    )
    members = nodes.join(locations, ["network", *COORDINATES])
    member_edges = join_totals(members, best_hubs, ["network", "group"]).select(
        "network", "station_id", explode(array_compact(linked_hub_ids))
    )
    return member_edges.union(hub_edges).toDF("network", "a", "b")


def _aggregate_hubs(hubs: Column) -> Column:
    """Aggregate hubs to the id with the earliest end and the id with the latest start."""
    return struct(
        F.min(hubs["ender"]).alias("ender"), F.max(hubs["beginner"]).alias("beginner")
    )


def _precedes(left_group: str, right_group: str) -> Column:
    """True if some id in `left_group` ended before some id in `right_group` started."""
    return col(f"{left_group}.label.ender.at") < col(f"{right_group}.label.beginner.at")
