"""Three exact searches over a `SpatialIndex` that avoid all-pairs comparisons in dense areas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct

from dockwise.functions import geo
from dockwise.functions.columns import ColumnOrName, clip_upper
from dockwise.functions.geo import COORDINATES
from dockwise.operators.groups import join_totals
from dockwise.runtime import reliable_checkpoint
from dockwise.spatial.index import SpatialIndex


def with_nearest(query_points: DataFrame, index: SpatialIndex) -> DataFrame:
    """Add the label of the `nearest` indexed point within the radius, and its `distance_m`.

    Ties go to the smallest label. A group is expanded for a query point only while it could contain
    a point closer than the best match so far.
    """
    probes = index.probes(
        query_points.select(index.keyed(*COORDINATES)).distinct(),
        geo.location_from_columns(),
    )
    matches = [index.sparse_pairs(probes)]
    for groups in index.levels():
        min_distance = F.min("distance_m").over(Window.partitionBy(index.keyed("one")))
        pairs = reliable_checkpoint(
            probes.join(groups.withColumnRenamed("group", "other"), index.keyed("cube"))
            .withColumn("distance_m", index.distance)
            .withColumn("bound", clip_upper(min_distance, index.radius_m))
            .where("distance_m - other.width <= bound")
        )
        matches.append(pairs.where("other.width = 0"))
        probes = pairs.where("other.width > 0").select(index.keyed("one", "child"))
        probes = probes.withColumnRenamed("child", "cube")
        if probes.isEmpty():
            break
    label = col("other.label").alias("nearest")
    best_matches = (
        _stack(
            matches, index.keyed("one.latitude", "one.longitude", "distance_m", label)
        )
        .groupBy(index.keyed(*COORDINATES))
        .agg(F.min(struct("distance_m", "nearest")).alias("best"))
        .select(index.keyed(*COORDINATES, "best.*"))
    )
    return join_totals(query_points, best_matches, index.keyed(*COORDINATES), "left")


def find_linked_patches(index: SpatialIndex) -> DataFrame:
    """Return the distinct patch pairs (`a`, `b`) linked by a pair of points within the radius.

    The groups of two patches are expanded only until the first such pair is found.
    """
    endpoints = [index.patch(col(side)) for side in ("one", "other")]
    patches = {"a": least(*endpoints), "b": greatest(*endpoints)}
    matches = [_sparse_neighbours(index).withColumns(patches)]
    unresolved = None
    for groups in index.levels():
        pairs = reliable_checkpoint(
            index.split(unresolved, groups).withColumns(patches)
        )
        matches.append(pairs.where(col("distance_m") <= index.radius_m))
        unresolved = pairs.join(matches[-1], index.keyed(*patches), "left_anti")
        if unresolved.isEmpty():
            break
    return _stack(matches, index.keyed(*patches)).where("a != b").distinct()


def find_group_pairs_within_radius(
    index: SpatialIndex, wanted: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the point pairs within the radius that satisfy `wanted`, encoded as pairs of groups.

    In the first DataFrame, every point in group `one` is within the radius of every point in group
    `other`. The second lists the coordinates in each `group`. Each pair of points, including
    self-pairs, is covered in at least one order.

    `wanted` is a predicate on the labels of `one` and `other`. It must hold for two groups whenever
    it holds for any pair of their points, so that group pairs that fail it can be pruned.
    """
    all_within_radius = col("distance_m") + col("width") <= index.radius_m
    matches = [_sparse_neighbours(index).where(wanted)]
    unresolved = None
    members = [index.places]
    for level, groups in enumerate(index.levels(), start=1):
        pairs = reliable_checkpoint(index.split(unresolved, groups).where(wanted))
        matches.append(pairs.where(all_within_radius))
        members.append(index.members(groups, level))
        unresolved = pairs.where(~all_within_radius)
        if unresolved.isEmpty():
            break
    return (
        reliable_checkpoint(_stack(matches, index.keyed("one", "other"))),
        _stack(members, index.keyed(*COORDINATES, "group")),
    )


def _sparse_neighbours(index: SpatialIndex) -> DataFrame:
    return index.sparse_pairs(index.probes(index.places, col("group")))


def _stack(dfs: Sequence[DataFrame], columns: list[ColumnOrName]) -> DataFrame:
    """Select the same columns from each DataFrame and union the results.

    Select a group's struct fields here, before the union: Spark 4.1 builds an invalid plan when it
    prunes fields through a union of structs that differ in field nullability.
    """
    return reduce(DataFrame.union, (df.select(columns) for df in dfs))
