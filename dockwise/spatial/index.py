"""A hierarchical grid index for exact radius searches.

Rows with the same coordinates are first aggregated into one location. Space is then divided into
cubic cells twice the radius wide, so all neighbours of a location fall in eight cells and an
equi-join on the cell key (`cube`) finds the candidates. This is sufficient unless data is skewed.

Dense cells are not joined directly, since that would compare all their pairs. They are recursively
subdivided into smaller groups of locations, and a search expands a group only while its distance
bounds are inconclusive. This is a branch-and-bound tree search with one join per tree level.

A group is a struct with the `latitude` and `longitude` of a representative location, a `width` in
metres that bounds its diameter, its `level`, and a `label` aggregated from its rows. At level 0,
each location is its own group. Group pairs are stored in the columns `one` and `other`.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from dockwise.functions import geo
from dockwise.functions.columns import ColumnOrName, alias_columns, clip_upper
from dockwise.functions.geo import COORDINATES
from dockwise.operators.groups import join_totals
from dockwise.runtime import reliable_checkpoint

# A cell with more locations than this threshold is treated as dense.
CROWD = 128

# Each level divides the cell size by four. Below this size, each location is its own group.
_MIN_CELL_SIZE_M = 0.001
_ROUNDING_TOLERANCE_M = 1e-6


class SpatialIndex:
    """An index of distinct locations for radius searches among rows with equal, non-null keys.

    A group's label is computed by applying the `merge` aggregate to its rows' `label`.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        radius_m: float,
        label: Column | None = None,
        merge: Callable[[Column], Column] = F.min,
    ):
        if radius_m <= 0:
            raise ValueError("The radius must be positive.")
        self._keys = list(keys)
        self._merge = merge
        self.radius_m = radius_m
        self._here = geo.location_from_columns()
        self.distance = geo.distance_m(col("one"), col("other"))

        merged_label = merge(lit(0) if label is None else label)
        self.places = reliable_checkpoint(
            df.groupBy(self.keyed(*COORDINATES))
            .agg(_group_struct(self._here, lit(0.0), 0, merged_label).alias("group"))
            .withColumn("cube", self._cube(self._here, level=0))
        )
        dense_cells = (
            self.places.groupBy(self.keyed("cube")).count().where(col("count") > CROWD)
        )
        self._sparse, self._crowded = self.places, None
        if not dense_cells.isEmpty():
            join_dense = partial(
                join_totals, self.places, dense_cells, self.keyed("cube")
            )
            self._sparse = join_dense("left_anti")
            self._crowded = reliable_checkpoint(join_dense("left_semi"))

    def keyed(self, *columns: ColumnOrName) -> list[ColumnOrName]:
        """Return the key columns followed by `columns`."""
        return [*self._keys, *columns]

    def patch(self, location: Column) -> Column:
        """Return a location's level-1 cell, whose points are all within the radius of each other."""
        return geo.grid_cell(location, self._side_m(level=1))

    def probes(self, df: DataFrame, one: Column) -> DataFrame:
        """Replicate `one` for every top-level `cube` that may contain neighbours of its row."""
        cell_size = self._side_m(level=0)
        search_radius = self.radius_m + _ROUNDING_TOLERANCE_M
        cell_columns = ("_x", "_y", "_z")
        for name, axis in zip(cell_columns, geo.to_cartesian(self._here), strict=True):
            indices = sequence(
                floor((axis - search_radius) / cell_size),
                floor((axis + search_radius) / cell_size),
            )
            df = df.withColumn(name, explode(indices))
        return df.select(
            self.keyed(one.alias("one"), xxhash64(array(*cell_columns)).alias("cube"))
        )

    def sparse_pairs(self, probes: DataFrame) -> DataFrame:
        """Join each probe to the `other` locations within the radius, in sparse cells only."""
        targets = self._sparse.select(self.keyed("cube", col("group").alias("other")))
        return (
            probes.join(targets, self.keyed("cube"))
            .select(self.keyed("one", "other", self.distance.alias("distance_m")))
            .where(col("distance_m") <= self.radius_m)
        )

    def levels(self) -> Iterator[DataFrame]:
        """Yield the locations in dense cells, if any, grouped at successively finer levels.

        Each `group` corresponds to one `child` cell of a parent `cube` from the previous level.
        """
        if self._crowded is None:
            return
        chord = sqrt(
            sum(
                (F.max(axis) - F.min(axis)) ** 2
                for axis in geo.to_cartesian(self._here)
            )
        )
        diameter = 2 * geo.EARTH_RADIUS_M
        arc = diameter * asin(clip_upper(chord / diameter, 1))
        width = when(F.count("*") == 1, 0.0).otherwise(arc + _ROUNDING_TOLERANCE_M)
        child = self._cube(self._here, level=0)
        for level in count(1):
            parent = child
            child = self._cube(self._here, level)
            group = _group_struct(
                F.min(self._here), width, level, self._merge(col("group.label"))
            )
            group_keys = self.keyed(parent.alias("cube"), child.alias("child"))
            yield reliable_checkpoint(
                self._crowded.groupBy(group_keys).agg(group.alias("group"))
            )

    def members(self, groups: DataFrame, level: int) -> DataFrame:
        """Return the coordinates of each location in a dense cell with its `group` at `level`."""
        child = self._cube(self._here, level).alias("child")
        locations = self._crowded.select(self.keyed(*COORDINATES, child))
        return locations.join(groups, self.keyed("child"))

    def split(self, unresolved_pairs: DataFrame | None, groups: DataFrame) -> DataFrame:
        """Return a level's group pairs that may be within the radius, each unordered pair once.

        Candidates are expanded from the previous level's `unresolved_pairs` (None at the first
        level). The exact distances between a pair's locations are within `width` of `distance_m`.
        """
        pairs = (
            self._adjacent_crowds() if unresolved_pairs is None else unresolved_pairs
        )
        pairs = pairs.select(self.keyed("one_cube", "other_cube"))
        for side in ("one", "other"):
            renames = {"cube": f"{side}_parent", "child": f"{side}_cube", "group": side}
            parents = pairs.withColumnRenamed(f"{side}_cube", f"{side}_parent")
            pairs = parents.join(
                groups.withColumnsRenamed(renames), self.keyed(f"{side}_parent")
            )
        distance_columns = {
            "distance_m": self.distance,
            "width": col("one.width") + col("other.width"),
        }
        return (
            pairs.where("one_parent != other_parent OR one_cube <= other_cube")
            .select(
                self.keyed(
                    "one",
                    "other",
                    "one_cube",
                    "other_cube",
                    *alias_columns(distance_columns),
                )
            )
            .where(col("distance_m") - col("width") <= self.radius_m)
        )

    def _adjacent_crowds(self) -> DataFrame:
        """Return the top-level cell pairs (`one_cube`, `other_cube`) probed from dense cells."""
        pairs = (
            self.probes(self._crowded, one=col("cube")).where("one <= cube").distinct()
        )
        return pairs.withColumnsRenamed({"one": "one_cube", "cube": "other_cube"})

    def _side_m(self, level: int) -> float:
        return 2 * self.radius_m / 4**level

    def _cube(self, location: Column, level: int) -> Column:
        """Return a hashed cell key. Collisions only add candidates, which are distance-filtered."""
        if level > 1 and self._side_m(level) < _MIN_CELL_SIZE_M:
            return xxhash64(location)
        return xxhash64(geo.grid_cell(location, self._side_m(level)))


def _group_struct(location: Column, width: Column, level: int, label: Column) -> Column:
    fields = {name: location[name] for name in COORDINATES}
    return struct(
        *alias_columns(fields | {"width": width, "level": lit(level), "label": label})
    )
