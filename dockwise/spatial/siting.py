"""Select new station sites by greedy maximum coverage of each network's underserved area.

A grid point counts as new area if no station is within walking distance, and as relief in
proportion to the fraction of days on which its nearest station ran empty. A site's gain is the
total score of the points within walking distance that no previously selected site covers. Each
iteration selects one site per network, for all networks at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, when

from dockwise.analytics.service import find_stations_with_empty_days
from dockwise.config import LOCAL_ZONE
from dockwise.functions import geo
from dockwise.functions.columns import null_to_zero
from dockwise.operators.dedup import keep_last
from dockwise.runtime import reliable_checkpoint
from dockwise.spatial.lattice import POINT_COLUMNS, Lattice

_LATTICE = Lattice(per_degree=500)
_POINT_KEY = ["network", *POINT_COLUMNS]

# Point scores are integer square metres, so subtracting covered area leaves no rounding error.
_GAIN_COLUMNS = ("new_m2", "relief_m2")


def propose_sites(
    stations: DataFrame,
    readings: DataFrame,
    per_network: int = 5,
    walk_m: float = 500,
    spacing_m: float = 200,
    min_empty_days: int = 3,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return each network's best sites with their selection order (`pick`) and marginal gains.

    A site is at least `spacing_m` from every station and at most `2 * walk_m` from the nearest.
    """
    if per_network < 1:
        raise ValueError("Ask for at least one site per network.")
    shortages = find_stations_with_empty_days(readings, min_empty_days, zone)
    scored_points = reliable_checkpoint(_score_grid_points(stations, shortages, walk_m))
    eligible = scored_points.where(col("distance_m") >= spacing_m).drop(*_GAIN_COLUMNS)
    candidates = reliable_checkpoint(
        eligible.join(_compute_site_gains(scored_points, walk_m), _POINT_KEY)
    )

    selected = reliable_checkpoint(_select_best_sites(candidates, pick=1))
    for pick in range(2, per_network + 1):
        covered = _LATTICE.around(
            selected.select("network", *_LATTICE.coordinates()), walk_m
        )
        lost_gains = _compute_site_gains(
            scored_points.join(covered, _POINT_KEY, "left_semi"), walk_m
        )
        selected = reliable_checkpoint(
            selected.unionByName(
                _select_best_sites(_subtract_lost_gains(candidates, lost_gains), pick)
            )
        )
    return selected.select(
        "network",
        "pick",
        *_LATTICE.coordinates(),
        (col("new_m2") / 1e6).alias("new_area_km2"),
        (col("relief_m2") / 1e6).alias("relief_km2"),
        col("station_id").alias("nearest_station_id"),
        col("distance_m").alias("nearest_station_m"),
    )


def _score_grid_points(
    stations: DataFrame, shortages: DataFrame, walk_m: float
) -> DataFrame:
    """Return grid points within `2 * walk_m` of a station, with nearest station and scores."""
    area_m2 = _LATTICE.area_km2() * 1e6
    empty_day_ratio = null_to_zero(col("empty_days") / col("days_observed"))
    points = _LATTICE.nearest_stations(stations.where(geo.is_mappable()), 2 * walk_m)
    return points.join(shortages, "station_id", "left").select(
        *points.columns,
        when(col("distance_m") > walk_m, floor(area_m2)).otherwise(0).alias("new_m2"),
        floor(area_m2 * empty_day_ratio).alias("relief_m2"),
    )


def _compute_site_gains(scored_points: DataFrame, walk_m: float) -> DataFrame:
    """Sum the scores of the given points within `walk_m` of each potential site."""
    positive_points = scored_points.where("new_m2 + relief_m2 > 0")
    return (
        _LATTICE.around(
            positive_points.select("network", *_GAIN_COLUMNS, *_LATTICE.coordinates()),
            walk_m,
        )
        .groupBy(*_POINT_KEY)
        .agg(*(F.sum(name).alias(name) for name in _GAIN_COLUMNS))
    )


def _subtract_lost_gains(candidates: DataFrame, lost_gains: DataFrame) -> DataFrame:
    losses = lost_gains.withColumnsRenamed(
        {name: f"lost_{name}" for name in _GAIN_COLUMNS}
    )
    remaining_gains = {
        name: col(name) - null_to_zero(f"lost_{name}") for name in _GAIN_COLUMNS
    }
    return (
        candidates.join(losses, _POINT_KEY, "left")
        .withColumns(remaining_gains)
        .select(*candidates.columns)
    )


def _select_best_sites(candidates: DataFrame, pick: int) -> DataFrame:
    gain = col("new_m2") + col("relief_m2")
    best_sites = keep_last(
        candidates.where(gain > 0), ["network"], struct(gain, *POINT_COLUMNS)
    )
    return best_sites.withColumn("pick", lit(pick))
