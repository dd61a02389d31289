"""Plan short-distance bike moves that rebalance live stations toward half capacity.

Moves are planned in distance bands of increasing radius. A band ends only when an exact search
finds no remaining move within its radius, regardless of the number of stations. Within a band,
neighbouring stations are matched nearest first in buckets of bounded size (`lot`). Stations with a
candidate match in another bucket are regrouped for the next iteration.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    stack,
    when,
    xxhash64,
)

from dockwise.functions import geo
from dockwise.functions.availability import in_service
from dockwise.functions.columns import null_to_zero
from dockwise.functions.geo import COORDINATES, EARTH_RADIUS_M
from dockwise.operators.dedup import keep_first
from dockwise.operators.groups import with_group_aggregates
from dockwise.runtime import reliable_checkpoint, pickle_module_by_value
from dockwise.schemas import to_ddl
from dockwise.spatial.index import SpatialIndex
from dockwise.spatial.search import with_nearest

pickle_module_by_value(__name__)

LOT_SIZE = 1000

# Maximum move distance of each band, as a fraction of the radius.
RADIUS_FRACTIONS = (1 / 9, 1 / 3, 1)

# Edge lengths of the nested grid cells used for bucketing, as multiples of the band's radius.
_CELL_SIZE_FACTORS = (128, 32, 8, 2, 0.5)

_MOVES_SCHEMA = {
    "network": "string",
    "from_station_id": "string",
    "to_station_id": "string",
    "bikes": "int",
    "distance_m": "double",
}

# NumPy and the JVM may round a distance differently; matching must accept what the search accepted.
_ROUNDING_TOLERANCE_M = 1e-7


def plan_moves(live_status: DataFrame, radius_m: float = 1000) -> DataFrame:
    """Return moves that leave no surplus within `radius_m` of a deficit in the same network.

    A station's target is half its capacity, rounded down. A negative `surplus` is a deficit.
    """
    eligible = live_status.where(
        in_service() & (col("capacity") > 0) & geo.is_mappable()
    )
    surplus = col("available_bikes") - floor(col("capacity") / 2)
    balances = eligible.select(
        "network", "station_id", *COORDINATES, surplus.alias("surplus")
    )
    stations = reliable_checkpoint(balances.where("surplus != 0"))
    plans = []
    for reach_m in (fraction * radius_m for fraction in RADIUS_FRACTIONS):
        pending = stations.withColumn("meets_at", geo.location_from_columns())
        while True:
            plans.append(
                reliable_checkpoint(
                    _match_in_buckets(pending, reach_m, seed=len(plans))
                )
            )
            stations = _after(stations, plans[-1])
            pending = reliable_checkpoint(_regroup_by_nearest_donor(stations, reach_m))
            if pending.isEmpty():
                break
    return reduce(DataFrame.union, plans)


def _match_in_buckets(stations: DataFrame, reach_m: float, seed: int) -> DataFrame:
    """Match each station within the largest grid cell around `meets_at` that fits in one bucket.

    Oversized cells at the finest level are split by hash. They are narrower than `reach_m`, so the
    exact split has little effect.
    """
    cells = array(
        *(
            geo.grid_cell(col("meets_at"), factor * reach_m)
            for factor in _CELL_SIZE_FACTORS
        )
    )
    exploded = stations.select("*", posexplode(cells).alias("level", "cube")).drop(
        "meets_at"
    )
    cell_key = ["network", "level", "cube"]
    with_bucket_counts = with_group_aggregates(
        exploded, cell_key, lots=ceil(count("*") / LOT_SIZE)
    )
    candidates = with_bucket_counts.where(
        (col("lots") == 1) | (col("level") == len(_CELL_SIZE_FACTORS) - 1)
    )
    return (
        keep_first(candidates, ["network", "station_id"], "level")
        .withColumn("lot", pmod(xxhash64("station_id", lit(seed)), "lots"))
        .groupBy(*cell_key, "lot")
        .applyInPandas(
            lambda lot: _match_shortest_first(lot, reach_m), to_ddl(_MOVES_SCHEMA)
        )
    )


def _after(stations: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply the moves and return the stations that still have a surplus or deficit."""
    endpoint_deltas = stack(
        lit(2), "from_station_id", -col("bikes"), "to_station_id", "bikes"
    )
    changes = (
        moves.select("network", endpoint_deltas.alias("station_id", "bikes"))
        .groupBy("network", "station_id")
        .agg(F.sum("bikes").alias("change"))
    )
    return reliable_checkpoint(
        stations.join(changes, ["network", "station_id"], "left")
        .withColumn("surplus", col("surplus") + null_to_zero("change"))
        .where("surplus != 0")
        .drop("change")
    )


def _regroup_by_nearest_donor(stations: DataFrame, reach_m: float) -> DataFrame:
    """Keep stations with a match within `reach_m`; group each receiver with its nearest donor."""
    is_donor = col("surplus") > 0
    location = geo.location_from_columns()
    # Index each station under the opposite role, so donors find only receivers and vice versa.
    index = SpatialIndex(
        stations.withColumn("gives", ~is_donor), ["network", "gives"], reach_m, location
    )
    donor_location = when(is_donor, location).otherwise(col("nearest"))
    return (
        with_nearest(stations.withColumn("gives", is_donor), index)
        .where("nearest IS NOT NULL")
        .select(*stations.columns, donor_location.alias("meets_at"))
    )


def _match_shortest_first(lot: pd.DataFrame, reach_m: float) -> pd.DataFrame:
    """Greedily match donors to receivers by ascending distance, moving as many bikes as possible.

    Mutual nearest neighbours do not depend on any other move, so all such pairs are processed in
    one iteration.
    """
    lot = lot.sort_values("station_id")
    surplus = lot.surplus.to_numpy(copy=True)
    ids = lot.station_id.to_numpy()
    donors = np.flatnonzero(surplus > 0)
    receivers = np.flatnonzero(surplus < 0)
    distances = _haversine_distances_m(lot.iloc[donors], lot.iloc[receivers])
    moves = [(ids[:0], ids[:0], surplus[:0], np.empty(0))]
    while (within_radius := distances <= reach_m + _ROUNDING_TOLERANCE_M).any():
        rows = np.arange(len(donors))
        columns = distances.argmin(axis=1)
        is_mutual = (distances.argmin(axis=0)[columns] == rows) & within_radius[
            rows, columns
        ]
        rows = rows[is_mutual]
        columns = columns[is_mutual]
        origins = donors[rows]
        targets = receivers[columns]
        bikes = np.minimum(surplus[origins], -surplus[targets])
        surplus[origins] -= bikes
        surplus[targets] += bikes
        moves.append(
            (
                ids[origins],
                ids[targets],
                bikes,
                distances[rows, columns].clip(0, reach_m),
            )
        )
        has_surplus = surplus[donors] > 0
        has_deficit = surplus[receivers] < 0
        donors = donors[has_surplus]
        receivers = receivers[has_deficit]
        distances = distances[has_surplus][:, has_deficit]
    columns = (lot.network.iat[0], *map(np.concatenate, zip(*moves)))
    return pd.DataFrame(dict(zip(_MOVES_SCHEMA, columns, strict=True)))


def _haversine_distances_m(origins: pd.DataFrame, targets: pd.DataFrame) -> np.ndarray:
    start = np.radians(origins[list(COORDINATES)].to_numpy())[:, None, :]
    end = np.radians(targets[list(COORDINATES)].to_numpy())[None, :, :]
    lat_term, lon_term = np.moveaxis(np.sin((end - start) / 2) ** 2, -1, 0)
    haversine = lat_term + np.cos(start[..., 0]) * np.cos(end[..., 0]) * lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
