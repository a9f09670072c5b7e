"""The tours of one district. This runs inside a task, on the bounded group that `routes` hands it."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

STOP_SCHEMA = "route_id string, stop_number int, station_id string, surplus bigint, load_after bigint, leg_m double"

# The stations in the order of their visit, and the bikes taken on (or, if negative, left) at each.
Tour = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Truck:
    """What one truck can do in one tour."""

    capacity: int = 40
    max_stops: int = 12

    def plan(self, district: pd.DataFrame) -> pd.DataFrame:
        """Drive tours until the district has no spare bikes or no need left.

        `district` has `district`, `station_id`, `x`, `y`, `z` and `surplus`, which is negative for a
        need. A stop's `surplus` is what the truck takes on there. What remains comes back without a route.
        """
        district = district.sort_values("station_id", ignore_index=True)
        points = district[["x", "y", "z"]].to_numpy()
        distances = np.linalg.norm(points[:, None] - points[None, :], axis=2)
        remaining = district.surplus.to_numpy().copy()
        ids = district.station_id.tolist()
        rows, number = [], 0
        while remaining.max() > 0 > remaining.min():
            number += 1
            stations, bikes = self._untangle(
                self._drive(remaining, distances), distances
            )
            remaining[stations] -= bikes
            legs = [0.0, *distances[stations[:-1], stations[1:]]]
            route_id = f"{district.district[0]}/{number}"
            for stop, (station, taken, load, leg) in enumerate(
                zip(stations, bikes, bikes.cumsum(), legs), start=1
            ):
                rows.append((route_id, stop, ids[station], taken, load, leg))
        rows += [
            (None, None, ids[station], remaining[station], None, None)
            for station in np.flatnonzero(remaining)
        ]
        return pd.DataFrame(rows, dtype=object)

    def _drive(self, surplus: np.ndarray, distances: np.ndarray) -> Tour:
        """Start at the donor closest to a need, and always go to the nearest station that the load can serve."""
        waiting = surplus.copy()
        reach = distances[:, waiting < 0].min(axis=1)
        stations, bikes, load = [], [], 0
        while len(stations) < self.max_stops:
            may_load = load < self.capacity and len(stations) < self.max_stops - 1
            useful = np.flatnonzero(
                (waiting > 0) & may_load | (waiting < 0) & (load > 0)
            )
            if not useful.size:
                break
            station = useful[reach[useful].argmin()]
            stations.append(station)
            bikes.append(np.clip(waiting[station], -load, self.capacity - load))
            load, waiting[station], reach = load + bikes[-1], 0, distances[station]
        # The truck must end empty, so bikes that it could not deliver stay at its last pickups.
        for stop in reversed(range(len(bikes))):
            left_behind = min(load, max(bikes[stop], 0))
            bikes[stop], load = bikes[stop] - left_behind, load - left_behind
        served = np.flatnonzero(bikes)
        return np.array(stations)[served], np.array(bikes)[served]

    def _untangle(self, tour: Tour, distances: np.ndarray) -> Tour:
        """Reverse parts of a tour (2-opt) for as long as that shortens it and keeps the load possible."""
        stations, bikes = tour
        stops = list(range(len(stations)))
        reversals = [
            stops[:a] + stops[a:b][::-1] + stops[b:]
            for a, b in combinations(range(len(stops) + 1), 2)
        ]
        orders = np.array([stops, *reversals])
        while True:
            paths = stations[orders]
            loads = bikes[orders].cumsum(axis=1)
            is_possible = (loads.min(axis=1) >= 0) & (
                loads.max(axis=1) <= self.capacity
            )
            lengths = np.where(
                is_possible, distances[paths[:, :-1], paths[:, 1:]].sum(axis=1), np.inf
            )
            best = lengths.argmin()
            if lengths[best] > lengths[0] - 1e-6:
                return stations, bikes
            stations, bikes = paths[best], bikes[orders[best]]
