"""The greedy matching of one region. This runs inside a task, on the bounded group that `matching` hands it."""

import numpy as np
import pandas as pd

PAIR_SCHEMA = "left_id string, right_id string, cost bigint"


def match_region(
    region: pd.DataFrame, max_cost: float, radius_m: float, earth_radius_m: float
) -> pd.DataFrame:
    """Pair the stations of the two sides by rounded distance, then by their ids, without listing candidates.

    `region` has `id`, `is_left`, `latitude` and `longitude`. A chain of stations, each the first choice of the one
    before, must end in two that choose each other, and the walk through all candidates would accept those.
    Every station joins the chain once, so memory stays linear.
    """
    region = region.sort_values("id", ignore_index=True)
    ids = region.id.tolist()
    is_left = region.is_left.to_numpy()
    latitude = region.latitude.to_numpy()
    longitude = region.longitude.to_numpy()
    narrowing = np.cos(np.radians(latitude))
    is_free = np.ones(len(ids), bool)

    def first_choice(station: int) -> tuple[int, int] | None:
        others = np.flatnonzero(is_free & (is_left != is_left[station]))
        north, east = (
            np.sin(np.radians(axis[others] - axis[station]) / 2)
            for axis in (latitude, longitude)
        )
        haversine = north**2 + narrowing[station] * narrowing[others] * east**2
        distances = 2 * earth_radius_m * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        costs = np.where(distances <= radius_m, np.floor(distances + 0.5), np.inf)
        return (
            (others[costs.argmin()], int(costs.min()))
            if costs.min(initial=np.inf) <= max_cost
            else None
        )

    pairs = []
    for start in range(len(ids)):
        chain = [start] if is_free[start] else []
        while chain:
            choice = first_choice(chain[-1])
            if choice is None:
                is_free[chain.pop()] = False
            elif chain[-2:-1] == [choice[0]]:
                right, left = sorted(
                    (chain.pop(), chain.pop()), key=lambda station: is_left[station]
                )
                is_free[[left, right]] = False
                pairs.append((ids[left], ids[right], choice[1]))
            else:
                chain.append(choice[0])
    return pd.DataFrame(pairs, columns=["left_id", "right_id", "cost"])
