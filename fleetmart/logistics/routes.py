"""Route planning for redistribution tours that move bikes from often-full to often-empty stations."""

from collections.abc import Sequence
from functools import reduce
from itertools import count, product

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fleetmart.functions.expressions import first_matching_label, aliased_columns
from fleetmart.functions.geo import cartesian_position_m
from fleetmart.logistics import tours
from fleetmart.logistics.neighbours import IS_OFTEN_EMPTY, IS_OFTEN_FULL
from fleetmart.models.marts import classify_station_health, aggregate_station_counts
from fleetmart.operators.sequences import with_rank
from fleetmart.operators.sizes import measured
from fleetmart.operators.spatial import with_location_key
from fleetmart.quality.suite import DOCK_TOTAL
from fleetmart.sources.locations import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tours)

# Bikes are moved within the smaller radius first. Remaining imbalances are retried at the larger one.
SEARCH_RANGES_M = (1_000, 4_000)
# Maximum district size, which bounds the work per task.
STATIONS_PER_CREW = 250

# With four grids, each offset by a quarter cell on all three axes, two nearby points share a cell in at least one.
_GRID_SHIFTS = 4
_Z_ORDER_BITS = 20


def imbalances(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return geolocated stations that are often full or empty, with their `surplus` relative to half full.

    The surplus is negative for a deficit, and its magnitude is at least one bike. Station size is the mean
    reported dock count, since the catalog's capacity is only nominal.
    """
    avg_docks = (
        f"avg(if(is_operational AND NOT ({DOCK_TOTAL.fails_when}), total_docks, NULL))"
    )
    station_counts = materialize(
        aggregate_station_counts(facts, docks=avg_docks), "tallies"
    )
    health = classify_station_health(station_counts, stations).where(
        f"{IS_OFTEN_EMPTY} OR {IS_OFTEN_FULL}"
    )
    imbalanced = with_location_key(health).join(
        station_counts.select("station_id", "docks"), "station_id"
    )
    raw_surplus = "bigint(round((least(greatest(avg_fill_rate, 0), 1) - 0.5) * docks))"
    surplus = (
        f"if({IS_OFTEN_FULL}, greatest({raw_surplus}, 1), least({raw_surplus}, -1))"
    )
    return imbalanced.select(
        "station_id", "latitude", "longitude", *aliased_columns(surplus=surplus)
    )


def plan_routes(
    stations: DataFrame,
    truck: tours.Truck = tours.Truck(),
    search_radii_m: Sequence[int] = SEARCH_RANGES_M,
    stations_per_crew: int = STATIONS_PER_CREW,
) -> DataFrame:
    """Plan tours over `imbalances`: one row per stop, with its `action`, `bikes`, `load_after` and `leg_m`.

    Every truck starts and ends empty and is never over capacity. Bikes that no tour could move appear
    without a route, as 'UNCOLLECTED' or 'UNDELIVERED', so each station's rows add up to its imbalance.

    Each grid cell is planned until its surplus or deficit is exhausted, and the remainder is retried on
    shifted grids. In the result, no uncollected bike is within the largest search radius of an unmet deficit.
    """
    stations = materialize(
        stations.select(
            "*", *aliased_columns(**cartesian_position_m("latitude", "longitude"))
        ),
        "imbalances",
    )
    locations = stations.drop("surplus")
    # Planning is CPU-heavy on little data, so adaptive execution would coalesce it into too few partitions.
    num_partitions = stations.sparkSession.sparkContext.defaultParallelism
    pending = stations
    stops = [stations.sparkSession.read.schema(tours.STOP_SCHEMA).parquet()]
    for radius_m, shift in product(search_radii_m, range(_GRID_SHIFTS)):
        for attempt in count():
            gridded = _assign_grid_cells(pending, radius_m, shift, stations_per_crew)
            (max_crews,) = gridded.selectExpr("max(crews)").first()
            if not max_crews:
                break
            routable = gridded.where("crews > 0").select(
                "*", *aliased_columns(crew="0L")
            )
            if max_crews > 1:
                routable = _assign_crews(
                    routable.drop("crew"), sides_apart=attempt % 2 == 1
                )
            with_district = routable.select(
                "*",
                *aliased_columns(district=f"concat_ws('/', {len(stops)}, cube, crew)"),
            )
            districts = with_district.repartition(num_partitions, "district").groupBy(
                "district"
            )
            planned = districts.applyInPandas(
                lambda group: truck.plan(group), tours.STOP_SCHEMA
            )
            unroutable = gridded.where("crews = 0").select("station_id", "surplus")
            result = materialize(
                planned.unionByName(unroutable, allowMissingColumns=True), "tours"
            )
            stops.append(result.where("route_id IS NOT NULL"))
            pending = (
                result.where("route_id IS NULL")
                .select("station_id", "surplus")
                .join(locations, "station_id")
            )
            if max_crews == 1:
                break
    rows = reduce(DataFrame.union, stops).unionByName(
        pending.select("station_id", "surplus"), allowMissingColumns=True
    )
    actions = {
        "UNCOLLECTED": "route_id IS NULL AND surplus > 0",
        "UNDELIVERED": "route_id IS NULL",
        "PICKUP": "surplus > 0",
    }
    return rows.join(locations, "station_id").select(
        "route_id",
        "stop_number",
        "station_id",
        "latitude",
        "longitude",
        *aliased_columns(
            action=first_matching_label(actions, "DROPOFF"), bikes="abs(surplus)"
        ),
        "load_after",
        "leg_m",
    )


def _assign_grid_cells(
    stations: DataFrame, radius_m: int, shift: int, stations_per_crew: int
) -> DataFrame:
    """Add each station's grid cell (`cube`), its Z-order index within the cell (`curve`), and per-cell counts.

    The counts are `donors`, `receivers` and the required `crews`, which is zero if either side is missing.
    """
    cell_size_m = _GRID_SHIFTS * (radius_m + 1)
    quantized_coords = [
        f"floor(({axis} / {cell_size_m} + {shift / _GRID_SHIFTS}D) * {2**_Z_ORDER_BITS})"
        for axis in "xyz"
    ]
    cell_coords = ", ".join(
        f"shiftright({coord}, {_Z_ORDER_BITS})" for coord in quantized_coords
    )
    octal_digit = " + ".join(
        f"{2**index} * getbit({coord}, bit)"
        for index, coord in enumerate(quantized_coords)
    )
    z_order = f"aggregate(sequence({_Z_ORDER_BITS - 1}, 0), 0L, (code, bit) -> 8 * code + {octal_digit})"
    gridded = stations.select(
        "*", *aliased_columns(cube=f"concat_ws(':', {cell_coords})", curve=z_order)
    )
    counts = gridded.groupBy("cube").agg(
        *aliased_columns(
            donors="count_if(surplus > 0)", receivers="count_if(surplus < 0)"
        )
    )
    crews = f"if(least(donors, receivers) = 0, 0, ceil((donors + receivers) / {stations_per_crew}))"
    return gridded.join(
        measured(counts.select("*", *aliased_columns(crews=crews))), "cube"
    )


def _assign_crews(stations: DataFrame, sides_apart: bool) -> DataFrame:
    """Add `crew` by splitting each cell into equal-sized Z-order ranges, which preserves spatial locality.

    With `sides_apart`, donors and receivers are split separately. Every crew then gets both, even when
    donors and receivers form separate clusters.
    """
    side, size = (
        ("surplus > 0", "if(side, donors, receivers)")
        if sides_apart
        else ("true", "(donors + receivers)")
    )
    with_sort_key = stations.select(
        "*", *aliased_columns(side=side, along="struct(curve, station_id)")
    )
    ranked = with_rank(with_sort_key, ["cube", "side"], "along", "rank")
    return ranked.select(
        *stations.columns, *aliased_columns(crew=f"rank * crews DIV {size}")
    )
