"""Spatial proximity queries over stations."""

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns, over_clause, text
from fleetmart.logistics.matching import STATIONS_PER_TASK, match_closest
from fleetmart.models.facts import with_station_version
from fleetmart.models.marts import HEALTHY
from fleetmart.models.status import STATUS_KEY
from fleetmart.operators.crowds import (
    clique,
    find_candidates_within_radius,
    find_adjacent_cliques,
    expanding_search_radii,
)
from fleetmart.operators.graphs import connected_components
from fleetmart.operators.lookup import lookup_join
from fleetmart.operators.sequences import SLICE_COLUMN, repartition_by_slice
from fleetmart.operators.spatial import nearby_places, with_location_key
from fleetmart.sources.locations import materialize

WALKING_DISTANCE_M = 500
TRUCK_MOVE_M = 2_000

IS_OFTEN_EMPTY = "health_status IN ('CHRONICALLY_EMPTY', 'EPISODICALLY_EMPTY')"
IS_OFTEN_FULL = "health_status IN ('CHRONICALLY_FULL', 'EPISODICALLY_FULL')"
_HAS_BIKES = "is_operational AND num_bikes_available > 0"


def nearest_alternatives(
    status: DataFrame, stations: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """For each empty geolocated station in a capture, count the nearby stations with bikes and find the nearest."""
    located = materialize(with_location_key(stations), "located")
    search = (
        _search_dense_areas
        if len(expanding_search_radii(located, radius_m)) > 1
        else _search_nearby_places
    )
    nearest = "min(if(other_size > 0, struct(distance_m, other_station_id, other_num_bikes_available), NULL))"
    return (
        repartition_by_slice(
            search(status, located, radius_m), ["station_id"], "captured_at"
        )
        .groupBy(*STATUS_KEY, SLICE_COLUMN)
        .agg(
            *aliased_columns(
                alternatives="coalesce(sum(other_size), 0)", nearest=nearest
            )
        )
        .selectExpr(
            *STATUS_KEY,
            "alternatives",
            "nearest.other_station_id AS nearest_station_id",
            "nearest.distance_m",
            "nearest.other_num_bikes_available AS nearest_bikes",
        )
    )


def _search_nearby_places(
    status: DataFrame, located: DataFrame, radius_m: float
) -> DataFrame:
    """Join empty observations to the inventory at each nearby location. Distances are computed once, not per capture."""
    nearby = materialize(nearby_places(located, located, radius_m), "links")
    enriched = with_station_version(status, located, ["place"]).filter(
        "place IS NOT NULL"
    )
    enriched = materialize(
        enriched.select(
            *STATUS_KEY, "place", "num_bikes_available", "is_operational", "is_empty"
        ),
        "placed",
    )
    inventory = enriched.filter(_HAS_BIKES).select(
        *STATUS_KEY, *aliased_columns(other_place="place", bikes="num_bikes_available")
    )
    probes = lookup_join(
        enriched.filter("is_empty").select(*STATUS_KEY, "place"),
        nearby,
        ["place"],
        spread_by="captured_at",
    )
    combined = probes.drop("place").unionByName(inventory, allowMissingColumns=True)
    location_window = over_clause(["other_place", SLICE_COLUMN, "captured_at"])
    stocked_station_id = "if(bikes IS NULL, NULL, station_id)"
    summary_columns = aliased_columns(
        other_size=f"count(bikes) {location_window}",
        other_station_id=f"min({stocked_station_id}) {location_window}",
        other_num_bikes_available=f"min_by(bikes, {stocked_station_id}) {location_window}",
    )
    summarized = repartition_by_slice(combined, ["other_place"], "captured_at").select(
        "*", *summary_columns
    )
    return summarized.filter("bikes IS NULL").drop("bikes", SLICE_COLUMN)


def _search_dense_areas(
    status: DataFrame, located: DataFrame, radius_m: float
) -> DataFrame:
    """Return one row per empty observation, plus one for each nearby group of stations with bikes."""
    coord_columns = ["latitude", "longitude"]
    inventory_columns = ["station_id", "num_bikes_available"]
    enriched = with_station_version(status, located, coord_columns).filter(
        f"latitude IS NOT NULL AND (is_empty OR {_HAS_BIKES})"
    )
    enriched = materialize(
        enriched.select("captured_at", *inventory_columns, *coord_columns, "is_empty"),
        "placed",
    )
    empty = enriched.filter("is_empty").select(*STATUS_KEY, *coord_columns)
    nearby = find_candidates_within_radius(
        empty,
        enriched.filter("NOT is_empty"),
        radius_m,
        on=["captured_at"],
        order=inventory_columns,
    )
    return nearby.unionByName(empty.select(*STATUS_KEY), allowMissingColumns=True)


def cluster_unhealthy_stations(
    health: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Cluster geolocated unhealthy stations into connected areas, linking stations at most `radius_m` apart.

    Each area is identified by its smallest station id.
    """
    unhealthy = with_location_key(health.filter(f"health_status <> {text(HEALTHY)}"))
    unhealthy = materialize(
        unhealthy.select("*", *aliased_columns(node=clique(radius_m))), "unhealthy"
    )
    components = connected_components(
        find_adjacent_cliques(unhealthy, radius_m).toDF("node", "neighbour")
    )
    members = materialize(unhealthy.join(components, "node"), "members")
    areas = members.groupBy("component").agg(
        *aliased_columns(
            area_id="min(station_id)",
            area_stations="count(*)",
            area_chronic="count_if(is_chronic)",
        )
    )
    enriched = lookup_join(members, areas, ["component"], spread_by="station_id")
    return enriched.select(
        "station_id", "health_status", "area_id", "area_stations", "area_chronic"
    )


def match_donor_stations(
    health: DataFrame,
    radius_m: int = TRUCK_MOVE_M,
    stations_per_task: int = STATIONS_PER_TASK,
) -> DataFrame:
    """Match often-empty geolocated stations one-to-one with nearby often-full donors, closest pairs first.

    Distances are in whole metres, and ties are broken by id. Unmatched receivers have a null donor and distance.
    """
    located = with_location_key(health.filter(f"{IS_OFTEN_EMPTY} OR {IS_OFTEN_FULL}"))
    imbalanced = located.select(
        *aliased_columns(id="station_id", is_left=IS_OFTEN_EMPTY),
        "place",
        "latitude",
        "longitude",
    )
    imbalanced = materialize(imbalanced, "lopsided")
    pairs = match_closest(imbalanced, radius_m, stations_per_task).toDF(
        "receiver_id", "donor_id", "distance_m"
    )
    return (
        imbalanced.filter("is_left")
        .selectExpr("id AS receiver_id")
        .join(pairs, "receiver_id", "left")
    )
