"""Greedy one-to-one bipartite matching of geolocated stations, closest pairs first.

Stations are partitioned into independent regions. A single task matches a region of bounded size in one
pass, regardless of dependencies between its matches. Larger regions are split into smaller ones by first
removing the pairs that are guaranteed to be in the result.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.geo import EARTH_RADIUS_M, cartesian_position_m
from fleetmart.logistics import closest_first
from fleetmart.operators.crowds import expanding_search_radii
from fleetmart.operators.graphs import connected_components, greedy_matching
from fleetmart.operators.sizes import measured
from fleetmart.operators.spatial import nearby_places
from fleetmart.sources.locations import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(closest_first)

STATIONS_PER_TASK = 20_000

# Regions are recomputed after this many passes over the candidate edges.
_LINK_PASSES = 3


def match_closest(
    stations: DataFrame, radius_m: int, stations_per_task: int = STATIONS_PER_TASK
) -> DataFrame:
    """Greedily match station pairs within the radius, in order of `cost`, `left_id` and `right_id`.

    `stations` has `id`, `is_left`, `place`, `latitude` and `longitude`. The cost is the distance in whole metres.
    Because closer pairs take priority, dense regions too large for one task are matched with an expanding
    search radius. The result does not depend on `stations_per_task`.
    """
    pairs, unmatched = _match_small_regions(
        stations, radius_m, radius_m, stations_per_task
    )
    matches = [pairs]
    for search_radius in (
        [] if unmatched.isEmpty() else expanding_search_radii(unmatched, radius_m)
    ):
        batches = _candidate_pair_batches(
            unmatched, search_radius, radius_m, stations_per_task
        )
        matches.append(materialize(reduce(DataFrame.union, batches), "pairs"))
        unmatched = materialize(_unmatched(unmatched, matches[-1]), "free")
    return reduce(DataFrame.union, matches)


def _candidate_pair_batches(
    unmatched: DataFrame, max_cost: float, radius_m: int, stations_per_task: int
) -> Iterator[DataFrame]:
    """Yield all matched pairs with a cost of at most `max_cost`, in batches."""
    while True:
        left, right = unmatched.where("is_left"), unmatched.where("NOT is_left")
        edges = nearby_places(left, right, min(max_cost + 1, radius_m)).select(
            *aliased_columns(
                left_pool="place",
                right_pool="other_place",
                cost="floor(distance_m + 0.5D)",
            )
        )
        members = (
            side.select("id", *aliased_columns(pool="place")) for side in (left, right)
        )
        partial_matching = greedy_matching(
            *members, edges.where(f"cost <= {max_cost}"), _LINK_PASSES
        )
        yield partial_matching.pairs
        if partial_matching.open_links.isEmpty():
            return
        open_places = partial_matching.open_links.selectExpr(
            "stack(2, true, left_pool, false, right_pool) AS (is_left, place)"
        )
        unresolved = _unmatched(unmatched, partial_matching.pairs).join(
            open_places, ["is_left", "place"], "left_semi"
        )
        pairs, unmatched = _match_small_regions(
            unresolved, max_cost, radius_m, stations_per_task
        )
        yield pairs
        if unmatched.isEmpty():
            return


def _match_small_regions(
    stations: DataFrame, max_cost: float, radius_m: int, stations_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return the matched pairs of regions that fit in one task, and the stations of all larger regions."""
    assigned = _with_region(stations, max_cost + 1)
    assigned = materialize(
        assigned.join(measured(assigned.groupBy("region").count()), "region"), "regions"
    )
    # Matching is CPU-heavy on little data, so adaptive execution would coalesce it into too few partitions.
    num_partitions = stations.sparkSession.sparkContext.defaultParallelism
    small_regions = (
        assigned.where(f"count <= {stations_per_task}")
        .repartition(num_partitions, "region")
        .groupBy("region")
    )
    pairs = small_regions.applyInPandas(
        lambda region: closest_first.match_region(
            region, max_cost, radius_m, EARTH_RADIUS_M
        ),
        closest_first.PAIR_SCHEMA,
    )
    return pairs, assigned.where(f"count > {stations_per_task}").select(
        *stations.columns
    )


def _with_region(stations: DataFrame, side_m: float) -> DataFrame:
    """Add `region`, a connected component of adjacent left and right cells. Drop stations far from the other side."""
    cell = {
        axis: f"floor({coordinate} / {side_m})"
        for axis, coordinate in cartesian_position_m("latitude", "longitude").items()
    }
    gridded = stations.select("*", *aliased_columns(**cell)).select(
        "*", *aliased_columns(node="xxhash64(is_left, x, y, z)")
    )
    cells = gridded.select("node", "is_left", *cell).distinct()
    probes = cells.where("is_left")
    for axis in cell:
        probes = probes.selectExpr(
            f"* EXCEPT ({axis})", f"explode(sequence({axis} - 1, {axis} + 1)) AS {axis}"
        )
    edges = probes.join(
        cells.where("NOT is_left").withColumnRenamed("node", "neighbour"), list(cell)
    )
    regions = connected_components(edges.select("node", "neighbour"))
    return gridded.join(regions, "node").select(
        *stations.columns, *aliased_columns(region="component")
    )


def _unmatched(stations: DataFrame, pairs: DataFrame) -> DataFrame:
    return stations.join(
        pairs.selectExpr("explode(array(left_id, right_id)) AS id"), "id", "left_anti"
    )
