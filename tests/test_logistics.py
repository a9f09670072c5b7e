"""Test the spatial and graph algorithms against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from random import Random

import pytest

from fleetmart.catalogue import build_standalone_sql
from fleetmart.functions.geo import EARTH_RADIUS_M
from fleetmart.logistics import matching, queries
from fleetmart.logistics.neighbours import match_donor_stations
from fleetmart.logistics.routes import SEARCH_RANGES_M, imbalances, plan_routes
from fleetmart.logistics.tours import Truck
from fleetmart.models.star import Star
from fleetmart.operators import graphs
from fleetmart.operators.crowds import (
    find_candidates_within_radius,
    expanding_search_radii,
)
from fleetmart.operators.graphs import connected_components, greedy_matching
from fleetmart.operators.spatial import distance_join
from tests.builders import make_df, catalog_row, raw_status_row, records, values
from tests.comparison import assert_same_table, run_plain_sql
from tests.rough_data import write_tables

POINTS_SCHEMA = "station_id string, latitude double, longitude double"


def haversine_m(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(haversine, 1)))


def random_points(rng, count, spread):
    """Generate random points near (0, 0), a mid-latitude location, the antimeridian and the North Pole."""
    centres = rng.choices([(0, 0), (48, -80), (-30, 180), (90, 0)], k=count)
    return [
        (
            min(90.0, lat + rng.uniform(-spread, spread)),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon in centres
    ]


def reference_greedy_matching(candidates):
    matches, matched_right = {}, set()
    for cost, left, right in sorted(candidates):
        if left not in matches and right not in matched_right:
            matches[left] = (right, cost)
            matched_right.add(right)
    return matches


def test_distance_join_returns_each_pair_once(spark):
    points = dict(enumerate(random_points(Random(5), 200, 0.01)))
    points_df = make_df(
        spark, POINTS_SCHEMA, [(str(i), *point) for i, point in points.items()]
    )
    result = distance_join(
        points_df, points_df.withColumnRenamed("station_id", "other"), 500
    )
    expected = [
        (str(a), str(b))
        for a, b in product(points, points)
        if haversine_m(points[a], points[b]) <= 500
    ]
    assert values(result, "station_id", "other") == sorted(expected)


@pytest.mark.parametrize("edges_per_task", [0, 1000])
def test_connected_components_handles_chain_star_and_self_loop(spark, edges_per_task):
    edges = [(f"chain {i}", f"chain {i + 1}") for i in range(300)]
    edges += [(f"star {i}", "star centre") for i in range(100)] * 2 + [
        ("loner 0", "loner 0")
    ]
    edges_df = make_df(spark, "node string, neighbour string", edges)
    components = defaultdict(list)
    for node, component in values(connected_components(edges_df, edges_per_task)):
        components[component].append(node.split()[0])
    assert sorted(components.values()) == [["chain"] * 301, ["loner"], ["star"] * 101]


@pytest.mark.parametrize("seed", [1, 2])
def test_pooled_greedy_matching_agrees_with_brute_force(spark, seed):
    rng = Random(seed)
    pools = [f"pool {i}" for i in range(25)]
    left, right = (
        [
            (str(member), rng.choice(pools + pools[:2] * 4))
            for member in rng.sample(range(5000), 70)
        ]
        for _ in "lr"
    )
    costs = {
        pair: rng.randrange(12) for pair in rng.sample(list(product(pools, pools)), 70)
    }
    result = greedy_matching(
        make_df(spark, "id string, pool string", left),
        make_df(spark, "id string, pool string", right),
        make_df(
            spark,
            "left_pool string, right_pool string, cost bigint",
            [(*pair, costs[pair]) for pair in costs],
        ),
    )
    expected = reference_greedy_matching(
        (costs[left_pool, right_pool], left_id, right_id)
        for (left_id, left_pool), (right_id, right_pool) in product(left, right)
        if (left_pool, right_pool) in costs
    )
    assert result.open_links.isEmpty()
    assert values(result.pairs) == sorted(
        (left_id, *match) for left_id, match in expected.items()
    )


def expected_pairs(stations):
    valid = [
        row
        for row in stations
        if None not in row and abs(row[1]) <= 90 and abs(row[2]) <= 180
    ]
    receivers, donors = (
        {row[0]: row[1:3] for row in valid if row[3].endswith(suffix)}
        for suffix in ("EMPTY", "FULL")
    )
    distances = {
        (a, b): haversine_m(receivers[a], donors[b])
        for a, b in product(receivers, donors)
    }
    matches = reference_greedy_matching(
        (math.floor(dist + 0.5), *pair)
        for pair, dist in distances.items()
        if dist <= 2000
    )
    return sorted(
        (receiver, *matches.get(receiver, (None, None))) for receiver in receivers
    )


def actual_pairs(spark, stations, **options):
    return values(
        match_donor_stations(
            make_df(spark, f"{POINTS_SCHEMA}, health_status string", stations),
            **options,
        )
    )


@pytest.fixture
def passes(monkeypatch):
    """Record each matching iteration over the edges of a region that is too large for a single task."""
    calls = []
    original = graphs._accept_mutual_choices
    monkeypatch.setattr(
        graphs,
        "_accept_mutual_choices",
        lambda edges: calls.append(edges) or original(edges),
    )
    return calls


@pytest.mark.parametrize("stations_per_task", [8, 1000])
def test_donor_matching_handles_many_colocated_stations(spark, stations_per_task):
    rng = Random(6)
    points = (
        random_points(rng, 200, 0.03) + [(0.0, 0.0)] * 100 + [(None, 0.0), (95.0, 0.0)]
    )
    labels = [
        "CHRONICALLY_EMPTY",
        "EPISODICALLY_EMPTY",
        "EPISODICALLY_FULL",
        "CHRONIC_OUTAGE",
    ]
    stations = [(str(i), *point, rng.choice(labels)) for i, point in enumerate(points)]
    assert actual_pairs(
        spark, stations, stations_per_task=stations_per_task
    ) == expected_pairs(stations)


def test_colocated_receivers_above_task_limit_match_in_few_iterations(spark, passes):
    rng = Random(8)
    stations = [(f"station {i}", 0.0, 0.0, "CHRONICALLY_EMPTY") for i in range(500)]
    stations += [
        (str(i), rng.uniform(0, 0.01), rng.uniform(0, 0.01), "CHRONICALLY_FULL")
        for i in range(500)
    ]
    assert actual_pairs(spark, stations, stations_per_task=10) == expected_pairs(
        stations
    )
    assert 1 <= len(passes) <= 2


def test_chain_and_dense_clusters_match_without_enumerating_pairs(
    spark, passes, monkeypatch
):
    rng = Random(9)
    labels = ["CHRONICALLY_EMPTY", "CHRONICALLY_FULL"]
    gaps = (math.degrees((10 + i) / EARTH_RADIUS_M) for i in range(500))
    stations = [
        (f"chain {i}", lat, 0.0, labels[i % 2])
        for i, lat in enumerate(accumulate(gaps))
    ]
    for i in range(600):
        lat, lon = 20 + 0.01 * (i % 2) + rng.uniform(0, 2e-4), 30 + rng.uniform(0, 2e-4)
        stations.append((f"crowd {i}", lat, lon, labels[i % 2]))
    monkeypatch.delattr(matching, "nearby_places")
    assert actual_pairs(spark, stations) == expected_pairs(stations)
    assert not passes


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset of dense clusters about 500 m apart, plus scattered and colocated stations."""
    rng = Random(10)
    points = random_points(rng, 100, 0.01) + [(48.001, -80.0)] * 20
    for lat, size in ((20.0, 600), (20.00469, 200), (19.99532, 200)):
        points += [
            (lat + rng.uniform(0, 2e-4), 30 + rng.uniform(0, 2e-4)) for _ in range(size)
        ]
    points += [(20.0094 + rng.uniform(0, 2e-4), 30.0) for _ in range(50)]
    catalog = [
        catalog_row(str(i), 0, latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(points)
    ]
    states = [{"bikes": 0}, {"docks": 0}, {"docks": 0}, {}]
    raw = [
        raw_status_row(row["station_id"], hour, **rng.choice(states))
        for row in catalog
        for hour in (0, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        {"catalog_loads": catalog, "station_status_raw": raw},
    )


def test_nearest_bike_station_in_dense_clusters(spark, crowded_dir):
    expected = run_plain_sql(build_standalone_sql("nearest_bike_station"), crowded_dir)
    assert_same_table(queries.nearest_bike_station(spark, crowded_dir), expected)


def test_problem_areas_in_dense_clusters(spark, crowded_dir):
    unhealthy_df = Star.read(spark, crowded_dir).health.filter(
        "health_status <> 'HEALTHY'"
    )
    unvisited = {
        row[0]: row[1:]
        for row in values(unhealthy_df, "station_id", "latitude", "longitude")
    }
    expected = []
    while unvisited:
        root_id = min(unvisited)
        area = [(root_id, unvisited.pop(root_id))]
        for _, point in area:
            area += [
                (other, unvisited.pop(other))
                for other in [*unvisited]
                if haversine_m(point, unvisited[other]) <= 500
            ]
        expected += [(station, root_id, len(area)) for station, _ in area]
    result = queries.problem_areas(spark, crowded_dir)
    assert values(result, "station_id", "area_id", "area_stations") == sorted(expected)


def test_radius_search_groups_candidates_in_dense_cluster(spark):
    dense_df = spark.range(3000).selectExpr(
        "id", "20 + id % 50 * 4e-6 AS latitude", "30 + id div 50 * 4e-6 AS longitude"
    )
    assert expanding_search_radii(dense_df, 500)[0] < 10
    ((num_groups, num_pairs),) = values(
        find_candidates_within_radius(dense_df, dense_df, 500, [], ["id"]),
        "count(*)",
        "sum(other_size)",
    )
    assert num_pairs == 3000**2
    assert num_groups < num_pairs / 10


@pytest.mark.parametrize("data", ["sample_dir", "crowded_dir"])
def test_rebalancing_pairs_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    stations = values(
        Star.read(spark, data_dir).health,
        "station_id",
        "latitude",
        "longitude",
        "health_status",
    )
    assert values(queries.rebalancing_pairs(spark, data_dir)) == expected_pairs(
        stations
    )


def validate_and_group_routes(plan, surplus, truck):
    """Assert that the routes are feasible and every bike is accounted for, then return the stops grouped by route."""
    routes = defaultdict(list)
    station_totals = Counter()
    for stop in sorted(records(plan), key=lambda stop: stop["stop_number"] or 0):
        assert stop["bikes"] > 0
        stop["change"] = (
            stop["bikes"]
            if stop["action"] in ("PICKUP", "UNCOLLECTED")
            else -stop["bikes"]
        )
        stop["point"] = (stop["latitude"], stop["longitude"])
        assert stop["change"] * surplus[stop["station_id"]] > 0
        station_totals[stop["station_id"]] += stop["change"]
        if stop["route_id"]:
            routes[stop["route_id"]].append(stop)
    assert station_totals == surplus
    for stops in routes.values():
        loads = list(accumulate(stop["change"] for stop in stops))
        assert [stop["stop_number"] for stop in stops] == list(
            range(1, min(len(stops), truck.max_stops) + 1)
        )
        assert [stop["load_after"] for stop in stops] == loads
        assert min(loads) == loads[-1] == 0 and max(loads) <= truck.capacity
        legs = [
            haversine_m(start["point"], end["point"]) for start, end in pairwise(stops)
        ]
        assert [stop["leg_m"] for stop in stops] == pytest.approx([0, *legs], abs=0.1)
    return list(routes.values())


def distance_per_bike(spark, stations):
    plan = plan_routes(make_df(spark, f"{POINTS_SCHEMA}, surplus bigint", stations))
    stops = sum(
        validate_and_group_routes(plan, {row[0]: row[3] for row in stations}, Truck()),
        [],
    )
    assert sum(stop["bikes"] for stop in stops) == sum(
        abs(row[3]) for row in stations
    ), "every bike is moved"
    return sum(stop["leg_m"] for stop in stops) / sum(
        max(row[3], 0) for row in stations
    )


def test_routes_connect_neighbours_across_grid_boundary(spark):
    stations = [("west", 51.48, -0.0005, 1), ("east", 51.48, 0.0005, -1)]
    assert distance_per_bike(spark, stations) == pytest.approx(69, abs=1)


def test_second_crew_does_not_increase_distance_per_bike(spark):
    rng, stations = Random(11), []
    for i in range(126):
        lat = rng.uniform(0.001, 0.02)
        lon = rng.uniform(0.001, 0.02)
        stations += [
            (f"donor {i}", lat, lon, 3),
            (f"receiver {i}", lat + 5e-5, lon, -3),
        ]
    assert distance_per_bike(spark, stations) == pytest.approx(
        distance_per_bike(spark, stations[:250]), rel=0.15
    )


def test_no_surplus_remains_in_range_of_deficit_with_adjacent_clusters(spark):
    rng = Random(12)
    stations = [
        (str(i), *point, rng.choice([-7, -2, 1, 8]))
        for i, point in enumerate(random_points(rng, 300, 0.2))
    ]
    stations += [
        (f"pile {i}", 10 + 0.001 * (i % 2), 10.0, (-2, 3)[i % 2]) for i in range(300)
    ]
    plan = plan_routes(
        make_df(spark, f"{POINTS_SCHEMA}, surplus bigint", stations),
        stations_per_crew=50,
    )
    validate_and_group_routes(plan, {row[0]: row[3] for row in stations}, Truck())
    uncollected, undelivered = (
        values(plan.filter(f"action = '{action}'"), "latitude", "longitude")
        for action in ("UNCOLLECTED", "UNDELIVERED")
    )
    assert min(haversine_m(a, b) for a, b in product(uncollected, undelivered)) > max(
        SEARCH_RANGES_M
    )


def test_routes_meet_reachable_demand_with_short_legs_in_dense_district(spark):
    rng = Random(7)
    truck = Truck(capacity=20, max_stops=8)
    stations = [
        (
            str(i),
            48 + rng.uniform(0, 0.03),
            -80 + rng.uniform(0, 0.04),
            rng.choice([-9, -4, -1, 2, 5, 30]),
        )
        for i in range(300)
    ]
    surplus = {row[0]: row[3] for row in stations} | {"remote": -5}
    df = make_df(
        spark, f"{POINTS_SCHEMA}, surplus bigint", [*stations, ("remote", 0.0, 0.0, -5)]
    )
    stops = sum(
        validate_and_group_routes(
            plan_routes(df, truck, stations_per_crew=60), surplus, truck
        ),
        [],
    )
    demand = -sum(row[3] for row in stations if row[3] < 0)
    assert sum(stop["bikes"] for stop in stops if stop["action"] == "DROPOFF") == demand
    mean_random_leg = sum(
        haversine_m(start[1:3], end[1:3]) for start, end in pairwise(stations)
    ) / (len(stations) - 1)
    legs = [stop["leg_m"] for stop in stops if stop["stop_number"] > 1]
    assert sum(legs) / len(legs) < mean_random_leg / 3


def test_truck_routes_are_valid_on_sample_data(spark, sample_dir):
    star = Star.read(spark, sample_dir)
    surplus = dict(
        values(imbalances(star.facts, star.stations), "station_id", "surplus")
    )
    assert validate_and_group_routes(
        queries.truck_routes(spark, sample_dir), surplus, Truck()
    )
