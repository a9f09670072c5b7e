"""Exact spatial neighbour queries that avoid enumerating all point pairs in dense areas.

Points are aggregated into 3D grid cells, each with a representative point and a bounding radius, `slack_m`,
that covers its other points. Most queries can be resolved for a whole cell from the distance to its
representative and the bounding radius. Only unresolved cells are subdivided and evaluated again.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fleetmart.functions.expressions import column_list, aliased_columns, over_clause
from fleetmart.functions.geo import (
    haversine_distance_m,
    grid_cell_id,
    cartesian_position_m,
)
from fleetmart.operators.spatial import distance_join
from fleetmart.sources.locations import materialize

# A grid cell with more distinct locations than this is considered dense.
DENSE_POINT_THRESHOLD = 256

# Points this close are treated as colocated, which guarantees that subdivision terminates.
_COLOCATION_TOLERANCE_M = 1e-6
_SUBDIVISION_FACTOR = 4
_COORDINATES = ("latitude", "longitude")


def expanding_search_radii(points: DataFrame, radius_m: float) -> list[float]:
    """Return ascending radii up to `radius_m`, starting small enough to avoid dense cells (down to one metre)."""
    locations = points.select(*_COORDINATES).distinct()
    radii = [radius_m]
    while radii[0] >= _SUBDIVISION_FACTOR:
        cell_counts = locations.groupBy(
            *aliased_columns(cube=grid_cell_id(*_COORDINATES, radii[0]))
        ).count()
        if cell_counts.filter(f"count > {DENSE_POINT_THRESHOLD}").isEmpty():
            break
        radii.insert(0, radii[0] // _SUBDIVISION_FACTOR)
    return radii


def clique(radius_m: float) -> str:
    """Return SQL for a point's grid cell id, with cells sized so their points are within the radius of each other."""
    return grid_cell_id(*_COORDINATES, radius_m / 2)


def find_adjacent_cliques(points: DataFrame, radius_m: float) -> DataFrame:
    """Return the (`clique`, `other_clique`) pairs with any two points within the radius, including self-pairs."""
    points = points.select(*_COORDINATES, *aliased_columns(clique=clique(radius_m)))
    cell_size_m = radius_m / 2
    cells = _aggregate_grid_cells(points, cell_size_m, ["clique"])
    pairs = distance_join(
        cells,
        _with_other_prefix(cells, keep=_COORDINATES),
        radius_m + 2 * _max_cell_diagonal(cell_size_m),
    )
    pairs = pairs.filter("clique <= other_clique")
    adjacent_pairs = []
    while True:
        pairs = materialize(
            pairs.filter(f"distance_m - slack_m - other_slack_m <= {radius_m}"), "boxes"
        )
        adjacent_pairs.append(
            pairs.filter(f"distance_m <= {radius_m}").select("clique", "other_clique")
        )
        unresolved = pairs.join(
            adjacent_pairs[-1], ["clique", "other_clique"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, adjacent_pairs).distinct()
        cell_size_m /= _SUBDIVISION_FACTOR
        cells = _aggregate_grid_cells(points, cell_size_m, ["clique"])
        parents = unresolved.select(
            *aliased_columns(parent="box", other_parent="other_box")
        )
        pairs = _with_distance(
            parents.join(cells, "parent").join(
                _with_other_prefix(cells), "other_parent"
            )
        )


def find_candidates_within_radius(
    query_points: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    on: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Find the candidates within the radius of each distinct query point that match on the join keys `on`.

    Each row is a group of candidates: the query point's columns, the group's `other_size`, and its
    representative's `distance_m` and `other_<column>` for the `order` columns. The nearest candidate, with ties
    broken by `order`, is always a representative, and the group sizes sum to the exact candidate count.
    """
    cell_size_m = radius_m
    query_columns = [name for name in query_points.columns if name not in _COORDINATES]
    with_location = query_points.select(
        "*", *aliased_columns(spot=f"struct({column_list(_COORDINATES)})")
    )
    cells = _with_other_prefix(
        _aggregate_grid_cells(candidates, cell_size_m, on, order),
        keep=[*on, *_COORDINATES],
    )
    pairs = distance_join(
        with_location, cells, radius_m + _max_cell_diagonal(cell_size_m), on
    ).select("*", "spot.*")
    resolved = []
    while True:
        is_inside = f"distance_m + other_slack_m <= {radius_m}"
        cannot_be_nearest = (
            f"distance_m - other_slack_m > min(distance_m) {over_clause(query_columns)}"
        )
        resolved_flag = aliased_columns(
            is_settled=f"other_slack_m = 0 OR ({is_inside} AND {cannot_be_nearest})"
        )
        pairs = materialize(
            pairs.filter(f"distance_m - other_slack_m <= {radius_m}").select(
                "*", *resolved_flag
            ),
            "boxes",
        )
        group_columns = [
            "other_size",
            "distance_m",
            *(f"other_{name}" for name in order),
        ]
        resolved.append(
            pairs.filter("is_settled").select(*query_columns, *group_columns)
        )
        unresolved = pairs.filter("NOT is_settled").select(
            *query_points.columns, *aliased_columns(other_parent="other_box")
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved)
        cell_size_m /= _SUBDIVISION_FACTOR
        cells = _with_other_prefix(
            _aggregate_grid_cells(candidates, cell_size_m, on, order), keep=on
        )
        pairs = _with_distance(unresolved.join(cells, [*on, "other_parent"]))


def _aggregate_grid_cells(
    points: DataFrame,
    cell_size_m: float,
    group_by: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and occupied cell, with its representative (first by `order`) and bounding radius."""
    position = cartesian_position_m(*_COORDINATES)
    bounds = {
        f"{bound}_{axis}": f"{bound}({sql})"
        for axis, sql in position.items()
        for bound in ("min", "max")
    }
    by_cell = points.groupBy(
        *group_by,
        *aliased_columns(
            box=grid_cell_id(*_COORDINATES, cell_size_m),
            parent=grid_cell_id(*_COORDINATES, cell_size_m * _SUBDIVISION_FACTOR),
        ),
    )
    summaries = by_cell.agg(
        *aliased_columns(
            size="count(*)",
            sample=f"min(struct({column_list([*order, *_COORDINATES])}))",
            **bounds,
        )
    )
    squared_offsets = (
        f"pow(greatest({sql} - min_{axis}, max_{axis} - {sql}), 2)"
        for axis, sql in position.items()
    )
    # The 1.001 factor allows for the difference between chord length and arc length.
    with_radius = summaries.select("*", "sample.*").select(
        "*", *aliased_columns(corner=f"1.001D * sqrt({' + '.join(squared_offsets)})")
    )
    bounding_radius = aliased_columns(
        slack_m=f"if(corner < {_COLOCATION_TOLERANCE_M}, 0, corner)"
    )
    return with_radius.select(
        *group_by, "box", "parent", "size", *order, *_COORDINATES, *bounding_radius
    )


def _max_cell_diagonal(cell_size_m: float) -> float:
    """Return an upper bound on a grid cell's diagonal, rounding sqrt(3) up to 1.75."""
    return 1.75 * cell_size_m


def _with_other_prefix(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.toDF(*(name if name in keep else f"other_{name}" for name in df.columns))


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "*",
        *aliased_columns(
            distance_m=haversine_distance_m(
                *_COORDINATES, "other_latitude", "other_longitude"
            )
        ),
    )
