"""Spatial proximity joins, implemented as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import aliased_columns
from fleetmart.functions.geo import haversine_distance_m, cartesian_position_m

_COORDINATES = ("latitude", "longitude")


def with_location_key(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and add `place`, a location key shared by identical coordinates.

    A default such as (0, 0) can put any number of rows at one location. Joining distinct locations instead
    of rows avoids a quadratic blowup. Longitude is normalized to 0 at the poles so that ties there are exact.
    """
    valid_df = df.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    valid_df = valid_df.withColumn(
        "longitude", F.expr("if(abs(latitude) = 90, 0, longitude)")
    )
    return valid_df.select(
        "*", *aliased_columns(place="concat(latitude + 0D, ' ', longitude + 0D)")
    )


def distance_join(
    left: DataFrame, right: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join points from two tables whose great-circle distance is at most `radius_m`.

    Both inputs need `latitude` and `longitude`, and `on` lists additional join keys. The result has
    the non-coordinate columns of both inputs, plus `distance_m`.

    The 3D grid's cells are as wide as the search diameter, so each left point probes about eight cells, and the
    poles and antimeridian need no special handling. For densely clustered points, see `crowds`.
    """
    # A chord is never longer than its arc; the extra metre covers floating-point error.
    padded_radius_m = radius_m + 1
    position = cartesian_position_m(*_COORDINATES)

    def cell_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / {2 * padded_radius_m})"

    exploded_left = left
    for axis, coordinate in position.items():
        cell_range = f"sequence({cell_sql(f'{coordinate} - {padded_radius_m}')}, {cell_sql(f'{coordinate} + {padded_radius_m}')})"
        exploded_left = exploded_left.selectExpr(
            "*", f"explode({cell_range}) AS _{axis}"
        )
    cell_columns = {
        f"_{axis}": cell_sql(coordinate) for axis, coordinate in position.items()
    }
    right_aliases = {name: f"_other_{name}" for name in _COORDINATES}
    indexed_right = right.select(
        "*", *aliased_columns(**cell_columns)
    ).withColumnsRenamed(right_aliases)
    distance = aliased_columns(
        distance_m=haversine_distance_m(*_COORDINATES, *right_aliases.values())
    )
    candidate_pairs = exploded_left.join(indexed_right, [*on, *cell_columns]).select(
        "*", *distance
    )
    return candidate_pairs.filter(f"distance_m <= {radius_m}").drop(
        *cell_columns, *_COORDINATES, *right_aliases.values()
    )


def nearby_places(
    origins: DataFrame, destinations: DataFrame, radius_m: float
) -> DataFrame:
    """Return the distinct (`place`, `other_place`) pairs within `radius_m`, with their `distance_m`."""
    return distance_join(
        origins.selectExpr("place", "latitude", "longitude").distinct(),
        destinations.selectExpr(
            "place AS other_place", "latitude", "longitude"
        ).distinct(),
        radius_m,
    )
