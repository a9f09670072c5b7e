"""Geospatial expressions using a spherical Earth model."""

EARTH_RADIUS_M = 6_371_000


def haversine_distance_m(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    """Compute the haversine distance between two points in metres."""
    haversine = f"""pow(sin(radians({other_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({other_latitude}))
        * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"""
    return f"({2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D))))"


def cartesian_position_m(latitude: str, longitude: str) -> dict[str, str]:
    """Convert a point to Earth-centred x, y and z in metres, avoiding edge cases at the poles and date line."""
    axis_distance = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": f"{axis_distance} * cos(radians({longitude}))",
        "y": f"{axis_distance} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_M} * sin(radians({latitude}))",
    }


def grid_cell_id(latitude: str, longitude: str, cell_size_m: float) -> str:
    """Return the ID of the cell containing a point, in a 3D grid of cubes with edge length `cell_size_m`."""
    cell_indices = (
        f"string(floor({coordinate} / {float(cell_size_m)!r}D))"
        for coordinate in cartesian_position_m(latitude, longitude).values()
    )
    return f"concat_ws(':', {', '.join(cell_indices)})"
