"""Geospatial expressions on a spherical Earth, with coordinates in degrees."""

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Check that both coordinates are in range. NaN fails; null gives null unless the other fails."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180)"


def distance_km(lat_a: str, long_a: str, lat_b: str, long_b: str) -> str:
    """Compute the great-circle distance between two points using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({long_b} - {long_a}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1))))"


def to_cartesian_km(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, str]:
    """Convert to Earth-centred x, y and z, avoiding edge cases at the poles and antimeridian."""
    axis_distance = f"{EARTH_RADIUS_KM} * cos(radians({latitude}))"
    return {
        "x": f"{axis_distance} * cos(radians({longitude}))",
        "y": f"{axis_distance} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_KM} * sin(radians({latitude}))",
    }
