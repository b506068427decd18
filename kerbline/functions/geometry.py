"""Spark expressions for points and WKT lines.

A parsed line is an array of parts, and each part is an array of ``struct<lon, lat>`` vertices. An
edge is the straight line between two consecutive vertices. Distances between geometries are
planar, in degrees; lengths along a line are great-circle miles.

Arguments are column names. Formulas are written as SQL strings, which need one JVM call where the
same arithmetic on Column objects needs hundreds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull

EARTH_RADIUS_MILES = 3958.8
# Floating-point error can put decimal coordinates exactly one radius apart just outside the radius.
ROUNDING_TOLERANCE = 1e-12
EDGE_COLUMNS = ("a_lon", "a_lat", "b_lon", "b_lat")
# A grid cell's ID is column * CELL_STRIDE + row.
CELL_STRIDE = 2**32


def _line_pattern(lon_pattern: str, lat_pattern: str) -> str:
    """Build a regex that matches a WKT LINESTRING or MULTILINESTRING.

    Possessive quantifiers keep matching linear and avoid stack overflows for lines of any length.
    """
    vertex = rf"\s*+{lon_pattern}\s++{lat_pattern}\s*+"
    part = rf"\s*+\({vertex}(?:,{vertex})++\)\s*+"
    multipart = rf"\s*+\({part}(?:,{part})*+\)\s*+"
    return rf"(?i)\A\s*+(?:LINESTRING{part}|MULTILINESTRING{multipart})\z"


_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+"
_LINE_PATTERN = _line_pattern(_NUMBER, _NUMBER)
# Fast path: match lines whose digits alone prove they are in bounds, avoiding numeric parsing.
_IN_BOUNDS_LINE_PATTERN = _line_pattern(
    r"-?+(?:1[0-7]\d|\d\d?)\.\d++", r"-?+[0-8]?\d\.\d++"
)

# Terms for projecting the row's point (lon, lat) onto the row's edge.
_DOT_PRODUCT = "((lon - a_lon) * (b_lon - a_lon) + (lat - a_lat) * (b_lat - a_lat))"
_CROSS_PRODUCT = "((lon - a_lon) * (b_lat - a_lat) - (lat - a_lat) * (b_lon - a_lon))"
_SQUARED_LENGTH = (
    "((b_lon - a_lon) * (b_lon - a_lon) + (b_lat - a_lat) * (b_lat - a_lat))"
)


def _in_bounds_sql(lon: str, lat: str, margin: float = 0.0) -> str:
    return f"abs({lon}) <= {180 + margin}D AND abs({lat}) <= {90 + margin}D"


def _parse_vertex(text: str) -> str:
    lon, lat = (
        f"try_cast(substring_index(trim({text}), ' ', {index}) AS double)"
        for index in (1, -1)
    )
    # Adding zero normalizes -0.0 to 0.0, so equal points have the same string representation.
    return f"named_struct('lon', {lon} + 0, 'lat', {lat} + 0)"


def _normalize_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, r'[\t-\r]', ' ')"


def _parse_parts(wkt: str) -> str:
    part_strings = (
        rf"regexp_extract_all({_normalize_whitespace(wkt)}, r'\(([^()]++)\)')"
    )
    return f"transform({part_strings}, body -> transform(split(body, ','), pair -> {_parse_vertex('pair')}))"


def _edges(wkt: str) -> str:
    return f"""flatten(transform({_parse_parts(wkt)},
        piece -> transform(slice(piece, 2, size(piece) - 1), (b, i) -> named_struct(
            'a_lon', piece[i].lon, 'a_lat', piece[i].lat, 'b_lon', b.lon, 'b_lat', b.lat))))"""


def _haversine(a_lon: str, a_lat: str, b_lon: str, b_lat: str) -> str:
    lat_term = f"pow(sin(radians({b_lat} - {a_lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({b_lon} - {a_lon}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({a_lat})) * cos(radians({b_lat})) * {lon_term}"
    )
    return f"2 * {EARTH_RADIUS_MILES}D * asin(sqrt(least({haversine}, 1)))"


def _planar(a_lon: str, a_lat: str, b_lon: str, b_lat: str) -> str:
    dx = f"({a_lon} - {b_lon})"
    dy = f"({a_lat} - {b_lat})"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def is_valid_coordinate(lon: str, lat: str, margin: float = 0.0) -> Column:
    """Return whether the longitude and latitude are in bounds; false for NaN and infinity."""
    return expr(_in_bounds_sql(lon, lat, margin))


def is_zero_position(lon: str, lat: str) -> Column:
    """Return whether the position is (0, 0), the placeholder for a missing position."""
    return expr(f"{lon} = 0 AND {lat} = 0")


def is_missing_position(lon: str, lat: str) -> Column:
    """Return whether either coordinate is null or the position is (0, 0)."""
    return isnull(lon) | isnull(lat) | is_zero_position(lon, lat)


def valid_line(wkt: str) -> Column:
    """Return the WKT unchanged if it is an in-bounds 2D (MULTI)LINESTRING, otherwise null."""
    in_bounds = (
        f"forall(flatten({_parse_parts(wkt)}), v -> {_in_bounds_sql('v.lon', 'v.lat')})"
    )
    return expr(f"""CASE WHEN {wkt} RLIKE r'{_IN_BOUNDS_LINE_PATTERN}' THEN {wkt}
                 WHEN {wkt} RLIKE r'{_LINE_PATTERN}' AND {in_bounds} THEN {wkt} END""")


def pieces(wkt: str) -> Column:
    """Parse a valid line into its parts."""
    return expr(_parse_parts(wkt))


def edges(wkt: str) -> Column:
    """Return the edges of a valid line in vertex order, excluding gaps between parts."""
    return expr(_edges(wkt))


def first_vertex(wkt: str) -> Column:
    """Return the first vertex of a valid line without parsing the rest."""
    vertex_text = f"substring_index(substring_index({wkt}, ',', 1), '(', -1)"
    return expr(_parse_vertex(_normalize_whitespace(vertex_text)))


def last_vertex(wkt: str) -> Column:
    """Return the last vertex of a valid line without parsing the rest."""
    vertex_text = f"substring_index(substring_index({wkt}, ',', -1), ')', 1)"
    return expr(_parse_vertex(_normalize_whitespace(vertex_text)))


def line_text(parts: str) -> Column:
    """Serialize a parsed line to WKT, or return null if it has no parts."""
    coordinates = "array_join(transform(piece, v -> concat(v.lon, ' ', v.lat)), ', ')"
    body = f"array_join(transform({parts}, piece -> concat('(', {coordinates}, ')')), ', ')"
    return expr(
        f"""CASE WHEN size({parts}) = 1 THEN concat('LINESTRING ', {body})
                 WHEN size({parts}) > 1 THEN concat('MULTILINESTRING (', {body}, ')') END"""
    )


def part_count(wkt: str) -> Column:
    """Count the parts of a valid line without parsing it."""
    return expr(rf"regexp_count({wkt}, r'\)\s*,') + 1")


def vertex_count(wkt: str) -> Column:
    """Count the vertices of a valid line without parsing it."""
    return expr(f"octet_length({wkt}) - octet_length(replace({wkt}, ',')) + 1")


def length_miles(wkt: str) -> Column:
    """Return the length of a valid line in miles.

    Edges are summed shortest first, so the floating-point result is identical in either direction.
    """
    edge_length = _haversine(*[f"edge.{name}" for name in EDGE_COLUMNS])
    sorted_lengths = f"sort_array(transform({_edges(wkt)}, edge -> {edge_length}))"
    return expr(f"aggregate({sorted_lengths}, 0D, (total, step) -> total + step)")


def edge_miles() -> Column:
    """Return the length in miles of the edge in the row's ``EDGE_COLUMNS``."""
    return expr(_haversine(*EDGE_COLUMNS))


def planar_distance(a_lon: str, a_lat: str, b_lon: str, b_lat: str) -> Column:
    """Return the Euclidean distance between two points in degrees."""
    return expr(_planar(a_lon, a_lat, b_lon, b_lat))


def distance_to_edge() -> Column:
    """Return the distance from the row's ``lon`` and ``lat`` to the edge in its ``EDGE_COLUMNS``.

    Beyond either endpoint, distance is measured to the vertex itself rather than to an interpolated
    point, so edges that share the vertex tie exactly.
    """
    return expr(
        f"""CASE WHEN {_DOT_PRODUCT} <= 0 THEN {_planar("lon", "lat", "a_lon", "a_lat")}
                 WHEN {_DOT_PRODUCT} >= {_SQUARED_LENGTH} THEN {_planar("lon", "lat", "b_lon", "b_lat")}
                 ELSE abs({_CROSS_PRODUCT}) / sqrt({_SQUARED_LENGTH}) END"""
    )


def fraction_along_edge() -> Column:
    """Project the row's point onto its edge, returning a fraction from 0 (start) to 1 (end)."""
    return expr(f"""CASE WHEN {_DOT_PRODUCT} <= 0 THEN 0D
                 WHEN {_DOT_PRODUCT} >= {_SQUARED_LENGTH} THEN 1D
                 ELSE {_DOT_PRODUCT} / {_SQUARED_LENGTH} END""")


def grid_cell(lon: str, lat: str, size: float) -> Column:
    """Return the ID of the ``size``-degree grid cell containing an in-bounds point."""
    return expr(f"floor({lon} / {size}D) * {CELL_STRIDE} + floor({lat} / {size}D)")
