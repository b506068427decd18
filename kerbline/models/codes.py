"""Lookup tables for street centerline codes and the pavement rating scale."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

# Road classes by rw_type code.
ROADWAY_TYPES = {
    1: "street",
    2: "highway",
    3: "bridge",
    4: "tunnel",
    5: "boardwalk",
    6: "path_trail",
    7: "step_street",
    8: "driveway",
    9: "ramp",
    10: "alley",
    11: "unknown",
    12: "non_physical",
    13: "u_turn",
    14: "ferry_route",
}

# The road classes that crashes are matched to.
DRIVEABLE_TYPES = ("street", "highway", "ramp", "alley", "driveway")

# Boroughs by boroughcod code.
BOROUGHS = {1: "manhattan", 2: "bronx", 3: "brooklyn", 4: "queens", 5: "staten_island"}

# Bike lane types by bike_lane code; a segment without a code has no lane.
BIKE_LANES = {
    1: "protected",
    2: "painted",
    3: "sharrow",
    4: "link",
    5: "protected_and_painted",
    6: "painted_and_sharrow",
    7: "stairs",
    8: "protected_and_sharrow",
    9: "painted_and_protected",
    10: "sharrow_and_protected",
    11: "sharrow_and_painted",
}

# One-way flag by trafdir code: with or against the line's direction, two-way, no vehicles.
ONE_WAY = {"FT": True, "TF": True, "TW": False, "NV": None}

# The minimum rating of each pavement tier; any other rating above 0 is in the worst tier.
RATING_TIERS = {"excellent": 9, "good": 7, "fair": 5, "poor": 3}
WORST_TIER = "very_poor"


def decode(column: str, labels: Mapping) -> Column:
    """Map a code column to labels using a lookup table; unmapped codes become null."""
    cases = (
        f"WHEN {code!r} THEN {label!r}"
        for code, label in labels.items()
        if label is not None
    )
    return expr(f"CASE {column} {' '.join(cases)} END")


def rating_tier(rating: Column) -> Column:
    """Return the tier of a pavement rating, or null unless the rating is above 0."""
    cases = [
        when(rating >= min_rating, tier) for tier, min_rating in RATING_TIERS.items()
    ]
    return coalesce(*cases, when(rating > 0, WORST_TIER))
