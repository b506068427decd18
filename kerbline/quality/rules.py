"""Data quality rules for the models and raw sources."""

from kerbline.models import codes
from kerbline.models.reports import REPORTED_ATTRIBUTES
from kerbline.quality.checks import NOT_NULL, Check, declare_checks


def _crash_point_check(model: str) -> Check:
    """Build a not-null check on the crash point that fails if either ``lon`` or ``lat`` is null."""
    return Check(model, "crash_point", NOT_NULL, expression="lon + lat")


_TIME_AND_CASUALTY_COLUMNS = (
    "crash_date",
    "crash_time",
    "persons_injured",
    "persons_killed",
)

MODEL_CHECKS = (
    *declare_checks(
        "stg_collisions",
        unique=["collision_id"],
        not_null=["collision_id", "lat", "lon", *_TIME_AND_CASUALTY_COLUMNS],
    ),
    *declare_checks(
        "stg_street_segments",
        unique=["segment_id"],
        not_null=["segment_id"],
        accepted_values={
            "roadway_type": codes.ROADWAY_TYPES.values(),
            "borough": codes.BOROUGHS.values(),
            "bike_lane": codes.BIKE_LANES.values(),
        },
    ),
    *declare_checks(
        "int_collisions_geocoded",
        unique=["collision_id"],
        not_null=["collision_id", "segment_id"],
        relationships={
            "collision_id": "stg_collisions",
            "segment_id": "stg_street_segments",
        },
    ),
    _crash_point_check("int_collisions_geocoded"),
    *declare_checks(
        "int_crash_factors_unpivoted",
        not_null=["collision_id", "contributing_factor"],
        relationships={"collision_id": "stg_collisions"},
    ),
    *declare_checks(
        "dim_street_segments",
        unique=["segment_id"],
        not_null=["segment_id", "roadway_type", "full_street_name"],
        accepted_values={"roadway_type": codes.DRIVEABLE_TYPES},
    ),
    *declare_checks(
        "dim_intersections",
        unique=["intersection_id"],
        not_null=["intersection_id", "lon", "lat", "street_names"],
    ),
    *declare_checks(
        "fct_crashes_enriched",
        unique=["collision_id"],
        not_null=["collision_id", "segment_id", *_TIME_AND_CASUALTY_COLUMNS],
        relationships={"segment_id": "dim_street_segments"},
    ),
    _crash_point_check("fct_crashes_enriched"),
    *declare_checks(
        "fct_crash_factors",
        not_null=["collision_id", "contributing_factor"],
        relationships={"collision_id": "stg_collisions"},
    ),
    *declare_checks(
        "rpt_factor_contributions",
        not_null=[
            "attribute_name",
            "attribute_value",
            "contributing_factor",
            "crash_count",
            "segment_count",
            "crash_rate",
            "baseline_rate",
            "rate_ratio",
        ],
        accepted_values={"attribute_name": REPORTED_ATTRIBUTES},
    ),
    *declare_checks(
        "rpt_dangerous_corridors",
        not_null=[
            "segment_id",
            "full_street_name",
            "crash_count",
            "total_severity_score",
            "factor_rank",
            "contributing_factor",
            "factor_crash_count",
        ],
        relationships={"segment_id": "dim_street_segments"},
    ),
)

SOURCE_CHECKS = (
    *declare_checks(
        "collisions", unique=["collision_id"], not_null=["latitude", "longitude"]
    ),
    *declare_checks(
        "street_segments",
        unique=["physicalid"],
        not_null=["physicalid", "geom"],
        accepted_values={
            "rw_type": codes.ROADWAY_TYPES,
            "boroughcod": codes.BOROUGHS,
            "bike_lane": codes.BIKE_LANES,
            "trafdir": codes.ONE_WAY,
        },
    ),
    *declare_checks("pavement_ratings", not_null=["the_geom", "oftcode"]),
    *declare_checks(
        "traffic_counts",
        not_null=["physicalid"],
        relationships={"physicalid": "street_segments"},
    ),
)
