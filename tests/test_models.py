"""Test the models on a small dataset with hand-computed expected results."""

from hashlib import md5

import pytest

from kerbline.plans.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_crash,
    line,
    make_segment,
    write_sources,
)

SEGMENTS = [
    make_segment(1, line((-74, 40), (-73.99, 40)), bike_lane=1),
    make_segment(
        2, line((-73.99, 40.01), (-73.99, 40)), "HIGH RD", rw_type=2, posted_spe=None
    ),
    make_segment(3, line((-73.99, 40), (-73.98, 40)), None, boroughcod=2),
    make_segment(4, line((-74, 40.0006), (-73.995, 40.0006)), "PARK PATH", rw_type=6),
    make_segment(4, line((-74, 40.0006), (-73.995, 40.0006)), "PARK PATH", fid=9),
]
CRASHES = [
    make_crash(
        1, -73.998, 40.0005, 2, 1, ["Speeding", "Glare", "Speeding", "Unspecified"]
    ),
    make_crash(2, -73.99, 40.0, 0, 0, ["Speeding", "Drink", "Fog"]),
    make_crash(3, -73.9901, 40.005, 4, 0, ["Unspecified"]),
    make_crash(4, -73.9901, 40.006, None, 1, ["Glare"]),
    make_crash(5, -73.995, 40.0011, 9, 0),
    make_crash(6, None, 40.0, 9, 0),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corner")
    write_sources(data_dir, street_segments=SEGMENTS, collisions=CRASHES)
    return Warehouse(spark, data_dir).table


def test_crashes_match_nearest_driveable_segment_with_lowest_id_tiebreak(model):
    matches_df = model("int_collisions_geocoded").select("collision_id", "segment_id")
    assert_same_rows(matches_df, [(1, 1), (2, 1), (3, 2), (4, 2)])


def test_factors_are_unpivoted_per_vehicle_and_deduplicated_per_crash(model):
    per_vehicle_df = model("int_crash_factors_unpivoted").filter("collision_id = 1")
    assert_same_rows(per_vehicle_df, [(1, "Speeding"), (1, "Speeding"), (1, "Glare")])
    per_crash_df = model("fct_crash_factors").filter("collision_id IN (1, 3, 5, 6)")
    assert_same_rows(per_crash_df, [(1, "Speeding"), (1, "Glare"), (5, "Speeding")])


def test_intersection_lists_street_names_with_null_for_unnamed_segments(model):
    intersection_key = md5(b"-73.99|40.0").hexdigest()
    expected = [(intersection_key, -73.99, 40.0, "bronx", ["HIGH RD", "MAIN ST", None])]
    assert_same_rows(model("dim_intersections"), expected)


def test_corridor_score_counts_crash_once_per_factor_and_keeps_tied_factors(model):
    main_street = (1, "MAIN ST", "street", 25, "protected", 1, 14)
    factors = [(1, "Speeding", 2), (2, "Drink", 1), (2, "Fog", 1), (2, "Glare", 1)]
    assert_same_rows(
        model("rpt_dangerous_corridors"), [main_street + factor for factor in factors]
    )


def test_rate_denominator_includes_all_segments_with_attribute_value(model):
    glare_df = model("rpt_factor_contributions").filter("contributing_factor = 'Glare'")
    assert_same_rows(
        glare_df.drop("contributing_factor"),
        [
            ("bike_lane", "protected", 1, 1, 1.0, 1.0, 1.0),
            ("speed_limit", "25", 1, 2, 0.5, 1.0, 0.5),
            ("road_class", "street", 1, 2, 0.5, 1.0, 0.5),
            ("road_class", "highway", 1, 1, 1.0, 1.0, 1.0),
        ],
    )
