"""Tests for analysis jobs, using a few streets on the equator so results can be computed by hand."""

import math
from datetime import date, datetime

import pytest

from kerbline.functions.geometry import EARTH_RADIUS_MILES
from kerbline.jobs import JOBS
from tests.support import (
    assert_same_rows,
    make_crash,
    make_segment_edit,
    line,
    make_segment,
    write_sources,
)

# Miles per degree of longitude at the equator.
MILES_PER_DEGREE = EARTH_RADIUS_MILES * math.pi / 180


def between(west, east, lat=0):
    return line((west, lat), (east, lat))


def make_inspection(geom, rating, day="2020-01-01"):
    return {
        "the_geom": geom,
        "systemrating": rating,
        "inspectiontime": f"{day} 10:00:00",
    }


@pytest.fixture(scope="module")
def village(spark, tmp_path_factory):
    """Return a job runner for five segments: two with a bike lane, two without, and a zero-length highway."""
    base_reading = {"request_id": 1, "direction": "EB", "volume": 1000}
    source_dir = write_sources(
        tmp_path_factory.mktemp("village"),
        street_segments=[
            make_segment(1, between(0, 1), "A ST", bike_lane=1),
            make_segment(2, between(2, 4), "B ST", bike_lane=1, posted_spe=None),
            make_segment(3, between(5, 6), "C ST"),
            make_segment(4, between(7, 8), "D ST"),
            make_segment(5, between(9, 9), None, rw_type=2, bike_lane=2),
        ],
        collisions=[
            make_crash(1, 0.5, 0.0, 1),
            make_crash(2, 0.5, 0.0, 1, crash_date="07/13/2019"),
            make_crash(3, 0.5, 0.0, None, crash_date=None),
            make_crash(4, 3.0, 0.0, 2),
            make_crash(5, 5.5, 0.0, 4, factors=()),
            make_crash(6, 9.0, 0.0, 0, 1),
        ],
        traffic_counts=[
            base_reading
            | {"physicalid": segment_id, "counted_at": datetime(2019, 1, 1, hour)}
            for segment_id, hours in [(1, 24), (3, 23), (4, 24), (5, 24)]
            for hour in range(hours)
        ],
    )
    return lambda job: JOBS[job](spark, source_dir)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_sources(tmp_path / job, **tables)
    )


def test_per_mile_rates_are_null_for_zero_length_segment(village):
    assert_same_rows(
        village("corridors_per_mile"),
        [
            (
                1,
                "A ST",
                2,
                2,
                MILES_PER_DEGREE,
                2 / MILES_PER_DEGREE,
                2 / MILES_PER_DEGREE,
            ),
            (
                2,
                "B ST",
                1,
                2,
                2 * MILES_PER_DEGREE,
                0.5 / MILES_PER_DEGREE,
                1 / MILES_PER_DEGREE,
            ),
            (5, None, 1, 5, 0.0, None, None),
        ],
    )


def test_street_ranking_excludes_highways_and_gives_ties_the_same_rank(village):
    actual = village("street_only_corridors").select(
        "segment_id", "street_rank", "crash_count"
    )
    assert_same_rows(actual, [(1, 1, 2), (2, 1, 1)])


def test_high_injury_network_cuts_off_at_exactly_half_of_total_severity(village):
    assert_same_rows(
        village("high_injury_network"),
        [(3, 1, 4, MILES_PER_DEGREE, 0.5, MILES_PER_DEGREE)],
    )


def test_exposure_rates_exclude_partial_day_counts_and_undated_crashes(village):
    assert_same_rows(
        village("exposure_crash_rates"),
        [
            (1, 0.24, 2, 2, 2 / 0.24, 2 / 0.24, 2 / 0.24 / MILES_PER_DEGREE),
            (4, 0.24, 0, 0, 0.0, 0.0, 0.0),
            (5, 0.24, 1, 5, 1 / 0.24, 5 / 0.24, None),
        ],
    )


def test_full_grain_labels_null_attributes_as_unknown(village):
    assert_same_rows(
        village("factor_contributions_full_grain"),
        [
            ("25", "protected", "street", "Speeding", 3, 1, 3.0, 1.0, 3.0),
            ("unknown", "protected", "street", "Speeding", 1, 1, 1.0, 1.0, 1.0),
            ("25", "painted", "highway", "Speeding", 1, 1, 1.0, 1.0, 1.0),
        ],
    )


def test_bike_lane_adjustment_requires_control_segments_in_same_stratum(village):
    # The only shared stratum has 3 crashes on 1 segment with a bike lane and 1 crash on 2 without.
    expected = [("protected", 2, 4, 4.0, 6.0), ("painted", 1, 1, 2.0, None)]
    assert_same_rows(village("bike_lane_adjusted_rates"), expected)


def test_confidence_interval_includes_zero_crash_segments_and_requires_two_segments(
    village,
):
    # The streets have 3, 1, 0 and 0 crashes citing the factor, as do the 25 mph segments.
    standard_error = math.sqrt(2) / 2
    assert_same_rows(
        village("rate_ratio_intervals").drop("attribute_name", "contributing_factor"),
        [
            ("protected", 2, 2.0, 1.0, 0.04, 3.96),
            ("painted", 1, 1.0, None, None, None),
            ("25", 4, 1.0, standard_error, 0.0, 1 + 1.96 * standard_error),
            ("street", 4, 1.0, standard_error, 0.0, 1 + 1.96 * standard_error),
            ("highway", 1, 1.0, None, None, None),
        ],
    )


def test_death_weight_changes_top_ranked_segment(village):
    actual = village("severity_weight_sensitivity").filter("death_weight = 1")
    assert_same_rows(
        actual.select("segment_id", "score", "score_rank", "standard_rank"),
        [(3, 4, 1, 2), (1, 2, 2, 3), (2, 2, 2, 3), (5, 1, 4, 1)],
    )


def test_ranking_stability_requires_consecutive_years(run):
    crash_specs = [
        (0.5, 4, 2019),
        (2.5, 4, 2019),
        (0.5, 2, 2020),
        (2.5, 0, 2020),
        (2.5, 9, 2022),
    ]
    actual = run(
        "ranking_stability",
        street_segments=[
            make_segment(1, between(0, 1)),
            make_segment(2, between(2, 3)),
        ],
        collisions=[
            make_crash(crash_id, lon, 0.0, injured, crash_date=f"12/31/{year}")
            for crash_id, (lon, injured, year) in enumerate(crash_specs)
        ],
    )
    assert_same_rows(actual, [(2019, 2, 1, 8, 2, 0.25)])


def test_rating_tier_boundaries(run):
    tiers = [(11.0, "excellent"), (9.0, "excellent"), (8.99, "good"), (7.0, "good")]
    tiers += [(6.99, "fair"), (5.0, "fair"), (4.99, "poor"), (3.0, "poor")]
    tiers += [(2.99, "very_poor"), (0.01, "very_poor"), (-1.0, None), (None, None)]
    ratings = [
        make_inspection(None, rating) for rating in [*dict(tiers), 0.0, math.nan]
    ]
    actual = run("stg_pavement", pavement_ratings=ratings).select(
        "system_rating", "rating_tier"
    )
    assert_same_rows(actual, tiers + [(None, None)] * 2)


def test_current_rating_is_latest_with_ties_broken_by_lowest_rating(run):
    actual = run(
        "link_pavement_spatial",
        street_segments=[make_segment(n, between(n, n + 0.01)) for n in (1, 2, 3)],
        pavement_ratings=[
            make_inspection(between(1.01, 1, 0.00019), 8),
            make_inspection(between(1, 1.01), 6),
            make_inspection(between(1, 1.01), 0, "2024-01-01"),
            make_inspection(between(2, 2.01), 0),
            make_inspection(between(3, 3.01, 0.00021), 5),
        ],
    )
    expected = [(1, 3, 6.0, "fair", datetime(2020, 1, 1, 10)), (2, 1, None, None, None)]
    assert_same_rows(actual, expected)


def test_resurfacing_effect_reports_observed_days_for_truncated_windows(run):
    geom = between(0, 0.01)
    crash_dates = ["12/22/2019", "1/1/2020", "1/15/2020", "2/2/2020", "2/4/2020"]
    actual = run(
        "resurfacing_effect",
        street_segments=[make_segment(1, geom)],
        collisions=[
            make_crash(n, 0.005, 0.0, crash_date=day)
            for n, day in enumerate(crash_dates)
        ],
        pavement_ratings=[
            make_inspection(geom, 4),
            make_inspection(geom, 7, "2020-02-01"),
            make_inspection(geom, 9.9, "2020-03-01"),
        ],
    )
    assert_same_rows(
        actual, [(1, date(2020, 1, 1), date(2020, 2, 1), 4.0, 7.0, 1, 2, 10, 3)]
    )


def test_change_points_handle_duplicate_geometries_name_variants_and_forks(run):
    actual = run(
        "design_change_points",
        street_segments=[
            make_segment(1, between(0, 1), bike_lane=1),
            make_segment(9, between(1, 0), posted_spe=50),
            make_segment(2, between(1, 2), "Main  Street"),
            make_segment(3, between(2, 3), posted_spe=None),
            make_segment(4, between(3, 4), number_tra=1),
            make_segment(5, line((3, 0), (3, 1))),
            make_segment(6, between(4, 5), "SIDE ST"),
        ],
        collisions=[make_crash(1, 1.0, 0.0003, 2), make_crash(2, 1.0, 0.00031, 9)],
    )
    assert_same_rows(
        actual,
        [
            (1.0, 0.0, "MAIN ST", True, False, False, 1, 2),
            (3.0, 0.0, "MAIN ST", False, False, True, 0, 0),
        ],
    )


def test_crashes_join_design_as_of_crash_date_and_change_effects_use_controls(run):
    def make_archive_row(archive_id, segment):
        return segment | {"archive_id": archive_id, "replaced_on": date(2022, 1, 1)}

    dates_by_lon = {
        0.5: [
            "12/31/2020",
            "1/1/2021",
            "12/31/2021",
            "1/1/2022",
            "1/1/2023",
            "1/2/2026",
        ],
        2.5: ["6/1/2021", "6/1/2022", "12/31/2022", "1/1/2023"],
        4.5: ["12/31/2021"],
        6.5: ["1/1/2019", "1/1/2022"],
    }
    crash_specs = [(lon, day) for lon in dates_by_lon for day in dates_by_lon[lon]]
    tables = {
        "street_segments": [
            make_segment(n + 1, between(2 * n, 2 * n + 1)) for n in range(3)
        ],
        "street_segment_archive": [
            make_archive_row(1, make_segment(1, between(0, 1), posted_spe=10)),
            make_archive_row(
                2, make_segment(1, between(0, 1), posted_spe=30, number_tra=None)
            ),
            make_archive_row(3, {"physicalid": 3}),
            make_archive_row(4, make_segment(4, between(6, 7), posted_spe=15)),
        ],
        "street_segment_edits": [
            make_segment_edit(1, 2, make_segment(1, between(0, 1), bike_lane=1))
        ],
        "collisions": [
            make_crash(n, lon, 0.0, crash_date=day)
            for n, (lon, day) in enumerate(crash_specs)
        ],
    }
    crash_designs = run("road_design_at_crash_time", **tables).filter("segment_id <> 2")
    assert_same_rows(
        crash_designs.select("collision_id", "version_number", "speed_limit"),
        [
            (0, 1, 30),
            (1, 1, 30),
            (2, 1, 30),
            (3, 2, 25),
            (4, 2, 25),
            (5, 3, 25),
            (11, 1, 15),
        ],
    )
    assert_same_rows(
        run("design_change_effects", **tables),
        [
            (1, date(2022, 1, 1), "speed_lowered", 2, 1, 1, 2, 4.0, 0.25),
            (1, date(2026, 1, 2), "bike_lane_added", 0, 1, 0, 0, None, None),
        ],
    )
