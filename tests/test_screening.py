"""Test sliding-window screening along the equator, where mileposts scale with longitude."""

import math
import random
from itertools import pairwise

import pytest

from kerbline.analytics import screening
from kerbline.analytics.network import SNAP_RADIUS
from kerbline.analytics.routes import build_routes, street_routes
from kerbline.analytics.screening import sliding_window_screening
from kerbline.functions.geometry import EARTH_RADIUS_MILES
from kerbline.plans.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_crash,
    line,
    make_segment,
    write_sources,
)

DEGREES_PER_MILE = 180 / math.pi / EARTH_RADIUS_MILES


def miles_to_coords(east, north=0.0):
    return east * DEGREES_PER_MILE, north * DEGREES_PER_MILE


@pytest.mark.parametrize("section_steps", [screening.SECTION_STEPS, 12])
def test_screening_matches_brute_force_sliding_window(
    spark, tmp_path, monkeypatch, section_steps
):
    monkeypatch.setattr(screening, "SECTION_STEPS", section_steps)
    rng = random.Random(1)
    boundaries = [0, *sorted(rng.uniform(0, 6.05) for _ in range(25)), 6.05]
    segment_ids = [1, *rng.sample(range(2, 99), len(boundaries) - 2)]
    segments = [
        make_segment(
            segment_id,
            line(*rng.sample([miles_to_coords(west), miles_to_coords(east)], 2)),
        )
        for segment_id, (west, east) in zip(
            segment_ids, pairwise(boundaries), strict=True
        )
    ]
    segments[0] = make_segment(
        1, line(miles_to_coords(0), miles_to_coords(boundaries[1]))
    )
    injuries_by_mile = {rng.uniform(0, 6.05): rng.randrange(4) for _ in range(90)}
    injuries_by_mile |= {3.05 + step / 10: 10 * step for step in range(30)}
    crashes = [
        make_crash(n, *miles_to_coords(mile, 0.01), injuries_by_mile[mile])
        for n, mile in enumerate(injuries_by_mile)
    ]

    window_scores = [
        sum(
            injured
            for mile, injured in injuries_by_mile.items()
            if start <= mile * 10 < start + 5
        )
        for start in range(57)
    ]
    peak_starts = []
    for start in sorted(range(57), key=lambda start: -window_scores[start]):
        if window_scores[start] and all(
            abs(start - peak_start) >= 5 for peak_start in peak_starts
        ):
            peak_starts.append(start)
    expected = [(1, start / 10, window_scores[start]) for start in peak_starts]
    data_dir = write_sources(tmp_path, street_segments=segments, collisions=crashes)
    actual = sliding_window_screening(spark, data_dir)
    assert len(expected) > 8
    assert_same_rows(actual.select("route_id", "from_mile", "total_severity"), expected)


def test_routes_snap_nearby_endpoints_break_cycles_and_stop_at_forks(spark, tmp_path):
    ring = [
        miles_to_coords(5),
        miles_to_coords(6),
        miles_to_coords(6, 1),
        miles_to_coords(5, 1),
        miles_to_coords(5),
    ]
    segments = [
        make_segment(1, line(miles_to_coords(0), miles_to_coords(1))),
        make_segment(
            2, line(miles_to_coords(2), miles_to_coords(1.0005)), " Main  Street"
        ),
        make_segment(3, line(miles_to_coords(2), miles_to_coords(3))),
        make_segment(4, line(miles_to_coords(2), miles_to_coords(2, 1))),
        make_segment(5, line(miles_to_coords(1), miles_to_coords(1, 1)), "SIDE ST"),
        make_segment(6, line(miles_to_coords(1), miles_to_coords(0))),
        *(
            make_segment(n, line(*endpoints), "RING RD")
            for n, endpoints in enumerate(pairwise(ring), 10)
        ),
    ]
    segments_df = Warehouse(
        spark, write_sources(tmp_path, street_segments=segments)
    ).segments
    routes_df = build_routes(segments_df, SNAP_RADIUS)
    assert_same_rows(
        routes_df.selectExpr("segment_id", "route_id", "round(start_mile, 2)"),
        [(1, 1, 0.0), (2, 1, 1.0), (3, 3, 0.0), (4, 4, 0.0), (5, 5, 0.0), (6, 1, 0.0)]
        + [(10, 10, 0.0), (11, 10, 1.0), (12, 10, 2.0), (13, 10, 3.0)],
    )


def test_lowest_segment_id_sets_route_direction_and_duplicates_share_mileposts(
    spark, tmp_path
):
    def make_segment_from_miles(segment_id, name, *vertices):
        return make_segment(
            segment_id, line(*(miles_to_coords(*vertex) for vertex in vertices)), name
        )

    segments = [
        make_segment_from_miles(5, "MAIN ST", [0], [1]),
        make_segment_from_miles(-2, "Main Street", [3], [1]),
        make_segment_from_miles(7, "MAIN ST", [1], [3]),
        make_segment_from_miles(6, "MAIN ST", [6], [3]),
        make_segment_from_miles(8, "MAIN ST", [6.0005], [7]),
        make_segment_from_miles(9, "MAIN ST", [3], [3, 1], [3]),
        make_segment_from_miles(10, "RING RD", [13], [10]),
        make_segment_from_miles(11, "RING RD", [13], [10, 4]),
        make_segment_from_miles(12, "RING RD", [10], [10, 4]),
        make_segment_from_miles(20, None, [20], [21]),
        make_segment_from_miles(21, " ", [21], [22]),
        make_segment(30, None),
    ]
    routes_df = street_routes(spark, write_sources(tmp_path, street_segments=segments))
    mile_exprs = [f"round({name}, 2)" for name in routes_df.columns[4:]]
    assert_same_rows(
        routes_df.selectExpr(*routes_df.columns[:4], *mile_exprs),
        [
            (6, -2, "MAIN ST", False, 0.0, 3.0, 6.0),
            (-2, -2, "MAIN ST", False, 3.0, 5.0, 6.0),
            (7, -2, "MAIN ST", True, 3.0, 5.0, 6.0),
            (5, -2, "MAIN ST", True, 5.0, 6.0, 6.0),
            (8, 8, "MAIN ST", False, 0.0, 1.0, 1.0),
            (9, 9, "MAIN ST", False, 0.0, 2.0, 2.0),
            (10, 10, "RING RD", False, 0.0, 3.0, 12.0),
            (12, 10, "RING RD", False, 3.0, 7.0, 12.0),
            (11, 10, "RING RD", True, 7.0, 12.0, 12.0),
            (20, 20, None, False, 0.0, 1.0, 1.0),
            (21, 21, None, False, 0.0, 1.0, 1.0),
        ],
    )


def test_mirrored_carriageways_both_keep_their_crashes(spark, tmp_path):
    carriageways = [
        make_segment(
            n, line(miles_to_coords(0), miles_to_coords(1, 1.5 - n), miles_to_coords(2))
        )
        for n in (1, 2)
    ]
    crashes = [
        make_crash(1, *miles_to_coords(1, 0.5), injured=1),
        make_crash(2, *miles_to_coords(1, -0.5), killed=4),
    ]
    data_dir = write_sources(tmp_path, street_segments=carriageways, collisions=crashes)
    actual = sliding_window_screening(spark, data_dir).select(
        "first_segment_id", "total_severity"
    )
    assert_same_rows(actual, [(1, 1), (2, 20)])


@pytest.mark.parametrize("data", ["awkward_town", "empty_town"])
def test_peak_windows_are_ranked_and_do_not_overlap(request, spark, data):
    rows = sliding_window_screening(spark, request.getfixturevalue(data)).collect()
    assert bool(rows) == (data == "awkward_town")
    scores = [row.total_severity for row in rows]
    assert [row.severity_rank for row in rows] == [
        scores.index(score) + 1 for score in scores
    ]
    assert all(0 <= row.to_mile - row.from_mile <= 0.5 + 1e-9 for row in rows)
    for previous, current in pairwise(sorted(rows)):
        assert (
            previous.route_id != current.route_id
            or previous.to_mile <= current.from_mile + 1e-9
        )
