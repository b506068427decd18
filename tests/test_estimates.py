"""Tests comparing approximate aggregations and samples with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from kerbline.analytics.summaries import approx_distinct_crash_sites
from kerbline.plans.warehouse import Warehouse
from kerbline.quality import match_audits, source_audits
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["city", "awkward_town", "empty_town"])
def folder(request):
    return request.getfixturevalue(request.param)


def roughly(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_sites_are_close_to_exact_counts(spark, folder):
    exact_counts = run_sql(
        folder,
        """
        SELECT coalesce(place, 'all'), coalesce(period, 'all'), count(*),
            count(DISTINCT (lon, lat)), count(DISTINCT segment_id)
        FROM (
            SELECT *, coalesce(borough, 'unknown') AS place,
                coalesce(year(crash_date)::text, 'unknown') AS period
            FROM ${matched_crashes}
        )
        GROUP BY CUBE (place, period) HAVING count(*) > 0
        """,
    )
    expected = [
        (*row[:3], *map(roughly, row[3:])) for row in sorted(collect_rows(exact_counts))
    ]
    assert sorted(collect_rows(approx_distinct_crash_sites(spark, folder))) == expected


def test_column_profile_is_exact_except_for_distinct_counts(spark, folder):
    collisions = run_sql(folder, "FROM collisions")
    expected = []
    for name, values in collisions.to_pydict().items():
        non_null_values = [value for value in values if value is not None]
        blank_count = max_length = None
        if collisions[name].type == "string":
            blank_count = sum(not text.strip(" ") for text in non_null_values)
            max_length = max(map(len, non_null_values), default=None)
        distinct_count = roughly(len(set(map(repr, non_null_values))))
        expected.append(
            (
                name,
                len(values),
                values.count(None),
                blank_count,
                max_length,
                distinct_count,
            )
        )
    assert (
        collect_rows(source_audits.profile_collision_columns(spark, folder)) == expected
    )


def test_distance_percentile_rank_error_is_within_half_a_percent(spark, folder):
    sql = "SELECT roadway_type, list_sort(list(distance)) FROM ${matched_crashes} GROUP BY ALL"
    distances = dict(collect_rows(run_sql(folder, sql)))
    actual = collect_rows(match_audits.approx_match_distance_quantiles(spark, folder))
    assert {row[:2] for row in actual} == {
        (road_type, p) for road_type in distances for p in (50, 90, 99)
    }
    for road_type, percentile, count, estimate in actual:
        assert count == len(distances[road_type])
        min_rank = max(math.floor((percentile - 0.5) / 100 * count), 1)
        max_rank = min(math.ceil((percentile + 0.5) / 100 * count), count)
        assert (
            distances[road_type][min_rank - 1] - 1e-12
            <= estimate
            <= distances[road_type][max_rank - 1] + 1e-12
        )


def test_frequent_locations_are_all_found_and_counted_exactly(spark, folder):
    sql = """
        SELECT lon, lat, count(*) AS crashes, (sum(count(*)) OVER ())::bigint AS total
        FROM ${stg_collisions} GROUP BY lon, lat QUALIFY crashes * 1000 >= total
    """
    assert_same_rows(
        source_audits.frequent_crash_locations(spark, folder), run_sql(folder, sql)
    )


def test_sample_spans_each_stratum_and_weights_sum_to_stratum_size(spark, folder):
    sql = """
        SELECT coalesce(borough, 'unknown'), roadway_type, list_sort(list(collision_id))
        FROM ${matched_crashes} GROUP BY ALL
    """
    strata = {row[:2]: row[2] for row in collect_rows(run_sql(folder, sql))}
    relative_ranks = defaultdict(set)
    weights = Counter()
    for row in match_audits.match_review_sample(spark, folder).collect():
        stratum = row.borough, row.roadway_type
        assert row.stratum_size == len(strata[stratum])
        relative_ranks[stratum].add(
            (strata[stratum].index(row.collision_id) + 0.5) / row.stratum_size
        )
        weights[stratum] += row.weight
    for stratum, collision_ids in strata.items():
        assert len(relative_ranks[stratum]) == min(100, len(collision_ids))
        assert weights[stratum] == pytest.approx(len(collision_ids))
        assert 0.35 < sum(relative_ranks[stratum]) / len(relative_ranks[stratum]) < 0.65


def test_sample_is_independent_of_row_order(spark, small_city):
    matched_crashes = Warehouse(spark, small_city).crashes
    assert_same_rows(
        match_audits.stratified_sample(matched_crashes.repartition(5, "lon"), size=7),
        match_audits.stratified_sample(matched_crashes, size=7),
    )
