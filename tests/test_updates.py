"""Test that incremental and streaming jobs produce the same tables however their input arrives."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kerbline.incremental import all_models, corridors, crashes, keyed, streets
from kerbline.models.intermediate import match_crashes
from kerbline.plans.warehouse import PUBLISHED_MODELS
from kerbline.sources.raw import read_source
from kerbline.sources.store import TableStore
from kerbline.streaming import alerts, live_tables, monitors
from kerbline.streaming.runner import Pace
from tests.awkward_town import generate_edge_case_sources
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_crash,
    make_deletion,
    append_source_file,
    make_segment_edit,
    line,
    collect_rows,
    run_sql,
    make_segment,
    inject_failure,
    update,
    write_sources,
)


@pytest.fixture(autouse=True)
def several_blocks(spark):
    spark.conf.set(keyed.BLOCK_SETTING, 128)
    yield
    spark.conf.unset(keyed.BLOCK_SETTING)


def run_two_batches_with_failure(spark, job, data_dir, source="collision_updates"):
    """Run the job on the reversed source in two overlapping batches, failing the first publish."""
    tables = generate_edge_case_sources()
    rows = tables[source][::-1]
    write_sources(data_dir, **tables | {source: rows[: len(rows) // 2]})
    target_dir = str(data_dir / "target")
    with inject_failure(TableStore, "_publish", call=1), pytest.raises(
        Exception, match="on purpose"
    ):
        job(spark, str(data_dir), target_dir)
    append_source_file(data_dir, source, rows[len(rows) // 3 :])
    return job(spark, str(data_dir), target_dir)


@pytest.mark.parametrize(
    "job",
    [
        crashes.merge_collision_updates,
        live_tables.stream_crashes_enriched,
        live_tables.stream_segment_severity,
        alerts.stream_fatal_crash_alerts,
        monitors.stream_feed_checks,
        monitors.stream_weekly_factor_counts,
    ],
)
def test_output_is_unaffected_by_order_batching_duplicates_and_failures(
    spark, tmp_path, job
):
    assert_matches_reference_sql(
        run_two_batches_with_failure(spark, job, tmp_path), tmp_path, job.__name__
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    data_dir = write_sources(tmp_path)
    updates = generate_edge_case_sources()["collision_updates"]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            monitors.stream_feed_checks, spark, data_dir, None, Pace(10, "1 second")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for stream in spark.streams.active:
            try:
                for batch in (updates[:100], updates[100:]):
                    append_source_file(data_dir, "collision_updates", batch)
                    stream.processAllAvailable()
            finally:
                stream.stop()
    assert_matches_reference_sql(future.result(), data_dir, "stream_feed_checks")


def test_update_fails_on_block_size_mismatch(spark, awkward_town, tmp_path):
    target = crashes.StagedCrashes(TableStore(spark, tmp_path))
    target.start_from(read_source(spark, awkward_town, "collisions"))
    spark.conf.set(keyed.BLOCK_SETTING, 64)
    with pytest.raises(AnalysisException, match="block_of_64"):
        target.apply(read_source(spark, awkward_town, "collision_updates"))


def test_refreshed_report_and_fact_tables_match_full_rebuild(spark, tmp_path):
    refreshed_df = run_two_batches_with_failure(
        spark, corridors.refresh_dangerous_corridors, tmp_path
    )
    assert_matches_reference_sql(refreshed_df, tmp_path, "refresh_dangerous_corridors")
    store = TableStore(spark, tmp_path / "target")
    report = corridors.CorridorReport
    rebuild_sql = "WITH merged AS ${merged_collisions} FROM (WITH collisions AS (FROM merged) FROM %s)"
    for table, model in [
        (report.TABLE, "${rpt_dangerous_corridors}"),
        (report.CRASHES, "${fct_crashes_enriched}"),
        (report.FACTORS, "${fct_crash_factors}"),
    ]:
        assert_same_rows(
            keyed.read_keyed(store, table), run_sql(tmp_path, rebuild_sql % model)
        )


def comparable(row):
    """Return a row comparison key with Spark semantics: NaN equals NaN, and -0.0 equals 0.0."""
    return repr([value + 0.0 if isinstance(value, float) else value for value in row])


def test_refreshed_warehouse_matches_full_rebuild_and_reports_change_counts(
    spark, tmp_path
):
    job = all_models.refresh_all_models
    actual = collect_rows(
        run_two_batches_with_failure(spark, job, tmp_path, "street_segment_edits")
    )
    rebuild_sql = """
        WITH merged AS ${merged_collisions},
        edited AS (
            FROM street_segments ANTI JOIN street_segment_edits USING (physicalid)
            UNION ALL BY NAME
            SELECT 0 AS fid, * EXCLUDE (edit_id, effective_date, is_retired)
            FROM (
                SELECT DISTINCT ON (physicalid) * FROM street_segment_edits
                ORDER BY effective_date DESC, edit_id DESC
            )
            WHERE NOT is_retired
        )
        FROM (WITH collisions AS (FROM merged), street_segments AS (FROM edited) FROM ${%s})"""
    expected = []
    for name in PUBLISHED_MODELS:
        before, after = (
            collect_rows(run_sql(tmp_path, sql % name))
            for sql in ("FROM ${%s}", rebuild_sql)
        )
        assert_same_rows(TableStore(spark, tmp_path / "target").read(name), after)
        old = Counter(map(comparable, before))
        new = Counter(map(comparable, after))
        expected.append(
            (name, len(before), len(after), (new - old).total(), (old - new).total())
        )
    assert_same_rows(actual, expected)
    assert_same_rows(job(spark, str(tmp_path), str(tmp_path / "target")), expected)


def test_speed_limit_edit_does_not_rematch_neighbours_or_shuffle_stored_crashes(
    spark, tmp_path, as_on_a_cluster, monkeypatch, capsys
):
    street = line((0, 1), (0.01, 1))
    adjacent_street = line((0, 1.0005), (0.01, 1.0005))
    data_dir = write_sources(
        tmp_path,
        street_segments=[make_segment(1, street), make_segment(2, adjacent_street)],
        collisions=[make_crash(1, 0.005, 1.0001), make_crash(2, 0.005, 1.0004)],
        street_segment_edits=[
            make_segment_edit(1, 2, make_segment(1, street, posted_spe=20))
        ],
    )
    rematched_ids = []
    original_stage = TableStore.stage

    def spy_match_crashes(candidates_df, segments):
        rematched_ids.extend(row.collision_id for row in candidates_df.collect())
        return match_crashes(candidates_df, segments)

    def spy_stage(store, change, run_id):
        if change.table in ("stg_collisions", "matched_crashes"):
            change.rows.explain()
        return original_stage(store, change, run_id)

    monkeypatch.setattr(all_models, "match_crashes", spy_match_crashes)
    monkeypatch.setattr(TableStore, "stage", spy_stage)
    all_models.refresh_all_models(spark, data_dir, data_dir)
    assert rematched_ids == [1]
    plans = capsys.readouterr().out
    assert plans and "hashpartitioning(collision_id" not in plans
    matched_df = TableStore(spark, data_dir).read("matched_crashes")
    assert_same_rows(
        matched_df.select("collision_id", "speed_limit"), [(1, 20), (2, 25)]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitors.stream_feed_checks, monitors.DAILY_CHECKS),
        (monitors.stream_weekly_factor_counts, monitors.WEEKLY_COUNTS),
    ],
)
def test_monitor_rewrites_only_partitions_affected_by_batch(
    spark, tmp_path, job, table
):
    def make_update_for_year(year):
        crash = make_crash(year, 0.5, 1.0, crash_date=f"1/1/{year}")
        return update(year, crash, published_at=datetime(year, 1, 2))

    data_dir = write_sources(
        tmp_path, collision_updates=[make_update_for_year(2025)] * 2
    )
    job(spark, data_dir, data_dir)
    files_before = set((tmp_path / table).glob("*/*.parquet"))
    append_source_file(data_dir, "collision_updates", [make_update_for_year(2026)])
    job(spark, data_dir, data_dir)
    assert files_before and files_before < set((tmp_path / table).glob("*/*.parquet"))
    if table == monitors.WEEKLY_COUNTS:
        assert TableStore(spark, data_dir).read(monitors.CITATIONS).count() == 2


def test_merges_out_of_order_street_edits(spark, tmp_path):
    job = streets.merge_street_edits
    history_df = run_two_batches_with_failure(
        spark, job, tmp_path, "street_segment_edits"
    )
    assert_matches_reference_sql(history_df, tmp_path, "merge_street_edits")


def test_rewrites_only_affected_months_and_clears_emptied_partitions(spark, tmp_path):
    def make_crash_in_month(collision_id, month):
        return make_crash(collision_id, 0.5, 1.0, crash_date=f"{month}/1/2020")

    data_dir = write_sources(
        tmp_path,
        street_segments=[make_segment(1, line((0, 1), (1, 1)))],
        collisions=[
            make_crash_in_month(1, 1),
            make_crash_in_month(2, 2),
            make_crash_in_month(3, 3),
            make_crash_in_month(4, 3),
        ],
        collision_updates=[update(1, make_crash_in_month(2, 4)), make_deletion(2, 3)],
    )
    job = crashes.refresh_monthly_crash_folders
    with inject_failure(TableStore, "_publish", call=2), pytest.raises(
        Exception, match="on purpose"
    ):
        job(spark, data_dir, data_dir)
    assert_same_rows(
        job(spark, data_dir, data_dir),
        [
            ("2020-01", 1, 1, False),
            ("2020-02", 1, 0, True),
            ("2020-03", 2, 1, True),
            ("2020-04", 0, 1, True),
        ],
    )
    table_path = Path(data_dir) / crashes.MonthlyCrashFolders.TABLE
    files_before = set(table_path.glob("*/*.parquet"))
    append_source_file(data_dir, "collision_updates", [make_deletion(3, 4)])
    job(spark, data_dir, data_dir)
    changed_files = files_before ^ set(table_path.glob("*/*.parquet"))
    assert {path.parent.name for path in changed_files} == {"crash_month=2020-03"}
    assert_same_rows(
        spark.read.parquet(str(table_path)).select("collision_id"), [(1,), (2,)]
    )


def test_street_edits_update_stored_matches(spark, tmp_path):
    def make_line_at(lat):
        return line((0, lat), (0.01, lat))

    data_dir = write_sources(
        tmp_path,
        street_segments=[make_segment(i, make_line_at(i)) for i in (1, 2, 3)],
        collisions=[make_crash(i, 0.005, i + 0.0005) for i in (1, 2, 3, 4)],
        street_segment_edits=[
            make_segment_edit(1, 1, make_segment(1, make_line_at(1), posted_spe=20)),
            make_segment_edit(2, 1, make_segment(2, make_line_at(4))),
            make_segment_edit(3, 1, make_segment(9, make_line_at(3.0004))),
        ],
    )
    assert_same_rows(
        streets.rematch_after_street_edits(spark, data_dir, data_dir),
        [(2, 2, None, "lost"), (3, 3, 9, "moved"), (4, None, 2, "gained")],
    )
    assert streets.rematch_after_street_edits(spark, data_dir, data_dir).isEmpty()
    stored_df = keyed.read_keyed(
        TableStore(spark, data_dir), streets.CrashMatches.MATCHES
    )
    assert_same_rows(
        stored_df.select("collision_id", "segment_id"), [(1, 1), (3, 9), (4, 2)]
    )
