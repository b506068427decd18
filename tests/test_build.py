"""Tests for building and validating the persisted warehouse through the Python API and the CLI."""

import shutil
from pathlib import Path

import pytest

from kerbline.analytics.summaries import severity_cube
from kerbline.cli import main
from kerbline.jobs import JOBS
from kerbline.plans.build import build_all_models
from kerbline.plans.warehouse import PUBLISHED_MODELS
from kerbline.quality.catalog import describe_models, model_lineage
from kerbline.quality.validation import (
    check_all_models,
    check_raw_sources,
    failing_model_rows,
)
from kerbline.sources.csv_exports import write_csv
from kerbline.sources.raw import read_source
from kerbline.sources.store import TableStore
from tests.support import (
    InjectedFailure,
    assert_matches_reference_sql,
    assert_same_rows,
    make_crash,
    append_source_file,
    line,
    run_sql,
    make_segment,
    inject_failure,
    write_sources,
)


@pytest.fixture(scope="module")
def built(spark, small_city, tmp_path_factory):
    """Build a warehouse from CSV exports and return its path."""
    export_dir = tmp_path_factory.mktemp("exports")
    target_dir = tmp_path_factory.mktemp("built")
    for source in ("collisions", "pavement_ratings"):
        write_csv(
            read_source(spark, small_city, source), str(export_dir / f"{source}.csv")
        )
    shutil.copy(Path(small_city) / "street_segments.parquet", export_dir)
    assert main(["build", str(export_dir), str(target_dir)]) == 0
    return str(target_dir)


@pytest.mark.parametrize("name", PUBLISHED_MODELS)
def test_models_built_from_csv_match_reference_sql(spark, small_city, built, name):
    assert_matches_reference_sql(
        spark.read.parquet(f"{built}/{name}"), small_city, name
    )


def test_analyses_run_on_built_models_without_raw_sources(spark, small_city, built):
    assert_matches_reference_sql(
        severity_cube(spark, built), small_city, "severity_cube"
    )


def test_catalog_reports_metadata_and_counts_for_every_column(spark, built):
    catalog = describe_models(spark, built)
    expected = []
    for name in PUBLISHED_MODELS:
        table = spark.read.parquet(f"{built}/{name}").toArrow()
        expected += [
            (name, c, len(table), table[c].null_count) for c in table.column_names
        ]
    assert_same_rows(
        catalog.select("model", "column_name", "row_count", "null_count"), expected
    )
    key_entry = catalog.filter(
        "model = 'dim_intersections' AND column_name = 'intersection_id'"
    ).first()
    assert (key_entry.built_from, key_entry.checks) == (
        "dim_street_segments",
        "unique, not_null",
    )
    assert key_entry.grain == "lat, lon"


def test_lineage_includes_sources_and_only_unpivoted_model_has_duplicate_grain_keys(
    spark, small_city, built
):
    lineage = {row.model: row for row in model_lineage(spark, "", built).collect()}
    assert lineage["rpt_dangerous_corridors"].upstream == [
        *(
            "collisions",
            "dim_street_segments",
            "fct_crash_factors",
            "fct_crashes_enriched",
        ),
        *("int_collisions_geocoded", "int_crash_factors_unpivoted", "stg_collisions"),
        *("stg_street_segments", "street_segments"),
    ]
    row_counts = {
        name: run_sql(small_city, f"FROM ${{{name}}}").num_rows
        for name in PUBLISHED_MODELS
    }
    assert {name: row.row_count for name, row in lineage.items()} == row_counts
    assert {
        name: row.surplus_rows for name, row in lineage.items() if row.surplus_rows != 0
    } == {
        "stg_pavement": None,
        "int_crash_factors_unpivoted": (
            row_counts["int_crash_factors_unpivoted"] - row_counts["fct_crash_factors"]
        ),
    }


def test_failing_model_row_counts_match_check_failure_counts(spark, built):
    check_columns = ["layer", "model", "column_name", "check_name"]
    failed_checks = (
        check_all_models(spark, "", built)
        .filter("NOT passed")
        .select(*check_columns, "failures")
    )
    assert_same_rows(
        failing_model_rows(spark, "", built).groupBy(*check_columns).count(),
        failed_checks,
    )


def test_model_jobs_and_failing_rows_reflect_source_changes(spark, tmp_path):
    data_dir = write_sources(
        tmp_path,
        street_segments=[make_segment(1, line((0, 1), (1, 1)), name=None)],
        collisions=[make_crash(1, 0.5, 1.0, injured=1, crash_time="")],
    )
    null_time_failures = [
        ("staging", "stg_collisions", "crash_time", "not_null", 1, None, None),
        ("marts", "fct_crashes_enriched", "crash_time", "not_null", 1, 1, None),
    ]
    null_name_failures = [
        ("marts", "dim_street_segments", "full_street_name", "not_null", None, 1, None),
        (
            "reports",
            "rpt_dangerous_corridors",
            "full_street_name",
            "not_null",
            None,
            1,
            "Speeding",
        ),
    ]
    assert_same_rows(
        failing_model_rows(spark, data_dir, data_dir),
        null_time_failures + null_name_failures,
    )

    append_source_file(data_dir, "collisions", [make_crash(2, 0.6, 1.0, injured=3)])
    append_source_file(
        data_dir, "street_segments", [make_segment(1, line((0, 1), (1, 1)), fid=0)]
    )
    for name in PUBLISHED_MODELS:
        assert_matches_reference_sql(
            JOBS[name](spark, data_dir, data_dir), data_dir, name
        )
    assert_same_rows(failing_model_rows(spark, data_dir, data_dir), null_time_failures)


def test_cli_runs_job_by_name(spark, small_city, built, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "dangerous_streets" in capsys.readouterr().out
    output_dir = str(tmp_path / "result")
    assert main(["run", "dangerous_streets", built, "--output", output_dir]) == 0
    assert_matches_reference_sql(
        spark.read.parquet(output_dir), small_city, "dangerous_streets"
    )
    with pytest.raises(SystemExit, match="takes no target_dir"):
        main(["run", "dangerous_streets", built, "--target-dir", output_dir])


def test_built_models_can_be_queried_in_sql(spark, built, capsys):
    assert (
        main(
            [
                "sql",
                built,
                "SELECT DISTINCT attribute_name FROM rpt_factor_contributions",
            ]
        )
        == 0
    )
    assert "road_class" in capsys.readouterr().out


def test_check_exit_code_reflects_check_results(spark, built, tmp_path):
    assert main(["check", built]) == 1
    valid_data_dir = write_sources(
        tmp_path,
        street_segments=[make_segment(1, line((0, 1), (1, 1)))],
        collisions=[make_crash(1, 0.5, 1.0, injured=1)],
    )
    build_all_models(spark, valid_data_dir, valid_data_dir)
    assert main(["check", valid_data_dir]) == 0


def test_failed_build_resumes_and_new_run_id_overwrites(spark, small_city, tmp_path):
    def build_and_verify(run_id):
        selected_models = ["fct_crash_factors"]
        build_all_models(
            spark, small_city, tmp_path, select=selected_models, run_id=run_id
        )
        stored_df = TableStore(spark, tmp_path).read("fct_crash_factors")
        assert_matches_reference_sql(stored_df, small_city, "fct_crash_factors")

    def list_stg_collisions_files():
        return set((tmp_path / "stg_collisions").glob("*.parquet"))

    with inject_failure(TableStore, "write", call=2), pytest.raises(InjectedFailure):
        build_and_verify("monday")
    files_before_failure = list_stg_collisions_files()
    build_and_verify("monday")
    assert list_stg_collisions_files() == files_before_failure
    build_and_verify("tuesday")
    assert list_stg_collisions_files().isdisjoint(files_before_failure)
    written_dirs = {path.name for path in tmp_path.iterdir()}
    assert written_dirs == {
        "_staging",
        "_replaced",
        "stg_collisions",
        "fct_crash_factors",
    }


def test_failing_source_rows_are_persisted_with_check_name(
    spark, awkward_town, tmp_path
):
    summary = check_raw_sources(spark, awkward_town, tmp_path)
    failed_checks = summary.filter("source_table = 'street_segments' AND NOT passed")
    stored_df = TableStore(spark, tmp_path).read("failing_street_segments")
    assert_same_rows(
        stored_df.groupBy("column_name", "check_name").count(),
        failed_checks.select("column_name", "check_name", "failing_rows"),
    )
