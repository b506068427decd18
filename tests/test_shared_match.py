"""Check that a shared street match includes only the rows and columns its models read."""

import pytest

from kerbline.incremental import corridors
from kerbline.operators.lineage import materialize
from kerbline.plans import warehouse
from kerbline.quality import catalog, validation
from tests.support import (
    assert_matches_reference_sql,
    make_crash,
    line,
    make_segment,
    write_sources,
)


@pytest.fixture
def town(tmp_path):
    crashes = [
        make_crash(1, 1.0, 1.0, injured=1),
        make_crash(2, 1.0, 1.0, factors=("Unspecified",)),
    ]
    segment = make_segment(1, line((0.999, 1), (1.001, 1)))
    return write_sources(tmp_path, collisions=crashes, street_segments=[segment])


@pytest.fixture
def kept_matches(monkeypatch):
    captured_dfs = []

    def materialize_and_capture(df, *args):
        materialized_df = materialize(df, *args)
        if "factor_1" in df.columns:
            captured_dfs.append(materialized_df)
        return materialized_df

    monkeypatch.setattr(warehouse, "materialize", materialize_and_capture)
    monkeypatch.setattr(corridors, "materialize", materialize_and_capture)
    return captured_dfs


def test_shared_match_preserves_model_results(spark, awkward_town):
    model_names = [
        name
        for name, model in warehouse.MODELS.items()
        if "matched_crashes" in model.inputs
    ]
    models = warehouse.Warehouse(spark, awkward_town)
    models.match_once(*model_names)
    for name in model_names:
        assert_matches_reference_sql(models.table(name), awkward_town, name)


def test_catalog_prunes_unused_columns_from_match(spark, town, kept_matches):
    catalog.describe_models(spark, town)
    (matched_df,) = kept_matches
    assert matched_df.count() == 2
    assert {"full_street_name", "borough", "distance_degrees"}.isdisjoint(
        matched_df.columns
    )


def test_report_validation_prunes_unused_rows_and_columns_from_match(
    spark, town, kept_matches
):
    validation.check_report_models(spark, town)
    (matched_df,) = kept_matches
    assert [row.factor_1 for row in matched_df.collect()] == ["Speeding"]
    assert {"crash_date", "lon", "lat", "full_street_name"}.isdisjoint(
        matched_df.columns
    )


def test_corridor_refresh_prunes_unused_columns_from_match(spark, town, kept_matches):
    assert (
        corridors.refresh_dangerous_corridors(spark, town).first().total_severity_score
        == 1
    )
    (matched_df,) = kept_matches
    assert matched_df.count() == 2
    assert {"borough", "update_id", "distance_degrees"}.isdisjoint(matched_df.columns)
