from pathlib import Path

import pytest

from kerbline import files
from kerbline.operators.lineage import (
    materialize,
    materialize_bucketed,
    materialize_and_release,
)
from kerbline.sources.store import Replacement, TableStore
from tests.support import InjectedFailure, assert_same_rows, inject_failure

ROWS_BEFORE = [(1, "a"), (2, "b"), (3, "c")]
ROWS_AFTER = [(11, "a"), (3, "c")]


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    df = spark.createDataFrame(ROWS_BEFORE, "n int, part string")
    store.write_all({"left": df, "right": df}, "part")
    return store


def update_and_clear_partitions(store):
    """Update partition `a` from its existing rows, clear `b` and leave `c` unchanged."""

    def build_replacement(table):
        updated_df = (
            store.read(table).filter("part = 'a'").selectExpr("n + 10 AS n", "part")
        )
        return Replacement(table, ["a", "b"], updated_df)

    store.replace(build_replacement("left"), build_replacement("right"))


def test_replace_overwrites_only_specified_partitions(store, tmp_path):
    original_files = sorted((tmp_path / "left" / "part=c").iterdir())
    update_and_clear_partitions(store)
    assert_same_rows(store.spark.read.parquet(store.path("left")), ROWS_AFTER)
    assert sorted((tmp_path / "left" / "part=c").iterdir()) == original_files


@pytest.mark.parametrize(
    ("step", "expected"), [("stage", ROWS_BEFORE), ("_publish", ROWS_AFTER)]
)
def test_interrupted_replace_is_atomic_after_recovery(store, step, expected):
    with inject_failure(TableStore, step, call=2), pytest.raises(InjectedFailure):
        update_and_clear_partitions(store)
    store.finish_pending()
    assert_same_rows(store.read("left"), expected)
    assert_same_rows(store.read("right"), expected)


def test_failed_write_preserves_existing_table_and_creates_no_new_table(store):
    failing_df = store.spark.range(9).selectExpr(
        "if(id = 8, raise_error('lost'), id) AS n"
    )
    for table in ("left", "new"):
        with pytest.raises(Exception, match="lost"):
            store.write(table, failing_df)
    assert_same_rows(store.read("left"), ROWS_BEFORE)
    assert not store.has("new")
    with pytest.raises(FileNotFoundError):
        store.read("new")


def test_write_recovers_from_failure_between_directory_moves(store):
    with inject_failure(files, "move", call=2), pytest.raises(InjectedFailure):
        store.write("left", store.read("left").filter("n = 3"))
    assert_same_rows(TableStore(store.spark, store.folder).read("left"), [(3, "c")])


def test_staged_files_are_published_without_rewriting(store, tmp_path):
    with inject_failure(TableStore, "finish_pending", call=1), pytest.raises(
        InjectedFailure
    ):
        update_and_clear_partitions(store)
    staged_files = [
        path.relative_to(tmp_path / "_staging")
        for path in tmp_path.glob("_*/**/*.parquet")
    ]
    store.finish_pending()
    assert staged_files and all((tmp_path / path).exists() for path in staged_files)
    assert not list(tmp_path.glob("_*/**/*.parquet"))


def test_replace_retains_files_from_previous_run(store, tmp_path):
    original_files = {path.name for path in tmp_path.glob("**/*.parquet")}
    update_and_clear_partitions(TableStore(store.spark, tmp_path))
    assert_same_rows(store.read("left"), ROWS_AFTER)
    assert original_files < {path.name for path in tmp_path.glob("**/*.parquet")}


def test_write_does_not_overwrite_unmanaged_directory(store, tmp_path):
    (tmp_path / "photos").mkdir()
    with pytest.raises(FileExistsError):
        store.write("photos", store.read("left"))
    assert not any((tmp_path / "photos").iterdir())


def get_first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_materialize_uses_checkpoint_dir_and_scoped_files_are_cleaned_up(spark):
    retained_file = get_first_input_file(materialize(spark.range(3)))
    with files.short_lived_scratch(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert retained_file.is_relative_to(spark.conf.get(files.CHECKPOINT_SETTING))
    assert retained_file.exists() and not scoped_file.exists()


def test_materialize_and_release_deletes_previous_iteration(spark):
    previous_df = materialize(spark.range(3))
    previous_file = get_first_input_file(previous_df)
    assert_same_rows(
        materialize_and_release(previous_df, previous_df.filter("id > 1")), [(2,)]
    )
    assert not previous_file.exists()


def test_scratch_dir_falls_back_to_warehouse_dir_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(files, "CHECKPOINT_SETTING", "spark.kerbline.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert files.create_scratch_dir(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_join_does_not_shuffle_bucketed_side(spark, as_on_a_cluster, capsys):
    joined_df = materialize_bucketed(spark.range(9), "id").join(
        spark.range(7, 20), "id"
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(joined_df, [(7,), (8,)])
