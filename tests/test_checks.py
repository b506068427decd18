"""Tests for each data quality check type, using violations that valid models never contain."""

import pytest

from kerbline.quality import checks
from kerbline.quality.rules import MODEL_CHECKS
from kerbline.quality.validation import run_model_checks
from tests.support import assert_same_rows

RULES = checks.declare_checks(
    "child",
    unique=["id"],
    not_null=["id"],
    accepted_values={"kind": ["a", "it's"]},
    relationships={"parent_id": "parent"},
) + checks.declare_checks("parent", unique=["parent_id"])
CHILD_ROWS = [
    (1, "a", 10),
    (1, "A", 11),
    (1, "A", 11),
    (2, "", None),
    (None, None, 12),
    (None, "it's", 10),
]


@pytest.fixture
def read(spark):
    return {
        "child": spark.createDataFrame(
            CHILD_ROWS, "id int, kind string, parent_id long"
        ),
        "parent": spark.createDataFrame(
            [(10,), (13,), (None,), (None,)], "parent_id long"
        ),
    }.get


def test_failures_count_values_or_rows_by_check_type_and_only_not_null_fails_on_nulls(
    read,
):
    assert_same_rows(
        run_model_checks(RULES, read),
        [
            ("child", "id", "unique", 1, False),
            ("child", "id", "not_null", 2, False),
            ("child", "kind", "accepted_values", 2, False),
            ("child", "parent_id", "relationships", 3, False),
            ("parent", "parent_id", "unique", 0, True),
        ],
    )


def test_row_is_reported_once_per_failed_check(read):
    failing_df = checks.failing_rows(
        RULES, read, checks.find_failing_values(RULES, read)
    )["child"]
    indices_by_check = {
        ("id", "unique"): [0, 1, 2],
        ("id", "not_null"): [4, 5],
        ("kind", "accepted_values"): [1, 2, 3],
        ("parent_id", "relationships"): [1, 2, 4],
    }
    assert_same_rows(
        failing_df,
        [
            check + CHILD_ROWS[i]
            for check, indices in indices_by_check.items()
            for i in indices
        ],
    )


def test_model_checks_have_no_duplicates():
    assert (
        len({(c.table, c.column, c.kind) for c in MODEL_CHECKS})
        == len(MODEL_CHECKS)
        == 61
    )


def test_detects_duplicates_and_orphans_among_consecutive_negative_and_extreme_keys(
    spark,
):
    parent_keys = [*range(-70, 130), 2**63 - 1, -(2**63)]
    keys = {
        "parent": parent_keys,
        "child": [*parent_keys, 63, 63, -1, -(2**63), 130, 130, -71, 2**63 - 2],
    }
    read_table = {
        name: spark.createDataFrame(zip(keys[name]), "id long") for name in keys
    }.get
    rules = checks.declare_checks(
        "child", unique=["id"], relationships={"id": "parent"}
    )
    duplicates = [("63", 0, 3), ("-1", 0, 2), (str(-(2**63)), 0, 2), ("130", 0, 2)]
    orphans = [("130", 1, 2), ("-71", 1, 1), (str(2**63 - 2), 1, 1)]
    assert_same_rows(
        checks.find_failing_values(rules, read_table), duplicates + orphans
    )


def test_valid_keys_avoid_row_level_shuffle(spark, capsys):
    rules = checks.declare_checks(
        "child", unique=["id"], relationships={"id": "parent"}
    )
    failing_values = checks.find_failing_values(rules, lambda _: spark.range(6400))
    failing_values.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert failing_values.isEmpty()
