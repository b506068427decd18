"""Tests for filtering and replacing rows by a set of keys."""

import pytest

from kerbline.operators import key_sets
from tests.support import assert_same_rows

MEMBER_KEYS = [-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1]
NON_MEMBER_KEYS = [None, -64, 1, 1, 127, 2**32, 2**63 - 2]


@pytest.mark.parametrize(("most_words", "is_shuffled"), [(100, False), (2, True)])
def test_key_set_is_exact_and_shuffles_only_above_broadcast_threshold(
    spark, as_on_a_cluster, monkeypatch, capsys, most_words, is_shuffled
):
    def create_id_df(ids):
        return spark.createDataFrame(list(zip(ids)), "id long")

    monkeypatch.setattr(key_sets, "MAX_BROADCAST_WORDS", most_words)
    key_set = key_sets.KeySet(create_id_df([*MEMBER_KEYS, None]))
    df = create_id_df(MEMBER_KEYS + NON_MEMBER_KEYS)
    assert_same_rows(key_set.rows_in(df), list(zip(MEMBER_KEYS)))
    replaced_df = key_set.replaced_in(df, create_id_df([0]))
    assert_same_rows(replaced_df, list(zip([*NON_MEMBER_KEYS, 0])))
    replaced_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled
