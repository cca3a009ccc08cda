"""Comparisons: side by side, within a tolerance, anti-join difference, multiset equality."""

import pytest

from orgpulse.operators import compare as C

SCHEMA = "org_login string, score double"
# Made-up score sets with every kind of difference planted.
LEFT = [("same", 1.0), ("near", 1.0), ("far", 1.0), ("lost", 2.0)]
RIGHT = [("same", 1.0), ("near", 1.0000001), ("far", 1.5), ("extra", 3.0)]


@pytest.fixture
def sides(spark):
    return spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)


def test_align(sides):
    got = sorted(tuple(r) for r in C.align_scores(*sides).collect())
    assert got == [("far", 1.0, 1.5), ("near", 1.0, 1.0000001), ("same", 1.0, 1.0)]


def test_mismatches(sides):
    got = {r.org_login: r.status for r in C.score_mismatches(*sides).collect()}
    assert got == {"far": "value_mismatch", "lost": "only_left", "extra": "only_right"}
    rows = {r.org_login: r for r in C.score_mismatches(*sides).collect()}
    assert rows["far"].abs_diff == 0.5 and rows["lost"].abs_diff is None and rows["extra"].left_value is None


def test_tolerance_is_strict(sides):
    got = {r.org_login for r in C.score_mismatches(*sides, tolerance=0.5).collect()}
    assert got == {"lost", "extra"}


def test_repeated_keys_pair_up(spark):
    left = spark.createDataFrame([("a", 1.0), ("a", 2.0)], SCHEMA)
    right = spark.createDataFrame([("a", 1.0)], SCHEMA)
    got = [tuple(r) for r in C.score_mismatches(left, right).collect()]
    assert got == [("a", 2.0, 1.0, 1.0, "value_mismatch")]


def test_difference(sides):
    got = sorted(tuple(r) for r in C.result_difference(*sides).collect())
    assert got == [
        ("left", "far", 1.0), ("left", "lost", 2.0), ("left", "near", 1.0),
        ("right", "extra", 3.0), ("right", "far", 1.5), ("right", "near", 1.0000001),
    ]


def test_difference_matches_nulls_and_keeps_repeats(spark):
    left = spark.createDataFrame([(None, 1.0), ("b", None), ("c", 1.0), ("c", 1.0)], SCHEMA)
    right = spark.createDataFrame([(None, 1.0), ("b", None)], SCHEMA)
    got = [tuple(r) for r in C.result_difference(left, right).collect()]
    assert got == [("left", "c", 1.0), ("left", "c", 1.0)]


def test_equality_counts(sides):
    row = C.results_equal(*sides).first().asDict()
    assert row == {"left_rows": 4, "right_rows": 4, "only_left": 3, "only_right": 3, "is_equal": False}


def test_equality_respects_multiplicity(spark):
    a = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0)], SCHEMA)
    b = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("b", 1.0)], SCHEMA)
    assert C.result_difference(a, b).count() == 0
    assert C.results_equal(a, b).first().is_equal is False
    assert C.results_equal(a, a).first().is_equal is True


def test_published_check(spark):
    rows = [
        ("r", "avg", "a", 1.0), ("r", "avg", "a", 1.0), ("r", "avg", "b", 1.0), ("r", "avg", "b", 2.0),
        ("r", "avg", None, 1.0), ("r", "avg", "c", None), ("r", "max", "a", 3.0),
    ]
    df = spark.createDataFrame(rows, "run_id string, metric string, org_login string, score double")
    got = {r.metric: tuple(r)[2:] for r in C.published_scores_check(df).collect()}
    assert got == {"avg": (6, 1, 1, 3, 4, 1), "max": (1, 0, 0, 1, 0, 0)}


def test_rank_changes(spark):
    live = spark.createDataFrame([("a", 3.0), ("b", 2.0), ("c", 2.0), ("d", 1.0)], SCHEMA)
    pub = spark.createDataFrame([("a", 1.0), ("b", 5.0), ("c", 4.0), ("e", 9.0)], SCHEMA)
    got = {r.org_login: (r.live_rank, r.published_rank, r.rank_change) for r in C.rank_changes(live, pub).collect()}
    assert got == {"a": (1, 4, 3), "b": (2, 2, 0), "c": (2, 3, 1)}
