"""Positions and ranks without single-partition windows, against a brute force."""

import random

from pyspark.sql import functions as F

from orgpulse.functions.ordering import rank_desc, with_position


def _data(spark, n=500, parts=7):
    rnd = random.Random(7)
    rows = [(f"k{i}", float(rnd.choice([0.0, 0.5, 1.0, 2.0, rnd.random()]))) for i in range(n)]
    return rows, spark.createDataFrame(rows, "key string, score double").repartition(parts)


def test_positions_follow_the_order(spark):
    rows, df = _data(spark)
    got = [(r.position, r.key) for r in with_position(df, [F.col("score").desc(), "key"]).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got) == [(i + 1, k) for i, (k, _) in enumerate(expected)]


def test_rank_and_dense_rank(spark):
    rows, df = _data(spark)
    scores = [s for _, s in rows]
    distinct = sorted(set(scores), reverse=True)
    rank = {r.key: r.rank for r in rank_desc(df, "score", "rank").collect()}
    dense = {r.key: r.rank for r in rank_desc(df, "score", "rank", dense=True).collect()}
    for k, s in rows:
        assert rank[k] == 1 + sum(1 for x in scores if x > s)
        assert dense[k] == 1 + distinct.index(s)
