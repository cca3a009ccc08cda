"""Comparing result sets: side by side, within a tolerance, and row for row.

Every comparison is a join or a grouped count on the key columns, so no side is
ever collected; equal-keyed repeats pair up as they would in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgpulse.functions.ordering import rank_desc
from orgpulse.model import DEFAULT_TOLERANCE


def align_scores(
    left: DataFrame, right: DataFrame, key: str | Sequence[str] = "org_login"
) -> DataFrame:
    """Inner equi-join of two (key, value) results: (key, left_value, right_value).

    Each side has its key columns and one value column; a key repeated on one
    side gives one row per repeat.
    """
    keys = [key] if isinstance(key, str) else list(key)
    (lv,) = [c for c in left.columns if c not in keys]
    (rv,) = [c for c in right.columns if c not in keys]
    return left.withColumnRenamed(lv, "left_value").join(
        right.withColumnRenamed(rv, "right_value"), keys, "inner"
    ).select(*keys, "left_value", "right_value")


def score_mismatches(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str] = "org_login",
    tolerance: float = DEFAULT_TOLERANCE,
    names: Sequence[str] = ("left", "right"),
) -> DataFrame:
    """Keys whose values differ by strictly more than ``tolerance``, or one-sided keys.

    Output: key columns, ``<l>_value``, ``<r>_value``, ``abs_diff`` and ``status``,
    one of 'value_mismatch', 'only_<l>' and 'only_<r>'.  A full outer join pairs
    every left row with every right row of the same key; a key the other side
    lacks gives one row per row it has, with the missing value and abs_diff null.
    """
    keys = [key] if isinstance(key, str) else list(key)
    l_name, r_name = names
    lv_name, rv_name = f"{l_name}_value", f"{r_name}_value"
    (lv,) = [c for c in left.columns if c not in keys]
    (rv,) = [c for c in right.columns if c not in keys]
    l = left.select(*keys, F.col(lv).alias(lv_name), F.lit(True).alias("__l"))
    r = right.select(*keys, F.col(rv).alias(rv_name), F.lit(True).alias("__r"))
    joined = l.join(r, keys, "full_outer")
    diff = F.abs(F.col(lv_name) - F.col(rv_name))
    status = (
        F.when(F.col("__r").isNull(), F.lit(f"only_{l_name}"))
        .when(F.col("__l").isNull(), F.lit(f"only_{r_name}"))
        .when(diff > tolerance, F.lit("value_mismatch"))
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            *keys,
            lv_name,
            rv_name,
            F.when(F.col("status") == "value_mismatch", diff).alias("abs_diff"),
            "status",
        )
    )


def _null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]):
    return [left[c].eqNullSafe(right[c]) for c in columns]


def result_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of each side that the other side lacks entirely: (side, *columns).

    Whole rows are compared, nulls equal to nulls.  Unmatched repeats stay
    repeated; a row present on both sides never appears, whatever its counts
    (anti-join semantics, not multiset difference).
    """
    cols = left.columns
    right = right.select(*cols)
    only_left = left.join(right, _null_safe_match(left, right, cols), "left_anti")
    only_right = right.join(left, _null_safe_match(right, left, cols), "left_anti")
    return only_left.select(F.lit("left").alias("side"), *cols).unionByName(
        only_right.select(F.lit("right").alias("side"), *cols)
    )


def results_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: row counts, rows without an equal row on the other side, and is_equal.

    The two sides are tagged and grouped on all columns (nulls group together),
    which counts each distinct row per side; is_equal holds exactly when every
    distinct row occurs equally often on both sides, so {a, a, b} != {a, b, b}.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("__side")).unionByName(
        right.select(*cols, F.lit(2).alias("__side"))
    )
    per_row = tagged.groupBy(*cols).agg(
        F.count_if(F.col("__side") == 1).alias("l"), F.count_if(F.col("__side") == 2).alias("r")
    )
    totals = per_row.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("right_rows"),
        F.coalesce(F.sum(F.when(F.col("r") == 0, F.col("l"))), F.lit(0)).cast("long").alias("only_left"),
        F.coalesce(F.sum(F.when(F.col("l") == 0, F.col("r"))), F.lit(0)).cast("long").alias("only_right"),
        (F.count_if(F.col("l") != F.col("r")) == 0).alias("is_equal"),
    )
    return totals


def published_scores_check(published: DataFrame) -> DataFrame:
    """Health of published exports per (run_id, metric).

    rows, null_org_rows, null_score_rows, distinct_orgs, repeated_key_rows (rows
    whose non-null login occurs more than once) and conflicting_keys (logins with
    two or more different non-null scores).  Two grouped passes, no joins.
    """
    per_key = published.groupBy("run_id", "metric", "org_login").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
        F.count_distinct("score").alias("scores"),
    )
    has_org = F.col("org_login").isNotNull()
    return per_key.groupBy("run_id", "metric").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~has_org, F.col("n"))), F.lit(0)).cast("long").alias("null_org_rows"),
        F.sum("null_scores").cast("long").alias("null_score_rows"),
        F.count_if(has_org).alias("distinct_orgs"),
        F.coalesce(F.sum(F.when(has_org & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("repeated_key_rows"),
        F.count_if(has_org & (F.col("scores") >= 2)).alias("conflicting_keys"),
    )


def published_side(
    published: DataFrame, run_id: str, metric: str, drop_null_scores: bool = True
) -> DataFrame:
    """One run's rows of one metric as (org_login, score); null logins removed."""
    rows = published.where(
        (F.col("run_id") == run_id) & (F.col("metric") == metric) & F.col("org_login").isNotNull()
    )
    if drop_null_scores:
        rows = rows.where(F.col("score").isNotNull())
    return rows.select("org_login", "score")


def rank_changes(live: DataFrame, published: DataFrame) -> DataFrame:
    """How far each organisation moved between a published and the live ranking.

    Both inputs are (org_login, score) with one row per login.  rank = 1 + the
    number of that side's organisations with a strictly higher score; the output
    has live_rank, published_rank and rank_change = published_rank - live_rank.
    """
    lr = rank_desc(live.toDF("org_login", "score"), "score", "live_rank").select("org_login", "live_rank")
    pr = rank_desc(published.toDF("org_login", "score"), "score", "published_rank").select(
        "org_login", "published_rank"
    )
    return lr.join(pr, "org_login").select(
        "org_login",
        "live_rank",
        "published_rank",
        (F.col("published_rank") - F.col("live_rank")).alias("rank_change"),
    )
