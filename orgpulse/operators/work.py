"""What organisations work on, and how quickly they finish it.

Both take the rows of ``parse_actor_events`` with their payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgpulse.functions.columns import is_in, iso_instant
from orgpulse.operators.events import text_at
from orgpulse.workspace import fresh_folder

_ITEM = ("org_login", "repo_name", "event_type", "number")


def issue_turnaround(events: DataFrame) -> DataFrame:
    """How quickly each organisation closes its issues and pull requests.

    Output: org_login, opened_items, closed_items and median_seconds from the first opening
    to the first closing after it (null if nothing was closed).  Items that were opened
    before the first event are left out; reopening changes nothing.

    Repeated events are merged before the shuffle.  The median comes from counts per
    duration, so an organisation with very many items needs no list of them.
    """
    raw = F.from_json("payload", "number variant")["number"]
    number = F.when(~F.schema_of_variant(raw).isin("STRING", "BOOLEAN"), F.try_variant_get(raw, "$", "decimal(38,9)"))
    steps = (
        events.where(is_in("event_type", ["Issues", "PullRequest"]))
        .select(
            "org_login", "repo_name", "event_type", number.alias("number"), iso_instant("created_at").alias("at"),
            text_at("payload", "action").alias("action"),
        )
        .where(F.col("action").isin("opened", "closed") & F.col("at").isNotNull() & (F.col("number") % 1 == 0))
        .distinct()
    )
    opened = F.min(F.when(F.col("action") == "opened", F.col("at"))).over(Window.partitionBy(*_ITEM))
    closed = F.when((F.col("action") == "closed") & (F.col("at") >= F.col("opened")), F.col("at"))
    items = (
        steps.withColumn("opened", opened)
        .where(F.col("opened").isNotNull())
        .groupBy(*_ITEM)
        .agg((F.unix_micros(F.min(closed)) - F.unix_micros(F.min("opened"))).alias("took"))
    )
    durations = items.groupBy("org_login", "took").agg(F.count(F.lit(1)).alias("items"))
    whole = Window.partitionBy("org_login")
    finished = F.when(F.col("took").isNotNull(), F.col("items"))
    placed = durations.select(
        "*", F.sum(finished).over(whole).alias("closed"),
        F.sum("items").over(whole.orderBy(F.col("took").asc_nulls_last())).alias("up_to"),
    )

    def at_position(position):
        here = (F.col("up_to") - F.col("items") < position) & (F.col("up_to") >= position)
        return F.max(F.when(here, F.col("took")))

    middle = at_position(F.floor((F.col("closed") + 1) / 2)) + at_position(F.floor(F.col("closed") / 2) + 1)
    return placed.groupBy("org_login").agg(
        F.sum("items").alias("opened_items"),
        F.coalesce(F.max("closed"), F.lit(0)).cast("long").alias("closed_items"),
        (middle / 2_000_000).alias("median_seconds"),
    )


def commit_terms(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set an organisation's commit messages apart from those of others.

    Output: org_login, position, word, uses and score: the word's uses times the logarithm
    of all organisations over those using it.  A commit pushed several times counts once.
    Words are runs of letters and combining marks in lower case.  Equal scores (to 9
    decimals) are ordered by word.

    Counts per organisation and word are written once and read for all later steps.
    """
    commit = F.explode(F.from_json("payload", "commits array<variant>")["commits"])
    message = F.try_variant_get("commit", "$.message", "variant")
    commits = (
        events.where(F.col("event_type") == "Push")
        .select("org_login", commit.alias("commit"))
        .where(F.schema_of_variant(message) == "STRING")
        .select(
            "org_login", F.try_variant_get("commit", "$.sha", "string").alias("sha"),
            F.try_variant_get("commit", "$.message", "string").alias("message"),
        )
        .distinct()
    )
    words = commits.select("org_login", F.explode(F.regexp_extract_all("message", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))).alias("word"))
    path = fresh_folder(events.sparkSession, "commit-words")
    words.groupBy("org_login", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("uses")).write.parquet(path)
    used = events.sparkSession.read.parquet(path)
    organisations = used.select("org_login").distinct().count()
    spread = used.groupBy("word").agg(F.count(F.lit(1)).alias("users"))
    scored = used.join(spread, "word").withColumn("score", F.col("uses") * F.log(F.lit(organisations) / F.col("users")))
    best_first = Window.partitionBy("org_login").orderBy(F.round("score", 9).desc(), "word")
    return (
        scored.withColumn("position", F.row_number().over(best_first))
        .where(F.col("position") <= k)
        .select("org_login", "position", "word", "uses", "score")
    )
