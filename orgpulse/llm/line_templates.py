"""Line de-duplication by templates from fixed-depth trees, as used for log messages.

A line is cut into eight runs of tokens, with numbers masked; up to eight tokens, each is
a run of its own.  It falls down three trees, by its number of tokens and then by its
first, middle or last runs.  Only branches that many lines reach are followed to their leaves.
There, templates generalise variable fields: a template leaves two runs open, or three
neighbours in a longer line, and names all others.  So the runs
of one tree are all named, and the lines of a template meet in a leaf of it.  A template that recurs in many documents is
dropped from all but one of them, and so is a line that stands unchanged in a few.

Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgpulse.workspace import fresh_folder

#: Runs of a line's tokens, some of which may vary.
RUNS = 8
#: The runs by which a line falls down each tree.
TREES = [(0, 1, 2), (3, 4, 5), (6, 7)]
#: Tokens that a template must name.
FIXED = 3
#: Tokens of a line from which on three neighbouring runs may vary.
LONG = 11
#: Runs that a template leaves open.
OPENED = [*combinations(range(RUNS), 2), *((i, i + 1, i + 2) for i in range(RUNS - 2))]


def _edge(count: Column, run: int) -> Column:
    return F.floor(count * run / RUNS).cast("int")


def _run_hashes(tokens: Column) -> list[Column]:
    """The hashes of a line's eight runs, 16 bits each, in two numbers."""
    edges = [_edge(F.size(tokens), i) for i in range(RUNS + 1)]
    hashes = [F.hash(F.slice(tokens, a + 1, b - a)).cast("long") for a, b in zip(edges, edges[1:])]
    placed = [F.shiftleft(h.bitwiseAND(0xFFFF), 16 * (i % 4)) for i, h in enumerate(hashes)]
    return [reduce(Column.bitwiseOR, placed[half : half + 4]) for half in (0, 4)]


def _named(runs: Iterable[int]) -> list[Column]:
    """A line's hashes with nothing but these runs left in them."""
    masks = [sum(0xFFFF << 16 * (i % 4) for i in runs if i // 4 == half) for half in (0, 1)]
    return [F.col(c).bitwiseAND(F.lit(m - (m >> 63 << 64))) for c, m in zip(("first_runs", "last_runs"), masks)]


def _leaf() -> Column:
    """The leaf that a line reaches in the tree of its row."""
    first, second, third = (F.xxhash64("tokens", "tree", *_named(runs)) for runs in TREES)
    return F.when(F.col("tree") == 0, first).when(F.col("tree") == 1, second).otherwise(third)


def _templates(tree: int) -> Column:
    """Hashes of a line's templates that name all runs of this tree and leave some open in each before it.

    Null where too few tokens would be named, and where another template leaves the same
    runs and more open: whatever recurs by the narrower one recurs by the wider one, too.
    """
    found = []
    for number, opened in enumerate(OPENED):
        if next(t for t, runs in enumerate(TREES) if not {*runs} & {*opened}) == tree:
            varying = sum(_edge(F.col("tokens"), i + 1) - _edge(F.col("tokens"), i) for i in opened)
            allowed = F.col("tokens") - varying >= FIXED
            if len(opened) > 2:
                allowed &= F.col("tokens") >= LONG
            else:
                # In lines of under eight tokens some runs are empty.
                allowed &= varying >= F.least(F.lit(2), F.col("tokens") - FIXED)
                # Three and four tokens can spare none and one: run 0, and for three run 1, stand for the rest.
                allowed &= F.col("tokens") >= FIXED + (0 if opened == (0, 1) else 1 if opened[0] == 0 else 2)
                if opened[1] - opened[0] <= 2:
                    allowed &= F.col("tokens") < LONG
            named = _named({*range(RUNS)} - {*opened})
            found.append(F.when(allowed, F.xxhash64("tokens", F.lit(number), *named)))
    return F.array(*found)


def _mark() -> Column:
    """Half of a text's hash: enough to tell a line's texts apart, and half the size to shuffle."""
    return F.shiftright("content", 32).cast("int")


def recurring_lines(docs: DataFrame, min_documents: int = 10, text: str = "text") -> DataFrame:
    """(content, dropped): for each different text, by its hash, the numbers of lines to drop.

    A line recurs if another text holds the very same one, however short it is, and a
    template with variable fields if different lines from ``min_documents`` different texts
    have it.  Copies of
    one text count once, since removing whole copies is not this operator's work.  Nor are
    near copies: where lines shared with fewer than ``min_documents`` texts make up over
    half of a text, it keeps them.  The text with the lowest hash keeps its lines.  Lines
    without letters and digits are layout and stay.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "line-templates")
    lines = docs.where(F.col(text).isNotNull()).select(
        F.xxhash64(text).alias("content"),
        F.length(text).alias("length"),
        F.posexplode(F.split(text, "\n")).alias("line", "value"),
    )
    trimmed = F.trim("value", F.lit(" \t\r"))
    tokens = lines.where(F.col("value").rlike(r"[\p{L}\p{N}]")).select(
        "content",
        "line",
        (F.length("value") / F.col("length")).cast("float").alias("share"),
        F.xxhash64(trimmed).alias("same"),
        F.split(F.regexp_replace(trimmed, "[0-9]+", "0"), r"[\x20\x09-\x0D]+").alias("tokens"),
    )
    first_runs, last_runs = _run_hashes(F.col("tokens"))
    # Hashes only: texts are read once and lines are never shuffled.
    tokens.select(
        "content", "line", "share", "same",
        F.size("tokens").alias("tokens"), first_runs.alias("first_runs"), last_runs.alias("last_runs"),
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    # Each different line once, however many texts repeat it, with the first of its texts.
    different = stored.groupBy("same", "tokens", "first_runs", "last_runs").agg(
        F.min(_mark()).alias("keeper"), F.max(_mark()).alias("other")
    )
    # Written, so that its four uses below don't shuffle the lines four times.
    path = fresh_folder(spark, "different-lines")
    different.write.parquet(path)
    different = spark.read.parquet(path)
    unchanged = different.where("keeper != other").select("same", F.lit(False).alias("often"), "keeper")
    leaves = different.where(F.col("tokens") >= FIXED).select(
        "same", "tokens", "first_runs", "last_runs", "keeper", F.explode(F.array(*map(F.lit, range(len(TREES))))).alias("tree")
    )
    busy = leaves.groupBy(_leaf().alias("leaf")).count().where(F.col("count") >= min_documents).select("leaf")
    templates = F.when(F.col("tree") == 0, _templates(0)).when(F.col("tree") == 1, _templates(1)).otherwise(_templates(2))
    varied = (
        leaves.join(busy, _leaf() == F.col("leaf"), "left_semi")
        .select("same", "keeper", F.explode(F.array_compact(templates)).alias("template"))
    )
    often = (
        varied.select("template", "keeper")
        .distinct()
        .groupBy("template")
        .agg(F.count(F.lit(1)).alias("texts"), F.min("keeper").alias("first"))
        .where(F.col("texts") >= min_documents)
    )
    from_templates = varied.join(often, "template").select("same", F.lit(True).alias("often"), F.col("first").alias("keeper"))
    recurring = unchanged.unionAll(from_templates).groupBy("same").agg(
        F.max("often").alias("often"), F.min("keeper").alias("keeper")
    )
    shared = stored.select("same", "content", "line", "share").join(recurring, "same")
    # Few lines are left here, so only theirs are counted.
    texts = shared.select("same", _mark().alias("mark")).distinct().groupBy("same").agg(F.count(F.lit(1)).alias("texts"))
    return _lines_to_drop(
        shared.where(_mark() != F.col("keeper"))
        .join(texts, "same")
        .withColumn("often", F.col("often") | (F.col("texts") >= min_documents))
    )


def _lines_to_drop(shared: DataFrame) -> DataFrame:
    """Lines held by many texts go, and those held by few unless they are over half of the text."""
    found = shared.groupBy("content").agg(
        F.collect_set(F.when(F.col("often"), F.col("line"))).alias("often"),
        F.collect_set(F.when(~F.col("often"), F.struct("line", "share"))).alias("seldom"),
    )
    seldom = F.filter("seldom", lambda s: ~F.array_contains("often", s["line"]))
    share = F.aggregate("seldom", F.lit(0.0), lambda total, s: total + s["share"])
    dropped = F.when(share <= 0.5, F.concat("often", F.col("seldom.line"))).otherwise(F.col("often"))
    return found.withColumn("seldom", seldom).select("content", dropped.alias("dropped"))


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 10, text: str = "text", dropped: str = "lines_dropped"
) -> DataFrame:
    """Every document with its recurring lines taken out and their number in ``dropped``.

    No document goes, even if no line is left of it: its text is then empty.  Null texts
    stay null and drop nothing.  Repeated rows are all treated alike.
    """
    found = recurring_lines(docs, min_documents, text).where(F.size("dropped") > 0).withColumnRenamed("content", "__content")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda value, line: ~F.array_contains("__dropped", line))
    return (
        docs.drop(dropped)
        .join(found.withColumnRenamed("dropped", "__dropped"), F.xxhash64(text) == F.col("__content"), "left")
        .withColumn(text, F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .withColumn(dropped, F.coalesce(F.array_size("__dropped"), F.lit(0)))
        .drop("__content", "__dropped")
    )
