"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words by its weight. Every document of a
source is taken as often, in whole copies, as the target holds the source; for
the part that is left, documents are ranked by random odds over inclusion odds
and taken in that order until their words reach the target. Inclusion odds grow with
the length of a document, so a mix repeats connected text rather than fragments. The
random numbers come from the documents, so reruns and other partitionings agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.storage import new_folder, shared_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a slice of the random order, on average, of which one per source is sorted.
SLICE_ROWS = 4096
#: Inclusion odds of the shortest documents next to the longest, and the words at half way between.
SHORT_ODDS = 0.25
HALF_WAY = 200


def word_count(text: Column) -> Column:
    """Words of a text, as runs of anything but blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def inclusion_odds(size: Column) -> Column:
    """Odds of a document for one more copy, up to a factor that its source's target settles."""
    return F.lit(SHORT_ODDS) + F.lit(1 - SHORT_ODDS) * size / (size + F.lit(HALF_WAY))


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Weights repeat over the sources in code-point order, null last. Targets
    share ``share`` times all words by weight; one that would pass ``most``
    times its source's size stops there and the rest goes to the others. All
    targets are the lesser of that cap and one common level times the weight;
    the level is the greatest of those left after capping the first, the first
    two and so on, in order of cap over weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    goal = F.sum("source_size").over(everything) * F.lit(share)
    return (
        sizes.withColumn("weight", F.get(cycle, place % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", (goal - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .drop("cap", "level")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``documents`` (all columns) plus how often the mix takes each.

    Adds size (words), source_size, target, copies (0, 1, 2, ...) and taken
    (size times copies). The words taken from a source differ from its target
    by at most half of one document's. No document is taken more than ``most``
    times, rounded up. Within a source, the odds of documents for the copy that not
    all get are to each other as their ``inclusion_odds``.

    A null source is a source of its own, last in order. Null and empty texts
    have size 0. Fully equal rows share one random number and are taken
    together. An empty table stays empty. Columns of ``documents`` with the
    names added here are replaced.
    """
    spark = documents.sparkSession
    shared_folder(spark)
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = documents.drop(*added)
    # 53 random bits as a number strictly between 0 and 1.
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    u = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    # The rank q = (u / (1 - u)) / odds as q / (1 + q), which lies between 0 and 1.
    rank = u / (u + (1 - u) * inclusion_odds(F.col("size")))
    sized = kept.withColumn("size", word_count(F.col("text"))).withColumn("_rank", rank)
    measured = sized.select("source", "size", "_rank").checkpoint()
    rows = measured.count()

    sources = targets(
        measured.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
    )
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = (
        sources.withColumn("certain", F.floor(times).cast("long"))
        .withColumn("left", F.col("target") - F.col("certain") * F.col("source_size"))
    )
    sources = _written(sources, "mixture")

    # Where the order reaches the words left: first the slice, then the document in it.
    slices = 1 + rows // SLICE_ROWS
    sliced = measured.withColumn("slice", F.floor(F.col("_rank") * slices))
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .join(sources.select(F.col("source").alias("s"), "left"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") < F.col("left")) & (F.col("before") + F.col("words") >= F.col("left")))
        .select("s", F.col("slice").alias("at"), "before", "left")
    )
    up_to = Window.partitionBy("s").orderBy("_rank").rangeBetween(Window.unboundedPreceding, 0)
    inside = (
        sliced.join(reached, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("at")))
        .withColumn("after", F.col("before") + F.sum("size").over(up_to))
    )
    start = reached.select("s", (F.col("at") / slices).alias("_rank"), F.abs(F.col("left") - F.col("before")).alias("off"))
    cuts = (
        inside.select("s", "_rank", F.abs(F.col("left") - F.col("after")).alias("off"))
        .unionByName(start)
        .groupBy("s")
        .agg(F.min(F.struct("off", "_rank")).getField("_rank").alias("cut"))
    )
    plan = _written(
        sources.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
            F.col("source").alias("_source"), "source_size", "target", "certain", "cut",
        ),
        "mixture",
    )
    extra = F.coalesce((F.col("_rank") <= F.col("cut")).cast("long"), F.lit(0))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("certain") + extra)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(*kept.columns, *added)
    )


def _written(table: DataFrame, name: str) -> DataFrame:
    """The table as files in the shared folder: its true size decides how it is joined."""
    folder = new_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)
