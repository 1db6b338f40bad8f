"""Inbreeding of every horse, from all ancestors that the results record.

The kinship of two horses is a sum over their common ancestors. An ancestor passes on half
its genes in each generation, so its part in a horse halves with every step, added up over
all lines of descent; what it contributes to a kinship is the product of its parts in both,
less what its own parents account for already. Parts of ancestors are worked out once for
every parent, and inbreeding then generation by generation, from the founders on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.graph import join_unique, links_in_cycles
from paddock.sources.storage import stored


def stated_parents(results: DataFrame) -> DataFrame:
    """Sire and dam of every name, as stated most often: child, sire, dam.

    A row states the parents of its horse, and its damsire as the sire of its dam. Of
    parents stated equally often the smallest name counts.
    """
    said = F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(child).alias("child"), F.col(parent).alias("parent"))
        for role, child, parent in [("sire", "horse", "sire"), ("dam", "horse", "dam"), ("sire", "dam", "damsire")]
    ])
    counted = (
        results.select(F.inline(said)).where("child != '' and parent != ''")
        .groupBy("child", "role", "parent").agg(F.count(F.lit(1)).alias("n"))
    )
    usual = lambda role: F.min_by("parent", F.when(F.col("role") == role, F.struct(-F.col("n"), "parent"))).alias(role)
    return counted.groupBy("child").agg(usual("sire"), usual("dam"))


def without_cycles(parents: DataFrame) -> DataFrame:
    """``parents`` without links to a parent that descends from its child (namesakes)."""
    ends = F.array("sire", "dam")
    links = parents.select("child", F.explode(F.array_compact(ends)).alias("parent"))
    wrong = links_in_cycles(links).groupBy("child").agg(F.collect_set("parent").alias("wrong"))  # two at most
    kept = lambda role: F.when(~F.coalesce(F.array_contains("wrong", F.col(role)), F.lit(False)), F.col(role)).alias(role)
    return parents.join(wrong, "child", "left").select("child", kept("sire"), kept("dam"))


def generations(parents: DataFrame) -> DataFrame:
    """``parents`` with ``generation``: the longest line to a name without parents."""
    aged = parents.withColumn("generation", F.lit(1))
    while True:
        known = aged.select(F.col("child").alias("parent"), F.col("generation").alias("above"))
        lines = aged.select("child", F.explode(F.array_compact(F.array("sire", "dam"))).alias("parent"))
        longest = join_unique(lines, known, "parent").groupBy("child").agg((F.max("above") + 1).alias("longest"))
        joined = stored(aged.join(longest, "child", "left"))
        aged = joined.select("child", "sire", "dam", F.coalesce("longest", "generation").alias("generation"))
        if joined.where("longest > generation").isEmpty():
            return aged


def ancestor_parts(parents: DataFrame) -> DataFrame:
    """The part of every ancestor in every parent, itself included: name, ancestor, part."""
    step = parents.select(F.explode(F.array_compact(F.array("sire", "dam"))).alias("name")).distinct()
    step = stored(step.select("name", F.col("name").alias("ancestor"), F.lit(1.0).alias("part")))
    lines = parents.select(F.col("child").alias("ancestor"), F.array_compact(F.array("sire", "dam")).alias("up"))
    parts = step
    while not step.isEmpty():
        above = join_unique(step, lines, "ancestor").select("name", F.explode("up").alias("ancestor"), "part")
        step = stored(above.groupBy("name", "ancestor").agg((F.sum("part") / 2).alias("part")))
        parts = parts.unionByName(step)
    return parts.groupBy("name", "ancestor").agg(F.sum("part").alias("part"))


def inbreeding(results: DataFrame) -> DataFrame:
    """Every horse with the parents kept and its inbreeding: horse, sire, dam, inbreeding.

    Inbreeding is the kinship of sire and dam, 0 if one is unknown or they share no ancestor.
    """
    parents = stored(generations(stored(without_cycles(stored(stated_parents(results))))))
    parts = stored(ancestor_parts(parents))
    # Common ancestors of the parents of each mating, with the product of their parts.
    matings = parents.where("sire is not null and dam is not null").groupBy("sire", "dam").agg(
        F.min("generation").alias("generation")
    )
    of = lambda role: parts.select(F.col("name").alias(role), "ancestor", F.col("part").alias(f"{role}_part"))
    shared = stored(
        matings.join(of("sire"), "sire").join(of("dam"), ["dam", "ancestor"])
        .select("sire", "dam", "generation", "ancestor", (F.col("sire_part") * F.col("dam_part")).alias("both"))
    )
    common = shared.select(F.col("ancestor").alias("child")).distinct()
    last = shared.agg(F.max("generation")).first()[0] or 0
    # What is new in an ancestor, not passed on by its parents, needs their inbreeding first.
    known = None
    for generation in range(1, last + 1):
        lines = parents.join(common, "child", "right").select(F.col("child").alias("ancestor"), "sire", "dam")
        for role in ("sire", "dam"):
            if known is None:
                lines = lines.withColumn(f"{role}_inbred", F.lit(0.0))
            else:
                named = known.select(F.col("child").alias(role), F.col("inbreeding").alias(f"{role}_inbred"))
                lines = lines.join(named, role, "left")
        passed = lambda role: F.when(F.col(role).isNotNull(), (1 + F.coalesce(f"{role}_inbred", F.lit(0.0))) / 4).otherwise(0.0)
        new = lines.select("ancestor", (1 - passed("sire") - passed("dam")).alias("new"))
        born = join_unique(shared.where(F.col("generation") == generation), new, "ancestor")
        kinship = born.groupBy("sire", "dam").agg((F.sum(F.col("both") * F.col("new")) / 2).alias("inbreeding"))
        found = parents.join(kinship, ["sire", "dam"]).select("child", "inbreeding")
        known = stored(found if known is None else known.unionByName(found))
    horses = results.where("horse != ''").select("horse").distinct()
    told = parents.withColumnRenamed("child", "horse")
    if known is not None:
        told = told.join(known.withColumnRenamed("child", "horse"), "horse", "left")
    else:
        told = told.withColumn("inbreeding", F.lit(None).cast("double"))
    return horses.join(told, "horse", "left").select(
        "horse", "sire", "dam", F.coalesce("inbreeding", F.lit(0.0)).alias("inbreeding")
    )
