"""Connected components of an undirected graph.

Every vertex starts with its own name as label. In each round it takes the
smallest label of itself and its neighbours, and then the label that this label
has by now (pointer jumping), so a long chain settles in few rounds. Labels only
ever get smaller, so the rounds end by themselves.

A hub, or the label of a component that holds nearly all vertices, is one key
with very many rows. Joins on such keys are salted: the side with one row per
key is repeated a few times and the other side is dealt over the repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import stored

SALTS = 16


def join_unique(rows: DataFrame, unique: DataFrame, key: str) -> DataFrame:
    """``rows`` inner-joined with a table that has one row per ``key``, hot keys dealt out.

    The repeated table is never broadcast: Spark would judge it by its size before the repeats.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    repeated = unique.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(repeated.hint("merge"), [key, "_salt"]).drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex of ``edges`` (src, dst): vertex, component, size.

    A component is named by its smallest vertex. Self-loops and repeated edges
    are allowed; an empty table gives an empty result. Labels are stored in the
    shared folder after every round.
    """
    ends = F.array(
        F.struct(F.col("src").alias("v"), F.col("dst").alias("n")),
        F.struct(F.col("dst").alias("v"), F.col("src").alias("n")),
        F.struct(F.col("src").alias("v"), F.col("src").alias("n")),
        F.struct(F.col("dst").alias("v"), F.col("dst").alias("n")),
    )
    # Every vertex is a neighbour of its own, so its label takes part in the minimum.
    both = stored(edges.select(F.inline(ends)).distinct())
    labels = both.groupBy("v").agg(F.min("n").alias("label"))
    while True:
        near = join_unique(both, labels.select(F.col("v").alias("n"), "label"), "n")
        own = F.when(F.col("v") == F.col("n"), F.col("label"))
        lower = near.groupBy("v").agg(F.min("label").alias("label"), F.max(own).alias("old"))
        named = lower.select(F.col("v").alias("label"), F.col("label").alias("root"))
        named = named.join(lower.select("label").distinct(), "label")
        jumped = join_unique(lower, named, "label").select("v", F.col("root").alias("label"), "old")
        jumped = stored(jumped)
        labels = jumped.select("v", "label")
        if jumped.where("label != old").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return join_unique(labels, sizes, "label").select(
        F.col("v").alias("vertex"), F.col("label").alias("component"), "size"
    )


def _trimmed(links: DataFrame) -> DataFrame:
    """Links left once those whose child has no child, or whose parent no parent, are gone."""
    size = links.count()
    while True:
        kept = links.join(links.select(F.col("parent").alias("child")).distinct(), "child", "left_semi")
        kept = kept.join(kept.select(F.col("child").alias("parent")).distinct(), "parent", "left_semi")
        links, before = stored(kept), size
        size = links.count()
        if size == before:
            return links


def _ancestor_labels(links: DataFrame) -> DataFrame:
    """The greatest name among every vertex and its ancestors: vertex, label."""
    labels = links.select(F.col("child").alias("vertex"), F.col("child").alias("label")).distinct()
    while True:
        above = join_unique(links, labels.withColumnRenamed("vertex", "parent"), "parent")
        passed = above.groupBy(F.col("child").alias("vertex")).agg(F.max("label").alias("passed"))
        joined = stored(labels.join(passed, "vertex"))
        labels = joined.select("vertex", F.greatest("label", "passed").alias("label"))
        if joined.where("passed > label").isEmpty():
            return labels


def links_in_cycles(links: DataFrame) -> DataFrame:
    """Links (child, parent) whose parent is the child itself or descends from it.

    What cannot lie on a cycle is trimmed off first. Every vertex then takes the greatest
    name among its ancestors as label. A vertex with its own label leads a cycle if it is an
    ancestor of itself; the members are those of its label from which it descends. They are
    taken out, and the rest is searched again until nothing is left.
    """
    links = stored(links.select("child", "parent").distinct())
    found = links.where("child = parent")
    rest = _trimmed(links.where("child != parent"))
    while not rest.isEmpty():
        labels = stored(_ancestor_labels(rest))
        ends = join_unique(rest, labels.select(F.col("vertex").alias("child"), F.col("label").alias("low")), "child")
        ends = join_unique(ends, labels.select(F.col("vertex").alias("parent"), F.col("label").alias("high")), "parent")
        inside = stored(ends.where("low = high").select("child", "parent"))
        members = labels.where("vertex = label").select("vertex")
        size, before = members.count(), 0
        while size > before:
            up = inside.join(members.select(F.col("vertex").alias("child")), "child", "left_semi")
            members = stored(members.unionByName(up.select(F.col("parent").alias("vertex"))).distinct())
            size, before = members.count(), size
        children, parents = (members.select(F.col("vertex").alias(end)) for end in ("child", "parent"))
        found = found.unionByName(inside.join(children, "child", "left_semi").join(parents, "parent", "left_semi"))
        rest = _trimmed(rest.join(children, "child", "left_anti").join(parents, "parent", "left_anti"))
    return found
