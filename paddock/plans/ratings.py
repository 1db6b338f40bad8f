"""Horse strength ratings fitted from finishing orders over all races.

The model is Plackett-Luce: a race result is read as a sequence of choices,
the winner chosen from all runners with probability proportional to its
strength, the second from the rest, and so on. Runners that did not finish
(pulled up, fell, ...) stay in every choice but are never chosen. Strengths
are fitted by the minorise-maximise iteration for this model, with a
Gamma(2, 1) prior that keeps horses that never beat anyone finite:

    strength_h <- (1 + stages won by h) / (1 + sum over h's races and the
                   choices h took part in of 1 / (total strength still running))

Each iteration is two running sums over races and one aggregate per horse; no
pairs of runners are formed. Races are cut into ordered segments, so a race of
any size (say a placeholder id shared by many) is spread over tasks. Every
iteration's strengths are checkpointed to the shared folder; every
``check_every`` iterations the largest change since the last check tells how far
the ratings still are from where they settle, and every other time they are
moved ahead by that much. Rating is the natural log of strength.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.runs import SEGMENT, number_within, range_segments
from paddock.sources.storage import shared_folder, stored


def race_orders(results: DataFrame) -> DataFrame:
    """One row per (race, horse): ``place`` (finish order, NULL when unplaced).

    Repeated rows of a runner collapse to its best place. Placed runners are
    numbered 1..m by finishing position (ties by name); ``runners`` is the
    field size and ``placed`` the number of placed runners, both aggregated
    per race and joined back.
    """
    rows = results.where((F.col("race_id") != "") & (F.col("horse") != ""))
    position = F.regexp_extract("pos", r"^[0-9]+", 0)
    per_runner = rows.groupBy("race_id", "horse").agg(
        F.min(F.when(position != "", position.try_cast("int"))).alias("_pos")
    )
    sizes = per_runner.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("runners"), F.count("_pos").alias("placed")
    ).where((F.col("runners") >= 2) & (F.col("placed") >= 1))
    placed = number_within(
        per_runner.where(F.col("_pos").isNotNull()), "race_id", ["_pos", "horse"], "place"
    )
    unplaced = per_runner.where(F.col("_pos").isNull()).withColumn("place", F.lit(None).cast("long"))
    return (
        placed.unionByName(unplaced)
        .join(sizes, "race_id")
        .select("race_id", "horse", "place", "runners", "placed")
    )


def race_segments(stages: DataFrame) -> DataFrame:
    """Stages cut into ordered segments; ``_cut`` marks races that span several.

    A race is cut only where two segments meet, so there are fewer cut races
    than partitions and their table can be broadcast.
    """
    rows = range_segments(stages, "race_id", ["_order", "horse"], freeze=True)
    pieces = rows.select("race_id", SEGMENT).distinct().groupBy("race_id").count()
    cut = pieces.where("count > 1").select("race_id", F.lit(True).alias("_cut"))
    return rows.join(F.broadcast(cut), "race_id", "left").fillna(False, "_cut").checkpoint(eager=True)


def _race_sum(rows: DataFrame, value: str, out: str, backwards: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` from the race's start (or end) up to the row.

    Every segment sums its own rows; those of a cut race add what the segments
    before them hold, from a table with at most two rows for each partition.
    """
    def sort(*names: str) -> list:
        return [F.col(n).desc() if backwards else F.col(n).asc() for n in names]

    inside = Window.partitionBy("race_id", SEGMENT, "_cut").orderBy(*sort("_order", "horse"))
    before = Window.partitionBy("race_id").orderBy(*sort(SEGMENT)).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.where("_cut").groupBy("race_id", SEGMENT).agg(F.sum(value).alias("_sum"))
    offsets = sums.select("race_id", SEGMENT, F.sum("_sum").over(before).alias("_offset"))
    own = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.withColumn(out, F.coalesce(own, F.lit(0.0)))
        .join(F.broadcast(offsets), ["race_id", SEGMENT], "left")
        .withColumn(out, F.col(out) + F.coalesce("_offset", F.lit(0.0)))
        .drop("_offset")
    )


def plackett_luce_ratings(
    results: DataFrame, tolerance: float = 1e-4, check_every: int = 5
) -> DataFrame:
    """Per horse: ``rating`` (log strength), ``races`` and ``stages_won``.

    Steps go on until no rating is further than ``tolerance`` from where it
    settles, judged by how fast the changes shrink.
    """
    shared_folder(results.sparkSession)
    orders = race_orders(results).checkpoint(eager=True)
    # A choice (stage) is real when at least two runners are still in it.
    stages = orders.withColumn(
        "won",
        F.when(F.col("place").isNotNull() & (F.col("runners") - F.col("place") + 1 >= 2), 1).otherwise(0),
    )
    wins = stages.groupBy("horse").agg(
        F.count(F.lit(1)).alias("races"), F.sum("won").cast("long").alias("stages_won")
    )
    # Every step moves all runners, so horses and races go by number, not by name.
    names = stored(wins.withColumn("_id", F.monotonically_increasing_id()))
    races = stored(stages.select("race_id").distinct().withColumn("_race", F.monotonically_increasing_id()))
    stages = stages.join(names.select("horse", "_id"), "horse").join(races, "race_id").select(
        F.col("_race").alias("race_id"), F.col("_id").alias("horse"), "won",
        F.coalesce("place", "runners").cast("int").alias("_order"),
    )
    wins = names.select(F.col("_id").alias("horse"), "races", "stages_won")
    strength = previous = wins.select("horse", F.lit(1.0).alias("strength")).checkpoint(eager=True)
    stages = race_segments(stages)
    last_shift = None
    for step in count(1):
        joined = stages.join(strength, "horse")
        # Strength still running when this runner is chosen: it and all after it.
        remaining = _race_sum(joined, "strength", "_left", backwards=True)
        inverse = F.when(F.col("won") == 1, 1.0 / F.col("_left"))
        exposure = _race_sum(remaining.withColumn("_inverse", inverse), "_inverse", "_exposure")
        exposed = exposure.groupBy("horse").agg(F.coalesce(F.sum("_exposure"), F.lit(0.0)).alias("_s"))
        # Cut the lineage in the shared folder every step (stacked steps plan slower).
        updated = wins.join(exposed, "horse").select(
            "horse", ((1.0 + F.col("stages_won")) / (1.0 + F.col("_s"))).alias("strength")
        ).checkpoint(eager=True)
        if step % check_every:
            strength = updated
            continue
        moved = updated.join(previous.withColumnRenamed("strength", "_old"), "horse").withColumn(
            "_shift", F.log("strength") - F.log("_old")
        )
        shift = moved.agg(F.max(F.abs("_shift"))).first()[0]
        strength = previous = updated
        if not shift:
            break
        # Changes shrink by about the same factor each time; this sums all that are to come.
        factor = shift / last_shift if last_shift else 1.0
        if factor < 1 and shift * factor / (1 - factor) < tolerance:
            break
        last_shift = shift
        if factor < 1:
            # Go at once to where the slowest changes lead, and measure anew from there.
            ahead = F.col("_shift") * (factor / (1 - factor))
            strength = previous = moved.select(
                "horse", (F.col("strength") * F.exp(ahead)).alias("strength")
            ).checkpoint()
            last_shift = None
    return names.join(strength.withColumnRenamed("horse", "_id"), "_id").select(
        "horse", F.log("strength").alias("rating"), "races", "stages_won"
    )
