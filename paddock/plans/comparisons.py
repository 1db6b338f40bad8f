"""Results set against a yardstick: the betting market, a recount, the season's total.

Inputs are trimmed results tables with missing values as empty strings, unless
a function says otherwise.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.dates import valid_date
from paddock.functions.money import prize_clp
from paddock.operators.partnerships import is_win, partnership_combos
from paddock.operators.runs import number_within
from paddock.plans.jobs import parsed_lines, partnership_wins
from paddock.sources.counts import parse_counts


def _wins() -> Column:
    return F.count_if(is_win()).alias("wins")


def _pesos() -> Column:
    return F.when(F.col("prize") != "", prize_clp("prize")).otherwise(F.lit(0).cast("long"))


def partnership_wins_vs_expected(results: DataFrame) -> DataFrame:
    """Wins of every partnership next to those its runners' odds promised.

    A runner's chance is its share of 1/odds within the race, so the chances of a
    race add up to one. Rows without a race or readable odds are left out.
    """
    odds = F.when(F.col("dec_odds").rlike(r"^[0-9]+([.][0-9]+)?\z"), F.col("dec_odds").cast("double"))
    priced = results.where("race_id != ''").withColumn("_odds", odds).where("_odds > 0")
    priced = priced.select("race_id", "pos", (1 / F.col("_odds")).alias("_price"), partnership_combos().alias("_combos"))
    books = priced.groupBy("race_id").agg(F.sum("_price").alias("_book"))
    rides = priced.join(books, "race_id").select("pos", F.explode("_combos").alias("combo"), (F.col("_price") / F.col("_book")).alias("_chance"))
    found = rides.groupBy("combo").agg(
        F.count(F.lit(1)).alias("rides"), _wins(), F.sum("_chance").alias("expected_wins")
    )
    return found.withColumn("ratio", F.col("wins") / F.col("expected_wins"))


def partnership_tally_audit(tallies: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored tally lines compared with a fresh count over raw result lines.

    ``status`` is `missing` (counted but never stored), `unfounded` (stored but not
    counted), `match` (every stored count is right) or `differs`.
    """
    recorded = parse_counts(tallies).groupBy("combo").agg(
        F.count(F.lit(1)).alias("recorded_lines"),
        F.min("wins").alias("recorded_min"),
        F.max("wins").alias("recorded_max"),
    )
    counted = partnership_wins(parsed_lines(lines)).withColumnRenamed("wins", "counted")
    both = recorded.join(counted, "combo", "full").fillna(0, ["recorded_lines", "counted"])
    right = (F.col("recorded_min") == F.col("counted")) & (F.col("recorded_max") == F.col("counted"))
    status = (
        F.when(F.col("recorded_lines") == 0, "missing").when(F.col("counted") == 0, "unfounded")
        .when(right, "match").otherwise("differs")
    )
    return both.withColumn("status", status)


def prize_concentration_by_season(results: DataFrame) -> DataFrame:
    """How unevenly a year's prize money is spread over names, for four roles.

    ``top_tenth_share`` is the part earned by the best-paid tenth of the names and
    ``gini`` the Gini coefficient of their totals; both NULL without any money.
    """
    roles = ["horse", "jockey", "trainer", "owner"]
    named = F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("name")) for r in roles]))
    runs = results.where("horse != ''").withColumn("year", F.year(valid_date("race_date"))).where("year IS NOT NULL")
    totals = (
        runs.select("year", _pesos().alias("_clp"), named).where("name != ''")
        .groupBy("year", "role", "name").agg(F.sum("_clp").alias("_clp"))
        .withColumn("_season", F.concat_ws(" ", "year", "role"))
    )
    ordered = number_within(totals, "_season", ["_clp", "name"], "_place")
    seasons = totals.groupBy("year", "role").agg(F.count(F.lit(1)).alias("names"), F.sum("_clp").alias("total_clp"))
    # Whole numbers of 38 digits: the weighted sum of a large season overflows 64 bits.
    weight = (2 * F.col("_place") - F.col("names") - 1).cast("decimal(18,0)")
    best = F.col("_place") > F.col("names") - F.ceil(F.col("names") / 10)
    sums = ordered.join(seasons, ["year", "role"]).groupBy("year", "role", "names", "total_clp").agg(
        F.sum(F.when(best, F.col("_clp")).otherwise(0)).alias("_top"),
        F.sum(weight * F.col("_clp").cast("decimal(19,0)")).cast("double").alias("_spread"),
    )
    return sums.select(
        "year", "role", "names", "total_clp",
        F.try_divide("_top", "total_clp").alias("top_tenth_share"),
        F.try_divide("_spread", F.col("names") * F.col("total_clp").cast("double")).alias("gini"),
    )


def results_cube(results: DataFrame) -> DataFrame:
    """Starts, wins, names and pesos by year, region, race type and age.

    All subtotals are included; a dimension that a row sums over is NULL, a missing
    value is the empty string. Starts are reduced to one row per name before they are
    copied into the subtotals.
    """
    year = F.when(valid_date("race_date").isNotNull(), F.substring("race_date", 1, 4)).otherwise("")
    dimensions, roles = ["year", "region", "race_type", "age"], ["horse", "jockey", "trainer"]
    named = F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("name")) for r in roles]))
    names = (
        results.where("horse != ''")
        .select(year.alias("year"), "region", "race_type", "age", "pos", _pesos().alias("_clp"), named)
        .where("name != ''").groupBy(*dimensions, "role", "name")
        .agg(F.count(F.lit(1)).alias("starts"), _wins(), F.sum("_clp").alias("prize_clp"))
    )
    subsets = [[*some, "role"] for n in range(len(dimensions) + 1) for some in combinations(dimensions, n)]
    by_role = names.groupingSets(subsets, *dimensions, "role").agg(
        *[F.sum(c).alias(c) for c in ("starts", "wins", "prize_clp")], F.count_distinct("name").alias("names")
    )
    # Every start has a horse, so the horses' rows add up to all starts.
    of = lambda role, c: F.coalesce(F.sum(F.when(F.col("role") == role, F.col(c))), F.lit(0).cast("long"))
    return by_role.groupBy(*dimensions).agg(
        of("horse", "starts").alias("starts"), of("horse", "wins").alias("wins"),
        *[of(role, "names").alias(f"{role}s") for role in roles], of("horse", "prize_clp").alias("prize_clp"),
    )
