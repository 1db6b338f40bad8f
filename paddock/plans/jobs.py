"""Raw-file jobs: from result lines to tallies and plain-text reports.

Each job admits lines by its own width and header rule, reads the fields it
needs by position (trimmed) and runs the matching analysis. Reports are
DataFrames of numbered lines (``line_no``, ``line``) that
``paddock.sources.write_report`` writes in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.text import field, leading_fields
from paddock.operators.ranking import global_rank
from paddock.plans import results as analyses
from paddock.sources.counts import read_counts, write_counts
from paddock.sources.lines import ADMISSION, ANALYSIS_FIELDS, RECORD_WIDTH, admitted
from paddock.sources.reports import write_report
from paddock.sources.storage import refuse_existing, shared_folder

TOP_RACED_TITLE = "Top 10 most raced horses:"
TOP_EARNING_TITLE = "Top 10 Caballos con más ganancias (CLP):"
PROLIFIC_SIRES_TITLE = "Top 10 most prolific sires:"
BEST_AGE_TITLE = "Age with most wins:"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Per line: one admission flag per analysis family and the eleven fields.

    Missing fields read as the empty string. This narrow table is all the
    reports need, so it can be computed from one reading of the raw files.
    """
    split = lines.select(leading_fields("line", RECORD_WIDTH).alias("fields"), "line")
    return split.select(
        *[admitted(rule).alias(rule) for rule in ADMISSION],
        *[F.coalesce(field("fields", pos), F.lit("")).alias(name) for name, pos in ANALYSIS_FIELDS.items()],
    )


def admitted_results(parsed: DataFrame, rule: str) -> DataFrame:
    """The parsed lines one analysis family admits."""
    return parsed.where(F.col(rule))


def _tab(*cols: Column) -> Column:
    return F.concat_ws("\t", *cols)


def _report(rows: DataFrame, title: str | None = None) -> DataFrame:
    """Numbered lines, with an optional title as line 1 (rows carry ``_pos``)."""
    body = rows.select((F.col("_pos") + (1 if title else 0)).cast("long").alias("line_no"), "line")
    if title is None:
        return body
    head = rows.sparkSession.range(1).select(F.lit(1).cast("long").alias("line_no"), F.lit(title).alias("line"))
    return head.unionByName(body)


# --- tallies -------------------------------------------------------------------


def partnership_wins(parsed: DataFrame) -> DataFrame:
    """Partnership win tallies from admitted lines: combo, wins."""
    return analyses.winning_combinations(admitted_results(parsed, "for_partnerships"))


def partnership_lines(counts: DataFrame) -> DataFrame:
    """Tallies as ``combo<TAB>wins`` report lines in combo byte order."""
    ranked = global_rank(counts, [F.col("combo").asc()], "_pos")
    return _report(ranked.select("_pos", _tab("combo", F.col("wins").cast("string")).alias("line")))


def ranking_lines(counts: DataFrame) -> DataFrame:
    """Tallies ordered by wins (most first), then combo: rank, combo, wins."""
    return analyses.ranked_combinations(counts)


# --- reports ---------------------------------------------------------------------


def top_raced_report(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Title, then ``<horse><TAB><starts>`` from the largest count down."""
    top = analyses.top_raced_horses(admitted_results(parsed, "for_starts"), k)
    rows = top.select(F.col("rank").alias("_pos"), _tab("horse", F.col("races").cast("string")).alias("line"))
    return _report(rows, TOP_RACED_TITLE)


def _smallest_first(top: DataFrame, key: str, metric: str) -> DataFrame:
    last = F.max("rank").over(Window.partitionBy())
    return top.select(
        (last - F.col("rank") + 1).alias("_pos"), _tab(key, F.col(metric).cast("string")).alias("line")
    )


def top_earning_report(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Title, then ``<horse><TAB><pesos>`` from the lowest kept rank up to 1."""
    top = analyses.top_earning_horses(admitted_results(parsed, "for_prizes"), k)
    return _report(_smallest_first(top, "horse", "earnings_clp"), TOP_EARNING_TITLE)


def prolific_sires_report(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Title, then ``<sire><TAB><offspring>`` from the lowest kept rank up to 1."""
    top = analyses.most_prolific_sires(admitted_results(parsed, "for_sires"), k)
    return _report(_smallest_first(top, "sire", "offspring"), PROLIFIC_SIRES_TITLE)


def wins_by_age_report(parsed: DataFrame) -> DataFrame:
    """Every age in byte order, a blank line, the title and the best age.

    With no wins the best-age line is an empty age and 0.
    """
    per_age = analyses.wins_by_age(admitted_results(parsed, "for_ages"))
    ranked = global_rank(per_age, [F.col("age").asc()], "_pos")
    body = ranked.select("_pos", _tab("age", F.col("wins").cast("string")).alias("line"))
    summary = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("age", F.struct(-F.col("wins"), F.col("age"))).alias("age"),
        F.max("wins").alias("wins"),
    )
    best = _tab(F.coalesce("age", F.lit("")), F.coalesce(F.col("wins"), F.lit(0)).cast("string"))
    footer = summary.select(
        F.explode(
            F.array(
                F.struct((F.col("n") + 1).alias("_pos"), F.lit("").alias("line")),
                F.struct((F.col("n") + 2).alias("_pos"), F.lit(BEST_AGE_TITLE).alias("line")),
                F.struct((F.col("n") + 3).alias("_pos"), best.alias("line")),
            )
        ).alias("r")
    ).select("r._pos", "r.line")
    return _report(body.unionByName(footer))


def _one_decimal(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.format_string("%.1f", c))


def streak_winners_report(parsed: DataFrame, min_streak: int = 3) -> DataFrame:
    """One line per horse with a run of ``min_streak`` winning dates, by name.

    ``<horse><TAB>MaxConsecutive:<m> TotalWins:<n> `` and, when the first win
    has a rating, ``Age:<a> AvgWeight:<w> MainJockey:<j> MainTrainer:<t>
    AvgRating:<r>``.
    """
    winners = analyses.consecutive_winners(admitted_results(parsed, "for_partnerships"), min_streak)
    head = F.concat(
        F.col("horse"),
        F.lit("\tMaxConsecutive:"),
        F.col("max_consecutive").cast("string"),
        F.lit(" TotalWins:"),
        F.col("total_wins").cast("string"),
        F.lit(" "),
    )
    profile = F.concat(
        F.lit("Age:"),
        F.coalesce("age", F.lit("")),
        F.lit(" AvgWeight:"),
        _one_decimal(F.col("avg_weight")),
        F.lit(" MainJockey:"),
        F.coalesce("main_jockey", F.lit("N/A")),
        F.lit(" MainTrainer:"),
        F.coalesce("main_trainer", F.lit("N/A")),
        F.lit(" AvgRating:"),
        _one_decimal(F.col("avg_rating")),
    )
    text = F.when(F.col("has_profile"), F.concat(head, profile)).otherwise(head)
    ranked = global_rank(winners.select("horse", text.alias("line")), [F.col("horse").asc()], "_pos")
    return _report(ranked.select("_pos", "line"))


REPORTS = {
    "top_raced": top_raced_report,
    "top_earning": top_earning_report,
    "prolific_sires": prolific_sires_report,
    "wins_by_age": wins_by_age_report,
    "streak_winners": streak_winners_report,
}


# --- jobs that write --------------------------------------------------------------


def run_partnership_wins(lines: DataFrame, output: str) -> DataFrame:
    """Count partnership wins in raw lines and write the tallies as text."""
    counts = partnership_wins(parsed_lines(lines))
    write_counts(counts, output)
    return counts


def run_partnership_ranking(tallies: DataFrame, output: str) -> DataFrame:
    """Rank tallies by wins and write them as one ordered text file."""
    refuse_existing(tallies.sparkSession, output)
    ranked = ranking_lines(tallies)
    write_counts(ranked, output, order="rank")
    return ranked


def run_ranking_from_lines(lines: DataFrame, tallies_out: str, ranking_out: str) -> DataFrame:
    """Raw lines to tallies on disk, then the tallies read back and ranked."""
    spark = lines.sparkSession
    refuse_existing(spark, tallies_out)
    refuse_existing(spark, ranking_out)
    run_partnership_wins(lines, tallies_out)
    return run_partnership_ranking(read_counts(spark, tallies_out), ranking_out)


def run_report(lines: DataFrame, name: str, output: str) -> DataFrame:
    """Build one named report from raw lines and write it to a new folder.

    The report is computed once into the shared folder; the text is written
    from that copy, which is also what the call returns.
    """
    refuse_existing(lines.sparkSession, output)
    shared_folder(lines.sparkSession)
    report = REPORTS[name](parsed_lines(lines)).checkpoint(eager=True)
    write_report(report, output, single_file=name != "streak_winners")
    return report


def run_all_reports(lines: DataFrame, output_root: str) -> DataFrame:
    """All six reports from one reading of the raw lines.

    The lines are parsed once into a narrow table (flags and eleven fields),
    checkpointed to the shared folder, and every report is computed from it.
    Each report goes to ``<output_root>/<report>``.
    """
    spark = lines.sparkSession
    names = ["partnership_wins", *REPORTS]
    for name in names:
        refuse_existing(spark, f"{output_root}/{name}")
    shared_folder(spark)
    parsed = parsed_lines(lines).checkpoint(eager=True)
    built = {"partnership_wins": partnership_lines(partnership_wins(parsed))}
    built.update({name: build(parsed) for name, build in REPORTS.items()})
    everything = None
    for name in names:
        tagged = built[name].select(F.lit(name).alias("report"), "line_no", "line")
        everything = tagged if everything is None else everything.unionByName(tagged)
    everything = everything.checkpoint(eager=True)
    for name in names:
        report = everything.where(F.col("report") == name).select("line_no", "line")
        single = name not in ("partnership_wins", "streak_winners")
        write_report(report, f"{output_root}/{name}", single_file=single)
    return everything
