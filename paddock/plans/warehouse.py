"""Analyses over a folder of Parquet tables, one ``<name>.parquet`` per table.

Each function takes a session and the folder and returns a lazy DataFrame.
The tables used are ``runners`` (named results), ``result_lines`` (raw lines
with ``line_id`` and ``file_name``) and ``tally_lines`` (partnership tallies).
Jobs that write place their outputs in new folders under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.partnerships import partnership_keys as partnership_key_rows
from paddock.operators.partnerships import winners
from paddock.plans import (
    approx, audit, comparisons, form, identity, ingest, jobs, merit, models, network, pedigree, quality, ratings, results, stats,
)
from paddock.sources.counts import parse_counts, read_counts, write_counts
from paddock.sources.results import named_results
from paddock.sources.storage import new_folder
from paddock.streaming import feed


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def runners(spark: SparkSession, folder: str) -> DataFrame:
    """The runners table, trimmed, missing values as empty strings."""
    return named_results(table(spark, folder, "runners"))


def result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw result lines table (line_id, file_name, line)."""
    return table(spark, folder, "result_lines")


def tally_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The partnership tally lines table (tally_id, file_name, line)."""
    return table(spark, folder, "tally_lines")


# --- core analyses over runners ------------------------------------------------------


def winning_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Wins per horse-jockey and trainer-jockey partnership (combo, wins)."""
    return results.winning_combinations(runners(spark, folder))


def ranked_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """All partnership win counts in one total order, most wins first, with rank."""
    return results.ranked_combinations(results.winning_combinations(runners(spark, folder)))


def top_raced_horses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest distinct start counts, each with its greatest horse name."""
    return results.top_raced_horses(runners(spark, folder))


def top_earning_horses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten horses with the most prize money, converted to Chilean pesos."""
    return results.top_earning_horses(runners(spark, folder))


def most_prolific_sires(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sires with the most distinct offspring names."""
    return results.most_prolific_sires(runners(spark, folder))


def wins_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Wins per horse age, ages compared as text."""
    return results.wins_by_age(runners(spark, folder))


def most_winning_age(spark: SparkSession, folder: str) -> DataFrame:
    """The age with the most wins (ties to the smallest age text)."""
    return results.most_winning_age(runners(spark, folder))


def consecutive_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Horses with a run of three winning dates, with a profile of all their wins."""
    return results.consecutive_winners(runners(spark, folder))


def longest_win_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Every winning horse's total wins and longest run of winning dates."""
    return results.longest_win_streak(runners(spark, folder))


def streaks_broken_by_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Horses with three straight winning starts, any other start ending a run."""
    return results.streaks_broken_by_losses(runners(spark, folder))


def winning_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Winning rows with the fields later steps use, empty values as NULL."""
    won = winners(runners(spark, folder))
    cols = ["race_date", "race_id", "horse", "age", "jockey", "trainer"]
    return won.select("runner_id", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])


def partnership_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every win's zero, one or two partnership keys (runner_id, combo)."""
    return partnership_key_rows(winners(runners(spark, folder)), keep=["runner_id"])


def prize_in_clp(spark: SparkSession, folder: str) -> DataFrame:
    """Each paid row's currency and whole pesos."""
    return results.paid_runs(runners(spark, folder)).select("runner_id", "currency", "prize_clp")


# --- statistics over runners -----------------------------------------------------------


def distinct_winners_per_jockey(spark: SparkSession, folder: str) -> DataFrame:
    """Per jockey: wins and how many different horses won them."""
    return stats.distinct_winners_per_jockey(runners(spark, folder))


def partnership_wins_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Partnership wins split by year."""
    return stats.partnership_wins_per_year(runners(spark, folder))


def jockey_strike_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, wins and win share of every jockey."""
    return stats.jockey_strike_rates(runners(spark, folder))


def trainer_strike_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Runners, wins and win share of every trainer."""
    return stats.trainer_strike_rates(runners(spark, folder))


def partnership_strike_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rides, wins and win share of every partnership."""
    return stats.partnership_strike_rates(runners(spark, folder))


def earnings_by_sire(spark: SparkSession, folder: str) -> DataFrame:
    """Pesos won by each sire's offspring, with paid runs and earners."""
    return stats.earnings_by_sire(runners(spark, folder))


def earnings_by_jockey(spark: SparkSession, folder: str) -> DataFrame:
    """Pesos earned by the horses each jockey rode, with paid runs."""
    return stats.earnings_by_jockey(runners(spark, folder))


def winning_offspring_per_sire(spark: SparkSession, folder: str) -> DataFrame:
    """Per sire: distinct offspring, distinct winners and their share."""
    return stats.winning_offspring_per_sire(runners(spark, folder))


def horse_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per horse: starts, wins, pesos, first and last date, longest run."""
    return stats.horse_career_summary(runners(spark, folder))


def wins_by_age_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Wins per (year, age text)."""
    return stats.wins_by_age_per_year(runners(spark, folder))


def cumulative_earnings_by_horse(spark: SparkSession, folder: str) -> DataFrame:
    """Each horse's running total of pesos, race by race."""
    return stats.cumulative_earnings_by_horse(runners(spark, folder))


def top_earners_per_sire(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-earning offspring of every sire."""
    return stats.top_earners_per_sire(runners(spark, folder))


def most_raced_horse_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The horse or horses with the most starts in each year."""
    return stats.most_raced_horse_per_year(runners(spark, folder))


def top_raced_horses_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Horses ranked by starts, keeping all ties within the top ten."""
    return stats.top_raced_horses_with_ties(runners(spark, folder))


def age_win_share(spark: SparkSession, folder: str) -> DataFrame:
    """Starts, wins and win share at each age."""
    return stats.age_win_share(runners(spark, folder))


def modal_partners_of_streak_winners(spark: SparkSession, folder: str) -> DataFrame:
    """For the streak winners, the jockey and trainer on most of their wins."""
    named = runners(spark, folder)
    return stats.modal_partners(named, results.consecutive_winners(named))


def last_run_before_each_race(spark: SparkSession, folder: str) -> DataFrame:
    """Every start with the horse's last earlier run."""
    return form.last_run_before_each_race(runners(spark, folder))


def career_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long careers last that began on the flat or over jumps."""
    return form.career_survival(runners(spark, folder))


def horse_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """The identity of the horse on every row, across spellings and namesakes."""
    return identity.horse_identities(runners(spark, folder))


def inbreeding_by_pedigree(spark: SparkSession, folder: str) -> DataFrame:
    """How inbred every horse is, from all recorded ancestors."""
    return pedigree.inbreeding(runners(spark, folder))


# --- data quality ------------------------------------------------------------------------


def duplicate_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines occurring more than once, with copies, first id and files."""
    return quality.duplicate_result_lines(result_lines(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per file and ingest outcome (blank, header, short, accepted)."""
    return quality.quarantine_summary(result_lines(spark, folder))


def prize_parse_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and pesos per prize outcome (EUR, GBP, unreadable)."""
    return quality.prize_parse_outcomes(runners(spark, folder))


def jockeys_booked_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Jockeys recorded in two races at the same time."""
    return form.jockeys_booked_twice(runners(spark, folder))


def horses_under_several_sires(spark: SparkSession, folder: str) -> DataFrame:
    """Horse names recorded under two or more sires."""
    return quality.horses_under_several_sires(runners(spark, folder))


def same_day_double_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Horse and date pairs with more than one win."""
    return quality.same_day_double_winners(runners(spark, folder))


def wins_per_race_date(spark: SparkSession, folder: str) -> DataFrame:
    """Winning rows and distinct races per race date."""
    return quality.wins_per_race_date(runners(spark, folder))


def horse_name_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Horse names that differ only in letter case."""
    return quality.horse_name_case_variants(runners(spark, folder))


def runners_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated runners, written to a new table and read back."""
    out = new_folder(spark, "runners_dedup")
    quality.runners_dedup(table(spark, folder, "runners")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# --- raw lines ----------------------------------------------------------------------------


def split_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line's fields and both field counts."""
    return ingest.split_result_lines(result_lines(spark, folder))


def row_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Which analysis families admit each raw line."""
    return ingest.row_admission(result_lines(spark, folder))


def named_result_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven analysis fields of every raw line, trimmed."""
    return ingest.named_result_fields(result_lines(spark, folder))


def result_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines as a named table; rejected ones go to a quarantine table."""
    root = new_folder(spark, "result_lines_ingest")
    return ingest.ingest_result_lines(
        result_lines(spark, folder), f"{root}/results", f"{root}/quarantine"
    )


# --- tallies ------------------------------------------------------------------------------


def read_partnership_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tally lines parsed into combo and wins; invalid counts dropped."""
    return parse_counts(tally_lines(spark, folder)).select("tally_id", "combo", "wins")


def write_partnership_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Partnership counts written as tab-separated text and read back."""
    out = new_folder(spark, "partnership_counts")
    write_counts(results.winning_combinations(runners(spark, folder)), out)
    return read_counts(spark, out)


# --- raw-file jobs ------------------------------------------------------------------------


def partnership_wins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partnership tallies from raw lines, also written as text."""
    out = new_folder(spark, "partnership_wins")
    return jobs.run_partnership_wins(result_lines(spark, folder), out)


def partnership_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tally lines ranked by wins and written as one ordered file."""
    out = new_folder(spark, "partnership_ranking")
    tallies = parse_counts(tally_lines(spark, folder)).select("combo", "wins")
    return jobs.run_partnership_ranking(tallies, out)


def partnership_ranking_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to tallies on disk, read back and ranked into one file."""
    root = new_folder(spark, "partnership_ranking_from_lines")
    return jobs.run_ranking_from_lines(
        result_lines(spark, folder), f"{root}/tallies", f"{root}/ranking"
    )


def _report_job(spark: SparkSession, folder: str, name: str) -> DataFrame:
    out = new_folder(spark, name)
    return jobs.run_report(result_lines(spark, folder), name, out)


def top_raced_horses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most-raced report from raw lines, written as text."""
    return _report_job(spark, folder, "top_raced")


def top_earning_horses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The top-earners report from raw lines, written as text."""
    return _report_job(spark, folder, "top_earning")


def prolific_sires_job(spark: SparkSession, folder: str) -> DataFrame:
    """The prolific-sires report from raw lines, written as text."""
    return _report_job(spark, folder, "prolific_sires")


def wins_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wins-by-age report from raw lines, written as text."""
    return _report_job(spark, folder, "wins_by_age")


def streak_winners_job(spark: SparkSession, folder: str) -> DataFrame:
    """The streak-winners report from raw lines, written as text."""
    return _report_job(spark, folder, "streak_winners")


def all_reports_one_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All six raw-line reports from one reading, each written to its folder."""
    return jobs.run_all_reports(result_lines(spark, folder), new_folder(spark, "reports"))


# --- live feed ----------------------------------------------------------------------------


def _feed(folder: str) -> str:
    return f"{folder.rstrip('/')}/result_feed.parquet"


def feed_partnership_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Running partnership wins over the live feed."""
    return feed.run_partnership_wins(spark, _feed(folder), new_folder(spark, "feed_partnership_wins"))


def feed_wins_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Running wins per age over the live feed."""
    return feed.run_wins_by_age(spark, _feed(folder), new_folder(spark, "feed_wins_by_age"))


def feed_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of every distinct feed line."""
    return feed.run_dedup_lines(spark, _feed(folder), new_folder(spark, "feed_dedup_lines"))


def feed_ingest_named(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted feed deliveries as a named table (rejects quarantined)."""
    return feed.run_ingest(spark, _feed(folder), new_folder(spark, "feed_ingest_named"))


def feed_results_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered result per (race, horse)."""
    return feed.run_results_upsert(spark, _feed(folder), new_folder(spark, "feed_results_upsert"))


def feed_streak_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Horses whose feed wins form a run of three winning dates."""
    return feed.run_streak_watch(spark, _feed(folder), new_folder(spark, "feed_streak_watch"))


def feed_top_earning_horses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best feed earners in pesos, kept current."""
    return feed.run_top_earning_horses(spark, _feed(folder), new_folder(spark, "feed_top_earning_horses"))


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from race date to arrival for every feed delivery."""
    return feed.run_arrival_lag(spark, _feed(folder), new_folder(spark, "feed_arrival_lag"))


def feed_wins_per_race_day(spark: SparkSession, folder: str) -> DataFrame:
    """Feed wins per race date, and how many arrived late."""
    return feed.run_wins_per_race_day(spark, _feed(folder), new_folder(spark, "feed_wins_per_race_day"))


def feed_late_results_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late winning lines per arrival day and the running totals they changed."""
    return feed.run_late_results(spark, _feed(folder), new_folder(spark, "feed_late_results"))


def feed_race_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Which feed races have all their runners in, and since when."""
    return feed.run_race_completeness(spark, _feed(folder), new_folder(spark, "feed_race_completeness"))


def feed_windowed_wins_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Feed wins per arrival hour, each hour closed by a watermark."""
    return feed.run_windowed_wins(spark, _feed(folder), new_folder(spark, "feed_windowed_wins"))


# --- approximate answers -------------------------------------------------------------------


def approx_offspring_per_sire(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct offspring per sire (HyperLogLog)."""
    return approx.approx_offspring_per_sire(runners(spark, folder))


def approx_distinct_horses_per_jockey(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct horses per jockey (HyperLogLog)."""
    return approx.approx_distinct_horses_per_jockey(runners(spark, folder))


def approx_career_earnings_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of career pesos (sketch)."""
    return approx.approx_career_earnings_quantiles(runners(spark, folder))


def approx_top_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty biggest partnerships by wins, from a heavy-hitter summary."""
    return approx.approx_top_partnerships(runners(spark, folder))


# --- networks, ratings and models -----------------------------------------------------------


def partnership_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of horses, jockeys and trainers joined by winning partnerships."""
    return network.partnership_components(runners(spark, folder))


def paired_comparison_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Plackett-Luce strength rating of every horse from finishing orders."""
    return ratings.plackett_luce_ratings(runners(spark, folder))


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each runner's fitted chance of winning, with a held-out split."""
    return models.win_probability_model(runners(spark, folder))


def finishing_position_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted finishing order in every race, with a held-out split."""
    return models.finishing_position_model(runners(spark, folder))


# --- further analyses ----------------------------------------------------------------------


def draw_bias_by_course(spark: SparkSession, folder: str) -> DataFrame:
    """Win share per course and stall draw in Flat races."""
    return stats.draw_bias_by_course(runners(spark, folder))


def favourite_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often the shortest-priced runner wins, per race type."""
    return stats.favourite_win_rates(runners(spark, folder))


def jockey_recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Starts and wins of each jockey in the year before every day they rode."""
    return stats.jockey_recent_form(runners(spark, folder))


def course_going_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often favourites and top-rated runners win, by course and going."""
    return stats.course_going_win_rates(runners(spark, folder))


def partnership_wins_vs_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Partnership wins next to those the betting market expected."""
    return comparisons.partnership_wins_vs_expected(runners(spark, folder))


def partnership_tally_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored partnership tallies compared with a recount of the raw lines."""
    return comparisons.partnership_tally_audit(tally_lines(spark, folder), result_lines(spark, folder))


def prize_concentration_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly each year's prize money is spread over names."""
    return comparisons.prize_concentration_by_season(runners(spark, folder))


def unbeaten_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's horses that no other beats in wins, prize money and youth at once."""
    return merit.unbeaten_profiles(runners(spark, folder))


def speed_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Every run rated by the clock, allowing for course, distance and ground."""
    return merit.speed_figures(runners(spark, folder))


def race_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of every race; its results are written as accepted or quarantined."""
    return audit.audit_races(runners(spark, folder), new_folder(spark, "race_audit"))


def results_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cube of participation, wins and prizes, written as a table for charts."""
    out = new_folder(spark, "results_cube")
    comparisons.results_cube(runners(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def repaired_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines as a typed table, quoted commas repaired and repeats dropped."""
    root = new_folder(spark, "repaired_results")
    return ingest.repair_result_lines(result_lines(spark, folder), f"{root}/results", f"{root}/quarantine")
