"""Command-line jobs over raw result files.

    python -m paddock.cli <job> <input> <output>

``input`` is a file or folder of comma-separated result lines (every text
file under it is read); ``output`` is a folder that must not exist yet. Jobs:

* ``partnership-wins``     wins per partnership as ``combo<TAB>wins`` lines
* ``partnership-ranking``  tally lines ranked by wins, as one ordered file
* ``top-raced-horses``     report of the ten highest distinct start counts
* ``top-earning-horses``   report of the ten best earners in pesos
* ``prolific-sires``       report of the ten sires with most offspring
* ``wins-by-age``          report of wins per age and the best age
* ``streak-winners``       report of horses with a run of three winning dates
* ``all-reports``          all six reports from one reading, one folder each

Exit status: 0 on success, 1 when the job fails (for instance because the
output folder exists), 2 on a bad command line.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from paddock.plans import jobs
from paddock.sources.counts import read_counts
from paddock.sources.lines import read_result_lines
from paddock.sources.storage import path_exists

USAGE = "usage: python -m paddock.cli <job> <input> <output>"


def _run(spark: SparkSession, job: str, source: str, output: str) -> None:
    if job == "partnership-ranking":
        jobs.run_partnership_ranking(read_counts(spark, source), output)
        return
    lines = read_result_lines(spark, source)
    if job == "partnership-wins":
        jobs.run_partnership_wins(lines, output)
    elif job == "all-reports":
        jobs.run_all_reports(lines, output).count()
    else:
        jobs.run_report(lines, REPORT_JOBS[job], output)


REPORT_JOBS = {
    "top-raced-horses": "top_raced",
    "top-earning-horses": "top_earning",
    "prolific-sires": "prolific_sires",
    "wins-by-age": "wins_by_age",
    "streak-winners": "streak_winners",
}
JOBS = ["partnership-wins", "partnership-ranking", "all-reports", *REPORT_JOBS]


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3 or args[0] not in JOBS:
        print(USAGE, file=sys.stderr)
        print("jobs: " + ", ".join(JOBS), file=sys.stderr)
        return 2
    job, source, output = args
    spark = spark or SparkSession.builder.appName(f"paddock {job}").getOrCreate()
    if path_exists(spark, output):
        print(f"output folder already exists: {output}", file=sys.stderr)
        return 1
    try:
        _run(spark, job, source, output)
    except Exception as err:
        print(f"{job} failed: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
