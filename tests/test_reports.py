"""The one-scan reports equal the reports built one job at a time."""

import os

from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.sources.counts import read_counts


def test_all_reports_match_single_jobs(spark, data_dir, scratch):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "result_lines.parquet"))
    together = jobs.run_all_reports(lines, f"{scratch}/reports")
    parsed = jobs.parsed_lines(lines)
    for name, build in jobs.REPORTS.items():
        alone = [(r.line_no, r.line) for r in build(parsed).orderBy("line_no").collect()]
        part = together.where(F.col("report") == name).orderBy("line_no").collect()
        assert [(r.line_no, r.line) for r in part] == alone, name
        written = [r.value for r in spark.read.text(f"{scratch}/reports/{name}").collect()]
        assert written == [line for _, line in alone], name
    tallies = jobs.partnership_wins(parsed)
    part = together.where(F.col("report") == "partnership_wins").orderBy("line_no").collect()
    combos = sorted(((r.combo, r.wins) for r in tallies.collect()), key=lambda x: x[0].encode())
    assert [r.line for r in part] == [f"{c}\t{w}" for c, w in combos]
    back = read_counts(spark, f"{scratch}/reports/partnership_wins").collect()
    assert sorted((r.combo, r.wins) for r in back) == sorted(combos)
