"""Plain-text reports: numbered lines written in order to a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.sources.storage import refuse_existing


def write_report(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``report(line_no, line)`` as text, ordered by ``line_no``.

    Short reports go to one file. Long ones may keep several part files, which
    a range-partitioned sort leaves in line order by file name.
    """
    refuse_existing(report.sparkSession, path)
    if single_file:
        out = report.repartition(1).sortWithinPartitions("line_no")
    else:
        out = report.orderBy("line_no")
    out.select("line").write.mode("errorifexists").text(path)
