"""Readers and writers: results tables, raw result lines, tallies and reports."""

from paddock.sources.results import RESULT_FIELDS, named_results, read_table
from paddock.sources.lines import (
    ANALYSIS_FIELDS,
    admission_flags,
    ingest_reason,
    named_fields,
    read_result_lines,
    result_record,
    split_lines,
)
from paddock.sources.counts import parse_counts, read_counts, write_counts
from paddock.sources.reports import write_report
from paddock.sources.storage import new_folder, shared_folder

__all__ = [
    "RESULT_FIELDS",
    "named_results",
    "read_table",
    "ANALYSIS_FIELDS",
    "admission_flags",
    "ingest_reason",
    "named_fields",
    "read_result_lines",
    "result_record",
    "split_lines",
    "parse_counts",
    "read_counts",
    "write_counts",
    "write_report",
    "new_folder",
    "shared_folder",
]
