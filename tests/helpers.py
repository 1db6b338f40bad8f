"""Small builders for test inputs."""

import math

from paddock.sources.results import RESULT_FIELDS

# Positions of the eleven analysis fields in a raw line.
POSITIONS = {
    "race_date": 0, "race_id": 1, "pos": 15, "horse": 19, "age": 20, "weight": 22,
    "jockey": 26, "trainer": 27, "prize": 28, "rating": 29, "sire": 32,
}
NAMED = list(POSITIONS)


def named(spark, rows):
    """A named results table from tuples in ``NAMED`` order (runner_id added)."""
    data = []
    for i, row in enumerate(rows):
        values = dict(zip(NAMED, row))
        data.append(tuple([i] + [values.get(f, "") for f in RESULT_FIELDS]))
    schema = "runner_id bigint, " + ", ".join(f"{f} string" for f in RESULT_FIELDS)
    return spark.createDataFrame(data, schema)


def raw_line(values: dict, width: int = 37) -> str:
    """A raw line: each value at its position, ``x`` in every other field."""
    fields = ["x"] * width
    for name, value in values.items():
        pos = POSITIONS[name]
        if pos < width:
            fields[pos] = value
    return ",".join(fields)


def lines_table(spark, lines, file_name="f.csv"):
    data = [(i, file_name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "line_id bigint, file_name string, line string")


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple("" if v is None else str(v) for v in row)


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=_sort_key)
