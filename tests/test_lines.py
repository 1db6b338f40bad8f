"""Raw-line admission, tally parsing and top-k rules on invented lines."""

import pytest

from paddock.operators.ranking import rank_with_ties, top_k, top_k_distinct
from paddock.plans import ingest, jobs
from paddock.sources.counts import parse_counts
from tests.helpers import lines_table, raw_line

BASE = {
    "race_date": "2020-01-01", "race_id": "r1", "pos": "1", "horse": "Alba", "age": "3",
    "weight": "120", "jockey": "Ana", "trainer": "Tor", "prize": "£100", "rating": "80",
    "sire": "Oak",
}
FULL = raw_line(BASE)
FIELDS = FULL.split(",")

# (line, families that admit it): P partnerships, S starts, M prizes, I sires, A ages.
CASES = [
    (FULL, "PSMIA"),
    (",".join(FIELDS[:36] + [""]), "SMIA"),
    (",".join(FIELDS[:36] + [" "]), "PSMIA"),
    (",".join(FIELDS[:33]), "SMIA"),
    (",".join(FIELDS[:29]), "SMA"),
    (",".join(FIELDS[:21]), "SA"),
    (",".join(FIELDS[:20]), "S"),
    (",".join(FIELDS[:19]), ""),
    ("", ""),
]


@pytest.mark.parametrize("line,families", CASES)
def test_row_admission(spark, line, families):
    got = ingest.row_admission(lines_table(spark, [line])).first()
    flags = {"P": got.for_partnerships, "S": got.for_starts, "M": got.for_prizes,
             "I": got.for_sires, "A": got.for_ages}
    assert {k for k, v in flags.items() if v} == set(families)


def test_header_line_counts_nowhere(spark):
    # Partnerships and ages test the field left of the one they read, so the
    # header passes their width test; it still adds nothing, having no win.
    header = "race_date,race_id,region,course,off_time,race_name,race_type,race_class,pattern,"\
        "rating_band,age_band,sex_rest,distance,going,ran,pos,draw,ovr_btn,btn,horse,age,sex,"\
        "weight,headgear,race_time,dec_odds,jockey,trainer,prize,rating,rpr,ts,sire,dam,damsire,"\
        "owner,comment"
    table = lines_table(spark, [header])
    got = ingest.row_admission(table).first()
    assert tuple(got[1:]) == (True, False, False, False, True)
    parsed = jobs.parsed_lines(table)
    assert jobs.partnership_wins(parsed).count() == 0
    assert [r.line for r in jobs.wins_by_age_report(parsed).orderBy("line_no").collect()] == [
        "", "Age with most wins:", "\t0"
    ]


def test_padded_and_spelled_positions(spark):
    padded = raw_line({**BASE, "pos": "\t 1"})
    zero = raw_line({**BASE, "pos": "01"})
    shifted = raw_line({**BASE, "race_id": '"a,b"'})
    parsed = jobs.parsed_lines(lines_table(spark, [padded, zero, shifted]))
    counts = jobs.partnership_wins(parsed).collect()
    assert sorted((r.combo, r.wins) for r in counts) == [
        ("HORSE_JOCKEY:Alba - Ana", 1), ("TRAINER_JOCKEY:Tor - Ana", 1)
    ]


def test_split_counts(spark):
    lines = ["a,,", ",,,", "", "a,,\r", " "]
    got = {r.line_id: (r.n_fields, r.n_fields_kept) for r in
           ingest.split_result_lines(lines_table(spark, lines)).collect()}
    assert got == {0: (3, 1), 1: (4, 0), 2: (1, 0), 3: (3, 3), 4: (1, 1)}


def test_ingest_reasons(spark, scratch):
    lines = [FULL, "", "  \r", ",".join(FIELDS[:30]), FULL.replace(",Alba,", ",horse,")]
    accepted = ingest.ingest_result_lines(
        lines_table(spark, lines), f"{scratch}/results", f"{scratch}/quarantine"
    )
    assert [r.line_id for r in accepted.collect()] == [0]
    reasons = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert sorted((r.line_id, r.reason) for r in reasons) == [
        (1, "blank"), (2, "blank"), (3, "short"), (4, "header")
    ]
    again = ingest.ingest_result_lines(
        lines_table(spark, lines), f"{scratch}/results", f"{scratch}/quarantine"
    )
    assert [r.line_id for r in again.collect()] == [0]


def test_count_lines(spark):
    # (line, parsed wins or None when dropped)
    cases = [("a\t5", 5), ("a\t+7", 7), ("b\t-1", -1), ("c\t 5", None), ("d\t5.0", None),
             ("e\t2147483648", None), ("f\t1\t2", None), ("no tab", None), ("g\t5\r", None)]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "id long, line string")
    got = {r.id: r.wins for r in parse_counts(df).collect()}
    assert got == {i: w for i, (_, w) in enumerate(cases) if w is not None}


@pytest.fixture()
def scores(spark):
    rows = [(f"k{i:02d}", i) for i in range(1, 13)] + [("k13", 3)]
    return spark.createDataFrame(rows, "key string, score long")


def test_top_k_ties_by_key(scores):
    from pyspark.sql import functions as F

    got = top_k(scores, [F.col("score").desc(), F.col("key").asc()], 10).collect()
    assert [r.key for r in sorted(got, key=lambda r: r.rank)] == [
        "k12", "k11", "k10", "k09", "k08", "k07", "k06", "k05", "k04", "k03"
    ]


def test_top_k_distinct_keeps_greatest_key(scores):
    got = top_k_distinct(scores, "key", "score", 10).collect()
    assert [r.key for r in sorted(got, key=lambda r: r.rank)][-1] == "k13"


def test_rank_with_ties(spark):
    rows = [("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", 3), ("f", 1)]
    df = spark.createDataFrame(rows, "horse string, races long")
    got = sorted((r.horse, r.rank) for r in rank_with_ties(df, "races", 4).collect())
    assert got == [("a", 1), ("b", 1), ("c", 3), ("d", 4), ("e", 4)]
