"""Races with planted contradictions, and where their results go."""

from pyspark.sql import functions as F

from paddock.plans import audit
from tests.helpers import named, rows_of


def race(race_id, *runners, day="2020-01-01"):
    """Rows of one race from (pos, horse, jockey)."""
    return [(day, race_id, pos, horse, "3", "120", jockey, "Tim", "", "", "") for pos, horse, jockey in runners]


def test_races_by_hand(spark, scratch):
    good = race("good", ("1", "A", "a"), ("1", "B", "b"), ("3", "C", "c"), ("PU", "D", ""), ("F", "E", ""))
    rows = good + good[:2]  # loaded twice
    rows += race("gap", ("1", "A", "a"), ("2", "B", "b"), ("2", "C", "c"), ("3", "D", "d"), ("PU", "E", "e"))
    rows += race("twice", ("1", "A", "a"), ("2", "A", "b"), ("3", "C", "b"), ("4", "D", "d"), ("5", "E", "e"), ("6", "F", "f"))
    rows += race("lost", ("01", "A", "a"), ("2", "B", "b"), ("3", "C", "c"), ("4", "D", "d"), ("5", "E", "e"))
    rows += race("days", ("1", "A", "a"), ("2", "B", "b")) + race("days", ("3", "C", "c"), day="2020-01-02")
    rows += race("none", ("", "", "")) + race("", ("1", "A", "a"))
    ran = F.when(F.col("race_id") == "none", "x").otherwise("05")
    found = audit.audit_races(named(spark, rows).withColumn("ran", ran), f"{scratch}/audit")
    assert rows_of(found.collect()) == rows_of([
        ("gap", "positions", 5), ("twice", "horse_twice", 6), ("twice", "jockey_twice", 6), ("lost", "positions", 5),
        ("days", "race_fields", 3), ("days", "field_size", 3), ("none", "field_size", 1), ("none", "positions", 1),
    ])
    kept = spark.read.parquet(f"{scratch}/audit/runners")
    assert {r[0] for r in kept.where("outcome = 'accepted'").select("runner_id").collect()} == {0, 1, 2, 3, 4}
    aside = kept.where("outcome = 'quarantined'").groupBy("race_id").agg(F.first("problems"), F.count("*")).collect()
    assert {r[0]: (r[1], r[2]) for r in aside} == {
        "gap": (["positions"], 5), "twice": (["horse_twice", "jockey_twice"], 6), "lost": (["positions"], 5),
        "days": (["field_size", "race_fields"], 3), "none": (["field_size", "positions"], 1), "": (["no_race"], 1),
    }
