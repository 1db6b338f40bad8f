"""Horse identities on invented careers: spellings join, namesakes stay apart."""

import random
from collections import defaultdict

import pytest

from paddock.plans.identity import horse_identities
from paddock.sources.results import RESULT_FIELDS

FIELDS = ["race_date", "horse", "age", "sire", "dam", "damsire"]


def runners(spark, rows):
    data = [tuple([i] + [dict(zip(FIELDS, row)).get(f, "") for f in RESULT_FIELDS]) for i, (_, *row) in enumerate(rows)]
    return spark.createDataFrame(data, "runner_id bigint, " + ", ".join(f"{f} string" for f in RESULT_FIELDS))


def careers():
    """(true horse, race_date, horse, age, sire, dam, damsire) for 150 invented horses with odd rows."""
    rng = random.Random(6)
    name = lambda: "".join(rng.choice(["Bel", "Dor", "Kan", "Mir", "Tol", "Var", "Zel"]) + rng.choice("aeiou") for _ in range(4))
    sires = [name() for _ in range(8)]
    rows = []
    for horse in range(150):
        own, dam, born = name() + " " + name(), name(), rng.randint(2008, 2016)
        sire, damsire = rng.choice(sires), rng.choice(sires)
        if horse in (1, 2):  # namesakes of horse 0 with other dams
            own = rows[0][2]
        if horse == 0:
            first = own
        for start in range(8):
            year = born + 2 + start // 3
            written, age, said = own, year - born, [sire, dam, damsire]
            if start == 1:
                written = written.upper()
            if start == 2:
                written += " (IRE)"
            if start == 3:
                written = written.replace("a", "á", 1)
            if start == 4:
                written = written[:3] + written[4:]  # a letter is missing
            if start == 5:
                said[0] = rng.choice(sires)  # perhaps the wrong sire
            if start == 6 and horse > 2:
                said = ["", "", ""]
            if start == 7:
                age += 1
            rows.append((horse, f"{year}-05-0{start + 1}", written, str(age), *said))
    rows.append((None, "2015-01-01", first, "", "", "", ""))  # fits three namesakes
    rows += [(-1, "2015-01-01", "Lone Star", "", "", "", "")] * 2
    return rows


@pytest.fixture(scope="module")
def found(spark):
    rows = careers()
    return rows, {r["runner_id"]: r for r in horse_identities(runners(spark, rows + [(0, "2015-01-01", "", "3", "", "x", "")])).collect()}


def test_every_horse_is_one_identity(found):
    rows, ids = found
    assert len(ids) == len(rows)
    of = defaultdict(set)
    for i, row in enumerate(rows):
        of[row[0]].add(ids[i]["horse_id"])
    assert all(len(own) == 1 for own in of.values())
    assert len(set().union(*of.values())) == len(of)


def test_identities_are_named_by_first_row_and_usual_spelling(found):
    rows, ids = found
    for i, row in enumerate(rows):
        first = min(j for j, other in enumerate(rows) if other[0] == row[0])
        assert ids[i]["horse_id"] == first
        if row[0] is not None and row[0] > 2:
            assert ids[i]["horse_name"] == rows[first][2]


def test_nothing_to_identify(spark):
    assert horse_identities(runners(spark, [(0, "2015-01-01", "", "3", "", "", "")])).count() == 0
