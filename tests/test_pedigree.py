"""Inbreeding on hand-made and random pedigrees."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from paddock.operators.graph import links_in_cycles
from paddock.plans.pedigree import inbreeding


def table(spark, rows):
    return spark.createDataFrame(rows, "horse string, sire string, dam string, damsire string")


def test_known_matings(spark):
    rows = [
        # Invented horses: half siblings, full siblings, and father with daughter.
        ("a", "S", "d1", ""), ("b", "S", "d2", ""), ("half", "a", "b", ""),
        ("c", "S", "d1", ""), ("full", "a", "c", ""), ("back", "S", "c", ""), ("again", "full", "back", ""),
        ("lone", "", "", ""), ("", "S", "d1", "x"),
    ]
    got = {r["horse"]: r["inbreeding"] for r in inbreeding(table(spark, rows)).collect()}
    assert got == pytest.approx({
        "a": 0, "b": 0, "c": 0, "half": 1 / 8, "full": 1 / 4, "back": 1 / 4, "lone": 0,
        "again": (1 / 4 + 3 / 8) / 2,  # kinships of full with S and with c
    })


def by_definition(rows):
    """Inbreeding by the recursive definition of kinship."""
    said = defaultdict(Counter)
    for horse, sire, dam, damsire in rows:
        for role, child, parent in ((0, horse, sire), (1, horse, dam), (0, dam, damsire)):
            if child and parent:
                said[child, role][parent] += 1
    stated = {key: min(own, key=lambda p: (-own[p], p)) for key, own in said.items()}

    def ancestors(links, name):
        found, open_ = set(), [name]
        while open_:
            child = open_.pop()
            new = {links[child, r] for r in (0, 1) if (child, r) in links} - found
            found |= new
            open_ += new
        return found

    links = {(c, r): p for (c, r), p in stated.items() if p != c and c not in ancestors(stated, p)}
    above = cache(lambda name: frozenset(ancestors(links, name)))

    @cache
    def kinship(a, b):
        if a is None or b is None:
            return 0
        if a == b:
            return (1 + kinship(links.get((a, 0)), links.get((a, 1)))) / 2
        if b in above(a):
            a, b = b, a
        return (kinship(a, links.get((b, 0))) + kinship(a, links.get((b, 1)))) / 2

    return {h: (links.get((h, 0)), links.get((h, 1)), kinship(links.get((h, 0)), links.get((h, 1)))) for h, *_ in rows if h}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_pedigrees_with_namesakes(spark, seed):
    rng = random.Random(seed)
    name = lambda most: rng.choice(["", *"xyz"]) if rng.random() < 0.1 else f"n{rng.randrange(max(1, most)):02}"
    rows = [(f"n{i:02}", name(i), name(i), name(i)) for i in range(60)]
    rows += [(f"n{rng.randrange(9):02}", name(60), name(9), "")] * 2  # an ancestor descends from its own line
    want = by_definition(rows)
    got = {r["horse"]: (r["sire"], r["dam"], r["inbreeding"]) for r in inbreeding(table(spark, rows)).collect()}
    assert {h: v[:2] for h, v in got.items()} == {h: v[:2] for h, v in want.items()}
    assert {h: v[2] for h, v in got.items()} == pytest.approx({h: v[2] for h, v in want.items()})
    assert max(v[2] for v in got.values()) > 0.1


def test_links_in_cycles(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "d"), ("f", "a"), ("g", "g"), ("e", "h")]
    found = links_in_cycles(spark.createDataFrame(links, "child string, parent string")).collect()
    assert {tuple(r) for r in found} == {("a", "b"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", "d"), ("g", "g")}
