"""Plans of the graph steps: what the driver has to hold stays small."""

import re

from paddock.operators.graph import connected_components, join_unique
from paddock.sources.storage import stored


def explained(df, capsys, mode):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    # A chain needs several rounds; estimates carried through them would get ever more digits.
    chain = spark.range(300).selectExpr("id * 7919 % 300 AS src", "(id + 1) * 7919 % 300 AS dst")
    found = connected_components(chain)
    assert found.select("component", "size").distinct().collect() == [(0, 300)]
    units = set(re.findall(r"sizeInBytes=\S+ (\S+?)[,)]", explained(found, capsys, "cost")))
    assert units and units <= {"B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB"}


def test_repeated_and_stored_tables_are_not_broadcast(spark, capsys):
    unique = spark.range(50).selectExpr("id AS k", "id * 2 AS v")
    rows = spark.range(200).selectExpr("id % 50 AS k", "id")
    for joined in (join_unique(rows, unique, "k"), rows.join(stored(unique), "k")):
        assert "BroadcastHashJoin" not in explained(joined, capsys, "simple")
        assert {(r["k"], r["id"], r["v"]) for r in joined.collect()} == {(i % 50, i, i % 50 * 2) for i in range(200)}
