"""What changed between two versions of a table, on rows made up for the test."""

from __future__ import annotations

from pista.plans import versions


def test_only_real_changes_are_counted(spark):
    ddl = "id long, v string"
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None), (4, None)], ddl)
    after = spark.createDataFrame([(4, None), (2, "B"), (1, "a"), (5, "e"), (4, None)], ddl)
    got = versions.changes({"x": before, "same": before}, {"x": after, "same": before.orderBy("v")}).collect()
    assert [tuple(r) for r in got] == [("x", 1, 1, 1)]
