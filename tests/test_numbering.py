"""Consecutive numbering and running counters against a brute-force numbering."""

import pytest
from pyspark.sql import functions as F

from pista.functions import ci_key
from pista.operators.keys import exists_in, first_marks, text_keys
from pista.operators.numbering import consecutive_ids, running_count


def test_running_count_matches_brute_force(spark):
    rows = [(o, o % 3 != 0) for o in range(1, 200)]
    df = spark.createDataFrame(rows, "ord bigint, ok boolean").repartition(7)
    for bucket in (1, 5, 64, 1 << 18):
        got = {r.ord: r.n for r in running_count(df, F.col("ok"), ["ord"], "n", bucket).collect()}
        total, want = 0, {}
        for o, ok in rows:
            total += ok
            want[o] = total
        assert got == want


def test_ids_in_file_order_across_files(spark):
    rows = [(f, i, (i * 7 + len(f)) % 4 != 0) for f in ("b.csv", "a.csv", "c.csv") for i in range(1, 40)]
    df = spark.createDataFrame(rows, "archivo string, fila bigint, ok boolean").repartition(5)
    got = {(r.archivo, r.fila): r.nid for r in
           consecutive_ids(df, F.col("ok"), ["archivo", "fila"], 100, "nid", bucket_size=6).collect()}
    want, nxt = {}, 100
    for f, i, ok in sorted(rows):
        if ok:
            nxt += 1
            want[(f, i)] = nxt
        else:
            want[(f, i)] = None
    assert got == want


def test_first_marks_with_a_hot_key(spark):
    # One key holds most rows, as a skewed feed would.
    rows = [("x.csv", i, "HOT" if i % 10 else f"K{i}") for i in range(1, 300)]
    df = spark.createDataFrame(rows, "archivo string, fila bigint, k string")
    marked = first_marks(df, F.col("k"), ["archivo", "fila"]).filter("_first").collect()
    assert sorted((r.k, r.fila) for r in marked)[0] == ("HOT", 1)
    assert len(marked) == 1 + len([i for i in range(1, 300) if i % 10 == 0])


def test_exists_in(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (5,)], "v bigint")
    parent = spark.createDataFrame([(1,), (1,), (5,), (9,)], "id bigint")
    got = {r.v: r._has_v for r in exists_in(df, "v", parent).collect()}
    assert got == {1: True, 2: False, None: False, 5: True}


@pytest.mark.parametrize("texts", [
    ["ab1", "AB1 ", "\u00e1b1", "a\u0301b1", "ab2", "", "  ", None],
    # Also texts that only the collation can tell to be equal.
    ["stra\u00dfe", "STRASSE", "\u00df", "ss ", "\uff11\uff12", "12", "\u65e5\u672c", "\u65e5\u672c ", "\u00d8", "o", "a\tb", "ab", None],
])
def test_text_keys_are_equal_where_the_collation_says_so(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    keyed = text_keys(df)(df, "t", "k")
    assert keyed.filter("t is null or k is null").collect() == [(None, None)]
    pairs = keyed.crossJoin(keyed.toDF("t2", "k2"))
    assert pairs.filter((F.col("k") == F.col("k2")) != (ci_key("t") == ci_key("t2"))).isEmpty()
