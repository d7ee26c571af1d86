"""Scalar expressions: lenient parsing, exact percentages and bands."""

import datetime as dt

from pyspark.sql import functions as F

from pista.functions import (ci_key, lenient_bool, lenient_int, parse_date, parse_timestamp, percent_round,
                             ratio_at_least)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_lenient_int(spark):
    texts = ["3.9", "-3.9", "1e3", " 7 ", "nan", "inf", "abc", "1d", " 12.0 ", "NA", "1_000", "0x1p3",
             "9223372036854775807", "9223372036854775808", None, "\t5\n", "#N/D", "-", "3.99999999999999999"]
    want = [3, -3, 1000, 7, None, None, None, None, 12, None, None, None,
            9223372036854775807, None, None, 5, None, None, 3]
    assert _one_col(spark, texts, lenient_int) == want


def test_lenient_bool(spark):
    texts = ["Sí", " T ", "no", "0", "2", "si", "yes", "FALSE", "quizá", "y", None, "TRUE"]
    want = [True, True, False, False, None, True, True, False, None, True, None, True]
    assert _one_col(spark, texts, lenient_bool) == want


def test_dates_and_times(spark):
    assert _one_col(spark, ["2024-02-30", "2024-02-29", "2024-2-3", None], parse_date) == \
        [None, dt.date(2024, 2, 29), None, None]
    assert _one_col(spark, ["2024-02-03 10:11:12", "2024-02-30 10:00:00", "2024-02-03 24:00:00",
                            "2024-02-03T10:11:12"], parse_timestamp) == \
        [dt.datetime(2024, 2, 3, 10, 11, 12), None, None, None]


def test_percentages_and_bands(spark):
    # tickets, capacity -> percentage, at least 0.9, at least 0.7
    cases = [(0, 100, "0.00", False, False), (23, 160, "14.38", False, False), (50, 100, "50.00", False, False),
             (70, 100, "70.00", False, True), (90, 100, "90.00", True, True), (110, 100, "110.00", True, True),
             (3, 0, None, False, False), (1, 3, "33.33", False, False), (2, 3, "66.67", False, False)]
    df = spark.createDataFrame([(n, d) for n, d, *_ in cases], "n bigint, d int")
    rows = df.select(percent_round("n", "d").cast("string"), ratio_at_least("n", "d", 9, 10),
                     ratio_at_least("n", "d", 7, 10)).collect()
    assert [tuple(r) for r in rows] == [(p, a, b) for _, _, p, a, b in cases]
    zero = df.select(percent_round("n", "d", zero_when_undefined=True).cast("string")).collect()
    assert zero[-3][0] == "0.00"


def test_collated_key(spark):
    df = spark.createDataFrame([("AB12CD",), ("ab12cd ",), ("Áb12cd",), ("AB12CE",)], "s string")
    groups = df.groupBy(ci_key("s").alias("k")).count().collect()
    assert sorted(r["count"] for r in groups) == [1, 3]
