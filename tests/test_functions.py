"""Column functions: date and number coercion, rounding and captions."""

from __future__ import annotations

import datetime as dt

from casepanel.functions.dates import parse_report_date, parse_report_ts
from casepanel.functions.numbers import coerce_count, parse_measure, percent_1dp
from casepanel.functions.text import coerce_label, format_count, short_number


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_date_rule(spark):
    cases = {
        "2022-3-1": dt.date(2022, 3, 1),
        "2022/03/31": dt.date(2022, 3, 31),
        "2022/3/31": dt.date(2022, 3, 31),
        "2022-05-23 00:00:00": dt.date(2022, 5, 23),
        "2022-5-3 8:5:9": dt.date(2022, 5, 3),
        "2022-02-30": None,
        "44651": None,
        " 2022-03-31": None,
        "2022-03-31 ": None,
        "31/3/2022": None,
        "2022-05-23 24:00:00": None,
        "2022-05-23 23:59:60": None,
        "2022/05/23 10:00:00": None,
        "": None,
        None: None,
        "TBC": None,
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.d for r in df.select("v", parse_report_date("v").alias("d")).collect()}
    assert got == cases


def test_instant_keeps_time(spark):
    r = one_col(spark, ["2022-5-3 8:5:9"]).select(parse_report_ts("v").alias("t")).first()
    assert r.t == dt.datetime(2022, 5, 3, 8, 5, 9)


def test_count_rule(spark):
    cases = {
        "2.9": 2,
        "-1.7": -1,
        "1e1": 10,
        " 12 ": 12,
        "12.0": 12,
        "1,234": 0,
        "12d": 0,
        "N/A": 0,
        "-": 0,
        "Infinity": 0,
        "NaN": 0,
        "9223372036854775808": 0,
        "9223372036854775807": 9223372036854775807,
        "1e19": 0,
        ".5": 0,
        "+3": 3,
        "": 0,
        None: 0,
    }
    df = one_col(spark, list(cases))
    got = {r.v: r.n for r in df.select("v", coerce_count("v").alias("n")).collect()}
    assert got == cases


def test_measure_keeps_fraction(spark):
    got = [r.m for r in one_col(spark, ["2.5", " 1e1", "1,234", "x"]).select(parse_measure("v").alias("m")).collect()]
    assert got == [2.5, 10.0, None, None]


def test_percent_rounds_like_decimal_printing(spark):
    pairs = [(1, 16, 6.2), (5, 16, 31.2), (1, 2000, 0.1), (3, 2000, 0.1), (2, 3, 66.7), (0, 0, 0.0), (2, 5, 40.0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a long, b long")
    got = [r.p for r in df.select(percent_1dp("a", "b").alias("p")).collect()]
    assert got == [p for _, _, p in pairs]


def test_labels_and_captions(spark):
    df = one_col(spark, ["low", "", None, " low"])
    assert [r.l for r in df.select(coerce_label("v").alias("l")).collect()] == ["low", "nan", "nan", " low"]
    nums = spark.createDataFrame([(12345,), (-1234,), (0,), (None,)], "n long")
    assert [r.f for r in nums.select(format_count("n").alias("f")).collect()] == ["12,345", "-1,234", "0", "—"]
    pct = spark.createDataFrame([(40.0,), (66.7,)], "p double")
    assert [r.s for r in pct.select(short_number("p").alias("s")).collect()] == ["40", "66.7"]


def test_percent_matches_correct_rounding_on_many_pairs(spark):
    import random

    rng = random.Random(7)
    pairs = [(p, t) for t in (rng.randint(1, 5000) for _ in range(3000)) for p in [rng.randint(0, t)]]
    pairs += [(1, 16), (5, 16), (1, 2000), (3, 2000), (1, 8), (3, 8), (1, 80), (7, 80)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.p for r in df.select(percent_1dp("a", "b").alias("p")).collect()]
    assert got == [round(100.0 * a / b, 1) for a, b in pairs]
