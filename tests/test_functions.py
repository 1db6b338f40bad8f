"""Column functions agree with plain-Python statements of their rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.money import prize_clp, prize_currency
from paddock.functions.text import CONTROL_CHARS, clean, field_count, kept_width, leading_fields

LINE_CHARS = st.sampled_from(["a", "b", ",", ",", " ", "\t", "\r", "é", "\x00", "1"])
lines = st.lists(st.text(LINE_CHARS, max_size=30), min_size=1, max_size=40)

PRIZE_CHARS = st.sampled_from(list("0123456789..£€$-e,n/a ") + ["\t"])
prizes = st.lists(st.text(PRIZE_CHARS, max_size=12), min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_kept(line):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return len(fields)


def py_clean(text):
    return text.strip(CONTROL_CHARS)


@SETTINGS
@given(lines)
def test_widths_and_fields(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select(
        field_count("line").alias("n"),
        kept_width("line").alias("k"),
        leading_fields("line", 3).alias("head"),
        clean("line").alias("c"),
    ).collect()
    for text, row in zip(texts, got):
        assert row.n == len(text.split(","))
        assert row.k == py_kept(text)
        assert row.head == text.split(",", 3)
        assert row.c == py_clean(text)


def py_prize(text):
    kept = "".join(c for c in text if c in "0123456789.£€")
    rate = 1091.0 if "€" in kept else 1278.0
    digits = kept.replace("£", "").replace("€", "")
    number = re.match(r"[0-9]*\.?[0-9]*", digits).group(0)
    amount = 0.0 if number in ("", ".") else float(number)
    return ("EUR" if "€" in kept else "GBP"), int(amount * rate)


@SETTINGS
@given(prizes)
def test_prize_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "prize string")
    got = df.select(prize_currency("prize").alias("cur"), prize_clp("prize").alias("clp")).collect()
    for text, row in zip(texts, got):
        assert (row.cur, row.clp) == py_prize(text)


def test_null_prize_stays_null(spark):
    df = spark.createDataFrame([(None,)], "prize string")
    assert df.select(prize_clp("prize")).first()[0] is None
    assert df.select(F.coalesce(clean("prize"), F.lit("-"))).first()[0] == "-"
