"""Typing expressions against a plain statement of the rules, on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.functions.parsing import parse_double, parse_flag, parse_int32, split_genres

ALPHABET = "0123456789+-. eE,NaIfx\t١"
WS = " \t\n\x0b\f\r"


def int32_rule(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def double_rule(s):
    pattern = r"[ \t\n\x0b\f\r]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)[ \t\n\x0b\f\r]*"
    if s is None or not re.fullmatch(pattern, s):
        return None
    return float(s.strip(WS))


def genres_rule(s):
    if s is None:
        return []
    t = re.sub(r",+$", "", s)
    return [] if t == "" else t.split(",")


def flag_rule(s):
    return None if s is None else s != "0"


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12),
                           st.from_regex(r"[+-]?[0-9]{1,11}", fullmatch=True),
                           st.from_regex(r" ?[+-]?[0-9]{0,3}\.?[0-9]{0,2}([eE][+-]?[0-9]{1,3})? ?",
                                         fullmatch=True)),
                 min_size=1, max_size=40)


def _same_double(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


@settings(max_examples=15, deadline=None)
@given(values=texts)
def test_typing_matches_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", parse_int32("s").alias("i"), parse_double("s").alias("d"),
                     split_genres("s").alias("g"), parse_flag("s").alias("f")).collect()
    for r in rows:
        assert r.i == int32_rule(r.s), r
        assert _same_double(r.d, double_rule(r.s)), r
        assert r.g == genres_rule(r.s), r
        assert r.f == flag_rule(r.s), r
