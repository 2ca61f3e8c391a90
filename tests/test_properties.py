"""Date parsing and text clean-up against plain-Python definitions, on generated inputs."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from trialframe.functions.dates import date_precision, parse_date
from trialframe.functions.text import clean_code, clean_text

SHAPES = [(re.compile(r"\d{4}-\d{2}-\d{2}"), "day"), (re.compile(r"\d{4}-\d{2}"), "month"), (re.compile(r"\d{4}"), "year")]


def expected_date(text):
    if text is None:
        return None, None
    trimmed = text.strip()
    for shape, precision in SHAPES:
        if shape.fullmatch(trimmed):
            parts = [int(p) for p in trimmed.split("-")] + [1, 1]
            try:
                return dt.date(parts[0], parts[1], parts[2]), precision
            except ValueError:
                return None, None
    return None, None


date_texts = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, pad, shape: pad + {"day": f"{y:04d}-{m:02d}-{d:02d}", "month": f"{y:04d}-{m:02d}", "year": f"{y:04d}"}[shape] + pad,
        st.integers(1000, 2999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " ", "\t"]),
        st.sampled_from(["day", "month", "year"]),
    ),
    st.text("0123456789-/ T:", max_size=12),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["d"], r["p"]) for r in df.select(parse_date(df.t).alias("d"), date_precision(df.t).alias("p")).collect()]
    assert got == [expected_date(t) for t in texts]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(" \t\nabcÉé ", max_size=8)), min_size=1, max_size=60))
def test_clean_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["a"], r["b"]) for r in df.select(clean_text(df.t).alias("a"), clean_code(df.t).alias("b")).collect()]
    expected = []
    for t in texts:
        stripped = None if t is None else t.strip()
        value = stripped if stripped else None
        expected.append((value, value.upper() if value is not None else None))
    assert got == expected
