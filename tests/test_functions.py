"""Scalar expressions agree with their plain-Python definitions on generated text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from animelake.functions.lists import normalize_list
from animelake.functions.text import capitalize, py_strip, title_case

# Letters with one-to-one and with special case mappings (ß, ǆ, ﬁ, ⓐ, sigma), uncased letters, digits, punctuation,
# list separators, several kinds of white space and the U+FFFF noncharacter.
ALPHABET = "aAbBkKzZéÉçÇßǆﬁⓐΣσ日本1 9-',.&_\t　\xa0\uffff"

texts = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=300)


def python_list(s):
    entries = sorted({e.strip().title() for e in s.split(",")} - {""})
    return ", ".join(entries) if entries else None


def _evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_normalize_list_matches_python(spark, values):
    assert _evaluate(spark, values, normalize_list) == [python_list(v) for v in values]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_title_strip_capitalize_match_python(spark, values):
    assert _evaluate(spark, values, title_case) == [v.title() for v in values]
    assert _evaluate(spark, values, py_strip) == [v.strip() for v in values]
    assert _evaluate(spark, values, capitalize) == [v.capitalize() for v in values]


def test_normalize_list_edges(spark):
    values = [None, "", " , ,", "action, Action ,ACTION", "sci-fi,4-koma", " slice of life ,\tdrama　"]
    assert _evaluate(spark, values, normalize_list) == [
        None,
        None,
        None,
        "Action",
        "4-Koma, Sci-Fi",
        "Drama, Slice Of Life",
    ]
