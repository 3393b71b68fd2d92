import pytest

from animelake.operators.guards import coerce_text, drop_missing
from animelake.schemas import struct_of


def test_drop_missing_treats_marker_as_missing(spark):
    df = spark.createDataFrame([(1, "a"), (2, ""), (3, "\\N"), (None, "b"), (5, None)], "y int, s string")
    assert [r.y for r in drop_missing(df, not_null=["y"], not_empty=["s"]).collect()] == [1]


def test_coerce_text_nulls_blank_and_nan_but_keeps_zero(spark):
    df = spark.createDataFrame([("1", "0", "true", "8.5"), ("", "nan", "false", "NaN"), ("x", " 7 ", None, "")], "a string, b string, c string, d string")
    out = [tuple(r) for r in coerce_text(df, struct_of("a BIGINT, b INT, c BOOLEAN, d DOUBLE")).collect()]
    assert out == [(1, 0, True, 8.5), (None, None, False, None), (None, 7, None, None)]


def test_strict_coercion_takes_whole_numbers_with_a_fraction_of_zero_only(spark):
    schema = struct_of("a INT, b BOOLEAN")
    good = spark.createDataFrame([("12.0", "True"), ("-3", "False"), ("nan", ""), (None, None)], "a string, b string")
    assert [tuple(r) for r in coerce_text(good, schema, strict=True).collect()] == [(12, True), (-3, False), (None, None), (None, None)]
    for bad in [("12.5", None), ("x", None), ("9999999999", None), (None, "maybe")]:
        with pytest.raises(Exception, match="not a value of column"):
            coerce_text(spark.createDataFrame([bad], "a string, b string"), schema, strict=True).collect()
