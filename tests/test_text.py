from pyspark.sql import functions as F

from aqar.functions.numbers import parse_date, parse_number, round_half_even, truncate_to_long
from aqar.functions.text import collapse_ws, normalise_status, title_case, ustrip


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_title_case_capitalises_after_any_non_letter(spark):
    assert _one(spark, title_case, "ON_HOLD") == "On_Hold"
    assert _one(spark, title_case, "on hold") == "On Hold"
    assert _one(spark, title_case, "x2y") == "X2Y"


def test_status_codes_ignore_case_and_padding(spark):
    for raw, want in [(" finished\t", "Finished"), ("FRIEZED", "Frozen"), ("not_started", "Not Started"),
                      ("Conditional_Activating", "Conditional Activating"), ("cancelled", "Cancelled"),
                      ("   ", None), (None, None)]:
        assert _one(spark, normalise_status, raw) == want


def test_unicode_strip_and_collapse(spark):
    assert _one(spark, ustrip, "  a b\t\n") == "a b"
    assert _one(spark, collapse_ws, " a \t  b ") == "a b"


def test_plain_numbers_only(spark):
    assert _one(spark, parse_number, "12.50") == 12.5
    assert _one(spark, parse_number, "-3") == -3.0
    assert _one(spark, parse_number, "1e3") == 1000.0
    for bad in ["1,234", "n/a", "abc", "", "NaN", "inf"]:
        assert _one(spark, parse_number, bad) is None


def test_truncation_toward_zero(spark):
    def f(c):
        return truncate_to_long(parse_number(c))
    assert _one(spark, f, "3.7") == 3
    assert _one(spark, f, "-3.7") == -3


def test_dates_with_optional_time(spark):
    import datetime as dt
    assert _one(spark, parse_date, "2021-02-03 00:00:00") == dt.date(2021, 2, 3)
    assert _one(spark, parse_date, "2021-13-45") is None
    assert _one(spark, parse_date, "31/02/2020") is None


def test_round_half_even_like_numpy(spark):
    import numpy as np
    for v in [1.015, 2.5, 0.125, 12.345]:
        got = _one(spark, lambda c: round_half_even(c, 2), v, "x double")
        assert got == np.round(v, 2)
