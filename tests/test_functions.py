"""Truth tables of the cleansing expressions on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.plans import silver


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_decode_trims_upper_cases_and_defaults(spark):
    got = _one(spark, [(" s ",), ("M",), ("m",), ("D",), ("",), (None,), ("\tS",)], "v string",
               C.decode("v", silver.MARITAL_STATUS))
    assert got == ["Bachelor", "Married", "Married", "N/A", "N/A", "N/A", "N/A"]


def test_product_line_codes(spark):
    got = _one(spark, [("M ",), ("R ",), ("s",), ("T ",), ("X ",), (None,)], "v string",
               C.decode("v", silver.PRODUCT_LINE))
    assert got == ["Mountain", "Road", "Other Sales", "Touring", "N/A", "N/A"]


def test_trim_removes_only_spaces(spark):
    got = _one(spark, [(" Ann ",), ("\tBo ",), (None,)], "v string", C.trim_spaces("v"))
    assert got == ["Ann", "\tBo", None]


def test_parse_int_date_lenient(spark):
    rows = [(20130228,), (0,), (5489,), (201302281,), (None,), (20130231,), (-2013080,)]
    got = _one(spark, rows, "v int", C.parse_int_date("v"))
    assert got == [dt.date(2013, 2, 28), None, None, None, None, None, None]


def test_parse_int_date_strict_raises_on_impossible_date(spark):
    df = spark.createDataFrame([(20130228,), (20130231,)], "v int")
    with pytest.raises(Exception, match="impossible date"):
        df.select(C.parse_int_date("v", strict=True)).collect()


# (sales, qty, price) -> (sales, price), as the repair rules define them.
REPAIRS = [
    ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)), ((25, 2, 10), (20, 10)), ((20, 2, None), (20, 10)),
    ((20, 2, -10), (20, 10)), ((20, 2, 0), (0, 10)), ((None, 2, -10), (-20, None)),
    ((None, 2, None), (None, None)), ((25, 2, -10), (-20, 12)), ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10)), ((21, 2, None), (21, 10)), ((-7, 2, None), (None, -3)),
]


def test_sales_and_price_repair_truth_table(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s int, q int, p int")
    got = [(r[0], r[1]) for r in df.select(C.repaired_sales("s", "q", "p"),
                                           C.repaired_price("s", "q", "p")).collect()]
    assert got == [want for _, want in REPAIRS]


def test_erp_id_prefix_and_gender(spark):
    ids = _one(spark, [("NASAW001",), ("nasAW2",), ("AW003",), (None,)], "v string",
               C.strip_prefix("v", "NAS"))
    assert ids == ["AW001", "AW2", "AW003", None]
    gen = _one(spark, [("male",), ("M",), ("f",), (" M",), ("",), (None,), ("Fem",)], "v string",
               C.decode_prefix("v", silver.ERP_GENDER_PREFIX))
    assert gen == ["Male", "Male", "Female", "N/A", "N/A", "N/A", "Female"]


def test_birthdate_after_check_time_is_nulled(spark):
    as_of = dt.datetime(2025, 6, 1, 12, 0)
    rows = [(dt.date(2025, 6, 1),), (dt.date(2025, 6, 2),), (dt.date(1900, 1, 1),), (None,)]
    got = _one(spark, rows, "v date", C.null_if_after("v", as_of))
    assert got == [dt.date(2025, 6, 1), None, dt.date(1900, 1, 1), None]


def test_country_normalisation(spark):
    rows = [(" DE ",), ("US",), ("USA",), ("United States ",), ("",), ("  ",), (None,),
            (" France",), ("de",)]
    got = _one(spark, rows, "v string", C.canonical_country("v"))
    assert got == ["Germany", "United States Of America", "United States Of America",
                   "United States Of America", "N/A", "N/A", "N/A", " France", "de"]


def test_location_key_dashes_removed(spark):
    assert _one(spark, [("AW-000-1",), (None,)], "v string", C.remove_all("v", "-")) == [
        "AW0001", None]


def test_gender_precedence(spark):
    rows = [("Male", "Female"), ("N/A", "Female"), ("N/A", None), (None, "Male")]
    got = _one(spark, rows, "a string, b string", C.prefer("a", "b"))
    assert got == ["Male", "Female", "N/A", "Male"]
