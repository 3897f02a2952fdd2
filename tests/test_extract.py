"""Customer CSV records: field splitting, quoting, rejects and all-or-nothing files."""

from __future__ import annotations

import datetime as dt

from strata.sources import extract

HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"

# Invented records for the test: file a is clean (with quoting cases), file b holds one
# record of each malformed kind and is rejected as a whole.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, '1,CR1,Ann,Lee,S,F,2020-01-31'),
    ("a.csv", 3, '2,CR2,"Smith, Jr","O""Neil",,"",2021-02-28'),
    ("a.csv", 4, '3,CR3," Bo ","multi\nline",M,M,'),
    ("a.csv", 5, ',CR4,,,,,'),
    ("b.csv", 1, HEADER),
    ("b.csv", 2, '5,CR5,Cy,Dee,M,M,2020-01-01'),
    ("b.csv", 3, '6,CR6,Cy,Dee,M,M'),
    ("b.csv", 4, '7,CR7,Cy,Dee,M,M,2020-01-01,extra'),
    ("b.csv", 5, 'x7,CR7,Cy,Dee,M,M,2020-01-01'),
    ("b.csv", 6, '8,CR8,Cy,Dee,M,M,2020-02-30'),
]


def _lines(spark):
    rows = [(i, f, n, line) for i, (f, n, line) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_accepted_rows_are_typed_and_unquoted(spark):
    got = {r["line_no"]: r for r in extract.accepted_customer_rows(extract.parse_customer_records(_lines(spark))).collect()}
    assert sorted(got) == [2, 3, 4, 5]
    assert got[2]["cst_id"] == 1 and got[2]["cst_create_date"] == dt.date(2020, 1, 31)
    assert got[3]["cst_firstname"] == "Smith, Jr" and got[3]["cst_lastname"] == "O\"Neil"
    assert got[3]["cst_marital_status"] is None and got[3]["cst_gndr"] == ""
    assert got[4]["cst_firstname"] == " Bo " and got[4]["cst_lastname"] == "multi\nline"
    assert got[4]["cst_create_date"] is None
    assert got[5]["cst_id"] is None and got[5]["cst_key"] == "CR4"


def test_rejects_name_the_first_failing_reason(spark):
    got = {r["line_no"]: r["reason"] for r in extract.rejected_records(_lines(spark)).collect()}
    assert got == {3: "too_few_fields", 4: "too_many_fields", 5: "bad_integer", 6: "bad_date"}


def test_rejected_file_is_quarantined_whole(spark):
    got = sorted((r["file_name"], r["line_no"]) for r in
                 extract.rejected_files(extract.parse_customer_records(_lines(spark))).collect())
    assert got == [("b.csv", n) for n in range(2, 7)]


def test_quotes_inside_fields_lose_no_text(spark):
    """Made-up records: stray, unclosed and very long quoted text."""
    long = "x,\"\"" * 200_000
    lines = [("q.csv", 2, '1,ab"c,d"e,"abc"def,,,,2020-01-01'), ("q.csv", 3, f'2,"{long}",,,,,'),
             ("r.csv", 2, '3,CR3,"abc,Lee,S,F,2020-01-01'), ("s.csv", 2, '4,CR4,,,,,"2020-01-01')]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in extract.accepted_customer_rows(extract.parse_customer_records(df)).collect()}
    assert sorted(got) == [2, 3]
    assert (got[2]["cst_key"], got[2]["cst_firstname"]) == ('ab"c,d"e', '"abc"def')
    assert got[3]["cst_key"] == long.replace('""', '"')
    bad = {r["file_name"]: r["reason"] for r in extract.rejected_records(df).collect()}
    assert bad == {"r.csv": "too_few_fields", "s.csv": "bad_date"}
