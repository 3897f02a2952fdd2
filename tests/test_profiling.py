"""Column profiles and later restatements against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from strata.functions.cleanse import parse_int_date, repaired_sales
from strata.plans.margins import revenue_change_drivers, revenue_restatements
from strata.plans.profiling import column_profile, source_column_profile
from strata.schemas import BRONZE
from strata.sources.tables import read_table


def _expected(values):
    """The profile of one column, given as a list of Python values."""
    def order(v):
        return v.encode() if isinstance(v, str) else v

    known = Counter(v for v in values if v is not None)
    top = min(known, key=lambda v: (-known[v], order(v)), default=None)
    blank = sum(isinstance(v, str) and not v.strip(" ") for v in values)
    shown = [None if v is None else str(v) for v in (min(known, key=order, default=None),
                                                     max(known, key=order, default=None), top)]
    return (len(values), len(values) - sum(known.values()), blank, len(known), *shown, known.get(top, 0))


def test_profile_of_made_up_rows(spark):
    rows = [(1, "b", dt.date(2020, 1, 2), None), (-20, " ", None, None), (3, "", dt.date(2020, 1, 2), None),
            (3, "b\n", dt.date(999, 1, 1), None), (1, "é", None, None), (None, "\n", None, None), (1, "z", None, None)]
    df = spark.createDataFrame(rows, "`a.b` int, t string, d date, n string")
    got = {r[0]: tuple(r)[1:] for r in column_profile(df).collect()}
    want = {name: _expected([row[i] for row in rows]) for i, name in enumerate(df.columns)}
    want["d"] = (*want["d"][:4], "0999-01-01", *want["d"][5:])
    assert got == want
    assert {tuple(r)[1:] for r in column_profile(df.limit(0)).collect()} == {(0, 0, 0, 0, None, None, None, 0)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profile_of_source_tables(spark, folder, request):
    where = request.getfixturevalue(folder)
    got = {(r[0], r[1]): tuple(r)[2:] for r in source_column_profile(spark, where).collect()}
    want = {}
    for table in BRONZE:
        rows = read_table(spark, where, table).collect()
        for i, field in enumerate(BRONZE[table]):
            want[table, field.name] = _expected([r[i] for r in rows])
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_restatements(spark, folder, request):
    where = request.getfixturevalue(folder)
    lines = read_table(spark, where, "sales_feed").select(
        "delivered_on", parse_int_date("sls_order_dt"), repaired_sales("sls_sales", "sls_quantity", "sls_price")).collect()
    months = defaultdict(lambda: defaultdict(list))
    for delivered, ordered, amount in lines:
        if ordered is not None and ordered <= delivered:
            months[ordered.replace(day=1)][delivered].append(amount or 0)
    want = {}
    for month, deliveries in months.items():
        final, so_far = sum(map(sum, deliveries.values())), 0
        end = (month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
        for day in sorted(deliveries):
            so_far += sum(deliveries[day])
            want[month, day] = (len(deliveries[day]), sum(deliveries[day]), so_far, (day - end).days,
                                pytest.approx(so_far / final) if final else None)
    got = {(r[0], r[1]): tuple(r)[2:] for r in revenue_restatements(spark, where).collect()}
    assert want and got == want


def test_effects_add_up_to_the_change(spark, odd_dir):
    rows = revenue_change_drivers(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert r["volume_effect"] + r["price_effect"] + r["assortment_effect"] == pytest.approx(r["revenue"] - r["prev_revenue"])
