"""Silver and gold tables of a few made-up rows, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import history, layers, reports
from strata.schemas import BRONZE

D = dt.date
RAW = {
    "crm_cust_info": [
        (1, "A1", " Ann ", "Lee", "m", "F", D(2020, 1, 1)), (1, "A1", "Anna", "Lee", "S", None, D(2021, 1, 1)),
        (2, "B2", "Bo", None, None, " m ", D(2020, 5, 5)), (3, "C3", "Cy", "Fox", "X", "", None)],
    "crm_prd_info": [
        (10, "AA-BB-P1", "Old", None, "R ", D(2019, 1, 1), None), (11, "AA-BB-P1", "New", 7, "r", D(2020, 1, 1), D(2018, 1, 1)),
        (11, "AA-BB-P1", "New", 7, "r", D(2020, 1, 1), D(2018, 1, 1)), (12, "ZZ-YY-P2", "Two", 3, None, D(2020, 1, 1), None)],
    "crm_sales_details": [
        ("S1", "P2", 1, 20200301, 20200302, 20200303, 6, 2, 3), ("S2", "P2", 2, 0, 123, None, None, 2, -4),
        ("S3", "P9", 9, 20200301, 20200302, 20200303, 10, 2, 0)],
    "erp_cust_az12": [("NASA1", D(1990, 1, 1), "Male"), ("B2", D(2999, 1, 1), "f"), ("B2", D(1980, 1, 1), None)],
    "erp_loc_a101": [("A-1", " DE"), ("B2", ""), ("C-3", "USA")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, rows in RAW.items():
        spark.createDataFrame(rows, BRONZE[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*[f"`{c}`" for c in columns]).collect()), key=str)


def test_latest_customer_is_cleansed(spark, source):
    got = _rows(layers.silver_customers(spark, source), "cst_id", "cst_firstname", "cst_marital_status", "cst_gndr")
    assert got == [(1, "Anna", "Bachelor", "N/A"), (2, "Bo", "N/A", "Male"), (3, "Cy", "N/A", "N/A")]


def test_products_and_cost_changes(spark, source):
    got = _rows(layers.silver_products(spark, source), "prd_id", "cat_id", "prd_key", "prd_cost", "prd_line", "prd_end_dt")
    assert got == [(10, "AA_BB", "P1", 0, "Road", D(2019, 12, 31)), (11, "AA_BB", "P1", 7, "Road", None),
                   (11, "AA_BB", "P1", 7, "Road", D(2019, 12, 31)), (12, "ZZ_YY", "P2", 3, "N/A", None)]
    assert _rows(reports.product_cost_changes(spark, source), "prd_id", "prev_cost", "change") == [(11, 0, 7)]


def test_fact_and_profiles(spark, source):
    got = _rows(layers.gold_fact_sales(spark, source), "order_number", "product_key", "customer_id", "order_date",
                "sales_amount", "price")
    assert got == [("S1", 2, 1, D(2020, 3, 1), 6, 3), ("S2", 2, 2, None, -8, None), ("S2", 2, 2, None, -8, None),
                   ("S3", None, 9, D(2020, 3, 1), 0, 5)]
    profile = {r.customer_id: r for r in reports.customer_360(spark, source).collect()}
    assert (profile[1].orders, profile[1].revenue, profile[3].orders, profile[3].revenue) == (1, 6, 0, 0)


def test_customer_history(spark, source):
    got = _rows(history.customer_history_validity(spark, source), "cst_id", "valid_from", "valid_to", "is_current")
    assert got == [(1, D(2020, 1, 1), D(2020, 12, 31), False), (1, D(2021, 1, 1), None, True), (2, D(2020, 5, 5), None, True)]
