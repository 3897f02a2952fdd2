"""CSV sources: NULL against empty text, quoting, malformed files and control totals."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strata.plans import pipeline
from strata.sources.csv_files import control_totals, malformed_records, read_csv_table
from strata.sources.publish import read_current

# Made-up rows for the tests.
FILES = {
    "crm_cust_info": "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
                     '1,K1," Ann","O""Neil, jr",M,F,2024-01-31\n1,K1," Ann","O""Neil, jr",M,F,2024-01-31\n,,,"",,,\n',
    "crm_prd_info": "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
                    "210,CO-RF-FR-1,Frame - Black,,R ,2003-07-01,\n",
    "crm_sales_details": "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
                         "sls_sales,sls_quantity,sls_price\nSO1,FR-1,1,20240201,20240203,20240205,10,2,5\n",
    "erp_cust_az12": "CID,BDATE,GEN\nNASK1,1980-05-06,Female\n",
    "erp_loc_a101": 'CID,CNTRY\nK-1,"line\r\nbreak \\"\n',
    "erp_px_cat_g1v2": "ID,CAT,SUBCAT,MAINTENANCE\nCO_RF,Components,Road Frames,Yes\n",
}


def write(folder, files) -> str:
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as out:
            out.write(text)
    return str(folder)


def test_values_arrive_as_written(spark, tmp_path):
    folder = write(tmp_path, FILES)
    ann = (1, "K1", " Ann", 'O"Neil, jr', "M", "F", dt.date(2024, 1, 31))
    rows = [tuple(r) for r in read_csv_table(spark, folder, "crm_cust_info").collect()]
    assert rows == [ann, ann, (None, None, None, "", None, None, None)]
    assert read_csv_table(spark, folder, "erp_loc_a101").first()["cntry"] == "line\r\nbreak \\"


@pytest.mark.parametrize("record", ['"abc"def,x', "one", "a,b,c"])
def test_malformed_file_keeps_the_previous_table(spark, tmp_path, record):
    folder, root = write(tmp_path, FILES), str(tmp_path / "root")
    assert {r["status"] for r in pipeline.load_bronze_csv(spark, folder, root).collect()} == {"ok"}
    write(tmp_path, {"erp_loc_a101": f"cid,cntry\nK-2,Spain\n{record}\n"})
    log = {r["table_name"]: r["status"] for r in pipeline.load_bronze_csv(spark, folder, root).collect()}
    assert log.pop("erp_loc_a101") == "failed" and set(log.values()) == {"ok"}
    assert [r["cid"] for r in read_current(spark, root, "bronze", "erp_loc_a101").collect()] == ["K-1"]
    bad = [tuple(r) for r in read_current(spark, root, "quarantine", "csv_records").collect()]
    reason = {"one": "too_few_fields", "a,b,c": "too_many_fields"}.get(record)
    assert bad == ([("erp_loc_a101", "erp_loc_a101.csv", reason, record)] if reason else [])


def test_other_names_and_windows_line_ends(spark, tmp_path):
    lines = ["Number,Key,First,Last,Status,Sex,Made", '1,K1," a ""b"",\nc",,"",F,2024-01-31', ",,,,,,"]
    bad = ['x,"K,1",,,,,', "2,K,,,,,2024-02-30", "3,K,,,,2024-01-31", '4,"broken\nline",,,,,2024-13-01']
    folder = write(tmp_path, {"crm_cust_info": "\r\n".join(lines) + "\r\n"})
    assert [tuple(r) for r in read_csv_table(spark, folder, "crm_cust_info").collect()] == [
        (1, "K1", ' a "b",\nc', None, "", "F", dt.date(2024, 1, 31)), (None,) * 7]
    assert malformed_records(spark, folder, "crm_cust_info").count() == 0
    write(tmp_path, {"crm_cust_info": "\r\n".join(lines + bad) + "\r\n"})
    assert [(r["reason"], r["record"]) for r in malformed_records(spark, folder, "crm_cust_info").collect()] == list(
        zip(["bad_integer", "bad_date", "too_few_fields", "bad_date"], bad))


def test_refresh_from_csv_reaches_the_fact(spark, tmp_path):
    folder, root = write(tmp_path, FILES), str(tmp_path / "root")
    log = pipeline.refresh(spark, folder, root, from_csv=True).collect()
    assert len(log) == 15 and {r["status"] for r in log} == {"ok"}
    fact = read_current(spark, root, "gold", "fact_sales").collect()
    assert [(r["order_number"], r["sales_amount"]) for r in fact] == [("SO1", 10)]


def test_control_totals(spark):
    df = spark.createDataFrame([(12, "aé"), (None, ""), (3, None)], "n int, t string")
    assert [tuple(r) for r in control_totals(df, "x").collect()] == [
        ("x", "n", 3, 1, 0, 3), ("x", "t", 3, 1, 1, 2)]
    assert [tuple(r) for r in control_totals(df.where("n > 99"), "x").collect()] == [
        ("x", "n", 0, 0, 0, 0), ("x", "t", 0, 0, 0, 0)]


def test_large_files_are_split_unless_texts_go_on_in_the_next_line(spark, tmp_path):
    rows = "".join(f'"a,{i}",plain\r\n' for i in range(5000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, last, split in (("whole", '"x","line\r\nbreak"\r\n', False), ("split", '"x",""\r\n', True)):
            folder = tmp_path / name
            folder.mkdir()
            (folder / "erp_loc_a101.csv").write_bytes(f"cid,cntry\r\n{rows}{last}".encode())
            table = read_csv_table(spark, str(folder), "erp_loc_a101")
            assert table.count() == 5001 and table.where("cid = 'a,4999' AND cntry = 'plain'").count() == 1
            assert (table.rdd.getNumPartitions() > 1) == split
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_malformed_records_are_found_by_several_tasks(spark, tmp_path):
    # The record of one field is made up for this test.
    (tmp_path / "erp_loc_a101.csv").write_text("cid,cntry\n" + "a,plain\n" * 5000 + "alone\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = malformed_records(spark, str(tmp_path), "erp_loc_a101")
        assert [(r["reason"], r["record"]) for r in found.collect()] == [("too_few_fields", "alone")]
        assert found.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
