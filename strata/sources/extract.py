"""Parse raw customer CSV records into typed bronze rows, file by file, all or nothing.

Each input row holds one CSV record (``line``) with its file name and 1-based record
number. Record 1 of each file is the header and is skipped by position. A file is
accepted only when all its records are well formed; records of rejected files go to a
quarantine output with the reason. Parsing is pure Column work (regular-expression field
split, quote handling, typed casts). The names of files with a malformed record are
aggregated and joined back, so the records of one file may lie in any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.csv_fields import field_value, is_integer_text, is_iso_date_text, split_record

CUSTOMER_FIELDS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                   "cst_marital_status", "cst_gndr", "cst_create_date"]


def parse_customer_records(lines: DataFrame) -> DataFrame:
    """Split and type every non-header record; adds ``reason`` (NULL when well formed).

    Reasons, first applicable: too_few_fields, too_many_fields, bad_integer (cst_id
    neither empty nor an integer), bad_date (date neither empty nor a real ISO date).
    """
    n = len(CUSTOMER_FIELDS)
    raw = (lines.where(F.col("line_no") != 1)
                .select("file_name", "line_no", "line", split_record("line").alias("_raw")))
    values = [field_value(F.get(F.col("_raw"), i)).alias(name)
              for i, name in enumerate(CUSTOMER_FIELDS)]
    parsed = raw.select("file_name", "line_no", "line", F.size("_raw").alias("_n"), *values)
    id_text, date_text = F.col("cst_id"), F.col("cst_create_date")
    id_ok = id_text.isNull() | (id_text == "") | is_integer_text(id_text)
    date_ok = date_text.isNull() | (date_text == "") | is_iso_date_text(date_text)
    reason = (F.when(F.col("_n") < n, F.lit("too_few_fields"))
               .when(F.col("_n") > n, F.lit("too_many_fields"))
               .when(~id_ok, F.lit("bad_integer"))
               .when(~date_ok, F.lit("bad_date")))
    return parsed.withColumn("reason", reason)


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "file_name", "line_no",
        F.when(F.col("cst_id") == "", None).otherwise(F.col("cst_id")).try_cast("bigint")
         .alias("cst_id"),
        "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        F.try_to_date(F.when(F.col("cst_create_date") == "", None)
                       .otherwise(F.col("cst_create_date")), "yyyy-MM-dd")
         .alias("cst_create_date"),
    )


def _of_files(parsed: DataFrame, bad: bool) -> DataFrame:
    """Records of the files that hold a malformed record, or of all others."""
    names = parsed.where(F.col("reason").isNotNull()).select(F.col("file_name").alias("_bad")).distinct()
    return parsed.join(names, F.col("file_name").eqNullSafe(F.col("_bad")),
                       "left_semi" if bad else "left_anti")


def accepted_customer_rows(parsed: DataFrame) -> DataFrame:
    """Typed customer rows of every file whose parsed records are all well formed."""
    return _typed(_of_files(parsed, bad=False))


def rejected_records(lines: DataFrame) -> DataFrame:
    """Every malformed non-header record with its reason and raw text."""
    return (parse_customer_records(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Parsed records of rejected files (all of them, good and bad), for quarantine."""
    return (_of_files(parsed, bad=True)
            .select("file_name", "line_no", "reason", "line"))
