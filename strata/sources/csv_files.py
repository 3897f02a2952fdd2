"""Reading and describing source tables delivered as CSV files with a header line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from strata.functions.csv_fields import split_record
from strata.schemas import BRONZE

#: Stands for an unquoted empty field while a record is parsed, so that it is not taken for a
#: quoted one. U+FFFF is a noncharacter, which texts do not hold.
_NO_VALUE = "\uffffnull"


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def _record_end(spark: SparkSession, path: str) -> str:
    """What ends the records of a table's files, told from a header line."""
    header = spark.read.option("lineSep", "\n").text(path).first()
    return "\r\n" if header is not None and header[0].endswith("\r") else "\n"


def _line_by_line(spark: SparkSession, path: str, end: str) -> bool:
    """Whether every line of a table's files is a record of its own. A text that goes on in the next line
    leaves an odd number of quotes in its first; lines of blanks and other line breaks need a closer look."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    unsure = (quotes % 2 == 1) | F.col("value").rlike(r"[\r\n]|^[\x00-\x20]+$")
    return spark.read.option("lineSep", end).text(path).agg(F.count_if(unsure)).first()[0] == 0


def _reader(spark: SparkSession, path: str, multiline: bool) -> DataFrameReader:
    end = _record_end(spark, path)
    return spark.read.options(
        header=True, multiLine=multiline and not _line_by_line(spark, path, end), lineSep=end, quote='"', escape='"',
        unescapedQuoteHandling="RAISE_ERROR", nullValue=_NO_VALUE, emptyValue="", dateFormat="yyyy-MM-dd",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_table(spark: SparkSession, folder: str, name: str, multiline: bool = True) -> DataFrame:
    """The source table ``<folder>/<name>.csv`` (a file, or a folder of files), typed as declared.

    Fields are separated by commas and stand in the declared order, whatever the header calls them.
    Lines end with \\n or \\r\\n, the same in all files of a table, and dates are ISO dates. An unquoted
    empty field is NULL and a quoted one the empty string; outer spaces and backslashes are text. A
    record with too few or too many fields, a value of another type or text after a closing quote fails
    the read. A quote that is never closed in the last column cannot be told from a long text and
    takes in the rest of its file.

    With ``multiline`` quoted texts may hold line breaks. If any does, one task reads a whole file;
    else large files are split over tasks.
    """
    path = csv_path(folder, name)
    return _reader(spark, path, multiline).schema(BRONZE[name]).option("mode", "FAILFAST").csv(path)


def malformed_records(spark: SparkSession, folder: str, name: str, multiline: bool = True) -> DataFrame:
    """The records that make ``read_csv_table`` fail: table_name, file_name, reason, record.

    ``reason`` is the first that applies of too_few_fields, too_many_fields, bad_integer and bad_date;
    ``record`` is the text in the file without the record's end. Text after a closing quote fails a load
    too, but its record is not listed here: the parser names it in the load's error.
    """
    path, fields = csv_path(folder, name), list(BRONZE[name])
    rows = (_reader(spark, path, multiline).schema(StructType([*fields, StructField("_record", StringType())]))
            .options(mode="PERMISSIVE", columnNameOfCorruptRecord="_record", columnPruning=False,
                     unescapedQuoteHandling="STOP_AT_DELIMITER").csv(path))
    raw = split_record("_record")

    def lost(kinds: tuple) -> Column:
        """Whether a field of one of these types has text but no value."""
        tests = [F.get(raw, i).isNotNull() & (F.get(raw, i) != "") & F.col(f.name).isNull()
                 for i, f in enumerate(fields) if isinstance(f.dataType, kinds)]
        return reduce(Column.__or__, tests, F.lit(False))

    reason = (F.when(F.size(raw) < len(fields), "too_few_fields").when(F.size(raw) > len(fields), "too_many_fields")
              .when(lost((IntegerType, LongType)), "bad_integer").when(lost((DateType,)), "bad_date"))
    # A malformed value shows only in columns that are read, so all are, whatever the caller selects.
    all_read = F.length(F.concat_ws("", *[F.col(f.name).cast("string") for f in fields])) >= 0
    return (rows.where(F.col("_record").isNotNull() & all_read)
            .select(F.lit(name).alias("table_name"), F.col("_metadata.file_name").alias("file_name"),
                    reason.alias("reason"), F.col("_record").alias("record")))


def control_totals(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: rows, NULLs, empty texts and characters of all values as text.

    Comparing these with the totals of the sender shows lost, cut or shifted values. All
    columns are counted in one pass.
    """
    def totals(name: str, is_text: bool) -> F.Column:
        value = F.col(f"`{name}`")
        return F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
            (F.count_if(value == "") if is_text else F.lit(0).cast("long")).alias("empty_texts"),
            F.coalesce(F.sum(F.char_length(value.cast("string"))), F.lit(0)).cast("long")
            .alias("characters"))

    return (df.agg(F.array(*[totals(f.name, isinstance(f.dataType, StringType)) for f in df.schema])
                   .alias("columns")).select(F.inline("columns")))
