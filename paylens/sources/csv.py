"""Headed CSV folders: lossless writes and reads that bind columns by header name.

Spark binds an explicit CSV schema by position, so readers here load every
column as text using the header for names, then cast each declared column by
name. Writers keep edge spaces, double embedded quotes, tell null (empty) from
empty text ("") and print times to the microsecond, so a write followed by a
read returns the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.schema import PAYMENTS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Fields can hold line breaks, so a part file is always read by one task; this bounds its work.
RECORDS_PER_FILE = 500_000

WRITE_OPTIONS = {
    "maxRecordsPerFile": RECORDS_PER_FILE,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

# The reader cannot tell a quoted empty field ("") from a missing one, since both
# parse as empty text; it reads the quoted one as this marker, mapped back to "".
EMPTY_TEXT_MARK = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": EMPTY_TEXT_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "enforceSchema": "false",
}


# Words that stand for a missing value in transaction files, as whole fields; an empty field is missing too.
MISSING_WORDS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] | None = None) -> str:
    """Write df as a CSV folder with one header line per part and no index column.

    With order_by the rows are range-partitioned and sorted, so reading the
    part files in name order yields the stated order. The folder must not
    exist yet; nothing is ever overwritten.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a headed CSV folder as text, named by the header (empty text as the marker)."""
    return spark.read.options(**READ_OPTIONS).csv(path)


_NUMBER_TAIL = r"\.0*$"


def parse_integer(c: Column, data_type: T.DataType) -> Column:
    """Integer text that may carry spaces, a trailing .0, an exponent (1.2E7) or True/False."""
    text = F.trim(c)
    text = F.when(F.lower(text) == "true", "1").when(F.lower(text) == "false", "0").otherwise(text)
    exponent = F.when(text.rlike("[eE]"), text.cast("decimal(38,0)"))
    whole = F.when(~text.rlike("[eE]"), F.regexp_replace(text, _NUMBER_TAIL, ""))
    return F.coalesce(exponent.cast(data_type), whole.cast(data_type))


def cast_text(c: Column, data_type: T.DataType) -> Column:
    """Cast one text column to a declared type; malformed text raises under ANSI mode."""
    if isinstance(data_type, T.StringType):
        return F.when(c == EMPTY_TEXT_MARK, F.lit("")).otherwise(c)
    c = F.when(c != EMPTY_TEXT_MARK, c)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return parse_integer(c, data_type)
    return c.cast(data_type)


def read_csv_by_header(
    spark: SparkSession, path: str, struct: T.StructType, missing_values: Sequence[str] = ()
) -> DataFrame:
    """Read a headed CSV folder, binding declared columns by header name and casting them.

    Fields that hold one of `missing_values` as a whole are null, in text columns too,
    whether quoted or not; with an empty text among them, so are quoted empty fields.
    """
    raw = read_csv_text(spark, path)
    missing = [f.name for f in struct.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    words = [EMPTY_TEXT_MARK if word == "" else word for word in missing_values]

    def field(name: str) -> Column:
        text = F.col(f"`{name}`")
        return F.when(~text.isin(words), text) if words else text

    return raw.select([cast_text(field(f.name), f.dataType).alias(f.name) for f in struct.fields])


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Payments from a headed CSV folder, with every word for a missing value as null, so that
    an absent promotion never counts as used."""
    return read_csv_by_header(spark, path, PAYMENTS, MISSING_WORDS)
