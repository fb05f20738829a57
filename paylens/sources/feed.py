"""Parse raw CSV export lines into typed payment rows, quarantining lines that do not parse.

The feed holds one row per line of each export file. Line 1 of a file is its
header, naming the payment columns in any order, possibly with extra columns.
Everything runs as built-in expressions: fields are split on commas outside
double quotes, unquoted, bound to the header of their own file through an
equi-join with the (one row per file) header table, then validated and cast
column by column. A payment column that a file's header does not name is null
in every row of that file. A line is kept only when its field count matches its header
and every non-null field parses; all other non-blank data lines go to the
quarantine with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.plans.output import stored
from paylens.schema import FEED_PAYMENT_COLUMNS, PAYMENTS

# Spellings of a missing value in the export files.
NULL_TOKENS = ["", "NULL", "NA", "N/A", "null", "None", "nan", "NaN"]

# Spellings of a 0/1/2 label, and the value each stands for.
FLAG_VALUES = {"0": 0, "1": 1, "2": 2, "0.0": 0, "1.0": 1, "2.0": 2, "True": 1, "False": 0}

# A field after its comma: quoted stretches and anything but commas. Nothing is tried
# twice, so the time grows with the line's length and no line is too deep to parse.
_FIELD = ',((?:[^",]++|"[^"]*+")*+)'
_ID = r"^([+-]?[0-9]+)(\.0)?$"
_AMOUNT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

_TYPES = {f.name: f.dataType for f in PAYMENTS.fields}


@dataclass(frozen=True)
class ParsedFeed:
    """Typed payment rows keyed by (source_file, line_number), and the quarantined lines."""

    rows: DataFrame
    quarantine: DataFrame


def unquote(field: Column) -> Column:
    """A CSV field's text: surrounding double quotes removed and doubled inner quotes undoubled."""
    quoted = field.rlike('^".*"$') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def raw_fields(line: Column) -> Column:
    """The fields of a CSV line, still quoted: split on commas that lie outside double quotes.

    A line with an unclosed quote is one field, since its commas can't be placed.
    """
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.when(quotes % 2 == 0, fields).otherwise(F.array(line))


def split_fields(line: Column) -> Column:
    """The fields of a CSV line, unquoted."""
    return F.transform(raw_fields(line), unquote)


def _missing(value: Column) -> Column:
    return value.isNull() | value.isin(NULL_TOKENS)


def _parse(name: str, text: Column) -> tuple[Column, Column]:
    """(typed value, parse ok) for one payment column's field text."""
    trimmed = F.trim(text)
    if name in ("buyer_id", "seller_id"):
        value = F.regexp_extract(trimmed, _ID, 1).try_cast("bigint")
        return value, value.isNotNull()
    if name in ("anomaly", "is_outlier_iqr", "is_burst"):
        mapping = F.create_map(*[x for k, v in FLAG_VALUES.items() for x in (F.lit(k), F.lit(v))])
        value = F.element_at(mapping, trimmed).cast("int")
        return value, value.isNotNull()
    if name == "transaction_amount":
        value = trimmed.try_cast(_TYPES[name])
        return value, trimmed.rlike(_AMOUNT) & value.isNotNull()
    if name == "transaction_created_datetime":
        value = F.regexp_replace(trimmed, "T", " ").try_cast("timestamp_ntz")
        return value, trimmed.rlike(_TIME) & value.isNotNull()
    return text, F.lit(True)


def check_feed(feed: DataFrame) -> DataFrame:
    """Every non-blank data line of (source_file, line_number, line) export rows, with its
    typed payment columns and a reason that is null exactly when the line parses."""
    # One row per file: its header's size and where each payment column sits in it
    # (0 when the header lacks the column), so no data line searches the header.
    header_lines = feed.where(F.col("line_number") == 1).groupBy("source_file").agg(F.min("line").alias("_line"))
    names = header_lines.select(
        "source_file", F.transform(split_fields(F.col("_line")), lambda h: F.trim(h)).alias("_header")
    )
    headers = names.select(
        "source_file",
        F.size(F.col("_header")).alias("_header_size"),
        *[F.array_position(F.col("_header"), F.lit(n)).cast("int").alias(f"_pos_{n}") for n in FEED_PAYMENT_COLUMNS],
    )
    # Split before the join: the checks above it then read the split fields as a
    # column, instead of a pushed-down filter re-deriving them once per reference.
    data = feed.where((F.col("line_number") > 1) & (F.trim(F.col("line")) != "")).withColumn(
        "_fields", raw_fields(F.col("line"))
    )
    joined = data.join(stored(headers, "feed-headers"), "source_file", "left")

    typed: dict[str, Column] = {}
    failures: list[Column] = []
    for name in FEED_PAYMENT_COLUMNS:
        pos = F.col(f"_pos_{name}")
        text = F.when(pos > 0, unquote(F.try_element_at(F.col("_fields"), pos)))
        present = ~_missing(text)
        value, ok = _parse(name, text)
        typed[name] = F.when(present, value).cast(_TYPES[name])
        failures.append(F.when(present & ~ok, F.lit(f"unparsable {name}")))

    header_size = F.col("_header_size")
    field_count = F.size(F.col("_fields"))
    count_reason = F.when(header_size.isNull(), F.lit("file has no header line")).when(
        field_count != header_size,
        F.format_string("field count %d, header has %d", field_count, header_size),
    )
    reason = F.coalesce(count_reason, *failures)
    return joined.select(
        "source_file", "line_number", "line", reason.alias("reason"), *[v.alias(k) for k, v in typed.items()]
    )


def split_checked(checked: DataFrame) -> ParsedFeed:
    """Typed rows and quarantine of lines already checked by check_feed."""
    rows = checked.where(F.col("reason").isNull()).select("source_file", "line_number", *FEED_PAYMENT_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select("source_file", "line_number", "line", "reason")
    return ParsedFeed(rows, quarantine)


def parse_feed(feed: DataFrame) -> ParsedFeed:
    """Parse (source_file, line_number, line) rows of export files into typed rows and quarantine.

    Each of the two results re-runs the parse when computed; to write both, check the
    lines once with check_feed and split what was stored (see the ingest job).
    """
    return split_checked(check_feed(feed))
