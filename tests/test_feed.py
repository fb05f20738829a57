"""The export-file parser against an independent line-by-line parse with Python's csv module."""

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pytest

from paylens.schema import FEED_PAYMENT_COLUMNS
from paylens.sources.feed import parse_feed
from paylens.sources.tables import read_payment_feed
from tests.compare import assert_same_rows, spark_rows

NULLS = {"", "NULL", "NA", "N/A", "null", "None", "nan", "NaN"}
FLAGS = {"0": 0, "1": 1, "2": 2, "0.0": 0, "1.0": 1, "2.0": 2, "True": 1, "False": 0}
TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$")


def parse_value(name, text):
    """Return (ok, value) for one field, following the file format rules."""
    if text in NULLS:
        return True, None
    t = text.strip()
    if name in ("buyer_id", "seller_id"):
        if not re.fullmatch(r"[+-]?\d+(\.0)?", t):
            return False, None
        v = int(t[:-2] if t.endswith(".0") else t)
        return (-(2**63) <= v < 2**63), v
    if name in ("anomaly", "is_outlier_iqr", "is_burst"):
        return (t in FLAGS), FLAGS.get(t)
    if name == "transaction_amount":
        if not re.fullmatch(r"[+-]?\d+(\.\d+)?", t):
            return False, None
        try:
            v = Decimal(t).quantize(Decimal("0.01"))
        except InvalidOperation:
            return False, None
        return len(str(abs(v)).replace(".", "")) <= 18, v
    if name == "transaction_created_datetime":
        if not TIME.match(t):
            return False, None
        base, _, frac = t.replace("T", " ").partition(".")
        try:
            v = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
        return True, v.replace(microsecond=int((frac + "000000")[:6])) if frac else v
    return True, text


def brute_force(lines):
    files = {}
    for source_file, line_number, line in lines:
        files.setdefault(source_file, {})[line_number] = line
    rows, quarantined = [], []
    for source_file, numbered in files.items():
        header = [h.strip() for h in next(csv.reader([numbered[1]]))]
        for n, line in sorted(numbered.items()):
            if n == 1 or line.strip() == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                quarantined.append((source_file, n))
                continue
            record, ok = {}, True
            for name in FEED_PAYMENT_COLUMNS:
                good, value = parse_value(name, fields[header.index(name)]) if name in header else (True, None)
                ok = ok and good
                record[name] = value
            if ok:
                rows.append((source_file, n, *[record[c] for c in FEED_PAYMENT_COLUMNS]))
            else:
                quarantined.append((source_file, n))
    return rows, quarantined


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_matches_line_by_line_parse(spark, data_root, tables):
    feed = read_payment_feed(spark, f"{data_root}/{tables}")
    parsed = parse_feed(feed)
    rows, quarantined = brute_force(spark_rows(feed))
    assert_same_rows(spark_rows(parsed.rows), rows, "typed rows")
    assert_same_rows(spark_rows(parsed.quarantine.select("source_file", "line_number")), quarantined, "quarantine")
    assert parsed.quarantine.where("reason IS NULL").count() == 0


def test_feed_edge_lines(spark):
    # Made-up export lines for the test: quoting, reordered header, tokens and bad fields.
    header = "seller_id,buyer_id,dpt_id,transaction_amount,transaction_created_datetime,dpt_promotion_id,anomaly,is_outlier_iqr,is_burst,note"
    lines = [
        header,
        '7.0, 8 ,DPF1,10,2023-01-02T03:04:05.5,"a, ""b""",True,0.0,NULL,"x"',
        "7,8,DPF2,10,2023-02-30 00:00:00,,0,0,0,",
        "",
        "7,8,DPF3,10,2023-01-01 00:00:00,NA,Y,0,0,",
        "7,8,DPF4,10,2023-01-01 00:00:00,NA,0,0,0",
    ]
    feed = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_number bigint, line string"
    )
    parsed = parse_feed(feed)
    rows = spark_rows(parsed.rows)
    assert rows == [
        ("f.csv", 2, "DPF1", 8, 7, Decimal("10.00"), dt.datetime(2023, 1, 2, 3, 4, 5, 500000), 'a, "b"', 1, 0, None)
    ]
    reasons = {r["line_number"]: r["reason"] for r in parsed.quarantine.collect()}
    assert set(reasons) == {3, 5, 6}
    assert "transaction_created_datetime" in reasons[3] and "anomaly" in reasons[5] and "field count" in reasons[6]


def test_header_without_a_column_gives_nulls(spark):
    # Made-up export files for the test: one header lacks the promotion column and
    # lists the rest in its own order; a second file is data lines with no header.
    lines = [
        ("a.csv", 1, "is_burst,dpt_id,buyer_id,seller_id,transaction_amount,transaction_created_datetime,anomaly,is_outlier_iqr"),
        ("a.csv", 2, "1,DPA1,1,2,10.00,2023-01-01 00:00:00,0,0"),
        ("a.csv", 3, "0,DPA2,1,2,oops,2023-01-01 00:00:00,0,0"),
        ("b.csv", 2, "DPB1,1,2,10.00,2023-01-01 00:00:00,,0,0,0"),
    ]
    feed = spark.createDataFrame(lines, "source_file string, line_number bigint, line string")
    parsed = parse_feed(feed)
    assert spark_rows(parsed.rows) == [
        ("a.csv", 2, "DPA1", 1, 2, Decimal("10.00"), dt.datetime(2023, 1, 1), None, 0, 0, 1)
    ]
    reasons = {(r["source_file"], r["line_number"]): r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {("a.csv", 3): "unparsable transaction_amount", ("b.csv", 2): "file has no header line"}
