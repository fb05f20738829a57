"""Exported files: their content and order, and fields that are hard to read back."""

import csv
import glob
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import dates
from paylens.plans import jobs
from paylens.plans.output import new_run_dir
from paylens.sources.csv import read_csv_by_header
from paylens.sources.feed import split_fields


def written(path):
    """The rows of a CSV folder's part files, in name order."""
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="") as f:
            rows += list(csv.DictReader(f))
    return rows


def number(row, name):
    return (0, 0) if row[name] == "" else (1, int(row[name]))


EXPORTS = {
    "first_transactions_export": [],
    "activity_export": [],
    "late_flagged_export": [("flagged_transactions", -1), ("buyer_id", 1)],
    "repeat_pairs_export": [("total_transactions_with_seller", -1), ("buyer_id", 1), ("seller_id", 1)],
    "relationship_export": [("flagged_transaction_count", -1), ("transaction_count", -1), ("buyer_id", 1), ("seller_id", 1)],
    "user_connections_export": [("total_flagged", -1), ("total_partners", -1), ("user_id", 1)],
}


@pytest.mark.parametrize("name", EXPORTS)
def test_export_holds_the_rows_in_order(spark, sf001, name):
    path = new_run_dir(spark, name)
    returned = getattr(jobs, name)(spark, sf001, path)
    rows = written(path)
    key = [c for c in ("buyer_id", "seller_id", "user_id") if c in returned.columns]
    assert rows and list(rows[0]) == returned.columns
    assert sorted(tuple(number(r, k) for k in key) for r in rows) == sorted(
        tuple((0, 0) if v is None else (1, v) for v in r) for r in returned.select(*key).collect()
    )
    order = EXPORTS[name]
    values = [[(n * number(r, c)[0], n * number(r, c)[1]) for c, n in order] for r in rows]
    assert values == sorted(values)
    if name == "activity_export":
        assert [r["first_transaction_date"] for r in rows] == sorted(r["first_transaction_date"] for r in rows)


def test_cohort_job_keeps_every_offset(spark):
    from paylens.operators import cohorts

    cells = spark.createDataFrame([("2020-01", 0, 5.0), ("2020-01", 40, 7.0)], "cohort_month string, months_since_first_transaction int, total_transactions double")
    offsets = jobs.offsets_of(cells)
    assert offsets == [0, 40]
    assert tuple(cohorts.cohort_matrix(cells, offsets).first()) == ("2020-01", 5.0, 7.0)


def test_numbers_with_exponents_and_missing_words(spark):
    path = new_run_dir(spark, "csv")
    spark.createDataFrame([("n,word",), ("1.2345678E7,NA",), ("2.0,x",), ("NULL,",)], "line string").coalesce(1).write.text(path)
    struct = T.StructType.fromDDL("n long, word string")
    found = read_csv_by_header(spark, path, struct, missing_values=["NA", "NULL"])
    assert sorted(map(tuple, found.collect()), key=str) == [(12345678, None), (2, "x"), (None, None)]


def test_long_lines_are_split_in_time(spark):
    # Made-up lines full of quotes and commas.
    lines = ['"' + '""' * 20_000 + '"', ",".join(['"a,""b"'] * 20_000), 'a,"b', '"a"b,c', ""]
    began = time.time()
    found = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line"))).collect()]
    assert time.time() - began < 20
    assert found[0] == ['"' * 20_000] and found[1] == ['a,"b'] * 20_000
    assert found[2:] == [['a,"b'], ['"a"b', "c"], [""]]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_differences_ignore_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = spark.sql(
            """SELECT timestamp_ntz'2023-03-25 02:30:00' a, timestamp_ntz'2023-03-26 02:15:00' b
            UNION ALL SELECT timestamp_ntz'2022-11-26 02:30:00', timestamp_ntz'2023-03-26 02:15:00'
            UNION ALL SELECT timestamp_ntz'2023-03-11 02:30:00', timestamp_ntz'2023-03-12 02:30:00'"""
        )
        found = rows.select(dates.whole_days_between("a", "b"), dates.complete_months_between("a", "b")).collect()
        assert sorted(map(tuple, found)) == [(0, 0), (1, 0), (119, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
