"""The month and day differences on the edge cases where the obvious built-ins differ."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.functions import dates

CASES = [
    # start, end, boundaries, (year diff, month diff), complete months, whole days
    ("2023-01-31 23:00:00", "2023-02-01 01:00:00", 1, (0, 1), 0, 0),
    ("2023-01-15 10:00:00", "2023-05-15 09:59:59", 4, (0, 4), 3, 119),
    ("2023-01-15 10:00:00", "2023-05-15 10:00:00", 4, (0, 4), 4, 120),
    ("2023-05-31 12:00:00", "2023-09-30 12:00:00", 4, (0, 4), 3, 122),
    ("2023-05-31 12:00:00", "2023-10-01 06:00:00", 5, (0, 5), 4, 122),
    ("2023-11-20 00:00:00", "2024-02-05 00:00:00", 3, (1, -9), 2, 77),
    ("2023-01-15 10:00:00.000002", "2023-02-15 10:00:00.000001", 1, (0, 1), 0, 30),
]


@pytest.mark.parametrize("start,end,boundaries,ym,complete,days", CASES)
def test_differences(spark, start, end, boundaries, ym, complete, days):
    df = spark.createDataFrame(
        [(dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))], "s timestamp_ntz, e timestamp_ntz"
    )
    row = df.select(
        dates.calendar_months_between("s", "e"),
        dates.year_diff("s", "e"),
        dates.month_diff("s", "e"),
        dates.complete_months_between("s", "e"),
        dates.whole_days_between("s", "e"),
        dates.month_bucket("s"),
        dates.month_label(dates.month_bucket("s")),
    ).collect()[0]
    assert tuple(row[:5]) == (boundaries, ym[0], ym[1], complete, days)
    assert row[5] == dt.date.fromisoformat(start[:7] + "-01")
    assert row[6] == start[:7]


def test_no_time_zone_is_applied(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 1, 31, 23, 0),)], "t timestamp_ntz")
        assert df.select(dates.month_bucket("t")).collect()[0][0] == dt.date(2023, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_malformed_timestamp_raises(spark):
    df = spark.createDataFrame([("not a time",)], "s string")
    with pytest.raises(Exception):
        df.select(dates.parse_timestamp(F.col("s"))).collect()
