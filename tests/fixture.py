"""A 15-row payments fixture aimed at the tricky semantics, with hand-derived answers.

Company ids stand for letters in alphabetical order (A=1 ... E=5, X=24, Y=25, Z=26)
so that orderings by id read like the letters.
"""

import datetime as dt
from decimal import Decimal

from paylens import schema

A, B, C, D, E, X, Y, Z = 1, 2, 3, 4, 5, 24, 25, 26
ARRIVED = dt.datetime(2025, 1, 1)


def _t(s):
    return dt.datetime.fromisoformat(s) if s else None


def _m(s):
    return Decimal(s) if s is not None else None


RAW = [
    ("t01", A, X, "100", "2023-01-15 10:00:00", "P1", 0, 0, 0),
    ("t02", A, X, "300", "2023-01-31 23:00:00", None, 1, 0, 1),
    ("t03", A, X, "50", "2023-05-15 09:59:59", None, 0, 1, 0),
    ("t04", A, Y, "70", "2023-05-15 10:00:00", "P1", 1, 1, 0),
    ("t05", B, X, "200", "2023-01-31 23:00:00", "P2", 1, 0, 0),
    ("t06", B, X, None, "2023-03-03 22:59:59", None, 0, 0, 0),
    ("t07", C, Y, "10", "2023-05-31 12:00:00", None, 0, 0, 0),
    ("t08", C, Y, "20", "2023-10-01 06:00:00", "P1", 2, 0, 0),
    ("t09", X, A, "40", "2023-11-20 00:00:00", None, 1, 0, 0),
    ("t10", X, X, "60", "2024-02-05 00:00:00", None, 0, 1, 0),
    ("t11", None, Y, "80", "2023-02-01 00:00:00", None, 1, 0, 0),
    ("t12", D, Z, "90", None, None, None, None, None),
    (None, E, Z, "5", "2023-01-20 00:00:00", None, 0, 0, 0),
    ("t14", E, Z, "15", "2023-02-01 01:00:00", None, 0, 0, 0),
    ("t15", B, None, "25", "2023-02-01 01:00:00", None, 0, 0, 0),
]

COMPANIES = [(A, 0), (D, 1), (D, 1), (Y, 1), (None, 1)]


def payments(spark, rows=RAW):
    data = [(i, b, s, _m(a), _t(t), p, an, o, bu, ARRIVED) for i, b, s, a, t, p, an, o, bu in rows]
    return spark.createDataFrame(data, schema.PAYMENTS)


def companies(spark, rows=COMPANIES):
    data = [(cid, f"company {cid}", "buyer", ARRIVED, flag, ARRIVED) for cid, flag in rows]
    return spark.createDataFrame(data, schema.COMPANIES)
