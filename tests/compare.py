"""Order-insensitive comparison of Spark results with expected rows."""

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.10g}")
    return v


def _key(row):
    return tuple((0,) if v is None else (1, str(type(v).__name__), v) for v in row)


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, context=""):
    a, e = canon(actual), canon(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"{context}: row {i} differs\n  got      {x}\n  expected {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


__all__ = ["assert_same_rows", "canon", "spark_rows", "dt", "decimal"]
