"""Which rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text falls in one of `parts` parts."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts == part
