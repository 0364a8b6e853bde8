"""Cleaning landed bars and parsing vendor times."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketspark.functions.timestamps import parse_vendor_time
from marketspark.schemas import BAR_LANDING

RECEIVED = datetime(2026, 1, 3)


def landing(spark, rows):
    full = [(seq, pos, 1, "polygon", tk, "1min", ts, o, h, lo, c, v, RECEIVED)
            for seq, pos, tk, ts, o, h, lo, c, v in rows]
    return spark.createDataFrame(full, BAR_LANDING)


@pytest.mark.parametrize("text,expected", [
    ("20260102T093000", datetime(2026, 1, 2, 9, 30)),
    ("20260102T0930", datetime(2026, 1, 2, 9, 30)),
    ("2026-01-02 09:30:00", datetime(2026, 1, 2, 9, 30)),
    ("2026-01-02", datetime(2026, 1, 2)),
    ("2026-01-02T14:30:00.000Z", datetime(2026, 1, 2, 14, 30)),
    ("2026-01-02T09:30:00-05:00", datetime(2026, 1, 2, 9, 30)),
    ("2026-01-02T09:30:00+08:00", datetime(2026, 1, 2, 9, 30)),
    ("2026-02-30 09:30:00", None),
    ("0000-00-00 00:00:00", None),
    ("1767346200", None),
    ("N/A", None),
    ("", None),
])
def test_vendor_times(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_vendor_time(F.col("t")).alias("ts")).first().ts
    assert got == expected
