"""Small inputs that the tests build."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from marketspark.schemas import PRICE_VOLUME


def minute_bars(spark, n: int = 180, ticker: str = "TEST"):
    """n one-minute bars from 2026-01-02 09:30: p = 100 + 0.05·i + sin(i/8)."""
    start = datetime(2026, 1, 2, 9, 30)
    rows = []
    for i in range(n):
        p = 100 + 0.05 * i + math.sin(i / 8)
        rows.append((start + timedelta(minutes=i), ticker, "1min", p, p + 0.8, p - 0.7, p + 0.2, 1000 + i))
    return spark.createDataFrame(rows, PRICE_VOLUME)
