"""Factor values on the 180-bar minute series, worked out from the definitions."""

from __future__ import annotations

import pytest

from marketspark.operators.factors import factor_rows
from tests.fixtures import minute_bars

# factor: (first index, rows, value at the last bar)
EXPECTED = {
    "return_1": (1, 179, -0.000630),
    "log_return_1": (1, 179, -0.000630),
    "rolling_return_5": (5, 175, -0.003329),
    "rolling_return_10": (10, 170, -0.005816),
    "rolling_return_20": (20, 160, -0.002105),
    "volatility_5": (5, 175, 0.000023),
    "volatility_10": (10, 170, 0.000119),
    "volatility_20": (20, 160, 0.000574),
    "sma_5": (4, 176, 108.918624),
    "sma_10": (9, 171, 109.091463),
    "sma_20": (19, 161, 109.221890),
    "sma_50": (49, 131, 107.927373),
    "ema_12": (0, 180, 109.032424),
    "ema_26": (0, 180, 108.809594),
    "macd": (0, 180, 0.222831),
    "macd_signal": (0, 180, 0.381121),
    "macd_hist": (0, 180, -0.158291),
    "rsi_14": (17, 107, 2.785803),
    "kdj_k": (8, 172, 43.851301),
    "kdj_d": (10, 170, 44.422772),
    "kdj_j": (10, 170, 42.708358),
    "atr_14": (13, 167, 1.500000),
    "boll_mid_20": (19, 161, 109.221890),
    "boll_upper_20": (19, 161, 109.644116),
    "boll_lower_20": (19, 161, 108.799664),
    "boll_width_20": (19, 161, 0.007732),
    "obv": (0, 180, 46352.000000),
    "volume_sma_20": (19, 161, 1169.500000),
    "volume_ratio_20": (19, 161, 1.008123),
    "hl_spread_pct": (0, 180, 0.013790),
    "close_position_in_range": (0, 180, 0.600000),
    "momentum_10": (10, 170, -0.636334),
    "roc_10": (10, 170, -0.581595),
    "williams_r_14": (13, 167, -58.580892),
    "cci_20": (19, 161, -171.283837),
    "zscore_20": (19, 161, -2.114433),
}


@pytest.fixture(scope="module")
def rows(spark):
    pdf = factor_rows(minute_bars(spark)).toPandas()
    return pdf.sort_values(["factor_name", "ts"])


def test_total_rows(rows):
    assert len(rows) == 6028


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_factor(rows, name):
    first, count, last = EXPECTED[name]
    got = rows[rows.factor_name == name]
    assert len(got) == count
    assert got.factor_value.iloc[-1] == pytest.approx(last, abs=1e-6)
    minutes = (got.ts.iloc[0] - got.ts.min()).total_seconds()
    assert minutes == 0
