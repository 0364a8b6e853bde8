"""Coercion of vendor number text.

Prices are read as doubles; NULL, empty, non-numeric and non-finite text
(``NaN``, ``inf``, overflow such as ``1e400``) are missing.  Volumes are
read the same way, rounded half to even and default to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
# Decimal or exponent text; Java would also read 10d, 10f and 0x1p3 as numbers.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_or_null(x: Column) -> Column:
    """Keep finite doubles; NaN and infinities become NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation of a group's rows, none of them NULL; NULL if either side is constant.

    Spark's own ``corr`` fails on constant columns in ANSI mode.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def parse_number(text: Column) -> Column:
    """Number text to a finite double, or NULL."""
    text = text.cast("string")
    return finite_or_null(F.when(text.rlike(NUMBER), text.try_cast("double")))


def parse_volume(text: Column) -> Column:
    """Volume text to a bigint: rounded half to even, missing is 0."""
    return F.coalesce(F.bround(parse_number(text), 0).try_cast("bigint"), F.lit(0).cast("bigint"))
