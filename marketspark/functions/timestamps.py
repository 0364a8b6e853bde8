"""Vendor time text to ``timestamp_ntz``.

Accepted forms, tried in this order: ``yyyyMMdd'T'HHmmss``,
``yyyyMMdd'T'HHmm``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` and ISO 8601
date-times with an optional fraction and an optional ``Z`` or UTC offset.
The offset is dropped, not applied: the wall clock is kept.  Impossible
dates and every other text give NULL.

Everything is a native column expression: the compact forms are rewritten
to ISO text with ``regexp_replace`` and all forms are cast with
``try_cast(... as timestamp_ntz)``, so the result never depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_SECONDS = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$"
COMPACT_MINUTES = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})$"
PLAIN_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
PLAIN_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?$"


def iso_text(text: Column) -> Column:
    """Rewrite any accepted form to ISO text without offset; NULL otherwise."""
    return (
        F.when(text.rlike(COMPACT_SECONDS), F.regexp_replace(text, COMPACT_SECONDS, "$1-$2-$3 $4:$5:$6"))
        .when(text.rlike(COMPACT_MINUTES), F.regexp_replace(text, COMPACT_MINUTES, "$1-$2-$3 $4:$5:00"))
        .when(text.rlike(PLAIN_SECONDS) | text.rlike(PLAIN_DATE), text)
        .when(text.rlike(ISO_DATETIME), F.regexp_replace(text, ISO_DATETIME, "$1"))
    )


def parse_vendor_time(text: Column) -> Column:
    """Parse vendor time text to ``timestamp_ntz`` (NULL when no form fits)."""
    return iso_text(text).try_cast("timestamp_ntz")


EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_to_ntz(amount: Column, unit: str) -> Column:
    """Epoch ``SECOND`` or ``MILLISECOND`` count (UTC) to a UTC wall clock.

    Adds the count to the NTZ epoch, so no session time zone is involved.
    """
    return F.timestamp_add(unit, amount.cast("bigint"), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def format_ntz(ts: Column) -> Column:
    """Show a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
