"""Story ids and packed story text.

A story id is the vendor prefix, ``_`` and the first 24 hex digits of the
SHA-256 of the identifying parts joined by ``|``.  A NULL, empty or
numeric-zero part counts as the empty string.  The packed text holds the
lines ``Provider:``, ``Title:``, ``Source:`` and ``URL:``, a blank line and
the body, with trailing white space removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it, as a regex character class.
WHITE_SPACE = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
TRAILING_SPACE = WHITE_SPACE + "+$"
NUMERIC_ZERO = r"^-?0+(\.0+)?([eE][+-]?\d+)?$"


def trimmed(text: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(text, f"^{WHITE_SPACE}+|{TRAILING_SPACE}", "")


def nonzero(number: Column) -> Column:
    """A vendor's numeric id as text; NULL for 0, which stands for no id."""
    text = number.cast("string")
    return F.when(~text.rlike(NUMERIC_ZERO), text)


def story_id(prefix: str, *parts: Column) -> Column:
    """``prefix_`` and 24 hex digits of SHA-256 over the parts joined by '|'."""
    joined = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.concat(F.lit(prefix + "_"), F.substring(F.sha2(joined, 256), 1, 24))


def pack_story_text(provider_label: str, title: Column, body: Column, url: Column, source: Column) -> Column:
    """The stored full text of a story."""
    packed = F.concat_ws(
        "\n",
        F.concat(F.lit("Provider: " + provider_label)),
        F.concat(F.lit("Title: "), F.coalesce(title, F.lit(""))),
        F.concat(F.lit("Source: "), F.coalesce(source, F.lit(""))),
        F.concat(F.lit("URL: "), F.coalesce(url, F.lit(""))),
        F.lit(""),
        F.coalesce(body, F.lit("")),
    )
    return F.regexp_replace(packed, TRAILING_SPACE, "")
