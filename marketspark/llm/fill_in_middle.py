"""Fill-in-the-middle training texts: a middle part is moved behind the rest.

A model learns to fill gaps from texts whose parts come as prefix, suffix, middle (``psm``) or suffix,
prefix, middle (``spm``), each after its marker.  Texts are cut between whole units, lines by default, at
two ranks that follow from a key and the document's id, so a rerun makes the same texts.

The cuts are found in an indexable skip list over the text's units: every lane links ``FAN`` times as many
units as the one below, and each link carries its width in units and in code points.  A search goes along
the highest lane while the next link stays within the wanted rank, then goes down a lane; the widths that
it passed add up to the rank and to the place in the text.

A text stays ``plain`` if it is null (then empty) or empty, holds a marker, or isn't drawn by ``rate``.  A null
id counts as an empty one.  Repeated rows give the same text each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = 7
#: Texts out of 100 that are rearranged, and of those the ones that start with the suffix.
RATE = 100
SUFFIX_FIRST = 50
LINES = r"[^\n]*\n|[^\n]+"
#: Before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Links of a lane that one link of the next lane spans.
FAN = 8


class UnitIndex:
    """An indexable skip list over units of the given widths in code points."""

    def __init__(self, widths: list[int]):
        self.units = len(widths)
        self._lanes = [([1] * len(widths), widths)]
        while len(widths) > FAN:
            units, widths = ([sum(lane[i:i + FAN]) for i in range(0, len(lane), FAN)] for lane in self._lanes[-1])
            self._lanes.append((units, widths))

    def place(self, rank: int) -> int:
        """The code points of the first ``rank`` units."""
        link = passed = place = 0
        for units, widths in reversed(self._lanes):
            link *= FAN
            while link < len(units) and passed + units[link] <= rank:
                passed += units[link]
                place += widths[link]
                link += 1
        return place


def _draw(group: int, key: int) -> Column:
    """An unsigned number of 32 bits drawn for the document, one per ``group``."""
    digest = F.sha2(F.concat(F.lit(f"{key}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("bigint")


def _cuts(unit: str):
    pattern = re.compile(unit)

    @F.pandas_udf("n bigint, low bigint, high bigint")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, first, second in batches:
            rows = []
            for text, a, b in zip(texts, first, second):
                index = UnitIndex([m.end() - m.start() for m in pattern.finditer(text)])
                low, high = sorted((a % (index.units + 1), b % (index.units + 1)))
                rows.append((index.units, index.place(low), index.place(high)))
            yield pd.DataFrame(rows, columns=["n", "low", "high"])

    return cuts.asNondeterministic()  # evaluated once, not once per use


def fill_in_middle(documents: DataFrame, key: int = KEY, rate: int = RATE, suffix_first: int = SUFFIX_FIRST,
                   unit: str = LINES, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``documents``.

    ``unit`` is a pattern whose matches follow each other without gaps; ``n`` counts them.
    """
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    text = F.col("text")
    cut = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "cut", _cuts(unit)(text, _draw(0, key), _draw(1, key)))
    marked = F.lit(False)
    for marker in markers:
        marked |= text.contains(marker)
    plain = (text == "") | marked | (_draw(2, key) % 100 >= rate)
    formed = cut.select(
        "doc_id", "text", F.col("cut.n").alias("n"),
        F.when(plain, "plain").when(_draw(3, key) % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.col("cut.low").cast("int").alias("low"), F.col("cut.high").cast("int").alias("high"))
    prefix = F.concat(before_prefix, F.substring(text, F.lit(1), F.col("low")))
    suffix = F.concat(before_suffix, F.substring(text, F.col("high") + 1, F.length(text)))
    middle = F.concat(before_middle, F.substring(text, F.col("low") + 1, F.col("high") - F.col("low")))
    moved = F.col("form") != "plain"
    return formed.select(
        "doc_id", "n", "form",
        F.when(moved, F.col("low").cast("bigint")).alias("prefix_chars"),
        F.when(moved, (F.col("high") - F.col("low")).cast("bigint")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``output`` was made from."""
    before_prefix, before_suffix, before_middle = markers

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        """What follows each marker, in the order of the output."""
        end, last = F.instr(output, second), F.instr(output, before_middle)
        begin, middle = F.lit(len(first) + 1), end + len(second)
        return (F.substring(output, begin, end - begin), F.substring(output, middle, last - middle),
                F.substring(output, last + len(before_middle), F.length(output)))

    prefix, suffix, middle = parts(before_prefix, before_suffix)
    suffix_too, prefix_too, middle_too = parts(before_suffix, before_prefix)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_too, middle_too, suffix_too)).otherwise(output))
