"""Web addresses judged by a list of hosts and paths, held as a sorted array of digests.

The list's entries are turned into 64-bit xxHash keys, sorted, and written
to one file with the entries' full text.  Spark hands the file to every
executor, whose workers map it into memory, so all of them share one copy and
only the pages that are touched are read.  An address gives rise to a few
strings that an entry could hold; their keys are looked up by binary search,
a whole batch at once, and a hit counts only if the stored text is the same,
so two texts with one key can't be confused.

Entries are of two kinds:

* rules, ``host/path`` with ``allow`` or ``block``: they hold for the host and
  its subdomains where the address's path starts with the rule's; the longest wins;
* blocked words: an address that no rule fits is blocked if its host has such a
  word between dots and hyphens, and allowed otherwise.

Null addresses and those without ``://`` have an empty host and path, fit no
rule and are allowed.  Repeated rows are judged each.
"""

from __future__ import annotations

import re
import string
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host, path and verdict of the standing rules.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Parts of host names that sell gambling, drugs, sex, fakes or fast money.
BLOCKED_WORDS = [
    "bet", "bets", "betting", "casino", "casinos", "gambling", "jackpot", "lottery", "poker", "slots",
    "cialis", "pharmacy", "pill", "pills", "viagra", "adult", "escort", "porn", "sex", "xxx",
    "replica", "replicas", "warez", "payday",
]
VERDICTS = ["allow", "block"]
#: Largest index file that is sent to the executors.
MAX_BYTES = 1 << 30


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, ASCII letters in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class DigestIndex:
    """A file of sorted keys, verdicts and texts: ``write`` makes it, an instance maps it into memory."""

    @staticmethod
    def write(file: Path, entries: dict[str, int]) -> None:
        keyed = sorted((xxhash.xxh64_intdigest(text), text, verdict) for text, verdict in entries.items())
        texts = [text.encode() for _, text, _ in keyed]
        head = np.array([len(keyed)], "<u8")
        parts = [head, np.array([k for k, _, _ in keyed], "<u8"), np.cumsum([0, *map(len, texts)]).astype("<u8"),
                 np.array([v for _, _, v in keyed], "u1")]
        size = sum(p.nbytes for p in parts) + sum(map(len, texts))
        if size > MAX_BYTES:
            raise ValueError(f"the address list needs {size} bytes; at most {MAX_BYTES} are sent to executors")
        file.write_bytes(b"".join([*(p.tobytes() for p in parts), *texts]))

    def __init__(self, file: str):
        data = np.memmap(file, "u1", "r")
        n = int(data[:8].view("<u8")[0])
        self.keys = data[8:8 + 8 * n].view("<u8")
        self._ends = data[8 + 8 * n:16 + 16 * n].view("<u8")
        self._verdicts = data[16 + 16 * n:16 + 17 * n]
        self._texts = data[16 + 17 * n:]

    def find(self, texts: list[str]) -> list[int]:
        """The verdict number of each text, or -1 where the list doesn't hold it."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        at = np.searchsorted(self.keys, keys)
        out = [-1] * len(texts)
        inside = at < len(self.keys)
        hits = np.flatnonzero(inside)[self.keys[at[inside]] == keys[inside]]
        for i in hits.tolist():
            wanted, j = texts[i].encode(), int(at[i])
            while j < len(self.keys) and self.keys[j] == keys[i]:
                if bytes(self._texts[int(self._ends[j]):int(self._ends[j + 1])]) == wanted:
                    out[i] = int(self._verdicts[j])
                    break
                j += 1
        return out


@lru_cache(maxsize=4)
def _open_index(name: str) -> DigestIndex:
    return DigestIndex(SparkFiles.get(name))


def candidates(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """The rule texts that would fit the address, longest first (the longer host first among equals)."""
    labels = host.split(".")
    suffixes = [".".join(labels[i:]) for i in range(len(labels))]
    found = [(s, path[:n]) for s in suffixes for n in path_lengths if n <= len(path)]
    return [h + p for h, p in sorted(found, key=lambda r: (-len(r[0]) - len(r[1]), -len(r[0])))]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = tuple(RULES),
               blocked_words: Iterable[str] = tuple(BLOCKED_WORDS)) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``."""
    rules = list(rules)
    entries = {h + p: VERDICTS.index(v) for h, p, v in rules} | {f"*{w}": VERDICTS.index("block") for w in blocked_words}
    path_lengths = sorted({len(p) for _, p, _ in rules})
    name = f"url-list-{uuid4().hex}"
    file = Path(tempfile.mkdtemp(prefix="url-list-")) / name
    DigestIndex.write(file, entries)
    pages.sparkSession.sparkContext.addFile(str(file))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = _open_index(name)
        for hosts, paths in batches:
            fitting = [candidates(h, p, path_lengths) if h else [] for h, p in zip(hosts, paths)]
            words = [[f"*{w}" for w in re.split(r"[.-]", h) if w] for h in hosts]
            asked = [x for both in zip(fitting, words) for part in both for x in part]
            answers = iter(index.find(asked))
            rows = []
            for fit, word in zip(fitting, words):
                by_rule = [(text, v) for text in fit if (v := next(answers)) >= 0]
                by_word = max([next(answers) for _ in word], default=-1)
                rule, verdict = by_rule[0] if by_rule else (None, max(by_word, 0))
                rows.append((rule, VERDICTS[verdict]))
            yield pd.DataFrame(rows, columns=["rule", "verdict"])

    split = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    return split.withColumn("j", judge.asNondeterministic()("host", "path")).select(
        "page_id", "host", "path", "j.rule", "j.verdict")
