"""Benchmark items that training documents contain, word for word or edited.

An item leaks into a document if some stretch of it equals the item up to ``MAX_EDITS`` edits per
character (letters and digits in lower case, one space between words).  Comparing every stretch with
every item is out of the question, so likely places are found first:

1. An edited copy keeps some runs of characters whole.  For each item the longest seed length is taken
   at which a copy with all permitted edits, strewn at random, keeps a run of that length with a chance
   of at least ``RECALL``; the chance is computed, not guessed.  Every such run of the item is hashed
   and looked up at every character of the documents.  Copies with fewer edits are found more surely, and
   exact ones always.  Edits that are spread evenly break more runs.  But with one edit in five characters at
   most, four whole characters lie on either side of every edit, so such pairs of runs are looked up too, with
   the character between them left out in the item, in the document, or in both.  An evenly edited copy has a
   pair for every edit; ``PAIRS`` of them, shifted by nearly the same distance, are enough.
2. Around a hit, the item's short runs of characters that occur there are counted.  Where a single run was
   found, they have ``GRAM`` characters, and a place with fewer than nearly all randomly edited copies keep (two
   standard deviations below the mean) is dropped.  Where pairs were found, they have ``SIDE`` characters, of
   which an edit changes as many at most, and a place with fewer than the permitted edits leave is dropped.
3. The exact edit distance of the item to the best-fitting stretch around the place decides.

Items of any length and script are searched.  One of fewer than ``PHRASE`` words has to stand as words of
its own, so that "art" is not found in "party", except at ends in scripts without spaces.  Items without
letters and digits are in no document.

Every document is read once per part of the benchmark; parts are bounded in size, so that each fits
the executors' memory, and there is no shuffle.  Null and empty texts hold no items.  Repeated
documents and items are reported each.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 0.2
RECALL = 0.95
SEEDS = [1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 20]
GRAM = 5
#: Characters on either side of an edit.
SIDE = 4
#: The share of an item's permitted edits for which a pair of runs has to be found, and how far their shifts may differ.
PAIRS = 0.5
SHIFT = 16
PHRASE = 5
#: Thai to Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")
#: Characters of benchmark text handled in one pass over the documents.
PART_CHARS = 20_000_000
#: Characters of documents searched at a time.
GROUP_CHARS = 1_000_000
FILTER_BITS = 22

LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int,similarity:double>>"


def _untouched(length: int, edits: int, run: int) -> float:
    """The chance that none of the edits hits ``run`` given characters of ``length``."""
    return math.prod((length - run - i) / (length - i) for i in range(edits)) if length - run >= edits else 0.0


@lru_cache(maxsize=100_000)
def seed_recall(length: int, edits: int, seed: int) -> float:
    """The chance that ``length`` characters with that many edited ones keep ``seed`` neighbours whole."""
    if length > 2_000:  # more of the same text only raises the chance
        length, edits = 2_000, edits * 2_000 // length
    broken = sum((-1) ** j * math.comb(edits + 1, j) * math.comb(length - j * seed, edits)
                 for j in range(edits + 2) if length - j * seed >= edits)
    return 1 - broken / math.comb(length, edits)


@lru_cache(maxsize=100_000)
def seed_length(length: int, edits: int) -> int:
    """The longest seed that reaches ``RECALL``."""
    return max((s for s in SEEDS if s <= length and seed_recall(length, edits, s) >= RECALL), default=1)


@lru_cache(maxsize=100_000)
def least_grams(length: int, edits: int) -> int:
    """The fewest of its ``GRAM``-character runs that an edited copy keeps, up to two standard deviations."""
    n = length - GRAM + 1
    if n < 1:
        return 0
    one, two = _untouched(length, edits, GRAM), _untouched(length, edits, 2 * GRAM)
    near = sum(max(0, n - d) * _untouched(length, edits, GRAM + d) for d in range(1, GRAM))
    square = n * one + 2 * near + max(0, n - GRAM) * (n - GRAM + 1) * two
    return max(0, math.floor(n * one - 2 * math.sqrt(max(0.0, square - (n * one) ** 2))))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` characters from each place on."""
    factor = 0x9E3779B97F4A7C15
    out, n = codes.astype(np.uint64), 1
    for bit in f"{length:b}"[1:]:
        out = out[:max(0, len(out) - n)] * np.uint64(pow(factor, n, 2**64)) + out[n:]
        n *= 2
        if bit == "1":
            out = out[:-1] * np.uint64(factor) + codes[n:]
            n += 1
    out = out * np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0x94D049BB133111EB)
    return out


def pair_hashes(one: np.ndarray) -> list[np.ndarray]:
    """From the hashes of ``SIDE`` characters, those of as many and the next as many, at once or one character later."""
    pairs = [one[:max(0, len(one) - at)] * np.uint64(0x9E3779B97F4A7C15) + one[at:] for at in (SIDE, SIDE + 1)]
    return [x ^ (x >> np.uint64(29)) for x in pairs]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each Unicode character is a letter or digit."""
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _string(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def normal_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case texts as character codes with one space between words and around each text.

    Returns the codes of all texts, each after a line feed, which no text has; for each code its place in
    its text; and where each text's line feed stands.
    """
    codes = _codes("".join(f"\n {t} " for t in texts))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 3
    begins = np.cumsum(sizes) - sizes
    letters = _letters()[codes]
    letters[begins] = True
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    places = np.flatnonzero(kept)
    out = np.where(letters[places], codes[places], np.uint32(32))
    starts = np.searchsorted(places, begins)
    return out, places - np.repeat(begins, np.diff(np.append(starts, len(places)))) - 2, starts


def best_stretch(item: str, text: str) -> tuple[int, int]:
    """The fewest edits between ``item`` and any stretch of ``text``, and where the first such stretch ends.

    Dynamic programming over the text, a whole column in one integer (Myers, 1999).
    """
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for i, c in enumerate(text, 1):
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = (down | ~(across | up)) & full, up & across
        if more & top:
            edits += 1
        elif less & top:
            edits -= 1
        more, less = more << 1 & full, less << 1 & full
        free = same | down
        up, down = (less | ~(free | more)) & full, more & free
        if edits < best[0]:
            best = (edits, i)
    return best


class _Item:
    """An item's text as it is searched, the edits it may have, and the steps in which its places are told apart."""

    def __init__(self, item_id: int, words: str):
        few = words.count(" ") < PHRASE - 1
        before = " " if few and not UNSPACED.match(words[0]) else ""
        after = " " if few and not UNSPACED.match(words[-1]) else ""
        self.item_id, self.length, self.text = item_id, len(words), before + words + after
        self.edits = int(MAX_EDITS * len(words) + 1e-9)
        self.step = max(8, len(self.text) // 4)
        self.least = least_grams(len(self.text), self.edits), len(self.text) - SIDE + 1 - SIDE * self.edits

    @cached_property
    def grams(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Short hashes of its runs of ``GRAM`` and of ``SIDE`` characters, and how often each occurs."""
        return [np.unique(run_hashes(_codes(self.text), n) >> np.uint64(48), return_counts=True) for n in (GRAM, SIDE)]


class _Index:
    """The items of one part of the benchmark and the hashes of their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        codes, _, starts = normal_codes([text.lower() for _, text in items])
        texts = [_string(part[1:]).strip(" ") for part in np.split(codes, starts[1:])] if items else []
        self.items = [_Item(item_id, text) for (item_id, _), text in zip(items, texts) if text]
        self.steps = np.array([item.step for item in self.items], dtype=np.int64)
        self.pairs = np.array([max(2, PAIRS * item.edits) for item in self.items])
        self.column = np.zeros(1 << 16, dtype=np.int32)  # of each short run, while an item is counted
        by_seed: dict[int, list[int]] = {}
        for number, item in enumerate(self.items):
            by_seed.setdefault(seed_length(len(item.text), item.edits), []).append(number)
        # What is hashed at each place of the documents, and the places of the items with the same hash.
        self.runs = [(seed, *self._sorted(numbers, lambda codes, seed=seed: [run_hashes(codes, seed)]))
                     for seed, numbers in by_seed.items()]
        self.run_pairs = self._sorted(range(len(self.items)), lambda codes: pair_hashes(run_hashes(codes, SIDE))) if self.items else None

    def _sorted(self, numbers: Iterable[int], hashing: Callable[[np.ndarray], list[np.ndarray]]) -> tuple[np.ndarray, ...]:
        """The items' hashes in order, where each begins among the items and places that have it, and which there may be."""
        hashed = [(n, keys) for n in numbers for keys in hashing(_codes(self.items[n].text))]
        flat = np.concatenate([keys for _, keys in hashed])
        order = np.argsort(flat, kind="stable")
        keys, begins = np.unique(flat[order], return_index=True)
        maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        maybe[keys >> np.uint64(64 - FILTER_BITS)] = True
        owners = np.repeat(np.array([n for n, _ in hashed]), [len(k) for _, k in hashed])[order]
        offsets = np.concatenate([np.arange(len(k)) for _, k in hashed])[order]
        return keys, np.append(begins, len(flat)), owners, offsets, maybe

    def places(self, codes: np.ndarray, sides: np.ndarray) -> list[np.ndarray]:
        """Items that may stand in the text and which of their steps through it they would begin in.

        Both are in one number.  The first array has those found by single runs, the second by pairs of runs.
        """
        none = np.zeros(0, np.int64)
        if not self.items:
            return [none, none]
        runs = [cells for seed, *keys in self.runs for cells, _ in self._hits(run_hashes(codes, seed), self.steps, *keys)]
        close = np.full(len(self.steps), SHIFT)
        found = [x for asked in pair_hashes(sides) for x in self._hits(asked, close, *self.run_pairs)]
        cells, hits = map(np.concatenate, zip((none, none), *found))
        cells, of = np.unique(cells, return_inverse=True)
        hits = np.bincount(of, hits, len(cells))
        hits[:-1] += np.where(np.diff(cells) == 1, hits[1:], 0)  # shifts may lie on either side of a border
        number, shift = np.divmod(cells[hits >= self.pairs[cells >> 32]], 1 << 32)
        ends = [number << 32 | ((shift - (1 << 31)) * SHIFT + far) // self.steps[number] + (1 << 31) for far in (0, 2 * SHIFT - 1)]
        pairs = np.unique(np.concatenate(ends))
        return [np.setdiff1d(np.concatenate([none, *runs]), pairs), pairs]

    def _hits(self, asked: np.ndarray, widths: np.ndarray, keys: np.ndarray, begins: np.ndarray, owners: np.ndarray,
              offsets: np.ndarray, maybe: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and their shifts, in steps of the item's width, where hashes of the text are found, and how many are."""
        at = np.flatnonzero(maybe[asked >> np.uint64(64 - FILTER_BITS)])
        key = np.minimum(np.searchsorted(keys, asked[at]), len(keys) - 1)
        same = keys[key] == asked[at]
        at, low, counts = at[same], begins[key[same]], np.diff(begins)[key[same]]
        ends = np.cumsum(counts)
        for group in np.split(np.arange(len(at)), np.flatnonzero(np.diff(ends // 1_000_000)) + 1):
            times = counts[group]
            hit = np.repeat(low[group] - (np.cumsum(times) - times), times) + np.arange(times.sum())
            number = owners[hit]
            shift = (np.repeat(at[group], times) - offsets[hit]) // widths[number]
            yield np.unique(number << 32 | shift + (1 << 31), return_counts=True)

    def likely(self, item: _Item, begins: np.ndarray, grams: np.ndarray, way: int) -> np.ndarray:
        """Those of the places around which enough of the item's short runs occur."""
        if item.least[way] <= 0:
            return begins
        own, times = item.grams[way]
        self.column[own] = np.arange(1, len(own) + 1)
        around = np.arange(item.step + len(item.text) + 2 * item.edits)
        out = []
        for part in np.array_split(begins, 1 + len(begins) * len(around) // 2_000_000):
            held = np.zeros((len(part), len(own) + 1), dtype=bool)
            near = np.clip(part[:, None] + around, 0, len(grams) - 1)
            held[np.arange(len(part))[:, None], self.column[grams[near]]] = True
            out.append(part[held[:, 1:] @ times >= item.least[way]])
        self.column[own] = 0
        return np.concatenate(out)

    def leaks(self, texts: list[str]) -> list[list[dict]]:
        """For each lower-case text the items within the permitted edits, each once, where it has the fewest."""
        codes, origin, starts = normal_codes(texts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        sides = run_hashes(codes, SIDE)
        grams = [x >> np.uint64(48) for x in (run_hashes(codes, GRAM), sides)]
        limits = np.append(starts, len(codes))
        found = []
        for way, cells in enumerate(self.places(codes, sides)):
            firsts = np.flatnonzero(np.diff(cells >> 32, prepend=-1))
            found += [(number, way, (own & 0xFFFFFFFF) - (1 << 31))
                      for number, own in zip((cells[firsts] >> 32).tolist(), np.split(cells, firsts[1:]))]
        for number, way, own in found:
            item = self.items[number]
            size = item.step + len(item.text) + 2 * item.edits
            for begin in self.likely(item, own * item.step - item.edits, grams[way], way).tolist():
                # A place at a border may concern the text on either side of it.
                first = max(0, int(np.searchsorted(starts, begin, "right")) - 1)
                for doc in range(first, int(np.searchsorted(starts, begin + size))):
                    known = best.get((doc, number), (item.edits + 1, 0, 0))
                    low, high = max(begin, int(limits[doc]) + 1), min(begin + size, int(limits[doc + 1]))
                    if known[0] and high - low >= len(item.text) - item.edits:
                        edits, start, end = _fit(item.text, _string(codes[low:high]), item.edits)
                        if edits < known[0]:
                            best[doc, number] = edits, low + start, low + end
        out: list[list[dict]] = [[] for _ in texts]
        for (doc, number), (edits, start, end) in best.items():
            item = self.items[number]
            start, end = start + int(codes[start] == 32), end - int(codes[end - 1] == 32)
            out[doc].append({"item_id": item.item_id, "start": int(origin[start]), "end": int(origin[end - 1]) + 1,
                             "edits": edits, "similarity": 1 - edits / item.length})
        return out


def _fit(item: str, text: str, limit: int) -> tuple[int, int, int]:
    """The fewest edits between ``item`` and any stretch of ``text``, and that stretch if they are within the limit."""
    at = text.find(item)
    if at >= 0:
        return 0, at, at + len(item)
    edits, end = best_stretch(item, text)
    if edits > limit:
        return edits, 0, 0
    _, length = best_stretch(item[::-1], text[:end][::-1])
    return edits, end - length, end


def leaked_items(text: Column, items: list[tuple[int, str]]) -> Column:
    """The ``items`` (id and text) found in ``text``: their place in its lower-case form, and the edits."""

    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = _Index(items)
        for texts in batches:
            out: list[list] = []
            group: list[str] = []
            size = 0
            for one in texts:
                group.append(one.lower())
                size += len(one)
                if size > GROUP_CHARS:
                    out += index.leaks(group)
                    group, size = [], 0
            yield pd.Series(out + (index.leaks(group) if group else []), dtype=object)

    return search.asNondeterministic()(F.coalesce(text, F.lit("")))  # evaluated once, not once per use


def benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in parts of at most ``PART_CHARS`` characters, or of one item."""
    part, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if part and size + len(row["text"]) > PART_CHARS:
            yield part
            part, size = [], 0
        part.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if part:
        yield part


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits, similarity`` for every item that a document contains."""
    passes = [documents.select("doc_id", F.explode(leaked_items(F.col("text"), part)).alias("leak")).select("doc_id", "leak.*")
              for part in benchmark_parts(benchmark)]
    none = documents.sparkSession.createDataFrame(
        [], "doc_id bigint, item_id bigint, start int, end int, edits int, similarity double")
    return reduce(DataFrame.unionByName, passes) if passes else none


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item, with their own columns."""
    for part in benchmark_parts(benchmark):
        searched = documents.select(F.struct(*documents.columns).alias("row"), leaked_items(F.col("text"), part).alias("leaks"))
        documents = searched.where(F.size("leaks") == 0).select("row.*")
    return documents
