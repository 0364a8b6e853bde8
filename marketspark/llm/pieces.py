"""Tokenizing texts piece by piece, encoding each distinct piece once.

A byte-level BPE tokenizer first cuts a text with the pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

so a single space between two non-space characters always starts a new
pre-token.  Cutting the text before such a space therefore never changes
its tokens: the tokens of the text are those of its pieces in order.  Prose
repeats its pieces, so most of them are looked up instead of encoded.

Text without such spaces, as in Chinese or in long lists, leaves long pieces.
``cut_long`` cuts them at the other safe places: before white space that follows
something else, and before a sign that follows a letter or digit.  No pre-token
crosses these, and the pattern never looks back.  Only a single run of letters,
digits or signs can be longer, which is one pre-token to the tokenizer too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import regex

#: A space with a non-space character on either side.
BOUNDARY = re.compile(r" (?<=\S )(?=\S)")
#: Spaces that meet, or stand at an end of the text, where not every space is a boundary.
SPACES = re.compile(r"\s\s|^\s|\s$")
#: Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 2_000_000
#: Longer pieces are cut again, into parts of at least this many characters.
PART_CHARS = 10_000
#: Pieces longer than this are not remembered after their group.
LONG_PIECE = 64


def safe_cuts(special: Iterable[str] = ()) -> regex.Pattern:
    """Matches the empty places at which a text can be cut; ``special`` strings, free of white space, stay whole."""
    within = "".join(map(regex.escape, sorted(set("".join(special)))))
    return regex.compile(
        rf"(?<=[^\s\p{{White_Space}}])(?=\p{{White_Space}})|(?<=[\p{{L}}\p{{N}}])(?=[^\s\p{{L}}\p{{N}}{within}])")


def cut_long(text: str, cuts: regex.Pattern, size: int = PART_CHARS) -> list[str]:
    """``text`` in parts that each end at the first safe place after ``size`` characters."""
    parts, start = [], 0
    while len(text) - start > size and (found := cuts.search(text, start + size)):
        parts.append(text[start:found.start()])
        start = found.start()
    return [*parts, text[start:]]


class PieceEncoder:
    """What ``encode`` gives for each distinct piece, remembered up to ``limit`` pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 300_000):
        self._encode, self._limit = encode, limit
        # A text's first piece has no space before it, the others have; they are kept apart.
        self._first: dict[str, object] = {}
        self._later: dict[str, object] = {}

    def _learn(self, known: dict, pieces: set[str], before: str) -> list[str]:
        new = list(pieces - known.keys())
        if new:
            known.update(zip(new, self._encode([before + x for x in new])))
        return [x for x in new if len(x) > LONG_PIECE]

    def groups(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text the list of its pieces' codes, in order."""
        group, size = [], 0
        for text in texts:
            # Where no spaces meet, every one of them is a boundary, and plain splitting is faster.
            group.append(BOUNDARY.split(text) if SPACES.search(text) else text.split(" "))
            size += len(text) if text.isascii() else len(text.encode())
            if size >= GROUP_BYTES:
                yield from self._coded(group)
                group, size = [], 0
        yield from self._coded(group)

    def _coded(self, group: list[list[str]]) -> Iterator[list]:
        long_first = self._learn(self._first, {p[0] for p in group}, "")
        long_later = self._learn(self._later, set(chain.from_iterable(p[1:] for p in group)), " ")
        later = self._later.__getitem__
        for pieces in group:
            yield [self._first[pieces[0]], *map(later, pieces[1:])]
        for known, long in ((self._first, long_first), (self._later, long_later)):
            for x in long:
                del known[x]
            if len(known) > self._limit:
                known.clear()
