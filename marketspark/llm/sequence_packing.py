"""Packing documents into as few training sequences of a fixed length as possible.

A document's tokens end with one end token.  Longer documents than a sequence are cut into whole sequences, and
what is left over comes first.  So a piece has 1 to ``length`` tokens, and pieces of one size are alike to the
packing: only the number of pieces of each size reaches the driver.

Sequences of equal contents are planned together.  Best fit, largest pieces first, gives a first plan.  A local
search then takes the emptiest sequences and moves a piece out of them, exchanges one for one, or two for one, with
other underfull sequences, always so that the sum of squared fills grows.  Emptied sequences vanish.  It ends when
no more sequences can vanish, no exchange helps, or after ``SEARCH_STEPS`` exchanges; the plan is whole at any time.
The work of both depends on the number of sizes, not on that of the documents.

The pieces are numbered within their size, and the plan says where each number goes.  Null and empty texts have the
end token only.  Repeated rows are packed each.  The end-of-text token's own string inside a text counts as that token.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.training_order import PATTERN, load_ranks
from marketspark.plans.store import materialize

LENGTH = 2_048
END = 0
END_OF_TEXT = "<|endoftext|>"
SEARCH_STEPS = 3_000

#: What a sequence holds: ``(size, pieces of that size)``, largest first.
Content = tuple[tuple[int, int], ...]


# ---------------------------------------------------------------------------
# The plan
# ---------------------------------------------------------------------------
def best_fit(sizes: dict[int, int], length: int) -> Counter[Content]:
    """Sequences for ``sizes[s]`` pieces of each size ``s``: every piece goes where it leaves least room."""
    by_room: dict[int, list[tuple[Content, int]]] = defaultdict(list)
    rooms: list[int] = []

    def keep(content: Content, room: int, sequences: int) -> None:
        if sequences:
            if room not in by_room:
                insort(rooms, room)
            by_room[room].append((content, sequences))

    for size in sorted(sizes, reverse=True):
        left = sizes[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                content, sequences = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            else:
                room, content, sequences = length, (), left
            most = room // size
            filled = min(sequences, left // most)
            keep((*content, (size, most)), room - most * size, filled)
            left, sequences = left - filled * most, sequences - filled
            if left and sequences:
                keep((*content, (size, left)), room - left * size, 1)
                left, sequences = 0, sequences - 1
            if content:
                keep(content, room, sequences)
    plan: Counter[Content] = Counter()
    for content, sequences in (one for some in by_room.values() for one in some):
        plan[content] += sequences
    return plan


def fill(content: Content) -> int:
    return sum(size * pieces for size, pieces in content)


def _changed(content: Content, out: tuple[int, ...], into: tuple[int, ...]) -> Content:
    pieces = Counter(dict(content))
    pieces.subtract(out)
    pieces.update(into)
    return tuple(sorted(((s, n) for s, n in pieces.items() if n), reverse=True))


class _Choices:
    """None, one or two pieces of a sequence, and their tokens."""

    def __init__(self, content: Content):
        sizes = [s for s, _ in content]
        self.pieces = [(), *((s,) for s in sizes), *combinations(sizes, 2), *((s, s) for s, n in content if n > 1)]
        self.tokens = np.array([sum(p) for p in self.pieces])
        self.number = np.array([len(p) for p in self.pieces])


def exchange(plan: Counter[Content], length: int, steps: int = SEARCH_STEPS) -> Counter[Content]:
    """``plan`` after exchanges between underfull sequences, with fewer sequences if that can be."""
    plan = Counter(plan)
    needed = -(-sum(fill(c) * n for c, n in plan.items()) // length)
    underfull = {c: fill(c) for c in plan if fill(c) < length}
    choices: dict[Content, _Choices] = {}
    helpless: set[Content] = set()
    while steps and plan.total() > needed and len(helpless) < len(underfull):
        giver = min(underfull.keys() - helpless, key=lambda c: (underfull[c], c))
        takers = list(underfull)
        for c in takers:
            if c not in choices:
                choices[c] = _Choices(c)
        of = np.repeat(np.arange(len(takers)), [len(choices[c].tokens) for c in takers])
        back, number = (np.concatenate([getattr(choices[c], x) for c in takers]) for x in ("tokens", "number"))
        filled = np.array([underfull[c] for c in takers])[of]
        # Sequences of equal contents take part in the exchange together, half of them on either side if they are both.
        times = np.array([plan[c] // 2 if c == giver else min(plan[c], plan[giver]) for c in takers])[of]
        best, found = 0, None
        for given in choices[giver].pieces[1:]:
            more = sum(given) - back
            allowed = (more > 0) & (more <= length - filled) & (number + len(given) <= 3)
            gain = np.where(allowed, times * more * (filled - underfull[giver] + more), 0)
            at = int(gain.argmax())
            if gain[at] > best:
                best, found = gain[at], (given, at)
        if found is None:
            helpless.add(giver)
            continue
        given, at = found
        taker = takers[of[at]]
        returned = choices[taker].pieces[at - int(np.searchsorted(of, of[at]))]
        for content, change in ((giver, -1), (taker, -1), (_changed(giver, given, returned), 1),
                                (_changed(taker, returned, given), 1)):
            plan[content] += change * int(times[at])
            if not content or plan[content] <= 0:  # an emptied sequence is gone
                del plan[content]
                underfull.pop(content, None)
            elif fill(content) < length:
                underfull[content] = fill(content)
        helpless &= underfull.keys()
        steps -= 1
    return plan


def places(plan: Counter[Content]) -> np.ndarray:
    """Rows ``size, first number, first sequence, pieces of that size in a sequence, offset``, sorted.

    Pieces of a size are numbered from 0; a row holds for the numbers from its first one up to the next row's.
    """
    rows, numbered, sequence = [], Counter(), 0
    for content, sequences in sorted(plan.items()):
        offset = 0
        for size, pieces in content:
            rows.append((size, numbered[size], sequence, pieces, offset))
            numbered[size] += pieces * sequences
            offset += size * pieces
        sequence += sequences
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


# ---------------------------------------------------------------------------
# The documents
# ---------------------------------------------------------------------------
@lru_cache(maxsize=2)
def _encoder(ranks_file: str) -> Callable[[str], bytes]:
    """One per Python worker: text to token ids, as little-endian unsigned integers of 4 bytes."""
    import tiktoken

    ranks = load_ranks(ranks_file)
    encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def token_pieces(documents: DataFrame, ranks_file: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """``doc_id, piece, start, length, tokens``, and ``task, number``: which of the task's pieces of that length it is."""
    names = ["doc_id", "piece", "start", "length", "tokens", "task", "number"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, task = _encoder(ranks_file), np.array([end], "<u4").tobytes(), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()

        def written(rows: list[tuple], ids: pa.Array) -> pa.RecordBatch:
            at, piece, start, size, tokens, number = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size),
                 pa.array(tokens, pa.binary()), pa.array([task] * len(rows), pa.int32()), pa.array(number)], names=names)

        for batch in batches:
            ids, rows, held = batch.column("doc_id"), [], 0
            for at, text in enumerate(batch.column("text")):
                tokens = encode(text.as_py()) + last
                n = len(tokens) // 4
                starts = [0, *range(n % length or length, n, length)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((at, piece, start, stop - start, tokens[4 * start:4 * stop], seen[stop - start]))
                    seen[stop - start] += 1
                held += len(tokens)
                if held > 8_000_000:
                    yield written(rows, ids)
                    rows, held = [], 0
            if rows:
                yield written(rows, ids)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, tokens binary, task int, number bigint")


def pack_documents(documents: DataFrame, ranks_file: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """``doc_id, piece, start, length, tokens, sequence_id, offset`` for every piece of every document.

    ``tokens`` are little-endian unsigned integers of 4 bytes; ``ranks_file`` is a path every executor can open.
    """
    pieces = materialize(token_pieces(documents, ranks_file, length, end))
    counts = materialize(pieces.groupBy("length", "task").count())
    sizes = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = places(exchange(best_fit(sizes, length), length))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = materialize(counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        size, first, sequence, together, offset = table.T
        begins = np.searchsorted(size, np.arange(length + 2))
        for lengths, numbers in batches:
            lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
            row = np.empty(len(lengths), dtype=np.int64)
            for s in np.unique(lengths):
                of = lengths == s
                row[of] = begins[s] + np.searchsorted(first[begins[s]:begins[s + 1]], numbers[of], side="right") - 1
            turn, at = np.divmod(numbers - first[row], together[row])
            yield pd.DataFrame({"sequence_id": sequence[row] + turn, "offset": offset[row] + at * lengths})

    placed = pieces.join(firsts, ["length", "task"]).withColumn(
        "at", place.asNondeterministic()(F.col("length"), F.col("first") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "tokens", "at.sequence_id", "at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, tokens, doc_ids, offsets``: every sequence as a trainer reads it."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))  # at most a sequence's length
    return packed.groupBy("sequence_id").agg(in_order.alias("p")).select(
        "sequence_id", F.aggregate("p.tokens", F.lit(b""), lambda whole, x: F.concat(whole, x)).alias("tokens"),
        F.col("p.doc_id").alias("doc_ids"), F.col("p.offset").alias("offsets"))
