"""Token sequences in training order, as shards of fixed-stride records.

A trainer reads its data in a fixed pseudo-random order and must be able to
stop and go on at any record.  So the order is worked out once, ahead of time:

1. Each document is tokenized and ended by the end-of-text token.  A task joins its
   documents and cuts them into records of ``LENGTH`` tokens; only its last one is
   filled up with end-of-text.  Records are written once, numbered inside their task;
   the tasks' record counts turn that into one dense number ``0 .. n-1`` per record.
2. A keyed Feistel permutation of ``0 .. n-1`` gives each record its global
   slot.  The network permutes the next larger power of 4; a value that
   falls outside ``0 .. n-1`` is put through it again until it falls inside
   (cycle-walking), so slots are dense and unique, with no sort or join.
3. Slots are dealt out by range, sorted, and packed: shard ``k`` holds slots
   ``k * SHARD_RECORDS ..`` in order.  Slot ``s`` starts at byte
   ``(s % SHARD_RECORDS) * record_bytes`` of its shard.
4. The task that packs a shard writes it as a file.  Its name holds the shard's number
   and checksum, and it appears under that name only when it is complete.  A file
   that is there is kept, so a stopped run or a lost task can simply be repeated.

The same records, key and order of input files give the same slots.  Null and
empty texts have no tokens; a repeated row is written as often as it comes, and a document
without an id is listed as a null.  Special tokens' strings inside texts are
ordinary text, so no document can end itself.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.plans.store import materialize

#: How the byte-level vocabulary cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 512
SHARD_RECORDS = 8_192
ROUNDS = 6
KEY = 20_240_501

SHARD = "shard bigint, path string, first_slot bigint, records int, record_bytes int, crc32 bigint, doc_ids array<bigint>"
#: Ids pass through pandas as text, which would round large numbers beside a null.
SHARD_IN_PANDAS = SHARD.replace("array<bigint>", "array<string>")


def load_ranks(path: str) -> dict[bytes, int]:
    """Every token's bytes and id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(ranks_file: str) -> tuple[Callable[[str], bytes], bytes]:
    """One per Python worker: text to token bytes, and the end-of-text token's bytes."""
    import tiktoken

    ranks = load_ranks(ranks_file)
    end = len(ranks)
    kind = "H" if end < 2**16 else "I"
    encode = tiktoken.Encoding("records", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: array(kind, encode(text)).tobytes(), array(kind, [end]).tobytes()


def records(documents: DataFrame, ranks_file: str, length: int = LENGTH) -> DataFrame:
    """``block, place, doc_ids, n_tokens, tokens``: all texts, one after the other, in records of ``length`` tokens.

    ``tokens`` are little-endian unsigned integers of 2 bytes, or 4 for vocabularies of 65,536 tokens or more.
    ``doc_ids``, as text, are those of the documents with tokens in the record.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = _encoder(ranks_file)
        size, block, place = length * len(end), TaskContext.get().partitionId(), 0
        rows: list[tuple] = []
        rest, docs = b"", []  # what the last documents left over
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if not text:
                    continue
                tokens = rest + encode(text) + end
                docs.append(doc_id)
                whole = len(tokens) - len(tokens) % size
                for at in range(0, whole, size):
                    rows.append((block, place, docs, length, tokens[at:at + size]))
                    place, docs = place + 1, [doc_id]
                rest = tokens[whole:]
                docs = docs if rest else []
                if len(rows) * size > 4_000_000:
                    yield _record_frame(rows)
                    rows = []
        if rest:
            rows.append((block, place, docs, len(rest) // len(end), rest + end * ((size - len(rest)) // len(end))))
        yield _record_frame(rows)

    return documents.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, "block int, place bigint, doc_ids array<string>, n_tokens int, tokens binary")


def _record_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["block", "place", "doc_ids", "n_tokens", "tokens"])


def permute(numbers: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """The keyed permutation of ``0 .. n-1``, applied to ``numbers``."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def scramble(right: np.ndarray, turn: int) -> np.ndarray:
        x = right + np.uint64((key + 0x9E3779B97F4A7C15 * (turn + 1)) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) & mask

    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> shift, x & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ scramble(right, turn)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def slot(number: Column, n: int, key: int = KEY) -> Column:
    """The global slot of the record with that dense ``number``, of ``n`` records in all."""

    @F.pandas_udf("bigint")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, key))

    return permuted.asNondeterministic()(number)  # evaluated once, not once per use


def write_training_shards(documents: DataFrame, ranks_file: str, folder: str, length: int = LENGTH,
                          shard_records: int = SHARD_RECORDS, key: int = KEY) -> DataFrame:
    """Write all shards into ``folder``; one row per shard: its file, slots, checksum and the documents with tokens in it.

    ``folder`` is a path or address that every executor can open.
    """
    spark = documents.sparkSession
    cut = materialize(records(documents, ranks_file, length))
    counts = cut.groupBy("block").count().orderBy("block").collect()  # one row per task that wrote records
    starts, n = [], 0
    for row in counts:
        starts.append((row["block"], n))
        n += row["count"]
    if not n:
        return spark.createDataFrame([], SHARD)
    offsets = F.broadcast(spark.createDataFrame(starts, "block int, start bigint"))
    ordered = cut.join(offsets, "block").select(
        slot(F.col("start") + F.col("place"), n, key).alias("slot"), "doc_ids", "tokens")

    shards = -(-n // shard_records)
    tasks = min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards // 16))
    dealt = ordered.repartitionById(tasks, F.floor(
        F.floor(F.col("slot") / shard_records) * tasks / shards).cast("int")).sortWithinPartitions("slot")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, docs, data = [], [], []
        for batch in batches:
            for at, ids, tokens in zip(batch["slot"], batch["doc_ids"], batch["tokens"]):
                if slots and at // shard_records != slots[0] // shard_records:
                    yield _write_shard(folder, slots, docs, data, shard_records)
                    slots, docs, data = [], [], []
                slots.append(at)
                docs.extend(ids)
                data.append(tokens)
        if slots:
            yield _write_shard(folder, slots, docs, data, shard_records)

    # Written at once, so the files are there when this returns and reading the rows doesn't pack them again.
    return materialize(dealt.mapInPandas(pack, SHARD_IN_PANDAS).withColumn("doc_ids", F.col("doc_ids").cast("array<bigint>")))


def _write_shard(folder: str, slots: list[int], docs: list[str | None], data: list[bytes], shard_records: int) -> pd.DataFrame:
    packed = b"".join(data)
    shard, checksum = slots[0] // shard_records, zlib.crc32(packed)
    path = _write_once(folder, f"shard-{shard:08d}-{checksum:08x}.bin", packed)
    return pd.DataFrame({"shard": [shard], "path": [path], "first_slot": [slots[0]], "records": [len(slots)],
                         "record_bytes": [len(data[0])], "crc32": [checksum], "doc_ids": [list(dict.fromkeys(docs))]})


def _write_once(folder: str, name: str, data: bytes) -> str:
    """Write the file unless it is there in full; returns its path."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root.rstrip('/')}/{name}"
    if store.get_file_info(path).size != len(data):
        store.create_dir(root, recursive=True)
        part = f"{path}.{TaskContext.get().taskAttemptId()}.part"
        with store.open_output_stream(part) as out:
            out.write(data)
        store.move(part, path)
    return path
