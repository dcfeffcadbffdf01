"""Byte-level BPE encoding and decoding through one global table of words.

The split pattern cuts a text into words, and each word is encoded by itself.
Words repeat far more than texts do, so every distinct word is encoded once:

1. ``words``: documents are read in blocks; a block sends its distinct words,
   numbered by frequency, each to the shard that its hash names.
2. A shard gathers its words from all blocks, encodes each once, and sends the
   ids back under the words' numbers.  A common word is one entry per block,
   however often it occurs, so no shard gets a large share.
3. ``places``: the block, read again, sends the sequence of its words' numbers;
   joined with the ids by block, they give each document's ids in order.

Reading the documents twice is cheaper than storing the sequences.  The two
readings must agree, which a hash of the block's text checks: the documents
should come from files or a checkpoint.

Null text counts as empty, and an empty text has no ids.  Rows that share an id
stay separate.  Decoding gives back the bytes, of which the text was made.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from labmu.llm import vectors as v
from labmu.llm.packing import gather, pack, unpack
from labmu.llm.word_split import split

BLOCK_BYTES = 4 << 20


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: base64, a space, the rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class _Block:
    """The words of a block's texts, numbered from the most frequent on."""

    def __init__(self, column: pa.Array):
        self.data, offsets = v.buffers(column)
        starts, counts, hashes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
        # A few rows at a time: work on single characters takes many times their bytes.
        for row, stop in v.row_ranges(offsets):
            data = self.data[offsets[row]:offsets[stop]]
            start, first = split(data, offsets[row:stop + 1] - offsets[row])
            starts.append(start + offsets[row])
            counts.append(np.diff(first))
            hashes.append(v.span_hashes(data, start, np.append(start[1:], len(data))[:len(start)]))
        self.starts, self.first = np.concatenate(starts), np.cumsum(np.concatenate(counts))
        self.ends = np.append(self.starts[1:], len(self.data))[:len(self.starts)]
        self.hashes, self.example, self.inverse, counts = np.unique(
            np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
        self.order = np.argsort(-counts, kind="stable")

    def numbers(self) -> np.ndarray:
        number = np.empty(len(self.order), np.uint32)
        number[self.order] = np.arange(len(self.order), dtype=np.uint32)
        return number[self.inverse]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Number, hash and rows of each block that this task reads."""
    number = TaskContext.get().partitionId() << 32
    for batch in v.sliced(batches, "text", BLOCK_BYTES):
        data, _ = v.buffers(batch.column("text"))
        yield number, xxhash.xxh64_intdigest(data) >> 1, batch
        number += 1


def _send_words(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, check, batch in _blocks(batches):
            block = _Block(batch.column("text"))
            starts, ends = (x[block.example[block.order]] for x in (block.starts, block.ends))
            shard = (block.hashes[block.order] % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            names, cuts = np.unique(shard[order], return_index=True)
            rows = []
            for at in np.split(order, cuts[1:]) if len(names) else []:
                sizes = ends[at] - starts[at]
                rows.append(pack(np.diff(at, prepend=0).astype(np.uint32), sizes.astype(np.uint32),
                                  block.data[gather(starts[at], sizes)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array([number] * len(names), pa.int64()),
                 pa.array([check] * len(names), pa.int64()), pa.array(rows, pa.binary())],
                ["shard", "block", "check", "packed"])
    return run


def _encode_words(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words are cut already: the pattern takes each as a whole.
        encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks.value,
                                   special_tokens={}).encode_ordinary
        known: dict[bytes, bytes] = {}   # a word's ids as bytes take a fraction of a list
        for batch in batches:
            for row in range(batch.num_rows):
                step, sizes, letters = unpack(batch.column("packed")[row].as_py())
                data, ends = letters.tobytes(), np.cumsum(sizes, dtype=np.int64)
                ids = []
                for start, end in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
                    word = data[start:end]
                    found = known.get(word)
                    if found is None:
                        found = known[word] = array("I", encode(word.decode())).tobytes()
                    ids.append(found)
                packed = pack(step, np.fromiter(map(len, ids), np.uint32, len(ids)) // np.uint32(4),
                              np.frombuffer(b"".join(ids), np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block").slice(row, 1), batch.column("check").slice(row, 1),
                     pa.array([packed], pa.binary())], ["block", "check", "packed"])
    return run


def _send_places(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, check, batch in _blocks(batches):
            block = _Block(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([check]), pa.array([pack(block.numbers())], pa.binary()),
                 pa.array([batch.column("key").to_pylist()], pa.list_(kind)),
                 pa.array([np.diff(block.first)], pa.list_(pa.int64()))],
                ["block", "check", "packed", "keys", "counts"])
    return run


def _join(table: pa.Table) -> pa.Table:
    """A block's documents: the ids of its words in the order of their places."""
    rows = table.to_pylist()
    if len({r["check"] for r in rows}) != 1:
        raise ValueError("the documents changed between two readings; read them from files or a checkpoint")
    home = next(r for r in rows if r["keys"] is not None)
    numbers, sizes, ids = [], [], []
    for row in rows:
        if row["keys"] is None:
            step, size, found = unpack(row["packed"])
            numbers.append(np.cumsum(step, dtype=np.int64))
            sizes.append(size.astype(np.int64))
            ids.append(found)
    counts = np.array(home["counts"], np.int64)
    flat, lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)
    if numbers:
        size, flat_ids = np.concatenate(sizes), np.concatenate(ids).astype(np.int32)
        order = np.argsort(np.concatenate(numbers))
        size, start = size[order], (np.cumsum(size) - size)[order]
        places = unpack(home["packed"])[0]
        lengths = size[places]
        flat = flat_ids[gather(start[places], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    keys = pa.array(home["keys"], table.schema.field("keys").type.value_type)
    return pa.table([keys, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))],
                    ["key", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the token ids of the whole text."""
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType
    sent = (source.mapInArrow(_send_words(shards), "shard long, block long, check long, packed binary")
            .repartition("shard")
            .mapInArrow(_encode_words(spark.sparkContext.broadcast(ranks)), "block long, check long, packed binary"))
    homes = source.mapInArrow(
        _send_places(to_arrow_type(kind)),
        f"block long, check long, packed binary, keys array<{kind.simpleString()}>, counts array<long>")
    return (homes.unionByName(sent, allowMissingColumns=True).groupBy("block")
            .applyInArrow(_join, f"key {kind.simpleString()}, ids array<int>").withColumnRenamed("key", key))


class TokenBytes:
    """The table of tokens, to look ids up in."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes[gather(self.starts[ids], self.sizes[ids])].tobytes()


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """The rows with the bytes that their ids stand for, from the table of tokens."""
    sent = encoded.sparkSession.sparkContext.broadcast(TokenBytes(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sent.value.decode(r.values.to_numpy()) if r.is_valid else None for r in batch.column(ids)]
            yield batch.append_column(into, pa.array(rows, pa.binary()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(into, T.BinaryType())]))
