"""Token ids in compact files: range coding with asymmetric numeral systems.

One table of token frequencies, counted over the whole corpus, serves all files.
Ids are coded in blocks of whole documents.  A block has many interleaved coders
with states of their own, so NumPy codes a step of all at once, and it holds the
states it starts from and a checksum: any block can be read by itself.

Files are Parquet tables of blocks, in ascending order of the documents' key
(null first, then rows of one key by their ids), so they can be read from
wherever Spark reads.  Null text counts as empty; every document ends with the
end id.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from labmu.llm import vectors as v
from labmu.llm.packing import gather, pack, unpack
from labmu.llm.word_split import split_apart
from labmu.session import ensure_checkpoint_dir

TOTAL_BITS = 20           # frequencies add up to two to this power
LOW = np.uint64(1 << 31)  # states stay between this and 2**63
CODERS = 1024
BLOCK_BYTES = 4 << 20     # text encoded at once
BLOCK_IDS = 1 << 18
_KNOWN_WORDS = 1 << 21    # words whose ids a process remembers


class WordEncoder:
    """Encodes texts word by word, each distinct word once while it is remembered."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # Words come normalized and apart, so only their bytes are left to map.
        self.tokenizer.normalizer = None
        self.tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.hashes, self.starts, self.sizes = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.hashes) > _KNOWN_WORDS:
            self.hashes, self.starts, self.sizes = self.hashes[:0], self.starts[:0], self.sizes[:0]
            self.ids = self.ids[:0]
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        new = np.flatnonzero(self.hashes[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if not len(new):
            return
        raw = data.tobytes()
        words = b" ".join([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
        # Words stand apart, so each is cut out again just as it is.
        found = self.tokenizer.encode(words.decode(), add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
        first = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
        at = np.searchsorted(self.hashes, hashes[new])
        self.hashes = np.insert(self.hashes, at, hashes[new])
        self.starts = np.insert(self.starts, at, first)
        self.sizes = np.insert(self.sizes, at, sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts and how many each text has."""
        # Letters change one by one, without the word-final form of sigma.
        lowered = [unicodedata.normalize("NFC", t.as_py() or "").replace("Σ", "σ").lower() for t in texts]
        data, offsets = v.buffers(pa.array(lowered, pa.large_string()))
        starts, ends, first = split_apart(data, offsets)
        hashes, example, inverse = np.unique(v.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self._learn(data, hashes, starts[example], ends[example])
        at = np.searchsorted(self.hashes, hashes)[inverse]
        sizes = self.sizes[at]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[gather(self.starts[at], sizes)], np.diff(totals[first])


@lru_cache(1)
def _encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this process, which remembers words from one task to the next."""
    return WordEncoder(vocabulary)


def encode(docs: DataFrame, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``packed``: the ids of each text and the end id, as compact bytes."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for batch in v.sliced(batches, "text", BLOCK_BYTES):
            ids, counts = encoder.encode(batch.column("text"))
            rows = [pack(np.append(x, np.uint32(end_id))) for x in np.split(ids, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(rows, pa.binary())], ["key", "packed"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, packed binary"))


class Frequencies:
    """Share of every id in the corpus, in units that add up to 2 ** TOTAL_BITS."""

    def __init__(self, counts: np.ndarray):
        total = 1 << TOTAL_BITS
        seen = counts > 0
        if seen.sum() > total:
            raise ValueError(f"more than {total} distinct ids")
        spare = total - int(seen.sum())
        size = seen + np.floor(counts * (spare / max(1, counts.sum()))).astype(np.int64)
        size[np.argmax(counts)] += total - size.sum()
        self.size = size.astype(np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self.id_at = np.repeat(np.arange(len(size), dtype=np.uint32), size)

    def write(self, ids: np.ndarray) -> bytes:
        """Code ids, the last first, as they are read from the first on."""
        steps = -(-len(ids) // CODERS)
        table = np.full(steps * CODERS, np.argmax(self.size), np.int64)
        table[:len(ids)] = ids
        state, words = np.full(CODERS, LOW, np.uint64), []
        bits, half = np.uint64(TOTAL_BITS), np.uint64(32)
        for row in table.reshape(steps, CODERS)[::-1]:
            size = self.size[row]
            full = state >= size << np.uint64(63 - TOTAL_BITS)
            words.append(state[full].astype(np.uint32))
            state[full] >>= half
            whole, rest = np.divmod(state, size)
            state = (whole << bits) + rest + self.start[row]
        return state.astype("<u8").tobytes() + b"".join(w.astype("<u4").tobytes() for w in reversed(words))

    def read(self, coded: bytes, count: int) -> np.ndarray:
        state = np.frombuffer(coded, "<u8", CODERS).copy()
        words, at = np.frombuffer(coded, "<u4", offset=8 * CODERS), 0
        steps = -(-count // CODERS)
        out = np.empty((steps, CODERS), np.uint32)
        bits, half, last = np.uint64(TOTAL_BITS), np.uint64(32), np.uint64((1 << TOTAL_BITS) - 1)
        for row in range(steps):
            place = state & last
            found = out[row] = self.id_at[place]
            state = self.size[found] * (state >> bits) + place - self.start[found]
            low = np.flatnonzero(state < LOW)
            state[low] = state[low] << half | words[at:at + len(low)]
            at += len(low)
        return out.ravel()[:count]


def count_ids(encoded: DataFrame, ids: int) -> Frequencies:
    """Frequencies of all ids below ``ids`` over the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ids, np.int64)
        for batch in batches:
            rows = [unpack(row.as_py())[0] for row in batch.column("packed")]
            counts += np.bincount(np.concatenate(rows or [np.zeros(0, np.uint32)]), minlength=ids)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    # One row per id of the vocabulary.
    total = encoded.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ids, np.int64)
    counts[total.column("id").to_numpy()] = total.column("n").to_numpy()
    return Frequencies(counts)


def write(encoded: DataFrame, frequencies: Frequencies, path: str) -> None:
    """Write the ids as blocks, in ascending order of the key over all files."""
    sent = encoded.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0

        def block(keys: list, rows: list[np.ndarray]) -> pa.RecordBatch:
            ids = np.concatenate(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([start]), pa.array([keys], keys_type),
                 pa.array([list(map(len, rows))], pa.list_(pa.int64())),
                 pa.array([sent.value.write(ids)], pa.binary()), pa.array([zlib.crc32(ids.astype("<u4").tobytes())])],
                ["part", "start", "keys", "counts", "coded", "crc32"])

        keys, rows, held = [], [], 0
        for batch in batches:
            keys_type = pa.list_(batch.schema.field("key").type)
            for key, packed in zip(batch.column("key").to_pylist(), batch.column("packed"), strict=True):
                keys.append(key)
                rows.append(unpack(packed.as_py())[0])
                held += len(rows[-1])
                if held >= BLOCK_IDS:
                    yield block(keys, rows)
                    start += held
                    keys, rows, held = [], [], 0
        if rows:
            yield block(keys, rows)

    kind = encoded.schema["key"].dataType.simpleString()
    (encoded.repartitionByRange("key").sortWithinPartitions("key", "packed")
     .mapInArrow(run, f"part long, start long, keys array<{kind}>, counts array<long>, coded binary, crc32 long")
     .write.parquet(path))


def read(blocks: DataFrame, frequencies: Frequencies) -> DataFrame:
    """One row per document: ``key``, ``start`` (ids of all before it), ``n_tokens``, ``ids_crc32`` and ``packed``."""
    sent = blocks.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                counts = np.array(block["counts"], np.int64)
                ids = sent.value.read(block["coded"], int(counts.sum())).astype("<u4")
                if zlib.crc32(ids.tobytes()) != block["crc32"]:
                    raise ValueError(f"block at {block['start']} of part {block['part']} is damaged")
                ends = np.cumsum(counts)
                rows = np.split(ids, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["keys"], batch.schema.field("keys").type.value_type),
                     pa.array([block["before"]] * len(rows), pa.int64()), pa.array(ends - counts + block["start"]),
                     pa.array(counts), pa.array([zlib.crc32(x.tobytes()) for x in rows]),
                     pa.array([pack(x) for x in rows], pa.binary())],
                    ["key", "before", "at", "n_tokens", "ids_crc32", "packed"])

    # One row per file part.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = {row["part"]: row["n"] for row in totals.collect()}
    total = 0
    for part in sorted(before):
        before[part], total = total, total + before[part]
    offsets = blocks.sparkSession.createDataFrame(list(before.items()), "part long, before long")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return (blocks.join(F.broadcast(offsets), "part")
            .mapInArrow(run, f"key {kind}, before long, at long, n_tokens long, ids_crc32 long, packed binary")
            .select("key", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "packed"))


def store(docs: DataFrame, vocabulary: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents, write their ids to files at ``path`` and read these back."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    encoded = encode(docs, vocabulary, end_id, key, text).checkpoint()
    frequencies = count_ids(encoded, max(end_id + 1, Tokenizer.from_str(vocabulary).get_vocab_size()))
    write(encoded, frequencies, path)
    return read(spark.read.parquet(path), frequencies).withColumnRenamed("key", key)
