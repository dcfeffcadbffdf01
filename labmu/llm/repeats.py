"""Remove passages that an earlier document already has, with run-length indexes in shards.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document
with a smaller id.  Two equal strings also agree on the piece of ``PIECE`` bytes in them
with the smallest hash, their anchor.  So equal strings meet in the shard that the
anchor's hash names, and texts need not be compared with all others:

1. Blocks of documents send the hashes of their anchors, each once; shards answer which
   other blocks have too.
2. For repeated anchors alone, blocks send the bytes around them, as far as the strings
   with this anchor reach.  Equal surroundings in a block are sent once, with
   their smallest id, so a passage in every document costs a row per block.
3. A shard keeps equal surroundings once, with the smallest id among them.  What
   differs is halved by id, again and again: the earlier half goes into a
   run-length index (``run_index``), and the later half streams through it for its
   longest matches.  Surroundings whose strings are all found drop out.
4. Blocks mark the bytes under the strings found, also where they held surroundings back.

The number of shards follows from the size of the texts, so a shard's size does not.

All strings are judged on the input, not on what is left.  Null text counts as empty.
A document without an id comes after all others, and rows that share an id
never remove each other's text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.llm import vectors as v
from labmu.llm.packing import pack, unpack
from labmu.llm.run_index import RunIndex

LENGTH = 50
PIECE = 24               # long enough to be rare by chance; three times eight bytes
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 32 << 20   # of text for each shard
_BEFORE = LENGTH - PIECE                # bytes before an anchor that its strings reach
_WIDTH = _BEFORE + LENGTH
_PLACE = np.uint64(0xFFFFFFFF)
_INDEXED_ROWS = 1 << 14                 # surroundings in one index
_COMPARED_ROWS = 1 << 16                # surroundings of a block compared at once
_MARKS = 3                              # codes that stand for an anchor in the index
_NO_ID = np.int64(np.iinfo(np.int64).max)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors of all strings within a row, and their hashes.

    Also how many bytes before and from its place the strings of each anchor reach.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, np.uint8))]
    for row, stop in v.row_ranges(offsets):
        start, end = offsets[row], offsets[stop]
        place, *rest = _anchors(data[start:end], offsets[row:stop + 1] - start)
        found.append((place + start, *rest))
    places, hashes, before, after = (np.concatenate(x) for x in zip(*found, strict=True))
    return places, hashes, before, after


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts = offsets[:-1][np.diff(offsets) >= LENGTH]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, np.uint8)
    eight = data.astype(np.uint64)
    for size in (1, 2, 4):
        eight = eight[:-size] | eight[size:] << np.uint64(8 * size)
    odd = np.uint64(0x9E3779B97F4A7C15)
    hashes = v.mix(v.mix(eight[:-16] * odd + eight[8:-8]) * odd + eight[16:])
    # The smallest hash of each string, the first of equal ones.
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    for size in (1, 2, 4, 8, _BEFORE + 1 - 16):
        least = np.minimum(least[:-size], least[size:])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[offsets[1:][np.diff(offsets) >= LENGTH] - LENGTH + 1] -= 1
    strings = np.flatnonzero(np.cumsum(inside[:len(least)], dtype=np.int8))
    places = (least[strings] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    last = np.append(first[1:], len(places)) - 1
    places = places[first]
    return (places, hashes[places], (places - strings[first]).astype(np.uint8),
            (strings[last] + LENGTH - places).astype(np.uint8))


def _dealt(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard and the anchors that go to it, in order."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    names, cuts = np.unique(shard[order], return_index=True)
    return zip(names.tolist(), np.split(order, cuts[1:]), strict=True) if len(names) else iter(())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    number = TaskContext.get().partitionId() << 32
    for batch in v.sliced(batches, "text", BLOCK_BYTES):
        yield number, batch
        number += 1


def _check(data: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(data) >> 1


def _table(rows: list[tuple], names: tuple[str, str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())], [*names, "check", "packed"])


def _send_anchors(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in _blocks(batches):
            data, offsets = v.buffers(batch.column("text"))
            hashes, check = anchors(data, offsets)[1], _check(data)
            hashes = np.sort(hashes)  # np.unique alone takes far longer than a sort
            hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]]
            # 40 bits tell anchors of a shard apart well enough: a mistake costs a comparison.
            rows = [(shard, block, check, pack(hashes[at] >> np.uint64(24))) for shard, at in _dealt(hashes, shards)]
            yield from _table(rows, ("shard", "block")).to_batches()
    return run


def _send_homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, batch in _blocks(batches):
        data, offsets = v.buffers(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([_check(data)]), pa.array([batch.column("key").to_pylist()], pa.list_(pa.int64())),
             pa.array([np.diff(offsets)], pa.list_(pa.int64())), pa.array([zstandard.compress(data.tobytes(), 3)])],
            ["block", "check", "keys", "sizes", "packed"])


def _shared(table: pa.Table) -> pa.Table:
    """Answer each block which of its anchors other blocks have too."""
    rows = table.to_pylist()
    hashes = [unpack(r["packed"])[0] for r in rows]
    _, inverse, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    flags = np.split(counts[inverse] > 1, np.cumsum([len(h) for h in hashes])[:-1])
    return _table([(r["block"], r["shard"], r["check"], np.packbits(f).tobytes())
                   for r, f in zip(rows, flags, strict=True) if f.any()], ("block", "shard"))


def _home(table: pa.Table, answers: pa.Table) -> tuple[dict, np.ndarray, np.ndarray, list[dict]]:
    home, rows = table.to_pylist()[0] if len(table) else None, answers.to_pylist()
    if home is None or any(r["check"] != home["check"] for r in rows):
        raise ValueError("the documents changed between two readings; read them from files or a checkpoint")
    data = np.frombuffer(zstandard.decompress(home["packed"]), np.uint8)
    return home, data, np.concatenate([[0], np.cumsum(home["sizes"])]).astype(np.int64), rows


class _Surroundings:
    """Anchors of a block, and for each the one that speaks for all with equal surroundings.

    That is the one with the smallest id, the first of equal ones.
    """

    def __init__(self, home: dict, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.places, self.hashes, self.before, self.after = anchors(data, offsets)
        keys = np.array([_NO_ID if k is None else k for k in home["keys"]], np.int64)
        self.keys = keys[np.searchsorted(offsets, self.places, "right") - 1]
        self.distinct, self.anchor, counts = np.unique(self.hashes, return_inverse=True, return_counts=True)
        self.repeated = counts > 1
        self.speaker = np.arange(len(self.places))
        again = np.flatnonzero(self.repeated[self.anchor])
        again = again[np.argsort(self.keys[again], kind="stable")]
        for some in np.split(again[np.argsort(self.anchor[again], kind="stable")], self._cuts(counts)):
            example, kind = _kinds(self.around(some), self.before[some], self.after[some])
            self.speaker[some] = some[example[kind]]

    def _cuts(self, counts: np.ndarray) -> np.ndarray:
        """Where to cut the repeated anchors so that about as many are compared at once, equal ones together."""
        ends = np.cumsum(counts[self.repeated])
        return ends[np.flatnonzero(np.diff(ends // _COMPARED_ROWS))]

    def around(self, at: np.ndarray) -> np.ndarray:
        """The bytes around anchors; zero where their strings don't reach."""
        found = self.data[np.clip(self.places[at, None] + np.arange(-_BEFORE, LENGTH), 0, len(self.data) - 1)]
        found[~_reached(self.before[at], self.after[at])] = 0
        return found


def _send_surroundings(shards: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        home, data, offsets, rows = _home(table, answers)
        block, asked, out = _Surroundings(home, data, offsets), {r["shard"]: r["packed"] for r in rows}, []
        shared = block.repeated.copy()
        for shard, at in _dealt(block.distinct, shards):
            if shard in asked:
                shared[at] |= np.unpackbits(np.frombuffer(asked[shard], np.uint8), count=len(at)).astype(bool)
        speaks = np.flatnonzero(shared[block.anchor] & (block.speaker == np.arange(len(block.places))))
        for shard, at in _dealt(block.hashes[speaks], shards):
            some = speaks[at]
            out.append((shard, home["block"], home["check"], pack(
                np.diff(block.places[some], prepend=0).astype(np.uint32), block.keys[some].view(np.uint64),
                block.before[some], block.after[some], block.around(some).ravel())))
        return _table(out, ("shard", "block"))
    return run


def _reached(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of the bytes around each anchor its strings reach."""
    column = np.arange(_WIDTH)
    return (column >= _BEFORE - before[:, None].astype(int)) & (column < _BEFORE + after[:, None].astype(int))


def _kinds(around: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row of each kind of surroundings, and each row's kind."""
    words = np.zeros((len(around), -(-(_WIDTH + 2) // 8) * 8), np.uint8)
    words[:, :_WIDTH], words[:, _WIDTH], words[:, _WIDTH + 1] = around, before, after
    words = words.view(np.uint64)
    hashes = np.zeros(len(around), np.uint64)
    for word in words.T:
        hashes = v.mix(hashes * np.uint64(0x9E3779B97F4A7C15) + word)
    _, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
    if (words != words[example[kind]]).any():  # different rows with one hash
        _, example, kind = np.unique(words, axis=0, return_index=True, return_inverse=True)
    return example, kind


def _whole(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of the strings around each anchor there are."""
    string = np.arange(_BEFORE + 1)
    return (string + before[:, None] >= _BEFORE) & (string + PIECE <= after[:, None])


def _as_bits(strings: np.ndarray) -> np.ndarray:
    return (strings.astype(np.uint64) << np.arange(_BEFORE + 1, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _in_earlier(around: np.ndarray, inside: np.ndarray, whole: np.ndarray, group: np.ndarray,
                keys: np.ndarray) -> np.ndarray:
    """For each string of each row, whether a row of its group with a smaller key has it.

    Rows come in order of group and key.  ``inside`` says which bytes count, ``whole``
    which strings there are.
    """
    # Rank of each key in its group; equal keys share one.
    fresh = np.diff(group, prepend=-1) != 0
    rank = np.cumsum(fresh | (np.diff(keys, prepend=keys[0]) != 0))
    rank -= np.maximum.accumulate(np.where(fresh, rank, 0))
    # All of a group have the same anchor, so a few codes of the search's own replace it.
    sides = np.r_[:_BEFORE, _BEFORE + PIECE:_WIDTH]
    codes = np.zeros((len(around), 2 * _BEFORE + _MARKS), np.uint16)
    codes[:, np.r_[:_BEFORE, _BEFORE + _MARKS:codes.shape[1]]] = np.where(inside[:, sides], around[:, sides].astype(np.uint16) + 1, 0)
    found = np.zeros(whole.shape, bool)
    for level in reversed(range(int(rank.max()).bit_length())):
        is_open = (whole & ~found).any(axis=1)
        later = (rank >> level & 1).astype(bool)
        part = np.cumsum(fresh | (np.diff(rank >> level + 1, prepend=0) != 0)) - 1
        asked = np.zeros(part[-1] + 1, bool)
        asked[part[is_open & later]] = True
        earlier_rows, later_rows = is_open & ~later & asked[part], np.flatnonzero(is_open & later)
        if earlier_rows.any():
            # A match can't leave its part, as the codes in the anchor's place number the parts.
            for k in range(_MARKS):
                codes[:, _BEFORE + k] = 257 + part // 255 ** k % 255
            matches = RunIndex(codes[earlier_rows]).longest_matches(codes[later_rows])
            found[later_rows] |= matches[:, :_BEFORE + 1] >= _BEFORE + _MARKS
    return found


def earlier(around: np.ndarray, before: np.ndarray, after: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each string around an anchor, as a bit, whether a smaller key has it too."""
    inside = _reached(before, after)
    # Equal surroundings count once, with the smallest key.
    example, kind = _kinds(np.where(inside, around, 0), before, after)
    least = np.full(len(example), _NO_ID)
    np.minimum.at(least, kind, keys)
    whole = _whole(before[example], after[example])
    found = np.zeros(whole.shape, bool)
    anchor = np.ascontiguousarray(around[example, _BEFORE:_BEFORE + PIECE]).view(f"S{PIECE}").ravel()
    _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
    varied = np.flatnonzero(size[group] > 1)
    varied = varied[np.lexsort((least[varied], group[varied]))]
    groups, start = group[varied], 0
    while start < len(groups):
        # Equal strings have one anchor, so whole groups can be compared by themselves.
        stop = int(np.searchsorted(groups, groups[min(start + _INDEXED_ROWS, len(groups)) - 1], "right"))
        part, start = varied[start:stop], stop
        some = example[part]
        found[part] = _in_earlier(around[some], inside[some], whole[part], group[part], least[part])
    return _as_bits(whole[kind] & (found[kind] | (least[kind] < keys)[:, None]))


def _answer(table: pa.Table) -> pa.Table:
    """Tell each block the strings around its anchors that an earlier document has."""
    rows = table.to_pylist()
    parts = [unpack(r["packed"]) for r in rows]
    steps, keys, before, after, around = (np.concatenate(x) for x in zip(*parts, strict=True))
    bits = earlier(around.reshape(-1, _WIDTH), before, after, keys.view(np.int64))
    out = []
    for row, step, found in zip(rows, (p[0] for p in parts), np.split(bits, np.cumsum([len(p[0]) for p in parts])[:-1]), strict=True):
        hit = np.flatnonzero(found)
        if len(hit):
            place = np.cumsum(step, dtype=np.int64)[hit]
            out.append((row["block"], row["shard"], row["check"], pack(np.diff(place, prepend=0).astype(np.uint32), found[hit])))
    return _table(out, ("block", "shard"))


def _remove(table: pa.Table, answers: pa.Table) -> pa.Table:
    home, data, offsets, rows = _home(table, answers)
    block = _Surroundings(home, data, offsets)
    found = np.zeros(len(block.places), np.uint64)
    for row in rows:
        step, bits = unpack(row["packed"])
        found[np.searchsorted(block.places, np.cumsum(step, dtype=np.int64))] = bits
    found = found[block.speaker]
    later = np.flatnonzero(block.keys > block.keys[block.speaker])
    found[later] = _as_bits(_whole(block.before[later], block.after[later]))
    hit = np.flatnonzero(found)
    place, bits, change = block.places[hit] - _BEFORE, found[hit], np.zeros(len(data) + 1, np.int64)
    for k in range(_BEFORE + 1):
        start = place[bits >> np.uint64(k) & np.uint64(1) == 1] + k
        np.add.at(change, start, 1)
        np.add.at(change, start + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = v.words(gone.view(np.uint8), offsets, np.arange(256) == 1)
    kept = []
    for start, end in zip(offsets, offsets[1:], strict=False):
        kept.append(data[start:end][~gone[start:end]].tobytes())
    base = offsets[spans.rows]
    pairs = pa.StructArray.from_arrays([pa.array(spans.starts - base), pa.array(spans.ends - base)], ["start", "end"])
    return pa.table([pa.array(home["keys"], pa.int64()), pa.array(home["sizes"], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(spans.first, pa.int32()), pairs), pa.array(kept, pa.binary())],
                    ["key", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, the ``removed`` spans of bytes and the bytes ``kept``."""
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))
    to_shard, to_block = "shard long, block long, check long, packed binary", "block long, shard long, check long, packed binary"
    homes = source.mapInArrow(_send_homes, "block long, check long, keys array<long>, sizes array<long>, packed binary").groupBy("block")
    shared = source.mapInArrow(_send_anchors(shards), to_shard).groupBy("shard").applyInArrow(_shared, to_block)
    found = (homes.cogroup(shared.groupBy("block")).applyInArrow(_send_surroundings(shards), to_shard)
             .groupBy("shard").applyInArrow(_answer, to_block))
    return (homes.cogroup(found.groupBy("block"))
            .applyInArrow(_remove, "key long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
            .withColumnRenamed("key", key))
