"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``MOST_BITS`` of them, and a group is all that is linked directly or through
others.

Fingerprints that differ in four bits agree on one of five blocks of bits at
least, so equal blocks name the shards that must be searched.  A shard's
fingerprints branch by their Hamming distance to a vantage point: by the
triangle inequality a fingerprint at distance d can only have neighbours in the
branches from d - 4 to d + 4, and those are searched exactly.  Shards with very many
fingerprints are dealt out as pairs of parts.

Null and empty texts have fingerprint zero, which is linked like any other.
Rows that share an id are rows of one document as far as groups go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.llm import components
from labmu.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
PART_ROWS = 8192      # fingerprints of a shard that one part holds on average
_SUM_ROWS = 255       # bits that a byte can count


def _set_in_most(hashes: np.ndarray) -> int:
    """Fingerprint whose bits are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 128 * _SUM_ROWS):
        part = hashes[start:start + 128 * _SUM_ROWS]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // _SUM_ROWS * _SUM_ROWS
        if whole:
            counts += np.add.reduce(bits[:whole].reshape(-1, _SUM_ROWS, 64), axis=1,
                                    dtype=np.uint8).sum(0, dtype=np.int64)
        counts += bits[whole:].sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | None, length: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, ASCII letters in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    length = min(length, len(words))
    digest = xxhash.xxh64_intdigest
    places = zip(starts[:len(words) - length + 1].tolist(), (ends[length - 1:] - 1).tolist(), strict=True)
    return _set_in_most(np.fromiter((digest(joined[a:b], SEED) for a, b in places), np.uint64))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 length: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint``, its 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), length) for t in batch.column("text")), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))],
                                             ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key))


def near_links(prints: np.ndarray, most: int = MOST_BITS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever lies within ``most`` bits among distinct fingerprints.

    Each fingerprint is linked to one that reaches it, not to all near it, so a
    dense group costs no more links than it has members.
    """
    if len(prints) <= 256:
        near = np.bitwise_count(prints[:, None] ^ prints) <= most
        if np.count_nonzero(near) == len(prints):
            return []
    away = np.bitwise_count(prints ^ prints[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    prints, away = prints[order], away[order]
    branch = np.searchsorted(away, np.arange(66 + 2 * most) - most)
    waiting, links = np.ones(len(prints), bool), []
    for seed in range(len(prints)):
        reached = [seed] if waiting[seed] else []
        waiting[seed] = False
        while reached:
            at = reached.pop()
            low, high = branch[away[at]], branch[away[at] + 2 * most + 1]
            left = np.flatnonzero(waiting[low:high]) + low
            found = left[np.bitwise_count(prints[left] ^ prints[at]) <= most]
            if len(found):
                waiting[found] = False
                links.append((np.full(len(found), prints[at]), prints[found]))
                reached += found.tolist()
    return links


def _search(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; a shard may go on in the next batch."""
        held = []
        for batch in _with_end(batches):
            if batch is not None:
                shards = np.column_stack([batch.column(c).to_numpy() for c in ("shard", "tile")])
                prints = batch.column("fingerprint").to_numpy().view(np.uint64)
                cuts = np.flatnonzero((shards[1:] != shards[:-1]).any(axis=1)) + 1
                parts = list(zip(shards[np.concatenate([[0], cuts])].tolist(), np.split(prints, cuts), strict=True))
            else:
                parts = []
            links = []
            for name, part in [*parts, (None, None)] if batch is None else parts:
                if held and held[0][0] != name:
                    links += near_links(np.concatenate([p for _, p in held]), most)
                    held = []
                if part is not None:
                    held.append((name, part))
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*links, strict=True)],
                    ["a", "b"])
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def link_fingerprints(prints: DataFrame, most: int = MOST_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``most`` bits."""
    blocks = most + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    shard = F.explode(F.array(*(
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low) * blocks + i
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False)))))
    dealt = prints.select("fingerprint").distinct().select("fingerprint", shard.alias("shard"))
    # One row for each value of each block: never more than the blocks' bits allow.
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tiles = (dealt.join(parts.where("parts > 1"), "shard", "left").fillna(1, ["parts"])
             .select("shard", "fingerprint", "parts", own.alias("own"), other.alias("other"))
             .select("shard", "fingerprint",
                     (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("tile")))
    return (tiles.repartition("shard", "tile").sortWithinPartitions("shard", "tile")
            .mapInArrow(_search(most), "a long, b long"))


def group(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS,
          most: int = MOST_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key in the group."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, key, text, length).checkpoint()
    roots = components.roots(link_fingerprints(prints, most)).toDF("fingerprint", "root")
    rooted = (prints.groupBy("fingerprint").agg(F.min(key).alias("least")).join(roots, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
