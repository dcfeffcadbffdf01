"""Trie of the beginnings that conversations share, with totals for every node.

A node stands for the first turns of one or more conversations; the root stands for
none.  Nodes show which prompts are shared and how much text need not be read twice.

Each turn becomes an id of fixed size, so a conversation is a row of ids.  Equal
conversations are counted first, then the distinct ones are dealt into shards by
range.  A task sorts its shard as matrices of turn ids, padded with zeros, and marks
where a column or one before it changes: there a node starts, and everything about
the nodes of one depth is a sum over runs of rows.  A shard also sees the row before
its first and the row after its last; what these touch are parts of nodes that other
shards hold too, and parts are added up.  Long conversations take a matrix for every
``COLUMNS`` turns, with only the rows that are as long.

A conversation's turns are ordered by number, null first, equal numbers by id.  Null
roles and texts count as empty, and turns without a conversation are left out.  A
conversation's ids (20 bytes a turn) must fit one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labmu.session import ensure_checkpoint_dir

ID_BYTES = 20            # 16 of a digest, 4 of the text's length
SHARD_BYTES = 16 << 20   # ids of one shard on average
PIECE_IDS = 4096         # conversation ids gathered into one row
COLUMNS = 64
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
_LATER = np.iinfo(np.int64).max


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the ids of its turns in order, for every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    name more ids, of conversations without turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(32))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn",
                    F.unhex(F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))).alias("id"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.array_sort(F.collect_list("said")), lambda t: F.hex(t.id))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(ordered, "")).alias("path")))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each distinct path, from sorted pieces; a path may go on in the next batch."""
    path, count, first, digest = None, 0, 0, hashlib.sha256()
    names = ["path", "n", "first", "ends"]
    for batch in batches:
        found = []
        for next_path, ids in zip(batch.column("path").to_pylist(), batch.column("ids"), strict=True):
            ids = ids.as_py()
            if next_path != path:
                if path is not None:
                    found.append((path, count, first, digest.hexdigest()))
                path, count, first, digest = next_path, 0, ids[0], hashlib.sha256()
            digest.update(("," * (count > 0) + ",".join(map(str, ids))).encode())
            count += len(ids)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names)
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, count, first, digest.hexdigest())], names)


class _Matrices:
    """Sorted rows of turn ids as padded matrices, one for every ``COLUMNS`` turns."""

    def __init__(self, paths: list[bytes]):
        turns = np.frombuffer(b"".join(paths), f"S{ID_BYTES}")
        sizes = np.array([len(p) // ID_BYTES for p in paths])
        firsts = np.cumsum(sizes) - sizes
        ids = np.unique(turns, return_inverse=True)[1] + 1
        lengths = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, ID_BYTES)[:, -4:].copy().view(">u4").ravel()

        def padded(values: np.ndarray, rows: np.ndarray, start: int) -> np.ndarray:
            left = sizes[rows] - start
            width = min(COLUMNS, int(left.max()))
            inside = np.arange(width) < left[:, None]
            out = np.zeros(inside.shape, np.int64)
            out[inside] = values[((firsts[rows] + start)[:, None] + np.arange(width))[inside]]
            return out

        # From the last columns to the first: what follows a matrix is known by its rank.
        rank = np.zeros(len(paths), np.int64)
        starts = range(0, int(sizes.max(initial=0)), COLUMNS)
        for start in reversed(starts):
            rows = np.flatnonzero(sizes > start)
            keys = np.column_stack([padded(ids, rows, start), rank[rows]])
            order = np.lexsort(keys.T[::-1])
            rank[rows[order]] = 1 + np.cumsum(np.append(True, (keys[order][1:] != keys[order][:-1]).any(axis=1)))
        self.order = np.argsort(rank, kind="stable")
        self.sizes = sizes[self.order]
        # For every matrix: its rows, which have a turn in a column, where nodes start, and texts' lengths.
        self.blocks = []
        node = np.zeros(len(paths), np.int64)
        for start in starts:
            at = np.flatnonzero(self.sizes > start)
            block = padded(ids, self.order[at], start)
            changes = np.ones(block.shape, bool)
            changes[1:] = block[1:] != block[:-1]
            changes[1:, 0] |= node[at[1:]] != node[at[:-1]]
            opens = np.logical_or.accumulate(changes, axis=1)
            node[at] = np.cumsum(opens[:, -1])
            self.blocks.append((start, at, block > 0, opens, padded(lengths.astype(np.int64), self.order[at], start)))


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each beginning of a path, up to a depth."""
    digest, keys = hashlib.sha256(), [b"root"]
    for turn in range(depth):
        digest.update(path[turn * ID_BYTES:(turn + 1) * ID_BYTES])
        keys.append(digest.digest())
    return keys


def _shared_depth(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    unlike = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return int(unlike[0] if len(unlike) else size) // ID_BYTES


def _nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """Nodes of one shard; those that go on in other shards have a ``key``."""
    shard, paths = rows.column("shard")[0].as_py(), rows.column("path").to_pylist()
    around = [edges.column(c)[0].as_py() for c in ("before", "after")]
    seen = [p for p in around if p is not None]
    matrices = _Matrices(paths + seen)
    order, total = matrices.order, len(paths) + len(seen)

    def column(name: str, other: int) -> np.ndarray:
        return np.concatenate([rows.column(name).to_numpy(), np.full(len(seen), other)])[order]

    count, first = column("n", 0), column("first", _LATER)
    own = count > 0
    ends = pa.chunked_array([*rows.column("ends").chunks, pa.array([None] * len(seen), pa.string())]).combine_chunks().take(pa.array(order))
    inner = sorted(paths)[::len(paths) - 1 or 1]
    keys = {}  # by row: keys of the nodes that a row outside shares with this shard
    for path, near, row in zip(around, (inner[0], inner[-1]), (0, total - 1), strict=True):
        if path is not None:
            keys[row] = _prefix_keys(path, _shared_depth(path, near))

    # For each row: texts repeated below, nodes started one turn deeper, and whether nothing follows it.
    saved, begun, leaf = (np.zeros(total, np.int64) for _ in range(3))
    levels = []

    def level(depth: int, at: np.ndarray, starts: np.ndarray, real: np.ndarray) -> None:
        """Add up the runs of the rows ``at`` from ``starts``; ``real`` says which runs are nodes."""
        def sums(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[at], starts)
        top = at[starts]
        leaf[top] |= own[top] & (matrices.sizes[top] == depth) & (sums(begun) == 0)
        kept = np.flatnonzero(real & (sums(own.astype(np.int64)) > 0))
        top = at[starts[kept]]
        node_keys = np.full(len(kept), None, object)
        for row, known in keys.items():
            if depth < len(known):
                node_keys[np.searchsorted(top, row, "right") - 1] = known[depth]
        levels.append({
            "depth": depth, "top": top, "key": node_keys, "conv_id": np.minimum.reduceat(first[at], starts)[kept],
            "n_convs": sums(count)[kept], "n_children": sums(begun * own)[kept], "n_leaves": sums(leaf)[kept],
            "saved_tokens": sums(saved)[kept], "ends": np.where(matrices.sizes[top] == depth, top, -1)})

    for start, at, inside, opens, lengths in reversed(matrices.blocks):
        for k in reversed(range(inside.shape[1])):
            starts = inside[:, k] & opens[:, k]
            saved[at] += lengths[:, k] * (count[at] - starts) * own[at]
            level(start + k + 1, at, np.flatnonzero(opens[:, k]), inside[opens[:, k], k])
            begun[:] = 0
            begun[at] = starts
    level(0, np.arange(total), np.zeros(1, np.int64), np.ones(1, bool))

    out = []
    for node, parent in zip(levels, [*levels[1:], None], strict=True):
        size = len(node["top"])
        up = np.searchsorted(parent["top"], node["top"], "right") - 1 if parent else None
        out.append(pa.table({
            "shard": np.full(size, shard), "depth": np.full(size, node["depth"]), "key": pa.array(node["key"], pa.binary()),
            "parent_key": pa.array(parent["key"][up] if parent else [None] * size, pa.binary()), "conv_id": node["conv_id"],
            "parent_conv_id": pa.array(parent["conv_id"][up] if parent else [None] * size, pa.int64()),
            **{name: node[name] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")},
            "ends": ends.take(pa.array(node["ends"], mask=node["ends"] < 0))}))
    return pa.concat_tables(out)


def build(paths: DataFrame) -> DataFrame:
    """One row for every node of the trie of ``sequences``.

    ``conv_id`` is the node's smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` names its parent, with null for the root.  ``n_convs`` counts
    members, ``n_children`` nodes one turn deeper and ``n_leaves`` those below without
    children.  ``saved_tokens`` is the text, in characters, that members repeat in
    the node's last turn or below, and ``ends_sha256`` is a digest of the members that end here.
    """
    ensure_checkpoint_dir(paths.sparkSession)
    pieces = (paths.groupBy("path", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece"))
              .agg(F.array_sort(F.collect_list("conv_id")).alias("ids")).checkpoint())
    size = pieces.agg(F.sum(F.length("path") + ID_BYTES)).first()[0] or 0
    shards = max(ceil(size / SHARD_BYTES), min(paths.sparkSession.sparkContext.defaultParallelism, size // 4096), 1)
    members = (pieces.repartitionByRange(shards, "path").sortWithinPartitions("path", "piece")
               .mapInArrow(_merge, "path binary, n long, first long, ends string")
               .withColumn("shard", F.spark_partition_id().cast("long")).checkpoint())
    # One row for each shard.
    edges, by_range = members.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")), Window.orderBy("shard")
    edges = edges.select("shard", F.lag("high").over(by_range).alias("before"), F.lead("low").over(by_range).alias("after"))
    parts = members.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(
        _nodes, "shard long, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, "
                "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string").checkpoint()
    totals = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    split = (parts.where("key is not null").groupBy("depth", "key")
             .agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                  *(F.sum(c).alias(c) for c in totals), F.max("ends").alias("ends")))
    named = split.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    # Looked up shard by shard, as very many nodes may have one parent.
    local = (parts.where("key is not null").select("shard", F.col("key").alias("parent_key")).join(named, "parent_key"))
    whole = parts.where("key is null").join(local, ["shard", "parent_key"], "left").withColumn("parent_conv_id", F.coalesce("found", "parent_conv_id"))
    split = split.join(named, "parent_key", "left").withColumnRenamed("found", "parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", *totals, F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends_sha256")]
    return whole.select(columns).union(split.select(columns))
