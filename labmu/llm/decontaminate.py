"""Benchmark decontamination: find passages of benchmark items in documents.

An item is a set of windows of ``WINDOW`` consecutive words (one window if it
has fewer), and a window occurs where a document holds all of its words in
order.  The search is a prefix-filtered set join:

1. Windows are made of shingles of ``SHINGLE`` words.  Containment asks for all
   of a window's shingles, so joining on one of them finds every occurrence;
   the rarest in the documents makes the fewest candidates.
2. Documents are read once.  A bitmap of fixed size tells which of their
   shingles the benchmark may hold; only those go into the join.
3. A candidate's place follows from the shingle's place in the window.  It must
   lie within the document, and its words must equal the window's.

Words are runs of letters outside ASCII, digits and a-z, with A-Z in lower case.
Null texts have no words.  Items without an id count towards hits but not
towards the items; rows that share a document id stay separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmu.llm import vectors as v
from labmu.session import ensure_checkpoint_dir

WINDOW = 10
SHINGLE = 5
BITMAP_BITS = 26          # the bitmap has two to this power places, 8 MB
_WORD = v.byte_class(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))


def _spans(column: pa.Array) -> tuple[np.ndarray, v.Spans, np.ndarray]:
    data, offsets = v.buffers(column)
    words = v.words(data, offsets, _WORD)
    return data, words, v.span_hashes(data, words.starts, words.ends, fold_case=True)


def _text(data: np.ndarray, words: v.Spans, first: int, last: int) -> list[str]:
    """Words ``first`` to ``last``, the end exclusive."""
    return [data[a:b].tobytes().lower().decode() for a, b in zip(
        words.starts[first:last].tolist(), words.ends[first:last].tolist(), strict=True)]


def benchmark_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Shingles of every distinct window, with the items that have the window.

    Returns ``words``, ``items``, ``size`` (words in a shingle), ``place`` (of the
    shingle in the window) and ``shingle``, its hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in v.sliced(batches, "text"):
            data, words, hashes = _spans(batch.column("text"))
            keys, rows = batch.column("key").to_pylist(), []
            for row, (first, end) in enumerate(zip(words.first, words.first[1:], strict=False)):
                length, all_words = min(WINDOW, end - first), _text(data, words, first, end)
                size = min(SHINGLE, length)
                if not length:
                    continue
                found, _ = v.shingles(hashes[first:end], v.Spans(
                    words.starts[first:end], words.ends[first:end], words.rows[first:end], words.first), size)
                for at in range(end - first - length + 1):
                    rows.append((keys[row], all_words[at:at + length], size,
                                 found[at:at + length - size + 1].view(np.int64).tolist()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("key", "words", "size", "shingles"), r, strict=True)) for r in rows],
                pa.schema([("key", batch.schema.field("key").type), ("words", pa.list_(pa.string())),
                           ("size", pa.int64()), ("shingles", pa.list_(pa.int64()))]))

    kind = items.schema[key].dataType.simpleString()
    return (items.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, words array<string>, size long, shingles array<long>")
            .groupBy("words").agg(F.collect_set("key").alias("items"), F.first("size").alias("size"),
                                  F.first("shingles").alias("shingles"))
            .select("words", "items", "size", F.posexplode("shingles").alias("place", "shingle")))


def _bitmap(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Places that the windows' shingles take, and the shingles' sizes."""
    cell = F.shiftrightunsigned("shingle", 64 - BITMAP_BITS)
    rows = (windows.groupBy(F.shiftrightunsigned(cell, 6).alias("cell"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - BITMAP_BITS}) & 63 AS int)))")
                 .alias("bits")).toArrow())
    cells = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    cells[rows.column("cell").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return cells, sorted(r[0] for r in windows.select("size").distinct().collect())


def _scan(docs: DataFrame, cells: np.ndarray, sizes: list[int]) -> DataFrame:
    """``key``, ``n_words`` and the shingles that the bitmap knows, with the words around them."""
    sent = docs.sparkSession.sparkContext.broadcast(cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = sent.value
        for batch in v.sliced(batches, "text"):
            data, words, hashes = _spans(batch.column("text"))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for size in sizes:
                shingles, at = v.shingles(hashes, words, size)
                place = shingles >> np.uint64(64 - BITMAP_BITS)
                known = np.flatnonzero(bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                for shingle, first in zip(shingles[known].view(np.int64).tolist(), at[known].tolist(), strict=True):
                    row = words.rows[first]
                    start, end = words.first[row], words.first[row + 1]
                    before = max(start, first - (WINDOW - size) * (size == SHINGLE))
                    after = min(end, first + (WINDOW if size == SHINGLE else size))
                    found[row].append({"shingle": shingle, "at": first - start, "before": first - before,
                                       "around": _text(data, words, before, after)})
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(words.counts.astype(np.int64)), pa.array(found, hit)],
                ["key", "n_words", "found"])

    hit = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int64()),
                              ("around", pa.list_(pa.string()))]))
    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n_words long, found array<struct<shingle: long, at: long, "
                                "before: long, around: array<string>>>")


def _covered(spans: Column) -> Column:
    """Number of places in the union of (start, end) spans."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.sort_array(spans), start, lambda done, span: F.struct(
        (done.total + F.greatest(F.lit(0).cast("long"), span.end - F.greatest(span.start, done.end))).alias("total"),
        F.greatest(done.end, span.end).alias("end")), lambda done: done.total)


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` lists the occurrences as (start, end) in words; ``n_hit`` counts
    the words in any of them; ``items`` has the ids of the items they are from.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(items, item_key, item_text).checkpoint()
    cells, sizes = _bitmap(windows)
    read = (_scan(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), cells, sizes)
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    hits = read.where(F.size("found") > 0).select("row", "n_words", F.inline("found"))
    common = hits.groupBy("shingle").agg(F.count("*").alias("times"))
    rarest = (windows.join(common, "shingle")
              .groupBy("words").agg(F.count("*").alias("seen"), F.min(F.struct("times", "place", "shingle", "items", "size"))
                                    .alias("by"))
              # A window with a shingle that no document has occurs nowhere.
              .where(F.col("seen") == F.size("words") - F.col("by.size") + 1)
              .select("words", "by.shingle", "by.place", "by.items"))
    length = F.size("words")
    spans = (hits.join(rarest, "shingle").withColumn("start", F.col("at") - F.col("place"))
             .where((F.col("start") >= 0) & (F.col("start") + length <= F.col("n_words")))
             .where(F.slice("around", (F.col("before") - F.col("place") + 1).cast("int"), length) == F.col("words"))
             .groupBy("row").agg(F.collect_set(F.struct("start", (F.col("start") + length).alias("end"))).alias("spans"),
                                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return (read.select("row", F.col("key").alias(key), "n_words").join(spans, "row", "left")
            .select(key, "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
                    F.coalesce("items", F.array().cast(f"array<{items.schema[item_key].dataType.simpleString()}>"))
                    .alias("items")))
