"""Exact search for the highest inner products with an impact-ordered index.

Vectors hold integers.  For each dimension the index keeps its rows in segments of
similar value.  What a segment can add to a query's score at most is its impact.
A query reads segments from the highest impact down and adds the impacts up for
each row, so that every row has an upper bound on its score.  It stops when few
rows can still be among the best, by these bounds and by the exact scores of the
rows that lead; all that remain are then scored exactly.  No row is left out
without that proof.

All rows are searched for all queries, in tiles of a part of the rows and a part of
the queries; each tile returns its best rows, and the best of these are kept.

Rows without an id, and vectors that are null, hold null or non-finite numbers or are
so long that scores don't fit 64 bits, take no part.  Where vectors differ in size,
the shorter is filled up with zeros.  Rows that share an id are candidates each, but
never for a query of that id; of queries that share an id, the least vector counts.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 1 << 15      # rows and queries of one tile on average
PART_QUERIES = 1 << 15
BLOCK_ROWS = 1 << 12     # rows in one index, and queries that read it together
BLOCK_QUERIES = 1 << 7
STOPS = (1 / 16, 1 / 32)  # impacts, as shares of the highest, after which possible rows are counted
SEGMENT_BITS = 6         # a dimension's values are cut into up to 64 segments
FEW = 32                 # rows to score exactly for each row asked for, at which reading may stop


def integer_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``key`` and ``vector``, each component times ``scale`` and rounded down."""
    size = F.sqrt(F.size(vector)) * scale
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * size < float(1 << 31)))
    return (vectors.where(F.col(key).isNotNull() & fits)
            .select(F.col(key).cast("long").alias("key"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


class ImpactIndex:
    """Rows of a matrix, listed for each dimension in segments of similar value, largest first."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        span = int(values.max(initial=0)) - int(values.min(initial=0))
        ranks = np.argsort(values, axis=0, kind="stable").T
        ordered = np.take_along_axis(values.T, ranks, 1)
        level = ordered >> max(0, span.bit_length() - SEGMENT_BITS)
        opens = np.ones(level.shape, bool)
        opens[:, 1:] = level[:, 1:] != level[:, :-1]
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], ordered.size)[:len(starts)]
        low, high = ordered.ravel()[starts], ordered.ravel()[ends - 1]
        impact = np.maximum(np.abs(low), np.abs(high))
        order = np.argsort(-impact, kind="stable")
        self.impact, self.dimension = impact[order], starts[order] // max(1, len(keys))
        self.middle, self.half = (low[order] + high[order]) / 2, (high[order] - low[order]) / 2
        rows = ranks.ravel()
        self.rows = [rows[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]

    def _error(self, read: int) -> np.ndarray:
        """How far a component may be from what the first ``read`` segments say of it."""
        error = np.zeros(self.values.shape[1])
        np.maximum.at(error, self.dimension[:read], self.half[:read])
        np.maximum.at(error, self.dimension[read:], self.impact[read:])
        return error

    def improve(self, queries: np.ndarray, names: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]], count: int) -> None:
        """Bring each query's ``best`` keys and scores up to date with the rows of this index."""
        waiting, weights, read = np.arange(len(queries)), queries.T.astype(float), 0
        known = np.array([s[-1] if len(s) == count else -np.inf for _, s in best], float)
        total = np.where(self.keys[:, None] == names, -np.inf, 0.0)
        for share in STOPS:
            stop = int(np.searchsorted(-self.impact, -share * self.impact.max(initial=0), "left"))
            for segment in range(read, stop):
                total[self.rows[segment]] += self.middle[segment] * weights[self.dimension[segment]]
            read = stop
            error = (self._error(read) @ np.abs(weights)) * (1 + 1e-9)  # sums of doubles are off in their last places
            if len(total) >= count:
                known = np.maximum(known, np.partition(total.T, -count)[:, -count] - error)
            possible = total >= np.maximum(known - error, np.finfo(float).min)
            ready = (possible.sum(0) <= FEW * count) | (share == STOPS[-1])
            for column in np.flatnonzero(ready).tolist():
                rows, query = np.flatnonzero(possible[:, column]), waiting[column]
                keys = np.concatenate([best[query][0], self.keys[rows]])
                scores = np.concatenate([best[query][1], self.values[rows] @ queries[query]])
                first = np.lexsort((keys, -scores))[:count]
                best[query] = keys[first], scores[first]
            waiting, weights, total, known = waiting[~ready], weights[:, ~ready], total[:, ~ready], known[~ready]


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and vectors with zeros where they are shorter than the longest."""
    vectors = rows.column("vector").combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    values[np.arange(values.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows.column("key").to_numpy(), values


def _search(count: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        keys, values = _matrix(rows)
        names, wanted = _matrix(queries)
        width = max(values.shape[1], wanted.shape[1])
        values, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (values, wanted))
        found = [(np.zeros(0, np.int64),) * 2 for _ in names]
        for row in range(0, len(keys), BLOCK_ROWS):
            index = ImpactIndex(keys[row:row + BLOCK_ROWS], values[row:row + BLOCK_ROWS])
            for first in range(0, len(names), BLOCK_QUERIES):
                part = slice(first, first + BLOCK_QUERIES)
                best = found[part]
                index.improve(wanted[part], names[part], best, count)
                found[part] = best
        sizes = [len(k) for k, _ in found]
        none = [np.zeros(0, np.int64)]
        return pa.table({"query": np.repeat(names, sizes), "key": np.concatenate(none + [k for k, _ in found]),
                         "score": np.concatenate(none + [s for _, s in found])})
    return run


def highest(rows: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``query``, ``rank`` from 1, ``key`` and ``score`` of each query's ``count`` best rows.

    Both tables have ``key`` and ``vector`` as ``integer_vectors`` gives them.
    """
    queries = queries.groupBy("key").agg(F.min("vector").alias("vector"))
    total = rows.count()
    # Small tables are spread over the cores too.
    high = max(1, ceil(total / PART_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, total // 1024))
    wide = ceil(queries.count() / PART_QUERIES) or 1

    def dealt(table: DataFrame, parts: int, step: int, others: int, other_step: int) -> DataFrame:
        own = F.pmod(F.xxhash64("key"), F.lit(parts)) * step
        tiles = F.transform(F.sequence(F.lit(0), F.lit(others - 1)), lambda other: own + other * other_step)
        return table.select("key", "vector", F.explode(tiles).alias("tile"))

    best = (dealt(rows, high, wide, wide, 1).groupBy("tile")
            .cogroup(dealt(queries, wide, 1, high, wide).groupBy("tile"))
            .applyInArrow(_search(count), "query long, key long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query", "rank", "key", "score")
