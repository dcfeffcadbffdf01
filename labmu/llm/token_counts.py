"""Token counts by greedy longest match, in one pass over the bytes.

The vocabulary is a trie.  Where a word leaves the trie, the tokens that the
match so far stands for are known beforehand: each node keeps how many tokens
are popped there and the node from which matching goes on.  So a word is read
once, without going back and without building its pieces, and a whole block's
distinct words go through the trie together, a byte at a time.

A byte that no token begins with counts as a token.  Null text counts as empty and
has no tokens; rows that share an id stay separate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.llm import vectors as v
from labmu.llm.word_split import split

BLOCK_BYTES = 4 << 20


class LongestMatch:
    """Trie of a vocabulary with failure links and counts of popped tokens."""

    def __init__(self, tokens: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for token in [*tokens, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = node > 0
        # From a node, matching goes on at ``link`` after ``popped`` tokens.
        link, popped = [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for node in level:
                for byte, child in children[node].items():
                    below.append(child)
                    if whole[child]:
                        popped[child] = 1
                        continue
                    at, count = link[node], popped[node]
                    while byte not in children[at]:
                        count += popped[at]
                        at = link[at]
                    link[child], popped[child] = children[at][byte], count
            level = below
        edges = sorted((node << 8 | byte, child) for node, x in enumerate(children) for byte, child in x.items())
        self.edges, self.children = (np.array(x, np.int64) for x in zip(*edges, strict=True))
        self.link, self.popped = np.array(link), np.array(popped)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of tokens in each span of the data."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        node, total, falling = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), -sizes
        for place in range(int(sizes[0]) if len(sizes) else 0):
            waiting = np.arange(np.searchsorted(falling, -place, "left"))
            byte = data[starts[waiting] + place].astype(np.int64)
            while len(waiting):
                edge = node[waiting] << 8 | byte
                at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                found = self.edges[at] == edge
                node[waiting[found]] = self.children[at[found]]
                waiting, byte = waiting[~found], byte[~found]
                total[waiting] += self.popped[node[waiting]]
                node[waiting] = self.link[node[waiting]]
        while (left := np.flatnonzero(node)).size:
            total[left] += self.popped[node[left]]
            node[left] = self.link[node[left]]
        counts = np.empty_like(total)
        counts[order] = total
        return counts


def count_tokens(docs: DataFrame, tokens: Iterable[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``n_tokens`` of every text."""
    sent = docs.sparkSession.sparkContext.broadcast(LongestMatch(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in v.sliced(batches, "text", BLOCK_BYTES):
            data, offsets = v.buffers(batch.column("text"))
            starts, first = split(data, offsets)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            _, example, inverse = np.unique(v.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            tokens_of = sent.value.count(data, starts[example], ends[example])[inverse]
            totals = np.concatenate([[0], np.cumsum(tokens_of)])[first]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.diff(first)), pa.array(np.diff(totals))],
                                             ["key", "n_words", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, n_words long, n_tokens long").withColumnRenamed("key", key))
