"""Quality rules: count rules per document and a line labeller.

A linear-chain conditional random field labels every line that has a word as
content or boilerplate, given its symbols, letter case and repetition and the
labels beside it.  Viterbi decoding finds the best labels of a whole document;
the share of its words on content lines decides whether it is kept.

The field is fitted on labelled documents: ``FIT_DOCUMENTS`` of either class at
most, chosen by a hash of their id.  Their lines carry the document's label.
Documents that the count rules reject take no part, as the field never judges
them.

Null text counts as empty, and a document without words fails the rules.
Rows that share an id are judged one by one.  Without labelled documents every
line is content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.llm import vectors as v

FIT_DOCUMENTS = 1500
FIT_STEPS = 80
LEAST_CONTENT = 0.5

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_WORD = ~v.byte_class(v.WHITE_SPACE)
_SYMBOL = v.byte_class(b"#*$%&|<>")
_MARK = v.byte_class(b"!?")
_UPPER = v.byte_class(bytes(range(65, 91)))
_DIGIT = v.byte_class(b"0123456789")

FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class LineField:
    """Scores of the field: of a line's features for content, and of label pairs."""

    weights: np.ndarray      # one per feature, in favour of content
    transitions: np.ndarray  # [label before, label], 0 boilerplate, 1 content


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


class _Batch:
    """Counts of a batch's documents and features of its lines that have a word."""

    def __init__(self, column: pa.Array):
        data, offsets = v.buffers(column)
        rows = len(offsets) - 1
        words, lines = v.words(data, offsets, _WORD), v.lines(data, offsets)
        started = np.zeros(len(data) + 1, np.int64)
        started[words.starts] = 1
        in_line = _sums(started[:-1], lines.starts, lines.ends)
        some = np.flatnonzero(in_line)
        starts, ends, owner = lines.starts[some], lines.ends[some], lines.rows[some]
        _, later = v.repeated(owner, v.span_hashes(data, starts, ends))

        hashes, at = v.shingles(v.span_hashes(data, words.starts, words.ends), words, REPEAT_WINDOW)
        again, _ = v.repeated(words.rows[at], hashes)
        repeats = v.covered(at[again], REPEAT_WINDOW, len(words.starts))

        symbols = _SYMBOL[data]
        letters = (data & 0xC0) != 0x80
        self.facts = {
            "n_words": words.counts.astype(np.int64),
            "word_chars": v.per_row(_sums(letters, words.starts, words.ends), words.rows, rows),
            "n_symbols": _sums(symbols, offsets[:-1], offsets[1:]),
            "n_dup_lines": v.per_row(later, owner, rows),
            "n_repeat_words": v.per_row(repeats, words.rows, rows),
        }
        self.failed = ((self.facts["n_words"] < LEAST_WORDS)
                       | (100 * self.facts["n_repeat_words"]
                          > MOST_REPEATED_PERCENT * self.facts["n_words"]))
        self.line_words = in_line[some].astype(float)
        self.first = np.searchsorted(owner, np.arange(rows + 1))
        self.owner = owner
        size = np.maximum(_sums(letters, starts, ends), 1)
        shares = [_sums(_SYMBOL[data], starts, ends) / self.line_words,
                  _sums(_MARK[data], starts, ends) / self.line_words,
                  4 * _sums(_UPPER[data], starts, ends) / size,
                  4 * _sums(_DIGIT[data], starts, ends) / size]
        self.features = np.column_stack(
            [np.ones(len(some)), *(np.minimum(x, 1) for x in shares), later]).astype(np.float32)


def _steps(first: np.ndarray) -> Iterator[np.ndarray]:
    """For each place in a document, the lines there of all documents that reach it."""
    order = np.argsort(-np.diff(first), kind="stable")
    starts, counts = first[:-1][order], np.diff(first)[order]
    for place in range(int(counts[0]) if len(counts) else 0):
        yield starts[:np.searchsorted(-counts, -place, "left")] + place


def decode(field: LineField, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best labels of each document's lines by the Viterbi algorithm; content is true."""
    content = np.zeros(len(features), bool)
    if not len(features):
        return content
    gain, t = features @ field.weights, field.transitions
    steps = list(_steps(first))
    came = np.zeros((len(features), 2), bool)
    score = np.zeros((len(features), 2))
    score[steps[0], 1] = gain[steps[0]]
    for lines in steps[1:]:
        before = score[lines - 1]
        for label in (0, 1):
            stay, change = before[:, 1] + t[1, label], before[:, 0] + t[0, label]
            came[lines, label] = stay >= change
            score[lines, label] = np.maximum(stay, change) + (gain[lines] if label else 0)
    last = first[1:][np.diff(first) > 0] - 1
    content[last] = score[last, 1] >= score[last, 0]
    for lines in reversed(steps[1:]):
        content[lines - 1] = came[lines, content[lines].astype(int)]
    return content


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray,
        steps: int = FIT_STEPS) -> LineField:
    """Fit the field to labelled lines by gradient ascent on their likelihood."""
    field = LineField(np.zeros(features.shape[1] if features.ndim == 2 else 0), np.zeros((2, 2)))
    if not len(features) or labels.all() or not labels.any():
        return field
    places = list(_steps(first))
    inner = np.concatenate([p for p in places[1:]] or [np.zeros(0, np.int64)])
    label = labels.astype(int)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    n = len(label)
    moments = [np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)]
    for step in range(1, steps + 1):
        gain = np.column_stack([np.zeros(n), features @ field.weights])
        ahead, back = gain.copy(), np.zeros((n, 2))
        for lines in places[1:]:
            ahead[lines] += np.logaddexp(ahead[lines - 1, :1] + field.transitions[0],
                                         ahead[lines - 1, 1:] + field.transitions[1])
        for lines in reversed(places[1:]):
            beyond = gain[lines] + back[lines]
            back[lines - 1] = np.logaddexp(beyond[:, :1] + field.transitions[:, 0],
                                           beyond[:, 1:] + field.transitions[:, 1])
        both = ahead + back
        whole = np.logaddexp(both[:, 0], both[:, 1])
        chance = np.exp(both[:, 1] - whole)
        pairs = np.exp(ahead[inner - 1][:, :, None] + field.transitions
                       + (gain[inner] + back[inner])[:, None, :] - whole[inner][:, None, None]).sum(0)
        slope = np.concatenate([features.T @ (label - chance), (seen - pairs).ravel()]) / n
        slope -= 1e-3 * np.concatenate([field.weights, field.transitions.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        move = 0.3 * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        field = LineField(field.weights + move[:-4], field.transitions + move[-4:].reshape(2, 2))
    return field


def fit_on_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  good: str = "quality", per_class: int = FIT_DOCUMENTS) -> LineField:
    """Fit on at most ``per_class`` labelled documents of either class."""
    marked = labels.select(F.col(key).alias("_id"), (F.col(good) == 1).alias("_good")).dropna()
    chosen = None
    for value in (True, False):
        part = marked.where(F.col("_good") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in v.sliced(batches, "text"):
            found = _Batch(batch.column("text"))
            batch = batch.filter(pa.array(~found.failed))
            spans = np.column_stack([found.first[:-1], found.first[1:]])[~found.failed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.array(
                    [found.features[a:b].tobytes() for a, b in spans], pa.binary())], ["good", "lines"])

    rows = (docs.select(F.col(key).alias("_id"), F.col(text).alias("text"))
            .join(chosen, "_id").select("text", F.col("_good").alias("good"))
            .mapInArrow(lines_of, "good boolean, lines binary").collect())
    width = _Batch(pa.array([""])).features.shape[1]
    # Sorted, so that the sums, and the field, don't depend on the order of arrival.
    rows = sorted((r["good"], bytes(r["lines"])) for r in rows)
    features = np.frombuffer(b"".join(x for _, x in rows), np.float32).reshape(-1, width).astype(float)
    counts = np.array([len(x) // (4 * width) for _, x in rows], np.int64)
    first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return fit(features, first, np.repeat(np.array([x for x, _ in rows], bool), counts))


def _judged(column: pa.Array, field: LineField, least: float) -> dict[str, np.ndarray]:
    batch = _Batch(column)
    facts, rows = batch.facts, len(column)
    content = (decode(field, batch.features, batch.first) if len(field.weights)
               else np.ones(len(batch.features), bool))
    on_content = np.bincount(batch.owner, weights=batch.line_words * content, minlength=rows)
    share = on_content / np.maximum(facts["n_words"], 1)
    return facts | {"base_failed": batch.failed, "content_share": share,
                    "kept": ~batch.failed & (share >= least)}


def judge(docs: DataFrame, field: LineField, key: str = "doc_id", text: str = "text",
          least_content: float = LEAST_CONTENT) -> DataFrame:
    """Counts and verdict of every document; other columns are left out.

    Returns ``key``, the counts in ``FACTS``, ``base_failed``,
    ``content_share`` (words on content lines) and ``kept``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in v.sliced(batches, "text"):
            out = _judged(batch.column("text"), field, least_content)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(x) for x in out.values())], ["key", *out])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, {', '.join(f'{x} long' for x in FACTS)}, "
                             "base_failed boolean, content_share double, kept boolean")
            .withColumnRenamed("key", key))


def keep_good(docs: DataFrame, field: LineField, text: str = "text",
              least_content: float = LEAST_CONTENT) -> DataFrame:
    """The documents that pass, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in v.sliced(batches, text):
            yield batch.filter(pa.array(_judged(batch.column(text), field, least_content)["kept"]))

    return docs.mapInArrow(run, docs.schema)
