"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

- The text: counts of three-byte pieces in each language, over all labelled
  documents, say how likely the visible text is.
- The language that the markup declares and the suffix of the address: how often
  each goes with pages of each language.
- The host: the languages of its other pages, smoothed towards its domain's and
  those towards all pages'.  A page is left out of its own host's counts.

What goes with what is counted over all pages by grouped aggregation, with the
language that the text alone suggests.  Null or empty pages have no text
evidence and follow the rest; without labelled documents the language is null.
Pages that share an id stay separate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmu.llm import vectors as v
from labmu.session import ensure_checkpoint_dir

PIECE_BITS = 16
TEXT_WEIGHT = 0.1         # pieces overlap and repeat, so each tells little by itself
SMOOTHING = 5.0           # pages that a wider group's shares count for
_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
_DECLARED = r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)"""
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def _pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of each three-byte piece within a row, and its row."""
    data, offsets = v.buffers(column)
    codes = _FOLD[data]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    whole = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    rows = np.searchsorted(offsets, np.arange(len(data)), "right") - 1
    inside = rows[:-2] == rows[2:]
    return (whole * np.uint32(2654435761) >> np.uint32(32 - PIECE_BITS))[inside].astype(np.int64), rows[:-2][inside]


@dataclass
class TextModel:
    """Logarithms of each piece's share in each language."""

    languages: list[str]
    logs: np.ndarray  # [piece, language]

    def score(self, column: pa.Array) -> np.ndarray:
        pieces, rows = _pieces(column)
        out = np.zeros((len(column), len(self.languages)))
        for k in range(len(self.languages)):
            out[:, k] = np.bincount(rows, weights=self.logs[pieces, k], minlength=len(column))
        return out


def fit_text(docs: DataFrame, text: str = "text", language: str = "lang") -> TextModel:
    """Count the pieces of all documents that name their language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in v.sliced(batches, "text"):
            pieces, rows = _pieces(batch.column("text"))
            names = batch.column("lang").dictionary_encode()
            which = names.indices.to_numpy()[rows]
            for k, name in enumerate(names.dictionary.to_pylist()):
                found = np.bincount(pieces[which == k], minlength=1 << PIECE_BITS)
                counts[name] = counts.get(name, 0) + found
        for name, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])], ["lang", "piece", "n"])

    # A row for each language and piece, however many documents there are.
    rows = (docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
            .mapInArrow(run, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
            .toArrow())
    languages = sorted(set(rows.column("lang").to_pylist()))
    counts = np.full((1 << PIECE_BITS, len(languages)), 0.5)
    if languages:
        at = np.searchsorted(np.array(languages), np.array(rows.column("lang").to_pylist()))
        counts[rows.column("piece").to_numpy(), at] += rows.column("n").to_numpy()
    return TextModel(languages, np.log(counts / counts.sum(0)))


def score_texts(rows: DataFrame, model: TextModel, text: str, into: str = "scores") -> DataFrame:
    """Replace a text column by the log likelihood of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in v.sliced(batches, text):
            scores = pa.array(list(TEXT_WEIGHT * model.score(batch.column(text))), pa.list_(pa.float64()))
            kept = batch.drop_columns([text])
            yield kept.append_column(into, scores)

    kept = rows.drop(text)
    columns = ", ".join(f"{name} {kind}" for name, kind in kept.dtypes)
    return rows.select(*kept.columns, text).mapInArrow(run, f"{columns}, {into} array<double>")


def _best(scores: str | Column) -> Column:
    """Place of the largest score, counted from 0; the first of equal ones."""
    return F.array_position(scores, F.array_max(scores)) - 1


def identify(pages: DataFrame, model: TextModel, key: str = "page_id", url: str = "url",
             html: str = "html") -> DataFrame:
    """``key``, ``lang``, its ``probability``, and the ``text_lang`` and ``declared`` languages."""
    ensure_checkpoint_dir(pages.sparkSession)
    names = F.array(*(F.lit(x) for x in model.languages)).cast("array<string>")
    count = len(model.languages)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    body = F.coalesce(F.col(html), F.lit(""))
    read = pages.select(
        F.col(key).alias("key"), host.alias("host"), F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"), F.lower(F.regexp_extract(body, _DECLARED, 1)).alias("declared"),
        F.trim(F.regexp_replace(body, _HIDDEN, " ")).alias("body"))
    if not count:
        return read.select(F.col("key").alias(key), F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"),
                           F.nullif("declared", F.lit("")).alias("declared"))
    scored = score_texts(read, model, "body").withColumn(
        "first", F.when(F.array_max("scores") < 0, _best("scores").cast("int"))).checkpoint()

    def shares(by: str) -> DataFrame:
        return scored.groupBy(by).agg(F.array(*(F.count(F.when(F.col("first") == k, 1)) for k in range(count))).alias(f"{by}_n"))

    everywhere = scored.select(F.array(*(F.count(F.when(F.col("first") == k, 1)) for k in range(count))).alias("all_n")).first()[0]
    total = sum(everywhere)
    overall = [(n + 1) / (total + count) for n in everywhere]

    def goes_with(by: str, k: int) -> Column:
        """Share of the language's pages that have this value, smoothed."""
        return F.log((F.col(f"{by}_n")[k] + 1) / F.lit(everywhere[k] + count))

    def summed(name: str) -> Column:
        return F.aggregate(name, F.lit(0).cast("long"), lambda a, b: a + b)

    def prior(k: int) -> Column:
        own = F.when(F.col("first") == k, 1).otherwise(0)
        one = F.when(F.col("first").isNull(), 0).otherwise(1)
        domain = (F.col("domain_n")[k] - own + SMOOTHING * F.lit(overall[k])) / (summed("domain_n") - one + SMOOTHING)
        return F.log((F.col("host_n")[k] - own + SMOOTHING * domain) / (summed("host_n") - one + SMOOTHING))

    joined = scored
    for by in ("host", "domain", "suffix", "declared"):
        joined = joined.join(shares(by), by)
    joined = joined.withColumn("sums", F.array(*(
        F.col("scores")[k] + prior(k) + goes_with("declared", k) + goes_with("suffix", k) for k in range(count))))
    chance = 1 / F.aggregate("sums", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("sums")))
    return joined.select(
        F.col("key").alias(key), names[_best("sums").cast("int")].alias("lang"), chance.alias("probability"),
        names[F.col("first")].alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared"))
