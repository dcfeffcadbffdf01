"""Groups of spelling variants, found with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  A word's form is its most frequent near word, if that is far more frequent.

A dictionary holds the frequent grams at the beginnings and ends of words.  A word is
decomposed with it: its head gram is its shortest beginning that is not frequent, its
tail gram the shortest such end.  One edit affects both only if it lies where they
overlap; elsewhere a near word has the same head or tail gram, whose list is short.
For a place where both are affected, the word has what is left of it without the
character there as one more gram: there the long lists of its beginning and its end
are merged beforehand, and words near each other at this place share it.  Words that
share a gram are compared, each pair for one gram only.

Null texts have no words.  Whole texts are read and every word is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.llm import vectors as v
from labmu.session import ensure_checkpoint_dir

LEAST_LENGTH = 7
LEAST_COUNT = 2
FORM_RATIO = 10            # how much more frequent than a word its form must be
GRAM_LENGTHS = range(3, 13)
LIST_WORDS = 16            # words that share a gram which isn't frequent
DICTIONARY_GRAMS = 1 << 20  # bound of the dictionary, which every task holds
END = "$"
BLOCK_BYTES = 4 << 20      # words and counts that a task sums up before it sends them on


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> v.Spans:
    """Maximal runs of A-Z, a-z and the characters from U+00C0 to U+00FF, never across rows."""
    inside = v.byte_class(bytes([*range(65, 91), *range(97, 123), 0xC3]))[data]
    inside[1:] |= data[:-1] == 0xC3
    return v.runs(inside, offsets)


def _summed(counts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = pa.Table.from_batches(counts).group_by("word").aggregate([("n", "sum")])
    yield from total.select(["word", "n_sum"]).rename_columns(["word", "n"]).combine_chunks().to_batches()


def _count(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = [], 0
        # Slices are small, as counting takes many times a slice's memory; their sums are sent on together.
        for batch in v.sliced(batches, "text"):
            data, offsets = v.buffers(batch.column("text"))
            data = v.lower(data)
            spans = letter_runs(data, offsets)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = characters[spans.ends] - characters[spans.starts] >= least
            starts, ends = spans.starts[long], spans.ends[long]
            example, same = v.distinct(data, starts, ends)
            counts.append(pa.RecordBatch.from_arrays(
                [v.strings(data, starts[example], ends[example]), pa.array(np.bincount(same, minlength=len(example)))], ["word", "n"]))
            size += counts[-1].nbytes
            if size > BLOCK_BYTES:
                yield from _summed(counts)
                counts, size = [], 0
        if counts:
            yield from _summed(counts)
    return run


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word`` and ``n``: letter runs with ASCII letters in lower case, and how often each occurs."""
    return (docs.select(F.col(text).alias("text")).mapInArrow(_count(least_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_grams(words: DataFrame, list_words: int = LIST_WORDS, most: int = DICTIONARY_GRAMS) -> list[str]:
    """Beginnings and ends (marked) of more than ``list_words`` words, or of more if that gives over ``most``."""
    length = F.explode(F.sequence(F.lit(GRAM_LENGTHS.start), F.least(F.length("word"), F.lit(GRAM_LENGTHS.stop - 1))))
    cut = words.select("word", length.alias("size"))
    grams = (cut.select(F.explode(F.array(F.expr("left(word, size)"), F.concat(F.expr("right(word, size)"), F.lit(END)))).alias("gram"))
             .groupBy("gram").count().where(F.col("count") > list_words).checkpoint())
    sizes = dict(grams.groupBy(F.floor(F.log2(F.col("count") / list_words))).count().collect())
    least = next(k for k in numbers() if sum(n for size, n in sizes.items() if size >= k) <= most)
    return [row.gram for row in grams.where(F.floor(F.log2(F.col("count") / list_words)) >= least).select("gram").toLocalIterator()]


def grams(word: str, frequent: set[str]) -> tuple[int, int, set[str]]:
    """Lengths of a word's head and tail gram, and its grams.

    A word without a head gram shorter than itself has itself with its end as head,
    which no other word shares.
    """
    size = len(word)
    lengths = range(GRAM_LENGTHS.start, min(size, GRAM_LENGTHS.stop - 1) + 1)
    head = next((k for k in lengths if word[:k] not in frequent), size + 1)
    tail = next((k for k in lengths if word[size - k:] + END not in frequent), size + 1)
    found = {word[:place] + word[place + 1:] for place in range(max(0, size - tail), min(size, head))}
    if head + tail >= size + 2:
        found.add(word)  # a character may be missing where both grams are
    if head <= size:
        found.add("^" + word[:head])
    if tail <= size:
        found.add(word[size - tail:] + END)
    return head, tail, found


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``a`` and ``b``, each pair of near words once, with their counts ``n_a`` and ``n_b``."""
    frequent = words.sparkSession.sparkContext.broadcast(set(frequent_grams(words, list_words)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grams(word, frequent.value) for word in batch.column("word").to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(x) for _, _, x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([gram for _, _, x in found for gram in x], pa.string()), batch.column("word").take(row), batch.column("n").take(row),
                 pa.array([x[0] for x in found], pa.int32()).take(row), pa.array([x[1] for x in found], pa.int32()).take(row)],
                ["gram", "word", "n", "head", "tail"])

    posted = words.select("word", "n").mapInArrow(post, "gram string, word string, n long, head int, tail int")
    a, b = posted.alias("a"), posted.alias("b")
    other_tail = F.expr("right(a.word, a.tail) <> right(b.word, b.tail) or a.tail > length(a.word) or b.tail > length(b.word)")
    other_head = F.expr("left(a.word, a.head) <> left(b.word, b.head) or a.head > length(a.word) or b.head > length(b.word)")
    # A pair that shares its tail grams counts there, then at its head grams, then at the rest.
    once = (F.col("a.gram").endswith(END) | other_tail & (F.col("a.gram").startswith("^") | other_head))
    return (a.join(b, F.expr("a.gram = b.gram and a.word < b.word and abs(length(a.word) - length(b.word)) <= 1"))
            .where(once & (F.levenshtein("a.word", "b.word", 1) == 1))
            .select(F.col("a.word").alias("a"), F.col("b.word").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")))


def variants(counted: DataFrame, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO,
             list_words: int = LIST_WORDS) -> DataFrame:
    """Every word with ``n``, its ``form``, the ``root`` that forms lead to, ``n_near`` and ``form_n``.

    ``counted`` has distinct words, as ``count_words`` gives them.
    """
    ensure_checkpoint_dir(counted.sparkSession)
    words = counted.where(F.col("n") >= least_count).select("word", "n").checkpoint()
    sides = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("word")).alias("near")),
                              F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("word")).alias("near"))))
    best = near_words(words, list_words).select(sides.alias("side")).groupBy("side.word").agg(F.count("*").alias("n_near"), F.min("side.near").alias("near"))
    joined = words.join(best.toDF("word", "n_near", "near").select("word", "n_near", F.col("near.word").alias("near"), (-F.col("near.less")).alias("near_n")), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = joined.select("word", "n", F.when(is_form, F.col("near")).alias("form"), F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                          F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    # Counts rise with every step to a form, so the steps end; each round doubles them.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not steps.where("moved").limit(1).count():
            break
        steps = steps.select("word", "root")
    return found.join(steps.select("word", "root"), "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
