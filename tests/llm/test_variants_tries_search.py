"""Spelling variants, prefix tries and top-k search against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from labmu.llm import byte_pairs, chat, prefix_trie, spellings, token_counts, top_scores
from labmu.llm import vectors as v
from labmu.session import ship_package


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_force(counts: Counter) -> set[tuple]:
    n = {word: k for word, k in counts.items() if k >= 2}
    around = {a: [b for b in n if near(a, b)] for a in n}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda b: (-n[b], b), default=None)
        if best and n[best] >= 10 * n[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word
    return {(w, n[w], form.get(w), root(w), len(around[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("list_words", [1, 16])
def test_spelling_variants(spark, list_words):
    ship_package(spark)
    rng = random.Random(list_words)
    counts = Counter()
    for _ in range(60):  # invented words in dense groups of one or two edits
        word = "".join(rng.choices("abÀ", k=rng.randint(7, 15)))
        for _ in range(8):
            counts[word] += rng.choice([1, 2, 3, 40, 900])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bé"]) + word[at + rng.randint(0, 1):]
    counts = Counter({w: k for w, k in counts.items() if len(w) >= 7})
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spellings.near_words(frame.where("n >= 2"), list_words)
    pairs = [tuple(sorted((r["a"], r["b"]))) for r in got.collect()]
    kept = [w for w, k in counts.items() if k >= 2]
    assert len(pairs) == len(set(pairs)) and set(pairs) == {(a, b) for a in kept for b in kept if a < b and near(a, b)}
    found = spellings.variants(frame, list_words=list_words).select("word", "n", "form", "root", "n_near", "form_n")
    assert set(map(tuple, found.collect())) == variants_by_force(counts)


def test_words_are_counted_over_whole_texts(spark):
    ship_package(spark)
    long = " ".join(f"Übermäßig×ÿ wordword{'x' * (k % 3)} Ω漢字 ßtraße" for k in range(60_000))  # over 2 MB
    texts = [None, "", "short", long, "WORDWORD wordword"]
    docs = spark.createDataFrame([(k, t, "w", 1) for k, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    ascii_lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(ascii_lower)) if len(w) >= 7)
    assert {r["word"]: r["n"] for r in spellings.count_words(docs).collect()} == want
    assert spellings.variants(spellings.count_words(docs.limit(0))).count() == 0


def test_words_are_counted_in_small_slices_and_summed_up(monkeypatch):
    sizes, distinct = [], v.distinct

    def seen(data, starts, ends):
        sizes.append(len(data))
        return distinct(data, starts, ends)
    monkeypatch.setattr(v, "distinct", seen)
    texts = ["wordword anotherword short " * 400] * 300  # over 3 MB
    counted = list(spellings._count(7)(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    assert max(sizes) <= v.SLICE_BYTES and sum(sizes) == sum(map(len, texts))
    assert sorted(r for batch in counted for r in zip(*batch.to_pydict().values(), strict=True)) == [("anotherword", 120_000), ("wordword", 120_000)]


def alike() -> list[str]:
    """Two Thue-Morse words, which sums modulo 2^64 can't tell apart."""
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    return [word, word.translate(str.maketrans("ab", "ba"))]


def test_spans_that_sums_confuse_stay_apart(monkeypatch):
    words = [*alike(), alike()[0], "b"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    for long, hashes in ((v.LONG_SPAN, 3), (9999, 2)):
        monkeypatch.setattr(v, "LONG_SPAN", long)
        assert len(set(v.span_hashes(data, starts, ends).tolist())) == hashes
        example, same = v.distinct(data, starts, ends)
        assert [words[example[k]] for k in same] == words and same[0] == same[2]


def test_alike_words_are_encoded_and_counted_apart(spark):
    ship_package(spark)
    a, b = alike()
    docs = spark.createDataFrame([(1, f"{a}\n{b}\n{a} "), (2, f"{b} {a}")], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = byte_pairs.read_ranks(lines)
    got = {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    assert got == {r["doc_id"]: r["text"] for r in docs.collect()}
    longest = token_counts.LongestMatch(ranks)

    def size(word: str) -> int:
        return int(longest.count(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)]))[0])
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, ranks).collect()}
    assert counts[2] == size(b) + size(f" {a}")


def test_long_runs_of_backslashes_take_linear_time():
    said = "\\" * 400_000 + "x" + "\\" * 5 + "### "
    turns = [("user", said), ("assistant", "\\" * 400_000)]
    assert [(role, text) for role, text, _, _ in chat.parse(chat.render(turns))] == turns


def trie_by_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].add(path)
    leaves, saved, found = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = own + sum(saved[c] for c in children[path])
        ended = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        found.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]),
                   leaves[path], saved[path], hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()))
    return found


def test_prefix_trie(spark, monkeypatch):
    ship_package(spark)
    monkeypatch.setattr(prefix_trie, "SHARD_BYTES", 600)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 4)
    rng = random.Random(3)
    made = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.choice([0, 1, 2, 3, 9]))] for c in range(80)}
    made |= {c: made[5] for c in range(100, 140)} | {-3: [("user", "hi")] * 70}  # copies, and one long conversation
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id", "x")], "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = [tuple(r) for r in prefix_trie.build(prefix_trie.sequences(turns, ids)).collect()]
    assert len(got) == len(set(got)) and set(got) == trie_by_force(made)
    assert prefix_trie.build(prefix_trie.sequences(turns.limit(0))).count() == 0


def test_top_scores(spark):
    ship_package(spark)
    rng = np.random.default_rng(4)
    values = rng.normal(size=(6000, 8)) * 0.3
    values[100:2500] = values[7]      # a third of all vectors are copies
    rows = [(k, x.tolist(), "s") for k, x in enumerate(values)]
    odd = [(9000, None, "s"), (9001, [1.0, None], "s"), (9002, [float("nan")] * 8, "s"), (9003, [float("inf")] * 8, "s"), (None, [1.0] * 8, "s"),
           (9004, [0.5], "s"), (9005, [], "s"), (9006, [1e300] * 8, "s"), (5, [0.25] * 8, "s")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    whole = top_scores.integer_vectors(frame)
    got = {(r["query"], r["rank"]): (r["key"], r["score"]) for r in top_scores.highest(whole, whole.where("key % 500 = 7"), 10).collect()}
    kept = [(k, np.floor(np.array(x + [0.0] * (8 - len(x))) * 1024).astype(np.int64)) for k, x, _ in rows + odd[5:7] + odd[8:]]
    keys, matrix = np.array([k for k, _ in kept]), np.stack([x for _, x in kept])
    want = {}
    for query in range(7, 6000, 500):
        scores = matrix @ matrix[query]
        first = [k for k in np.lexsort((keys, -scores)) if keys[k] != query][:10]
        want |= {(query, rank): (int(keys[k]), int(scores[k])) for rank, k in enumerate(first, 1)}
    assert got == want
    few = whole.where("key < 3")
    assert top_scores.highest(few, few, 10).count() == 6
    assert top_scores.highest(few.limit(0), few, 10).count() == 0 and top_scores.highest(few, few.limit(0), 10).count() == 0
