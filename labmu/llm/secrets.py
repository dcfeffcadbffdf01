"""Secret scan with a trigram inverted index, in DataFrame operations only.

Each rule is a regular expression.  Whatever matches it must hold certain
strings, so a Boolean query over three-letter pieces (trigrams) follows from the
expression: some alternative must have all of its trigrams in the text.

1. ``postings`` lists the documents of every trigram that a rule asks for.
2. ``candidates`` intersects the lists of each alternative.
3. ``scan`` runs a rule's expression on its candidates alone.  A rule without
   mandatory trigrams, such as a run of hexadecimal digits, runs on every text.

Places are in code points, the end exclusive.  Null text counts as empty.  Rows
that share an id are scanned one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"
MASK = "[removed]"
_MOST_STRINGS = 64
_PIECE = 1024             # code points of a text that are cut off together


def _trigrams(text: str) -> frozenset[str]:
    text = text.lower()
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _strings(node) -> set[str] | None:
    """Every string that an item of a parsed expression matches, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
        return {chr(x) for _, x in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])[0]
    if kind is op.BRANCH:
        parts = [_sequence(x)[0] for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        inner = _sequence(value[2])[0]
        return None if inner is None else inner | {""}
    return None


def _all_of(left: set[frozenset[str]], right: set[frozenset[str]]) -> set[frozenset[str]]:
    both = {a | b for a in left for b in right}
    return both if len(both) <= _MOST_STRINGS else left


def _sequence(items) -> tuple[set[str] | None, set[frozenset[str]]]:
    """Strings that a sequence matches, if few, and its trigram query.

    The query is a set of alternatives; a match has all trigrams of one.
    """
    run, whole, query = {""}, True, {frozenset()}
    for node in items:
        known = _strings(node)
        if known is not None and len(known) * len(run) <= _MOST_STRINGS:
            run = {a + b for a in run for b in known}
            continue
        query, run, whole = _all_of(query, {_trigrams(x) for x in run}), {""}, False
        kind, value = node
        if kind is op.SUBPATTERN:
            query = _all_of(query, _sequence(value[-1])[1])
        elif kind is op.BRANCH:
            query = _all_of(query, set().union(*(_sequence(x)[1] for x in value[1])))
        elif kind is op.MAX_REPEAT and value[0] > 0:
            query = _all_of(query, _sequence(value[2])[1])
    return (run if whole else None), _all_of(query, {_trigrams(x) for x in run})


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Alternatives of which a matching text has all trigrams, in lower case.

    Empty when some match needs no trigram, so that every text must be read.
    """
    found = _sequence(parser.parse(pattern))[1]
    return set() if frozenset() in found else {x for x in found if not any(y < x for y in found)}


def _alternatives(rules: tuple[Rule, ...]) -> list[tuple[str, int, list[str]]]:
    return [(rule.kind, n, sorted(needs)) for rule in rules
            for n, needs in enumerate(sorted(trigram_query(rule.pattern), key=sorted))]


def postings(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index: ``trigram`` and the ``key`` of each document that has it."""
    lowered = docs.select(F.col(key).alias("key"), F.lower(text).alias("lowered"))
    return lowered.select("key", F.explode(F.array_compact(F.array(*(
        F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and ``kinds``: the rules whose trigram query the document answers."""
    asked = F.array(*(F.struct(F.lit(t).alias("trigram"), F.lit(kind).alias("kind"), F.lit(n).alias("n"),
                               F.lit(1 << i).alias("bit"), F.lit((1 << len(needs)) - 1).alias("all"))
                      for kind, n, needs in _alternatives(rules) for i, t in enumerate(needs)))
    table = index.sparkSession.range(1).select(F.inline(asked))
    return (index.join(F.broadcast(table), "trigram")   # as many rows as the rules have trigrams
            .groupBy("key", "kind", "n", "all").agg(F.expr("bit_or(bit)").alias("bits"))
            .where("bits = all").groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Each item with all before it added.

    Distances double from step to step, so n items take n log n additions, and no
    array grows item by item.
    """
    def steps(known: Column) -> Column:
        distances = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda far: far < F.size(known))
        return F.aggregate(distances, known, lambda done, far: F.transform(
            done, lambda item, i: F.when(i >= far, add(item, done[i - far])).otherwise(item)))

    return _with(items, steps)


def _spans(text: Column, rank: int, rule: Rule) -> Column:
    """Places of a rule's matches, from the lengths of matches and of what lies between."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, 0), F.length).alias("size"),
                         F.transform(F.regexp_extract_all(text, pattern, rule.group), F.length).alias("told"))
    ends = _running(F.transform(parts, lambda part: F.struct(
        (part.gap + F.coalesce(part.size, F.lit(0))).alias("end"), part.size.alias("size"), part.told.alias("told"))),
        lambda part, before: part.withField("end", part.end + before.end))
    found = F.transform(F.filter(ends, lambda part: part.told >= rule.least), lambda part: F.struct(
        (part.end - part.size).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), part.end.alias("end")))
    return F.when(F.rlike(text, pattern), found).otherwise(F.array().cast(SPANS))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text",
         into: str = "spans") -> DataFrame:
    """The documents with an array of the secrets found, in order of start, then rule.

    The column ``into`` replaces one of that name.
    """
    for rule in rules:
        re.compile(rule.pattern)
    wanted = sorted({t for _, _, needs in _alternatives(rules) for t in needs})
    own = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    owner, asked = f"{own}key", f"{own}kinds"
    found = candidates(postings(docs, wanted, key, text), rules).toDF(owner, asked)
    joined = docs.join(found, F.col(key).eqNullSafe(F.col(owner)), "left")
    body, kinds = F.coalesce(F.col(text), F.lit("")), []
    for rank, rule in enumerate(rules):
        spans = _spans(body, rank, rule)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains(asked, rule.kind), spans).otherwise(F.array().cast(SPANS))
        kinds.append(spans)
    return joined.withColumn(into, F.array_sort(F.concat(*kinds))).drop(owner, asked)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every secret replaced; overlapping ones count as one.

    ``spans`` come in order of start.  The text is cut into pieces of equal length
    first, as finding a place in a long text means counting from its start.
    """
    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _PIECE).cast("int")
        some = F.slice(pieces, first + 1, F.floor(end / _PIECE).cast("int") - first + 1)
        return F.substring(F.array_join(some, ""), start % _PIECE + 1, end - start)

    def replaced(pieces: Column, reached: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            at = F.when(i > 0, reached[i - 1].end).otherwise(0)
            return F.when(span.start >= at, F.concat(between(pieces, at, span.start), F.lit(mask))).otherwise("")

        rest = between(pieces, F.element_at(reached, -1).end, F.length(text))
        return F.concat(F.array_join(F.transform(reached, part), ""), rest)

    reached = _running(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))),
                       lambda span, before: span.withField("end", F.greatest(span.end, before.end)))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(
        _with(pieces, lambda cut: _with(reached, lambda known: replaced(cut, known))))
