r"""Chat formatting that always reads back as the turns it was made from.

A conversation becomes one text of turns::

    ### role: text</turn>

A deterministic parser reads the text back.  If it doesn't find the turns that went
in, a text holds something that looks like markup; that content is escaped and the
result parsed again.  A backslash before a mark makes it ordinary text, and
backslashes before a mark or at a text's end count double.

``loss`` marks the assistant's texts, in code points of the formatted text.
Null roles and texts count as empty.  Turns are in order of their number (null
first), then role and text; repeated rows stay.  A conversation is one row, so it must
fit into a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, TELL, CLOSE = "### ", ": ", "</turn>\n"
LEARNED = "assistant"
_MARK = f"(?:{re.escape(OPEN)}|{re.escape(TELL)}|</turn>)"
# Each run of backslashes is tried once, from its start.
_CONFLICT = re.compile(rf"(?<!\\)(\\*+)({_MARK}|\Z)")
_NEXT = re.compile(rf"(?<!\\)(\\*+)({_MARK})")

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Make marks in a text ordinary characters."""
    return _CONFLICT.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    return _CONFLICT.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def _until(text: str, at: int, mark: str) -> int:
    """Where the next turn mark that isn't escaped starts; it must be ``mark``.

    What ends a role has no meaning in a text and is passed over there.
    """
    for found in _NEXT.finditer(text, at):
        if len(found[1]) % 2 == 0:
            if text.startswith(mark, found.start(2)):
                return found.start(2)
            if found[2] != TELL:
                break
    raise ValueError(f"no {mark!r} after place {at}")


def parse(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and start and end of the escaped text, of each turn."""
    at = 0
    while at < len(text):
        if not text.startswith(OPEN, at):
            raise ValueError(f"no turn at place {at}")
        told = _until(text, at + len(OPEN), TELL)
        start = told + len(TELL)
        end = _until(text, start, CLOSE)
        yield unescape(text[at + len(OPEN):told]), unescape(text[start:end]), start, end
        at = end + len(CLOSE)


def _reads_back(text: str, turns: list[Turn]) -> bool:
    try:
        return [(role, said) for role, said, _, _ in parse(text)] == turns
    except ValueError:
        return False


def render(turns: list[Turn]) -> str:
    """The turns as one text from which ``parse`` recovers them."""
    out = []
    for role, said in turns:
        text = OPEN + role + TELL + said + CLOSE
        if not _reads_back(text, [(role, said)]):
            text = OPEN + escape(role) + TELL + escape(said) + CLOSE
        out.append(text)
    whole = "".join(out)
    if not _reads_back(whole, turns):
        raise ValueError("a conversation doesn't read back")
    return whole


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """``key``, ``formatted`` and ``loss``, the spans to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for row in batch.column("turns").to_pylist():
                texts.append(render([(t["role"], t["text"]) for t in row]))
                spans.append([{"start": a, "end": b} for who, _, a, b in parse(texts[-1]) if who == LEARNED])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["key", "formatted", "loss"])

    kind = turns.schema[key].dataType.simpleString()
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    return (turns.select(F.col(key).alias("key"), F.struct(F.col(turn).alias("turn"), *filled).alias("turn"))
            .groupBy("key").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .mapInArrow(run, f"key {kind}, formatted string, loss array<struct<start: long, end: long>>")
            .withColumnRenamed("key", key))
