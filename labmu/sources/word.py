"""Merge fields of Word templates.

A ``.docx`` file is a zip of XML parts.  Word stores a merge field as one element, or
between marks with its code and shown text in any number of pieces.  Only the bytes of
the fields are changed: marks and codes go, the first piece of shown text becomes the
value and keeps its formatting.  All else in the file stays as it is.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from xml.etree import ElementTree
from xml.parsers import expat

WORD = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
W = f"{{{WORD}}}"
REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
BODY = "word/document.xml"
_MERGE_FIELD = re.compile(r'\s*MERGEFIELD\s+(?:"([^"]*)"|(\S+))', re.IGNORECASE)
_PARTS = re.compile(r"word/(document|header\d*|footer\d*|footnotes|endnotes)\.xml")
# Characters that XML can't hold.
_ILLEGAL = re.compile(r"[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")


@dataclass
class _Field:
    code: str = ""
    shown: bool = False                                     # past the mark between code and shown text
    marks: list[tuple[int, int]] = field(default_factory=list)
    texts: list[tuple[int, int]] = field(default_factory=list)
    simple: bool = False


def _escaped(value: str) -> bytes:
    value = _ILLEGAL.sub("\ufffd", value).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\r", "&#13;")
    return value.encode()


class _Scan:
    """Finds the merge fields of one XML part and where their bytes are."""

    def __init__(self, xml: bytes):
        self.xml, self.found = xml, []
        self.open: list[_Field] = []
        self.starts: list[int] = []
        self.parser = expat.ParserCreate(namespace_separator=" ")
        self.parser.StartElementHandler, self.parser.EndElementHandler = self._start, self._end
        self.parser.CharacterDataHandler = self._text
        self.in_code = False
        self.parser.Parse(xml, True)

    def _tag_end(self, start: int) -> int:
        """Where the tag ends that starts here; attribute values may hold '>'."""
        return re.compile(rb"""<(?:[^"'>]|"[^"]*"|'[^']*')*>""").match(self.xml, start).end()

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        start = self.parser.CurrentByteIndex
        self.starts.append(start)
        if name == f"{WORD} fldSimple":
            self.open.append(_Field(attributes.get(f"{WORD} instr", ""), True, [(start, self._tag_end(start))], simple=True))
        elif name == f"{WORD} fldChar":
            kind = attributes.get(f"{WORD} fldCharType")
            if kind == "begin":
                self.open.append(_Field())
            elif kind == "separate" and self.open:
                self.open[-1].shown = True
        self.in_code = name == f"{WORD} instrText"
        self.closes = name == f"{WORD} fldChar" and attributes.get(f"{WORD} fldCharType") == "end"

    def _text(self, text: str) -> None:
        if self.in_code and self.open:
            self.open[-1].code += text

    def _end(self, name: str) -> None:
        start, at = self.starts.pop(), self.parser.CurrentByteIndex
        end = self._tag_end(start)
        single = self.xml[end - 2:end] == b"/>"
        if not single:
            end = self._tag_end(at)
        self.in_code = False
        if not self.open:
            return
        last = self.open[-1]
        if name in (f"{WORD} fldChar", f"{WORD} instrText"):
            last.marks.append((start, end))
            if self.closes and name == f"{WORD} fldChar":
                self.found.append(self.open.pop())
        elif name == f"{WORD} t" and last.shown:
            last.texts.append((start, end))
        elif name == f"{WORD} fldSimple":
            if not single:
                last.marks.append((at, end))
            self.found.append(self.open.pop())


def _pieces(xml: bytes, names: frozenset[str]) -> list[bytes | str]:
    """The part's bytes, with the names of the given fields where their values go."""
    edits: list[tuple[int, int, list[bytes | str]]] = []
    prefix = (re.search(rb"""xmlns:(\w+)=["']""" + re.escape(WORD.encode()), xml) or [b"", b"w"])[1]
    opens, closes = b"<%b:t xml:space=\"preserve\">" % prefix, b"</%b:t>" % prefix
    for found in _Scan(xml).found:
        code = _MERGE_FIELD.match(found.code)
        name = (code[1] or code[2]) if code else None
        if name not in names:
            continue
        value: list[bytes | str] = [opens, name, closes]
        marks = list(found.marks)
        if found.texts:
            edits += [(a, b, value if k == 0 else []) for k, (a, b) in enumerate(found.texts)]
        else:  # nothing was shown yet: the value takes the place of the last mark
            start, end = marks.pop()
            run = [b"<%b:r>" % prefix, *value, b"</%b:r>" % prefix]
            edits.append((start, end, run if found.simple else value))
        edits += [(a, b, []) for a, b in marks]
    out, at = [], 0
    for start, end, text in sorted(edits, key=lambda e: e[0]):
        out += [xml[at:start], *text]
        at = end
    return [*out, xml[at:]]


def _shown(paragraph: ElementTree.Element) -> Iterator[str]:
    for node in paragraph:
        if node.tag == f"{W}t":
            yield node.text or ""
        elif node.tag == f"{W}tab":
            yield "\t"
        elif node.tag == f"{W}br":
            yield "\n"
        elif node.tag not in (f"{W}p", f"{W}pPr"):
            yield from _shown(node)


def shown_text(xml: bytes) -> str:
    """What a part shows: a line for each paragraph, those in tables included."""
    return "\n".join("".join(_shown(p)) for p in ElementTree.fromstring(xml).iter(f"{W}p"))


class Template:
    """A Word file whose merge fields of the given names can be filled."""

    def __init__(self, content: bytes, names: list[str]):
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            self.parts = [(info, book.read(info)) for info in book.infolist()]
        xml = {info.filename: data for info, data in self.parts}
        self.pieces = {part: _pieces(data, frozenset(names)) for part, data in xml.items() if _PARTS.fullmatch(part)}
        targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(xml.get("word/_rels/document.xml.rels", b"<r/>"))}
        references = ElementTree.fromstring(xml[BODY]).iter(f"{W}headerReference")
        headers = [targets[r.get(REL_ID)] for r in references]
        self.headers = list(dict.fromkeys(h.lstrip("/") if h.startswith("/") else f"word/{h}" for h in headers))

    def fill(self, values: dict[str, str | None]) -> tuple[bytes, str, str]:
        """The filled file, and what its page headers and its body show."""
        filled = {part: b"".join(x if isinstance(x, bytes) else _escaped(values[x] or "") for x in pieces)
                  for part, pieces in self.pieces.items()}
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
            for info, data in self.parts:
                book.writestr(info, filled.get(info.filename, data))
        return out.getvalue(), "\n".join(shown_text(filled[h]) for h in self.headers), shown_text(filled[BODY])
