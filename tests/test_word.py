"""Merge fields of small Word files made for the test."""

from __future__ import annotations

import io
import zipfile

from labmu.plans import document_jobs
from labmu.sources.word import Template

NAMESPACES = ('xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main" '
              'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"')


def mark(kind: str) -> str:
    return f'<w:fldChar w:fldCharType="{kind}"/>'


def book(body: str, header: str = "<w:p/>") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as parts:
        parts.writestr("word/document.xml", f'<w:document {NAMESPACES}><w:body>{body}<w:sectPr><w:headerReference r:id="h"/></w:sectPr></w:body></w:document>')
        parts.writestr("word/header1.xml", f"<w:hdr {NAMESPACES}>{header}</w:hdr>")
        parts.writestr("word/_rels/document.xml.rels", '<Relationships><Relationship Id="h" Target="header1.xml"/></Relationships>')
        parts.writestr("word/media/image1.png", b"\x89PNG")
    return out.getvalue()


def filled(body: str, header: str = "<w:p/>", **values):
    content, head, text = Template(book(body, header), list(values)).fill(values)
    with zipfile.ZipFile(io.BytesIO(content)) as parts:
        assert parts.testzip() is None and parts.read("word/media/image1.png") == b"\x89PNG"
        return head, text, parts.read("word/document.xml").decode()


def test_fields_however_they_are_stored():
    one_run = f"<w:r>{mark('begin')}<w:instrText>MERGEFIELD a</w:instrText>{mark('separate')}<w:t>«a»</w:t>{mark('end')}</w:r>"
    not_shown = f"<w:r>{mark('begin')}</w:r><w:r><w:instrText> mergefield \"b c\" </w:instrText></w:r><w:r>{mark('end')}</w:r>"
    simple = '<w:fldSimple w:instr=" MERGEFIELD a \\b &quot;>&quot; "/>'
    head, text, _ = filled(f"<w:p>{one_run}<w:r><w:t>, </w:t></w:r>{not_shown}</w:p><w:p>{simple}</w:p><w:p/>",
                           f"<w:p>{simple}<w:r><w:tab/><w:t>x</w:t></w:r></w:p>", a="«b c» & <µ>\r", **{"b c": None})
    assert text == "«b c» & <µ>\r, \n«b c» & <µ>\r\n"
    assert head == "«b c» & <µ>\r\tx"


def test_other_fields_and_formatting_stay():
    inner = f"<w:r>{mark('begin')}<w:instrText>MERGEFIELD a</w:instrText>{mark('separate')}<w:rPr><w:b/></w:rPr><w:t>«a»</w:t>{mark('end')}</w:r>"
    outer = f"<w:r>{mark('begin')}<w:instrText>IF </w:instrText></w:r>{inner}<w:r>{mark('separate')}<w:t>shown</w:t>{mark('end')}</w:r>"
    other = f"<w:r>{mark('begin')}<w:instrText>MERGEFIELD ab</w:instrText>{mark('separate')}<w:t>«ab»</w:t>{mark('end')}</w:r>"
    _, _, xml = filled(f"<w:p>{outer}</w:p><w:p>{other}</w:p>", a="value")
    assert other in xml and "IF " in xml and '<w:rPr><w:b/></w:rPr><w:t xml:space="preserve">value</w:t>' in xml


def test_documents_of_one_name_are_all_written(spark, sf001, scratch_dir):
    rows = document_jobs.mu_word_documents(spark, sf001, out_dir=scratch_dir)
    requests = document_jobs.document_fields(spark, sf001)
    assert rows.count() == requests.count()
    written = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch_dir}/files").select("content")
    assert written.exceptAll(rows.select("content")).count() == 0 and written.count() == rows.count()
    sentence = {(r["mu_doc_no"], r["measurand_text"]) for r in requests.collect()}
    shown = {r["mu_doc_no"]: r["body_text"].split("\n") for r in rows.collect()}
    assert all((text or "") in shown[number] for number, text in sentence)
