"""Measurement-uncertainty documents: merge fields and template filling.

Filling is a projection: the chosen template is joined to every request row
on its id (template ids are unique, so the broadcast side is one row), split into text and
placeholder tokens with a regular expression, each placeholder token is
replaced by the row's value, and the tokens are joined again.  Values are
substituted once, so a value containing guillemets is never expanded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.functions import measurand_sentence
from labmu.functions.text import MULTIPLE_MARKER
from labmu.operators.sequence import rank_within_groups
from labmu.schemas import DOC_FIELDS
from labmu.session import ship_package
from labmu.sources.word import Template

DEFAULT_TEMPLATE = "standard"
DOCUMENT_SUFFIX = ".docx"
OPEN, CLOSE = "«", "»"
# Split before every opening and after every closing guillemet, so that each
# placeholder becomes a token of its own.
TOKEN_SPLIT = f"(?={OPEN})|(?<={CLOSE})"


def document_fields(requests: DataFrame) -> DataFrame:
    """The eight merge fields, the measurand sentence and the output file name."""
    return requests.select(
        *DOC_FIELDS,
        measurand_sentence("measurand").alias("measurand_text"),
        F.concat(F.col("mu_doc_name"), F.lit(DOCUMENT_SUFFIX)).alias("file_name"),
    )


TABLE_COLUMNS = ["mu_doc_no", "assay", "measurand", "sort_order", "n", "cv_pct", "expanded_cv_pct",
                 "n_specimens", "bias_pct", "expanded_u_pct"]


def document_tables(requests: DataFrame, imprecision: DataFrame, bias_summary: DataFrame) -> DataFrame:
    """Imprecision and bias of every measurand that each document covers.

    A request covers the measurand it names, or all of its assay when it says
    'multiple'.  Repeated requests change nothing.  Both summaries have a row per
    measurand of valid assays, ``imprecision`` with its ``sort_order``.
    """
    keys = ["assay", "measurand"]
    values = imprecision.join(bias_summary.select(*keys, "n_specimens", "bias_pct", "expanded_u_pct"), keys, "left")
    asked = requests.select("mu_doc_no", F.col("assay_name").alias("assay"), F.col("measurand").alias("_asked"))
    covered = (F.col("_asked") == MULTIPLE_MARKER) | (F.col("_asked") == F.col("measurand"))
    return asked.distinct().join(values, "assay").where(covered).select(*TABLE_COLUMNS).distinct()


def _placeholder_values() -> dict[str, F.Column]:
    values = {name: F.col(name) for name in DOC_FIELDS if name != "measurand"}
    values["measurand"] = F.col("measurand_text")
    return values


def render_documents(requests: DataFrame, templates: DataFrame,
                     template_id: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One filled document body per request row.

    Placeholders of the merge fields are replaced by the row's values (NULL
    as empty text); other placeholders stay as written.
    """
    template = templates.where(F.col("template_id") == F.lit(template_id)).select("template_id", "body")
    fields = document_fields(requests).withColumn("template_id", F.lit(template_id))
    joined = fields.join(F.broadcast(template), "template_id", "inner")
    values = _placeholder_values()

    def fill(token: F.Column) -> F.Column:
        expr = None
        for name, value in values.items():
            hit = token == F.lit(f"{OPEN}{name}{CLOSE}")
            expr = (F.when(hit, F.coalesce(value, F.lit(""))) if expr is None
                    else expr.when(hit, F.coalesce(value, F.lit(""))))
        return expr.otherwise(token)

    tokens = F.split(F.col("body"), TOKEN_SPLIT)
    body = F.array_join(F.transform(tokens, fill), "")
    return joined.select("mu_doc_no", "file_name", body.alias("body"))


# Width of a hash bucket when numbering copies: 2^54 splits the 64-bit hash
# range into 1024 buckets, so a very common file name spreads over many tasks.
COPY_BUCKET_WIDTH = 2 ** 54


def fill_word_template(requests: DataFrame, template: bytes) -> DataFrame:
    """One filled Word file per request row, with the text of its page header and body.

    Fields named like a request column take its value (NULL as empty text), and the
    measurand's field its sentence; other fields stay.
    """
    ship_package(requests.sparkSession)
    columns = "mu_doc_no string, file_name string, header_text string, body_text string, content binary"

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word = Template(template, DOC_FIELDS)
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                content, header, body = word.fill(row)
                rows.append((row["mu_doc_no"], row["file_name"], header, body, content))
            yield pd.DataFrame(rows, columns=["mu_doc_no", "file_name", "header_text", "body_text", "content"])

    values = [value.alias(name) for name, value in _placeholder_values().items()]
    return document_fields(requests).select("file_name", *values).mapInPandas(fill, columns)


def number_copies(rendered: DataFrame, content: str = "body") -> DataFrame:
    """Add ``copy_no`` (1, 2, ...) among rows sharing a file name.

    Writers use it to give each such document its own file instead of
    letting the last one win.  Rows are numbered in the order of a hash of
    their content with the bucketed rank of ``labmu.operators.sequence``, so
    even a file name shared by a large share of the requests is numbered
    without gathering its rows in one task.
    """
    keyed = rendered.withColumn("_order", F.xxhash64("mu_doc_no", "file_name", content))
    ranked = rank_within_groups(keyed, ["file_name"], "_order", "copy_no", COPY_BUCKET_WIDTH)
    return ranked.drop("_order")
