"""Document jobs: request list, merge fields and rendered uncertainty documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmu.operators import documents, eqa, qc
from labmu.plans.common import eqa_data, inputs, output_path, qc_data
from labmu.sources.named_files import write_files
from labmu.sources.publishing import safe_name
from labmu.sources.tables import table_path
from labmu.sources.writers import write_and_reload, write_documents

WORD_TEMPLATE = "templates/uncertainty.docx"


def doc_requests_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document request list, every character kept."""
    return inputs(spark, data_dir).doc_requests()


def document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fields of each document with the measurand sentence and file name."""
    return documents.document_fields(doc_requests_load(spark, data_dir))


def mu_document_tables(spark: SparkSession, data_dir: str, min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """Imprecision and bias of the measurands that each document covers, written as a table."""
    t = inputs(spark, data_dir)
    mappings = t.assay_map()
    imprecision = qc.imprecision(qc_data(t), mappings, min_count, keep_sort_order=True)
    rows = documents.document_tables(t.doc_requests(), imprecision, eqa.summary(eqa_data(t), mappings))
    return write_and_reload(rows, output_path(spark, data_dir, "document_tables"))


def render_documents(spark: SparkSession, data_dir: str,
                     template_id: str = documents.DEFAULT_TEMPLATE,
                     out_dir: str | None = None) -> DataFrame:
    """Fill the template once per request row and write the documents.

    ``<out_dir>/table`` keeps one row per request, with ``copy_no`` numbering
    rows that share a file name; ``<out_dir>/files`` holds one text file per
    document, so equal file names never overwrite one another.
    """
    out_dir = out_dir or output_path(spark, data_dir, "documents")
    t = inputs(spark, data_dir)
    rendered = documents.render_documents(t.doc_requests(), t.templates(), template_id)
    written = write_and_reload(documents.number_copies(rendered), f"{out_dir}/table")
    write_documents(written, f"{out_dir}/files")
    return written.select("mu_doc_no", "file_name", "body")


def mu_word_documents(spark: SparkSession, data_dir: str, template: str = WORD_TEMPLATE,
                      out_dir: str | None = None) -> DataFrame:
    """Fill the Word template once per request row and write the documents as Word files.

    ``<out_dir>/files`` holds the documents under their names, further ones of the
    same name in folders ``copy 2`` and so on; ``<out_dir>/table`` has a row for each.
    """
    out_dir = out_dir or output_path(spark, data_dir, "word_documents")
    # One file, as paths are unique.
    found = spark.read.parquet(table_path(data_dir, "word_templates")).where(F.col("path") == template).first()
    if found is None:
        raise ValueError(f"no Word template {template}")
    filled = documents.fill_word_template(inputs(spark, data_dir).doc_requests(), bytes(found["content"]))
    written = write_and_reload(documents.number_copies(filled, "body_text"), f"{out_dir}/table")
    folder = F.when(F.col("copy_no") > 1, F.concat(F.lit("copy "), F.col("copy_no"), F.lit("/"))).otherwise("")
    write_files(written.select(F.concat(folder, safe_name(F.col("file_name"))).alias("name"), "content"), f"{out_dir}/files")
    return written.drop("copy_no")
