"""Prepare a corpus for training: filter, de-duplicate, clean and tokenize documents.

``run`` applies the stages in order to the ``documents`` of a data folder.  Each
stage takes all that the one before kept, and its result is written as Parquet
and read again, so a lost executor repeats part of one stage at most.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmu.llm import byte_pairs, decontaminate, jobs, quality, secrets, simhash
from labmu.session import job_dir, ship_package
from labmu.sources.publishing import Store


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ship_package(spark)
    return quality.keep_good(docs, quality.fit_on_labels(docs, jobs.table(spark, data_dir, "labels")))


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that tells rows apart by id and text, and its name.

    Null ids and ids that documents share are no matter; the name is longer than any
    column's, so it is new.
    """
    name = "_" * (1 + max(map(len, docs.columns)))
    text = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.withColumn(name, F.struct("doc_id", text.alias("text"))), name


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows equal in id and text count once.  Null is the smallest id.
    """
    ship_package(spark)
    rows, row = _with_row(docs)
    first = simhash.group(rows, row).where(F.col(row).eqNullSafe(F.col("component_id"))).select(F.col(row).alias("first"))
    return rows.join(first.distinct(), F.col(row).eqNullSafe(F.col("first")), "left_semi").dropDuplicates([row]).drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item, each judged by its own text."""
    ship_package(spark)
    rows, row = _with_row(docs)
    hit = (decontaminate.find_passages(rows, jobs.table(spark, data_dir, "benchmark"), row)
           .where("n_hit > 0").select(F.col(row).alias("hit")))
    return rows.join(hit, F.col(row).eqNullSafe(F.col("hit")), "left_anti").drop(row)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and lengths counted anew."""
    spans = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    masked = secrets.scan(docs, into=spans)
    return (masked.withColumn("text", secrets.masked(F.col("text"), F.col(spans)))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    ship_package(spark)
    return byte_pairs.encode(docs, jobs.byte_ranks()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    docs = jobs.table(spark, data_dir, "documents")
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            Store(spark).remove(f"{folder}/{number - 1}")  # written above in this run
    return docs
