"""The corpus operators over the tables of a data folder.

Each job takes ``(spark, data_dir)``, works on its whole table and returns one
row per document (or page, or conversation).  Long results such as ids, texts and
places are given as SHA-256 digests, so that two runs can be compared.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmu.llm import (
    byte_pairs,
    chat,
    decontaminate,
    languages,
    prefix_trie,
    quality,
    repeats,
    secrets,
    simhash,
    spellings,
    token_counts,
    token_files,
    top_scores,
)
from labmu.session import job_dir, ship_package


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_ranks() -> dict[bytes, int]:
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        return byte_pairs.read_ranks(lines)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by rule and the places found."""
    found = secrets.scan(table(spark, data_dir, "documents").select("doc_id", "text"))
    spans, base = F.col("spans"), [rule.kind for rule in secrets.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind in base),
        F.sha2(secrets.listed(F.filter(spans, lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        secrets.listed(spans).alias("spans"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    ship_package(spark)
    found = decontaminate.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of their decoding."""
    ship_package(spark)
    ranks = byte_ranks()
    table_of_tokens = spark.sparkContext.broadcast(byte_pairs.TokenBytes(ranks))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy() for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                 pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(table_of_tokens.value.decode(x)).hexdigest() for x in ids], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = byte_pairs.encode(table(spark, data_dir, "documents"), ranks)
    return encoded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    ship_package(spark)
    docs = table(spark, data_dir, "documents")
    return quality.judge(docs, quality.fit_on_labels(docs, table(spark, data_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the first document of its group."""
    ship_package(spark)
    grouped = simhash.group(table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from token files."""
    ship_package(spark)
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = job_dir(spark, "token_files", uuid.uuid4().hex)
    return token_files.store(table(spark, data_dir, "documents"), vocabulary, 2, path).drop("packed")


def greedy_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words and tokens of each document by greedy longest match."""
    ship_package(spark)
    return token_counts.count_tokens(table(spark, data_dir, "documents"), byte_ranks())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of the rest."""
    ship_package(spark)
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from a text model of the documents and its surroundings."""
    ship_package(spark)
    return languages.identify(table(spark, data_dir, "pages"), languages.fit_text(table(spark, data_dir, "documents")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of the documents with the more frequent spelling that each is probably a variant of."""
    return spellings.variants(spellings.count_words(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every vector whose id 100 divides."""
    ship_package(spark)
    vectors = top_scores.integer_vectors(table(spark, data_dir, "embeddings"))
    best = top_scores.highest(vectors, vectors.where("key % 100 = 0"))
    return best.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations share, with its members, children and repeated text."""
    ship_package(turns.sparkSession)
    return prefix_trie.build(prefix_trie.sequences(turns, conversations))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up what was found.

    Returns the number of turns, a digest of roles and texts, length and digest of
    the text under the loss mask, and the formatted length.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = [(role, said) for role, said, _, _ in chat.parse(text)]
                learned = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in loss)
                rows.append({
                    "conv_id": conv, "n_turns": len(found),
                    "turns_sha256": _sha256("".join(f"{role}\n{said}\n" for role, said in found)),
                    "loss_chars": len(learned), "loss_sha256": _sha256(learned), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return chat.format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
