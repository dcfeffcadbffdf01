"""The corpus pipeline's stages on rows made up to share ids, texts and column names."""

from __future__ import annotations

import random

import corpus_pipeline
from labmu.session import ship_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _spans string, _key string, _first string"


def made(spark, texts):
    ship_package(spark)
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "own", "k", "f") for i, t in texts], SCHEMA).repartition(3)


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))


def test_one_document_of_each_group_stays(spark):
    a, b, c = prose(1), prose(2), prose(3)
    docs = made(spark, [(1, a), (3, a), (3, b), (3, b), (None, c), (None, None), (7, None)])
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got.collect()) == sorted([(1, a), (3, b), (0, c), (0, "")])


def test_contaminated_rows_go_and_others_of_the_same_id_stay(spark, scratch_dir):
    spark.createDataFrame([("i", prose(9))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = made(spark, [(None, "x " + prose(9)), (None, prose(1)), (4, prose(9)), (4, prose(2)), (5, None)])
    got = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir)
    assert got.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got.collect()) == sorted([(0, prose(1)), (4, prose(2)), (5, "")])


def test_masking_keeps_columns_with_any_name(spark):
    docs = made(spark, [(1, "a token=abcdefgh b"), (1, None)])  # an invented credential
    got = corpus_pipeline.mask_secrets(spark, docs, "").collect()
    assert sorted((r["text"] or "", r["n_chars"] or 0, r["_spans"], r["_key"]) for r in got) == [("", 0, "own", "k"), ("a [removed] b", 13, "own", "k")]
    assert corpus_pipeline.mask_secrets(spark, docs.limit(0), "").count() == 0
