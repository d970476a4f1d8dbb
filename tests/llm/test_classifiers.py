"""Quality and language on documents held out from learning, and odd texts."""

import os

from pyspark.sql import functions as F

from leadflow.llm import queries
from leadflow.llm.language import detect_language, fit_languages
from leadflow.llm.quality import fit_quality, keep_good, score_quality

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD = [(1, None, "en"), (2, "", "en"), (3, "12 34 !?", None), (4, "x", "en"), (None, "a b", None), (4, "x", "en")]


def _table(spark, name):
    return spark.read.parquet(f"{FOLDER}/{name}.parquet")


def test_quality_on_held_out_documents(spark):
    judged = queries.document_quality(spark, FOLDER).join(_table(spark, "labels"), "doc_id").where("held_out")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    model = fit_quality(_table(spark, "documents"), _table(spark, "labels"))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())
    kept = keep_good(docs, model, 0.0)
    assert kept.columns == docs.columns and kept.count() == len(ODD)
    unlearnt = fit_quality(docs, _table(spark, "labels").limit(0))
    assert {r.score for r in score_quality(docs, unlearnt).collect()} == {0.5}


def test_language_on_held_out_documents(spark):
    found = queries.document_languages(spark, FOLDER).join(_table(spark, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    found = detect_language(docs, fit_languages(_table(spark, "documents"))).collect()
    assert [r.lang_pred for r in found if r.doc_id in (1, 2, 3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in detect_language(docs, fit_languages(docs.limit(0))).collect()} == {"und"}
