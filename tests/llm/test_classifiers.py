import os

import numpy as np
from pyspark.sql import functions as F

from framelab.llm import hashing, language, toxicity


def test_word_hashes_tell_words_apart():
    text = " a b\tab  a ab\x0b\x1cab é é\n" + "x" * 5000 + " a"
    words = text.encode().split()
    hashes = hashing.Words(text.encode()).hashes()
    assert len(hashes) == len(words)
    assert all((hashes[i] == hashes[j]) == (words[i] == words[j]) for i in range(len(words)) for j in range(len(words)))
    assert len(hashing.Words(b"").hashes()) == len(hashing.Words(b" \n").hashes()) == 0
    runs = hashing.windows(np.concatenate([hashes, hashes]), 3)
    assert len(runs) == 2 * len(words) - 2 and (runs[:len(words) - 2] == runs[len(words):]).all()


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(truth, "doc_id").where("held_out").toPandas()
    assert len(rows) > 200 and (rows["lang_pred"] == rows["lang"]).mean() > .97
    assert rows["score"].between(0, 1).all()


def test_texts_without_letters_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "12 .. _", "x"), (3, "the cat and the dog", "en"),
                                  (4, "el gato y el perro", "es")], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in language.with_language(docs, language.learn_languages(docs), F.col("doc_id")).collect()}
    assert rows[1].lang_pred == rows[2].lang_pred == "und" and (rows[3].lang_pred, rows[4].lang_pred) == ("en", "es")
    assert language.learn_languages(docs.limit(0)) is None


def test_toxicity_of_held_out_documents(spark, sf001):
    table = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{table}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, table).join(labels, "doc_id").where("held_out").toPandas()
    toxic = rows["toxic"] == 1
    ranks = rows["score"].rank()
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > .94 and rows["predicted"][~toxic].mean() < .02


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, None, 9.0), (2, "", 9.0), (3, "words here", 9.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    kept = toxicity.keep_civil(docs, model)
    assert kept.columns == docs.columns and kept.count() == 3
