"""Held-out accuracy, and texts without a language."""

import numpy as np

from tablewise.llm import languages
from tablewise.llm.corpus import read_corpus


def test_held_out_accuracy(spark, mid_dir):
    found = languages.document_languages(spark, mid_dir).where("held_out").join(
        read_corpus(spark, mid_dir).select("doc_id", "lang", "n_chars"), "doc_id").toPandas()
    long = found[found.n_chars >= 100]
    assert len(long) > 100
    assert (long.lang == long.lang_pred).mean() > 0.97
    assert ((found.score >= 0) & (found.score <= 1)).all()


def test_texts_without_letters_and_odd_columns(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "12 -- !", "x"), (4, "the cat sat on the mat", "x"), (None, "le chat était là", "x"),
         (4, "the cat sat on the mat", "x")], "doc_id long, text string, score string")
    texts = [("en", "the dog and the cat ate that"), ("en", "this thing with the hat"), ("fr", "le chien était là, où ça"),
             ("fr", "la maison est très belle"), (None, "no label"), ("xx", None)]
    model = languages.train(spark.createDataFrame(texts, "lang string, text string"))
    found = languages.predict_language(docs, model).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in found) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("4", "en"), ("4", "en"), ("None", "fr")]
    assert languages.train(spark.createDataFrame([], "lang string, text string")) is None
    assert {r.lang_pred for r in languages.predict_language(docs, None).collect()} == {"und"}


def test_code_words_lie_apart():
    codes = languages.code_words(12)
    distance = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert np.min(distance) >= 8
