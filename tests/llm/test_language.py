"""Languages of made-up texts, each language with word parts of its own."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.llm import language

PARTS = {"en": ["the", "ing", "tion", "er", "th"], "de": ["sch", "ung", "keit", "ein", "ü"], "es": ["ción", "os", "ñ", "ll", "as"]}


def sentence(lang, n, seed):
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(PARTS[lang], k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, sentence(lang, 5 + i % 90, i), lang) for i in range(450) for lang in [list(PARTS)[i % 3]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_documents_are_recognised(labelled):
    model = language.fit(labelled.where(~language.held_out()))
    held = language.predict(labelled, model).join(labelled.select("doc_id", "lang"), "doc_id").where(language.held_out())
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 80 and right > 0.97


def test_odd_documents(labelled, odd_documents, no_documents):
    model = language.fit(labelled)
    found = language.predict(odd_documents, model).collect()
    assert len(found) == odd_documents.count()
    assert all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred for r in found if r.doc_id in (0, 1, 2, 3)] == ["und"] * 5
    kept = language.keep_recognised(odd_documents, model)
    assert kept.schema == odd_documents.schema and kept.where("text is null or text = ''").isEmpty()
    assert language.predict(no_documents, model).isEmpty()


def test_nothing_learned_without_labels(no_documents, labelled):
    found = language.predict(labelled, language.fit(no_documents))
    assert found.where("lang_pred != 'und' or not accepted").isEmpty()
