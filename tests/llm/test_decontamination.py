"""Repeats of benchmark items against every item laid on every text at every place."""

import random

import pyarrow as pa

from blotter.llm import decontamination
from blotter.llm import text as words


def hashes(text):
    return words.find_words(pa.array([text or ""])).hashes


def leaked(texts, items):
    found = set()
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            a, b = hashes(text), hashes(item)
            if len(b) >= decontamination.LEAST_ITEM_WORDS and any(
                    decontamination.overlap(a, b, shift) for shift in range(-len(b), len(a))):
                found.add((i, j))
    return found


def tables(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, item int")
    return docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def test_every_repeat_is_found(spark, plain_text):
    r = random.Random(3)
    items = [plain_text(n, seed=100 + n) for n in (5, 8, 9, 12, 13, 14, 20, 30, 60)] + [None, ""]
    texts = [None, "", plain_text(300, 7)]
    for k in range(120):
        item = (items[r.randrange(1, 9)]).split()
        part = item[r.randrange(3) :] if len(item) > 16 and k % 3 else item
        for _ in range(k % 4):
            part[r.randrange(len(part))] = f"other{r.random()}"
        texts.append(f"{plain_text(r.randrange(30), k)} {' '.join(part)} {plain_text(r.randrange(30), k + 500)}")
    docs, benchmark = tables(spark, texts, items)
    want = leaked(texts, items)
    found = {(x.doc_id, x.item_id) for x in decontamination.leaks(docs, benchmark).collect()}
    assert found == want and len(want) > 60
    kept = decontamination.keep_clean(docs, benchmark)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == set(range(len(texts))) - {i for i, _ in want}


def test_odd_documents(spark, odd_documents, no_documents, plain_text):
    benchmark = spark.createDataFrame([(1, plain_text(30)), (2, plain_text(30)), (None, plain_text(20, 2))], "item_id long, text string")
    found = decontamination.leaks(odd_documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(5, 1), (5, 2), (6, 1), (6, 2), (7, None)}
    assert decontamination.keep_clean(odd_documents, benchmark).count() == odd_documents.count() - 4
    assert decontamination.leaks(no_documents, benchmark).isEmpty()
    assert decontamination.keep_clean(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
