"""Groups of near-duplicates against all pairs compared one by one."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import near_duplicates
from blotter.llm import text as words


def classes(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.leader.doc_id for r in near_duplicates.duplicate_classes(docs).collect()}
    return [found[i] for i in range(len(texts))]


def edits(text, share, seed):
    """A copy with about this share of its words replaced, in one stretch for each twenty words or so."""
    r, parts = random.Random(seed), text.split()
    for _ in range(max(1, round(len(parts) * share))):
        parts[r.randrange(len(parts))] = f"new{r.random()}"
    return " ".join(parts)


def test_groups_equal_all_pairs(spark, plain_text):
    texts = []
    for i in range(30):
        origin = plain_text(80 + 40 * i, seed=i)
        texts += [origin, edits(origin, 0.01, i), edits(origin, 0.01, -i), edits(origin, 0.3, i), origin]
    weight = near_duplicates.shingle_weights(spark.createDataFrame([(t,) for t in texts], "text string"))
    n = len(texts)
    left, right = np.triu_indices(n, 1)
    alike = near_duplicates.weighted_jaccard(
        pa.array([texts[i] for i in left]), pa.array([texts[i] for i in right]), weight)
    want = list(range(n))
    for a, b, s in sorted(zip(left, right, alike)):
        if s >= near_duplicates.SIMILARITY:
            keep, drop = sorted((want[a], want[b]))
            want = [keep if w == drop else w for w in want]
    found = classes(spark, texts)
    assert np.mean(np.array(found) == want) > 0.98
    assert all(want[i] == want[f] for i, f in enumerate(found))  # nothing is put together that should not be


def test_pairs_are_found_among_many_texts_with_a_common_passage(spark, plain_text):
    passage = plain_text(170, seed=-1)
    texts = [f"{passage} {plain_text(15, seed=i // 2)} {plain_text(15, seed=1_000 + i)}" for i in range(400)]
    assert classes(spark, texts) == [i - i % 2 for i in range(400)]


def test_documents_without_an_id_stay_and_lead_only_each_other(spark, plain_text):
    a, b, c = (plain_text(90, seed) for seed in (1, 2, 3))
    docs = spark.createDataFrame([(None, a), (7, a), (None, edits(b, 0.01, 1)), (None, b), (None, c)], "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert (7, a) in kept and (None, c) in kept and len(kept) == 3


def test_edited_copies_of_one_origin_are_found_without_comparing_all_of_them(spark, plain_text, monkeypatch):
    """Copies alike to their origin form one class; the others are alone, and few pairs remain for the full search."""
    origin = plain_text(400, seed=1)
    texts = [origin] + [edits(origin, 0.002 * (i % 40), i) for i in range(1, 600)]
    compared = []
    possible = near_duplicates._possible_pairs

    def counted(*given):
        compared.append(possible(*given))
        return compared[-1]

    monkeypatch.setattr(near_duplicates, "_possible_pairs", counted)
    found = classes(spark, texts)
    weight = near_duplicates.shingle_weights(spark.createDataFrame([(t,) for t in texts], "text string"))
    alike = near_duplicates.weighted_jaccard(pa.array([origin] * len(texts)), pa.array(texts), weight)
    assert np.mean((np.array(found) == 0) == (alike >= near_duplicates.SIMILARITY)) > 0.98
    assert compared[0].count() < 10 * len(texts)


def test_weighted_jaccard_equals_plain_sums(plain_text):
    a, b = plain_text(50) + " a b c d e a b c d e", plain_text(30) + " a b c d e"
    weight = np.linspace(1, 2, near_duplicates.FREQUENCY_BUCKETS)
    sets = []
    for text in (a, b):
        _, hashes, counts = words.counted_shingles(words.find_words(pa.array([text])))
        sets.append(dict(zip(hashes.tolist(), counts * weight[near_duplicates._bucket_of(hashes)])))
    keys = sets[0].keys() | sets[1].keys()
    least, most = (sum(f(s.get(k, 0) for s in sets) for k in keys) for f in (min, max))
    assert near_duplicates.weighted_jaccard(pa.array([a]), pa.array([b]), weight)[0] == pytest.approx(least / most)


def test_links_join_long_chains(spark):
    nodes = spark.range(60).select(F.col("id").cast("string").alias("node"), F.col("id").alias("label"))
    links = spark.range(59).where("id != 30").select(
        F.col("id").cast("string").alias("node"), (F.col("id") + 1).cast("string").alias("other"))
    found = {int(r.node): r.label for r in near_duplicates.linked_classes(nodes, links).collect()}
    assert found == {i: 0 if i <= 30 else 31 for i in range(60)}


def test_odd_documents(odd_documents, no_documents):
    kept = near_duplicates.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect())
    # Of the two rows without an id, one has no text; both stay.
    assert ids == [(False, i) for i in (0, 0, 1, 2, 3, 4, 5, 7, 8)] + [(True, 0)] * 2
    found = near_duplicates.duplicate_classes(odd_documents)
    assert found.count() == odd_documents.count()
    assert {r.leader.doc_id for r in found.where("doc_id in (5, 6)").collect()} == {5}
    assert near_duplicates.keep_one_of_each(no_documents).isEmpty()
