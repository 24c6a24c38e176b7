"""Importance resampling on made-up texts in which one group of words marks what is not wanted."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import importance


@pytest.fixture(scope="module")
def corpus(spark):
    r, rows = random.Random(4), []
    for i in range(900):
        text = r.choices([f"w{k}" for k in range(200)], k=60)
        if i % 5 == 0:
            text[3::12] = r.choices(["nasty", "awful", "vile"], k=5)
        rows.append((i, " ".join(text), i % 5 != 0))
    return spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")


def test_unlike_documents_are_left_out(corpus):
    ratios = importance.log_ratios(corpus.where("doc_id < 600"))
    drawn = importance.resampled(corpus.where("doc_id >= 600"), ratios).join(corpus, "doc_id")
    wanted, others = drawn.agg(F.count_if("is_target"), F.count_if(~F.col("is_target"))).first()
    assert wanted >= 235 and others <= 5


def test_raw_text_without_labels_counts(spark, corpus):
    labels = corpus.where("is_target").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    weighed = importance.weighed(corpus, importance.log_ratios(importance.examples(corpus, labels))).join(corpus, "doc_id")
    assert weighed.where("not is_target").agg(F.max("log_importance")).first()[0] < -2


def test_sample_size_is_exact_and_draws_follow_importance(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "good").alias("text"))
    ratios = np.zeros(importance.BUCKETS, np.float32)
    import pyarrow as pa
    ratios[importance.ngrams(pa.array(["good"]))[1]] = np.log(4)
    drawn = importance.resampled(docs, ratios, size=1_000)
    n, good = drawn.agg(F.count("*"), F.avg((F.col("doc_id") % 2 == 0).cast("int"))).first()
    assert n == 1_000 and good == pytest.approx(0.8, abs=0.05)


def test_kth_largest(spark):
    values = [3.0, 3.0, 1.0, -7.5, 1e9, 2.0, 3.0, 0.1]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [importance.kth_largest(table, "v", k, bins=3) for k in range(1, 9)] == sorted(values, reverse=True)


def test_odd_documents(odd_documents, no_documents):
    ratios = importance.log_ratios(odd_documents.withColumn("is_target", F.lit(False)))
    assert not ratios.any()
    assert importance.resampled(odd_documents, ratios).count() == odd_documents.count()
    assert importance.resampled(no_documents, ratios).isEmpty()
