"""Choose documents that read like a target set, by importance resampling.

Two generative models over hashed n-grams are fitted, one on target texts and one on
raw text: words and runs of signs in lower case, and pairs in which a word follows
itself, each told apart by how often the text has it (once, twice, four times and so
on).  A document's importance is the ratio of its likelihood under the two.  N-grams
whose frequencies differ no more than chance explains weigh nothing, so a long text
gathers no noise.  The sample is drawn without replacement by Gumbel top-k.

Odd input: null and empty texts have importance one; repeated rows share one draw
and are chosen or left out together; without any target text everything weighs one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import text as words
from blotter.llm.frames import shared_array, stored
from blotter.session import read_table

BUCKETS = 1 << 20
# Labelled documents that the target model is fitted on, about.
FITTED_DOCUMENTS = 20_000
PRIOR_COUNT = 0.5
# Standard deviations by which an n-gram's frequencies must differ.
SURE_DEVIATIONS = 5.0
# The sample takes as many documents as have at least this importance.
LEAST_IMPORTANCE = 0.2
_SIGNS = words.NOT_SPACE & ~words.ALPHANUMERIC
_AGAIN = np.uint64(0x5851F42D4C957F2D)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each text's n-grams, one for the 1st, 2nd, 4th, 8th ... time it occurs."""
    found, signs = words.find_words(texts), words.find_words(texts, _SIGNS)
    rows = found.rows
    again = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (rows[1:] == rows[:-1]))
    rows = np.concatenate([rows, signs.rows, rows[again]]).astype(np.uint64)
    hashes = np.concatenate([found.hashes, signs.hashes, np.full(len(again), _AGAIN)])
    keys = np.sort((rows << np.uint64(48)) | (hashes >> np.uint64(16)))
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    nth = np.arange(len(keys)) - np.repeat(firsts, np.diff(np.append(firsts, len(keys)))) + 1
    counted = (nth & (nth - 1)) == 0
    keys, nth = keys[counted], nth[counted].astype(np.uint64)
    buckets = words.mixed((keys << np.uint64(16)) + nth) % np.uint64(BUCKETS)
    return (keys >> np.uint64(48)).astype(np.int64), buckets.astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    target, raw = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
    for chunk in words.chunks(batches):
        rows, buckets = ngrams(chunk.column("text"))
        wanted = chunk.column("is_target").to_numpy(zero_copy_only=False).astype(bool)
        raw += np.bincount(buckets, minlength=BUCKETS + 1)
        target += np.bincount(buckets[wanted[rows]], minlength=BUCKETS + 1)
        raw[BUCKETS] += len(wanted)
        target[BUCKETS] += np.count_nonzero(wanted)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array(target[used]), pa.array(raw[used])], ["bucket", "target", "raw"])


def log_ratios(examples: DataFrame) -> np.ndarray:
    """Log of target over raw probability of every n-gram bucket, from (text, is_target).

    ``examples`` are raw text, some of them marked as target.
    """
    table = (
        examples.select("text", "is_target").mapInArrow(_count, "bucket int, target long, raw long")
        .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toArrow()
    )
    target, raw = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    target[table.column("bucket").to_numpy()] = table.column("target").to_numpy()
    raw[table.column("bucket").to_numpy()] = table.column("raw").to_numpy()
    if not target[BUCKETS]:
        return np.zeros(BUCKETS, np.float32)
    share = target[BUCKETS] / raw[BUCKETS]
    expected = raw[:BUCKETS] * share
    deviation = np.abs(target[:BUCKETS] - expected) / np.sqrt(expected * (1 - share) + 1)
    ratio = np.log((target[:BUCKETS] + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return np.where(deviation > SURE_DEVIATIONS, ratio, 0).astype(np.float32)


def weighed(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_importance) of every document."""
    shared = shared_array(docs.sparkSession, ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            rows, buckets = ngrams(chunk.column("text"))
            total = np.bincount(rows, shared.value[buckets], minlength=chunk.num_rows)
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(total, pa.float64())], ["doc_id", "log_importance"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, log_importance double")


def gumbel_noise(key: Column, seed: int) -> Column:
    """A draw from the standard Gumbel distribution that depends on ``key`` and ``seed`` alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float | None:
    """The k-th largest value, found by counting in ever narrower bins; null for an empty table."""
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if not n or k >= n:
        return low
    inside = values.select(F.col(column).alias("v"))
    while low < high:
        at = F.least(F.floor((F.col("v") - low) / ((high - low) / bins)), F.lit(bins - 1))
        counted = inside.where(F.col("v").between(low, high)).groupBy(at.alias("bin")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        for row in sorted(counted, key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resampled(docs: DataFrame, ratios: np.ndarray, size: int | None = None, seed: int = 1) -> DataFrame:
    """(doc_id, log_importance, priority) of the documents drawn, ``size`` of them.

    Without a size, as many are drawn as have at least LEAST_IMPORTANCE.
    """
    drawn = stored(
        weighed(docs, ratios).withColumn("priority", F.col("log_importance") + gumbel_noise(F.col("doc_id"), seed)),
        "importance")
    if size is None:
        size = drawn.where(F.col("log_importance") >= float(np.log(LEAST_IMPORTANCE))).count()
    least = kth_largest(drawn, "priority", size)
    return drawn.where(F.col("priority") >= least) if size and least is not None else drawn.limit(0)


def examples(docs: DataFrame, labels: DataFrame, documents: int = FITTED_DOCUMENTS) -> DataFrame:
    """(text, is_target) of every document; the target are the good and harmless ones of about ``documents`` labelled."""
    share = min(1.0, documents / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("is_target"))
    return docs.select("doc_id", "text").join(F.broadcast(sample.where("is_target")), "doc_id", "left").select(
        "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))


def documents_like_good_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the corpus that reads like its documents labelled good and not toxic."""
    docs = read_table(spark, data_dir, "documents")
    return resampled(docs, log_ratios(examples(docs, read_table(spark, data_dir, "labels"))))
