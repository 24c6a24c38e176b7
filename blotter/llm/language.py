"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (runs of three
and four bytes of the lower-cased text, everything but letters read as a space),
followed by a linear softmax.  The model is trained by stochastic gradient
descent in numpy on a bounded sample of labelled documents.  A part of that
sample sets the temperature that makes scores match how often they are right,
and the lowest score still accepted.

Odd input: null text and text without a letter get ``und`` with score 0 and are
not accepted.  With no labelled document at all, nothing is learned: every text
gets ``und``, and those with a letter are accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import text as words
from blotter.llm.frames import stored
from blotter.operators.facts import sized_broadcast
from blotter.session import read_table

UNKNOWN = "und"
SUBWORD_BUCKETS = 1 << 16
SUBWORD_BYTES = (3, 4)
DIMENSIONS = 16
# Labelled documents of each language that the model is trained on, about.
SAMPLE_PER_LANGUAGE = 400
EPOCHS = 8
LEARNING_RATE = 0.2
# Share of rightly recognised documents that the rejection threshold may cost.
LOST_SHARE = 0.001
# A text whose best language scores this much is never rejected.
SURE_SCORE = 0.5

_FOLDED = np.where(
    [chr(b).isalpha() and b < 0x80 or b >= 0x80 for b in range(256)], np.arange(256), 0x20
).astype(np.uint32)
_FACTOR = np.uint32(0x2C1B3C6D)


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length: the bucket at every byte, and where each row's begin (rows + 1)."""
    raw, starts = words.utf8(pc.utf8_lower(texts.cast(pa.string())))
    folded = _FOLDED[raw]
    mixed = np.zeros(len(folded), np.uint32)
    for k in range(max(SUBWORD_BYTES)):
        room = max(len(folded) - k, 0)
        mixed = (mixed[:room] + folded[k : k + room]) * _FACTOR
        mixed ^= mixed >> np.uint32(15)
        if k + 1 in SUBWORD_BYTES:
            yield (mixed * _FACTOR >> np.uint32(16)).astype(np.int32), starts


def _row_sums(values: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the windows of ``width`` bytes that lie within each row."""
    n = np.maximum(np.diff(starts) - width + 1, 0)
    sums = np.zeros((len(n), values.shape[1]), np.float64)
    some = np.flatnonzero(n)
    if len(some):
        edges = np.stack([starts[some], starts[some] + n[some]], 1).ravel()
        padded = np.concatenate([values, np.zeros((1, values.shape[1]), values.dtype)])
        sums[some] = np.add.reduceat(padded, edges, axis=0)[::2]
    return sums, n


@dataclass
class LanguageModel:
    """What a prediction needs: each subword bucket's share in every language's score."""

    languages: list[str]
    parts: np.ndarray  # buckets x languages: embedding times output weights
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts), np.int64)
        for n, (buckets, starts) in zip(SUBWORD_BYTES, subwords(texts)):
            sums, windows = _row_sums(self.parts[buckets], starts, n)
            total += sums
            count += windows
        return _softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """(language, score, accepted) of each text."""
        readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return pa.array([UNKNOWN] * len(texts), pa.string()), np.zeros(len(texts)), readable
        scores = self.scores(texts)
        best = scores.argmax(1)
        score = np.where(readable, scores[np.arange(len(best)), best], 0.0)
        names = pa.array([*self.languages, UNKNOWN]).take(pa.array(np.where(readable, best, len(self.languages))))
        return names, score, readable & (score >= self.least_score)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's subword buckets with their counts; at most SUBWORD_BUCKETS entries a text."""
    for chunk in words.chunks(batches):
        rows = []
        found = list(subwords(chunk.column("text")))
        for i in range(chunk.num_rows):
            own = [b[s[i] : max(s[i + 1] - n + 1, s[i])] for n, (b, s) in zip(SUBWORD_BYTES, found)]
            rows.append(np.unique(np.concatenate(own), return_counts=True))
        yield pa.RecordBatch.from_arrays(
            [chunk.column("lang"), pa.array([b for b, _ in rows], pa.list_(pa.int32())),
             pa.array([n.astype(np.float32) for _, n in rows], pa.list_(pa.float32()))],
            ["lang", "buckets", "counts"])


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``per_language`` documents of every label, as (lang, buckets, shares).

    The shares, one row a label, go to the documents, so that no text is moved to draw the sample.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = stored(labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share")), "shares")
    drawn = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 20)) / float(1 << 20)
    sample = (
        labelled.join(sized_broadcast(shares, shares.count()), "lang").where(drawn < F.col("share")).select("lang", "text")
        .mapInArrow(_bags, "lang string, buckets array<int>, counts array<float>").toArrow()
    )
    bags = []
    for lang, buckets, counts in zip(*(sample.column(c) for c in ("lang", "buckets", "counts"))):
        n = counts.values.to_numpy()
        if len(n):
            bags.append((lang.as_py(), buckets.values.to_numpy(), n / n.sum()))
    return sorted(bags, key=lambda b: (b[0], len(b[1]), b[1][:20].tolist()))


def train(sample: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = EPOCHS, seed: int = 3) -> LanguageModel:
    """Fit the model by stochastic gradient descent; a fifth of the sample calibrates it."""
    languages = sorted({lang for lang, _, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((SUBWORD_BUCKETS, 0), np.float32), np.zeros(0))
    random = np.random.Generator(np.random.PCG64(seed))
    shuffled = [sample[i] for i in random.permutation(len(sample))]
    held, fitted = shuffled[::5], [s for i, s in enumerate(shuffled) if i % 5] or shuffled
    embeddings = random.uniform(-0.01, 0.01, (SUBWORD_BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.uniform(-0.5, 0.5, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps = epochs * len(fitted)
    for step in range(steps):
        if step % len(fitted) == 0:
            order = random.permutation(len(fitted))
        lang, buckets, shares = fitted[order[step % len(fitted)]]
        rate = np.float32(LEARNING_RATE * (1 - step / steps))
        average = shares @ embeddings[buckets]
        error = _softmax(average @ output + bias)
        error[languages.index(lang)] -= 1
        back = output @ error
        output -= rate * np.outer(average, error)
        bias -= rate * np.float32(0.1) * error
        # Scaled by the number of subwords, else an average over many would hardly move any.
        embeddings[buckets] -= rate * np.minimum(shares * len(shares), 10)[:, None] * back
    model = LanguageModel(languages, embeddings @ output, bias)
    return _calibrate(model, held)


def _calibrate(model: LanguageModel, held: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModel:
    logits = np.stack([shares @ model.parts[buckets] + model.bias for _, buckets, shares in held])
    truth = np.array([model.languages.index(lang) for lang, _, _ in held])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-9).mean()
    model.temperature = float(min(np.geomspace(1, 10, 21), key=loss))
    scores = _softmax(logits / model.temperature)
    right = scores.argmax(1) == truth
    if right.any():
        lowest = np.quantile(scores.max(1)[right], LOST_SHARE, method="lower")
        model.least_score = float(min(lowest, SURE_SCORE))
    return model


def fit(docs: DataFrame) -> LanguageModel:
    """A model of the languages that ``docs`` (doc_id, text, lang) are labelled with."""
    return train(labelled_sample(docs))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            names, score, accepted = shared.value.predict(chunk.column("text"))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), names, pa.array(score), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "accepted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, lang_pred string, score double, accepted boolean")


def keep_recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, all columns, whose language the model accepts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            yield chunk.filter(pa.array(shared.value.predict(chunk.column("text"))[2]))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """A quarter of the documents, by their number, that the model never learns from."""
    crc = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predicted = predict(docs, fit(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
