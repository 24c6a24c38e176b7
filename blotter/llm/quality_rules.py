"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept if it passes every rule.  Each rule is measured on a sample:
what it costs per document and what share it rejects.  Rules then run in the
order of rejections per cost, and each rule sees only the documents that all
rules before it have passed.  The order changes the time taken, never the
verdict.

Odd input: null text counts as empty; a text without words fails; repeated rows
are judged each on its own.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import text as words
from blotter.session import read_table

# Rows the costs and rejection rates are estimated on, about; bounds the sample, not the result.
SAMPLE_ROWS = 2_000

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_LOWER = (np.arange(256) >= ord("a")) & (np.arange(256) <= ord("z"))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _per_row(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive starts."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[starts])


class Texts:
    """A chunk of texts whose measures are taken once, when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.raw, self.starts = words.utf8(texts)
        self._known: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, measure: str) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = MEASURES[measure](self)
        return self._known[measure]

    def subset(self, rows: np.ndarray) -> Texts:
        """These rows alone, with the measures already taken of them."""
        if len(rows) == len(self):
            return self
        part = Texts(self.texts.take(pa.array(rows)))
        part._known = {k: v[rows] for k, v in self._known.items() if k != "words"}
        return part

    @property
    def words(self) -> words.Words:
        if "words" not in self._known:
            self._known["words"] = words.find_words(self.texts, words.NOT_SPACE, lower=False)
        return self._known["words"]


def _n_repeat_words(t: Texts) -> np.ndarray:
    """Words inside a five-word window that the text has twice or more."""
    found = t.words
    at = words.windows_in_rows(found.row_starts, words.SHINGLE_WORDS)
    rows = np.searchsorted(found.row_starts, at, side="right") - 1
    hashes = words.window_hashes(found.hashes, tuple(range(words.SHINGLE_WORDS)))[at]
    keys = (rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.append(same, False) | np.append(False, same)
    covered = np.zeros(len(found.hashes) + 1, np.int64)
    begins = at[order[repeated[: len(order)]]]
    covered[begins] += 1
    covered[begins + words.SHINGLE_WORDS] -= 1
    return _per_row(np.cumsum(covered[:-1]) > 0, found.row_starts)


def _n_dup_lines(t: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(t.raw == 0x0A)
    begins = np.unique(np.concatenate([t.starts[:-1], breaks + 1]))
    begins = begins[begins < len(t.raw)]
    if not len(begins):
        return np.zeros(len(t), np.int64)
    ends = np.append(begins[1:], len(t.raw))
    ends = ends - (t.raw[ends - 1] == 0x0A)
    inside = np.append(0, np.cumsum(words.NOT_SPACE[t.raw], dtype=np.int64))
    filled = inside[ends] > inside[begins]
    begins, ends = begins[filled], ends[filled]
    rows = np.searchsorted(t.starts, begins, side="right") - 1
    keys = (rows.astype(np.uint64) << np.uint64(48)) | (words.span_hashes(t.raw, begins, ends) >> np.uint64(16))
    keys = np.sort(keys)
    again = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((again >> np.uint64(48)).astype(np.int64), minlength=len(t))


def _n_distinct_words(t: Texts) -> np.ndarray:
    keys = np.sort((t.words.rows.astype(np.uint64) << np.uint64(48)) | (t.words.hashes >> np.uint64(16)))
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return np.bincount((keys[new] >> np.uint64(48)).astype(np.int64), minlength=len(t))


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda t: np.diff(t.words.row_starts),
    "word_chars": lambda t: _per_row((words.NOT_SPACE & _STARTS_CHARACTER)[t.raw], t.starts),
    "n_symbols": lambda t: _per_row(_SYMBOL[t.raw], t.starts),
    "n_dup_lines": _n_dup_lines,
    "n_repeat_words": _n_repeat_words,
    "n_lines": lambda t: _per_row(t.raw == 0x0A, t.starts) + 1,
    "n_upper": lambda t: _per_row(_UPPER[t.raw], t.starts),
    "n_lower": lambda t: _per_row(_LOWER[t.raw], t.starts),
    "n_distinct_words": _n_distinct_words,
}


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` gives true for each text to drop."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


BASE_RULES = (
    Rule("few_words", lambda t: t["n_words"] < 10),
    Rule("repeated_words", lambda t: 100 * t["n_repeat_words"] > 20 * t["n_words"]),
)
RULES = BASE_RULES + (
    Rule("symbols", lambda t: 10 * t["n_symbols"] > t["n_words"]),
    Rule("word_length", lambda t: (t["word_chars"] > 15 * t["n_words"]) | (t["word_chars"] < 2 * t["n_words"])),
    Rule("repeated_lines", lambda t: 10 * t["n_dup_lines"] > 3 * t["n_lines"]),
    Rule("capitals", lambda t: t["n_upper"] > t["n_lower"]),
    Rule("few_distinct_words", lambda t: 20 * t["n_distinct_words"] < np.minimum(t["n_words"], 2_000)),
)


def _try_rules(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    for chunk in words.chunks(batches):
        seconds, rejected = [], []
        for rule in rules:
            fresh = Texts(chunk.column("text"))
            start = time.process_time()
            rejected.append(int(np.count_nonzero(rule.rejects(fresh))))
            seconds.append(time.process_time() - start)
        yield pa.RecordBatch.from_pydict({
            "rule": [r.name for r in rules], "seconds": seconds,
            "rejected": rejected, "rows": [chunk.num_rows] * len(rules)})


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second, highest first, measured on a sample of the texts.

    Rules that reject nothing in the sample come last, cheapest first.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    measured = {
        r["rule"]: (r["rejected"] / max(r["rows"], 1), r["seconds"] / max(r["rows"], 1))
        for r in docs.select("text").sample(share, seed=1)
        .mapInArrow(lambda b: _try_rules(b, rules), "rule string, seconds double, rejected long, rows long")
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"),
                             F.sum("rows").alias("rows")).collect()
    }
    rate = lambda rule: measured.get(rule.name, (0.0, 0.0))
    return tuple(sorted(rules, key=lambda r: (-rate(r)[0] / max(rate(r)[1], 1e-9), rate(r)[1])))


def passes(texts: Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which texts pass every rule; each rule is run on what is left by the ones before."""
    left = np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        staying = ~rule.rejects(texts)
        left, texts = left[staying], texts.subset(np.flatnonzero(staying))
    return left


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, report: tuple[str, ...] = ()) -> DataFrame:
    """Every document's (doc_id, the reported measures, kept)."""
    ordered = order_rules(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            texts = Texts(chunk.column("text"))
            reported = [pa.array(texts[name], pa.int64()) for name in report]
            kept = np.zeros(len(texts), bool)
            kept[passes(texts, ordered)] = True
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), *reported, pa.array(kept)], ["doc_id", *report, "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = [f"doc_id {id_type}", *(f"{name} long" for name in report), "kept boolean"]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(columns))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge(read_table(spark, data_dir, "documents"), report=report).select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept")
