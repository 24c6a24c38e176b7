"""Group words with the frequent words that they probably misspell.

Two words are near when one inserted, deleted or replaced letter tells them apart.  A
word's form is its most frequent near word, if that is frequent enough beside it; forms
of forms lead to the root of a group.

All words are entered into Bloom filters, one for each length, whose bits for a word
lie in one 64-bit block.  Every word then generates its edits and looks them up there.
Only edits that may be words leave the task, for an exact join with the vocabulary.  Of
each pair, one word generates the other: the longer one by deleting a letter, and of
two equally long ones that with the higher letter by replacing it.

The filters have a fixed greatest size.  A larger vocabulary fills them more densely, so
that more edits go to the join; the result is exact at any size.

Odd input: null text has no words; repeated rows count as often as they come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import shared_array, stored
from blotter.llm.text import mixed

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The letters of lower-cased words.
LETTERS = np.array([*map(ord, SMALL), *range(0xC0, 0x100)], np.uint32)
MIN_LETTERS = 5
MIN_COUNT = 3
# A form is at least this many times as frequent as the word.
FORM_RATIO = 2

BITS_PER_WORD = 32
BITS_SET = 5
# 64 MB of filters, enough for 16 million words at full precision.
MAX_BLOCKS = 1 << 23
# Words of this length or more share a filter.
LONGEST = 64
WORDS_PER_TASK = 8_192
CELLS_AT_ONCE = 1 << 17

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))


def lower_ascii(text: Column) -> Column:
    """``text`` with only A to Z in lower case."""
    return F.translate(text, CAPITALS, SMALL)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the texts."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("found"))
    # Capitals are dealt with once for every distinct spelling.
    return found.groupBy("found").agg(F.count("*").alias("n")).groupBy(lower_ascii(F.col("found")).alias("word")).agg(
        F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _FACTOR, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _terms(letters: np.ndarray) -> np.ndarray:
    """A fixed random value for each letter."""
    return mixed(letters.astype(np.uint64) + np.uint64(1))


def letter_tables(words: pa.Array) -> Iterator[np.ndarray]:
    """The words as code points, a table for each length: a row per word, a column per letter."""
    by_length: dict[int, list[str]] = {}
    for word in words.to_pylist():
        by_length.setdefault(len(word), []).append(word)
    for length, group in by_length.items():
        step = max(1, CELLS_AT_ONCE // max(length, 1))
        for at in range(0, len(group) if length else 0, step):
            part = group[at : at + step]
            yield np.array(part, f"<U{length}").view(np.uint32).reshape(len(part), length)


def _strings(letters: np.ndarray) -> np.ndarray:
    """The words of a table of code points."""
    return np.ascontiguousarray(letters).view(f"<U{letters.shape[1]}").ravel()


@dataclass
class LengthFilters:
    """Where each word length's filter lies among the blocks."""

    first: np.ndarray  # by length: its first block
    size: np.ndarray  # by length: how many blocks, 0 where no word has the length

    @classmethod
    def sized_for(cls, words_of_length: dict[int, int], max_blocks: int = MAX_BLOCKS) -> LengthFilters:
        words = np.zeros(LONGEST + 1)
        for length, n in words_of_length.items():
            words[min(length, LONGEST)] += n
        share = min(BITS_PER_WORD / 64, max_blocks / max(words.sum(), 1))
        size = np.ceil(words * share).astype(np.int64)
        return cls(np.cumsum(size) - size, size)

    @property
    def blocks(self) -> int:
        return int(self.size.sum())

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the bits that it sets there."""
        length = min(length, LONGEST)
        block = (hashes >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32)
        bits = np.zeros(hashes.shape, np.uint64)
        for k in range(BITS_SET):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
        return block.astype(np.int64) + self.first[length], bits

    def may_hold(self, blocks: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
        """False only for what was never entered."""
        if not self.size[min(length, LONGEST)]:
            return np.zeros(hashes.shape, bool)
        block, bits = self.place(hashes, length)
        return blocks[block] & bits == bits


def _entered(batches: Iterator[pa.RecordBatch], filters: LengthFilters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for letters in letter_tables(batch.column("word")):
            n = letters.shape[1]
            hashes = mixed((_terms(letters) * _powers(n)).sum(1, dtype=np.uint64))
            block, bits = filters.place(hashes, n)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])


def filled(words: DataFrame, filters: LengthFilters) -> np.ndarray:
    """The filters' blocks with all words entered; their number is bounded by a parameter."""
    entered = (
        words.select("word").mapInArrow(lambda b: _entered(b, filters), "block long, bits long")
        .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(filters.blocks, np.uint64)
    blocks[entered.column("block").to_numpy()] = entered.column("bits").to_numpy().view(np.uint64)
    return blocks


def _likely_edits(letters: np.ndarray, filters: LengthFilters, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row of the word, edited word) for edits that may be words: one letter replaced by a lower one, or deleted."""
    n = letters.shape[1]
    powers, terms = _powers(n), _terms(letters)
    parts = terms * powers
    total = parts.sum(1, dtype=np.uint64)
    for letter, term in zip(LETTERS, _terms(LETTERS)):
        row, at = np.nonzero(letters > letter)
        edited = total[row] + (term - terms[row, at]) * powers[at]
        hit = np.flatnonzero(filters.may_hold(blocks, mixed(edited), n))
        if len(hit):
            words = letters[row[hit]]
            words[np.arange(len(hit)), at[hit]] = letter
            yield row[hit], _strings(words)
    if n > 1:
        # Of a letter that follows itself only the last one is deleted: the others give the same word.
        last = np.ones(letters.shape, bool)
        last[:, :-1] = letters[:, :-1] != letters[:, 1:]
        row, at = np.nonzero(last)
        before = np.cumsum(parts, 1, dtype=np.uint64)
        edited = before[row, at] - parts[row, at] + (total[row] - before[row, at]) * _INVERSE
        hit = np.flatnonzero(filters.may_hold(blocks, mixed(edited), n - 1))
        if len(hit):
            kept = np.ones((len(hit), n), bool)
            kept[np.arange(len(hit)), at[hit]] = False
            yield row[hit], _strings(letters[row[hit]][kept].reshape(len(hit), n - 1))


def _probe(batches: Iterator[pa.RecordBatch], filters: LengthFilters, blocks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for letters in letter_tables(batch.column("word")):
            words = _strings(letters)
            for row, edited in _likely_edits(letters, filters, blocks.value):
                yield pa.RecordBatch.from_arrays([pa.array(words[row]), pa.array(edited)], ["word", "other"])


def near_words(vocabulary: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """(word, n, other, other_n): all pairs of words one edit apart, both ways round.

    ``vocabulary``: (word, n), one row per word of ``LETTERS``.
    """
    lengths = {r.length: r.n for r in vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length"))
               .agg(F.count("*").alias("n")).collect()}
    filters = LengthFilters.sized_for(lengths, max_blocks)
    blocks = shared_array(vocabulary.sparkSession, filled(vocabulary, filters))
    tasks = sum(lengths.values()) // WORDS_PER_TASK + 1
    likely = vocabulary.select("word").repartition(tasks, "word").mapInArrow(
        lambda b: _probe(b, filters, blocks), "word string, other string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").join(
        vocabulary, "word")
    one_way = F.struct("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.inline(F.array(one_way, back)))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: where the forms lead in the end.

    Each round follows twice as many forms as the one before.  Forms grow more
    frequent from word to word, so they never lead in a circle.
    """
    jumps = stored(forms.select("word", F.col("form").alias("root")), "jumps")
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumps = stored(jumps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "jumps")
        if jumps.where("moved").isEmpty():
            return jumps.select("word", "root")
        jumps = jumps.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of the texts with its root, its form and its number of near words: (word, form, root, n, n_near, form_n).

    ``form`` and ``form_n`` are null for a word without a form; such a word is its own root.
    """
    vocabulary = stored(word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    near = near_words(vocabulary).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("first"))
    is_form = -F.col("first.rank") >= FORM_RATIO * F.col("n")
    near = stored(near.select(
        "word", "n_near", F.when(is_form, F.col("first.other")).alias("form"), F.when(is_form, -F.col("first.rank")).alias("form_n")),
        "near-words")
    found = near.join(roots(near.where("form is not null")), "word", "left")
    return vocabulary.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
