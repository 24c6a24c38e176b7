"""Find documents that repeat benchmark items, even with a few words replaced.

Fixed masks pick six words out of a short window and ignore the others, so a
replaced word under an ignored position leaves the hash as it was.  Hashes of
all documents are joined with those of the benchmark, and around every common
hash the words of document and item are compared one by one.

An item counts as repeated where at least 13 words in a row (all of a shorter
item) line up with at most two of them different (at most one in items under 13
words).  The masks are chosen so that every such place shares a hash.

Odd input: items with fewer than eight words are too short to tell a leak from
an ordinary phrase and match nothing, as do null and empty texts.  Equal items
are reported under each of their ids, repeated document rows once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import text as words
from blotter.llm.frames import look_up, shared_array, stored
from blotter.session import read_table

MASKS = ((0, 1, 2, 4, 5, 6), (0, 1, 2, 3, 4, 7), (0, 2, 3, 4, 5, 6))
LEAST_ITEM_WORDS = 8
WINDOW = 13
REPLACED_IN_WINDOW = 2
# Bits of the filter that keeps back document hashes no item has; fixed, whatever the benchmark's size.
FILTER_BITS = 25


def seeds(found: words.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: positions of the windows within one row, and their hashes."""
    for k, mask in enumerate(MASKS):
        at = words.windows_in_rows(found.row_starts, mask[-1] + 1)
        yield at, words.mixed(words.window_hashes(found.hashes, mask) + np.uint64(k))[at]


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in words.chunks(batches):
        found = words.find_words(chunk.column("text"))
        long_enough = np.diff(found.row_starts) >= LEAST_ITEM_WORDS
        for at, hashes in seeds(found):
            rows = np.searchsorted(found.row_starts, at, side="right") - 1
            use = long_enough[rows]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("item").take(pa.array(rows[use])), pa.array(hashes[use].view(np.int64)),
                 pa.array((at - found.row_starts[rows])[use], pa.int32())],
                ["item", "seed", "item_at"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in words.chunks(batches):
        found = words.find_words(chunk.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(found.row_starts, pa.int32()), pa.array(found.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([chunk.column("item"), lists], ["item", "item_words"])


def _seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """A bit set of the items' seeds: 2**FILTER_BITS bits in 64-bit words."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    filled = (
        item_seeds.select(F.shiftright(bit, 6).cast("int").alias("word"),
                          F.expr("shiftleft(1L, cast(shiftrightunsigned(seed, %d) & 63 as int))" % (64 - FILTER_BITS)).alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[filled.column("word").to_numpy()] = filled.column("bits").to_numpy()
    return table.view(np.uint64)


def _in_filter(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


REGION_SCHEMA = "node binary, begins int, words array<long>, seeds array<long>, seeds_at array<int>"


def _regions(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    """Stretches of each text around seeds that pass the filter, with room to compare windows."""
    room = WINDOW - 1
    for chunk in words.chunks(batches):
        found = words.find_words(chunk.column("text"))
        parts = []
        for at, hashes in seeds(found):
            hit = _in_filter(hashes, table.value)
            parts.append((at[hit], hashes[hit]))
        at, hashes = (np.concatenate(x) for x in zip(*parts))
        if not len(at):
            continue
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order].view(np.int64)
        rows = np.searchsorted(found.row_starts, at, side="right") - 1
        cuts = np.flatnonzero((rows[1:] != rows[:-1]) | (np.diff(at) > 2 * room)) + 1
        out = {"node": [], "begins": [], "words": [], "seeds": [], "seeds_at": []}
        for first, last in zip(np.append(0, cuts), np.append(cuts, len(at))):
            row = rows[first]
            begin = max(found.row_starts[row], at[first] - room)
            end = min(found.row_starts[row + 1], at[last - 1] + LEAST_ITEM_WORDS + room)
            out["node"].append(chunk.column("node")[int(row)].as_py())
            out["begins"].append(int(begin - found.row_starts[row]))
            out["words"].append(found.hashes[begin:end].view(np.int64))
            out["seeds"].append(hashes[first:last])
            out["seeds_at"].append((at[first:last] - begin).astype(np.int32))
        types = [pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))


def overlap(text_words: np.ndarray, item_words: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Where an item, laid on a text ``shift`` words in, repeats it.

    Returns the first word in the text, the number of words and how many of them
    are equal, from the first to the last window that is alike enough.
    """
    begin, end = max(0, shift), min(len(text_words), shift + len(item_words))
    width = min(WINDOW, len(item_words))
    if end - begin < width:
        return None
    equal = np.append(0, np.cumsum(text_words[begin:end] == item_words[begin - shift : end - shift]))
    alike = np.flatnonzero(equal[width:] - equal[:-width] >= width - REPLACED_IN_WINDOW * width // WINDOW)
    if not len(alike):
        return None
    first, last = int(alike[0]), int(alike[-1]) + width
    return begin + first, last - first, int(equal[last] - equal[first])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for i in range(batch.num_rows):
            text_words, item_words = (batch.column(c)[i].values.to_numpy() for c in ("words", "item_words"))
            place = overlap(text_words, item_words, batch.column("shift")[i].as_py())
            if place:
                out.append((i, place[0] + batch.column("begins")[i].as_py(), place[1], place[2]))
        rows, first, length, equal = zip(*out) if out else ((), (), (), ())
        kept = batch.select(["node", "item"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, *(pa.array(v, pa.int32()) for v in (first, length, equal))],
            ["node", "item", "first_word", "n_words", "n_equal"])


def _leaked_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(node, item, first_word, n_words, n_equal): the longest repeat of each item in each text."""
    items = benchmark.where("text is not null").select(F.xxhash64("text").alias("item"), "text").distinct()
    item_seeds = stored(items.mapInArrow(_item_seeds, "item long, seed long, item_at int"), "item-seeds")
    table = shared_array(docs.sparkSession, _seed_filter(item_seeds))
    regions = stored(
        docs.where("text is not null").select(F.unhex(F.md5("text")).alias("node"), "text")
        .mapInArrow(lambda b: _regions(b, table), REGION_SCHEMA),
        "seed-regions",
    )
    region_seeds = regions.select("node", "begins", F.explode(F.arrays_zip("seeds", "seeds_at")).alias("s")).select(
        "node", "begins", F.col("s.seeds").alias("seed"), F.col("s.seeds_at").alias("text_at"))
    aligned = (
        look_up(region_seeds, item_seeds, ["seed"], F.struct("node", "begins"))
        .select("node", "begins", "item", (F.col("text_at") - F.col("item_at")).alias("shift")).distinct()
    )
    item_words = items.mapInArrow(_item_words, "item long, item_words array<long>")
    return (
        aligned.join(regions.select("node", "begins", "words").dropDuplicates(["node", "begins"]), ["node", "begins"])
        .join(item_words, "item").select("node", "begins", "words", "item", "item_words", "shift")
        .mapInArrow(_compare, "node binary, item long, first_word int, n_words int, n_equal int")
        .groupBy("node", "item")
        .agg(F.max(F.struct("n_equal", "n_words", "first_word")).alias("best"))
        .select("node", "item", "best.first_word", "best.n_words", "best.n_equal")
    )


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document with each benchmark item it repeats.

    Returns (doc_id, item_id, first_word, n_words, n_equal): where in the
    document the repeat begins, its length, and how many of its words are equal.
    """
    found = stored(_leaked_texts(docs, benchmark), "leaks")
    owners = docs.where("text is not null").select("doc_id", F.unhex(F.md5("text")).alias("node"))
    names = benchmark.select(F.xxhash64("text").alias("item"), "item_id").distinct()
    return (
        owners.join(found, "node").join(names, "item")
        .select("doc_id", "item_id", "first_word", "n_words", "n_equal").distinct()
    )


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that repeat no benchmark item."""
    leaked = stored(_leaked_texts(docs, benchmark).select("node").distinct(), "leaked-texts")
    packed = docs.select(F.unhex(F.md5("text")).alias("node"), F.struct("*").alias("row"))
    return packed.join(leaked, "node", "left_anti").select("row.*")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that repeats a benchmark item, with the place."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
