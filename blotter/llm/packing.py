"""Pack documents into as few token sequences of fixed length as possible.

A document's tokens end with an end mark.  Only documents longer than a sequence are
cut: into whole sequences, after a first piece that takes the remainder.

Pieces are dealt at random into groups of bounded size, packed side by side.  In each
group, pieces go longest first where they leave the least space.  A local search then
takes the emptiest sequence and hands length on to fuller ones: it moves a piece or
two, exchanges one for one or two for one, always so that the sum of squared fills
grows, until the sequence is empty or no exchange helps.  The sequences that have space
left in any group are pooled and packed again while that saves sequences.

Odd input: null text is an empty document, which is its end mark alone; repeated rows
are packed as often as they come; doc_id may be null or repeated.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.frames import stored
from blotter.llm.token_counts import VOCABULARY, encoder
from blotter.session import read_table

SEQUENCE_TOKENS = 2048
END_MARK = 0
# The vocabulary's one special token, and its id.
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", 50256
GROUP_PIECES = 8_192


def token_ids(text: str, encode) -> list[int]:
    """The ids of a text; the special token's name in it counts as that token."""
    if SPECIAL_TOKEN not in text:
        return encode(text)
    first, *others = text.split(SPECIAL_TOKEN)
    ids = encode(first)
    for part in others:
        ids = [*ids, SPECIAL_ID, *encode(part)]
    return ids


def cuts(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document of ``tokens`` begin."""
    return [0, *range((tokens - 1) % capacity + 1, tokens, capacity)]


def encoded_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str = VOCABULARY) -> DataFrame:
    """(doc_id, piece, start, length, ids, ids_crc32): the tokens of all documents, cut to fit into sequences.

    The checksum is that of the ids as 32-bit little-endian integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_ordinary
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                ids = [np.array([*token_ids(text or "", encode), END_MARK], "<i4") for text in part.column("text").to_pylist()]
                begins = [cuts(len(own), capacity) for own in ids]
                rows = np.repeat(np.arange(len(ids)), [len(own) for own in begins])
                starts = np.concatenate(begins).astype(np.int64)
                pieces = np.concatenate([np.arange(len(own), dtype=np.int32) for own in begins])
                lengths = np.concatenate([np.diff([*own, len(i)]) for own, i in zip(begins, ids)]).astype(np.int64)
                ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
                tokens = np.concatenate(ids)
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(pieces), pa.array(starts), pa.array(lengths),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids array<int>, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each where it leaves the least space."""
    bins = np.zeros(len(lengths), np.int64)
    with_space: dict[int, list[int]] = defaultdict(list)
    spaces = 0  # bit s is set while some bin has space s
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bins[i] = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, bins[i] = capacity, opened
            opened += 1
        with_space[space - length].append(int(bins[i]))
        spaces |= 1 << (space - length)
    return bins


def _sums(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every space up to ``capacity``, which one or two pieces fill it best: (their sum, their indexes or -1)."""
    first, second = np.triu_indices(len(lengths), 1)
    totals = lengths[first] + lengths[second]
    fits = totals <= capacity
    chosen = np.full((capacity + 1, 2), -1)
    chosen[totals[fits]] = np.stack([first[fits], second[fits]], 1)
    chosen[lengths] = np.stack([np.arange(len(lengths)), np.full(len(lengths), -1)], 1)
    best = np.where(chosen[:, 0] >= 0, np.arange(capacity + 1), 0)
    return np.maximum.accumulate(best), chosen


def emptied(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece after the local search, which empties bins by exchanges between those with space."""
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    taking_part = np.flatnonzero(fill[bins] < capacity)
    improved = True
    while improved and np.count_nonzero(fill) > least:
        improved = False
        for giver in np.argsort(fill, kind="stable"):
            while 0 < fill[giver] < capacity:
                own = taking_part[bins[taking_part] == giver]
                sums, chosen = _sums(lengths[own], capacity)
                # A partner gives back one piece, or nothing at all: a piece of length 0.
                others = taking_part[(bins[taking_part] != giver) & (fill[bins[taking_part]] < capacity)]
                partners = np.unique(bins[others])
                back = np.append(lengths[others], np.zeros(len(partners), np.int64))
                taker = np.append(bins[others], partners)
                gives = sums[back + capacity - fill[taker]]
                moved = gives - back
                gain = np.where(moved > 0, moved * (fill[taker] + moved - fill[giver]), 0)
                if not len(gain) or gain.max() <= 0:
                    break
                best = int(gain.argmax())
                to = taker[best]
                for i in chosen[gives[best]]:
                    if i >= 0:
                        bins[own[i]] = to
                if best < len(others):
                    bins[others[best]] = giver
                fill[to] += moved[best]
                fill[giver] -= moved[best]
                improved = True
    return bins


def _packed_group(capacity: int):
    def run(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        if len(lengths) and lengths.max() > capacity:
            raise ValueError(f"a piece of {lengths.max()} tokens does not fit into {capacity}")
        bins = emptied(lengths, best_fit(lengths, capacity), capacity)
        numbers = group.column("number").to_numpy()
        order = np.lexsort((numbers, bins))
        bins, lengths, numbers = bins[order], lengths[order], numbers[order]
        before = np.cumsum(lengths) - lengths
        first = np.searchsorted(bins, bins)  # where each piece's bin begins
        fill = np.bincount(bins, lengths).astype(np.int64)[bins]
        return pa.table({
            "row": group.column("row").take(pa.array(order)), "number": numbers, "length": lengths,
            "sequence_id": numbers[first], "offset": before - before[first], "space": capacity - fill})

    return run


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with their places: ``sequence_id`` and ``offset`` within it, gapless from 0.

    Needs a column ``length``, from 0 (or null, the same) to ``capacity``; all others are kept as they are.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    waiting = stored(
        pieces.select(F.struct(*kept).alias("row"), F.coalesce("length", F.lit(0)).cast("long").alias("length"))
        .withColumn("number", F.monotonically_increasing_id()), "pieces")
    schema = T.StructType([*waiting.select("row", "number", "length").schema,
                           *(T.StructField(c, T.LongType()) for c in ("sequence_id", "offset", "space"))])
    left, sequences, finished = waiting.count(), math.inf, []
    while True:
        groups = max(1, math.ceil(left / group_pieces))
        places = stored(
            waiting.withColumn("group", F.pmod(F.xxhash64("number", F.lit(left)), F.lit(groups)))
            .groupBy("group").applyInArrow(_packed_group(capacity), schema), "packed")
        open_ones = places.where("space > 0")
        first = F.col("number") == F.col("sequence_id")
        now = open_ones.agg(F.count("*").alias("pieces"), F.count_distinct("sequence_id").alias("sequences"),
                            F.sum(F.when(first, F.col("space"))).alias("space")).first()
        if groups == 1 or now.sequences >= sequences or (now.space or 0) < capacity:
            finished.append(places)
            break
        finished.append(places.where("space = 0"))
        waiting, left, sequences = open_ones.select("row", "length", "number"), now.pieces, now.sequences
    result = finished[0]
    for more in finished[1:]:
        result = result.unionByName(more)
    return result.select("row.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with a checksum of its tokens and its place in a sequence."""
    return packed(encoded_pieces(read_table(spark, data_dir, "documents")).drop("ids"))
