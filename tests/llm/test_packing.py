"""Documents packed into sequences: every token once, no gaps, and close to the fewest sequences."""

import itertools
import math
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import packing


def fewest(lengths, capacity):
    """The fewest bins, by trying every way to share out a few pieces."""
    for bins in range(1, len(lengths) + 1):
        for homes in itertools.product(range(bins), repeat=len(lengths)):
            if np.bincount(homes, lengths, minlength=bins).max() <= capacity:
                return bins
    return 0


def test_search_finds_the_fewest_bins_of_small_sets():
    draws = np.random.default_rng(3)
    found, best = 0, 0
    for _ in range(60):
        lengths = draws.integers(2, 9, 7)
        bins = packing.emptied(lengths, packing.best_fit(lengths, 12), 12)
        assert np.bincount(bins, lengths).max() <= 12
        found, best = found + len(set(bins)), best + fewest(lengths, 12)
    assert found <= best * 1.01


def test_search_empties_bins_that_best_fit_leaves():
    many = np.random.default_rng(1).integers(600, 1_000, 2_000)
    first = packing.best_fit(many, 2_048)
    assert len(set(packing.emptied(many, first, 2_048))) < len(set(first))


def check_places(rows, capacity):
    """Sequences are gapless, and no longer than they may be."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


@pytest.mark.parametrize("group_pieces", [50, 10_000])
def test_groups_are_packed_again_together(spark, group_pieces):
    pieces = spark.range(2_000).select("id", (F.pmod(F.hash("id"), F.lit(300)) + 1).alias("length"), F.lit("x").alias("number"))
    rows = packing.packed(pieces, 1_000, group_pieces)
    assert rows.columns == ["id", "length", "number", "sequence_id", "offset"]
    rows = rows.collect()
    assert sorted(r.id for r in rows) == list(range(2_000))
    assert check_places(rows, 1_000) <= math.ceil(sum(r.length for r in rows) / 1_000) + 1


def test_tokens_survive_the_round_trip(spark, odd_documents, no_documents):
    texts = [r.text for r in odd_documents.collect()]
    encode = packing.encoder(packing.VOCABULARY)
    pieces = packing.encoded_pieces(odd_documents, 512)
    rows = packing.packed(pieces, 512).collect()
    check_places(rows, 512)
    assert all(len(r.ids) == r.length and (r.length == 512 or r.piece == 0) for r in rows)
    assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) for r in rows)
    documents, current = [], None
    for r in pieces.collect():  # pieces of one document follow each other
        if r.piece == 0:
            current = []
            documents.append(current)
        assert r.start == len(current)
        current += r.ids
    assert all(ids[-1] == packing.END_MARK for ids in documents)
    assert [encode.decode(ids[:-1]) for ids in documents] == [t or "" for t in texts]
    assert packing.packed(packing.encoded_pieces(no_documents)).isEmpty()


def test_special_token_in_a_text_is_one_token():
    encode = packing.encoder(packing.VOCABULARY).encode_ordinary
    assert packing.token_ids("a<|endoftext|>b", encode) == [*encode("a"), packing.SPECIAL_ID, *encode("b")]
    assert packing.cuts(1, 4) == [0] and packing.cuts(4, 4) == [0] and packing.cuts(9, 4) == [0, 1, 5]


def test_too_long_pieces_are_refused():
    import pyarrow as pa

    group = pa.table({"row": [1], "number": [0], "length": [9]})
    with pytest.raises(ValueError):
        packing._packed_group(8)(group)
