"""Counts after edits must equal those of the whole edited text encoded anew."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import token_counts
from blotter.llm.token_counts import TokenTree, after_edits, encoder

ALPHABET = st.sampled_from(["a", "Bc", " ", " ", "  ", "\n", "'s", "9", "_", "é", "日", "%%", "\u0301", "\xa0", " word"])


def edited(text, edits):
    parts, at = [], 0
    for start, removed, inserted in sorted(edits):
        parts += [text[at:start], inserted]
        at = start + removed
    return "".join(parts) + text[at:]


@settings(max_examples=300, deadline=None)
@given(st.lists(ALPHABET, max_size=60), st.lists(st.tuples(st.integers(0, 25), st.integers(0, 9), st.lists(ALPHABET, max_size=4)), max_size=4), st.integers(1, 9))
def test_counts_equal_whole_encoding(parts, gaps, leaf):
    encode = encoder(token_counts.VOCABULARY).encode_ordinary
    text, edits, at = "".join(parts), [], 0
    for gap, removed, inserted in gaps:
        edits.append((at + gap, removed, "".join(inserted)))
        at += gap + removed + 1
    before, token_counts.LEAF_CHARS = token_counts.LEAF_CHARS, leaf
    try:
        tree = TokenTree.of(text, encode)
        assert (tree.tokens[1], tree.chars[1]) == (len(encode(text)), len(text))
        new, _ = after_edits(text, tree, edits[::-1], encode)
        want = edited(text, edits)
        assert (new.tokens[1], new.chars[1]) == (len(encode(want)), len(want))
        again = TokenTree.over(new.chars[new.width:], new.tokens[new.width:])
        assert again.chars.tolist() == new.chars.tolist() and again.tokens.tolist() == new.tokens.tolist()
    finally:
        token_counts.LEAF_CHARS = before


def test_small_edits_encode_little_of_a_long_text(plain_text):
    encode = encoder(token_counts.VOCABULARY).encode_ordinary
    text = plain_text(50_000)
    at = random.Random(1).randrange(len(text))
    new, encoded = after_edits(text, TokenTree.of(text, encode), [(at, 3, "xyz")], encode)
    assert encoded < 3 * token_counts.LEAF_CHARS
    assert new.tokens[1] == len(encode(text[:at] + "xyz" + text[at + 3:]))


def test_odd_documents(spark, odd_documents):
    from pyspark.sql import functions as F

    edits = "array(struct(0 as at, 1 as removed, 'new' as inserted), null)"
    counted = token_counts.counted(odd_documents)
    encode = encoder(token_counts.VOCABULARY).encode_ordinary
    for r in counted.collect():
        assert r.n_tokens == len(encode(r.text or "")) and r.label in (1, None)
    for r in token_counts.recounted(counted.withColumn("edits", F.expr(edits))).collect():
        assert r.n_tokens == len(encode("new" + (r.text or "")[1:]))
    unchanged = token_counts.recounted(counted.withColumn("edits", F.lit(None).cast(token_counts.EDITS)))
    assert unchanged.agg(F.sum("n_encoded")).first()[0] == 0


def test_no_documents(no_documents):
    assert token_counts.counted(no_documents).count() == 0
