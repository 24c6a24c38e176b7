"""Measures against a plain count, verdicts against all rules applied one by one."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import quality_rules

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PARTS = st.sampled_from(["a", "bc", " ", " ", "\n", "\t", "é日", "#", "<|>", "\xa0", "\x1f", "a b c d e ", "\x00"])


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.lists(PARTS, max_size=40).map("".join), min_size=1, max_size=8))
def test_measures_equal_a_plain_count(texts):
    found = quality_rules.Texts(pa.array(texts, pa.string()))
    assert list(zip(*(found[m].tolist() for m in MEASURES))) == [plain(t) for t in texts]


def test_order_never_changes_the_verdict(plain_text):
    texts = quality_rules.Texts(pa.array([plain_text(50), "a b", None, plain_text(30) + " ###" * 9, "SHOUT " * 5 + plain_text(20), ("x y z u v w " * 9)]))
    rules = quality_rules.RULES
    want = np.flatnonzero(~np.any([r.rejects(texts) for r in rules], axis=0)).tolist()
    assert want == quality_rules.passes(texts, rules).tolist() == quality_rules.passes(texts, rules[::-1]).tolist()
    assert 0 in want and 1 not in want


def test_odd_documents(spark, odd_documents, no_documents):
    found = quality_rules.judge(odd_documents, report=MEASURES).collect()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    assert len(found) == odd_documents.count()
    for r in found:
        if r.doc_id is not None:
            assert tuple(r[m] for m in MEASURES) == plain(texts[r.doc_id])
    assert quality_rules.judge(no_documents).count() == 0
