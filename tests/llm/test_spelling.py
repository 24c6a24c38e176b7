"""Near words and their groups against edits tried one by one."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from blotter.llm import spelling


def edits(word):
    """Every word that one inserted, deleted or replaced letter makes of ``word``."""
    letters = [chr(c) for c in spelling.LETTERS]
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
        | {a + c + b[1:] for a, b in cut if b for c in letters}
    ) - {word}


def lowered(word):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in word)


def plain_variants(texts):
    counts = Counter(lowered(w) for t in texts for w in re.findall(spelling.WORD_PATTERN, t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= spelling.MIN_LETTERS and n >= spelling.MIN_COUNT}
    near = {w: sorted(edits(w) & counts.keys(), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= spelling.FORM_RATIO * counts[w] else None for w, o in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def as_found(spark, texts):
    rows = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def dense_texts():
    """Made-up words of few letters, so that many are one edit apart, some in long chains."""
    draws = random.Random(4)
    words = ["".join(draws.choices("abcÉé÷ÿ", k=draws.randint(4, 7))) for _ in range(1_500)]
    words += ["kettle"] * 40 + ["kettel"] * 3 + ["kette"] * 12 + ["kete"] * 9 + ["ketes"] * 5 + ["Kettle", "KETTLE"] * 3
    words += ["a" * 70 + "b"] * 3 + ["a" * 70] * 6 + ["a" * 69] * 12
    words = [w for w in words for _ in range(draws.choice((1, 3, 3, 7)))]
    draws.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "1 2 …", "日本語 fünf"]


def test_groups_equal_all_edits(spark, dense_texts):
    expected = plain_variants(dense_texts)
    assert max(n for *_, n, _ in expected.values()) > 3
    assert as_found(spark, dense_texts) == expected


def test_full_filters_lose_nothing(spark, dense_texts):
    expected = plain_variants(dense_texts)
    vocabulary = spark.createDataFrame([(w, v[2]) for w, v in expected.items()], "word string, n long")
    pairs = spelling.near_words(vocabulary, max_blocks=4).collect()
    assert len(pairs) == len({(r.word, r.other) for r in pairs}) == sum(v[3] for v in expected.values())


def test_forms_lead_to_the_end_of_long_chains(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(37)], "word string, form string")
    assert {tuple(r) for r in spelling.roots(chain).collect()} == {(f"w{i}", "w37") for i in range(37)}


def test_filters_stay_within_their_size():
    filters = spelling.LengthFilters.sized_for({5: 1_000_000, 8: 3_000_000, 200: 5}, max_blocks=1_000)
    assert filters.blocks <= 1_000 + len(filters.size)
    hashes = np.random.default_rng(0).integers(0, 2**63, 1_000).astype(np.uint64)
    block, _ = filters.place(hashes, 500)
    assert (block >= filters.first[spelling.LONGEST]).all() and (block < filters.blocks).all()


def test_odd_documents(spark, odd_documents, no_documents):
    texts = [r.text for r in odd_documents.collect()]
    rows = spelling.spelling_variants(odd_documents).collect()
    assert {r.word: r.n for r in rows} == {w: v[2] for w, v in plain_variants(texts).items()}
    assert spelling.spelling_variants(no_documents).isEmpty()
