"""Divergences against plain sums over all pairs of groups and all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from blotter.llm import divergence

COLUMNS = "doc_id long, text string, lang string, source string"


def terms_of(text):
    found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in term) for term in found]


def plain_divergences(rows, top):
    """Every row of the result, worked out one by one."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        groups[lang or "", source or ""].update(terms_of(text))
        held[lang or ""].update(set(terms_of(text)))
    kept = {lang: [t for t, n in terms.items() if n >= 3] for lang, terms in held.items()}
    languages = defaultdict(Counter)
    for (lang, _), counts in groups.items():
        languages[lang].update(counts)

    def shares(counts, terms):
        total = sum(counts[t] for t in terms) + len(terms)
        return {t: 1 + 10**9 * (counts[t] + 1) // total for t in terms}

    result = set()
    for (lang, source), counts in groups.items():
        own, all_of_it = shares(counts, kept[lang]), shares(languages[lang], kept[lang])
        others = {s: shares(c, kept[lang]) for (other, s), c in groups.items() if other == lang and s != source}
        pairs = {s: sum((own[t] - q[t]) ** 2 // q[t] for t in kept[lang]) for s, q in others.items()}
        terms = {t: (own[t] - q) ** 2 // q for t, q in all_of_it.items() if counts[t] and own[t] > q}
        for part, values, last in (("pair", pairs, None), ("term", terms, top)):
            for rank, (item, value) in enumerate(sorted(values.items(), key=lambda v: (-v[1], v[0]))[:last], 1):
                result.add((lang, source, part, item, value, rank))
    return result


@pytest.fixture(scope="module")
def mixed_rows():
    draws = random.Random(9)
    words = [f"{a}{b}" for a in ("pay", "Été", "wor", "ü", "Zug") for b in ("", "s", "É", "ing", "x", "o", "a", "b")]
    rows = []
    for i in range(400):
        source = draws.randrange(23)
        rows.append((" ".join(draws.choices(words[source % 5 :], k=draws.randrange(30))), draws.choice("ab"), f"s{source}"))
    return rows + [("only, here; Only", "c", "x"), ("", "c", "y"), (None, None, None), ("a-b a1b", None, "s1"), *[("a b", None, "s2")] * 3]


@pytest.mark.parametrize("groups_per_block, terms_per_block", [(32, 8_192), (4, 7), (1, 100)])
def test_values_equal_plain_sums(spark, mixed_rows, groups_per_block, terms_per_block):
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(mixed_rows)], COLUMNS)
    rows = divergence.divergence_of_sources(docs, 3, 5, groups_per_block, terms_per_block).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows)
    assert found == plain_divergences(mixed_rows, 5)


def test_probabilities_are_exact_for_large_counts(spark):
    cases = [(0, 1), (10**15, 10**15 + 7), (123_456_789_012, 999_999_999_999_999), (0, 3 * 10**9)]
    rows = spark.createDataFrame(cases, "n long, total long")
    found = rows.select(divergence.probability(rows.n, rows.total).alias("p")).collect()
    assert [r.p for r in found] == [1 + 10**9 * (n + 1) // total for n, total in cases]


def test_tables_of_terms_are_handed_on_when_full(spark, mixed_rows, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "TERMS_HELD", 10)
    batch = pa.RecordBatch.from_pylist([dict(zip(("text", "lang", "source"), r)) for r in mixed_rows])
    parts = list(divergence._count_terms(iter([batch])))
    assert max(p.num_rows for p in parts) < 50
    total = sum(sum(p.column("n").to_pylist()) for p in parts)
    assert total == sum(len(terms_of(text)) for text, _, _ in mixed_rows)


def test_odd_documents(odd_documents, no_documents):
    rows = [(r.text, r.lang, r.source) for r in odd_documents.collect()]
    found = {tuple(r) for r in divergence.divergence_of_sources(odd_documents).collect()}
    assert found == plain_divergences(rows, divergence.TOP_TERMS)
    assert divergence.divergence_of_sources(no_documents).isEmpty()
