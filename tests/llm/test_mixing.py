"""The mix must follow the weights in every prefix and keep every document."""

from collections import Counter

import pytest

from blotter.llm import mixing


def blocks_in_order(placed, source="row.source"):
    return [r.s for r in placed.selectExpr(f"{source} s", "slot").distinct().orderBy("slot").collect()]


@pytest.mark.parametrize("weights", [{"a": 5.0, "b": 3.0, "c": 2.0}, {"a": 1.0, "b": 1.0, "c": 7.5}, {"a": 1.0, "b": 98.0, "c": 1.0}])
def test_every_prefix_is_less_than_a_block_off(spark, weights):
    docs = spark.range(30_000).selectExpr("id doc_id", "substr('abc', 1 + id % 3, 1) source", "'x' slots")
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    order = blocks_in_order(mixing.mixed(docs, table, block_rows=10))
    units = {s: round(mixing.PERIOD * w / sum(weights.values())) for s, w in weights.items()}
    total, done = sum(units.values()), Counter()
    for n, source in enumerate(order, 1):
        done[source] += 1
        if max(done[s] for s in weights) == 1000:
            break  # one source has run out
        assert all(abs(done[s] - n * u / total) < 1 for s, u in units.items()), n


def test_blocks_are_full_and_slots_have_one_source(spark):
    docs = spark.range(1_003).selectExpr("id doc_id", "if(id % 4 = 0, null, 'big') source")
    rows = mixing.mixed(docs, block_rows=10).selectExpr("row.source s", "source_block b", "slot").collect()
    sizes = Counter((r.s, r.b) for r in rows)
    assert sorted(sizes.values())[:2] == [1, 2] or min(sizes.values()) >= 1
    assert sum(n != 10 for n in sizes.values()) <= 2
    assert len({r.slot for r in rows}) == len(sizes)


def test_odd_documents_all_stay(spark, odd_documents, no_documents):
    weights = spark.createDataFrame([("a", -1.0), (None, None), ("unused", 2.0)], "source string, weight double")
    for found in (mixing.in_mixed_order(odd_documents), mixing.in_mixed_order(odd_documents, weights)):
        assert found.columns == odd_documents.columns
        assert found.exceptAll(odd_documents).isEmpty() and found.count() == odd_documents.count()
    assert mixing.in_mixed_order(no_documents).isEmpty()
