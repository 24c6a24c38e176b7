"""Gap-free sequential ids: 1..N in order, whatever the partitioning."""

from pyspark.sql import functions as F

from blotter.operators.numbering import Bucketing, sequential_ids, weighted_positions


def test_ids_follow_order_without_gaps(spark):
    # Sparse, unordered order values with repeats of the first key.
    values = [(i * 7 % 1003, i % 3) for i in range(3000)]
    df = spark.createDataFrame(values, "o long, t long").repartition(13)
    b = Bucketing.for_range(0, 1002, len(values), min_buckets=9)
    out = sequential_ids(df, ["o", "t"], "id", b).orderBy("id").collect()
    assert [r.id for r in out] == list(range(1, len(values) + 1))
    keys = [(r.o, r.t) for r in out]
    assert keys == sorted(keys)


def test_numbering_restarts_per_group(spark):
    df = spark.createDataFrame([(g, o) for g in range(3) for o in range(50)], "g long, o long")
    b = Bucketing.for_range(0, 49, 150, min_buckets=4)
    out = sequential_ids(df.repartition(5), ["o"], "id", b, group_by=("g",))
    got = {(r.g, r.o): r.id for r in out.collect()}
    assert all(got[(g, o)] == o + 1 for g in range(3) for o in range(50))


def test_same_ids_for_different_splits(spark):
    df = spark.range(0, 5000).select((F.col("id") * 3).alias("o"))
    b = Bucketing.for_range(0, 14997, 5000, min_buckets=8)
    a = {r.o: r.id for r in sequential_ids(df.repartition(3), ["o"], "id", b).collect()}
    c = {r.o: r.id for r in sequential_ids(df.repartition(17), ["o"], "id", b).collect()}
    assert a == c


def test_bucket_bounds():
    b = Bucketing.for_range(10, 10, 1, min_buckets=8)
    assert b.buckets == 1
    b = Bucketing.for_range(0, 10**12, 10**9)
    assert b.buckets <= 1 << 18


def test_weighted_positions_count_weight_before_each_row(spark):
    rows = [(o, o % 4) for o in range(200)]
    df = spark.createDataFrame(rows, "o long, w long").repartition(7)
    b = Bucketing.for_range(0, 199, 200, min_buckets=6)
    got = {r.o: r.pos for r in weighted_positions(df, ["o"], "w", "pos", b).collect()}
    total = 0
    for o, w in rows:
        assert got[o] == total
        total += w


def test_bucket_totals_need_no_second_shuffle_of_the_rows(spark):
    df = spark.range(200).select(F.col("id").alias("o"), (F.col("id") % 4).alias("w"))
    b = Bucketing.for_range(0, 199, 200, min_buckets=6)
    for shared_ties in (False, True):
        out = weighted_positions(df, ["o"], "w", "pos", b, shared_ties=shared_ties)
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Window [sum(_w#" in line for line in plan.splitlines()) == 1 + shared_ties


def test_missing_order_values_and_weights_keep_their_place(spark):
    df = spark.createDataFrame([(None, 2), (1, None), (2, 3), (50, 1), (99, 4)], "o long, w long").repartition(3)
    b = Bucketing.for_range(1, 99, 5, min_buckets=4)
    got = {r.o: r.pos for r in weighted_positions(df, ["o"], "w", "pos", b).collect()}
    assert got == {None: 0, 1: None, 2: 2, 50: 5, 99: 6}


def test_shared_ties_give_tied_rows_one_position(spark):
    # Order value 5 appears three times, 9 twice; the rest once.
    rows = [(o, 2) for o in [1, 5, 5, 5, 7, 9, 9, 12]]
    df = spark.createDataFrame(rows, "o long, w long").repartition(3)
    b = Bucketing.for_range(1, 12, len(rows), min_buckets=4)
    out = weighted_positions(df, ["o"], "w", "pos", b, shared_ties=True).collect()
    by_order = {}
    for r in out:
        by_order.setdefault(r.o, []).append((r.pos, r._ties, r._tie_index))
    assert {p for p, _, _ in by_order[5]} == {2}
    assert sorted(t for _, _, t in by_order[5]) == [0, 1, 2]
    assert all(n == 3 for _, n, _ in by_order[5])
    assert {p for p, _, _ in by_order[7]} == {8}
    assert {p for p, _, _ in by_order[9]} == {10}
    assert {p for p, _, _ in by_order[12]} == {14}
