"""Near-duplicate documents by consistent weighted sampling.

Every text becomes a weighted set of five-word shingles (term frequency times a
damped inverse document frequency).  Improved consistent weighted sampling draws
signature values that two sets share with a probability equal to their weighted
Jaccard similarity.  Bands of the signature bring candidates together, and each
candidate pair is checked by its exact weighted Jaccard similarity.

Groups are never expanded into all their pairs.  Equal texts count as one text
first.  In every band bucket, texts are compared with the bucket's most central
text, the one that shares the most buckets with others.  Edited copies of one origin
differ from each other about twice as much as from the origin, so the text most alike
to a central text is closer to the origin still: all are compared with that one as
well.  Texts of buckets that hold several classes even then are searched in full: of
each text, its rarest shingles are looked up, so many that no alike text can lack them
all, and every pair of different classes that meets there is compared unless its
weights rule it out.

Odd input: rows with null text are a class each; texts without any word match
equal texts only; repeated rows come back as often as they came.  A null doc_id is
larger than any other, so it leads a class only if no document in it has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import text as words
from blotter.llm.frames import look_up, shared_array, stored
from blotter.session import read_table

SIMILARITY = 0.8
BANDS = 10
BAND_ROWS = 4
# Document frequencies are counted in this many hash buckets, so shingles found
# in about one document of a thousand or more stand out at any corpus size.
FREQUENCY_BUCKETS = 1 << 18
# How much more a shingle seen once weighs than one that every document has.
RARITY_WEIGHT = 0.25
FOLLOWERS_PER_TASK = 512
# By so many shingles before it, a shared shingle is told from the first one that two texts share.
SHINGLES_BEFORE = 4
# Share by which bounds on sums of weights are loosened, for rounding.
ROUNDING = 1e-6


def _bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
    documents = 0
    for chunk in words.chunks(batches):
        _, hashes, _ = words.counted_shingles(words.find_words(chunk.column("text")))
        counts += np.bincount(_bucket_of(hashes), minlength=FREQUENCY_BUCKETS)
        documents += chunk.num_rows
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(counts[used], documents), pa.int64())],
        ["bucket", "n"],
    )


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency weight of every shingle bucket, over all documents.

    The result's size is fixed by ``FREQUENCY_BUCKETS``.  Buckets are shared by
    many rare shingles; their average load is taken off, so rare shingles keep
    nearly the full weight.
    """
    counted = (
        docs.select("text").mapInArrow(_count_shingles, "bucket int, n long")
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    buckets, n = counted.column("bucket").to_numpy(), counted.column("n").to_numpy()
    documents = int(n[buckets < 0].sum())
    counts = np.zeros(FREQUENCY_BUCKETS)
    counts[buckets[buckets >= 0]] = n[buckets >= 0]
    frequency = np.clip(counts - 2 * np.median(counts), 1, max(documents, 1))
    rarity = 1 - np.log(frequency) / np.log(max(documents, 2))
    return (1 + RARITY_WEIGHT * rarity).astype(np.float32)


def _gamma_quantiles(n: int) -> np.ndarray:
    """n evenly spaced quantiles of the Gamma(2, 1) distribution."""
    x = np.concatenate([np.geomspace(1e-6, 1e-2, 20_000), np.linspace(0.0101, 40, 400_000)])
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x)


_STEPS = _gamma_quantiles(1 << 16).astype(np.float32)
_LOG_LEVELS = np.log(_gamma_quantiles(1 << 16)).astype(np.float32)
_DRAWS = np.random.Generator(np.random.PCG64(5)).integers(
    1, np.iinfo(np.uint64).max, size=(BANDS * BAND_ROWS, 2), dtype=np.uint64
) | np.uint64(1)


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes of each row's weighted shingle set: (rows present, bands per row).

    Each draw gives every shingle a random step and level that depend on the
    shingle alone, and takes the smallest; the smallest value itself identifies
    the sampled shingle and its weight level.
    """
    firsts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else np.zeros(0, np.int64)
    bands = np.zeros((len(firsts), BANDS), np.uint64)
    if not len(firsts):
        return rows[firsts], bands.astype(np.int64)
    log_weights = np.log(weights).astype(np.float32)
    for k, (add, factor) in enumerate(_DRAWS):
        bits = (hashes + add) * factor
        bits ^= bits >> np.uint64(29)
        bits *= np.uint64(0xBF58476D1CE4E5B9)
        step = _STEPS[(bits >> np.uint64(48)).astype(np.uint16)]
        offset = ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        level = np.floor(log_weights / step + offset)
        value = _LOG_LEVELS[((bits >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.uint16)]
        value = value - step * (level - offset + np.float32(1))
        least = np.minimum.reduceat(value, firsts).view(np.uint32).astype(np.uint64)
        band = k // BAND_ROWS
        bands[:, band] = words.mixed(bands[:, band] + least + np.uint64(k + 1))
    return rows[firsts], bands.view(np.int64)


def _id() -> Column:
    """A document's id as a value that can be joined on and ordered, null ids last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id").alias("id")


def _sign(batches: Iterator[pa.RecordBatch], weight_of_bucket) -> Iterator[pa.RecordBatch]:
    for chunk in words.chunks(batches):
        rows, hashes, counts = words.counted_shingles(words.find_words(chunk.column("text")))
        present, bands = signatures(rows, hashes, counts * weight_of_bucket.value[_bucket_of(hashes)])
        sizes = np.zeros(chunk.num_rows + 1, np.int32)
        sizes[present + 1] = BANDS
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(bands.ravel()))
        yield pa.RecordBatch.from_arrays([chunk.column("id"), chunk.column("node"), lists], ["id", "node", "bands"])


def weighted_jaccard(left: pa.Array, right: pa.Array, weight_of_bucket: np.ndarray) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts (0 where both have no word)."""
    sides = [words.counted_shingles(words.find_words(side)) for side in (left, right)]
    keys = [(r.astype(np.uint64) << np.uint64(48)) | h for r, h, _ in sides]
    weights = [n * weight_of_bucket[_bucket_of(h)].astype(np.float64) for _, h, n in sides]
    totals = sum(np.bincount(r, w, minlength=len(left)) for (r, _, _), w in zip(sides, weights))
    _, at_left, at_right = np.intersect1d(keys[0], keys[1], assume_unique=True, return_indices=True)
    common = np.bincount(
        sides[0][0][at_left], np.minimum(weights[0][at_left], weights[1][at_right]), minlength=len(left)
    )
    return common / np.maximum(totals - common, 1e-12)


def _verify(batches: Iterator[pa.RecordBatch], weight_of_bucket, similarity: float) -> Iterator[pa.RecordBatch]:
    for chunk in words.chunks(batches):
        alike = weighted_jaccard(chunk.column("text"), chunk.column("other_text"), weight_of_bucket.value)
        compared = pa.RecordBatch.from_arrays(
            [chunk.column("node"), chunk.column("other"), pa.array(alike)], ["node", "other", "alike"])
        yield compared.filter(pa.array(alike >= similarity))


def _verified(pairs: DataFrame, texts: DataFrame, weight_of_bucket, similarity: float) -> DataFrame:
    """The pairs (node, other, size) whose texts are alike, as (node, other, alike).

    ``other`` may be shared by very many pairs.  Its text is repeated once for
    every few hundred of them, so that no task has to take them all.
    """
    spread = pairs.withColumn(
        "copies", F.pow(F.lit(2), F.ceil(F.log2(F.col("size") / FOLLOWERS_PER_TASK + 1))).cast("int")
    )
    others = (
        spread.select("other", "copies").distinct()
        .join(texts.select(F.col("node").alias("other"), F.col("text").alias("other_text")), "other")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )
    return (
        spread.withColumn("copy", F.pmod(F.hash("node"), F.col("copies")))
        .join(texts, "node").join(others, ["other", "copies", "copy"])
        .select("node", "other", "text", "other_text")
        .mapInArrow(lambda b: _verify(b, weight_of_bucket, similarity), "node binary, other binary, alike double")
    )


def connected(links: DataFrame) -> DataFrame:
    """(label, root): the smallest label that links (a, b) connect each label to.

    Every label's higher neighbours are moved to its smallest neighbour, then its
    lower ones, by turns, until each group of connected labels is a star around its
    smallest.  Long chains shorten by half or more each time.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = stored(links.where("a != b").select(low, high).distinct(), "links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        nearest = both.groupBy("low").agg(F.min("high").alias("near"))
        higher = (
            look_up(both.where("high > low"), nearest, ["low"], F.col("high"))
            .select(F.least("low", "near").alias("low"), "high").distinct()
        )
        smallest = higher.groupBy("high").agg(F.min("low").alias("root"))
        moved = higher.join(smallest, "high").select(
            F.inline(F.array(F.struct(F.col("root").alias("low"), "high"), F.struct(F.col("root").alias("low"), F.col("low").alias("high")))))
        before, edges = edges, stored(moved.where("low != high").distinct(), "links")
        sides = edges.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(-1)))
        if sides.groupBy("low", "high").agg(F.sum("side").alias("change")).where("change != 0").isEmpty():
            break
    return edges.select(F.col("high").alias("label"), F.col("low").alias("root"))


def linked_classes(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give all classes that links connect the smallest label among them.

    ``labels``: (node, label), one row per node; ``links``: (node, other).  Only
    classes with links take part in the search for what is connected.
    """
    between = look_up(
        links.select("node", "other"), labels.withColumnRenamed("label", "a"), ["node"], F.col("other"))
    between = look_up(
        between, labels.select(F.col("node").alias("other"), F.col("label").alias("b")), ["other"], F.col("node"))
    return stored(
        look_up(labels, connected(between), ["label"], F.col("node"), "left")
        .select("node", F.coalesce("root", "label").alias("label")), "labels")


def _with_nearest(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (node, other, size) of all texts compared with a central text and the text most alike to that one."""
    nearest = links.groupBy("other").agg(F.max(F.struct("alike", "node"))["node"].alias("nearest"))
    return (
        look_up(pairs, nearest, ["other"], F.col("node")).where("node != nearest")
        .groupBy("node", F.col("nearest").alias("other")).agg(F.max("size").alias("size"))
    )


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicates of every document: (doc_id, node, leader).

    ``node`` identifies the text (null for null text), ``leader`` is a struct of
    the class's smallest doc_id and that document's node.
    """
    spark = docs.sparkSession
    docs = docs.select(_id(), "text", F.unhex(F.md5("text")).alias("node"))
    weight_of_bucket = shared_array(spark, shingle_weights(docs))
    id_type = docs.schema["id"].dataType.simpleString()
    signed = stored(
        docs.mapInArrow(lambda b: _sign(b, weight_of_bucket), f"id {id_type}, node binary, bands array<long>"),
        "signatures",
    )
    nodes = stored(
        signed.where("node is not null").groupBy("node")
        .agg(F.min("id").alias("id"), F.max("bands").alias("bands")),
        "texts",
    )
    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    sizes = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(look_up(members, sizes, ["band", "key"], F.col("node")), "buckets")

    central = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    leaders = (
        members.join(central, "node").groupBy("band", "key")
        .agg(F.max(F.struct("centrality", "node"))["node"].alias("other"))
    )
    pairs = stored(
        look_up(members, leaders, ["band", "key"], F.col("node")).where("node != other")
        .groupBy("node", "other").agg(F.max("size").alias("size")),
        "pairs",
    )
    labels = nodes.select("node", F.struct("id", "node").alias("label"))
    if not pairs.isEmpty():
        in_buckets = members.select("node").distinct().join(nodes.select("node", "id"), "node")
        texts = stored(
            docs.join(in_buckets, ["node", "id"]).groupBy("node").agg(F.first("text").alias("text")),
            "candidate-texts",
        )
        links = stored(_verified(pairs, texts, weight_of_bucket, similarity), "links")
        nearer = stored(_with_nearest(pairs, links), "pairs")
        links = links.unionByName(stored(_verified(nearer, texts, weight_of_bucket, similarity), "links"))
        grouped = linked_classes(in_buckets.select("node", F.struct("id", "node").alias("label")), links)
        pairs = stored(_possible_pairs(members, grouped, texts, weight_of_bucket, similarity), "pairs")
        grouped = linked_classes(grouped, stored(_verified(pairs, texts, weight_of_bucket, similarity), "links"))
        labels = labels.join(grouped.withColumnRenamed("label", "linked"), "node", "left").select(
            "node", F.coalesce("linked", "label").alias("label"))
    known = signed.select("id", "node")
    return look_up(known, labels, ["node"], F.col("id"), "left").withColumn(
        "leader", F.coalesce("label", F.struct("id", "node"))).select(
        "id.doc_id", "node", F.struct("leader.id.doc_id", "leader.node").alias("leader"))


def _rarest_shingles(batches: Iterator[pa.RecordBatch], weight_of_bucket, rarity, similarity: float) -> Iterator[pa.RecordBatch]:
    """Each text's shingles, rarest first, while those from there on can still make another text alike.

    ``rest`` is the weight of the shingle and all that follow it, ``total`` that of the text,
    ``before`` the few shingles in front of it.
    """
    for chunk in words.chunks(batches):
        rows, hashes, counts = words.counted_shingles(words.find_words(chunk.column("text")))
        buckets = _bucket_of(hashes)
        order = np.lexsort((hashes, -rarity.value[buckets], rows))
        rows, hashes = rows[order].astype(np.int64), hashes[order]
        weights = (counts * weight_of_bucket.value[buckets].astype(np.float64))[order]
        totals = np.bincount(rows, weights, minlength=chunk.num_rows)
        rest = np.cumsum(totals)[rows] - np.cumsum(weights) + weights
        kept = np.flatnonzero(rest >= (similarity - ROUNDING) * totals[rows])
        at = pa.array(rows[kept])
        back = kept[:, None] - np.arange(1, SHINGLES_BEFORE + 1)
        own = (back >= 0) & (rows[back] == rows[kept][:, None])
        before = pa.array(hashes[back].astype(np.int64).ravel(), mask=~own.ravel())
        ends = pa.array(np.arange(len(kept) + 1, dtype=np.int32) * SHINGLES_BEFORE)
        yield pa.RecordBatch.from_arrays(
            [chunk.column("node").take(at), chunk.column("class").take(at), pa.array(hashes[kept].astype(np.int64)),
             pa.array(rest[kept]), pa.array(totals[rows[kept]]), pa.ListArray.from_arrays(ends, before)],
            ["node", "class", "shingle", "rest", "total", "before"])


def _possible_pairs(members: DataFrame, grouped: DataFrame, texts: DataFrame, weight_of_bucket, similarity: float) -> DataFrame:
    """All pairs (node, other, size) of different classes that can be alike, of texts whose buckets hold several classes.

    At the rarest shingle that two texts share, neither can have more in common with
    the other than its weight from there on.  Two texts that share a shingle just before
    another one have met there already.  One text of each pair is outside the largest
    class that has the shingle, so a large class is never paired with itself.
    """
    labelled = members.join(grouped.select("node", F.xxhash64("label").alias("class")), "node")
    several = labelled.groupBy("band", "key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b")
    left = look_up(labelled, several.select("band", "key"), ["band", "key"], F.col("node")).select("node", "class").distinct()
    left = stored(left.join(texts, "node"), "texts-left")
    rarity = shared_array(texts.sparkSession, shingle_weights(left))
    rarest = stored(
        left.select("node", "class", "text").mapInArrow(
            lambda b: _rarest_shingles(b, weight_of_bucket, rarity, similarity),
            "node binary, class long, shingle long, rest double, total double, before array<long>"),
        "rarest-shingles")
    shared = (
        rarest.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
        .agg(F.max_by("class", "n").alias("largest"), F.sum("n").alias("size"), F.count("*").alias("classes"))
        .where("classes > 1").drop("classes")
    )
    rarest = stored(
        look_up(rarest, shared, ["shingle"], F.col("node"))
        .withColumn("copies", F.ceil(F.col("size") / FOLLOWERS_PER_TASK).cast("int")),
        "shared-shingles")
    others = rarest.where("class != largest").select(
        "shingle", F.col("node").alias("other"), F.col("class").alias("other_class"), F.col("rest").alias("other_rest"),
        F.col("total").alias("other_total"), F.col("before").alias("other_before"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    least_common = (similarity / (1 + similarity) - ROUNDING) * (F.col("total") + F.col("other_total"))
    return (
        rarest.withColumn("copy", F.pmod(F.hash("node"), F.col("copies"))).join(others, ["shingle", "copy"])
        .where("class != other_class and (class = largest or node < other)")
        .where(F.least("rest", "other_rest") >= least_common)
        .where(~F.coalesce(F.arrays_overlap("before", "other_before"), F.lit(False)))
        .groupBy("node", "other").agg(F.max("size").alias("size"))
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates: of each class, its smallest doc_id stays."""
    packed = docs.select(_id(), F.unhex(F.md5("text")).alias("node"), F.struct("*").alias("row"))
    leaders = (
        duplicate_classes(docs, similarity).where("node is not null").select("leader.doc_id", "leader.node")
        .select(_id(), "node").distinct()
    )
    kept = packed.join(leaders, ["id", "node"]).groupBy("id", "node").agg(F.first("row").alias("row"))
    return kept.select("row.*").unionByName(docs.where("text is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id of its class of near-duplicates."""
    classes = duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", F.col("leader.doc_id").alias("class_id"))
