"""How far the sources of each language differ from each other, and from their language.

A group is a language and a source.  Within it every term has a probability, smoothed so
that terms it lacks keep a small one; the divergence of a group from another is the sum
over all terms of their squared difference, divided by the other's probability.
Probabilities are whole billionths, so all results are exact.

Every group is compared with all others of its language, and all of their terms count.
The work is a cube: blocks of groups by blocks of groups by blocks of terms.  A task owns
some cells.  The counts of a group in a block of terms are sent to each cell that needs
them, the cell sums up over its own terms, and the sums are added along the terms.
Terms that a cell's groups all lack are not sent: their share is the same for each, so
it is added at the end.

Odd input: null language, source or text counts as empty; repeated rows count as often
as they come; a group without terms still has its divergences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.frames import look_up, stored
from blotter.session import read_table

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
GROUPS_PER_BLOCK = 32
TERMS_PER_BLOCK = 8_192
# A task's table of terms is handed on when it holds this many.
TERMS_HELD = 400_000

# Terms are runs of ASCII letters and of all bytes beyond ASCII; A to Z are lower-cased.
_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(group: tuple, occurrences: Counter, documents: Counter) -> pa.RecordBatch:
        # A row without a term tells that the group occurs.
        terms = [None, *occurrences]
        columns = [pa.array([part] * len(terms), pa.string()) for part in group]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *occurrences.values()], pa.int64()),
             pa.array([0, *map(documents.__getitem__, occurrences)], pa.int64())],
            ["lang", "source", "term", "n", "documents"])

    held: dict[tuple, tuple[Counter, Counter]] = {}
    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            occurrences, documents = held.setdefault((lang or "", source or ""), (Counter(), Counter()))
            size -= len(occurrences)
            found = (text or "").encode().translate(_TERM_BYTES).split()
            occurrences.update(found)
            documents.update(set(found))
            size += len(occurrences)
            if size > TERMS_HELD:
                yield from (rows(group, *counts) for group, counts in held.items())
                held, size = {}, 0
    yield from (rows(group, *counts) for group, counts in held.items())


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n, lang_n): occurrences in the group and the language, of terms in enough documents of it.

    Each group has one row more, whose term is null.  Rows are dealt out once, by
    language and term, for the counts of groups and languages alike.
    """
    schema = "lang string, source string, term string, n long, documents long"
    counted = docs.select(*(F.col(c).cast("string") for c in ("lang", "source", "text"))).mapInArrow(_count_terms, schema)
    # Rows are sorted by term first: most comparisons end at its first letters.
    same_term = Window.partitionBy("term", "lang")
    return (
        counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .select("lang", "source", "term", "n", F.sum("n").over(same_term).alias("lang_n"), F.sum("documents").over(same_term).alias("held_by"))
        .where((F.col("held_by") >= min_documents) | F.col("term").isNull()).drop("held_by")
    )


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def probability(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / total), by long division in steps that a long can hold."""
    whole, rest = F.lit(0).cast("long"), count + 1
    for _ in range(3):
        rest = rest * 1_000
        whole, rest = whole * 1_000 + _whole(rest, total), rest % total
    return whole + 1


def probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1_000
        whole, rest = whole * 1_000 + rest // totals, rest % totals
    return whole + 1


def _compared(cell: pa.Table) -> pa.Table:
    """The partial divergences between all groups of a cell, over the terms that any of them has."""
    source = cell.column("source").combine_chunks().dictionary_encode()
    group = source.indices.to_numpy()
    _, one_row = np.unique(group, return_index=True)
    block, total = (cell.column(name).to_numpy()[one_row] for name in ("block", "total"))
    lacking = probabilities(np.zeros_like(total), total)

    term = cell.column("term").combine_chunks().dictionary_encode()
    n_terms = len(term.dictionary)
    p = np.repeat(lacking[:, None], n_terms, 1)
    has_term = np.flatnonzero(term.indices.is_valid())
    at = term.indices.take(pa.array(has_term)).to_numpy()
    p[group[has_term], at] = probabilities(cell.column("n").to_numpy()[has_term], total[group[has_term]])

    within = cell.column("low")[0].as_py() == cell.column("high")[0].as_py()
    own, other, value = [], [], []
    for g in range(len(total)):
        # Within one block each group meets all others, between two blocks those of the other block.
        met = np.flatnonzero(np.arange(len(total)) != g if within else block != block[g])
        own.append(met)
        other.append(np.full(len(met), g))
        value.append(((p[met] - p[g]) ** 2 // p[g]).sum(1))
    own, other = np.concatenate(own), np.concatenate(other)
    constant = {name: cell.column(name).take(pa.array(np.zeros(len(own), np.int64))) for name in ("lang", "kept_terms")}
    return pa.table({
        "lang": constant["lang"], "source": source.dictionary.take(pa.array(own)), "item": source.dictionary.take(pa.array(other)),
        "value": np.concatenate(value).astype(np.int64), "terms": np.full(len(own), n_terms), "kept_terms": constant["kept_terms"],
        "lacking": lacking[own], "item_lacking": lacking[other]})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergence_of_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
    groups_per_block: int = GROUPS_PER_BLOCK, terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """(lang, source, part, item, value, rank), ranked within each group and part, highest value first.

    Part ``pair``: the divergence from every other source of the language.  Part ``term``:
    the ``top_terms`` terms that add most to the divergence from the language, of those
    that the source uses more.  Terms count that ``min_documents`` of the language hold.
    """
    counts = stored(kept_terms(docs, min_documents), "kept-terms")
    known = counts.where("term is not null")
    languages = known.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("kept_terms"), F.sum("n").alias("lang_n"))
    sizes = known.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = counts.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
    per_language = Window.partitionBy("lang")
    kept, n_groups = F.coalesce("kept_terms", F.lit(0)), F.count("*").over(per_language)
    groups = stored(groups.select(
        "lang", "source", kept.alias("kept_terms"),
        # Without any kept term every total would be 0; all divergences are 0 then.
        F.greatest(F.coalesce("n", F.lit(0)) + kept, F.lit(1)).alias("total"),
        (F.col("lang_n") + kept).alias("lang_total"),
        F.ceil(n_groups / groups_per_block).alias("blocks"),
        F.greatest(F.ceil(kept / terms_per_block), F.lit(1)).alias("slices"),
    ).withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks"))), "groups")

    rows = look_up(known, groups, ["lang", "source"], F.col("term"))
    slices = rows.withColumn("slice", F.pmod(F.xxhash64("term"), F.col("slices")))
    # Each group is present in all of its cells, be it without a term.
    present = groups.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    sent = slices.unionByName(present, allowMissingColumns=True).withColumn(
        "facing", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = sent.select(
        "lang", F.least("block", "facing").alias("low"), F.greatest("block", "facing").alias("high"), "slice",
        "block", "source", "term", F.coalesce("n", F.lit(0)).alias("n"), "total", "kept_terms")
    partial = cells.groupBy("lang", "low", "high", "slice").applyInArrow(
        _compared, "lang string, source string, item string, value long, terms long, kept_terms long, lacking long, item_lacking long")
    difference = F.col("lacking") - F.col("item_lacking")
    pairs = (
        partial.groupBy("lang", "source", "item", "kept_terms", "lacking", "item_lacking")
        .agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
        .withColumn("value", F.col("value") + (F.col("kept_terms") - F.col("terms")) * _whole(difference * difference, F.col("item_lacking")))
    )

    p, q = probability(F.col("n"), F.col("total")), probability(F.col("lang_n"), F.col("lang_total"))
    above = rows.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = above.withColumn("value", _whole((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")))
    return _ranked(pairs, "pair").unionByName(_ranked(terms, "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All divergences between the sources of the documents, and the terms that set each source apart."""
    return divergence_of_sources(read_table(spark, data_dir, "documents"))
