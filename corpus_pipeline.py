"""From raw documents to a training mix: each stage works on what the one before it kept.

``STAGES`` lists the stages by name.  Each takes the session, its documents and the
folder of tables, and returns documents; ``run`` applies them one after the other.
The last stage adds each document's place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontamination, language, mixing, near_duplicates, pseudonyms
from blotter.llm.frames import stored
from blotter.session import read_table


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the classifier rejects."""
    return language.keep_recognised(docs, language.fit(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.keep_clean(docs, read_table(spark, data_dir, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return pseudonyms.with_pseudonyms(docs, pseudonyms.session_key(spark))


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources by weight."""
    return mixing.in_mixed_order(docs)


STAGES = [
    ("language", recognised_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("personal data", with_pseudonyms),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
