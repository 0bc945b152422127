"""From raw documents to a training mix: filter, deduplicate, decontaminate, and weigh the sources.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last one adds how often to take each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import contamination, lines, mixture, quality, queries, simhash
from basketlake.session import read_table, scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for badly written or toxic."""
    model = queries.quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.drop_bad_documents(docs, model).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every line of ten characters or more only in the first document that has it."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_representatives(docs, words=3, radius=2).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or most of one."""
    return contamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents of a 5:2:1 mix of all sources; ``copies`` says how often each is taken."""
    mixed = mixture.mix_sources(docs, weights=(5.0, 2.0, 1.0), max_copies=3)
    return mixed.where("copies > 0").select(*COLUMNS, "copies")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared scratch folder for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        folder = scratch_dir(spark, "corpus-stage")
        stage(spark, docs, tables_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
