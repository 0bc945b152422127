"""Jobs over a folder of tables, one per operator of this package: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import archive, contamination, extraction, lines, mixture, neighbours, personal, quality, simhash, substrings
from basketlake.session import read_table, scratch_dir


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``pages`` to WARC files and list the records read back from them.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``
    with the size and SHA-256 of the full payload also for revisit records. Byte
    ranges without a valid record are logged.
    """
    folder, listing = scratch_dir(spark, "warc"), scratch_dir(spark, "warc-records")
    archive.write_archive(read_table(spark, tables_dir, "pages"), folder)
    archive.read_archive(spark, folder, payloads=False).drop("payload", "url").write.mode("overwrite").parquet(listing)
    records = spark.read.parquet(listing)
    gaps, lost = records.where("problem IS NOT NULL").agg(F.count("*"), F.sum("length")).first()
    if gaps:
        logging.getLogger(__name__).warning("%d damaged places with %d bytes in %s, listed in %s", gaps, lost, folder, listing)
    return archive.restore_revisits(records.where("problem IS NULL")).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document also has; per document the counts and the SHA-256 of what stays."""
    kept = lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a 5:2:1 mix of all sources takes from each document."""
    mixed = mixture.mix_sources(read_table(spark, tables_dir, "documents"), weights=(5.0, 2.0, 1.0), max_copies=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The text model for documents that are well written and not toxic."""
    return quality.fit_quality(docs, labels, good=(F.col("quality") == 1) & (F.col("toxic") == 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is well written and not toxic, and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).withColumn("keep", F.col("quality") >= 0.5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of every hundredth one, by exact search."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10, relax=1.0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, word for word or edited."""
    return contamination.benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extraction.extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all bytes in 400-byte strings that start twice; per document the counts and the SHA-256 of what stays."""
    kept = substrings.remove_repeated_strings(read_table(spark, tables_dir, "documents"), length=400)
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where ``documents`` hold personal data.

    The counts and ``base_sha256`` cover what strict patterns find, ``spans`` also what the classifier adds.
    """
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents"))
    strict = F.filter("personal", lambda span: span["strict"])

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans")
    )
