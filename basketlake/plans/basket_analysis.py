"""Basket analysis jobs: association measures, frequent sets, similar products,
product clusters, and fast approximate summaries for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.amounts import net_amount
from basketlake.operators import association
from basketlake.operators import recommend as rec
from basketlake.operators.graph import connected_components
from basketlake.operators.similarity import minhash_signatures, similar_pairs
from basketlake.plans.masterdata import current_lines
from basketlake.session import checkpoint_root, read_table

MIN_PAIR_RECEIPTS = 5
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.3
MIN_EDGE_SCORE = 10


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = association.receipt_items(read_table(spark, tables_dir, "receipt_lines"))
    checkpoint_root(spark)
    return items.checkpoint()


def pair_association_measures(spark: SparkSession, tables_dir: str, min_receipts: int = MIN_PAIR_RECEIPTS) -> DataFrame:
    """Support, confidence and lift of every frequent ordered product pair."""
    items = _items(spark, tables_dir)
    return association.pair_measures(items, association.receipt_count(items), min_receipts)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """All product sets on at least max(5, ceil(min_support * N)) receipts."""
    items = _items(spark, tables_dir)
    n = association.receipt_count(items)
    return association.frequent_itemsets(items, n, association.support_threshold(n, min_support))


def association_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Rules from the frequent sets with confidence at least ``min_confidence``."""
    items = _items(spark, tables_dir)
    n = association.receipt_count(items)
    return association.association_rules(
        items, n, association.support_threshold(n, min_support), min_confidence
    )


def similar_products(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Product pairs whose receipt sets have estimated Jaccard similarity >= ``threshold``."""
    signatures = minhash_signatures(_items(spark, tables_dir)).checkpoint()
    return similar_pairs(signatures, threshold=threshold)


def product_components(spark: SparkSession, tables_dir: str, min_score: int = MIN_EDGE_SCORE) -> DataFrame:
    """Connected clusters of the co-purchase graph with edges of score >= ``min_score``."""
    scores = rec.co_purchase_counts(read_table(spark, tables_dir, "receipt_lines"))
    edges = scores.where(
        (F.col("score") >= min_score) & (F.col(rec.PRODUCT) < F.col(rec.TARGET))
    ).select(F.col(rec.PRODUCT).alias("src"), F.col(rec.TARGET).alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias(rec.PRODUCT), F.col("component").alias("component_id"), "size"
    )


def approx_distinct_buyers(spark: SparkSession, tables_dir: str, log_size: int = 13) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per product.

    Sketches are merged map-side and grow with their product's buyers, up to
    ``2 ** log_size`` bytes; the standard error is then about 1 %.
    """
    lines = read_table(spark, tables_dir, "receipt_lines").where(F.col("product_id").isNotNull())
    return lines.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).alias("buyers_estimate")
    )


def approx_receipt_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of receipt value per store (rank error 1/accuracy)."""
    receipts = (
        current_lines(read_table(spark, tables_dir, "receipt_lines"))
        .where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.max("store_id").alias("store_id"), F.sum(net_amount()).alias("value"))
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return receipts.groupBy("store_id").agg(F.count(F.lit(1)).alias("receipts"), q.alias("_q")).select(
        "store_id", "receipts",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_sellers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most sold products with their line counts, in one aggregation pass.

    Counts are combined map-side per task (memory bounded by the products a
    task sees) and only the top ``k`` per task reach the final ordering, so the
    estimates are the exact counts and the report costs one scan.
    """
    lines = read_table(spark, tables_dir, "receipt_lines").where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return counts.orderBy(F.col("lines_estimate").desc(), F.col("product_id").asc()).limit(k)
