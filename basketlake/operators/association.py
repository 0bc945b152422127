"""Association analysis over receipt item sets.

A receipt's item set is its distinct non-NULL products (repeated scans and
copied rows change nothing). ``N`` is the number of receipts with a non-empty
item set. Pair measures come from a self-join of the distinct (receipt,
product) rows; sets of any size come from MLlib's FP-Growth, which mines all
frequent sets without enumerating candidate subsets of every receipt.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.recommend import BASKET, PRODUCT, TARGET, co_purchase_from_counts


def receipt_items(lines: DataFrame, basket: str = BASKET, product: str = PRODUCT) -> DataFrame:
    """Distinct ``(sale_id, product_id)`` rows of receipts with both ids known."""
    return (
        lines.where(F.col(basket).isNotNull() & F.col(product).isNotNull())
        .select(F.col(basket).alias(BASKET), F.col(product).alias(PRODUCT))
        .distinct()
    )


def receipt_count(items: DataFrame) -> int:
    """``N``: receipts with a non-empty item set (one scalar brought to the driver)."""
    return items.select(BASKET).distinct().count()


def pair_measures(items: DataFrame, n_receipts: int, min_receipts: int = 5) -> DataFrame:
    """Support, confidence and lift of every ordered pair on at least ``min_receipts`` receipts."""
    per_product = items.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("_r"))
    pairs = (
        co_purchase_from_counts(items.withColumn("n", F.lit(1)), BASKET, PRODUCT)
        .withColumnRenamed("score", "receipts")
        .where(F.col("receipts") >= min_receipts)
    )
    ra = per_product.select(PRODUCT, F.col("_r").alias("_ra"))
    rt = per_product.select(F.col(PRODUCT).alias(TARGET), F.col("_r").alias("_rt"))
    n = F.lit(float(n_receipts))
    confidence = F.col("receipts") / F.col("_ra")
    return (
        pairs.join(ra, PRODUCT)
        .join(rt, TARGET)
        .select(
            PRODUCT,
            TARGET,
            "receipts",
            (F.col("receipts") / n).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("_rt") / n)).alias("lift"),
        )
    )


def support_threshold(n_receipts: int, min_support: float, floor: int = 5) -> int:
    """Receipt count a set needs: the greater of ``floor`` and ``ceil(min_support * N)``."""
    return max(floor, math.ceil(min_support * n_receipts))


def _fp_growth(items: DataFrame, n_receipts: int, threshold: int, min_confidence: float = 0.0):
    baskets = items.groupBy(BASKET).agg(F.collect_set(PRODUCT).alias("items"))
    # FP-Growth keeps sets with count >= ceil(minSupport * N); half a receipt
    # below the threshold makes that ceiling exactly the threshold.
    model = FPGrowth(
        itemsCol="items",
        minSupport=(threshold - 0.5) / n_receipts,
        minConfidence=min_confidence,
    ).fit(baskets)
    return model


def frequent_itemsets(items: DataFrame, n_receipts: int, threshold: int) -> DataFrame:
    """Every product set on at least ``threshold`` receipts: ``items`` (ascending), ``size``, ``receipts``."""
    if n_receipts == 0:
        return items.sparkSession.createDataFrame([], "items array<bigint>, size int, receipts bigint")
    sets = _fp_growth(items, n_receipts, threshold).freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("receipts"),
    )


def association_rules(
    items: DataFrame, n_receipts: int, threshold: int, min_confidence: float = 0.3
) -> DataFrame:
    """Rules ``antecedent -> consequent`` from the frequent sets, with confidence and lift."""
    if n_receipts == 0:
        return items.sparkSession.createDataFrame(
            [], "antecedent array<bigint>, consequent bigint, receipts bigint, confidence double, lift double"
        )
    model = _fp_growth(items, n_receipts, threshold, min_confidence)
    sets = model.freqItemsets.select(F.array_sort("items").alias("_set"), F.col("freq").alias("_freq"))
    singles = model.freqItemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("_cfreq")
    )
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent")
    )
    with_union = rules.withColumn("_set", F.array_sort(F.concat("antecedent", F.array("consequent"))))
    antecedents = sets.select(F.col("_set").alias("antecedent"), F.col("_freq").alias("_afreq"))
    n = F.lit(float(n_receipts))
    confidence = F.col("_freq") / F.col("_afreq")
    return (
        with_union.join(sets, "_set")
        .join(antecedents, "antecedent")
        .join(singles, "consequent")
        .where(confidence >= min_confidence)
        .select(
            "antecedent",
            F.col("consequent").cast("long").alias("consequent"),
            F.col("_freq").cast("long").alias("receipts"),
            confidence.alias("confidence"),
            (confidence / (F.col("_cfreq") / n)).alias("lift"),
        )
    )
