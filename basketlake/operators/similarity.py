"""Approximate Jaccard similarity of products' receipt sets with MinHash.

Each product's signature is ``H`` minima, one per hash function, of the
hashed ids of the receipts it is on. The minima are plain ``min``
aggregations grouped by product, so they combine map-side and never collect a
product's receipts anywhere (the most sold product is on a tenth of all
receipts). Locality-sensitive banding groups signatures into ``bands`` of
``rows`` values; products agreeing on a whole band become candidate pairs,
and the share of equal signature values estimates their Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.recommend import BASKET, PRODUCT


def minhash_signatures(items: DataFrame, hashes: int = 256, min_receipts: int = 5) -> DataFrame:
    """``(product_id, receipts, sig_0..sig_{H-1})`` for products on ``min_receipts``+ receipts."""
    sigs = [F.min(F.xxhash64(F.col(BASKET), F.lit(h))).alias(f"sig_{h}") for h in range(hashes)]
    return (
        items.groupBy(PRODUCT)
        .agg(F.count(F.lit(1)).alias("receipts"), *sigs)
        .where(F.col("receipts") >= min_receipts)
    )


def similar_pairs(
    signatures: DataFrame,
    hashes: int = 256,
    bands: int = 64,
    threshold: float = 0.5,
) -> DataFrame:
    """Unordered pairs ``(product_id, other_product_id, similarity)`` estimated at ``threshold``+."""
    rows = hashes // bands
    keyed = signatures.select(
        PRODUCT,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.xxhash64(*[F.col(f"sig_{b * rows + i}") for i in range(rows)]).alias("key"),
                    )
                    for b in range(bands)
                ]
            )
        ).alias("_bucket"),
    ).select(PRODUCT, "_bucket.band", "_bucket.key")
    a, t = keyed.alias("a"), keyed.alias("t")
    candidates = (
        a.join(t, (F.col("a.band") == F.col("t.band")) & (F.col("a.key") == F.col("t.key")))
        .where(F.col(f"a.{PRODUCT}") < F.col(f"t.{PRODUCT}"))
        .select(F.col(f"a.{PRODUCT}").alias(PRODUCT), F.col(f"t.{PRODUCT}").alias("other_product_id"))
        .distinct()
    )
    left = signatures.select(PRODUCT, F.array(*[F.col(f"sig_{h}") for h in range(hashes)]).alias("_sa"))
    right = signatures.select(
        F.col(PRODUCT).alias("other_product_id"),
        F.array(*[F.col(f"sig_{h}") for h in range(hashes)]).alias("_st"),
    )
    equal = F.aggregate(
        F.zip_with("_sa", "_st", lambda x, y: F.when(x == y, 1).otherwise(0)),
        F.lit(0),
        lambda acc, v: acc + v,
    )
    return (
        candidates.join(left, PRODUCT)
        .join(right, "other_product_id")
        .select(PRODUCT, "other_product_id", (equal / F.lit(float(hashes))).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
