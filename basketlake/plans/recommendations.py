"""Recommendation jobs over the ``receipt_lines`` table.

Every row of ``receipt_lines`` counts here, repeated rows too: the lists are
defined on the lines exactly as landed. Jobs that compute "all ids" do so in a
single plan; the single-id jobs are the same plan restricted to one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import recommend as rec
from basketlake.operators.walks import rarely_combined, walk_recommendations
from basketlake.session import read_table

# The chain's reusable carrier bag: the most sold product, on about a tenth of
# all lines, so it is the hardest anchor to serve.
CARRIER_BAG = 100000
# The staff loyalty card: the shopper with the longest purchase history.
STAFF_CARD = 1000000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_lines")


def basket_pairs(spark: SparkSession, tables_dir: str, anchor: int = CARRIER_BAG) -> DataFrame:
    """Every line pair on one receipt whose first line is ``anchor``."""
    return rec.basket_pairs(_lines(spark, tables_dir), anchor)


def co_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cross-sell score table over every ordered product pair."""
    return rec.co_purchase_counts(_lines(spark, tables_dir))


def purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products of every customer with counts and first/last sale."""
    return rec.purchase_history(_lines(spark, tables_dir))


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, receipts and customers per product."""
    return rec.product_popularity(_lines(spark, tables_dir))


def unpurchased_products(spark: SparkSession, tables_dir: str, customer_id: int = STAFF_CARD) -> DataFrame:
    """Up-sell candidates of one customer before ranking."""
    return rec.unpurchased_products(_lines(spark, tables_dir), customer_id)


def cross_sell_ranked(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` cross-sell targets with score and rank for every product."""
    return rec.cross_sell(_lines(spark, tables_dir), k=k)


def up_sell_ranked(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` unbought best sellers with score and rank for every customer."""
    return rec.up_sell(_lines(spark, tables_dir), k=k)


def up_sell_cold_start(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The overall ``k`` best sellers, for shoppers without history."""
    return rec.cold_start(_lines(spark, tables_dir), k)


def up_sell_keep_null_product(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up-sell lists where lines without a product compete for a slot and then drop out."""
    ranked = rec.up_sell(_lines(spark, tables_dir), k=k, keep_null_product=True)
    return rec.to_lists(ranked, rec.CUSTOMER)


def cross_sell_by_receipts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Cross-sell scored by shared receipts, immune to repeated scans and copies."""
    return rec.cross_sell_by_receipts(_lines(spark, tables_dir), k=k)


def cross_sell_one(spark: SparkSession, tables_dir: str, product_id: int = CARRIER_BAG, k: int = 5) -> DataFrame:
    """Top ``k`` cross-sell targets of one product."""
    return rec.cross_sell(_lines(spark, tables_dir), products=product_id, k=k)


def up_sell_one(spark: SparkSession, tables_dir: str, customer_id: int = STAFF_CARD, k: int = 5) -> DataFrame:
    """Top ``k`` unbought best sellers of one customer; unknown ids get the overall top."""
    return rec.up_sell(_lines(spark, tables_dir), customers=customer_id, k=k)


def cross_sell_batch(lines: DataFrame, product_ids, k: int = 5) -> DataFrame:
    """Cross-sell for a list of products in one job (repeats collapse)."""
    return rec.cross_sell(lines, products=product_ids, k=k)


def up_sell_batch(lines: DataFrame, customer_ids, k: int = 5) -> DataFrame:
    """Up-sell for a list of customers in one job (repeats collapse)."""
    return rec.up_sell(lines, customers=customer_ids, k=k)


def cross_sell_lists(lines: DataFrame, k: int = 5) -> DataFrame:
    """Gold shape: ``(product_id, recommended_product_ids)`` in rank order."""
    return rec.to_lists(rec.cross_sell(lines, k=k), rec.PRODUCT)


def up_sell_lists(lines: DataFrame, k: int = 5) -> DataFrame:
    """Gold shape: ``(customer_id, recommended_product_ids)`` in rank order."""
    return rec.to_lists(rec.up_sell(lines, k=k), rec.CUSTOMER)


def long_tail_cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for every rarely sold one, through the wider purchases of the people who bought it."""
    lines = _lines(spark, tables_dir)
    return walk_recommendations(lines, rarely_combined(lines))
