"""Sales reports over the current receipt lines.

Unless stated otherwise a report reads the *current* lines: per ``line_id``
the row with the greatest ``loaded_at``, so double-landed copies collapse and
re-sent corrections replace the older version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.amounts import gross_amount, hours_between, net_amount, utc_date
from basketlake.functions.text import normalised_label
from basketlake.operators.ranking import top_k_per_group, value_ranks
from basketlake.plans.masterdata import current_lines
from basketlake.session import checkpoint_root, read_table

LATE_AFTER_HOURS = 48


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_lines(read_table(spark, tables_dir, "receipt_lines"))


def summarise_receipts(lines: DataFrame) -> DataFrame:
    """One row per receipt: lines, distinct products, units and money."""
    return (
        lines.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("store_id").alias("store_id"),
            F.min("sold_at").alias("sold_at"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("product_id").alias("products"),
            F.sum("quantity").alias("units"),
            F.sum(gross_amount()).alias("gross"),
            F.sum("discount").alias("discount"),
            F.sum(net_amount()).alias("net"),
        )
    )


def receipt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every receipt for basket analysis."""
    return summarise_receipts(_current(spark, tables_dir))


def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, lines, customers and net revenue per store and UTC day."""
    lines = _current(spark, tables_dir)
    return lines.groupBy("store_id", utc_date("sold_at").alias("day")).agg(
        F.countDistinct("sale_id").alias("receipts"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum(net_amount()).alias("net"),
    )


def shopper_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, breadth, spend and activity span of every loyalty customer."""
    lines = _current(spark, tables_dir)
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("sale_id").alias("receipts"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("product_id").alias("products"),
            F.countDistinct("store_id").alias("stores"),
            F.sum(net_amount()).alias("net"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: lines, lines arriving over 48 hours late, worst delay, time span."""
    lines = read_table(spark, tables_dir, "receipt_lines")
    delay = hours_between("sold_at", "loaded_at")
    late_micros = LATE_AFTER_HOURS * 3_600_000_000
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(
            F.when(F.unix_micros("loaded_at") - F.unix_micros("sold_at") > late_micros, 1)
        ).alias("late_lines"),
        F.max(delay).alias("max_delay_hours"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
        F.max("loaded_at").alias("loaded_at"),
    )


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per receipt size and the ordered line pairs each size contributes."""
    sizes = (
        _current(spark, tables_dir)
        .where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    return sizes.groupBy("size").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum(F.col("size") * (F.col("size") - 1)).cast("long").alias("pairs"),
    )


def top_sellers_by_store(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most sold products of every store (all rows count)."""
    lines = read_table(spark, tables_dir, "receipt_lines")
    counts = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    ranked = top_k_per_group(
        counts, ["store_id"], [F.col("lines").desc(), F.col("product_id").asc()], k
    )
    return ranked.select("store_id", F.col("rank").cast("int").alias("rank"), "product_id", "lines")


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: buyers, buyers who bought it again on another receipt, and the rate."""
    lines = _current(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("sale_id").isNotNull() & F.col("product_id").isNotNull()
    )
    per_buyer = lines.groupBy("product_id", "customer_id").agg(
        F.countDistinct("sale_id").alias("_receipts")
    )
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_receipts") >= 2, 1)).alias("repeat_buyers"),
    ).withColumn("rate", F.col("repeat_buyers") / F.col("buyers"))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, receipts and net revenue per normalised sales channel."""
    lines = _current(spark, tables_dir)
    return lines.groupBy(normalised_label("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("sale_id").alias("receipts"),
        F.sum(net_amount()).alias("net"),
    )


def _score(rank: str, total: str):
    return (F.floor(F.lit(5) * (F.col(rank) - 1) / F.col(total)) + 1).cast("int")


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 of every loyalty customer.

    Each score comes from the customer's competition rank among all
    customers; ranks are computed with range-partitioned prefix sums, never
    by moving all customers into one task.
    """
    lines = _current(spark, tables_dir).where(F.col("customer_id").isNotNull())
    base = lines.groupBy("customer_id").agg(
        F.max("sold_at").alias("last_sold_at"),
        F.countDistinct("sale_id").alias("receipts"),
        F.sum(net_amount()).alias("net"),
    )
    # One row per customer, ranked three times: materialise it once.
    checkpoint_root(spark)
    base = base.checkpoint()
    recency = value_ranks(base, "last_sold_at", "_r", total_out="_n")
    frequency = value_ranks(base, "receipts", "_f")
    monetary = value_ranks(base, "net", "_m")
    ranked = base.join(recency, "last_sold_at").join(frequency, "receipts").join(monetary, "net")
    return ranked.select(
        "customer_id",
        "last_sold_at",
        "receipts",
        "net",
        _score("_r", "_n").alias("r_score"),
        _score("_f", "_n").alias("f_score"),
        _score("_m", "_n").alias("m_score"),
    )
