"""What customers do over time: shopping trips, later purchases, and prices on the day of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.operators import recommend as rec
from basketlake.operators.versions import latest_versions
from basketlake.plans.masterdata import current_lines
from basketlake.session import checkpoint_root, read_table

#: A line this long after the one before, in microseconds, still belongs to the same trip.
TRIP_GAP = 2 * 3600 * 1_000_000


def trips(lines: DataFrame, gap: int = TRIP_GAP) -> DataFrame:
    """Trips of every customer: current lines of which each follows the one before within ``gap`` microseconds.

    All lines of one customer in one stretch of ``gap`` microseconds are in the same
    trip, so they are summed up before trips are told apart. What a customer's window
    sorts is bounded by the length of the calendar, also for a card used by everybody.
    """
    at = F.unix_micros("sold_at")
    stretch = F.floor(at / F.lit(gap))
    sums = lines.where(F.col(rec.CUSTOMER).isNotNull()).groupBy(
        rec.CUSTOMER, stretch.alias("stretch"), rec.BASKET, "store_id"
    ).agg(
        F.min("sold_at").alias("started_at"), F.max("sold_at").alias("ended_at"),
        F.sum(F.col("quantity") * F.coalesce("unit_price", F.lit(0.0)) - F.col("discount")).alias("net"),
    )
    in_order = Window.partitionBy(rec.CUSTOMER).orderBy("stretch")
    since = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(in_order)
    numbered = (
        sums.groupBy(rec.CUSTOMER, "stretch").agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
        .withColumn("starts", F.when(since <= gap, 0).otherwise(1))
        .select(rec.CUSTOMER, "stretch", F.sum("starts").over(in_order).alias("trip"))
    )
    return (
        sums.join(numbered, [rec.CUSTOMER, "stretch"]).groupBy(rec.CUSTOMER, "trip").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.countDistinct(rec.BASKET).alias("receipts"), F.array_sort(F.collect_set("store_id")).alias("store_ids"),
            F.sum("net").alias("net"),
        ).drop("trip")
    )


def shopping_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts that a customer collects within two hours of each other, in one or several stores, as one trip."""
    return trips(current_lines(read_table(spark, tables_dir, "receipt_lines")))


def with_list_price(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``lines`` with the ``list_price`` that was valid at ``sold_at``, and since when (``valid_from``).

    The versions of a product are packed into one row before the join, so no line can
    meet two of them and adaptive execution can split the lines of a best seller.
    """
    versions = latest_versions(catalog, [rec.PRODUCT, "updated_at"], "updated_at")
    packed = versions.groupBy(rec.PRODUCT).agg(
        F.array_sort(F.collect_list(F.struct(F.col("updated_at").alias("valid_from"), "list_price"))).alias("versions"),
    )
    valid = F.filter("versions", lambda version: version["valid_from"] <= F.col("sold_at"))
    price = F.try_element_at(valid, F.lit(-1))
    return lines.join(packed, rec.PRODUCT, "left").withColumn("_price", price).select(
        *lines.columns, "_price.list_price", "_price.valid_from"
    )


def price_on_sale_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list price valid when each current line was sold, to tell discounts from later price changes."""
    lines = current_lines(read_table(spark, tables_dir, "receipt_lines")).select("line_id", rec.PRODUCT, "sold_at", "unit_price")
    return with_list_price(lines, read_table(spark, tables_dir, "product_catalog"))


def purchase_sequences(lines: DataFrame, min_customers: int = 5, one_in: int = 50) -> DataFrame:
    """Sequences of different products that many customers buy in that order, each on a later visit.

    Returns ``(products, customers, confidence)`` for every sequence of two or more
    products that at least ``min_customers`` and ``one_in`` so many customers follow;
    ``confidence`` is their share of those who follow it without its last product.

    A frequent sequence has only frequent parts, so sequences grow product by product
    and only from frequent ones. For each customer and sequence, the earliest visit that
    completes it is enough to know how it can go on.
    """
    checkpoint_root(lines.sparkSession)
    known = lines.where(F.col(rec.CUSTOMER).isNotNull() & F.col(rec.BASKET).isNotNull())
    visit = known.groupBy(rec.CUSTOMER, rec.BASKET).agg(F.min("sold_at").alias("at"))
    total = visit.select(rec.CUSTOMER).distinct().count()
    least = max(min_customers, -(-total // one_in))
    bought = (
        known.where(F.col(rec.PRODUCT).isNotNull()).select(rec.CUSTOMER, rec.BASKET, rec.PRODUCT).distinct()
        .join(visit, [rec.CUSTOMER, rec.BASKET]).select(rec.CUSTOMER, rec.PRODUCT, "at").distinct()
    )
    first = bought.groupBy(rec.CUSTOMER, rec.PRODUCT).agg(F.min("at").alias("done_at"))
    frequent = first.groupBy(rec.PRODUCT).agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least).checkpoint()
    bought = bought.join(frequent, rec.PRODUCT, "left_semi").checkpoint()
    follows = first.join(frequent, rec.PRODUCT, "left_semi").select(rec.CUSTOMER, F.array(rec.PRODUCT).alias("products"), "done_at")
    counts = frequent.select(F.array(rec.PRODUCT).alias("products"), "customers")
    found = []
    while True:
        longer = (
            follows.join(bought, rec.CUSTOMER)
            .where((F.col("at") > F.col("done_at")) & ~F.array_contains("products", F.col(rec.PRODUCT)))
            .groupBy(rec.CUSTOMER, F.array_append("products", F.col(rec.PRODUCT)).alias("products")).agg(F.min("at").alias("done_at"))
        ).checkpoint()
        before = counts.select(F.col("products").alias("start"), F.col("customers").alias("starters"))
        counts = longer.groupBy("products").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least).checkpoint()
        start = F.slice("products", 1, F.size("products") - 1)
        found.append(
            counts.withColumn("start", start).join(before, "start")
            .select("products", "customers", (F.col("customers") / F.col("starters")).alias("confidence"))
        )
        if counts.isEmpty():
            break
        follows = longer.join(counts, "products", "left_semi")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def next_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers go on to buy on later visits."""
    return purchase_sequences(read_table(spark, tables_dir, "receipt_lines"))
