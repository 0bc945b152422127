"""Offers for carts, shelves and mailings, all built from the sales lines and the current catalogue.

Every row of ``receipt_lines`` counts towards popularity, repeated rows too,
as in the recommendation lists; only the buy-again forecast looks at current
line versions, because a re-sent line is no second purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.functions.amounts import utc_date
from basketlake.operators import recommend as rec
from basketlake.operators.ranking import top_k_per_group
from basketlake.plans.masterdata import current_lines, current_products, current_shopper_records
from basketlake.session import checkpoint_root, read_table

#: Sales from here on are held out when cross-sell lists are backtested.
BACKTEST_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _popularity(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(rec.PRODUCT).isNotNull()).groupBy(rec.PRODUCT).agg(F.count(F.lit(1)).alias("score"))


def dearer_alternatives(lines: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """For every catalogue product the ``k`` best-selling active products of its category and unit that cost more.

    Walking a category from its dearest product down, ``k`` running maxima hold
    the best sellers passed so far: what a new product pushes out of one place,
    or fails to push out, competes for the next. The windows share one sort, so
    a category costs one pass over its products and no product is paired with
    all others.
    """
    products = (
        current_products(catalog).where(F.col("category_id").isNotNull())
        .select(rec.PRODUCT, "category_id", "unit", "list_price", "active")
        .join(_popularity(lines), rec.PRODUCT, "left")
    )
    passed = (
        Window.partitionBy("category_id", "unit").orderBy(F.desc("list_price"), rec.PRODUCT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offered = F.struct("score", (-F.col(rec.PRODUCT)).alias("minus_id"))
    walk = products.withColumn("_new", F.when(F.col("active") & F.col("score").isNotNull(), offered))
    places = [f"_place{n}" for n in range(1, k + 1)]
    for place in places:
        walk = walk.withColumn(place, F.max("_new").over(passed)).withColumn(
            "_new", F.when(F.col("_new").isNotNull() & F.col(place).isNotNull(), F.least("_new", place))
        )
    # Products of one price see what was passed before the first of them.
    same_price = Window.partitionBy("category_id", "unit", "list_price").orderBy(rec.PRODUCT)
    best = F.filter(F.first(F.array(*places)).over(same_price), lambda p: p.isNotNull())
    return walk.select(rec.PRODUCT, best.alias("_best")).select(
        rec.PRODUCT, F.posexplode("_best").alias("_at", "_of")
    ).select(
        rec.PRODUCT, (-F.col("_of.minus_id")).alias(rec.TARGET), "_of.score", (F.col("_at") + 1).cast("int").alias("rank")
    )


def premium_alternatives(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Upgrade offers: the best-selling dearer products of the same category for every product."""
    return dearer_alternatives(
        read_table(spark, tables_dir, "receipt_lines"), read_table(spark, tables_dir, "product_catalog"), k
    )


def up_sell_in_categories(lines: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """For every customer the ``k`` most popular products they never bought in the categories they buy from.

    Each category of a customer is answered like a shopper of its own; the best
    ``k`` of all their categories remain.
    """
    checkpoint_root(lines.sparkSession)
    categories = current_products(catalog).where(F.col("category_id").isNotNull()).select(rec.PRODUCT, "category_id")
    by_popularity = Window.partitionBy("category_id").orderBy(F.desc("score"), rec.PRODUCT)
    ranking = (
        _popularity(lines).join(categories, rec.PRODUCT).withColumn("rank", F.row_number().over(by_popularity)).checkpoint()
    )
    owned = rec.join_best_sellers(rec.owned_products(lines), ranking, [rec.PRODUCT], ["category_id"])
    owned = owned.withColumn(rec.CUSTOMER, F.struct(rec.CUSTOMER, "category_id"))
    shoppers = owned.select(rec.CUSTOMER, "category_id").distinct()
    best = rec.unowned_top_k(owned, ranking, shoppers, k, scope="category_id").select(
        f"{rec.CUSTOMER}.{rec.CUSTOMER}", rec.TARGET, "category_id", "score"
    )
    ranked = top_k_per_group(best, [rec.CUSTOMER], [F.desc("score"), F.asc(rec.TARGET)], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def category_up_sell(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up-sell within the categories a shopper already buys from."""
    return up_sell_in_categories(
        read_table(spark, tables_dir, "receipt_lines"), read_table(spark, tables_dir, "product_catalog"), k
    )


def _packed_cross_sell(lines: DataFrame, k: int) -> DataFrame:
    """``(product_id, score, targets)``: at most ``k`` targets with their scores in one row, stored for reuse."""
    checkpoint_root(lines.sparkSession)
    targets = F.collect_list(F.struct(rec.TARGET, F.col("score").alias("pairs"))).alias("targets")
    return rec.cross_sell(lines, k=k).groupBy(rec.PRODUCT).agg(F.sum("score").alias("score"), targets).checkpoint()


def recommend_for_carts(lines: DataFrame, carts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best products for each cart of ``(cart_id, product_id)``, from the lists of all it holds.

    A product's score is the sum of its scores on those lists; what is in the
    cart is never offered. Repeated rows of ``carts`` change nothing. Carts are
    dealt to as many tasks as their offers need, and each is answered in one place.
    """
    carts = carts.where(F.col("cart_id").isNotNull() & F.col(rec.PRODUCT).isNotNull())
    tasks = rec.task_count(carts, k * carts.count())
    carts = carts.distinct()
    listed = rec.join_best_sellers(
        carts, _packed_cross_sell(lines, k), [rec.PRODUCT], ["targets"], spread_by="cart_id", tasks=tasks
    )
    offered = listed.select("cart_id", F.inline("targets"))
    held = carts.select("cart_id", F.col(rec.PRODUCT).cast(offered.schema[rec.TARGET].dataType).alias(rec.TARGET), F.lit(None).cast("long").alias("pairs"))
    offers = (
        offered.unionByName(held).repartition(tasks, "cart_id")
        .groupBy("cart_id", rec.TARGET).agg(F.sum("pairs").alias("score"), F.bool_or(F.col("pairs").isNull()).alias("_held"))
        .where(~F.col("_held"))
    )
    return rec.rank_targets(offers, k, key="cart_id")


def backtest_cross_sell(lines: DataFrame, cutoff: dt.datetime, k: int = 5) -> DataFrame:
    """How often baskets from ``cutoff`` on hold the products that earlier sales would have recommended.

    One row per product in a later basket: ``baskets`` that hold it, ``hits`` of
    its cross-sell list in them, and ``baseline_hits`` of the ``k`` best sellers
    other than itself.
    """
    earlier = lines.where(F.col("sold_at") < F.lit(cutoff))
    later = lines.where((F.col("sold_at") >= F.lit(cutoff)) & F.col(rec.BASKET).isNotNull() & F.col(rec.PRODUCT).isNotNull())
    baskets = later.select(rec.BASKET, rec.PRODUCT).distinct()

    # k + 1 best sellers are enough to leave out the product itself.
    best = rec.cold_start(earlier, k + 1).select(F.col(rec.TARGET).alias(rec.PRODUCT), F.col("rank").alias("_place"))
    basket = Window.partitionBy(rec.BASKET)
    top, next_one = F.count(F.when(F.col("_place") <= k, 1)).over(basket), F.count(F.when(F.col("_place") > k, 1)).over(basket)
    expected = F.when(F.col("_place") <= k, top - 1 + next_one).otherwise(top)
    baseline = (
        baskets.join(F.broadcast(best), rec.PRODUCT, "left").withColumn("_expected", expected)
        .groupBy(rec.PRODUCT).agg(F.count(F.lit(1)).alias("baskets"), F.sum("_expected").alias("baseline_hits"))
    )

    listed = rec.join_best_sellers(baskets, _packed_cross_sell(earlier, k), [rec.PRODUCT], ["targets"], spread_by=rec.BASKET)
    hits = (
        listed.select(rec.BASKET, F.col(rec.PRODUCT).alias("_anchor"), F.inline("targets"))
        .join(baskets.withColumnRenamed(rec.PRODUCT, rec.TARGET), [rec.BASKET, rec.TARGET], "left_semi")
        .groupBy(F.col("_anchor").alias(rec.PRODUCT)).agg(F.count(F.lit(1)).alias("hits"))
    )
    return baseline.join(hits, rec.PRODUCT, "left").select(
        rec.PRODUCT, "baskets", F.coalesce("hits", F.lit(0)).alias("hits"), "baseline_hits"
    )


def cross_sell_backtest(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Cross-sell lists of earlier sales against later baskets, next to plain best sellers."""
    return backtest_cross_sell(read_table(spark, tables_dir, "receipt_lines"), cutoff)


def forecast_repurchases(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """When each customer is due to buy each product again that they bought on ``min_days`` days or more.

    The mean gap between purchase days, rounded up, is added to the last one.
    Returns, voids and zero quantities are no purchases.
    """
    bought = current_lines(lines).where(
        F.col(rec.CUSTOMER).isNotNull() & F.col(rec.PRODUCT).isNotNull() & (F.col("quantity") > 0)
    )
    days = (
        bought.select(rec.CUSTOMER, rec.PRODUCT, utc_date("sold_at").alias("day")).groupBy(rec.CUSTOMER, rec.PRODUCT)
        .agg(F.countDistinct("day").alias("purchase_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .where(F.col("purchase_days") >= max(2, min_days))
    )
    gap = F.ceil(F.date_diff("last_day", "first_day") / (F.col("purchase_days") - 1)).cast("int")
    return days.select(
        rec.CUSTOMER, rec.PRODUCT, "purchase_days", "last_day", F.date_add("last_day", gap).alias("due_day")
    )


def repurchase_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy-again forecast for every customer and their regular products."""
    return forecast_repurchases(read_table(spark, tables_dir, "receipt_lines"))


def campaign_mailing(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """One row per e-mail address that may be written to, with ``k`` active products none of its holders bought.

    An address needs the consent of one holder and the refusal of none.
    """
    address = F.lower(F.btrim("email", F.lit(" \t\r\n")))
    holders = (
        current_shopper_records(shoppers).select(rec.CUSTOMER, address.alias("email"), "marketing_opt_in")
        .where(F.col("email") != "")
    )
    mailable = (
        holders.groupBy("email")
        .agg(F.array_sort(F.collect_list(rec.CUSTOMER)).alias("customer_ids"), F.bool_and("marketing_opt_in").alias("_agreed"))
        .where("_agreed").drop("_agreed")
    )
    active = current_products(catalog).where("active").select(rec.PRODUCT, "product_name")
    ranking = rec.popularity_ranking(lines, candidates=active)
    owned = rec.owned_products(lines).join(holders.select(rec.CUSTOMER, "email"), rec.CUSTOMER)
    # An address takes the place of the shopper: its holders own things together.
    owned = owned.select(F.col("email").alias(rec.CUSTOMER), rec.PRODUCT).distinct()
    offers = rec.unowned_top_k(owned, ranking, mailable.select(F.col("email").alias(rec.CUSTOMER)), k)
    names = ranking.join(active, rec.PRODUCT).select(F.col(rec.PRODUCT).alias(rec.TARGET), "score", "product_name")
    named = rec.join_best_sellers(offers, names, [rec.TARGET], ["product_name"])
    packed = named.groupBy(F.col(rec.CUSTOMER).alias("email")).agg(
        F.array_sort(F.collect_list(F.struct("rank", rec.TARGET, "product_name"))).alias("_offers")
    )
    return mailable.join(packed, "email").select(
        "email", "customer_ids",
        F.col(f"_offers.{rec.TARGET}").alias("recommended_product_ids"),
        F.col("_offers.product_name").alias("recommended_product_names"),
    )


def up_sell_campaign(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Mailing list of an up-sell campaign: each consenting address once, with products new to it."""
    return campaign_mailing(
        read_table(spark, tables_dir, "receipt_lines"), read_table(spark, tables_dir, "shoppers"),
        read_table(spark, tables_dir, "product_catalog"), k,
    )
