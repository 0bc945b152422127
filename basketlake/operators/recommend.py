"""Cross-sell and up-sell recommendations as DataFrame plans.

Cross-sell scores a pair of products by the line pairs they form on shared
receipts: with ``n(b, p)`` lines of product ``p`` on receipt ``b``,
``score(a, t) = sum_b n(b, a) * n(b, t)`` for ``t != a``. Up-sell offers a
shopper the most popular products (by line count over everybody) that the
shopper has never bought.

Every function takes the sales lines as a DataFrame plus the column names, and
computes any set of ids in one plan: ``products`` / ``customers`` accept one
id, a list of ids, a one-column DataFrame of ids, or ``None`` for every id.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Union

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.ranking import global_row_number, top_k_per_group
from basketlake.session import MAX_SHUFFLE_PARTITIONS, checkpoint_root

Ids = Union[None, int, str, Iterable, DataFrame]

BASKET = "sale_id"
PRODUCT = "product_id"
CUSTOMER = "customer_id"
TARGET = "recommended_product_id"


def requested_ids(lines: DataFrame, ids: Ids, column: str) -> DataFrame | None:
    """Normalise an id request to a DataFrame of distinct ids named ``column``.

    Ids are cast to the type of ``lines[column]``, so ``7`` never matches a
    stored ``'007'`` through an implicit cast of the stored key.
    """
    if ids is None:
        return None
    dtype = lines.schema[column].dataType
    if isinstance(ids, DataFrame):
        first = ids.columns[0]
        return ids.select(F.col(first).cast(dtype).alias(column)).distinct()
    if isinstance(ids, (int, str)):
        ids = [ids]
    values = list(dict.fromkeys(ids))
    spark = lines.sparkSession
    if not values:
        return spark.createDataFrame([], lines.select(column).schema)
    frame = spark.createDataFrame(
        [(None if v is None else str(v),) for v in values], f"{column} string"
    )
    return frame.select(F.col(column).cast(dtype).alias(column)).distinct()


def basket_counts(
    lines: DataFrame, basket: str = BASKET, product: str = PRODUCT
) -> DataFrame:
    """Lines per (receipt, product), ``n``; lines without receipt or product drop out.

    Counting first makes repeated lines of one product cost one row in the
    pair join instead of a quadratic number, and the aggregation runs map-side
    before any shuffle.
    """
    return (
        lines.where(F.col(basket).isNotNull() & F.col(product).isNotNull())
        .groupBy(basket, product)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _anchor_counts(counts: DataFrame, products: Ids, lines: DataFrame, product: str) -> DataFrame:
    if products is None:
        return counts
    if isinstance(products, (int, str)):
        dtype = lines.schema[product].dataType
        return counts.where(F.col(product) == F.lit(products).cast(dtype))
    wanted = requested_ids(lines, products, product)
    return counts.join(wanted, product, "left_semi")


def basket_pairs(
    lines: DataFrame,
    anchor,
    basket: str = BASKET,
    product: str = PRODUCT,
) -> DataFrame:
    """Every ordered pair of lines on one receipt whose first line is ``anchor``.

    Pairs are not deduplicated: two anchor lines and three lines of ``t`` on a
    receipt give six rows. Output: ``(sale_id, product_id, recommended_product_id)``.
    """
    dtype = lines.schema[product].dataType
    valid = lines.where(F.col(basket).isNotNull() & F.col(product).isNotNull())
    left = valid.where(F.col(product) == F.lit(anchor).cast(dtype)).select(
        F.col(basket).alias(BASKET), F.col(product).alias(PRODUCT)
    )
    right = valid.where(F.col(product) != F.lit(anchor).cast(dtype)).select(
        F.col(basket).alias(BASKET), F.col(product).alias(TARGET)
    )
    return left.join(right, BASKET)


def co_purchase_counts(
    lines: DataFrame,
    products: Ids = None,
    basket: str = BASKET,
    product: str = PRODUCT,
    best: int | None = None,
) -> DataFrame:
    """Cross-sell score of every ordered pair of distinct products sharing a receipt.

    Output ``(product_id, recommended_product_id, score)`` with ``score > 0``;
    symmetric in its two products. ``products`` restricts the anchors. If only
    the ``best`` targets of every anchor are wanted, others may be left out.
    """
    counts = basket_counts(lines, basket, product)
    if products is None:
        return pair_scores_by_anchor(counts, basket, product, best)
    return _pair_scores(counts, _anchor_counts(counts, products, lines, product), basket, product)


def _pair_scores(counts: DataFrame, anchors: DataFrame, basket: str, product: str) -> DataFrame:
    """Join anchor rows to every row of the same receipt and sum ``n_a * n_t``."""
    a, t = anchors.alias("a"), counts.alias("t")
    return (
        a.join(t, F.col(f"a.{basket}") == F.col(f"t.{basket}"))
        .where(F.col(f"a.{product}") != F.col(f"t.{product}"))
        .groupBy(F.col(f"a.{product}").alias(PRODUCT), F.col(f"t.{product}").alias(TARGET))
        .agg(F.sum(F.col("a.n") * F.col("t.n")).cast("long").alias("score"))
    )


#: Product pairs that one task forms and adds up in memory.
PAIRS_PER_TASK = 2_000_000


def task_count(counts: DataFrame, pairs: float) -> int:
    """Tasks for so many product pairs, at about ``PAIRS_PER_TASK`` each."""
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, int(pairs // PAIRS_PER_TASK) + 1)
    return min(tasks, MAX_SHUFFLE_PARTITIONS)


def _pair_total(counts: DataFrame, basket: str) -> float:
    """Pairs of distinct products over all receipts, each counted once."""
    size = F.col("count").cast("double")
    return counts.groupBy(basket).count().agg(F.sum(size * (size - 1) / 2)).first()[0] or 0


def spread_receipts(counts: DataFrame, basket: str = BASKET, pairs: float | None = None) -> DataFrame:
    """Deal receipts to as many tasks as the pairs of their rows need.

    A receipt of ``n`` products makes ``n * (n - 1) / 2`` pairs, so the size of
    the rows, which partitions are otherwise cut by, says little about the work.
    ``pairs`` is their number over all receipts, if it is known.
    """
    return counts.repartition(task_count(counts, _pair_total(counts, basket) if pairs is None else pairs), basket)


def _places(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The distinct values in order, and the place of every value among them."""
    encoded = values.combine_chunks().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return np.argsort(order)[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def _add_up_pairs(k: int | None):
    """Scores of all pairs among the rows of one task, or only the ``k`` best of every anchor."""

    def add_up(batches):
        formed = []
        for batch in batches:
            row = pc.list_parent_indices(batch["targets"])
            formed.append(pa.table({PRODUCT: batch[PRODUCT].take(row), TARGET: pc.list_flatten(batch["targets"]), "score": batch["score"].take(row)}))
        pairs = pa.concat_tables(formed) if formed else []
        if not len(pairs):
            return
        (anchor, anchors), (target, targets) = _places(pairs[PRODUCT]), _places(pairs[TARGET])
        pair = anchor * len(targets) + target
        order = np.argsort(pair)
        pair = pair[order]
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        score = np.add.reduceat(pairs["score"].to_numpy()[order], first)
        anchor, target = np.divmod(pair[first], len(targets))
        if k is not None:
            order = np.lexsort((-score, anchor))  # equal scores stay in order of their targets
            kept = order[np.append(np.full(min(k, len(order)), True), anchor[order][k:] != anchor[order][:-k])]
            anchor, target, score = anchor[kept], target[kept], score[kept]
        yield from pa.table({PRODUCT: anchors.take(pa.array(anchor)), TARGET: targets.take(pa.array(target)), "score": score}).to_batches(100_000)

    return add_up


def pair_scores_by_anchor(counts: DataFrame, basket: str, product: str, k: int | None = None) -> DataFrame:
    """Scores of all ordered pairs on the receipts of ``counts``; with ``k``, of the ``k`` best targets of every anchor at least.

    Most pairs are on one receipt only, so adding them up before a shuffle
    saves little. Instead, every row of a receipt takes the receipt's products
    along to the task of its anchor. Products that are equally often on the
    receipt get the same score from an anchor, so they travel as one list with
    one score. Pairs exist only in that task, about
    ``PAIRS_PER_TASK`` at a time, and are added up and ranked where they are formed.
    An anchor with more pairs than that is dealt to several tasks, each with a
    share of the targets. With a column ``before``, a score is what ``n`` adds to it.
    """
    numbers = [c for c in ("n", "before") if c in counts.columns]
    counts = counts.select(
        F.col(basket).alias(BASKET), F.col(product).alias(PRODUCT), *[F.col(c).cast("long").alias(c) for c in numbers]
    )
    pairs = _pair_total(counts, BASKET)
    alike = spread_receipts(counts, BASKET, pairs).groupBy(BASKET, *numbers).agg(F.collect_list(PRODUCT).alias("products"))
    receipts = alike.groupBy(BASKET).agg(F.collect_list(F.struct(*numbers, "products")).alias("_all"))
    groups = receipts.select(F.explode("_all").alias("_own"), "_all")
    anchors = groups.select(F.explode("_own.products").alias(PRODUCT), F.struct(*[f"_own.{c}" for c in numbers]).alias("_own"), "_all")
    score = F.col("_own.n") * F.col("_other.n")
    if "before" in numbers:
        score = score - F.col("_own.before") * F.col("_other.before")
    rows = anchors.select(PRODUCT, "_own", F.explode("_all").alias("_other")).select(
        PRODUCT, F.lit(0).alias("_part"), score.alias("score"), F.array_remove("_other.products", F.col(PRODUCT)).alias("targets")
    )
    if 2 * pairs > PAIRS_PER_TASK:
        # Counted on the same receipts, so the plan deals them out once for both uses.
        sold = receipts.select(F.flatten("_all.products").alias("_sold")).withColumn("_others", F.size("_sold") - 1)
        partners = sold.select(F.explode("_sold").alias(PRODUCT), "_others")
        parts = partners.groupBy(PRODUCT).agg(F.ceil(F.sum("_others") / PAIRS_PER_TASK).cast("int").alias("_parts"))
        # At most one row for every PAIRS_PER_TASK pairs.
        rows = rows.drop("_part").join(F.broadcast(parts.where("_parts > 1")), PRODUCT, "left")
        rows = rows.withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
        share = F.filter("targets", lambda target: F.pmod(F.xxhash64(target), F.col("_parts")) == F.col("_part"))
        rows = rows.withColumn("targets", F.when(F.col("_parts").isNull(), F.col("targets")).otherwise(share))
    dealt = rows.where((F.col("score") != 0) & (F.size("targets") > 0)).select(PRODUCT, "_part", "score", "targets")
    dealt = dealt.repartition(task_count(counts, 2 * pairs), PRODUCT, "_part")
    ids = counts.schema[PRODUCT].dataType.simpleString()
    return dealt.mapInArrow(_add_up_pairs(k), f"{PRODUCT} {ids}, {TARGET} {ids}, score long")


def co_purchase_from_counts(counts: DataFrame, basket: str, item: str, best: int | None = None) -> DataFrame:
    """Pair scores from precomputed ``(basket, item, n)`` counts, all items anchors."""
    return pair_scores_by_anchor(counts, basket, item, best)


def shared_receipt_counts(
    lines: DataFrame,
    products: Ids = None,
    basket: str = BASKET,
    product: str = PRODUCT,
    best: int | None = None,
) -> DataFrame:
    """Like ``co_purchase_counts`` but each receipt counts once per pair."""
    distinct = (
        lines.where(F.col(basket).isNotNull() & F.col(product).isNotNull())
        .groupBy(basket, product)
        .agg(F.lit(1).alias("n"))
    )
    if products is None:
        return pair_scores_by_anchor(distinct, basket, product, best)
    return _pair_scores(distinct, _anchor_counts(distinct, products, lines, product), basket, product)


def rank_targets(scores: DataFrame, k: int = 5, key: str = PRODUCT, target: str = TARGET) -> DataFrame:
    """Top ``k`` targets per anchor by score descending, then target id ascending."""
    ranked = top_k_per_group(
        scores, [key], [F.col("score").desc(), F.col(target).asc()], k
    )
    return ranked.select(key, target, "score", F.col("rank").cast("int").alias("rank"))


def cross_sell(
    lines: DataFrame,
    products: Ids = None,
    k: int = 5,
    basket: str = BASKET,
    product: str = PRODUCT,
) -> DataFrame:
    """Ranked cross-sell rows ``(product_id, recommended_product_id, score, rank)``.

    A product sold only alone, or an unknown id, yields no rows.
    """
    return rank_targets(co_purchase_counts(lines, products, basket, product, best=k), k)


def cross_sell_by_receipts(
    lines: DataFrame, products: Ids = None, k: int = 5, basket: str = BASKET, product: str = PRODUCT
) -> DataFrame:
    """Ranked cross-sell scored by the number of shared receipts."""
    return rank_targets(shared_receipt_counts(lines, products, basket, product, best=k), k)


def product_popularity(
    lines: DataFrame, basket: str = BASKET, product: str = PRODUCT, customer: str = CUSTOMER
) -> DataFrame:
    """Lines, receipts and customers per product; NULL product is a row of its own."""
    return lines.groupBy(F.col(product).alias(PRODUCT)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(basket).alias("receipts"),
        F.countDistinct(customer).alias("customers"),
    )


def purchase_history(
    lines: DataFrame, customer: str = CUSTOMER, product: str = PRODUCT, sold_at: str = "sold_at"
) -> DataFrame:
    """Distinct (customer, product) with line count and first/last sale time."""
    return (
        lines.where(F.col(customer).isNotNull())
        .groupBy(F.col(customer).alias(CUSTOMER), F.col(product).alias(PRODUCT))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(sold_at).alias("first_sold_at"),
            F.max(sold_at).alias("last_sold_at"),
        )
    )


def owned_products(
    lines: DataFrame, customer: str = CUSTOMER, product: str = PRODUCT
) -> DataFrame:
    """Distinct non-NULL (customer_id, product_id) pairs: what each shopper owns."""
    return (
        lines.where(F.col(customer).isNotNull() & F.col(product).isNotNull())
        .select(F.col(customer).alias(CUSTOMER), F.col(product).alias(PRODUCT))
        .distinct()
    )


def unpurchased_products(
    lines: DataFrame, customer_id, customer: str = CUSTOMER, product: str = PRODUCT
) -> DataFrame:
    """Products of ``lines`` one customer never bought, with their line counts.

    The NULL product is a row of its own: it never matches an owned product.
    """
    dtype = lines.schema[customer].dataType
    owned = (
        lines.where((F.col(customer) == F.lit(customer_id).cast(dtype)) & F.col(product).isNotNull())
        .select(F.col(product).alias(PRODUCT))
        .distinct()
    )
    counts = lines.groupBy(F.col(product).alias(PRODUCT)).agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(owned, PRODUCT, "left_anti").select(
        F.lit(customer_id).cast(dtype).alias(CUSTOMER), PRODUCT, "lines"
    )


def popularity_ranking(
    lines: DataFrame,
    keep_null_product: bool = False,
    candidates: DataFrame | None = None,
    product: str = PRODUCT,
) -> DataFrame:
    """Products ranked 1..n by line count descending, then id ascending.

    ``keep_null_product`` lets the NULL product compete, ranked after every
    id of equal score. ``candidates`` (a DataFrame with a ``product_id``
    column) restricts which products may be ranked at all.
    """
    source = lines if keep_null_product else lines.where(F.col(product).isNotNull())
    popularity = source.groupBy(F.col(product).alias(PRODUCT)).agg(
        F.count(F.lit(1)).alias("score")
    )
    if candidates is not None:
        popularity = popularity.join(candidates.select(PRODUCT).distinct(), PRODUCT, "left_semi")
    # One row per product: materialised once so the range sampling and the
    # ranking passes read it instead of re-scanning the sales lines, and the
    # ranking itself once because up-sell reads it twice.
    checkpoint_root(lines.sparkSession)
    return global_row_number(
        popularity.checkpoint(), [F.col("score").desc(), F.col(PRODUCT).asc_nulls_last()]
    ).checkpoint()


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    """First ``k`` of ``(product_id, score)`` by score descending, then id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the ``k`` survivors are numbered in
    one tiny window.
    """
    top = candidates.orderBy(F.col("score").desc(), F.col(PRODUCT).asc_nulls_last()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col(PRODUCT).asc_nulls_last()))
    )


def cold_start(lines: DataFrame, k: int = 5, product: str = PRODUCT) -> DataFrame:
    """The overall ``k`` best sellers: ``(recommended_product_id, score, rank)``."""
    popularity = (
        lines.where(F.col(product).isNotNull())
        .groupBy(F.col(product).alias(PRODUCT))
        .agg(F.count(F.lit(1)).alias("score"))
    )
    return _top_k(popularity, k).select(
        F.col(PRODUCT).alias(TARGET), "score", F.col("rank").cast("int").alias("rank")
    )


def _up_sell_single(
    base: DataFrame, customer_id, k: int, keep_null_product: bool, candidates: DataFrame | None
) -> DataFrame:
    """Up-sell for one shopper: popular products minus theirs, then a top-k."""
    dtype = base.schema[CUSTOMER].dataType
    source = base if keep_null_product else base.where(F.col(PRODUCT).isNotNull())
    popularity = source.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("score"))
    if candidates is not None:
        popularity = popularity.join(candidates.select(PRODUCT).distinct(), PRODUCT, "left_semi")
    owned = (
        base.where((F.col(CUSTOMER) == F.lit(customer_id).cast(dtype)) & F.col(PRODUCT).isNotNull())
        .select(PRODUCT)
        .distinct()
    )
    top = _top_k(popularity.join(owned, PRODUCT, "left_anti"), k)
    return top.select(
        F.lit(customer_id).cast(dtype).alias(CUSTOMER),
        F.col(PRODUCT).alias(TARGET),
        "score",
        F.col("rank").cast("int").alias("rank"),
    )


#: Rows of a ranking that are broadcast: a fixed number, whatever the catalogue's size.
HOT_ROWS = 10_000


def join_best_sellers(
    rows: DataFrame, ranking: DataFrame, on: Sequence[str], value_columns: Sequence[str], spread_by: str = CUSTOMER,
    tasks: int | None = None,
) -> DataFrame:
    """Inner join of ``rows`` with ``ranking``, whose ``HOT_ROWS`` greatest scores are broadcast.

    Only best sellers are on many rows, so what is left for the shuffled join
    has no hot key. Rows already answered take part in it under keys of their
    own, spread by ``spread_by``. ``tasks``, if given, is the number of tasks that
    the shuffled join is dealt to.
    """
    best = ranking.orderBy(F.col("score").desc()).limit(HOT_ROWS)
    hot = best.select(*on, F.struct(*value_columns).alias("_hot"))
    cold = ranking.select(*on, F.lit(0).alias("_spread"), F.struct(*value_columns).alias("_cold"))
    spread = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.hash(spread_by), F.lit(100_000)))
    asked = rows.join(F.broadcast(hot), list(on), "left").withColumn("_spread", spread)
    if tasks is not None:
        asked, cold = (side.repartition(tasks, *on, "_spread") for side in (asked, cold))
    return (
        asked.join(cold, [*on, "_spread"], "left")
        .withColumn("_found", F.coalesce("_hot", "_cold"))
        .where(F.col("_found").isNotNull())
        .select(*rows.columns, "_found.*")
    )


def unowned_top_k(
    owned: DataFrame,
    ranking: DataFrame,
    shoppers: DataFrame,
    k: int,
    scope: str | None = None,
) -> DataFrame:
    """For every shopper, the ``k`` best-ranked products they do not own.

    ``owned``: ``(customer_id, product_id)``; ``ranking``: ``(product_id,
    score, rank)`` with ranks 1..n (per ``scope`` value when given);
    ``shoppers``: ``customer_id`` (plus ``scope``) of everybody to answer.

    With the owned products of a shopper sorted by rank, ``r_1 < r_2 < ...``,
    ``g_i = r_i - i`` counts the unowned products ranked above ``r_i``. The
    ``j``-th unowned product then has rank ``j + #{i : g_i < j}``. This needs
    one window over each shopper's owned products and no shopper x product
    cross product, and the shopper with the longest history costs one
    partition of at most the catalogue's size.
    """
    scope_cols = [scope] if scope else []
    ranking = ranking.select(*scope_cols, PRODUCT, "score", F.col("rank").alias("_r"))
    owned_ranked = join_best_sellers(owned, ranking, [*scope_cols, PRODUCT], ["_r"])
    w = Window.partitionBy(CUSTOMER).orderBy("_r")
    gaps = owned_ranked.withColumn("_gap", F.col("_r") - F.row_number().over(w)).where(
        F.col("_gap") < k
    )
    shifts = gaps.groupBy(CUSTOMER).agg(
        *[F.sum(F.when(F.col("_gap") < j, 1).otherwise(0)).alias(f"_c{j}") for j in range(1, k + 1)]
    )
    slots = (
        shoppers.join(shifts, CUSTOMER, "left")
        .select(
            CUSTOMER,
            *scope_cols,
            F.posexplode(
                F.array(*[F.coalesce(F.col(f"_c{j}"), F.lit(0)) for j in range(1, k + 1)])
            ).alias("_pos", "_shift"),
        )
        .select(
            CUSTOMER,
            *scope_cols,
            (F.col("_pos") + 1).alias("_slot"),
            (F.col("_pos") + 1 + F.col("_shift")).alias("_r"),
        )
    )
    targets = ranking.withColumnRenamed(PRODUCT, TARGET)
    return join_best_sellers(slots, targets, [*scope_cols, "_r"], [TARGET, "score"]).select(
        CUSTOMER, *scope_cols, TARGET, "score", F.col("_slot").cast("int").alias("rank")
    )


def up_sell(
    lines: DataFrame,
    customers: Ids = None,
    k: int = 5,
    keep_null_product: bool = False,
    candidates: DataFrame | None = None,
    customer: str = CUSTOMER,
    product: str = PRODUCT,
) -> DataFrame:
    """Ranked up-sell rows ``(customer_id, recommended_product_id, score, rank)``.

    ``customers=None`` answers every distinct non-NULL customer of ``lines``;
    a requested id unknown to ``lines`` owns nothing and gets the overall top
    ``k``. A shopper who owns every candidate gets no rows.
    """
    base = lines.select(F.col(customer).alias(CUSTOMER), F.col(product).alias(PRODUCT))
    if isinstance(customers, (int, str)):
        return _up_sell_single(base, customers, k, keep_null_product, candidates)
    ranking = popularity_ranking(base, keep_null_product, candidates)
    owned = owned_products(base)
    wanted = requested_ids(base, customers, CUSTOMER)
    if wanted is None:
        shoppers = base.where(F.col(CUSTOMER).isNotNull()).select(CUSTOMER).distinct()
    else:
        shoppers = wanted
        owned = owned.join(wanted, CUSTOMER, "left_semi")
    return unowned_top_k(owned, ranking, shoppers, k)


def to_lists(
    ranked: DataFrame,
    key: str,
    item: str = TARGET,
    rank: str = "rank",
    out: str = "recommended_product_ids",
    extra: Iterable[str] = (),
) -> DataFrame:
    """Pack ranked rows into one array per key, in rank order; NULL items drop out.

    Each group holds at most ``k`` rows, so collecting it is bounded.
    """
    packed = (
        ranked.where(F.col(item).isNotNull())
        .groupBy(key, *extra)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("v")))).alias("_l"))
    )
    return packed.select(key, *extra, F.transform("_l", lambda x: x["v"]).alias(out))

