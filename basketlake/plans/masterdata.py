"""Cleaning jobs: current versions, duplicates, orphans, quarantine and the category tree."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.amounts import net_amount
from basketlake.functions.text import digits_only
from basketlake.operators.hierarchy import ancestors, flatten_tree
from basketlake.operators.versions import latest_versions
from basketlake.session import checkpoint_root, read_table, scratch_dir
from basketlake.streaming import tables


def current_lines(lines: DataFrame) -> DataFrame:
    """The current version of every sales line: greatest ``loaded_at`` per ``line_id``."""
    return latest_versions(lines, "line_id", "loaded_at")


def current_products(catalog: DataFrame) -> DataFrame:
    """The current version of every product: greatest ``updated_at`` per ``product_id``."""
    return latest_versions(catalog, "product_id", "updated_at")


def current_shopper_records(shoppers: DataFrame) -> DataFrame:
    """The current record of every shopper: greatest ``updated_at`` per ``customer_id``."""
    return latest_versions(shoppers, "customer_id", "updated_at")


def current_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop double-landed copies and keep the latest re-sent version of each line."""
    return current_lines(read_table(spark, tables_dir, "receipt_lines"))


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the product export to the current version of each product."""
    return current_products(read_table(spark, tables_dir, "product_catalog"))


def current_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current record of every shopper id."""
    return current_shopper_records(read_table(spark, tables_dir, "shoppers"))


def find_duplicate_shoppers(shoppers: DataFrame) -> DataFrame:
    """People registered under several ids, found by their tax document digits.

    One row per document key held by two or more ids: the ids ascending, the
    survivor (earliest sign-up, then smallest id) and the trimmed lower-case
    names in id order.
    """
    current = current_shopper_records(shoppers).select(
        digits_only("document_no").alias("document_key"),
        "customer_id",
        "signup_at",
        F.lower(F.trim("full_name")).alias("name"),
    ).where(F.col("document_key").isNotNull())
    grouped = current.groupBy("document_key").agg(
        F.array_sort(F.collect_list(F.struct("customer_id", "name"))).alias("_people"),
        F.min(F.struct("signup_at", "customer_id")).alias("_first"),
    ).where(F.size("_people") >= 2)
    return grouped.select(
        "document_key",
        F.transform("_people", lambda p: p["customer_id"]).alias("customer_ids"),
        F.col("_first.customer_id").alias("survivor_id"),
        F.transform("_people", lambda p: p["name"]).alias("names"),
    )


def duplicate_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids whose current records share a tax document number."""
    return find_duplicate_shoppers(read_table(spark, tables_dir, "shoppers"))


def _orphans(lines: DataFrame, column: str, master: DataFrame, master_column: str, kind: str) -> DataFrame:
    known = master.select(F.col(master_column).alias(column)).distinct()
    # Counted per id first: a product on a tenth of all lines joins as one row.
    used = lines.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    return used.join(known, column, "left_anti").agg(
        F.lit(kind).alias("kind"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.count(F.lit(1)).alias("ids"),
    )


def find_orphan_references(
    lines: DataFrame, products: DataFrame, shoppers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Lines whose product, customer or store id is missing from its master table."""
    lines = lines.select("product_id", "customer_id", "store_id")
    return (
        _orphans(lines, "product_id", products, "product_id", "product")
        .unionByName(_orphans(lines, "customer_id", shoppers, "customer_id", "customer"))
        .unionByName(_orphans(lines, "store_id", stores, "store_id", "store"))
    )


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines and ids per kind of dangling reference."""
    return find_orphan_references(
        read_table(spark, tables_dir, "receipt_lines"),
        read_table(spark, tables_dir, "product_catalog"),
        read_table(spark, tables_dir, "shoppers"),
        read_table(spark, tables_dir, "stores"),
    )


def classify_receipt_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``reason``: the first rule a line fails, or NULL for a clean line.

    Rules in order: ``no_sale``, ``no_product``, ``unknown_product``,
    ``no_price``. Negative or zero quantities are real events and pass.
    """
    known = catalog.select(F.col("product_id").alias("_known")).distinct()
    joined = lines.join(known, lines["product_id"] == known["_known"], "left")
    reason = (
        F.when(F.col("sale_id").isNull(), "no_sale")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("_known").isNull(), "unknown_product")
        .when(F.col("unit_price").isNull(), "no_price")
    )
    return joined.withColumn("reason", reason).drop("_known")


def route_receipt_lines(classified: DataFrame, target: str) -> None:
    """Write all lines in one pass: clean ones to ``outcome=clean``, rejected ones, with reason, to ``outcome=rejected``."""
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("rejected")
    classified.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(target)


def flatten_categories(tree: DataFrame) -> DataFrame:
    return flatten_tree(tree)


def category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department, depth and full name path of every category."""
    return flatten_categories(read_table(spark, tables_dir, "category_tree")).drop("chain")


def rollup_by_category(lines: DataFrame, catalog: DataFrame, tree: DataFrame) -> DataFrame:
    """Lines and net revenue of every category's subtree plus a grand total row.

    Lines are first summed per product (a map-side partial aggregation, so the
    most sold product costs one row) and stored; the leaf categories, their
    ancestors and the total are all sums of those rows.
    """
    checkpoint_root(lines.sparkSession)
    per_product = current_lines(lines).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net_amount()).alias("net")
    ).checkpoint()
    categories = current_products(catalog).select("product_id", "category_id")
    per_category = (
        per_product.join(categories, "product_id")
        .where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.sum("lines").alias("lines"), F.sum("net").alias("net"))
    )
    up = ancestors(flatten_categories(tree))
    rolled = (
        per_category.join(up, "category_id")
        .groupBy(F.col("ancestor_id").alias("category_id"))
        .agg(F.sum("lines").cast("long").alias("lines"), F.sum("net").alias("net"))
    )
    total = per_product.agg(
        F.lit(None).cast("long").alias("category_id"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.sum("net").alias("net"),
    )
    return rolled.unionByName(total)


def category_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll current sales lines up the category tree."""
    return rollup_by_category(
        read_table(spark, tables_dir, "receipt_lines"),
        read_table(spark, tables_dir, "product_catalog"),
        read_table(spark, tables_dir, "category_tree"),
    )


def quarantine_receipt_lines(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Validate landed lines and store the clean ones apart from the rejected ones.

    Returns ``(line_id, loaded_at, reason)`` for every landed row, read back
    from the written table.
    """
    classified = classify_receipt_lines(
        read_table(spark, tables_dir, "receipt_lines"),
        read_table(spark, tables_dir, "product_catalog"),
    )
    target = f"{lake_root or scratch_dir(spark, 'lake')}/silver/checked_receipt_lines"
    route_receipt_lines(classified, target)
    return spark.read.parquet(target).select("line_id", "loaded_at", "reason")


def merge_batches(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame]],
    target: str,
    log: str,
    key: str = "line_id",
    version: str = "loaded_at",
) -> DataFrame:
    """Merge ``(name, DataFrame)`` batches, in order, into the keyed table at ``target``.

    A batch is stored as it is and costs what it holds; the returned table has
    the newest version of every key. A batch is recorded in ``log`` once merged,
    and batches already recorded are skipped, so a restarted run resumes after
    the last merged batch; merging a batch again changes nothing.
    """
    done = tables.merged_batches(spark, log)
    for name, batch in batches:
        if name in done:
            continue
        tables.append(latest_versions(batch, key, version), target, len(done))
        tables.record_batch(spark, log, name)
        done.append(name)
    return latest_versions(tables.read_batches(spark, target).drop(tables.BATCH), key, version)
