"""Up-sell lists that do not repeat themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.operators import recommend as rec
from basketlake.operators.ranking import top_k_per_group
from basketlake.plans.masterdata import current_products, flatten_categories
from basketlake.session import checkpoint_root, read_table


def varied_lists(lines: DataFrame, catalog: DataFrame, tree: DataFrame, k: int = 5) -> DataFrame:
    """``(customer_id, recommended_product_id, department_id, popularity, rank)``: ``k`` new products per customer.

    Products are chosen one after another by their popularity divided by one more than
    the number of products already chosen from their department; products without a
    department resemble no other.

    Within a department the choice follows popularity, so its ``n``-th product always
    counts its popularity divided by ``n``. The best ``k`` of every department's first
    ``k`` new products are therefore exactly what choosing one by one gives. A chain has
    a handful of departments, so a customer costs a few dozen short rows.
    """
    checkpoint_root(lines.sparkSession)
    departments = flatten_categories(tree).select("category_id", F.col("root_id").alias("department_id"))
    placed = current_products(catalog).select(rec.PRODUCT, "category_id").join(departments, "category_id")
    sold = lines.where(F.col(rec.PRODUCT).isNotNull()).groupBy(rec.PRODUCT).agg(F.count(F.lit(1)).alias("score"))
    kind = F.coalesce(F.col("department_id").cast("string"), F.lit("none"))
    by_popularity = Window.partitionBy("kind").orderBy(F.desc("score"), rec.PRODUCT)
    ranking = (
        sold.join(placed.select(rec.PRODUCT, "department_id"), rec.PRODUCT, "left").withColumn("kind", kind)
        .withColumn("rank", F.row_number().over(by_popularity)).checkpoint()
    )
    kinds = [F.lit(row[0]) for row in ranking.select("kind").distinct().collect()]
    if not kinds:
        kinds = [F.lit("none")]
    shoppers = lines.select(rec.CUSTOMER).where(F.col(rec.CUSTOMER).isNotNull()).distinct().withColumn("kind", F.explode(F.array(*kinds)))
    owned = rec.join_best_sellers(rec.owned_products(lines), ranking, [rec.PRODUCT], ["kind"])

    def per_kind(rows: DataFrame) -> DataFrame:
        return rows.withColumn(rec.CUSTOMER, F.struct(rec.CUSTOMER, "kind"))

    first = rec.unowned_top_k(per_kind(owned), ranking, per_kind(shoppers), k, scope="kind")
    worth = F.col("score") / F.when(F.col("kind") == "none", 1).otherwise(F.col("rank"))
    chosen = top_k_per_group(
        first.select(f"{rec.CUSTOMER}.{rec.CUSTOMER}", rec.TARGET, "kind", "score", worth.alias("worth")),
        [rec.CUSTOMER], [F.desc("worth"), F.asc(rec.TARGET)], k,
    )
    department = F.when(F.col("kind") != "none", F.col("kind")).cast(dict(tree.dtypes)["category_id"])
    return chosen.select(
        rec.CUSTOMER, rec.TARGET, department.alias("department_id"), F.col("score").alias("popularity"), F.col("rank").cast("int").alias("rank")
    )


def varied_up_sell(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Best sellers new to each customer, from several departments."""
    tables = (read_table(spark, tables_dir, name) for name in ("receipt_lines", "product_catalog", "category_tree"))
    return varied_lists(*tables, k)
