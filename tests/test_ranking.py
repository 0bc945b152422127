"""Global ranks over many rows, where range boundaries drawn twice would show."""

import pytest
from pyspark.sql import functions as F

from basketlake.operators.ranking import global_row_number, value_ranks


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_row_numbers_are_exact_over_a_million_rows(spark, reuse):
    n = 1_200_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranks = global_row_number(rows, [F.col("key").asc()]).agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(ranks) == (n, 1, n)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("kind", ["int", "timestamp", "double"])
def test_value_ranks_equal_a_plain_window(spark, kind):
    values = spark.range(900_000).select((F.pmod(F.xxhash64("id"), F.lit(300_000)).cast("int").cast(kind)).alias("v"))
    ranked = value_ranks(values, "v", "r").orderBy("v").toPandas()
    counts = values.groupBy("v").count().toPandas().sort_values("v")["count"]
    assert (ranked["r"].to_numpy() == (counts.cumsum() - counts + 1).to_numpy()).all()
