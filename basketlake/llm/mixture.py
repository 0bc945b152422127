"""Mix sources to target weights by Pareto order sampling.

Every source gets a target size: its weight's share of the total, but never more
than ``max_copies`` times what it has; the excess goes to the other sources by
weight. A document is then due ``target / source size`` copies on average, more
or less by its ``preference``. The whole part of that number is certain. For
the rest each document draws a fixed random number, and documents are taken in
the order of random odds divided by inclusion odds until the target is full.

Documents that no longer fit are skipped, and later ones that do are still taken.
No source is ever sorted as a whole for this. Histograms of the order find how
far everything fits; from there a stretch of bounded size is walked document by
document. The same is then done with what lies behind it and is small enough for
the words still needed, until nothing more fits.

Defined results: a null or empty text has size 0 and adds nothing; sources are
compared as they are, with null as a source of its own; rows equal in id and text
are taken or left together; a source with no words has target 0.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.common import ROW_KEY, WORD, uniform, with_row_key
from basketlake.session import checkpoint_root

BUCKETS = 4096
#: Documents that one task walks at most, and about how many it walks at once if more than that are left.
WALK_ROWS, SPARE_ROWS = 50_000, 1_000
#: Above the place of any document in its source's order.
END = 1.001


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the values of ``cycle`` in turn over the sources in code-point order, null last.

    ``sizes`` has one row per source of the mix, which is a list people configure.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (turn + 1).cast("int")))


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: shares of the total by weight, capped and reshared.

    With the sources in the order in which growing shares reach their cap, the
    level that fills the total is the highest of the levels that assume that
    exactly the sources before one are capped.
    """
    room = F.col("source_size") * max_copies
    ahead = Window.orderBy(room / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum(room).over(ahead), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return (
        sizes.withColumn("_level", level)
        .withColumn("target", F.least(room.cast("double"), F.max("_level").over(everything) * F.col("weight")))
        .drop("_level")
    )


def _walk(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one source's stretch, the documents that fit into what is still to be taken."""
    rows = rows.sort_values(["order", *ROW_KEY])
    left, taken = rows["left"].iloc[0], []
    for size in rows["words"]:
        fits = size <= left
        taken.append(fits)
        left -= size * fits
    return rows.loc[taken, ["source", *ROW_KEY, "words"]]


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | tuple[float, ...] = (5.0, 2.0, 1.0),
    max_copies: int = 3,
    preference: Column | None = None,
    strength: float = 0.5,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``).

    ``weights`` names a weight per source (others get none), or a cycle dealt to
    the sources in order. ``preference`` is a number per document; within a
    source, documents above its mean are due up to ``strength`` times the
    remaining room more copies, those below as much less.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    liking = F.log1p("size") if preference is None else F.coalesce(preference.cast("double"), F.lit(0.0))
    keyed = with_row_key(docs, id_col, text_col, source_col)
    rows = (
        keyed.withColumn("size", words)
        .select(*ROW_KEY, F.col(source_col).alias("source"), "size", liking.alias("liking"))
        .groupBy(*ROW_KEY)
        .agg(F.first("source").alias("source"), F.first("size").alias("size"), F.first("liking").alias("liking"),
             F.count(F.lit(1)).alias("alike"))
        .withColumn("words", F.col("size") * F.col("alike"))
        .checkpoint()
    )
    mean = F.try_divide(F.sum(F.col("liking") * F.col("words")), F.sum("words"))
    totals = rows.groupBy("source").agg(
        F.sum("words").alias("source_size"), mean.alias("mean"), F.min("liking").alias("least"), F.max("liking").alias("most")
    )
    if isinstance(weights, dict):
        named = spark.createDataFrame(list(weights.items()), "name string, weight double")
        totals = totals.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, ["weight"])
        zero = totals.where("weight <= 0").withColumn("target", F.lit(0.0))
        totals = source_targets(totals.where("weight > 0"), max_copies).unionByName(zero)
    else:
        totals = source_targets(cycled_weights(totals, weights), max_copies)
    totals = totals.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).checkpoint()

    tilt = F.coalesce(
        F.try_divide(F.col("liking") - F.col("mean"), F.greatest(F.col("most") - F.col("mean"), F.col("mean") - F.col("least"))),
        F.lit(0.0),
    )
    due = F.col("rate") + tilt * strength * F.least(F.col("rate"), max_copies - F.col("rate"))
    draw, share = uniform(seed, *ROW_KEY), F.col("share")
    ranked = draw / (1 - draw) * (1 - share) / share
    plan = (
        rows.join(totals.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("certain", F.least(F.floor(due + 1e-12), F.lit(max_copies)).cast("long"))
        .withColumn("share", due - F.col("certain"))
        .withColumn("order", F.when(F.col("share") > 1e-12, ranked / (1 + ranked)))
        .select(*ROW_KEY, "source", "size", "words", "source_size", "target", "certain", "order")
        .checkpoint()
    )
    needs = plan.groupBy("source").agg(F.floor(F.first("target") - F.sum(F.col("certain") * F.col("words"))).alias("need"))
    chosen = _fill(plan.where("order IS NOT NULL").withColumnRenamed("source", "_of"), needs).withColumn("chosen", F.lit(True))
    copies = plan.join(chosen, ROW_KEY, "left").select(
        *ROW_KEY, "size", "source_size", "target",
        (F.col("certain") + F.coalesce(F.col("chosen").cast("long"), F.lit(0))).alias("copies"),
    )
    return keyed.drop("size", "source_size", "target", "copies").join(copies, ROW_KEY).drop(*ROW_KEY)


def _fill(rows: DataFrame, needs: DataFrame) -> DataFrame:
    """Keys of the documents taken if each source goes through its ``rows`` in order and takes all that still fit."""
    kind = dict(rows.dtypes)["_of"]
    same = F.col("source").eqNullSafe(F.col("_of"))
    state = needs.withColumns({"low": F.lit(0.0), "high": F.lit(END)}).checkpoint()
    whole, chosen = state.select("source", "need", "low", F.col("low").alias("full")), rows.where("false").select(ROW_KEY)
    while not state.isEmpty():
        stretch = _next_stretch(rows, state).checkpoint()
        whole = whole.unionByName(stretch.select("source", "need", "low", "full"))
        walked = (
            rows.join(F.broadcast(stretch), same).where("order >= full AND order < stop AND words <= left")
            .select("source", *ROW_KEY, "words", "order", "left")
            .groupBy("source").applyInPandas(_walk, f"source {kind}, _row_a long, _row_b long, words long").checkpoint()
        )
        chosen = chosen.unionByName(walked.select(ROW_KEY))
        spent = walked.groupBy(F.col("source").alias("_of")).agg(F.sum("words").alias("spent"))
        state = (
            stretch.where(F.col("stop") < END).join(spent, same, "left")
            .select("source", (F.col("left") - F.coalesce("spent", F.lit(0))).alias("need"), F.col("stop").alias("low"), "high")
            .checkpoint()
        )
    fitting = rows.join(F.broadcast(whole), same).where("order >= low AND order < full AND words <= need")
    return chosen.unionByName(fitting.select(ROW_KEY))


def _next_stretch(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``(source, need, low, full, left, stop, high)`` for each source with documents from ``low`` on that may fit.

    All that fit into ``need`` alone fit together up to ``full``, which leaves
    ``left`` words. From there to ``stop`` they are to be walked, and after that
    the part up to ``high`` is next. A crowded part is not walked but divided again.
    """
    width = (F.col("high") - F.col("low")) / BUCKETS
    cells = (
        rows.join(F.broadcast(state), F.col("source").eqNullSafe(F.col("_of")))
        .where("order >= low AND order < high AND words <= need")
        .groupBy("source", "need", "low", "high", F.floor((F.col("order") - F.col("low")) / width).alias("cell"))
        .agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"), F.min("order").alias("first"), F.max("order").alias("last"))
    )
    source = Window.partitionBy("source")
    so_far = source.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumns({
        "words_before": F.coalesce(F.sum("words").over(so_far), F.lit(0)),
        "rows_before": F.coalesce(F.sum("rows").over(so_far), F.lit(0)),
        "all_rows": F.sum("rows").over(source),
        "next": F.coalesce(F.lead("first").over(source.orderBy("cell")), F.col("high")),
    })
    crossing = F.col("words_before") + F.col("words") > F.col("need")
    cells = cells.withColumn("mark", F.min(F.when(crossing, F.col("rows_before"))).over(source))
    behind = F.col("rows_before") >= F.col("mark")
    few = F.col("rows_before") + F.col("rows") <= F.col("mark") + WALK_ROWS
    near = (F.col("all_rows") <= F.col("mark") + WALK_ROWS) | (F.col("rows_before") < F.col("mark") + SPARE_ROWS)
    one_place = (F.col("rows_before") == F.col("mark")) & (F.col("first") == F.col("last"))
    found = cells.groupBy("source", "need", "low", "high").agg(
        F.min(F.when(behind, F.col("first"))).alias("full"),
        (F.col("need") - F.coalesce(F.min(F.when(behind, F.col("words_before"))), F.sum("words"))).alias("left"),
        F.max(F.when(behind & (few & near | one_place), F.col("next"))).alias("stop"),
        F.min(F.when(behind, F.col("next"))).alias("crowded"),
    )
    divide = F.col("full").isNotNull() & F.col("stop").isNull()
    return found.select(
        "source", "need", "low", F.coalesce("full", "high").alias("full"), "left",
        F.coalesce("stop", "full", "high").alias("stop"), F.when(divide, F.col("crowded")).otherwise(F.lit(END)).alias("high"),
    )
