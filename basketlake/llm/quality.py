"""Document quality: a text classifier whose evidence is combined with what its site is like.

1. A logistic model judges each text by a dozen measures of its form (share of
   capitals, symbols, repeated words and lines, ...) and by its telltale words:
   words, or beginnings of words, that labelled bad documents use and good ones
   do not. It is fitted here on a bounded sample of labelled documents.
2. Sites are judged by the mean evidence of their documents: a source, and within
   it each path. Hierarchical empirical Bayes shrinks a path towards its source
   and a source towards the whole corpus, the more so the fewer documents it has
   and the less sites differ. All of this is grouped aggregation.
3. The site's odds, relative to the corpus, move the odds of the document.

Defined results: a null text is judged like an empty one; a null source or path is
a site of its own; every row gets a score, repeated rows the same one; documents
without a label, or with a null label, do not train; one labelled several times
counts as good only if all its labels say so; without any labelled bad or good
document everything is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.session import checkpoint_root, scratch_dir

WORDS = re.compile(r"\w+")
#: Word beginnings of this many letters also count as telltale.
STEM = 5
MEASURES = 15
#: Parts in which the labelled sample is stored.
SAMPLE_PARTS = 32


def _tokens(text: str) -> set[str]:
    words = set(WORDS.findall(text.lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def measures(text: str | None, telltale: dict[str, float]) -> np.ndarray:
    """What the model sees of a text; all measures but its length are shares or capped."""
    text = text or ""
    raw, lower = text.split(), text.lower()
    words = WORDS.findall(lower)
    lines = [x for x in text.split("\n") if x.strip()]
    n, m, size = max(1, len(raw)), max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    hits = [telltale[w] for w in counts if w in telltale]
    hits += [telltale[s] for s in {w[:STEM] + "*" for w in counts if len(w) > STEM} if s in telltale]
    letters = sum(map(len, words))
    return np.array([
        1.0,
        min(3.0, np.log1p(len(raw)) / 3),
        sum(map(str.isupper, raw)) / n,
        1 - letters / max(1, size - len(raw)),
        (len(raw) - sum(1 for w in raw if w[-1].isalnum())) / n,
        sum(1 for w in raw if not any(map(str.isalnum, w))) / n,
        min(1.0, m / 100) * (1 - len(counts) / m),
        max(counts.values(), default=0) / m,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map(str.isdigit, text)) / size,
        min(3.0, letters / m / 5),
        float(len(raw) < 5),
        min(4.0, max(hits, default=0.0)),
        min(3.0, len(hits) / 2),
        min(1.0, 20 * len(hits) / m),
    ])


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the measures, and the evidence of each ``telltale`` word that a document is bad."""

    weights: np.ndarray = field(default_factory=lambda: np.eye(1, MEASURES)[0] * 5)
    telltale: dict[str, float] = field(default_factory=dict)

    def evidence(self, text: str | None) -> float:
        """Log odds that the text is good, within +-12."""
        return float(np.clip(measures(text, self.telltale) @ self.weights, -12, 12))


def _telltale_words(sample: DataFrame, least_documents: int, least_evidence: float) -> dict[str, float]:
    """Words with at least ``least_evidence`` log odds for a bad document; the sample bounds their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, good in zip(batch.column("text"), batch.column("good")):
                seen[good.as_py()].update(_tokens(text.as_py() or ""))
        words = list(seen[0].keys() | seen[1].keys())
        columns = [[counts[w] for w in words] for counts in seen]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], names=["word", "bad", "fine"]
        )

    totals = dict(sample.groupBy("good").count().collect())
    ratio = (totals.get(True, 0) + 1) / (totals.get(False, 0) + 1)
    found = (
        sample.select("text", "good").mapInArrow(count, "word string, bad long, fine long")
        .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
        .where(F.col("bad") >= least_documents)
        .withColumn("evidence", F.log((F.col("bad") + 0.1) / (F.col("fine") + 0.5) * ratio))
        .where(F.col("evidence") >= least_evidence)
    )
    return {r["word"]: r["evidence"] for r in found.collect()}


def _fit(seen: np.ndarray, good: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(seen.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
        slope = seen.T @ (good - p) - ridge * weights
        curve = (seen * (p * (1 - p) + 1e-9)[:, None]).T @ seen + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(
    docs: DataFrame, labels: DataFrame, good: Column, sample_rows: int = 20_000, least_documents: int = 3,
    least_evidence: float = 3.0, id_col: str = "doc_id", text_col: str = "text",
) -> QualityModel:
    """Fit the text model on about ``sample_rows`` labelled documents, fixed by their ids.

    ``good`` tells from the columns of ``labels`` whether a document is good. Each
    half of the sample is weighed with the telltale words of the other half, so
    that words which only happen to be rare are not trusted; the model then
    keeps the telltale words of both. The sample's ids are few enough to send to
    every task, and its texts are stored, so the corpus is read once.
    """
    known = labels.select(F.col(id_col).alias("id"), good.alias("good")).where("good IS NOT NULL")
    known = known.groupBy("id").agg(F.bool_and("good").alias("good"))
    share = sample_rows / max(1, known.count())
    draw = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1_000_000)) / 1_000_000
    picked = known.where(draw < share).withColumn("half", F.pmod(F.xxhash64(F.lit(12), "id"), F.lit(2)))
    folder = scratch_dir(docs.sparkSession, "labelled-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    texts.repartition(SAMPLE_PARTS, "id").write.mode("overwrite").parquet(folder)
    sample = docs.sparkSession.read.parquet(folder)
    limits = (least_documents, least_evidence)
    other = [_telltale_words(sample.where(f"half = {half}"), *limits) for half in (1, 0)]
    telltale = _telltale_words(sample, *limits)

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = [measures(text, other[half]) for text, half in zip(frame["text"], frame["half"])]
            yield pd.DataFrame({"seen": seen, "good": frame["good"]})

    rows = sample.select("text", "half", "good").mapInPandas(look, "seen array<double>, good boolean").toPandas()
    if rows["good"].nunique() < 2:
        return QualityModel()
    return QualityModel(_fit(np.stack(rows["seen"].to_numpy()), rows["good"].to_numpy(float)), telltale)


def _site_odds(scored: DataFrame) -> DataFrame:
    """``(site, path, site_shift)``: log odds of each path against the corpus after shrinking.

    The strength of the shrinking is the number of documents at which a site's own
    mean is as telling as its parent's, estimated from how much sites differ
    beyond what their size explains.
    """
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = scored.groupBy("site", "path").agg(F.sum(chance).alias("good"), F.count(F.lit(1)).alias("n"))
    sites = paths.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    corpus = sites.agg(F.sum("site_good"), F.sum("site_n"), F.count(F.lit(1))).first()
    good, rows, count = (float(x or 0) for x in corpus)
    mean = good / max(1.0, rows)
    noise = mean * (1 - mean)
    between = sites.agg(F.sum(F.col("site_n") * F.pow(F.col("site_good") / F.col("site_n") - mean, 2))).first()[0] or 0.0
    differ = max((between - count * noise) / max(1.0, rows), noise * 1e-3, 1e-9)
    strength = max(1.0, noise / differ)
    site_mean = (F.col("site_good") + strength * mean) / (F.col("site_n") + strength)
    path_mean = (F.col("good") + strength * F.col("site_mean")) / (F.col("n") + strength)

    def logit(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(p / (1 - p))

    known = sites.withColumn("site_mean", site_mean).withColumnRenamed("site", "_site")
    return paths.join(known, F.col("site").eqNullSafe(F.col("_site"))).select(
        F.col("site").alias("_site"), F.col("path").alias("_path"), (logit(path_mean) - logit(F.lit(mean))).alias("site_shift")
    )


def score_quality(
    docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", path_col: str = "lang"
) -> DataFrame:
    """``(id_col, evidence, site_shift, quality)``: log odds of text and site, and the probability from both."""
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shared.value.evidence(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "site", "path"]).columns, found], names=["id", "site", "path", "evidence"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(judge, rows.drop("text").withColumn("evidence", F.lit(0.0)).schema).checkpoint()
    odds = _site_odds(scored)
    both = scored.join(odds, F.col("site").eqNullSafe(F.col("_site")) & F.col("path").eqNullSafe(F.col("_path")))
    return both.select(
        F.col("id").alias(id_col), "evidence", "site_shift", (1 / (1 + F.exp(-F.col("evidence") - F.col("site_shift")))).alias("quality")
    )


def drop_bad_documents(
    docs: DataFrame, model: QualityModel, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
    site_col: str = "source", path_col: str = "lang",
) -> DataFrame:
    """``docs`` without those whose quality is below ``least``; rows without an id stay."""
    bad = score_quality(docs, model, id_col, text_col, site_col, path_col).where(F.col("quality") < least)
    return docs.join(bad.select(id_col).distinct(), id_col, "left_anti")
