"""Accuracy of the quality classifier on held-out labels, and the pull of a document's site."""

import os

import pytest
from pyspark.sql import functions as F

from basketlake.llm import quality

DOCS = "doc_id long, text string, source string, lang string, evidence int, site string"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = quality.fit_quality(docs, labels.where(~held), good)
    truth = labels.where(held).select("doc_id", good.alias("good"))
    rows = quality.score_quality(docs, model).join(truth, "doc_id").collect()
    kept = [r.quality >= 0.5 for r in rows if r.good]
    dropped = [r.quality < 0.5 for r in rows if not r.good]
    assert sum(kept) / len(kept) > 0.99
    assert sum(dropped) / len(dropped) > 0.9


@pytest.fixture(scope="module")
def sites(spark):
    # Invented texts: site "bad" shouts, "new" has one document, the rest is plain prose.
    rows = [(i, "calm words about nothing much at all " * 3, f"s{i % 4}", "en", 1, "x") for i in range(200)]
    rows += [(1000 + i, "BUY NOW !! " * 9, "bad", "en", 1, "x") for i in range(50)]
    return rows + [(2000, "calm words", "bad", "en", 1, "x"), (2001, "calm words", "new", "en", 1, "x"), (2002, "calm words", "s1", "en", 1, "x")]


def test_sites_shift_their_documents_and_sparse_ones_less(spark, sites):
    docs = spark.createDataFrame(sites, DOCS)
    labels = spark.createDataFrame([(r[0], r[0] < 1000) for r in sites if r[0] % 2], "doc_id long, fine boolean")
    got = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels, F.col("fine"))).collect()}
    assert got[2000].evidence == got[2001].evidence == got[2002].evidence
    assert got[2000].quality < got[2001].quality <= got[2002].quality
    assert abs(got[2001].site_shift) < abs(got[2000].site_shift)


def test_odd_rows_and_missing_labels(spark):
    odd = [(1, None, None, None, None, None), (1, None, None, None, None, None), (2, "", "a", None, 1, ""), (None, "x y", "a", "en", 1, ""), (3, "w " * 200_000, "a", "en", 1, "")]
    docs, none = spark.createDataFrame(odd, DOCS), spark.createDataFrame([], "doc_id long, fine boolean")
    model = quality.fit_quality(docs, none, F.col("fine"))
    assert quality.score_quality(docs, model).where("quality >= 0.5").count() == len(odd)
    assert quality.drop_bad_documents(docs, model).count() == len(odd)
    assert quality.score_quality(docs.where("false"), model).collect() == []


def test_digits_are_counted_in_the_whole_text():
    for text, share in {"ab 1 " * 1500: 0.2, "x7" * 10_000: 0.5, "word " * 5_000 + "7" * 25_000: 0.5}.items():
        assert abs(quality.measures(text, {})[9] - share) < 1e-9
