"""Held-out quality of the text classifiers on the corpus tables, and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardfuse.llm import jobs, quality, toxicity
from cardfuse.sources.tables import read_table


def hit_rates(spark, folder, scores, label):
    rows = scores.where("held_out").join(read_table(spark, folder, "labels"), "doc_id").groupBy(label).agg(F.avg("predicted").alias("p")).collect()
    return {r[label]: r.p for r in rows}


def test_held_out_quality(spark, data_root):
    rates = hit_rates(spark, f"{data_root}/sf0.1", jobs.quality_scores(spark, f"{data_root}/sf0.1"), "quality")
    assert rates[1] > 0.95 and rates[0] < 0.05


def test_held_out_toxicity(spark, data_root):
    rates = hit_rates(spark, f"{data_root}/sf0.1", jobs.toxicity_scores(spark, f"{data_root}/sf0.1"), "toxic")
    assert rates[1] > 0.85 and rates[0] < 0.02


def test_odd_texts_have_scores():
    model = toxicity.ToxicityModel(toxicity.Vocabulary(pa.array(["vile"])), np.array([900.0]), np.zeros(0, dtype=np.int64), np.ones(0), half=0.02)
    assert [model.score(t) for t in (None, "", "123 !!")] == [0, 0, 0]
    assert model.score("vile") > 0.5 > model.score("fine " * 50_000)
    rng = np.random.default_rng(0)
    rows = np.array([quality.measurements("word " * int(n)) for n in rng.integers(1, 90, 200)])
    scores = quality.train(rows, rows, 0.5).score([None, "", "a" * 200_000, "\n" * 9, "|"])
    assert ((scores >= 0) & (scores <= 1)).all() and scores[0] == scores[1]


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for known in (docs, docs.limit(0)):
        model = quality.fit(known, spark.createDataFrame([], "doc_id long, quality int"))
        assert {r.quality_score for r in quality.quality(docs, model).collect()} == {0.5}


def test_unbiased_risk_separates_unlabelled_text():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 0.5, (2000, 3)), rng.normal(-1, 0.5, (2000, 3))
    model = quality.train(good[:1000], np.concatenate((good[1000:], bad[:1000])), 0.5)
    assert (model.logit(good) > 0).mean() > 0.95 and (model.logit(bad) > 0).mean() < 0.05


def test_discounts_grow_with_counts():
    d = toxicity.discounts({1: 100, 2: 40, 3: 20, 4: 12})
    assert d[0] == 0 and 0 < d[1] < d[2] < d[3] < 3


def test_no_labels_give_no_telling_words(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len(model.vocabulary) == 0 and toxicity.drop_toxic(docs, model).count() == 2


def test_toxic_words_with_a_single_context(spark):
    # The texts and the insult "grolk" are made up.
    rng = np.random.default_rng(2)
    text = lambda: " ".join(rng.choice(["you", *(a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst")], 40))
    rows = [(i, f"{text()} you grolk {text()}" if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 320").select("doc_id", "toxic"))
    kept = {r.doc_id for r in toxicity.drop_toxic(docs.where("doc_id >= 320"), model).collect()}
    assert kept == {i for i in range(320, 400) if i % 4}
    assert model.ratio.min() < 1 < model.ratio.max()


def plain_text(rng) -> list[str]:
    return list(rng.choice([a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"], 60))


def test_toxic_word_pairs(spark):
    # Made-up texts: the same two words are an insult in one order and harmless in the other.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(800):
        text = plain_text(rng)
        text[30:30] = ["drop", "dead"] if i % 4 == 0 else ["dead", "drop"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
    kept = {r.doc_id for r in toxicity.drop_toxic(docs.where("doc_id >= 600"), model).collect()}
    assert kept == {i for i in range(600, 800) if i % 4}


def test_labels_without_a_signal_drop_nothing(spark):
    rng = np.random.default_rng(5)
    docs = spark.createDataFrame([(i, " ".join(plain_text(rng)), int(i % 4 == 0)) for i in range(800)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
    assert toxicity.drop_toxic(docs, model).count() == 800


def test_word_likelihoods_match_a_plain_computation():
    # A class in which three words follow 4, 1 and 0 different words, and their shares of the whole corpus.
    contexts, shared = [4, 1, 0], [0.5, 0.3, 0.2]
    off = toxicity.discounts({4: 1, 1: 1, 0: 1})
    taken = [off[3], off[1], 0.0]
    want = []
    for n, d, p in zip(contexts, taken, shared):
        own = (n - d) / 5 + sum(taken) / 5 * p
        trust = 5 * p / (5 * p + 0.3)
        want.append(trust * own + (1 - trust) * p)
    np.testing.assert_allclose(toxicity.likelihood(np.array(contexts), np.array(shared), 0.3), want)
