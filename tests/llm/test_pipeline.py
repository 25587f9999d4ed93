"""The whole pipeline on a small corpus; its texts, the insult "grolk" and the password are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.conftest import scratch_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxicity double, contamination string, clean int, copies int"


def prose(rng: random.Random, n: int = 60) -> str:
    return " ".join("".join(rng.choice("bdfgklm") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_each_stage_takes_effect(spark):
    rng = random.Random(9)
    item = prose(rng, 30)
    texts = {i: prose(rng) for i in range(240)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:
        texts[i] = f"{prose(rng, 20)} you grolk {prose(rng, 20)}"
    near = " ".join(texts[1].split()[:-1] + ["changed"])
    texts |= {300: texts[1], 301: near, 302: f"{prose(rng, 20)} {item} {prose(rng, 20)}", 303: f'{prose(rng, 30)} password = "hunter2hunter2" {prose(rng, 9)}',
              304: None, 305: "", 306: prose(rng, 4000)}
    rows = [(i, t, "en" if i % 2 else None, "s", None if t is None else len(t), 9.0, "kept", 5, 7) for i, t in texts.items()]
    folder = scratch_dir()
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left, known = docs, set(texts)
    removed = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
        ids = {r.doc_id for r in left.collect()}
        removed[name], known = known - ids, ids
    assert removed == {"toxicity": toxic, "near duplicates": {300, 301}, "benchmark decontamination": {302}, "secrets": set()}
    kept = {r.doc_id: r for r in left.collect()}
    assert "hunter2" not in kept[303].text and "[secret]" in kept[303].text and kept[303].n_chars == len(kept[303].text)
    assert all((kept[i].text, kept[i].toxicity, kept[i].contamination, kept[i].clean) == (texts[i], 9.0, "kept", 5) for i in kept if i != 303)

    final = {r.doc_id: r.copies for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(final) <= set(kept) - {304, 305} and len(final) > 100 and min(final.values()) >= 1


def test_empty_tables(spark):
    folder = scratch_dir()
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
