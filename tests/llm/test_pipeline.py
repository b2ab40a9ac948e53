"""The corpus pipeline from end to end, on made-up documents that have only an id and a text."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def texts():
    rng = random.Random(12)

    def prose(n):
        return " ".join("".join(rng.choices("aeionrstlmdu", k=rng.randint(2, 9))) for _ in range(n))

    notice, passage, copied = prose(9), prose(30), prose(80)
    found = {i: prose(60) for i in range(6)}
    found |= {10: f"{prose(40)}\n{notice}", 11: f"{prose(40)}\n{notice}", 12: f"{prose(40)}\n{notice}"}
    found |= {20: copied, 21: copied, 30: f"{prose(20)} {passage} {prose(20)}", 40: "12 34 !?", 41: None, 42: ""}
    return found, notice, passage


def test_each_stage_takes_effect(spark, tmp_path):
    found, notice, passage = texts()
    spark.createDataFrame(list(found.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(found) - set(kept["language_id"]) == {40, 41, 42}
    assert [i for i, t in kept["line_dedup"].items() if notice in t] == [12]
    assert set(kept["line_dedup"]) - set(kept["near_dedup"]) == {21}
    assert set(kept["near_dedup"]) - set(kept["decontamination"]) == {30}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept["decontamination"])


def test_missing_languages_are_filled_in(spark, tmp_path):
    rng = random.Random(3)
    words = {"en": ["the", "and", "with", "house"], "de": ["der", "und", "mit", "häuser"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang if i % 10 else None, lang) for i in range(200) for lang in [rng.choice(["en", "de"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    filled = corpus_pipeline.keep_identified(spark, docs, str(tmp_path))
    assert filled.columns == docs.columns and filled.where(F.col("lang") == F.col("truth")).count() == 200
