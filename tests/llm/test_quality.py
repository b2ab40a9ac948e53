"""The quality classifier: rules as columns, and its hit rate on texts it hasn't seen. All texts are made up."""

import random

from ledgerwise.llm import quality

TREE = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5, numClasses=2, numFeatures=2
  If (feature 0 <= 0.5)
   If (feature 0 <= 0.25)
    Predict: 1.0
   Else (feature 0 > 0.25)
    Predict: 0.0
  Else (feature 0 > 0.5)
   Predict: 0.0
"""


def text(rng, good):
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(rng.randint(15, 90))]
    return " ".join(words) + "." if good else rng.choice([" | ", "!!! ", "$$ "]).join(w.upper() for w in words)


def test_paths_keep_the_tightest_bounds():
    assert quality.tree_paths(TREE, ["a", "b"]) == [
        (("a", "<=", 0.5),), (("a", "<=", 0.25),), (("a", "<=", 0.5), ("a", ">", 0.25)), (("a", ">", 0.5),),
    ]


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.train(docs.where("doc_id < 600 or quality is null"))
    assert 0 < len(model.rules) < 100
    found = quality.score(docs.selectExpr("*", "'kept' as length", "1 as known"), model).collect()
    assert len(found) == 902 and all(0 <= r.score <= 1 and r["length"] == "kept" for r in found)
    unseen = [r for r in found if 600 <= r.doc_id < 900]
    assert sum((r.score >= 0.5) == r.quality for r in unseen) > 0.97 * len(unseen)


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a", 1), (2, None, 1)], "doc_id long, text string, quality int")
    for labelled, least, most in ((docs, 0.9, 1), (docs.selectExpr("doc_id", "text", "0 as quality"), 0, 0.1), (docs.limit(0), 0.5, 0.5)):
        scores = [r.score for r in quality.score(docs, quality.train(labelled)).collect()]
        assert len(scores) == 2 and all(least <= s <= most for s in scores)
