"""Score texts for quality with a sparse ensemble of rules.

Small decision trees are grown on statistics of labelled texts. Every path from a root becomes a
rule, the conjunction of its tests. A logistic regression with a lasso penalty then gives each rule
a weight, most of them zero. What remains is one Spark column expression, which scores any number
of texts without Python and can be read: see ``QualityModel.rules``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.tables import prepare, stored, table

#: Labelled texts learned from, however many there are.
LEARNED_TEXTS = 20_000
TREES = 24
TREE_DEPTH = 3
#: The lasso's strength: the greater, the fewer rules.
PENALTY = 0.002
SEED = 17

#: Spark ML prints a tree as nested lines such as "If (feature 3 <= 0.25)".
_TEST = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)$")

Test = tuple[str, str, float]  # statistic, "<=" or ">", bound


def text_statistics(text: str = "text") -> dict[str, Column]:
    """What the rules are about, by name; null is read as empty text. All but the length are shares
    or means, so that long and short texts compare."""
    whole = F.coalesce(F.col(text), F.lit(""))
    length = F.char_length(whole)

    def per_character(pattern: str) -> Column:
        return (length - F.char_length(F.regexp_replace(whole, pattern, ""))) / F.greatest(length, F.lit(1))

    words = F.filter(F.split(whole, r"\s+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.trim(x) != "")
    count = F.greatest(F.size(words), F.lit(1))
    return {
        "length": length.cast("double"),
        "upper_case": per_character(r"\p{Lu}+"),
        "digits": per_character(r"\p{N}+"),
        "symbols": per_character(r"[^\p{L}\p{M}\p{N}\s.,;:'’()-]+"),
        "punctuation": per_character(r"[.,;:'’()-]+"),
        "word_length": length / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
    }


@dataclass(frozen=True)
class QualityModel:
    base: float  # the log-odds of a text that no rule holds for
    rules: list[tuple[tuple[Test, ...], float]]  # conjunctions and their weights

    def score(self) -> Column:
        """The probability of good quality, from the statistics' columns."""
        odds = reduce(lambda a, r: a + F.when(holds(r[0]), r[1]).otherwise(0.0), self.rules, F.lit(self.base))
        return 1 / (1 + F.exp(-odds))


def holds(rule: tuple[Test, ...]) -> Column:
    tests = [F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in rule]
    return reduce(Column.__and__, tests)


def tree_paths(tree: str, names: list[str]) -> list[tuple[Test, ...]]:
    """Every path from the root to a node, from a tree's description. Of several bounds that a path
    sets on one side of a statistic, only the tightest stays."""
    paths, above = [], []
    for line in tree.splitlines():
        found = _TEST.match(line)
        if found:
            indent, feature, sign, bound = found.groups()
            above = [a for a in above if a[0] < len(indent)] + [(len(indent), (names[int(feature)], sign, float(bound)))]
            tight: dict[tuple[str, str], float] = {}
            for _, (name, side, value) in above:
                pick = min if side == "<=" else max
                tight[name, side] = pick(value, tight.get((name, side), value))
            paths.append(tuple(sorted((name, side, value) for (name, side), value in tight.items())))
    return paths


def train(labelled: DataFrame, most: int = LEARNED_TEXTS) -> QualityModel:
    """Learn from the columns doc_id, text and quality (1 for good, 0 for bad; others don't count).

    About ``most`` rows are used, chosen by a hash of their doc_id. With labels of one kind only, or
    none, the model has no rules and scores all texts alike."""
    labelled = labelled.where("quality in (0, 1)")
    found = labelled.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).first()
    good = found.good or 0
    if good in (0, found.n):
        return QualityModel({True: 0.0}.get(not found.n, 4.0 if good else -4.0), [])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1.0, most / found.n) * (1 << 30))
    statistics = text_statistics()
    names = list(statistics)
    known = stored(chosen.select(F.col("quality").cast("double").alias("label"), *[c.alias(n) for n, c in statistics.items()]),
                   "text-statistics").coalesce(4).cache()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, subsamplingRate=0.7, seed=SEED)
    trees = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(known)).trees
    rules = sorted({path for tree in trees for path in tree_paths(tree.toDebugString, names)})
    if not rules:
        known.unpersist()
        return QualityModel(0.0, [])
    columns = [f"rule_{i}" for i in range(len(rules))]
    applied = known.select("label", *[holds(r).cast("double").alias(c) for r, c in zip(rules, columns)])
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60)
    fitted = lasso.fit(VectorAssembler(inputCols=columns, outputCol="features").transform(applied).select("label", "features"))
    known.unpersist()
    weights = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return QualityModel(float(fitted.intercept), weights)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for better texts. Empty texts have one too."""
    statistics = F.struct(*[c.alias(n) for n, c in text_statistics().items()])
    # The partition id is no constant, so the statistics aren't worked out again for every rule.
    known = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.when(F.spark_partition_id() >= 0, statistics).alias("known"))
    return known.select("row", "known.*").withColumn("score", model.score()).select("row.*", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training (a fixed fifth of the ids), to measure on."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, by a model of the labelled documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    model = train(docs.select("doc_id", "text").where(~held_out()).join(labels, "doc_id"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
