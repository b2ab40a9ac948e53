"""Turn a table of documents into training sequences, one written stage after another.

Each stage takes the documents that the one before it kept and returns those that it
keeps, in the same columns; the last returns the packed sequences. ``run`` writes every
stage's result to the shared scratch folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.decontamination import find_passages
from ledgerwise.llm.language_id import predict, train
from ledgerwise.llm.line_dedup import drop_repeated_lines
from ledgerwise.llm.packing import pack
from ledgerwise.llm.simhash import near_duplicate_groups
from ledgerwise.llm.tables import prepare, stored, table
from ledgerwise.llm.tokenizing import default_vocabulary


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are in no language, those without text or without letters, and fill
    in the language of those that have none. A known language stays as it is.

    Without any label to learn from, texts with letters are of unknown language and stay."""
    prepare(spark)
    labelled = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    identified = predict(labelled, train(labelled), labelled.columns)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = F.coalesce("lang", F.when(F.col("lang_pred") != "und", F.col("lang_pred")))
    return identified.where((F.col("lang_pred") != "und") | has_letter).withColumn("lang", known).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    prepare(spark)
    kept = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Rows of one id
    are one document; rows without an id stay."""
    prepare(spark)
    groups = near_duplicate_groups(docs)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark, exactly or nearly."""
    found = find_passages(docs, table(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0 and n_near = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    prepare(spark)
    return pack(docs, default_vocabulary())


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
