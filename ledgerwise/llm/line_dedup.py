"""Drop lines that many documents share, such as licence notices and site menus.

What is known about lines lies in sorted runs: bucketed tables of (line hash, documents
that hold it, greatest doc_id among them), small new ones and large compacted ones. A new
batch of documents is merge-joined with the runs, bucket by bucket and without shuffling
them; lines that the runs already show as repeated add nothing, the others become the
next run. When a level has enough runs they are merged into one run of the next level, so
each line is rewritten only a logarithmic number of times as the corpus grows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored, table

#: A line counts as repeated from so many documents and, trimmed, so many characters.
MIN_DOCS = 3
MIN_CHARS = 20
#: Batches that a whole table is fed in, and runs of one level that are merged into one.
BATCHES = 4
FAN_IN = 3

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


class LineRuns:
    """The levelled runs. ``add`` takes (line, n_docs, last_doc) with one row per line."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fan_in: int = FAN_IN):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{level}_{uuid.uuid4().hex[:12]}"
        lines.write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        # A merge join of sorted runs. (A union of bucketed tables won't do: Spark 4.1 takes it
        # for bucketed as a whole and groups each of its parts for itself.)
        merged = self.spark.table(names[0])
        for name in names[1:]:
            one, two = merged.alias("one"), self.spark.table(name).alias("two")
            merged = one.join(two, "line", "full").select(
                "line",
                (F.coalesce("one.n_docs", F.lit(0)) + F.coalesce("two.n_docs", F.lit(0))).alias("n_docs"),
                F.greatest("one.last_doc", "two.last_doc").alias("last_doc"),
            )
        return merged

    def add(self, batch: DataFrame) -> None:
        for names in self.levels:
            for name in names:
                run = self.spark.table(name).where(F.col("n_docs") >= self.min_docs).select(
                    "line", F.col("last_doc").alias("seen_last")
                )
                new = (batch["line"] == run["line"]) & (batch["last_doc"] <= run["seen_last"])
                batch = batch.join(run, new, "left_anti")
        self._write(batch.repartition(self.buckets, "line"), 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fan_in:
                old, self.levels[level] = self.levels[level], []
                self._write(self._merged(old).repartition(self.buckets, "line"), level + 1)
                for name in old:  # runs that this object wrote
                    self.spark.sql(f"DROP TABLE {name}")

    def repeated(self) -> DataFrame:
        """(line, last_doc) of the lines in at least ``min_docs`` documents."""
        names = [name for level in self.levels for name in level]
        return self._merged(names).where(F.col("n_docs") >= self.min_docs).select("line", "last_doc")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, batches: int = BATCHES
) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and with n_lines (before) and
    n_dropped.

    Lines are compared by :func:`line_key` and a repeated one stays in the document of the
    greatest doc_id that holds it. Null and empty texts are one empty line and stay as they
    are; a text that loses all its lines becomes empty. Each row counts as a document, also
    where rows repeat; a null doc_id is never the greatest. Other columns stay, but
    columns named n_lines or n_dropped are replaced."""
    spark = docs.sparkSession
    key = F.transform(
        _lines(F.col("text")),
        lambda x: F.when(F.char_length(line_key(x)) >= min_chars, F.md5(line_key(x).cast("binary"))),
    )
    # A row is known again by its id and text, since rows of one doc_id can differ.
    row = [F.col("doc_id").alias("doc"), F.xxhash64("text").alias("row")]
    found = stored(
        docs.select(*row, F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).alias("batch"),
                    F.posexplode(key).alias("pos", "hex"))
        .where("hex is not null").select("doc", "row", "pos", "batch", F.unhex("hex").alias("line")),
        "lines",
    )
    runs = LineRuns(spark, min_docs)
    for k in range(batches):
        batch = found.where(F.col("batch") == k)
        once = batch.groupBy("line", "doc", "row").agg(F.lit(1).alias("one"))
        runs.add(once.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc")))
    drops = (
        found.join(stored(runs.repeated(), "repeated-lines"), "line")
        .where(~F.col("doc").eqNullSafe(F.col("last_doc")))
        .groupBy("doc", "row").agg(F.collect_set("pos").alias("_drops"))
        .select(F.col("doc").alias("_doc"), F.col("row").alias("_row"), "_drops")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_row"))
    n_lines = F.size(_lines(F.col("text")))
    # The one-element transform binds the lines, which are then read by index, not split anew.
    kept = F.transform(
        F.array(F.struct(_lines(F.col("text")).alias("lines"),
                         F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("_drops")).alias("stay"))),
        lambda x: F.array_join(F.transform(x["stay"], lambda i: F.get(x["lines"], i)), "\n"),
    )[0]
    return docs.join(drops, same, "left").withColumns({
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.coalesce(F.array_size("_drops"), F.lit(0)).cast("long"),
        "text": F.when(F.col("_drops").isNull(), F.col("text")).otherwise(kept),
    }).drop("_doc", "_row", "_drops")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is dropped from each document, and a digest of the text that stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
