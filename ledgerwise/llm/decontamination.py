"""Find benchmark passages in training documents with a positional inverted index.

The index lists (word, document, position) for every word that occurs in the benchmark. Its
files are shards by document, each sorted by word, so it is written without moving text
and a few words' postings are read without the rest. A phrase is looked up from its rarest
word: that word's positions, less its offset in the phrase, are the possible starts, which
are intersected with the next rarest word's in the same way. The few starts that remain are
compared word by word with the documents. A phrase also occurs nearly where all its words stand
in order, each at most a few words off its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored, table
from ledgerwise.session import scratch_dir

WINDOW_WORDS = 10
#: Words that a phrase's words may be off their place, seen from its rarest word.
DRIFT = 1

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Runs of 0-9, a-z and non-ASCII characters, with A-Z in lower case; null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), _BREAKS + _UPPER, " " * len(_BREAKS) + _UPPER.lower())
    return F.array_remove(F.split(plain, " "), "")


def benchmark_phrases(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """phrase_id, words and items (the item_ids holding it) of every run of ``size`` words.

    A shorter item is one phrase, one without words none. A null item_id is not listed."""
    found = benchmark.select("item_id", words(F.col("text")).alias("all"))
    last = F.greatest(F.size("all") - size, F.lit(0))
    runs = found.where(F.size("all") > 0).select("item_id", "all", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return (
        runs.groupBy(F.slice("all", F.col("at") + 1, F.lit(size)).alias("words"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        .withColumn("phrase_id", F.md5(F.array_join("words", " ").cast("binary")))
    )


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Write the postings (word, doc_id, pos) of the words in ``terms`` and return them."""
    path = scratch_dir(docs.sparkSession, "postings")
    postings = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "word")).join(terms, "word")
    (
        postings.select("word", "doc_id", "pos").sortWithinPartitions("word", "doc_id", "pos")
        .write.options(**{"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary#doc_id": "false",
                          "parquet.enable.dictionary#pos": "false"})
        .parquet(path)
    )
    return docs.sparkSession.read.parquet(path)


def lookup(index: DataFrame, phrases: DataFrame, drift: int = 0) -> DataFrame:
    """(doc_id, phrase_id, start) where the two rarest words of a phrase stand as far apart
    as in the phrase, or up to ``drift`` words nearer or farther.

    Every exact occurrence is among them; phrases with a word that no document has are
    not looked up."""
    frequency = index.groupBy("word").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("phrase_id").orderBy("n", "at")
    terms = (
        phrases.select("phrase_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
        .join(frequency, "word")
        .withColumns({"rank": F.row_number().over(rarest), "found": F.count("*").over(Window.partitionBy("phrase_id"))})
        .where("found = size and rank <= 2")
    )
    terms = stored(terms.select("phrase_id", "size", "word", "at", "rank"), "rarest-words")
    starts = index.join(terms.where("rank = 1"), "word").select(
        "doc_id", "phrase_id", "size", (F.col("pos") - F.col("at")).alias("start")
    ).where("start >= 0")
    second = terms.where("rank = 2").select("phrase_id", "word", "at")
    expected = starts.join(second, "phrase_id").select(
        "doc_id", "phrase_id", "start", "word",
        F.explode(F.sequence(F.col("start") + F.col("at") - drift, F.col("start") + F.col("at") + drift)).alias("pos"),
    )
    others = index.join(second.select("word").distinct(), "word", "left_semi")
    both = expected.join(others, ["doc_id", "word", "pos"], "left_semi").select("doc_id", "phrase_id", "start")
    return both.union(starts.where("size = 1").select("doc_id", "phrase_id", "start")).distinct()


def _stands_near(own: Column, phrase: Column, drift: int) -> Column:
    """Whether the phrase's words stand in ``own`` in order, each within ``drift`` of its place."""

    def follow(last: Column, i: Column) -> Column:
        """The first place of word i after ``last``; null from the first missing word on."""
        place = phrase["start"] + i
        first = F.greatest(last + 1, place - drift)
        among = F.slice(own, first + 1, F.greatest(place + drift - first + 1, F.lit(0)))
        at = F.array_position(among, phrase["words"][i]).cast("int")
        return F.when(last.isNotNull(), F.when(at > 0, first + at - 1))

    return F.aggregate(F.sequence(F.lit(0), phrase["size"] - 1), F.lit(-1), follow).isNotNull()


def find_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, drift: int = DRIFT
) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside any benchmark phrase) and items (the
    item_ids, as sorted strings, whose phrases occur), and for phrases that occur only nearly,
    with words up to ``drift`` off their place, n_near (how many) and near_items (their
    item_ids without those in items).

    Rows that share a doc_id are searched each for itself, those with a null doc_id not at
    all. Other columns stay, but columns named like the new ones are replaced."""
    phrases = stored(benchmark_phrases(benchmark, size), "phrases")
    terms = stored(phrases.select(F.explode("words").alias("word")).distinct(), "benchmark-words")
    index = build_index(docs, terms)
    found = (
        lookup(index, phrases, drift).join(phrases, "phrase_id")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_list(F.struct("start", F.size("words").alias("size"), "words",
                                     F.col("items").cast("array<string>").alias("items"))).alias("_found"))
    )
    found = stored(found, "passages")

    def searched(own: Column) -> Column:
        def exact(h: Column) -> Column:
            return F.slice(own, h["start"] + 1, h["size"]) == h["words"]

        hits = F.filter("_found", exact)
        near = F.filter("_found", lambda h: ~exact(h) & _stands_near(own, h, drift))
        return F.struct(
            F.size(F.array_except(F.transform(near, lambda h: h["words"]), F.transform(hits, lambda h: h["words"]))).alias("n_near"),
            F.array_sort(F.array_except(
                F.flatten(F.transform(near, lambda h: h["items"])), F.flatten(F.transform(hits, lambda h: h["items"]))
            )).alias("near_items"),
            F.size(own).cast("long").alias("n_words"),
            F.array_sort(F.transform(hits, lambda h: F.struct(h["start"], h["start"] + h["size"]))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda h: h["items"])))).alias("items"),
        )

    def cover(so_far: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], so_far["end"]), F.lit(0))
        return F.struct((so_far["hit"] + new).alias("hit"), F.greatest(so_far["end"], span["end"]).alias("end"))

    # The one-element transform binds a document's words, which are split only once so.
    result = F.transform(F.array(words(F.col("text"))), searched)[0]
    joined = docs.join(found, docs["doc_id"] == found["_doc"], "left").withColumn("_result", result)
    spans = F.coalesce("_result.spans", F.array()).cast("array<struct<start:int,end:int>>")
    hit = F.aggregate(spans, F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")), cover)["hit"]
    return joined.withColumns({
        "n_words": F.col("_result.n_words"),
        "n_hit": hit.cast("long"),
        "items": F.coalesce("_result.items", F.array().cast("array<string>")),
        "n_near": F.when(F.col("_found").isNotNull(), F.col("_result.n_near")).otherwise(0).cast("long"),
        "near_items": F.coalesce("_result.near_items", F.array().cast("array<string>")),
    }).drop("_doc", "_found", "_result")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, a digest of the items found, and the
    items found only nearly."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_passages(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"),
    )
