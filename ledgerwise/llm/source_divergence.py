"""Audit how a source's words differ from those of its language and of the language's other sources.

A group is a language and a source in it. Each group, and each language as a whole, gives every
kept term of the language a share in whole billionths, never zero (one occurrence is added to each
term). The difference of two shares p and q is (p - q)² / q, rounded down.

Which terms a group overuses most is found by dominance: of two terms, the one with more
occurrences in the group, fewer in the language and the earlier spelling always ranks first. So a
term that k others dominate can't be among the first k. Each partition keeps the others (its
skyband), the partitions' skybands are merged the same way, and only what is left is ranked.
"""

from __future__ import annotations

from array import array
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import prepare, stored, table

#: Terms are kept if so many documents of the language have them.
LEAST_DOCUMENTS = 3
#: Terms reported for each group.
TOP_TERMS = 200
#: Shares are counted in parts of this number.
PARTS = 1_000_000_000

#: Lower-cases ASCII letters, keeps what is beyond ASCII and makes all else a space, byte by byte.
TERM_BYTES = np.array([ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)] + list(range(128, 256)), np.uint8)
#: Shares compared at once.
MOST_CELLS = 1 << 20


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, summed over a batch of texts."""
    for batch in batches:
        text = batch.column("text")
        _, ends, data = text.buffers()
        if not len(text) or not data:
            continue
        spaced = pa.py_buffer(TERM_BYTES[np.frombuffer(data, np.uint8)])
        lists = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(text), ends, spaced, None, 0, text.offset))
        coded = lists.flatten().dictionary_encode()
        terms, term = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        doc = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
        pairs = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"]).to_pylist()
        numbers: dict[tuple[str, str], int] = {}
        group = np.array([numbers.setdefault((p["lang"], p["source"]), len(numbers)) for p in pairs], np.int64)
        key, n = _tally(group[doc] * len(terms) + term)
        once, _ = _tally(doc * len(terms) + term)
        _, docs = _tally(group[once // len(terms)] * len(terms) + once % len(terms))
        names = [pa.array(x, pa.string()).take(pa.array(key // len(terms))) for x in zip(*numbers)]
        counted = [*names, terms.take(pa.array(key % len(terms))), pa.array(n), pa.array(docs)]
        found = pa.RecordBatch.from_arrays(counted, ["lang", "source", "term", "n", "docs"])
        yield found.filter(pc.not_equal(found.column("term"), ""))  # the ends of texts split off empty ones


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, term, n and ``uses`` (source and n of each source with the term), from the columns
    lang, source and text, none of them null. Each row is a document."""
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count, "lang string, source string, term string, n long, docs long"
    )
    # Dealt by term, both sums need no further shuffle. A term has a row for each source and batch.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses")
    ).where(F.col("docs") >= least).drop("docs")


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS x count / total), by long division in steps of 1000, which fit 64 bits."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Groups:
    """The groups' and languages' numbers of term occurrences, the size of the reported pairs' root."""

    def __init__(self, groups: list, terms: DataFrame):
        kept = {r.lang: r for r in terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n")).collect()}
        uses = terms.select("lang", F.explode("uses").alias("u")).groupBy("lang", "u.source").agg(F.sum("u.n").alias("n"))
        counts = {(r.lang, r.source): r.n for r in uses.collect()}
        self.sources: dict[str, list[str]] = defaultdict(list)
        for r in sorted(groups):
            self.sources[r.lang].append(r.source)
        # What shares are taken of: all occurrences, and one more for each kept term.
        self.totals = {
            lang: np.array([counts.get((lang, s), 0) + kept[lang].terms for s in sources], np.int64)
            for lang, sources in self.sources.items() if lang in kept
        }
        self.lang_total = {lang: r.n + r.terms for lang, r in kept.items()}


def _by_lang(batches: Iterator[pa.RecordBatch], groups: Groups):
    """(lang, rows, row of each use, source number of each use, its n) for each batch and language."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            uses = rows.column("uses")
            of = pc.list_parent_indices(uses).to_numpy()
            flat = uses.flatten()
            which = pc.index_in(flat.field("source"), pa.array(groups.sources[lang], pa.string())).to_numpy()
            yield lang, rows, of, which, flat.field("n").to_numpy()


def pair_differences(terms: DataFrame, groups: Groups) -> DataFrame:
    """lang, source, item (another source) and value: their difference summed over all kept terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(t), len(t)), np.int64) for lang, t in groups.totals.items()}
        for lang, rows, of, which, n in _by_lang(batches, groups):
            totals = groups.totals[lang]
            step = max(1, MOST_CELLS // len(totals))
            for lo in range(0, len(rows), step):
                counts = np.ones((min(step, len(rows) - lo), len(totals)), np.int64)
                here = (of >= lo) & (of < lo + step)
                counts[of[here] - lo, which[here]] += n[here]
                shares = share(counts, totals)
                for i in range(len(totals)):
                    sums[lang][i] += difference(shares[:, i: i + 1], shares).sum(axis=0)
        for lang, found in sums.items():
            a, b = np.nonzero(found)
            names = pa.array(groups.sources[lang], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(found[a, b])],
                ["lang", "source", "item", "value"],
            )

    sums = terms.mapInArrow(compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _skyband(rows: DataFrame, k: int) -> DataFrame:
    """Each partition's rows that fewer than ``k`` others of their group in it dominate."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In this order all that dominate a row come before it. Rows that were left out needn't be
        # looked at: whatever they dominate is dominated by k kept ones too.
        group, items, totals = None, [], array("q")
        for batch in batches:
            # Of rows with equal counts, the first k dominate the rest.
            codes = [batch.column(c).dictionary_encode().indices.to_numpy() for c in ("lang", "source", "n", "lang_n")]
            new = np.append(True, np.any([c[1:] != c[:-1] for c in codes], axis=0))[: len(batch)]
            at = np.arange(len(batch))
            batch = batch.filter(pa.array(at - np.maximum.accumulate(np.where(new, at, 0)) < k))
            kept = []
            columns = (batch.column(c).to_pylist() for c in ("lang", "source", "item", "lang_n"))
            for i, (lang, source, item, total) in enumerate(zip(*columns)):
                if group != (lang, source):
                    group, items, totals = (lang, source), [], array("q")
                at = bisect(items, item)
                if at < k or np.count_nonzero(np.frombuffer(totals, np.int64, at) <= total) < k:
                    items.insert(at, item)
                    totals.insert(at, total)
                    kept.append(i)
            yield batch.take(pa.array(kept, pa.int64()))

    order = ["lang", "source", F.desc("n"), "lang_n", "item"]
    return rows.sortWithinPartitions(*order).mapInArrow(keep, rows.schema)


def overused_terms(terms: DataFrame, groups: Groups, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, item (a term) and value for all terms that can be among the ``top`` of their
    group, and few others. Only terms with a larger share in the group than in the language count."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows, of, which, n in _by_lang(batches, groups):
            total = rows.column("n").to_numpy()[of]
            p, q = share(n + 1, groups.totals[lang][which]), share(total + 1, np.int64(groups.lang_total[lang]))
            more = np.flatnonzero(p > q)
            names = pa.array(groups.sources[lang], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(more), pa.string()), names.take(pa.array(which[more])),
                 rows.column("term").take(pa.array(of[more])), pa.array(n[more]), pa.array(total[more]),
                 pa.array(difference(p[more], q[more]))],
                ["lang", "source", "item", "n", "lang_n", "value"],
            )

    found = terms.mapInArrow(compare, "lang string, source string, item string, n long, lang_n long, value long")
    merged = _skyband(_skyband(found, top).repartition("lang", "source"), top)
    return merged.select("lang", "source", "item", "value")


def rank_in_group(rows: DataFrame, *group: Column | str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, top: int = TOP_TERMS, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """How each group differs, from the columns lang, source and text.

    lang, source, part, item, value and rank. The part ``pair`` has a row for each other source of
    the language (value 0 if the language keeps no term), the part ``term`` the ``top`` terms that
    the group overuses most. Nulls are read as empty text; groups without terms have pairs too."""
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(kept_terms(docs, least), "terms")
    # Every pair of these is returned, so they fit wherever the result does.
    occurring = docs.select("lang", "source").distinct().collect()
    groups = Groups(occurring, terms)
    named = spark.createDataFrame(occurring, "lang string, source string")
    others = named.join(named.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = others.join(pair_differences(terms, groups), ["lang", "source", "item"], "left").fillna(0, ["value"])
    parts = [
        rank_in_group(pairs, "lang", "source").withColumn("part", F.lit("pair")),
        rank_in_group(overused_terms(terms, groups, top), "lang", "source").where(F.col("rank") <= top).withColumn("part", F.lit("term")),
    ]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(table(spark, data_dir, "documents"))
