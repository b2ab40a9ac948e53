"""Group documents whose 64-bit SimHash fingerprints differ in few bits.

Two fingerprints at most ``max_bits`` apart share at least 8 - max_bits of their 8 bytes at
the same positions. The inverted index therefore lists fingerprints under positional bytes;
since one byte's list would hold 1/256 of all fingerprints, its keys are sets of as many
positional bytes as a pair is sure to share. Pairs from a list are kept when the bytes they
share (the count filter) make that set their first one, so each pair comes up once, and then
their differing bits are counted.

Lists longer than ``long_list`` would make all pairs of a large group of near copies. Their
fingerprints are linked through midpoints instead: two of them are at most ``max_bits`` apart
exactly if some value lies within half of that of both. Each fingerprint lists the values
around it, and all who list one value are linked in a star, so that work stays in proportion
to the fingerprints and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored, table
from ledgerwise.operators.components import star_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Index lists up to this length are compared pair by pair, longer ones through midpoints.
LONG_LIST = 200

_BITS = 64
_SEED = 42


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text: bit i is set if it is set in over half of the
    hashes of its shingles. 0 without words."""
    from xxhash import xxh64_intdigest

    found = text.lower().split()  # for bytes: A-Z and ASCII white space only
    if not found:
        return 0
    if len(found) <= words:
        return xxh64_intdigest(b" ".join(found), _SEED)
    line = b" ".join(found)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    ends = np.cumsum(sizes)
    starts, ends = (ends - sizes)[: 1 - words].tolist(), (ends[words - 1:] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(line[a:b], _SEED) for a, b in zip(starts, ends)), "<u8", len(starts))
    ones = np.zeros(_BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):  # bounds the memory for a very long text
        bits = np.unpackbits(hashes[k: k + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp as a signed long) for every row; null and wordless texts have 0."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            found = np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, fp long")


def _byte_sets(max_bits: int) -> list[tuple[int, ...]]:
    """The sets of 8 - max_bits byte positions."""
    return list(combinations(range(8), 8 - max_bits))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _index_keys(fp: Column, sets: list[tuple[int, ...]]) -> Column:
    """For each byte set one number: the set's place above the bytes that it picks."""
    def picked(place: int, chosen: tuple[int, ...]) -> Column:
        key = F.lit(place << 8 * len(chosen)).cast("long")
        for to, at in enumerate(chosen):
            key = key.bitwiseOR(F.shiftleft(F.shiftrightunsigned(fp, 8 * at).bitwiseAND(F.lit(0xFF)), 8 * to))
        return key

    return F.array(*[picked(i, chosen) for i, chosen in enumerate(sets)])


def _first_shared(x: Column, y: Column, sets: list[tuple[int, ...]]) -> Column:
    """Place of the first byte set in which two fingerprints agree."""
    differ = x.bitwiseXOR(y)
    masks = [_signed(sum(0xFF << 8 * i for i in chosen)) for chosen in sets]
    return F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)])


def _around(fp: Column, bits: int) -> Column:
    """All values within ``bits`` bits of a fingerprint."""
    flips = [_signed(sum(1 << b for b in chosen)) for n in range(bits + 1) for chosen in combinations(range(_BITS), n)]
    return F.transform(F.array(*map(F.lit, flips)), lambda m: fp.bitwiseXOR(m))


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, long_list: int = LONG_LIST) -> DataFrame:
    """Links (a, b) that connect the distinct values ``fp`` at most ``max_bits`` bits apart:
    all such pairs, except that within long lists a pair may be linked through others.

    ``max_bits`` must be even and at most 6."""
    sets = _byte_sets(max_bits)
    index = fingerprints.select("fp", F.explode(_index_keys(F.col("fp"), sets)).alias("key"))
    # Nearly all lists have one or two members, which their least and greatest already name.
    lists = stored(
        index.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"),
        "simhash-lists",
    )
    # A table of its own, so that Spark knows its size: while it is small, the index isn't moved.
    many = stored(lists.where("n > 2").select("key", "n"), "simhash-long-lists")
    members = stored(index.join(many, "key"), "simhash-entries")
    entries = members.where(F.col("n") <= long_list).select("key", "fp")
    pairs = (
        lists.where("n = 2").select("key", "a", "b")
        .union(
            entries.withColumnRenamed("fp", "a").join(entries.withColumnRenamed("fp", "b"), "key").where("a < b")
            .select("key", "a", "b")
        )
        .where(
            (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            & (_first_shared(F.col("a"), F.col("b"), sets) == F.shiftright("key", 8 * (8 - max_bits)))
        )
        .select("a", "b")
    )
    crowded = members.where(F.col("n") > long_list).select("fp").distinct()
    near = crowded.select("fp", F.explode(_around(F.col("fp"), max_bits // 2)).alias("middle"))
    # At most as many members as there are values around one, whatever the group's size.
    stars = near.groupBy("middle").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("members")).where(
        F.size("members") > 1
    ).select("a", F.explode("members").alias("b")).where("a <> b").distinct()
    return pairs.union(stars)


def near_duplicate_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, long_list: int = LONG_LIST
) -> DataFrame:
    """doc_id, fp and component_id (the smallest doc_id linked to it, directly or through
    others) for every row of ``docs``.

    Equal fingerprints are linked whatever the texts, so all wordless texts are one group.
    Rows with a null doc_id are in their group without naming it. Only doc_id and text are
    read."""
    found = stored(with_fingerprints(docs, words), "fingerprints")
    distinct = stored(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = star_components(near_links(distinct.select("fp"), max_bits, long_list), "a", "b")
    grouped = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(least, "component").select("fp", "component_id"), "fingerprint-groups")
    return found.join(named, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
