"""Identify languages with error-correcting output codes.

Every language has a codeword, and one binary classifier for each bit tells the languages
with a 1 there from those with a 0 by the text's hashed byte trigrams. A text's language
is the codeword nearest to the classifiers' outputs, where each bit's loss is weighted by how
clearly that classifier separates that language. As codewords differ in many bits, some
classifiers may err. A text whose two nearest codewords are about equally near is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.tables import table

#: Trigram buckets. The model has one weight for each bucket and bit.
BUCKETS = 1 << 15
#: Texts learned from, for each language, however large the corpus is.
TEXTS_PER_LANGUAGE = 3000
#: Trigrams whose evidence counts in full; longer texts are no more certain.
EVIDENCE = 60.0
#: A text is ambiguous when its language's share of the two nearest codewords is below this.
CLEAR_SHARE = 0.6
#: Rows handled at once are cut into runs of so many bytes, also within a text.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    trust: np.ndarray  # languages x bits: share of a language's loss that the bit has
    weights: np.ndarray  # (BUCKETS + 1) x bits; the last row is for places without a trigram


def codewords(n: int) -> np.ndarray:
    """``n`` rows of -1 and 1: every way to part up to 6 languages in two, or for more the
    random code of 64 bits with the largest least distance in 200 tries."""
    if n <= 6:
        columns = np.arange(1, max(2, 1 << max(n - 1, 0)))
        return np.array([1 - 2 * (columns >> i & 1) for i in range(n)]).reshape(n, -1)
    tries = (np.random.default_rng(k).choice([-1, 1], (n, 64)) for k in range(200))
    return max(tries, key=lambda c: (64 - np.max(c @ c.T - 128 * np.eye(n))) / 2)


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(buckets, first rows' starts among them, row numbers) for runs of SLICE_BYTES."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    _, offsets, data = lowered.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lowered.offset: lowered.offset + len(lowered) + 1]
    codes = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    for lo in range(0, len(codes), SLICE_BYTES):
        part = codes[lo: lo + SLICE_BYTES + 2].astype(np.uint32)
        part = np.concatenate([part, np.zeros(2, np.uint32)])
        size = min(SLICE_BYTES, len(codes) - lo)
        mixed = (part[:size] * 31 * 31 + part[1: size + 1] * 31 + part[2: size + 2]) * np.uint32(2654435761)
        found = (mixed >> np.uint32(17)).astype(np.int64)
        ends = offsets[1:][(offsets[1:] > lo) & (offsets[1:] <= lo + size + 1)] - lo
        for back in (1, 2):  # the last two bytes of a text start no trigram
            at = ends - back
            found[at[(at >= 0) & (at < size)]] = BUCKETS
        rows = np.arange(np.searchsorted(offsets, lo, "right") - 1, np.searchsorted(offsets, lo + size, "left"))
        rows = rows[offsets[rows] < offsets[rows + 1]]
        yield found, np.maximum(offsets[rows] - lo, 0), rows


def train(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``docs`` whose ``lang`` is known.

    About ``texts_per_language`` texts of each language, chosen by a hash of their doc_id,
    are counted on the executors; the counts' size depends on the languages alone."""
    known = docs.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((0, 1)), np.zeros((BUCKETS + 1, 1), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            which = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for found, starts, rows in _trigrams(batch.column("text")):
                lengths = np.diff(np.append(starts, len(found)))
                cells = np.repeat(which[rows], lengths) * (BUCKETS + 1) + found
                total += np.bincount(cells, minlength=total.size).reshape(total.shape)
        lang, bucket = np.nonzero(total[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[lang, bucket])],
            ["lang", "bucket", "n"],
        )

    counted = chosen.select("lang", "text").mapInArrow(count, "lang int, bucket int, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[sums["lang"].to_numpy(), sums["bucket"].to_numpy()] += sums["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = codes.T > 0, codes.T < 0

    def side(members: np.ndarray) -> np.ndarray:
        return (members @ shares) / np.maximum(members.sum(axis=1, keepdims=True), 1)

    weights = np.where(ones.any(1, keepdims=True) & zeros.any(1, keepdims=True),
                       np.log(np.maximum(side(ones), 1e-9) / np.maximum(side(zeros), 1e-9)), 0).T
    # How far a language's own text is on the right side of each classifier, on average.
    margin = np.maximum((shares @ weights) * codes, 1e-6)
    full = np.vstack([weights, np.zeros(weights.shape[1])]).astype(np.float32)
    return LanguageModel(languages, codes, margin / margin.sum(axis=1, keepdims=True), full)


def predict(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, lang_pred, score (0 to 1, the language's share among all) and ambiguous.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if
    the model knows no language."""
    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    names = pa.array([*model.languages, "und"], pa.string())

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((len(batch), model.weights.shape[1]))
            grams = np.zeros(len(batch))
            for found, starts, rows in _trigrams(batch.column(0)):
                if len(rows):
                    sums[rows] += np.add.reduceat(model.weights[found], starts, axis=0, dtype=np.float64)
                    grams[rows] += np.add.reduceat(found < BUCKETS, starts, dtype=np.int64)
            outputs = sums * np.minimum(1, EVIDENCE / np.maximum(grams, 1))[:, None]
            best = np.full(len(batch), len(model.languages))
            score = np.zeros(len(batch))
            unclear = np.zeros(len(batch), bool)
            letters = batch.column(1).to_numpy(zero_copy_only=False)
            if model.languages:
                loss = np.column_stack([
                    np.logaddexp(0, -outputs * code) @ trust for code, trust in zip(model.codes, model.trust)
                ])
                near = np.exp(loss.min(axis=1, keepdims=True) - loss)
                best = np.where(letters, loss.argmin(axis=1), best)
                score = np.where(letters, 1 / near.sum(axis=1), 0)
                if len(model.languages) > 1:
                    second = np.partition(near, -2, axis=1)[:, -2]
                    unclear = letters & (1 / (1 + second) < CLEAR_SHARE)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], names.take(pa.array(best)), pa.array(score), pa.array(unclear)],
                [*keep, "lang_pred", "score", "ambiguous"],
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("text", has_letter, *keep).mapInArrow(
        decide, ", ".join([*kinds, "lang_pred string", "score double", "ambiguous boolean"])
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training (a fixed quarter of the ids), to measure on."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by a model of the documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
