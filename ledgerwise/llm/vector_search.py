"""Nearest neighbours by cosine from balanced posting lists.

Vectors lie in lists around centroids; one near a border is in the lists of all centroids
almost as near as its nearest. A small graph of the centroids, held in every task's memory,
finds those near a query, and only lists almost as near as the nearest are searched: few
where vectors cluster, more where they don't. How many is widened until a sample of the
queries finds nearly all of its true neighbours, in the end to all lists. Lists with many vectors or queries are
searched in parts, so that no task depends on how evenly vectors or queries are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored, table

#: Vectors the centroids are fitted to, however many there are.
SAMPLE = 20_000
#: Vectors per list aimed at, and the most lists (their centroids are in memory everywhere).
LIST_VECTORS = 1000
MOST_LISTS = 4096
#: A vector joins lists, and a query searches them, up to this multiple of the nearest's distance.
JOIN_RATIO = 1.1
SEARCH_RATIO = 1.2
MOST_COPIES = 4
#: Centroids that the graph search keeps in view, which is also the most lists for a query.
#: This and SEARCH_RATIO are where widening starts.
BEAM = 64
#: Share of the true neighbours to find, as measured on so many queries.
RECALL = 0.95
RECALL_QUERIES = 256
#: Vectors or queries of a list that one task compares at once.
PART = 4096


class CentroidGraph:
    """Unit centroids, each linked to its nearest ones and to a few anywhere."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        self.centroids = centroids
        n = len(centroids)
        near = np.argsort(-(centroids @ centroids.T), axis=1)[:, : degree + 1]
        far = np.random.default_rng(0).integers(0, n, (n, 4))
        self.links = np.hstack([near, far])

    def nearest(
        self, vectors: np.ndarray, beam: int, ratio: float, sizes: np.ndarray | None = None, least: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """(row, centroid) for the centroids within ``ratio`` of each row's nearest distance,
        nearest first and at most ``beam``, as found by walking the graph.

        With the lists' ``sizes``, each row gets as many more as hold ``least`` vectors."""
        if beam * self.links.shape[1] >= len(self.centroids):  # the walk would see most of them
            cosine = vectors @ self.centroids.T
            view = np.argsort(-cosine, axis=1)[:, :beam]
        else:
            cosine, view = self._walk(vectors, beam)
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosine, view, 1), 1e-12))
        near = distance <= ratio * distance[:, :1]
        if sizes is not None:
            held = np.cumsum(sizes[view], axis=1)
            if beam < len(self.centroids) and (held[:, -1] < least).any():
                return self.nearest(vectors, 2 * beam, ratio, sizes, least)
            near |= held - sizes[view] < least
        row, place = np.nonzero(near)
        return row, view[row, place]

    def _walk(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines (-inf where not visited) and the nearest ``beam`` centroids of each row."""
        rows = np.arange(len(vectors))[:, None]
        cosine = np.full((len(vectors), len(self.centroids)), -np.inf)
        view = np.repeat(np.arange(min(8, len(self.centroids)))[None], len(vectors), axis=0)
        while True:
            fresh = np.zeros(cosine.shape, bool)
            fresh[rows, view] = True
            fresh[rows, self.links[view].reshape(len(vectors), -1)] = True
            at, to = np.nonzero(fresh & np.isinf(cosine))
            if not len(at):
                return cosine, view
            for lo in range(0, len(at), 1 << 18):
                a, t = at[lo: lo + (1 << 18)], to[lo: lo + (1 << 18)]
                cosine[a, t] = np.einsum("ij,ij->i", vectors[a], self.centroids[t])
            view = np.argsort(-cosine, axis=1)[:, :beam]


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids by k-means; each round, a centroid with less than a tenth of the mean
    moves into the largest cluster, which keeps the lists balanced."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        own = np.concatenate([np.argmax(part @ centroids.T, 1) for part in np.array_split(sample, len(sample) // 2000 + 1)])
        sizes = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        for small in np.flatnonzero(sizes < 0.1 * len(sample) / len(centroids)):
            large = int(sizes.argmax())
            sums[small] = sample[rng.choice(np.flatnonzero(own == large))]
            sizes[large] //= 2
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    start, end = column.offsets[0].as_py(), column.offsets[-1].as_py()
    return values[start:end].reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow then
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _listed(
    vectors: DataFrame, graph: CentroidGraph, beam: int, ratio: float, sizes: np.ndarray | None = None, least: int = 0
) -> DataFrame:
    """``vectors`` (id, v) with a row for each list found."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 512):
                rows = batch.slice(lo, 512)
                row, which = graph.nearest(_unit(_matrix(rows.column("v"))), beam, ratio, sizes, least)
                taken = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("id"), taken.column("v"), pa.array(which.astype(np.int32))], ["id", "v", "list"]
                )

    return vectors.mapInArrow(place, "id long, v array<double>, list int")


def _search_width(
    indexed: DataFrame, asked: DataFrame, postings: DataFrame, graph: CentroidGraph, sizes: np.ndarray, k: int
) -> tuple[int, float]:
    """The beam and ratio with which a sample of the queries finds RECALL of its ``k`` nearest
    vectors, which are taken from a comparison with all vectors."""
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(RECALL_QUERIES).toArrow()
    if not len(sample):
        return BEAM, SEARCH_RATIO
    unit, own = _unit(_matrix(sample["v"].combine_chunks())), sample["id"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids, score = batch.column("id").to_numpy(), unit @ _unit(_matrix(batch.column("v"))).T
                score[own[:, None] == ids] = -np.inf
                keep = min(k, len(ids))
                top = np.argpartition(-score, keep - 1, axis=1)[:, :keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(own)), keep)), pa.array(ids[top].ravel()),
                     pa.array(np.take_along_axis(score, top, 1).ravel())], ["query", "id", "score"]
                )

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    scored = indexed.mapInArrow(compare, "query long, id long, score double").where("score > double('-inf')")
    true = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("query", "id")
    places = postings.select("id", "list").join(F.broadcast(stored(true, "true-neighbours")), "id").toArrow()
    pairs = np.stack([places["query"].to_numpy(), places["id"].to_numpy()], axis=1)
    neighbours = len(np.unique(pairs, axis=0))
    beam, ratio = BEAM, SEARCH_RATIO
    while True:
        searched = np.zeros((len(own), len(sizes)), bool)
        searched[graph.nearest(unit, beam, ratio, sizes, MOST_COPIES * (k + 1))] = True
        found = pairs[searched[pairs[:, 0], places["list"].to_numpy()]]
        if len(np.unique(found, axis=0)) >= RECALL * neighbours:
            return beam, ratio
        beam, ratio = 2 * beam, 1.1 * ratio if beam < 16 * len(sizes) else float("inf")


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, v) of the rows whose vector is not null or zero and has only finite components."""
    v = F.col(vector_column).cast("array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col(id_column).isNotNull() & good).select(F.col(id_column).alias("id"), v.alias("v"))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
    sample: int = SAMPLE, list_vectors: int = LIST_VECTORS,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` rows nearest each row that
    ``is_query`` (over the id column) chooses, without that row itself.

    Rows whose vector is null, zero or not finite take no part. Equal scores go to the
    smaller id. All vectors must have one length; repeated ids count once."""
    spark = vectors.sparkSession
    chosen = usable(vectors, id_column, vector_column)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    same = Window.partitionBy("v").orderBy("id")
    every = stored(chosen.dropDuplicates(["id"]), "vectors")
    indexed = stored(every.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"),
                     "distinct-vectors")
    asking = vectors.where(is_query).select(F.col(id_column).alias("id"))
    queries = every.join(asking, "id", "left_semi")
    total = indexed.count()
    if total == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    part = indexed.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= min(1.0, sample / total) * (1 << 30))
    fitted = _matrix(part.select("v").toArrow()["v"].combine_chunks())
    lists = min(MOST_LISTS, max(1, total // list_vectors), len(fitted))
    graph = CentroidGraph(fit_centroids(_unit(fitted), lists))
    postings = stored(_listed(indexed, graph, MOST_COPIES, JOIN_RATIO), "posting-lists")
    # Equal queries are searched once, under their smallest id.
    asked = stored(queries.groupBy("v").agg(F.min("id").alias("id")).select("id", "v"), "distinct-queries")
    held = np.zeros(len(graph.centroids), np.int64)
    for r in postings.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    beam, ratio = _search_width(indexed, asked, postings, graph, held, k)
    # A vector is in up to MOST_COPIES lists, so these hold k others at least, if there are so many.
    probes = stored(_listed(asked, graph, beam, ratio, held, MOST_COPIES * (k + 1)), "probes")
    sizes = postings.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).join(
        probes.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("blocks")), "list"
    )
    sizes = stored(sizes, "list-sizes")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row to one of its own side's parts, for every part of the other side."""
        return rows.join(sizes, "list").select(
            "list", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "v",
        )

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        a, b = _matrix(left["v"].combine_chunks()), _matrix(right["v"].combine_chunks())
        ids, query = right["id"].to_numpy(), left["id"].to_numpy()
        keep = min(len(b), 2 * (k + 1) + 8)
        found = np.empty((len(a), keep), np.int64)
        unit = _unit(b).T
        for lo in range(0, len(a), 256):
            found[lo: lo + 256] = np.argpartition(-(_unit(a[lo: lo + 256]) @ unit), keep - 1, axis=1)[:, :keep]
        # Scores are summed pair by pair, so that equal vectors score equally everywhere.
        norm_a, norm_b = np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1))
        score = np.stack([(a * b[c]).sum(1) / (norm_a * norm_b[c]) for c in found.T], axis=1)
        order = np.lexsort((ids[found], -score), axis=1)[:, : k + 1]
        return pa.table({
            "query": np.repeat(query, order.shape[1]),
            "vec_id": ids[np.take_along_axis(found, order, 1)].ravel(),
            "score": np.take_along_axis(score, order, 1).ravel(),
        })

    keys = ["list", "parts", "blocks"]
    found = (
        dealt(probes, "blocks", "parts").groupBy(*keys).cogroup(dealt(postings, "parts", "blocks").groupBy(*keys))
        .applyInArrow(compare, "query long, vec_id long, score double").distinct()
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = queries.select(F.col("id").alias("query_id"), "v").join(
        asked.select(F.col("id").alias("query"), "v"), "v").select("query_id", "query")
    ranked = Window.partitionBy("query_id").orderBy("place")
    return (
        named.join(answers, "query").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
