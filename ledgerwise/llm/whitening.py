"""Whiten vectors: turn them onto the directions in which they vary most, each scaled to variance 1.

The centred vectors are cut into blocks of a Spark MLlib ``BlockMatrix``. Their scatter is the
transposed matrix times the matrix, and the whitened vectors are the matrix times the scaled
eigenvectors. Only matrices of the vectors' length squared reach the driver.

A result block is made in one task. Blocks therefore lie on a grid, the input partition by the
number in it, and not in one long column: each block's scatter gets a cell of its own, so that
products are dealt to all tasks, and no task holds more than its share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.llm.tables import prepare, stored, table

#: Vectors in a block.
BLOCK_ROWS = 512
#: Directions with a smaller share of the greatest variance have none but rounding errors.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What the vectors have in common. ``sums`` are exact for vectors of whole numbers."""

    rows: int
    sums: list
    directions: np.ndarray  # length x components, unit vectors
    variances: np.ndarray  # one for each component, falling
    shares: np.ndarray  # of the whole variance


def _in_blocks(vectors: DataFrame) -> DataFrame:
    """The rows in lists of at most BLOCK_ROWS, each with its place: input partition and number."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = np.append(np.arange(0, len(batch), BLOCK_ROWS), len(batch)).astype(np.int32)
            places = np.arange(number, number + len(ends) - 1, dtype=np.int32)
            number += len(places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), part, np.int32)), pa.array(places),
                 pa.ListArray.from_arrays(pa.array(ends), batch.column(0))],
                ["part", "number", "rows"],
            )

    kinds = T.StructType().add("part", T.IntegerType()).add("number", T.IntegerType()).add("rows", T.ArrayType(vectors.schema))
    return vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row")).mapInArrow(cut, kinds)


def _scatter(blocks: RDD, length: int, parts: int, numbers: int) -> np.ndarray:
    """The transposed matrix times the matrix, from (part, number, block)."""
    count = parts * numbers
    left = BlockMatrix(
        blocks.map(lambda b: ((b[0], b[0] * numbers + b[1]), DenseMatrix(length, BLOCK_ROWS, b[2].ravel()))),
        length, BLOCK_ROWS, parts * length, count * BLOCK_ROWS,
    )
    right = BlockMatrix(
        blocks.map(lambda b: ((b[0] * numbers + b[1], b[1]), DenseMatrix(BLOCK_ROWS, length, b[2].ravel(), True))),
        BLOCK_ROWS, length, count * BLOCK_ROWS, numbers * length,
    )
    return left.multiply(right).blocks.map(lambda cell: cell[1].toArray()).treeReduce(np.add)


def _project(blocks: RDD, weights: np.ndarray, parts: int, numbers: int) -> RDD:
    """(part, number, rows of the block times ``weights``)."""
    length, components = weights.shape
    matrix = BlockMatrix(
        blocks.map(lambda b: ((b[0], b[1]), DenseMatrix(BLOCK_ROWS, length, b[2].ravel(), True))),
        BLOCK_ROWS, length, parts * BLOCK_ROWS, numbers * length,
    )
    diagonal = blocks.context.parallelize(range(numbers)).map(
        lambda k: ((k, k), DenseMatrix(length, components, weights.ravel(), True))
    )
    product = matrix.multiply(BlockMatrix(diagonal, length, components, numbers * length, numbers * components))
    return product.blocks.map(lambda cell: (*map(int, cell[0]), cell[1].toArray().tolist()))


def whiten(vectors: DataFrame, column: str, components: int) -> tuple[DataFrame, Whitening]:
    """``vectors`` with a new column ``whitened`` (array of double), and what they have in common.

    ``column`` holds arrays of numbers, all of one length and without nulls; arrays of other
    lengths raise a ValueError. Each row counts, also where rows repeat. Directions without any
    variance are left out, so there can be fewer than ``components``, and none for equal rows."""
    spark = vectors.sparkSession
    prepare(spark)
    found = vectors.agg(F.count("*").alias("n"), F.min(F.size(column)).alias("lo"), F.max(F.size(column)).alias("hi")).first()
    if found.lo != found.hi:
        raise ValueError(f"vectors must have one length, but have {found.lo} to {found.hi} numbers")
    length = found.hi or 0
    whitened = T.StructType([*vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    if not length:
        return spark.createDataFrame([], whitened), Whitening(found.n, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    sums = list(vectors.agg(*[F.sum(F.col(column)[i]) for i in range(length)]).first())
    lists = stored(_in_blocks(vectors), "vector-blocks")
    size = lists.agg(F.max("part").alias("part"), F.max("number").alias("number")).first()
    parts, numbers = size.part + 1, size.number + 1
    means = np.array([s / found.n for s in sums])

    def block(row) -> tuple[int, int, np.ndarray]:
        """The centred rows, filled up with zeros."""
        values = np.zeros((BLOCK_ROWS, length))
        values[: len(row[2]) // length] = np.array(row[2], np.float64).reshape(-1, length) - means
        return row[0], row[1], values

    flat = F.flatten(F.transform("rows", lambda r: r[column]))
    blocks = lists.select("part", "number", flat).rdd.map(block)
    covariance = _scatter(blocks, length, parts, numbers) / found.n
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > NO_VARIANCE * variances.max()]
    model = Whitening(
        found.n, sums, directions[:, order], variances[order], variances[order] / max(np.trace(covariance), 1e-300)
    )
    if not len(order):
        return vectors.withColumn("whitened", F.array().cast("array<double>")), model
    products = spark.createDataFrame(
        _project(blocks, model.directions / np.sqrt(model.variances), parts, numbers),
        "part int, number int, products array<array<double>>", verifySchema=False,
    )
    rows = lists.join(products, ["part", "number"]).select(
        F.explode(F.transform("rows", lambda r, i: F.struct(r.alias("row"), F.col("products")[i].alias("whitened")))).alias("r")
    )
    return rows.select("r.row.*", "r.whitened"), model


def finite(vector: str) -> Column:
    """Whether an array has numbers, and neither nulls nor infinite ones nor NaN."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    )


def largest_identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity matrix, at most."""
    value = [F.col("whitened")[i] for i in range(components)]
    errors = [
        F.abs(F.covar_pop(value[i], value[j]) - float(i == j)) for i in range(components) for j in range(i, components)
    ]
    return max(whitened.agg(*errors).first()) if errors else 0.0


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on its 8 strongest components, in whole steps of 1/1024.

    One row for each vector and component. ``deviation`` is n times n times the vector's squared
    distance from the mean, exactly; it is null where a long can't hold it."""
    usable = table(spark, data_dir, "embeddings").where(finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    rows, model = whiten(usable.select("vec_id", steps.alias("x")), "x", 8)
    rows = stored(rows, "whitened")
    sums = F.array(*[F.lit(s) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.rows)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(s)) for s in model.shares]).cast("array<double>")
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(float(largest_identity_error(rows, len(model.variances)))).alias("identity_error"),
    )
