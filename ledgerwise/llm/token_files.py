"""Store token ids as Parquet lists that can be read in part.

Files hold documents in ascending doc_id order. Ids repeat, so their lists are dictionary
encoded (16 bits an id for a vocabulary under 65,536); doc_id and the positions ascend, so
they are delta encoded. Small row groups and pages with Parquet's page index let a reader
fetch the metadata alone, or the tokens of a few documents, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import table
from ledgerwise.llm.tokenizing import default_vocabulary, encoded_slices
from ledgerwise.session import scratch_dir

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode every text, append ``end_id``, and write the files to the new folder ``path``.

    Null and empty texts are stored as the end id alone. A null doc_id comes first; rows of
    one doc_id stand together. Columns other than doc_id and text are not stored."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, ids, offsets in encoded_slices(batch, "text", tokenizer_path):
                ids = np.insert(ids, offsets[1:], end_id)
                ends = offsets + np.arange(len(offsets))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)),
                        pa.array(before + ends[:-1]), pa.array(np.diff(ends)), lists,
                    ],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
                )
                before += len(ids)

    schema = f"doc_id {kind}, part int, start_in_part long, n_tokens long, tokens array<int>"
    (
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, schema)
        .write.options(**{
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.block.size": row_group_bytes,
            "parquet.page.size": page_bytes,
            **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "start_in_part", "n_tokens")},
        })
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, tokens.

    The positions are summed from one row per part; selecting without ``tokens`` reads
    only the small columns."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) for ``tokens``."""
    schema = tokens.schema
    at = schema.fieldNames().index("tokens")
    names = [f"{f.name} {f.dataType.simpleString()}" for i, f in enumerate(schema) if i != at]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            ends = lists.offsets.to_numpy().astype(np.int64) * 4
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            rest = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(sums, pa.int64())],
                [n for i, n in enumerate(batch.schema.names) if i != at] + ["ids_crc32"],
            )

    return tokens.mapInArrow(digest, ", ".join([*names, "ids_crc32 long"]))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and return what a reader finds in them."""
    docs = table(spark, data_dir, "documents")
    path = scratch_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path or default_vocabulary())
    return with_checksum(read_token_files(spark, path))
