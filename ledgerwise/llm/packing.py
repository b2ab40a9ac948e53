"""Pack tokenized documents into training sequences without padding or mixing.

A document of n ids is cut into pieces of 2048 ids while they last, then into one piece for
each bit of the rest: 1,300 ids become 1024 + 256 + 16 + 4. Every piece is a sequence of its
own whose length is a power of two, so none crosses documents and none needs padding; a
training step takes its batch from one bucket of equal lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.tables import table
from ledgerwise.llm.tokenizing import default_vocabulary, encoded_slices

LONGEST = 2048
END_ID = 1


def binary_pieces(lengths: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """(document index, piece length) of every piece in document order, longest first.

    ``longest`` must be a power of two; a document of length 0 has no piece."""
    whole = lengths // longest
    bits = [longest >> k for k in range(1, longest.bit_length())]
    counts = np.column_stack([whole, *[(lengths & b) > 0 for b in bits]]).astype(np.int64)
    doc = np.repeat(np.arange(len(lengths)), counts.sum(axis=1))
    sizes = np.tile(np.array([longest, *bits]), len(lengths))
    return doc, np.repeat(sizes, counts.ravel())


def pack(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: doc_id, start (ids of its document before it), length,
    doc_tokens, ids (little-endian unsigned 32-bit), sequence_id (unique) and offset (0).

    Null and empty texts are a document of the end id alone. Repeated rows are packed each
    for itself. Columns other than doc_id and text are not read. Nothing is shuffled."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, offsets in encoded_slices(batch, "text", tokenizer_path):
                ids = np.insert(ids, offsets[1:], end_id)
                lengths = np.diff(offsets) + 1
                doc, size = binary_pieces(lengths, longest)
                ends = np.concatenate([[0], np.cumsum(size)])
                first = np.cumsum(lengths) - lengths
                data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
                cuts = pa.py_buffer((ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(doc)),
                        pa.array(ends[:-1] - first[doc]),
                        pa.array(size.astype(np.int64)),
                        pa.array(lengths[doc]),
                        pa.Array.from_buffers(pa.binary(), len(size), [None, cuts, data]),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    schema = f"doc_id {kind}, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, as a training job reads them."""
    packed.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed, with a checksum in place of each sequence's ids."""
    return packed_digest(pack(table(spark, data_dir, "documents"), tokenizer_path or default_vocabulary()))


def packed_digest(packed: DataFrame) -> DataFrame:
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
