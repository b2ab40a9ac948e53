"""Surrogate keys: stable 64-bit integers computed from natural keys.

A key is a pure function of its natural key, so any job, batch or streaming, full or
incremental, computes the same key without a lookup join against the dimension. Each
part is hashed together with a flag telling whether it is NULL, so (NULL, 'a') and
('a', NULL) get different keys, as do NULL and ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """64-bit key of the given natural-key columns, NULL-safe and order-sensitive."""
    args: list[Column] = []
    for part in parts:
        args.extend([part, part.isNull()])
    return F.xxhash64(*args)
