"""Latest row per key from an append-only log.

The log has no operation flag and several images of a key may land at the same
instant, so "latest" needs a total order: the ordering columns first, then every
other column in table order (text by code point, numbers by value, NULL lowest).
With that order the winner is a plain maximum, computed as an aggregate of a struct.
An aggregate is combined map-side before the shuffle, so a key that owns a huge share
of the log still sends only one partial winner per input partition across the
network, unlike a window that would gather all of the key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def image_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> list[str]:
    """Ordering columns followed by all remaining columns in table order."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    return list(order) + rest


def greatest_image(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Struct of the row's columns in tie-break order; max() over it picks the winner."""
    return F.struct(*[F.col(c) for c in image_order(df, keys, order)])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("_ingested_at",)) -> DataFrame:
    """One row per key: the greatest by ``order`` and then by all other columns.

    Returns the input's columns in the input's order.
    """
    keys = list(keys)
    columns = df.columns
    best = df.groupBy(*keys).agg(F.max(greatest_image(df, keys, order)).alias("_best"))
    return best.select(*keys, "_best.*").select(*columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order`` and then by all other columns."""
    keys = list(keys)
    columns = df.columns
    best = df.groupBy(*keys).agg(F.min(greatest_image(df, keys, order)).alias("_best"))
    return best.select(*keys, "_best.*").select(*columns)
