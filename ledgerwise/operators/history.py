"""Type 2 history from a change log, and the point-in-time join against it.

A version opens when a tracked attribute differs (NULL equal to NULL) from the
previous kept image of the same key; it stays valid on the half-open interval
[valid_from, valid_to) until the next version opens. Previous and next images come
from ``operators.scan.neighbours``, which handles a key with very many images day by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.scan import neighbours


def change_points(
    images: DataFrame,
    key: str,
    order: Sequence[str],
    tracked: Sequence[Column],
    valid_from: str = "valid_from",
) -> DataFrame:
    """Keep the images whose tracked values differ from the previous image's, and close
    each kept image's interval at the next kept image.

    ``images`` is ordered per key by ``order`` (a total order within a key); the first
    column of ``order`` is the version start. Adds ``valid_from``, ``valid_to``,
    ``is_current`` and ``is_first`` (the key's earliest version).
    """
    start = order[0]
    stated = images.withColumn("_state", F.struct(*tracked))
    compared = neighbours(stated, key, order, ["_state"])
    kept = compared.where(
        F.col("_prev__state").isNull() | ~F.col("_state").eqNullSafe(F.col("_prev__state"))
    ).drop("_state", "_prev__state", "_next__state")
    closed = neighbours(kept.withColumn("_start", F.col(start)), key, order, ["_start"])
    return (
        closed.withColumn(valid_from, F.col(start))
        .withColumn("valid_to", F.col("_next__start"))
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumn("is_first", F.col("_prev__start").isNull())
        .drop("_start", "_prev__start", "_next__start")
    )


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    ts: str,
    open_past: bool = True,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the version of its key valid at the fact's time.

    Versions need ``valid_from``, ``valid_to`` and (for ``open_past``) ``is_first``. The
    equality on the key plans as a hash or sort-merge join with the interval test as a
    residual condition, never a nested loop; adaptive execution splits a key that owns
    a large share of the facts.
    """
    f, v = facts.alias("f"), versions.alias("v")
    starts = F.col("v.valid_from") <= F.col(f"f.{ts}")
    if open_past:
        starts = F.col("v.is_first") | starts
    ends = F.col("v.valid_to").isNull() | (F.col(f"f.{ts}") < F.col("v.valid_to"))
    cond = (F.col(f"f.{fact_key}") == F.col(f"v.{version_key}")) & starts & ends
    return f.join(v, cond, how)
