"""Ordered scans (running totals, neighbouring rows) that stay balanced when one key is huge.

A plain window per key sends every row of a key to one task; a business account that owns a third
of all transactions would then be one task over a third of the data. Here the first ordering column
is a timestamp, and each day of a key is a window of its own. What has to cross from one day to the
next takes a row or two for each of the key's days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.session import checkpoint_root


def running_sums(df: DataFrame, key: str, order: Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """Adds, for each ``total: value`` of ``sums``, the sum of the value over the key's rows up to this
    one in ``order``, rows of equal order included.

    NULL values add nothing; the total is 0 until the first other value. Rows without a key have
    totals of their own, together."""
    checkpoint_root(df.sparkSession)
    # A struct equals another also where both hold NULL, so rows without a key or time are joined too.
    day = F.struct(F.col(key).alias("key"), F.to_date(order[0]).alias("day"))
    # Materialised, as the rows are read twice below.
    rows = df.withColumn("_day", day).checkpoint()
    kinds = dict(df.dtypes)
    values = {total: F.coalesce(F.col(v), F.lit(0).cast(kinds[v])) for total, v in sums.items()}
    days = rows.groupBy("_day").agg(*[F.sum(v).alias(f"_{total}") for total, v in values.items()])
    earlier = Window.partitionBy("_day.key").orderBy("_day.day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("_day", *[F.sum(f"_{total}").over(earlier).alias(f"_{total}") for total in sums])
    # The default frame of an ordered window ends with the last row of equal order.
    in_day = Window.partitionBy("_day").orderBy(*order)
    within = rows.withColumns({f"_in_{total}": F.sum(v).over(in_day) for total, v in values.items()})
    added = {
        total: (F.col(f"_in_{total}") + F.coalesce(f"_{total}", F.lit(0))).cast(kinds[v]) for total, v in sums.items()
    }
    return within.join(before, "_day").select(*df.columns, *[value.alias(total) for total, value in added.items()])


def neighbours(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Adds ``_prev_<c>`` and ``_next_<c>``: the values of ``c`` in the previous and the next row of the
    same key, in ascending ``order`` (NULL first; a total order within a key). NULL at a key's first
    and last row.

    Most rows find both within their day. A day's first and last rows then look once more among
    those of the key's other days."""
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    in_day = Window.partitionBy(key, F.to_date(order[0])).orderBy(*order)
    local = df.withColumns({"_before": F.lag(row).over(in_day), "_after": F.lead(row).over(in_day)})
    # Every row that has found both is a window of its own.
    found = F.when(F.col("_before").isNotNull() & F.col("_after").isNotNull(), F.struct(*order))
    of_key = Window.partitionBy(key, found).orderBy(*order)
    whole = local.withColumns(
        {
            "_before": F.coalesce("_before", F.lag(row).over(of_key)),
            "_after": F.coalesce("_after", F.lead(row).over(of_key)),
        }
    )
    return whole.select(
        *df.columns,
        *[F.col(f"_before.{c}").alias(f"_prev_{c}") for c in cols],
        *[F.col(f"_after.{c}").alias(f"_next_{c}") for c in cols],
    )
