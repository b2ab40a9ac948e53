"""Join helpers: lookups whose real size Spark knows when it plans the join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import scratch_dir


def stored_lookup(df: DataFrame) -> DataFrame:
    """A lookup (exchange rates, the code directory) written once to the shared scratch
    folder and read back.

    Spark then plans its joins from the files' real size: it broadcasts the lookup while
    that is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond it.
    """
    path = scratch_dir(df.sparkSession, "lookup")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size is bounded by construction (a calendar range, a
    fixed rule list), independent of the data volume."""
    return F.broadcast(df)
