"""Where the layers live: reading raw tables and replacing staging and mart tables.

A warehouse has one home for each raw folder, so every session finds the tables that others wrote.
A table is a folder ``<root>/<layer>/<table>`` with a numbered Parquet folder for each time it was
replaced. The newest complete one is the table: replacing it never touches what readers have open,
and a write that stops halfway changes nothing. Earlier folders stay until whoever looks after the
storage removes them. With ``catalog=True`` the newest is also registered as ``<layer>.<table>`` in
the session catalog, so analysts can query it by name.

Reading back what was written also cuts the lineage: later steps start from the stored table, not
from a re-run of everything before it.
"""

from __future__ import annotations

import copy
import hashlib
import posixpath
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.schemas import RAW_SCHEMAS
from ledgerwise.session import checkpoint_root, configure


#: Spark writes this file into a folder when all of it is there.
COMPLETE = "_SUCCESS"


def home_of(spark: SparkSession, raw_dir: str) -> str:
    """The folder of the warehouse built from a raw folder, the same in every session."""
    name = f"{posixpath.basename(raw_dir)}-{hashlib.sha256(raw_dir.encode()).hexdigest()[:12]}"
    return f"{checkpoint_root(spark)}/warehouses/{name}"


def landed_by(until: Mapping[str, object]) -> Column:
    """Whether a raw row landed by its source system's instant in ``until``."""
    source = F.coalesce(F.col("_source_system"), F.lit(""))
    by_source = [(source == name) & (F.col("_ingested_at") <= F.lit(instant)) for name, instant in until.items()]
    return reduce(Column.__or__, by_source, F.lit(False))


class Warehouse:
    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None, catalog: bool = False):
        self.spark = configure(spark)
        self.raw_dir = raw_dir.rstrip("/")
        self.root = (root or home_of(spark, self.raw_dir)).rstrip("/")
        self.catalog = catalog
        self.until: Mapping[str, Mapping[str, object]] | None = None

    # raw layer -----------------------------------------------------------------
    def raw_path(self, name: str) -> str:
        return f"{self.raw_dir}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """A raw table read with its fixed schema (no inference)."""
        rows = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.raw_path(name))
        return rows if self.until is None else rows.where(landed_by(self.until.get(name, {})))

    def as_of(self, until: Mapping[str, Mapping[str, object]]) -> Warehouse:
        """The same warehouse, whose raw tables end at the given load instants (by table and
        source system). Tables and source systems that aren't named have no rows."""
        view = copy.copy(self)
        view.until = until
        return view

    # staging and mart ----------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def create_layer(self, layer: str, force: bool = False) -> None:
        """Create the layer's catalog namespace if absent, located under the root."""
        if self.catalog or force:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}.db'"
            )

    def replace(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table whole with ``df`` and return the stored table."""
        path = f"{self.path(layer, name)}/{max(self._written(layer, name), default=0) + 1:06d}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if self.catalog:
            self.create_layer(layer)
            self.spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
            self.spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        """The stored table, as last replaced."""
        complete = [number for number, done in self._written(layer, name).items() if done]
        if not complete:
            raise LookupError(f"{layer}.{name} has not been written yet")
        return self.spark.read.parquet(f"{self.path(layer, name)}/{max(complete):06d}")

    def _written(self, layer: str, name: str) -> dict[int, bool]:
        """The numbers of a table's folders, and whether each is complete."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        table = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        files = table.getFileSystem(conf)
        if not files.exists(table):
            return {}
        folders = [s.getPath() for s in files.listStatus(table) if s.getPath().getName().isdigit()]
        return {int(f.getName()): files.exists(jvm.org.apache.hadoop.fs.Path(f, COMPLETE)) for f in folders}
