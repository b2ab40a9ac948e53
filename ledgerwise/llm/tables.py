"""Reading the text tables, and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.session import configure, scratch_dir

#: Python workers get a batch when either bound is reached, so long texts can't pile up.
ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16777216",
}


def prepare(spark: SparkSession) -> None:
    """Set the session up for text jobs."""
    configure(spark)
    for key, value in ARROW_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, with the session prepared."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps start from the files, also after an executor is lost, and Spark plans their
    joins from the files' real size (it broadcasts only what is small)."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
