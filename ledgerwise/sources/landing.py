"""Landing source extracts into the append-only raw layer.

Source layout: one folder per source system holding one file per load, named by the
load instant in epoch microseconds (UTC); rate responses sit in a folder per request
date::

    <source>/<SYSTEM>/<micros>.parquet | .txt | .csv      (columnar, JSON lines, CSV)
    <source>/<SYSTEM>/<yyyy-MM-dd>/<micros>.json          (one rate response per file;
                                   <micros>-<n>.json for further ones of that instant)

Every file is read with the raw table's fixed schema -- no inference -- and each row is
stamped with its own file's load instant and source system, taken from the path.

Landing is a Structured Streaming query over the source folder with a checkpoint.
Run with ``availableNow`` it is an incremental batch load: it lands every file not yet
landed and stops; run continuously it lands files as they arrive. Either way the
checkpoint records which files were taken and the sink's commit log records which
batches were written, so a rerun or a restart after a failure never lands a load twice
and never skips one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerwise.schemas import RAW_BODIES, RAW_SCHEMAS
from ledgerwise.session import configure

LOAD_PATTERN = r"/(\d+)(?:-\d+)?\.[a-z]+$"
SOURCE_PATTERN = r"/([^/]+)/(\d{4}-\d{2}-\d{2}/)?\d+(?:-\d+)?\.[a-z]+$"
REQUEST_DATE_PATTERN = r"/(\d{4}-\d{2}-\d{2})/\d+(?:-\d+)?\.[a-z]+$"


@dataclass(frozen=True)
class SourceFormat:
    """How one raw table's extracts are written by its source."""

    table: str
    fmt: str
    pattern: str
    options: tuple[tuple[str, str], ...] = ()


SOURCE_FORMATS = {
    "raw_customers": SourceFormat("raw_customers", "parquet", "*.parquet"),
    "raw_accounts": SourceFormat("raw_accounts", "parquet", "*.parquet"),
    "raw_transactions": SourceFormat("raw_transactions", "parquet", "*.parquet"),
    "raw_app_events": SourceFormat(
        "raw_app_events", "text", "*.txt", (("lineSep", "\n"),)
    ),
    "raw_rates": SourceFormat(
        "raw_rates", "text", "*.json", (("wholetext", "true"),)
    ),
    "raw_mcc_codes": SourceFormat(
        "raw_mcc_codes",
        "csv",
        "*.csv",
        (("header", "true"), ("quote", '"'), ("escape", '"'), ("multiLine", "true"),
         ("ignoreLeadingWhiteSpace", "false"), ("ignoreTrailingWhiteSpace", "false"),
         ("nullValue", "\u0000"), ("emptyValue", "")),
    ),
}


def _reader_schema(table: str) -> T.StructType:
    body = RAW_BODIES[table]
    if table == "raw_app_events":
        return T.StructType([T.StructField("value", T.StringType(), True)])
    if table == "raw_rates":
        return T.StructType([T.StructField("value", T.StringType(), True)])
    return body


def stamp(df: DataFrame, table: str) -> DataFrame:
    """Rows of source files with the raw table's columns plus the audit columns taken
    from each file's path."""
    path = F.col("_metadata.file_path")
    ingested = F.timestamp_micros(F.regexp_extract(path, LOAD_PATTERN, 1).cast("long"))
    source = F.regexp_extract(path, SOURCE_PATTERN, 1)
    if table == "raw_app_events":
        body = [F.col("value").alias("event_payload")]
    elif table == "raw_rates":
        body = [
            F.col("value").alias("rates_payload"),
            F.to_date(F.regexp_extract(path, REQUEST_DATE_PATTERN, 1)).alias("_request_date"),
        ]
    else:
        body = [F.col(f.name) for f in RAW_BODIES[table].fields]
    return df.select(*body, ingested.alias("_ingested_at"), source.alias("_source_system"))


# Spark copies its whole configuration for every text file that it opens, one file at a time in each
# executor. Loads of a few lines are read faster as one value each, while a large load never is in
# memory whole.
WHOLE_LOAD_BYTES = 4 * 1024 * 1024
WHOLE_LOAD_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def lines_of_loads(loads: DataFrame) -> DataFrame:
    """The lines of files that were read whole, each with its file's path. Bytes stay as they are,
    also where they aren't valid UTF-8, and an empty file has no line."""
    text = F.decode("content", "ISO-8859-1")  # a character for every byte
    lines = F.when(F.length("content") > 0, F.split(F.regexp_replace(text, r"\n\z", ""), "\n", -1))
    path = F.struct(F.col("_metadata.file_path").alias("file_path")).alias("_metadata")
    return loads.select(F.explode(lines).alias("value"), path).select(
        F.encode("value", "ISO-8859-1").cast("string").alias("value"), "_metadata"
    )


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (on any Hadoop file system) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def _load(new_reader, table: str, source_dir: str) -> DataFrame:
    spec = SOURCE_FORMATS[table]

    def files(reader, **options):
        # The folder itself, searched recursively for the format's files: listing one root
        # stays a single recursive listing however many load files it holds.
        return (
            reader.options(recursiveFileLookup="true", pathGlobFilter=spec.pattern, **options)
            .load(source_dir.rstrip("/"))
        )

    rows = files(new_reader().format(spec.fmt).schema(_reader_schema(table)), **dict(spec.options))
    if table != "raw_app_events":
        return stamp(rows, table)
    size = F.col("_metadata.file_size")
    whole = files(new_reader().format("binaryFile").schema(WHOLE_LOAD_SCHEMA))
    small = lines_of_loads(whole.where((size <= WHOLE_LOAD_BYTES) & (F.col("length") <= WHOLE_LOAD_BYTES)))
    return stamp(small, table).unionByName(stamp(rows.where(size > WHOLE_LOAD_BYTES), table))


def read_source_stream(spark: SparkSession, table: str, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The source folder of one raw table as a stream of stamped rows."""
    limit = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    return _load(lambda: spark.readStream.options(**limit), table, source_dir)


def read_source_batch(spark: SparkSession, table: str, source_dir: str) -> DataFrame:
    """The source folder read once as a batch (for inspection and tests)."""
    return _load(lambda: spark.read, table, source_dir)


def declare_raw_table(spark: SparkSession, table: str, table_dir: str, namespace: str = "raw") -> None:
    """Create the raw namespace and the typed (possibly empty) table if absent."""
    parent = table_dir.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{parent}/{namespace}.db'")
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMAS[table].fields)
        spark.sql(
            f"CREATE TABLE `{namespace}`.`{table}` ({ddl}) USING parquet LOCATION '{table_dir}'"
        )


# A source may hold hundreds of thousands of files of a few hundred bytes. Spark's defaults would
# give every 32 of them a task and an output file, and list them in up to 10,000 tasks.
SMALL_FILES = {
    "spark.sql.files.openCostInBytes": "65536",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def small_files_session(spark: SparkSession) -> SparkSession:
    """A session beside the given one, set up to read very many small files."""
    session = configure(spark.newSession())
    for key, value in SMALL_FILES.items():
        session.conf.set(key, value)
    return session


def start_landing(
    spark: SparkSession,
    table: str,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Start landing one raw table's source files; returns the running query."""
    configure(spark)
    declare_raw_table(spark, table, table_dir)
    ensure_folder(spark, source_dir)
    rows = read_source_stream(small_files_session(spark), table, source_dir, max_files)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start(table_dir)


def land(spark: SparkSession, table: str, source_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Land every not-yet-landed load of one raw table and return the whole landed table."""
    query = start_landing(spark, table, source_dir, table_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()
    return read_landed(spark, table, table_dir)


def read_landed(spark: SparkSession, table: str, table_dir: str) -> DataFrame:
    """The landed table; only files committed by the landing query are read."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_dir)
