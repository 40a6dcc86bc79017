"""The logs table (partitioned, sorted, Bloom-indexed) and the upkeep of stored tables.

Log rows lie in ``day/service_name/batch`` folders. Rows that a streaming job
writes carry the number of their micro-batch, so a batch that runs again after a
failure replaces its own files. All other rows are in batch ``SETTLED``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlog.functions import time as TM

LOG_PARTITIONS = ["day", "service_name", "batch"]
LOG_SORT = ["severity", "timestamp", "trace_id"]
#: The batch of rows that no micro-batch will write again.
SETTLED = -1
#: Parquet picks the smallest of several Bloom filters that fits a file's ids; without
#: a stated number of ids, which would fix the size.
LOG_FILES = {"compression": "zstd", "parquet.bloom.filter.adaptive.enabled": "true",
             "parquet.bloom.filter.max.bytes": "2097152", "parquet.bloom.filter.candidates.number": "10"} | {
    f"parquet.bloom.filter.{name}#{column}": value for column in ("trace_id", "span_id")
    for name, value in (("enabled", "true"), ("fpp", "0.01"))}
LOG_DATA_SCHEMA = ("timestamp timestamp, trace_id string, span_id string, severity string, "
                   "body string, ml_features string, is_anomalous boolean, anomaly_reason string, "
                   "aggregator_received_at timestamp, inserted_at timestamp")


def arranged(logs: DataFrame) -> DataFrame:
    """Rows by partition and sorted within files. The rebalance lets adaptive
    execution split a hot service's day into several files instead of one
    task writing all of it."""
    return logs.hint("rebalance", *LOG_PARTITIONS).sortWithinPartitions(*LOG_PARTITIONS, *LOG_SORT)


def write_logs(logs: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Add logs to the table at ``path``; with ``batch_id``, replace what that batch wrote before."""
    rows = logs.withColumns({"day": TM.utc_day(F.col("timestamp")),
                             "batch": F.lit(SETTLED if batch_id is None else batch_id).cast("long")})
    (arranged(rows).write.options(**LOG_FILES).partitionBy(*LOG_PARTITIONS)
     .option("partitionOverwriteMode", "dynamic").mode("append" if batch_id is None else "overwrite").parquet(path))


def read_logs(spark: SparkSession, path: str, days: tuple[str, str] | None = None) -> DataFrame:
    """The logs table; filters on day, service, trace or span push down.

    With a first and last day, files of other days aren't even listed. That
    counts for jobs that read a few minutes of a long table again and again.
    The empty service name, which a partition folder cannot hold, reads back as ''.
    """
    schema = LOG_DATA_SCHEMA + ", day string, service_name string, batch long"
    folders = [path] if days is None else [f"{path.rstrip('/')}/day={day}" for day in stored_days(spark, path) if days[0] <= day <= days[1]]
    df = spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return df.withColumn("service_name", F.coalesce("service_name", F.lit("")))


def stored_days(spark: SparkSession, path: str) -> list[str]:
    """The days for which the logs table at ``path`` has a folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    return sorted(name.removeprefix("day=") for name in names if name.startswith("day="))


def replace_partitions(rows: DataFrame, path: str, partitions: Sequence[str], values: Sequence[str],
                       staging_root: str, options: dict[str, str] | None = None) -> None:
    """Replace everything below the given values of the first partition column by ``rows``.

    A value without rows loses its files. The rows are written below
    ``staging_root`` first, since a job cannot overwrite what it reads. Spark
    removes the old files before it moves the new ones in, so readers
    should wait; should the job stop in between, the staged rows are whole.
    """
    spark, first, name = rows.sparkSession, partitions[0], f"replaced_{uuid.uuid4().hex[:12]}"
    staging = f"{staging_root.rstrip('/')}/{name}"
    rows.write.partitionBy(first).parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    columns = [f"`{c}`" for c in rows.columns if c not in partitions] + list(partitions[1:])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    settings = ", ".join(f"'{k}' '{v}'" for k, v in (options or {"compression": "zstd"}).items())
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet OPTIONS ({settings}) "
              f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{path}'")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for value in values:
            part = staged.where(F.col(first) == value)
            (arranged(part) if partitions == LOG_PARTITIONS else part).createOrReplaceTempView(f"{name}_rows")
            spark.sql(f"INSERT OVERWRITE {name} PARTITION ({', '.join([f"{first} = '{value}'", *partitions[1:]])}) "
                      f"SELECT {', '.join(columns)} FROM {name}_rows")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_rows")


def compact_day(spark: SparkSession, path: str, day: str, staging_root: str) -> None:
    """Rewrite one day's many small files as few sorted ones; its rows stay the same.

    Batches are merged, except the table's newest: that one alone can still be
    written again by its job, and then has to find its own files.
    """
    logs = read_logs(spark, path)
    newest = logs.agg(F.max("batch")).first()[0]
    rows = logs.where(F.col("day") == day).withColumn(
        "batch", F.when(F.col("batch") == newest, F.col("batch")).otherwise(F.lit(SETTLED).cast("long")))
    replace_partitions(rows, path, LOG_PARTITIONS, [day], staging_root, LOG_FILES)


def expire_table(spark: SparkSession, path: str, ts_col: str, now: datetime, ttl_seconds: int | Column,
                 staging_root: str, partitions: Sequence[str] = LOG_PARTITIONS) -> None:
    """Delete the rows whose time plus the retention is not after ``now``.

    Only first-level partitions that hold an expired row are touched: they
    keep their other rows, or go if there are none. The retention can depend on
    the row. A table that a stream writes is refused: its commit log would go on naming
    the old files, and its sink leaves out expired ones by itself.
    """
    if path_exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path} is written by a stream; set the retention of its sink")
    text = [T.StructField(f.name, T.StringType() if f.name in partitions else f.dataType)
            for f in spark.read.parquet(path).schema]
    table = spark.read.schema(T.StructType(text)).parquet(path)
    expired = F.coalesce(F.col(ts_col) + F.make_dt_interval(secs=ttl_seconds if isinstance(ttl_seconds, Column) else F.lit(ttl_seconds)) <= F.lit(now).cast("timestamp"), F.lit(False))
    first = partitions[0]
    touched = sorted(r[0] for r in table.where(expired).select(first).distinct().collect())
    if touched:
        replace_partitions(table.where(F.col(first).isin(touched) & ~expired), path, partitions, touched, staging_root,
                           LOG_FILES if partitions == LOG_PARTITIONS else None)


def path_exists(spark: SparkSession, path: str | None) -> bool:
    if not path:
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def existing(spark: SparkSession, path: str) -> str:
    """``path``, made as a folder if it isn't there: a stream can't start on a missing one."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path
