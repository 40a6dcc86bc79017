"""Streaming sources: topic records, landed files and OTLP requests.

Every source yields the columns of the matching batch table, so the same
operators run on both. A file source reads Parquet folders with an explicit
schema; ``kafka_records`` maps a Kafka subscription to the same five record
columns (the connector must be on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("record_value", T.StringType()),
])
LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])
OTLP_SCHEMA = T.StructType([
    T.StructField("export_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("error_rate", T.DoubleType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("triggered_at", T.LongType()),
])


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, oldest first.

    The rows of each micro-batch are dealt out to all cores: a file can be a single
    block, which one task would otherwise decode alone.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).repartition(spark.sparkContext.defaultParallelism)


def kafka_records(spark: SparkSession, servers: str, topic: str,
                  starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as topic records (partition, offset, time, key, value)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"), F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"))
