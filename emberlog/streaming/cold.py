"""Streaming cold path: cold records -> logs table -> one-minute RED table.

Each micro-batch is decoded under the broken-message budget, projected to
the logs schema and written below ``batch=<id>`` inside its (day, service)
partitions, replacing an earlier attempt of the same batch. The RED rows of
the (minute, service) keys the batch touched are then recomputed from the
stored logs, so the RED table always equals a single pass over the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.config import DEFAULTS
from emberlog.functions import time as TM
from emberlog.operators import logs as L
from emberlog.session import partitions_by_cores
from emberlog.sources import cold as C
from emberlog.sources import sinks as S

RED_KEYS = ["window_start", "service_name"]
RED_SCHEMA = ("window_start timestamp, service_name string, total_requests bigint, "
              "error_count bigint, avg_latency_ms double, p95_latency_ms double, "
              "p99_latency_ms double, day string")


def refresh_red(spark: SparkSession, touched: DataFrame, logs_path: str, red_path: str,
                staging: str) -> None:
    """Recompute RED rows for the touched (minute, service) keys.

    The touched days, a handful per batch, become literal filters, so no other
    day of either table is read; only they are rewritten. Of the logs, files of earlier
    or later batches are passed over by their times. The new rows are
    staged first because a job cannot overwrite files it is reading.
    """
    touched = touched.withColumn("day", TM.utc_day(F.col("window_start"))).persist()
    days, first, last = touched.agg(F.collect_set("day"), *[F.unix_micros(f("window_start")) for f in (F.min, F.max)]).first()
    since, until = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last))
    logs = S.read_logs(spark, logs_path).where((F.col("timestamp") >= since) & (F.col("timestamp") < until + F.expr("interval 1 minute")))
    fresh = L.red_metrics(touched_rows(logs, touched, days))
    if S.path_exists(spark, red_path):
        existing = spark.read.schema(RED_SCHEMA).parquet(red_path).where(F.col("day").isin(days))
        fresh = fresh.unionByName(existing.join(touched.select(*RED_KEYS), RED_KEYS, "left_anti").drop("day"))
    (fresh.withColumn("day", TM.utc_day(F.col("window_start")))
     .write.mode("overwrite").partitionBy("day").parquet(staging))
    (spark.read.schema(RED_SCHEMA).parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(red_path))
    touched.unpersist()


def touched_rows(logs: DataFrame, touched: DataFrame, days: list[str]) -> DataFrame:
    """What RED rows need of the logs in the ``touched`` (minute, service) keys, which lie in ``days``."""
    rows = L.red_inputs(logs.where(F.col("day").isin(days))).withColumn(
        "window_start", F.date_trunc("minute", "timestamp"))
    return rows.join(touched.select(*RED_KEYS), RED_KEYS, "left_semi").drop("window_start")


def start_cold_job(spark: SparkSession, records: DataFrame, logs_path: str, red_path: str,
                   checkpoint: str, now: datetime | None = None, trigger: dict | None = None,
                   budget: int = DEFAULTS.cold_block_broken_budget, event_times: bool = False):
    """Keep the logs and RED tables current from the cold topic.

    ``event_times`` is for records that carry times as sent (see ``decode_cold_records``).
    """
    clock: Column = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    decoded = C.decode_cold_records(records, DEFAULTS.cold_block_size, event_times)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        C.enforce_budget(batch, budget)
        logs = L.project_logs(C.staging_rows(batch), clock).drop("topic_partition",
                                                                  "record_offset")
        S.write_logs(logs, logs_path, batch_id)
        touched = (logs.select(F.date_trunc("minute", "timestamp").alias("window_start"),
                               "service_name").distinct())
        refresh_red(spark, touched, logs_path, red_path,
                    f"{checkpoint.rstrip('/')}/red-staging/batch={batch_id}")
        batch.unpersist()

    query = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    with partitions_by_cores(spark):
        return query.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_log_table(spark: SparkSession, logs_path: str) -> DataFrame:
    return S.read_logs(spark, logs_path).select(*L.LOG_COLUMNS)
