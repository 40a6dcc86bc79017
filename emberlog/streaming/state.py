"""State kept by the streaming jobs between micro-batches.

``ServiceRates`` holds the last emitted error rate of every service, the
only state the feature job needs beyond Spark's own window state. It is a
small table (one row per service) written as a new version per micro-batch
under the job's checkpoint folder; a replayed batch reads the version
before it and rewrites its own, so restarts never double-apply a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlog.operators.windows import CONTEXT_TYPE

PAYLOAD_SCHEMA = (
    "schema_version string, payload_id string, service_name string, "
    "window_start_epoch_ms bigint, window_end_epoch_ms bigint, window_duration_sec int, "
    "volume_features struct<event_count:bigint,error_count:bigint,warn_count:bigint,"
    "trace_count_distinct:bigint>, "
    "rate_features struct<error_rate:double,error_velocity:double,stack_trace_ratio:double,"
    "server_error_rate:double>, "
    "latency_features struct<latency_avg_ms:double,latency_p50_ms:double,latency_p95_ms:double,"
    "latency_p99_ms:double,latency_p99_p50_ratio:double>, "
    "gc_features struct<gc_event_count:bigint,gc_pause_max_ms:double,gc_pause_avg_ms:double>, "
    "dependency_features struct<connection_failure_count:bigint,connection_wait_avg_ms:double,"
    "retry_total:bigint>, "
    "distribution_features struct<severity_entropy:double,exception_type_cardinality:int,"
    "log_body_size_avg_bytes:double,log_body_size_p95_bytes:double>, "
    "category_distribution map<string,double>, "
    "security_features struct<security_event_count:bigint>, "
    "metadata struct<anomaly_count:bigint,representative_trace_ids:array<string>,"
    "created_at_epoch_ms:bigint>, "
    f"historical_context {CONTEXT_TYPE}")

RATE_SCHEMA = "service_name string, last_window_start bigint, last_rate double"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the versions stored under ``folder`` (``batch=<id>``)."""
    path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def remove_versions(spark: SparkSession, folder: str, ids: list[int]) -> None:
    for i in ids:
        path, fs = _fs(spark, f"{folder.rstrip('/')}/batch={i}")
        fs.delete(path, True)


class ServiceRates:
    """Per-service previous error rate, versioned by micro-batch id."""

    def __init__(self, folder: str, keep: int = 3):
        self.folder = folder.rstrip("/")
        self.keep = keep
        self.written: list[int] = []

    def load(self, spark: SparkSession, batch_id: int) -> DataFrame:
        versions = [v for v in list_versions(spark, self.folder) if v < batch_id]
        if not versions:
            return spark.createDataFrame([], RATE_SCHEMA)
        return spark.read.schema(RATE_SCHEMA).parquet(f"{self.folder}/batch={versions[-1]}")

    def apply(self, windows: DataFrame, batch_id: int, seconds: int) -> DataFrame:
        """Add ``error_velocity`` to the windows a batch closed and store the
        new last rate per service. Several windows of one service in a batch
        are applied in window order."""
        spark = windows.sparkSession
        prev = self.load(spark, batch_id)
        order = Window.partitionBy("service_name").orderBy("window_start")
        in_batch = F.lag("error_rate").over(order)
        joined = windows.join(prev.select("service_name", "last_rate"), "service_name", "left")
        before = F.coalesce(in_batch, F.col("last_rate"))
        out = joined.withColumn(
            "error_velocity", F.when(before.isNull(), F.lit(0.0))
            .otherwise((F.col("error_rate") - before) / F.lit(float(seconds)))).drop("last_rate")
        latest = (windows.groupBy("service_name")
                  .agg(F.max_by(F.struct(F.col("window_start").alias("last_window_start"),
                                         F.col("error_rate").alias("last_rate")),
                                 "window_start").alias("s"))
                  .select("service_name", "s.last_window_start", "s.last_rate"))
        state = prev.join(latest.select("service_name"), "service_name", "left_anti") \
            .unionByName(latest)
        state.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")
        self.written.append(batch_id)
        # Drop older versions this job instance wrote itself; the newest few
        # stay for replays.
        old = sorted(v for v in self.written if v < batch_id)[:-self.keep]
        remove_versions(spark, self.folder, old)
        self.written = [v for v in self.written if v not in old]
        return out
