"""Start every streaming job of the pipeline from one configuration.

Each job has its own checkpoint folder below ``checkpoint_root``, so
starting the pipeline again after a stop resumes every job where it left
off. Sources are Parquet folders here; ``kafka_records`` gives the same
record columns for a broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberlog.sources import routed as R
from emberlog.sources.sinks import existing
from emberlog.streaming import cold, hot, ingest, notify
from emberlog.streaming import sources as SRC


@dataclass
class PipelineConfig:
    """Where the jobs read and write. A job whose own source isn't named reads
    what the job before it writes: ingestion feeds the hot and cold jobs, and
    alerts feed the notifications."""

    landed_path: str
    otlp_path: str
    out_root: str
    checkpoint_root: str
    hot_path: str | None = None
    cold_path: str | None = None
    alerts_path: str | None = None
    shuffle_partitions: int | None = None
    max_files_per_trigger: int | None = None
    trigger: dict = field(default_factory=lambda: {"processingTime": "10 seconds"})
    now: datetime | None = None
    jobs: tuple[str, ...] = ("ingest", "cold", "alerts", "features", "notify")

    def out(self, name: str) -> str:
        return f"{self.out_root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{name}"


def topic_records(spark: SparkSession, cfg: PipelineConfig, route: str, path: str | None) -> DataFrame:
    """Records of the hot or cold topic, from ``path`` or else from the ingestion job's output."""
    if path:
        return SRC.parquet_stream(spark, path, SRC.RECORD_SCHEMA, cfg.max_files_per_trigger)
    return R.topic_records(R.stream_routes(spark, existing(spark, cfg.out("routes")), cfg.max_files_per_trigger), route)


def start_all(spark: SparkSession, cfg: PipelineConfig) -> dict[str, StreamingQuery]:
    """Start the configured jobs; returns the running queries by name."""
    if cfg.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(cfg.shuffle_partitions))
    n = cfg.max_files_per_trigger
    started: dict[str, StreamingQuery] = {}
    if "ingest" in cfg.jobs:
        landed = SRC.parquet_stream(spark, cfg.landed_path, SRC.LANDED_SCHEMA, n)
        otlp = SRC.parquet_stream(spark, cfg.otlp_path, SRC.OTLP_SCHEMA, n)
        started["ingest"] = ingest.start_ingest_job(landed, otlp, cfg.out("routes"),
                                                    cfg.checkpoint("ingest"), cfg.now,
                                                    trigger=cfg.trigger)
    if "cold" in cfg.jobs:
        records = topic_records(spark, cfg, "cold", cfg.cold_path)
        started["cold"] = cold.start_cold_job(spark, records, cfg.out("logs"), cfg.out("red"),
                                              cfg.checkpoint("cold"), cfg.now,
                                              trigger=cfg.trigger, event_times=not cfg.cold_path)
    if "alerts" in cfg.jobs:
        records = topic_records(spark, cfg, "hot", cfg.hot_path)
        started["alerts"] = hot.start_alert_job(records, cfg.out("alerts"),
                                                cfg.checkpoint("alerts"), cfg.trigger)
    if "features" in cfg.jobs:
        records = topic_records(spark, cfg, "hot", cfg.hot_path)
        started["features"] = hot.start_feature_job(spark, records, cfg.out("payloads"),
                                                    cfg.checkpoint("features"),
                                                    cfg.out("logs"), cfg.trigger)
    if "notify" in cfg.jobs:
        alerts = (SRC.parquet_stream(spark, cfg.alerts_path, SRC.ALERT_SCHEMA, n) if cfg.alerts_path else
                  spark.readStream.schema(SRC.ALERT_SCHEMA).json(existing(spark, cfg.out("alerts"))))
        started["notify"] = notify.start_notification_job(
            alerts, cfg.out("incidents"), cfg.out("notices"), cfg.checkpoint("notify"),
            cfg.trigger)
    return started


def run_until_caught_up(spark: SparkSession, cfg: PipelineConfig) -> dict[str, StreamingQuery]:
    """Process everything available now, one job after the other in the order of ``jobs``, then stop."""
    queries: dict[str, StreamingQuery] = {}
    for job in cfg.jobs:
        queries |= start_all(spark, replace(cfg, trigger={"availableNow": True}, jobs=(job,)))
        queries[job].awaitTermination()
    return queries
