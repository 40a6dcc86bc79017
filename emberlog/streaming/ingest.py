"""Streaming ingestion: newly landed JSON files and OTLP requests are
validated, enriched and written to the hot, cold and dead-letter outputs.

Each micro-batch is enriched once and written to one table, partitioned by
route. The file sink's commit log names the files of finished batches, and the
jobs that read the table follow it: they get every event once per route,
also when a batch runs again after a stop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.config import DEFAULT_NODE, DEFAULTS
from emberlog.operators.routing import enrich, with_routes
from emberlog.plans.ingest import EVENT_COLUMNS, landed_events, otlp_events
from emberlog.session import partitions_by_cores
from emberlog.sources import routed as R


def stream_events(landed: DataFrame, exports: DataFrame | None) -> DataFrame:
    """Events of both receivers in one schema (works on streams and tables)."""
    part = landed_events(landed).select(*EVENT_COLUMNS)
    if exports is not None:
        part = part.unionByName(otlp_events(exports).select(*EVENT_COLUMNS))
    return part


def start_ingest_job(landed: DataFrame, exports: DataFrame | None, out_path: str,
                     checkpoint: str, now: datetime | None = None, node: str = DEFAULT_NODE,
                     trigger: dict | None = None):
    """Enrich and route newly landed events continuously.

    ``now`` fixes the receive clock (for replays); by default each batch
    stamps the current time. Files whose events are past every route's retention leave the commit log.
    """
    clock: Column = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    records = R.routed_records(enrich(stream_events(landed, exports), clock, node))
    longest = max(DEFAULTS.retention.hot, DEFAULTS.retention.cold, DEFAULTS.retention.dlq)
    query = (records.writeStream.format("parquet").partitionBy(*R.PARTITIONS).outputMode("append")
             .option("path", out_path).option("checkpointLocation", checkpoint)
             .option("compression", "zstd").option("retention", f"{longest}s"))
    with partitions_by_cores(landed.sparkSession):
        return query.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def route_minute_counts(events: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Streaming events per route and minute of receive time, emitted once a
    minute closes behind the watermark."""
    routed = with_routes(events).select("route", "received_at")
    counts = (routed.withWatermark("received_at", delay)
              .groupBy("route", F.window("received_at", "1 minute").alias("w")).count())
    return counts.select("route", F.col("w.start").alias("period_start"),
                         F.col("count").alias("events"),
                         (F.col("count") / 60.0).alias("events_per_second"))


def start_throughput_job(landed: DataFrame, exports: DataFrame | None, out_path: str,
                         checkpoint: str, now: datetime | None = None,
                         trigger: dict | None = None):
    clock = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    enriched = enrich(stream_events(landed, exports), clock, DEFAULT_NODE)
    query = (route_minute_counts(enriched).writeStream.format("parquet")
             .option("path", out_path).option("checkpointLocation", checkpoint)
             .outputMode("append"))
    with partitions_by_cores(landed.sparkSession):
        return query.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
