"""Reports over the cold topic and the logs table derived from it.

Each report takes ``(spark, root)`` and returns a lazy DataFrame over the
whole ``cold_records`` table below ``root`` (and ``hot_records`` where the
report joins both paths).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.config import DEFAULT_NOW, DEFAULTS, epoch_ms
from emberlog.functions import time as TM
from emberlog.operators import logs as L
from emberlog.operators import windows as W
from emberlog.operators.alerts import is_error
from emberlog.plans.hot import hot_events, window_events
from emberlog.session import written_once
from emberlog.sources import cold as C
from emberlog.sources.tables import read_table


def clock(now: datetime | None = None) -> Column:
    return F.lit(now or DEFAULT_NOW).cast("timestamp")


def cold_decoded(spark: SparkSession, root: str) -> DataFrame:
    return C.decode_cold_records(read_table(spark, root, "cold_records"),
                                 DEFAULTS.cold_block_size)


def stored_logs(spark: SparkSession, root: str, now: datetime | None = None,
                lineage: bool = False) -> DataFrame:
    """The logs table as the cold path stores it."""
    logs = L.project_logs(C.staging_rows(cold_decoded(spark, root)), clock(now))
    return logs if lineage else logs.drop("topic_partition", "record_offset")


def decode_cold_records(spark: SparkSession, root: str) -> DataFrame:
    decoded = cold_decoded(spark, root)
    C.enforce_budget(decoded, DEFAULTS.cold_block_broken_budget)
    return C.staging_rows(decoded)


def project_logs(spark: SparkSession, root: str) -> DataFrame:
    return stored_logs(spark, root, lineage=True)


def red_metrics_1m(spark: SparkSession, root: str) -> DataFrame:
    return L.red_metrics(written_once(L.red_inputs(stored_logs(spark, root)), "red-inputs"))


def approx_red_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return L.red_metrics(L.red_inputs(stored_logs(spark, root)), approximate=True)


def recent_logs_per_window(spark: SparkSession, root: str) -> DataFrame:
    ranked = L.recent_logs(stored_logs(spark, root), DEFAULTS.feature_window_sec,
                           DEFAULTS.context_limit)
    return ranked.select("service_name", "window_start", F.col("rank").cast("int"),
                         "timestamp", "trace_id", "span_id", "severity", "body")


def anomaly_context_join(spark: SparkSession, root: str) -> DataFrame:
    payloads = W.feature_payloads(window_events(hot_events(spark, root)), F.lit(epoch_ms(DEFAULT_NOW)))
    joined = L.context_join(payloads, stored_logs(spark, root), DEFAULTS.feature_window_sec,
                            DEFAULTS.context_limit)
    return joined.select("service_name", "window_start_epoch_ms",
                         F.col("metadata.anomaly_count").alias("anomaly_count"),
                         "historical_context")


def trace_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per trace id: hot and cold event counts, time span, services, errors."""
    hot = hot_events(spark, root).select(
        "trace_id", F.lit(1).alias("_hot"), F.lit(0).alias("_cold"),
        F.col("event_time_ms").alias("_ms"), "service_name", "severity")
    cold = stored_logs(spark, root).select(
        "trace_id", F.lit(0).alias("_hot"), F.lit(1).alias("_cold"),
        F.unix_millis("timestamp").alias("_ms"), "service_name", "severity")
    both = hot.unionByName(cold).where(F.col("trace_id").isNotNull() & (F.col("trace_id") != ""))
    return both.groupBy("trace_id").agg(
        F.sum("_hot").cast("bigint").alias("hot_events"),
        F.sum("_cold").cast("bigint").alias("cold_events"),
        F.min("_ms").alias("first_ms"), F.max("_ms").alias("last_ms"),
        F.array_sort(F.collect_set("service_name")).alias("services"),
        F.max(is_error(F.col("severity"))).alias("has_error"))


# Reference SQL (DuckDB, over the tables registered as views under their
# names) for the one-minute RED rollup of the stored logs, used by the tests.
RED_METRICS_1M_SQL = r"""
WITH r AS (
  SELECT record_value AS j FROM cold_records
  WHERE json_valid(record_value) AND json_type(record_value) = 'OBJECT'),
t AS (
  SELECT *, json_type(j, '$.timestamp') AS tt, json_extract_string(j, '$.timestamp') AS ts FROM r),
e AS (
  SELECT *,
    CASE WHEN tt = 'VARCHAR' AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
           THEN try_cast(regexp_replace(ts, '(\.[0-9]{6})[0-9]+', '\1') || '+00:00' AS TIMESTAMPTZ)
         WHEN tt = 'VARCHAR' AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
           THEN try_cast(regexp_replace(ts, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)
         WHEN tt IN ('BIGINT', 'UBIGINT') OR (tt = 'VARCHAR' AND regexp_full_match(ts, '[+-]?[0-9]+'))
           THEN CAST(make_timestamp(try_cast(ts AS BIGINT) // 1000) AS TIMESTAMPTZ)
    END AS event_ts,
    coalesce(json_extract_string(j, '$.service_name'), '') AS sn,
    coalesce(json_extract_string(j, '$.severity'), '') AS severity,
    json_extract_string(j, '$.ml_features') AS mf
  FROM t),
l AS (
  SELECT date_trunc('minute', event_ts) AS window_start,
    CASE WHEN starts_with(sn, '{') AND json_valid(sn) AND json_type(sn, '$.name') = 'VARCHAR'
              AND json_extract_string(sn, '$.name') <> '' THEN json_extract_string(sn, '$.name')
         ELSE sn END AS service_name,
    severity,
    CASE WHEN json_valid(mf) AND json_type(mf, '$.latency_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(mf, '$.latency_ms') AS DOUBLE) ELSE 0.0 END AS latency_ms
  FROM e WHERE event_ts IS NOT NULL)
SELECT window_start, service_name, count(*) AS total_requests,
       CAST(sum(CASE WHEN severity IN ('ERROR', 'CRITICAL', 'FATAL') THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
       avg(latency_ms) AS avg_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       quantile_cont(latency_ms, 0.99) AS p99_latency_ms
FROM l GROUP BY window_start, service_name
"""
