"""Reports over metric samples and fired alerts.

Each report takes ``(spark, root)`` and returns a lazy DataFrame over the
whole ``metric_samples`` or ``fired_alerts`` table below ``root``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.config import DEFAULT_NOW
from emberlog.operators import metrics as M
from emberlog.operators import notify as N
from emberlog.sources.tables import read_table

# The sent-events series of the hot and dead-letter routes.
SELECT_METRIC = "ingest_events_sent_total"
SELECT_REGEX = {"route": "hot|dlq"}


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def _alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fired_alerts")


def counter_rate_1m(spark: SparkSession, root: str) -> DataFrame:
    return M.counter_rate(_samples(spark, root), 60)


def counter_increase_1h(spark: SparkSession, root: str) -> DataFrame:
    return M.counter_increase(_samples(spark, root), 3600)


def select_series(spark: SparkSession, root: str, metric: str = SELECT_METRIC,
                  equals: dict[str, str] | None = None,
                  regex: dict[str, str] | None = None) -> DataFrame:
    return M.select_series(_samples(spark, root), metric, equals,
                           SELECT_REGEX if regex is None else regex)


def latest_gauges(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    return M.latest_gauges(_samples(spark, root), at or DEFAULT_NOW)


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    return N.route_alerts(_alerts(spark, root)).select(
        "alert_id", "service_name", "alert_type", "severity", "window_start", "receiver",
        "group_wait_s", "repeat_interval_s")


def group_alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    return N.group_incidents(_alerts(spark, root)).drop("group_wait_s", "repeat_interval_s", "span_start", "span_end")


def notification_times(spark: SparkSession, root: str) -> DataFrame:
    return N.notification_times(N.group_incidents(_alerts(spark, root)))


def alert_counts_by_service(spark: SparkSession, root: str) -> DataFrame:
    alerts = N.distinct_alerts(_alerts(spark, root))
    return alerts.groupBy("service_name", "alert_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("window_start").alias("windows"),
        F.sum(F.when(F.col("severity") == "CRITICAL", 1).otherwise(0)).cast("bigint")
        .alias("critical"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.max("error_rate").alias("max_error_rate"))


# Reference SQL (DuckDB, over the tables registered as views under their
# names), used by the tests to check the reports above.

ROUTE_ALERTS_SQL = """
SELECT alert_id, service_name, alert_type, severity, window_start,
       CASE WHEN severity = 'CRITICAL' THEN 'critical-alerts'
            WHEN alert_type = 'SECURITY_EVENT' THEN 'security-alerts'
            ELSE 'default' END AS receiver,
       CAST(CASE WHEN severity = 'CRITICAL' THEN 10
                 WHEN alert_type = 'SECURITY_EVENT' THEN 0 ELSE 30 END AS INTEGER) AS group_wait_s,
       CAST(CASE WHEN severity = 'CRITICAL' THEN 3600 ELSE 14400 END AS INTEGER) AS repeat_interval_s
FROM fired_alerts
"""

ALERT_COUNTS_BY_SERVICE_SQL = """
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_id) AS rn FROM fired_alerts)
  WHERE rn = 1)
SELECT service_name, alert_type, count(*) AS alerts,
       count(DISTINCT window_start) AS windows,
       CAST(sum(CASE WHEN severity = 'CRITICAL' THEN 1 ELSE 0 END) AS BIGINT) AS critical,
       min(window_start) AS first_window, max(window_start) AS last_window,
       max(error_rate) AS max_error_rate
FROM a GROUP BY service_name, alert_type
"""

GROUP_ALERT_INCIDENTS_SQL = """
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_id) AS rn FROM fired_alerts)
  WHERE rn = 1),
r AS (
  SELECT *, CASE WHEN severity = 'CRITICAL' THEN 'critical-alerts'
                 WHEN alert_type = 'SECURITY_EVENT' THEN 'security-alerts'
                 ELSE 'default' END AS receiver FROM a),
s AS (
  SELECT *, CASE WHEN lag(triggered_at) OVER w IS NULL
                   OR triggered_at - lag(triggered_at) OVER w > 300000 THEN 1 ELSE 0 END AS new_incident
  FROM r WINDOW w AS (PARTITION BY receiver, alert_type, service_name ORDER BY triggered_at, alert_id)),
n AS (
  SELECT *, sum(new_incident) OVER (PARTITION BY receiver, alert_type, service_name
                                    ORDER BY triggered_at, alert_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident
  FROM s)
SELECT receiver, alert_type, service_name, min(triggered_at) AS first_at, max(triggered_at) AS last_at,
       max(triggered_at) + 300000 AS resolved_at, count(DISTINCT alert_id) AS alerts,
       max(error_rate) AS max_error_rate, bool_or(severity = 'CRITICAL') AS any_critical
FROM n GROUP BY receiver, alert_type, service_name, incident
"""

NOTIFICATION_TIMES_SQL = """
WITH i AS (""" + GROUP_ALERT_INCIDENTS_SQL + """),
w AS (
  SELECT *, CASE WHEN receiver = 'critical-alerts' THEN 10
                 WHEN receiver = 'security-alerts' THEN 0 ELSE 30 END AS wait_s,
            CASE WHEN receiver = 'critical-alerts' THEN 3600 ELSE 14400 END AS repeat_s FROM i)
SELECT receiver, alert_type, service_name, first_at, notify_at,
       CAST(row_number() OVER (PARTITION BY receiver, alert_type, service_name, first_at
                               ORDER BY notify_at) AS INTEGER) AS notice_no
FROM (SELECT *, unnest(range(first_at + wait_s * 1000,
                             greatest(first_at + wait_s * 1000, resolved_at) + 1,
                             repeat_s * 1000)) AS notify_at FROM w)
"""

SELECT_SERIES_SQL = """
SELECT ts, metric, labels, value FROM metric_samples
WHERE metric = 'ingest_events_sent_total'
  AND regexp_full_match(coalesce(map_extract(labels, 'route')[1], ''), 'hot|dlq')
"""

_COUNTER_GROWTH_SQL = """
WITH c AS (
  SELECT metric, list_sort(map_entries(labels)) AS series, ts, value, any_value(labels) AS labels
  FROM metric_samples
  WHERE (suffix(metric, '_total') OR metric = 'bus_committed_offset')
    AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
  GROUP BY metric, series, ts, value),
d AS (
  SELECT *, CASE WHEN lag(value) OVER w IS NULL THEN 0.0
                 WHEN value < lag(value) OVER w THEN value
                 ELSE value - lag(value) OVER w END AS delta,
            epoch_us(ts) AS us
  FROM c WINDOW w AS (PARTITION BY metric, series ORDER BY ts, value))
SELECT metric, labels, ts,
       sum(delta) OVER (PARTITION BY metric, series ORDER BY us
                        RANGE BETWEEN {span} PRECEDING AND CURRENT ROW) {scale} AS {name}
FROM d
"""

COUNTER_INCREASE_1H_SQL = _COUNTER_GROWTH_SQL.format(span=3_600_000_000 - 1, scale="",
                                                     name="increase")
COUNTER_RATE_1M_SQL = _COUNTER_GROWTH_SQL.format(span=60_000_000 - 1, scale="/ 60.0",
                                                 name="rate")
