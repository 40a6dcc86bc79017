"""The logs table: projection from staging rows, RED rollups, lookups,
retention, recent logs per window and the anomaly context join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.functions import json as J
from emberlog.functions import time as TM
from emberlog.operators import percentiles as P

LOG_COLUMNS = ["timestamp", "trace_id", "span_id", "service_name", "severity", "body",
               "ml_features", "is_anomalous", "anomaly_reason", "aggregator_received_at",
               "inserted_at"]
RED_COLUMNS = ["window_start", "service_name", "total_requests", "error_count",
               "avg_latency_ms", "p95_latency_ms", "p99_latency_ms"]
RED_ERROR_SEVERITIES = ["ERROR", "CRITICAL", "FATAL"]  # exact, case-sensitive
RED_PS = {"p95_latency_ms": 0.95, "p99_latency_ms": 0.99}


def unwrap_service(name: Column) -> Column:
    """A JSON object text with a non-empty string ``name`` gives that name;
    any other text is kept as is."""
    inner = J.get(J.parse_whole(F.when(name.startswith("{"), name)), "name")
    nested = F.when(J.is_string(inner), J.text(inner))
    return F.when(nested.isNotNull() & (nested != ""), nested).otherwise(name)


def project_logs(staging: DataFrame, now: Column) -> DataFrame:
    """Staging rows in the logs schema, stamped with ``inserted_at``."""
    extra = [c for c in ("topic_partition", "record_offset") if c in staging.columns]
    return staging.select(
        *extra, "timestamp", "trace_id", "span_id",
        unwrap_service(F.col("service_name")).alias("service_name"),
        "severity", "body", "ml_features", "is_anomalous", "anomaly_reason",
        "aggregator_received_at", now.cast("timestamp").alias("inserted_at"))


def latency_from_features(ml_features_text: Column) -> Column:
    """Numeric ``latency_ms`` from the stored feature JSON; 0 when missing,
    non-numeric or unparsable."""
    v = J.get(J.parse_whole(ml_features_text), "latency_ms")
    return F.coalesce(J.number(v), F.lit(0.0))


def red_inputs(logs: DataFrame) -> DataFrame:
    return logs.select("timestamp", "service_name", "severity",
                       latency_from_features(F.col("ml_features")).alias("latency_ms"))


def red_metrics(rows: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per (minute, service): requests, errors, mean latency and p95/p99.

    ``rows`` needs timestamp, service_name, severity and latency_ms. Exact
    percentiles interpolate linearly at p * (n - 1) and run through the
    skew-safe rank pipeline; ``approximate`` uses a quantile sketch instead.
    """
    keyed = rows.select(F.date_trunc("minute", "timestamp").alias("window_start"),
                        "service_name", "severity", "latency_ms")
    keys = ["window_start", "service_name"]
    counts = [F.count(F.lit(1)).alias("total_requests"),
              F.sum(F.when(F.col("severity").isin(*RED_ERROR_SEVERITIES), 1).otherwise(0))
              .cast("bigint").alias("error_count"),
              F.avg("latency_ms").alias("avg_latency_ms")]
    if approximate:
        q = F.percentile_approx("latency_ms", list(RED_PS.values()), accuracy).alias("_q")
        out = keyed.groupBy(*keys).agg(*counts, q)
        return out.select(*keys, "total_requests", "error_count", "avg_latency_ms",
                          *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(RED_PS)])
    base = keyed.groupBy(*keys).agg(*counts)
    pct = P.interpolated(keyed, keys, "latency_ms", RED_PS)
    return base.join(pct, keys, "left").select(*RED_COLUMNS)


def merge_red(partials: DataFrame, logs: DataFrame) -> DataFrame:
    """Fold per-insert RED partial rows into final rows.

    Counts add up and the mean is weighted by requests; percentiles cannot
    be merged from partials, so they are recomputed from the stored logs of
    the touched minutes only.
    """
    keys = ["window_start", "service_name"]
    folded = partials.groupBy(*keys).agg(
        F.sum("total_requests").cast("bigint").alias("total_requests"),
        F.sum("error_count").cast("bigint").alias("error_count"),
        (F.sum(F.col("avg_latency_ms") * F.col("total_requests")) / F.sum("total_requests"))
        .alias("avg_latency_ms"))
    touched = folded.select(*keys)
    rows = red_inputs(logs).select(F.date_trunc("minute", "timestamp").alias("window_start"),
                                   "service_name", "latency_ms")
    rows = rows.join(touched, keys, "left_semi")
    pct = P.interpolated(rows, keys, "latency_ms", RED_PS)
    return folded.join(pct, keys, "left").select(*RED_COLUMNS)


def lookup_trace(logs: DataFrame, trace_id: str | Column) -> DataFrame:
    """Stored rows of one trace; an equality filter Parquet pushes down and
    answers from row-group statistics and Bloom filters."""
    cond = F.col("trace_id") == (trace_id if isinstance(trace_id, Column) else F.lit(trace_id))
    return logs.where(cond).select("timestamp", "trace_id", "span_id", "service_name",
                                   "severity", "body")


def lookup_span(logs: DataFrame, span_id: str | Column) -> DataFrame:
    cond = F.col("span_id") == (span_id if isinstance(span_id, Column) else F.lit(span_id))
    return logs.where(cond).select("timestamp", "trace_id", "span_id", "service_name",
                                   "severity", "body")


def count_logs(logs: DataFrame, predicate: Column) -> DataFrame:
    """One row: the number of stored rows matching ``predicate``."""
    return logs.where(predicate).agg(F.count(F.lit(1)).alias("matches"))


def unexpired(df: DataFrame, ts_col: str, now: Column, ttl_seconds: int) -> DataFrame:
    """Rows whose time plus the retention lies after ``now``."""
    return df.where(F.col(ts_col) + F.make_dt_interval(secs=F.lit(ttl_seconds)) > now)


# ------------------------------------------------------------ context

def context_order() -> list[Column]:
    """Newest first; ties by trace id, span id and body."""
    return [F.desc("timestamp"), F.asc("trace_id"), F.asc("span_id"), F.asc("body")]


def window_buckets(logs: DataFrame, seconds: int = 300) -> DataFrame:
    """Each log with the start of every closed window [start, start + size]
    holding it: one window, or two for a log exactly on a boundary."""
    size = seconds * 1000
    start = F.floor(F.unix_millis("timestamp") / F.lit(size)).cast("bigint") * F.lit(size)
    on_boundary = F.unix_micros("timestamp") == start * F.lit(1000)
    starts = F.when(on_boundary, F.array(start, start - F.lit(size))) \
        .otherwise(F.array(start))
    return logs.withColumn("window_start", F.explode(starts))


def recent_logs(logs: DataFrame, seconds: int = 300, limit: int = 100,
                windows: DataFrame | None = None) -> DataFrame:
    """The ``limit`` newest logs per (service, window), ties broken by trace
    id, span id and body. ``windows`` (service_name, window_start) restricts
    the windows before ranking. The per-group limit runs map-side as well.

    The join with ``windows`` sorts both sides: the size of logs read from compressed files looks small
    enough for Spark to send them all through its driver. Ranking needs the same partitions anyway."""
    bucketed = window_buckets(logs.where(F.col("timestamp").isNotNull()), seconds)
    if windows is not None:
        bucketed = bucketed.join(windows.select("service_name", "window_start").hint("merge"),
                                 ["service_name", "window_start"], "inner")
    order = Window.partitionBy("service_name", "window_start").orderBy(*context_order())
    return (bucketed.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= limit))


def context_rows(ranked: DataFrame) -> DataFrame:
    """Ranked logs folded into one sorted context array per window."""
    element = F.struct(
        F.col("rank"),
        TM.utc_text(F.col("timestamp")).alias("timestamp"),
        F.col("trace_id"), F.col("severity"), F.col("body"), F.col("ml_features"))
    folded = ranked.groupBy("service_name", "window_start").agg(
        F.array_sort(F.collect_list(element)).alias("_ctx"))
    return folded.select(
        "service_name", "window_start",
        F.transform("_ctx", lambda e: F.struct(
            e["timestamp"].alias("timestamp"), e["trace_id"].alias("trace_id"),
            e["severity"].alias("severity"), e["body"].alias("body"),
            e["ml_features"].alias("ml_features"))).alias("historical_context"))


def context_join(payloads: DataFrame, logs: DataFrame | None, seconds: int = 300,
                 limit: int = 100) -> DataFrame:
    """Attach the newest logs of the same service inside each anomalous
    window (both bounds closed). Every payload is kept; windows without
    anomalies or without logs, or no logs table at all, get an empty array.
    """
    empty = F.array().cast("array<struct<timestamp:string,trace_id:string,severity:string,"
                           "body:string,ml_features:string>>")
    base = payloads.drop("historical_context") if "historical_context" in payloads.columns \
        else payloads
    if logs is None:
        return base.withColumn("historical_context", empty)
    anomalous = (payloads.where(F.col("metadata.anomaly_count") > 0)
                 .select("service_name", F.col("window_start_epoch_ms").alias("window_start")))
    ctx = context_rows(recent_logs(logs, seconds, limit, anomalous)).withColumnRenamed(
        "window_start", "window_start_epoch_ms")
    out = base.join(ctx, ["service_name", "window_start_epoch_ms"], "left")
    out = out.withColumn("historical_context", F.coalesce("historical_context", empty))
    return out.select(*payloads.columns) if "historical_context" in payloads.columns else out
