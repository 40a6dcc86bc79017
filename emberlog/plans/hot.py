"""Reports over the hot topic: decoding, one-minute alerts, five-minute
feature windows and payloads, and hot-path analytics.

Each report takes ``(spark, root)`` and returns a lazy DataFrame over the
whole ``hot_records`` table below ``root``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlog.config import DEFAULT_NOW, epoch_ms
from emberlog.functions import time as TM
from emberlog.operators import alerts as A
from emberlog.operators import windows as W
from emberlog.session import written_once
from emberlog.sources.hot import HOT_COLUMNS
from emberlog.sources.hot import decode_hot_records as decode_values
from emberlog.sources.tables import read_table


def hot_events(spark: SparkSession, root: str) -> DataFrame:
    return decode_values(read_table(spark, root, "hot_records"))


def window_events(hot: DataFrame) -> DataFrame:
    """What the feature windows need of hot events, decoded once for all their aggregates."""
    return written_once(hot.drop("topic_partition", "record_offset", "record_ts", "span_id", "body"), "window-events")


def now_ms(now_ms_value: int | None = None) -> Column:
    return F.lit(now_ms_value if now_ms_value is not None else epoch_ms(DEFAULT_NOW)).cast("bigint")


def decode_hot_records(spark: SparkSession, root: str) -> DataFrame:
    return hot_events(spark, root).select(*HOT_COLUMNS)


def event_time_resolution(spark: SparkSession, root: str) -> DataFrame:
    return hot_events(spark, root).select("topic_partition", "record_offset", "event_time",
                                          "event_time_ms", "fell_back")


def alert_counters_1m(spark: SparkSession, root: str) -> DataFrame:
    return A.alert_counters(hot_events(spark, root), 60)


def threshold_alerts_1m(spark: SparkSession, root: str, now: int | None = None) -> DataFrame:
    return A.threshold_alerts(A.alert_counters(hot_events(spark, root), 60), now_ms(now))


def volume_features_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.volume_features(hot_events(spark, root))


def distinct_features_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.distinct_features(hot_events(spark, root))


def rate_features_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.rate_features(hot_events(spark, root))


def latency_features_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.latency_features(hot_events(spark, root))


def gc_features_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.gc_features(hot_events(spark, root))


def dependency_features_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.dependency_features(hot_events(spark, root))


def severity_entropy_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.severity_entropy(hot_events(spark, root))


def body_size_features_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.body_size_features(hot_events(spark, root))


def category_distribution_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.category_distribution(hot_events(spark, root))


def flag_counts_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.flag_counts(hot_events(spark, root))


def error_velocity_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.error_velocity_features(hot_events(spark, root))


def representative_traces_5m(spark: SparkSession, root: str) -> DataFrame:
    return W.representative_traces(hot_events(spark, root))


def feature_payloads_5m(spark: SparkSession, root: str, now: int | None = None) -> DataFrame:
    return W.feature_payloads(window_events(hot_events(spark, root)), now_ms(now))


def payload_json(payloads: DataFrame) -> Column:
    """The whole payload as JSON text, every field present, nulls written."""
    fields = [c for c in payloads.columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def payload_json_records(spark: SparkSession, root: str) -> DataFrame:
    payloads = feature_payloads_5m(spark, root)
    return payloads.select("service_name", "window_start_epoch_ms",
                           payload_json(payloads).alias("payload_json"))


def approx_distinct_traces_5m(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct trace count per window: fixed memory per group."""
    hw = W.with_window(hot_events(spark, root))
    return hw.groupBy(*W.KEYS).agg(
        F.approx_count_distinct("trace_id", rsd).cast("bigint").alias("approx_trace_count"))


def approx_latency_percentiles_5m(spark: SparkSession, root: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Latency p50/p95/p99 from a bounded-memory quantile sketch per window."""
    hw = W.with_window(hot_events(spark, root))
    q = F.percentile_approx(W.latency_sample(), [0.5, 0.95, 0.99], accuracy)
    out = hw.groupBy(*W.KEYS).agg(q.alias("_q"))
    return out.select(*W.KEYS, *[F.coalesce(F.col("_q")[i], F.lit(0.0)).alias(name)
                                 for i, name in enumerate(W.LATENCY_PS)])


def top_exception_types(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent exception types per service (ties by name)."""
    hot = hot_events(spark, root).where(F.col("f_exception_type") != "")
    counts = hot.groupBy("service_name", F.col("f_exception_type").alias("exception_type")) \
        .agg(F.count(F.lit(1)).alias("events"))
    by_service = Window.partitionBy("service_name")
    ranked = counts.select(
        "*", F.row_number().over(by_service.orderBy(F.desc("events"), "exception_type"))
        .alias("rank"), F.sum("events").over(by_service).alias("_all"))
    return ranked.where(F.col("rank") <= k).select(
        "service_name", "exception_type", F.col("rank").cast("int"), "events",
        (F.col("events") / F.col("_all")).alias("share"))


def anomaly_reasons_hourly(spark: SparkSession, root: str) -> DataFrame:
    hot = hot_events(spark, root)
    return hot.groupBy(TM.utc_hour(F.col("event_time")).alias("hour"), "service_name",
                       F.coalesce("anomaly_reason", F.lit("")).alias("anomaly_reason")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("is_security_flag").cast("bigint")).alias("security_events"),
        F.sum(F.col("is_anomalous").cast("bigint")).alias("anomalous_events"))


#: Hours are counted from far enough in the past that none is negative, and fit so many bits.
HOUR_BITS, FIRST_HOUR = 24, 1 << 22


def largest_before(hours: DataFrame) -> DataFrame:
    """``(hour, before)``: the largest ``largest`` of all earlier hours, for those that have one.

    The hours before one form a block of 2^n hours for each bit n set in its
    number. So every hour takes the maximum of a few blocks, and none of them is found by
    going through all hours in order.
    """
    levels = hours.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(HOUR_BITS - 1)))).withColumn("block", F.expr("shiftright(hour, level)"))
    blocks = levels.groupBy("level", "block").agg(F.max("largest").alias("before"))
    wanted = levels.where("block % 2 = 1").select("hour", "level", (F.col("block") - 1).alias("block"))
    return wanted.join(blocks, ["level", "block"]).groupBy("hour").agg(F.max("before").alias("before"))


def late_events(hot: DataFrame, window_sec: int = 60, delay_ms: int = 60_000,
                bucket_sec: int = 1) -> DataFrame:
    """Events a streaming window would drop: delivered (in record-time order)
    after the watermark, the largest earlier event time minus the delay,
    reached the end of their window.

    The running maximum is computed in levels so no single task sees the
    whole stream: over the hours of record time, over the buckets of each hour,
    and over the events of each bucket.
    """
    bucket = F.floor(F.unix_micros("record_ts") / F.lit(bucket_sec * 1_000_000)).cast("bigint")
    ev = hot.select("service_name", "event_time_ms", "record_ts", "topic_partition",
                    "record_offset", bucket.alias("_b"))
    hour = F.floor(F.col("_b") * bucket_sec / 3600).cast("bigint") + FIRST_HOUR
    per_bucket = ev.groupBy("_b").agg(F.max("event_time_ms").alias("_bmax")).withColumn("hour", hour)
    earlier = largest_before(per_bucket.groupBy("hour").agg(F.max("_bmax").alias("largest")))
    same_hour = Window.partitionBy("hour").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.withColumn("_same_hour", F.max("_bmax").over(same_hour)).join(earlier, "hour", "left").select(
        "_b", F.greatest("_same_hour", "before").alias("_prefix"))
    inside = Window.partitionBy("_b").orderBy("record_ts", "topic_partition", "record_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = ev.join(before, "_b", "left").select(
        "*", F.max("event_time_ms").over(inside).alias("_inside"))
    watermark = F.greatest(F.col("_prefix"), F.col("_inside")) - F.lit(delay_ms)
    size = window_sec * 1000
    window_end = F.floor(F.col("event_time_ms") / F.lit(size)) * F.lit(size) + F.lit(size)
    late = ranked.select("service_name", "event_time_ms", watermark.alias("watermark"),
                         window_end.alias("window_end"))
    return late.where(F.col("window_end") <= F.col("watermark"))


def late_event_drops(spark: SparkSession, root: str) -> DataFrame:
    late = late_events(hot_events(spark, root))
    return late.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.max(F.col("watermark") - F.col("event_time_ms")).cast("bigint").alias("max_lateness_ms"))


# Reference SQL (DuckDB, over the tables registered as views under their
# names) for the one-minute counters, used by the tests.
ALERT_COUNTERS_1M_SQL = r"""
WITH r AS (
  SELECT record_ts, record_value AS j FROM hot_records
  WHERE json_valid(record_value) AND json_type(record_value) = 'OBJECT'),
t AS (
  SELECT *, CASE WHEN json_type(j, '$.timestamp') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                 THEN json_extract_string(j, '$.timestamp') END AS ts FROM r),
e AS (
  SELECT *,
    coalesce(
      CASE WHEN contains(ts, 'T') OR contains(ts, '-') THEN
             CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                  THEN epoch_ms(try_cast(regexp_replace(ts, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) END
           WHEN regexp_full_match(ts, '[+-]?[0-9]+') THEN
             CASE WHEN try_cast(ts AS BIGINT) > 1000000000000000 THEN try_cast(ts AS BIGINT) // 1000000
                  ELSE try_cast(ts AS BIGINT) END END,
      epoch_ms(record_ts)) AS et,
    CASE WHEN json_type(j, '$.service_name') = 'VARCHAR'
         THEN json_extract_string(j, '$.service_name') ELSE 'unknown' END AS service_name,
    coalesce(upper(json_extract_string(j, '$.severity')) IN ('ERROR', 'CRITICAL', 'FATAL'), false) AS is_err,
    coalesce(json_type(j, '$.is_security_flag') = 'BOOLEAN'
             AND json_extract_string(j, '$.is_security_flag') = 'true', false) AS sec,
    coalesce(json_type(j, '$.ml_features.connection_failure') = 'BOOLEAN'
             AND json_extract_string(j, '$.ml_features.connection_failure') = 'true', false) AS conn,
    coalesce(json_type(j, '$.ml_features.has_gc_event') = 'BOOLEAN'
             AND json_extract_string(j, '$.ml_features.has_gc_event') = 'true', false) AS gc
  FROM t)
SELECT service_name, (et // 60000) * 60000 AS window_start, (et // 60000) * 60000 + 60000 AS window_end,
       count(*) AS n, CAST(sum(is_err::INT) AS BIGINT) AS errors,
       CAST(sum(sec::INT) AS BIGINT) AS security_events,
       CAST(sum(conn::INT) AS BIGINT) AS connection_failures, CAST(sum(gc::INT) AS BIGINT) AS gc_events,
       sum(is_err::INT) / count(*) AS error_rate
FROM e GROUP BY service_name, window_start, window_end
"""
