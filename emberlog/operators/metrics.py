"""Monitoring calculations over scraped metric samples.

A series is a metric plus its whole label map; the map is keyed by its
sorted entries, so label order never splits a series. Counter growth is the
observed growth only: a drop is a reset, and the new value counts as the
growth since the reset. Nothing is extrapolated to the range edges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAUGES = ["bus_committed_offset", "worker_slots_busy", "store_tcp_connections"]
STALE_AFTER_S = 300


def series_key() -> Column:
    return F.array_sort(F.map_entries("labels"))


def is_counter(metric: Column) -> Column:
    return metric.endswith("_total") | (metric == F.lit("bus_committed_offset"))


def counter_deltas(samples: DataFrame) -> DataFrame:
    """Per-sample growth of counter series: NaN stale markers dropped, equal
    (ts, value) repeats counted once, resets handled."""
    clean = (samples.where(is_counter(F.col("metric")) & ~F.isnan("value"))
             .withColumn("_series", series_key())
             .dropDuplicates(["metric", "_series", "ts", "value"]))
    order = Window.partitionBy("metric", "_series").orderBy("ts", "value")
    prev = F.lag("value").over(order)
    delta = (F.when(prev.isNull(), F.lit(0.0))
             .when(F.col("value") < prev, F.col("value"))
             .otherwise(F.col("value") - prev))
    return clean.withColumn("_delta", delta).withColumn("_us", F.unix_micros("ts"))


def trailing_growth(samples: DataFrame, range_seconds: int) -> DataFrame:
    """Sum of deltas over (t - range, t] at every sample, per series."""
    deltas = counter_deltas(samples)
    span = range_seconds * 1_000_000
    trailing = (Window.partitionBy("metric", "_series").orderBy("_us")
                .rangeBetween(-(span - 1), 0))
    return deltas.withColumn("_growth", F.sum("_delta").over(trailing))


def counter_rate(samples: DataFrame, range_seconds: int = 60) -> DataFrame:
    out = trailing_growth(samples, range_seconds)
    return out.select("metric", "labels", "ts",
                      (F.col("_growth") / F.lit(float(range_seconds))).alias("rate"))


def counter_increase(samples: DataFrame, range_seconds: int = 3600) -> DataFrame:
    out = trailing_growth(samples, range_seconds)
    return out.select("metric", "labels", "ts", F.col("_growth").alias("increase"))


def select_series(samples: DataFrame, metric: str, equals: dict[str, str] | None = None,
                  regex: dict[str, str] | None = None) -> DataFrame:
    """Samples of ``metric`` whose labels match every equality and every
    fully anchored regular expression (an absent label reads as '')."""
    cond = F.col("metric") == F.lit(metric)
    for key, value in (equals or {}).items():
        cond = cond & F.coalesce(F.col("labels")[key] == F.lit(value), F.lit(False))
    for key, pattern in (regex or {}).items():
        anchored = f"^(?:{pattern})\\z"
        cond = cond & F.coalesce(F.col("labels")[key], F.lit("")).rlike(anchored)
    return samples.where(cond).select("ts", "metric", "labels", "value")


def latest_gauges(samples: DataFrame, at: datetime, metrics: list[str] = GAUGES,
                  stale_after_s: int = STALE_AFTER_S) -> DataFrame:
    """Latest sample per gauge series at or before ``at``; series whose latest
    sample is a NaN stale marker or older than the staleness bound are left
    out. Values are reported as they are."""
    at_col = F.lit(at).cast("timestamp")
    recent = (samples.where(F.col("metric").isin(*metrics) & (F.col("ts") <= at_col))
              .withColumn("_series", series_key()))
    latest = recent.groupBy("metric", "_series").agg(
        F.max_by(F.struct("ts", "value", "labels"), "ts").alias("_last"))
    out = latest.select("metric", F.col("_last.labels").alias("labels"),
                        F.col("_last.ts").alias("ts"), F.col("_last.value").alias("value"))
    fresh = F.col("ts") >= at_col - F.make_dt_interval(secs=F.lit(stale_after_s))
    return out.where(~F.isnan("value") & fresh)
