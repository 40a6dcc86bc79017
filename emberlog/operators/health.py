"""How services do: scores, sudden changes and slow endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.config import AlertThresholds, AnomalyThresholds
from emberlog.operators import percentiles as P

#: The first word that starts with a slash, up to its query; and the first number of milliseconds.
PATH = r"(?<!\S)(/[^\s?]*)"
MILLISECONDS = r"([0-9]+(?:\.[0-9]+)?)\s*ms(?![\p{L}\p{N}])"


def baseline_shifts(windows: DataFrame, values: dict[str, str], span_ms: int = 3_600_000) -> DataFrame:
    """``windows`` with ``baseline_windows`` and a shift for each of ``values`` (column: name of the shift).

    The baseline of a window is what the same service had in the ``span_ms``
    before it. A shift is the distance from the baseline's mean in standard
    deviations; it is null with fewer than two windows or equal values.
    """
    before = Window.partitionBy("service_name").orderBy("window_start_epoch_ms").rangeBetween(-span_ms, -1)

    def shift(value: str) -> Column:
        varied = F.min(value).over(before) < F.max(value).over(before)
        return F.when(varied, (F.col(value) - F.avg(value).over(before)) / F.stddev_pop(value).over(before))

    return windows.select("*", F.count("*").over(before).alias("baseline_windows"), *[shift(c).alias(name) for c, name in values.items()])


def health_scores(windows: DataFrame, alerts: AlertThresholds = AlertThresholds(), anomalies: AnomalyThresholds = AnomalyThresholds(), minutes: int = 5) -> DataFrame:
    """``windows`` with a ``score`` from 0 (healthy) towards 1, and each service's ``rank`` within its window, worst first.

    Error rate, p99 latency and garbage collections count alike; each gives half
    of its part at the level that raises an alarm.
    """
    levels = {"error_rate": alerts.error_rate, "latency_p99_ms": anomalies.latency_ms, "gc_event_count": float(alerts.gc_events * minutes)}
    score = sum((F.col(c) / (F.col(c) + level) for c, level in levels.items()), F.lit(0.0)) / len(levels)
    worst = Window.partitionBy("window_start_epoch_ms").orderBy(F.desc("score"), "service_name")
    return windows.withColumn("score", score).withColumn("rank", F.row_number().over(worst))


def slow_endpoints(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` request paths of each service and hour with the highest p95 duration.

    ``events`` has hour, service_name and body. Bodies without both a path
    and a duration don't count; null bodies neither.
    """
    requests = events.select("hour", F.coalesce("service_name", F.lit("unknown")).alias("service_name"), F.regexp_extract("body", PATH, 1).alias("path"),
                             F.regexp_extract("body", MILLISECONDS, 1).try_cast("double").alias("ms")).where("path <> '' and ms is not null")
    keys = ["hour", "service_name", "path"]
    slowest = P.nearest_rank(requests, keys, "ms", {"p95_ms": 0.95}).join(requests.groupBy(*keys).agg(F.count("*").alias("requests")), keys)
    rank = F.row_number().over(Window.partitionBy("hour", "service_name").orderBy(F.desc("p95_ms"), "path"))
    return slowest.withColumn("rank", rank).where(F.col("rank") <= k).select("hour", "service_name", "path", "rank", "requests", "p95_ms")
