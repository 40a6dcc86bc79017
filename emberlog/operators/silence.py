"""Times in which a service sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlog.functions import time as TM
from emberlog.operators import percentiles as P


def arrival_gaps(arrivals: DataFrame) -> DataFrame:
    """``(service_name, silent_from, silent_until)`` between each arrival of a service and its next one.

    ``arrivals`` has service_name and received_at; equal rows count once, and the last
    arrival of a service has no next one. Arrivals are sorted within hours, and hours
    are linked by their first arrivals, so a busy service is spread over many tasks.
    """
    each = arrivals.distinct().withColumn("hour", TM.utc_hour(F.col("received_at")))
    firsts = each.groupBy("service_name", "hour").agg(F.min("received_at").alias("first"))
    after = firsts.select("service_name", "hour", F.lead("first").over(Window.partitionBy("service_name").orderBy("hour")).alias("next_hour"))
    within = F.lead("received_at").over(Window.partitionBy("service_name", "hour").orderBy("received_at"))
    return each.withColumn("next", within).join(after, ["service_name", "hour"]).select(
        "service_name", F.col("received_at").alias("silent_from"), F.coalesce("next", "next_hour").alias("silent_until"))


def silences(gaps: DataFrame, longer_than_ms: float = 300_000) -> DataFrame:
    """Gaps longer than ``longer_than_ms``, with the service's usual gap (the median).

    A silence that hasn't ended is measured to the latest arrival of any service.
    """
    latest = gaps.agg(F.max("silent_from")).scalar()
    ms = (F.unix_micros(F.coalesce("silent_until", latest)) - F.unix_micros("silent_from")) / 1000
    long_ = gaps.withColumn("silent_ms", ms).where(F.col("silent_ms") > longer_than_ms)
    ended = gaps.where("silent_until is not null").withColumn("ms", ms)
    usual = P.interpolated(ended, ["service_name"], "ms", {"usual_gap_ms": 0.5})
    return long_.join(usual, "service_name", "left").select("service_name", "silent_from", "silent_until", "silent_ms", "usual_gap_ms")
