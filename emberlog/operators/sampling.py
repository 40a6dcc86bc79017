"""Sampling of whole traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.config import AnomalyThresholds
from emberlog.operators.flags import hash_bucket


def trace_decisions(events: DataFrame, th: AnomalyThresholds = AnomalyThresholds()) -> DataFrame:
    """``(trace, decision, trace_reasons)`` of the traces to keep.

    A trace with an anomalous event is 'anomalous', with the reasons of all its
    events. Of the others with a metric event, ``sample_percent`` are 'sampled', chosen
    by a hash of the trace id.
    """
    traces = events.groupBy("trace").agg(F.max("is_anomalous").alias("anomalous"), F.max("is_metric").alias("metric"),
                                         F.array_sort(F.collect_set(F.nullif("anomaly_reason", F.lit("")))).alias("reasons"))
    sampled = F.col("metric") & (hash_bucket(F.col("trace")) < th.sample_percent)
    decided = traces.withColumn("decision", F.when(F.col("anomalous"), "anomalous").when(sampled, "sampled")).where("decision is not null")
    return decided.select("trace", "decision", F.when(F.col("anomalous"), F.col("reasons")).otherwise(F.array(F.lit("sampled_metric"))).alias("trace_reasons"))
