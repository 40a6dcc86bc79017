"""Small summaries of service windows that can be merged into hours and days.

A summary holds counts, a sketch of the distinct trace ids and one of the
latencies. Merging sketches gives what a sketch of all events would give, so longer
reports never read events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.operators.alerts import is_error
from emberlog.operators.windows import KEYS, latency_sample, with_window

#: 2^14 registers estimate a distinct count within about 0.8%; latency ranks are within about 0.3%.
TRACE_BITS, LATENCY_SIZE = 14, 1000
PERIODS = {"hour": 3_600_000, "day": 86_400_000}


def window_summaries(hot: DataFrame, seconds: int = 300) -> DataFrame:
    """One summary per service and window; append those of new windows to the stored ones."""
    return with_window(hot, seconds).groupBy(*KEYS).agg(
        F.count("*").alias("event_count"), F.count_if(is_error(F.col("severity"))).alias("error_count"),
        F.hll_sketch_agg("trace_id", TRACE_BITS).alias("traces"),
        F.count(latency_sample()).alias("latency_count"), F.kll_sketch_agg_double(latency_sample(), LATENCY_SIZE).alias("latencies"))


def rolled_up(summaries: DataFrame, periods: dict[str, int] = PERIODS) -> DataFrame:
    """Hourly and daily figures per service, from summaries alone.

    Counts are exact. The distinct traces of a period and its latency percentiles are estimates.
    """
    starts = F.array(*[F.struct(F.lit(name).alias("period"), F.timestamp_millis(F.floor(F.col("window_start") / size).cast("long") * size).alias("period_start"))
                       for name, size in periods.items()])
    merged = summaries.select("*", F.inline(starts)).groupBy("period", "period_start", "service_name").agg(
        F.sum("event_count").alias("event_count"), F.sum("error_count").alias("error_count"), F.hll_union_agg("traces").alias("traces"),
        F.sum("latency_count").alias("latency_count"), F.kll_merge_agg_double("latencies", LATENCY_SIZE).alias("latencies"))

    def percentile(p: float) -> Column:
        return F.when(F.col("latency_count") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(p))).otherwise(0.0)

    return merged.select("period", "period_start", "service_name", "event_count", "error_count", (F.col("error_count") / F.col("event_count")).alias("error_rate"),
                         F.coalesce(F.hll_sketch_estimate("traces"), F.lit(0)).alias("approx_trace_count"),
                         percentile(0.95).alias("latency_p95_ms"), percentile(0.99).alias("latency_p99_ms"))
