"""Five-minute feature windows per service over hot events.

Windows are tumbling, epoch-aligned ``[start, start + 300 s)`` of event
time, one row per (service, window) with at least one event. All simple
features come from one aggregate with map-side partial aggregation;
percentiles use the skew-safe rank pipeline of ``percentiles``, and the
representative traces use a per-group top-k that Spark pre-limits before
the shuffle.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.functions.time import window_start_ms
from emberlog.functions.text import CATEGORIES
from emberlog.operators import percentiles as P
from emberlog.operators.alerts import is_error

KEYS = ["service_name", "window_start"]
SCHEMA_VERSION = "ml-features-v2"


def with_window(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return hot.withColumn("window_start", window_start_ms(F.col("event_time"), seconds))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _avg_or_zero(values: Column) -> Column:
    return F.coalesce(F.avg(values), F.lit(0.0))


def latency_sample() -> Column:
    """Span duration when positive, else the latency; only positive samples count."""
    s = F.when(F.col("f_span_duration_ms") > 0, F.col("f_span_duration_ms")) \
        .otherwise(F.col("f_latency_ms"))
    return F.when(F.col("has_ml_features") & (s > 0), s)


def body_size_sample() -> Column:
    b = F.col("f_log_body_length_bytes")
    return F.when(F.col("has_ml_features") & (b > 0), b)


def category() -> Column:
    c = F.col("f_log_body_category")
    return F.when(c == "", F.lit("normal_operation")).otherwise(c)


def severity_level() -> Column:
    return F.coalesce(F.col("f_severity_num"), F.lit(0))


# ------------------------------------------------------------ aggregates

def volume_aggs() -> list[Column]:
    up = F.upper(F.col("severity"))
    return [F.count(F.lit(1)).alias("event_count"),
            _count_if(is_error(F.col("severity"))).alias("error_count"),
            _count_if(F.coalesce(up.isin("WARN", "WARNING"), F.lit(False))).alias("warn_count")]


def distinct_aggs() -> list[Column]:
    exc = F.when(F.col("f_exception_type") != "", F.col("f_exception_type"))
    return [F.count_distinct(F.col("trace_id")).alias("trace_count_distinct"),
            F.count_distinct(exc).cast("int").alias("exception_type_cardinality")]


def rate_aggs() -> list[Column]:
    n = F.count(F.lit(1))
    return [(_count_if(is_error(F.col("severity"))) / n).alias("error_rate"),
            (_count_if(F.col("f_has_stack_trace")) / n).alias("stack_trace_ratio"),
            (_count_if(F.col("f_http_status_class") == "5xx") / n).alias("server_error_rate")]


def gc_aggs() -> list[Column]:
    pause = F.when(F.col("f_has_gc_event") & (F.col("f_gc_pause_ms") > 0), F.col("f_gc_pause_ms"))
    return [_count_if(F.col("f_has_gc_event")).alias("gc_event_count"),
            F.coalesce(F.max(pause), F.lit(0.0)).alias("gc_pause_max_ms"),
            _avg_or_zero(pause).alias("gc_pause_avg_ms")]


def dependency_aggs() -> list[Column]:
    wait = F.when(F.col("f_connection_wait_ms") > 0, F.col("f_connection_wait_ms"))
    return [_count_if(F.col("f_connection_failure")).alias("connection_failure_count"),
            _avg_or_zero(wait).alias("connection_wait_avg_ms"),
            F.coalesce(F.sum("f_retry_attempt"), F.lit(0)).cast("bigint").alias("retry_total")]


def entropy_aggs() -> list[Column]:
    return [_count_if(severity_level() == lvl).alias(f"_lvl{lvl}") for lvl in range(6)]


def entropy_value() -> Column:
    """Base-2 Shannon entropy of the six level counts, rounded half-up to 3 places."""
    total = sum((F.col(f"_lvl{lvl}") for lvl in range(6)), F.lit(0))
    terms = [F.when(F.col(f"_lvl{lvl}") > 0,
                    -(F.col(f"_lvl{lvl}") / total) * F.log2(F.col(f"_lvl{lvl}") / total))
             .otherwise(F.lit(0.0)) for lvl in range(6)]
    h = sum(terms[1:], terms[0])
    return F.when(total > 0, F.floor(h * 1000 + 0.5) / 1000).otherwise(F.lit(0.0))


def category_aggs() -> list[Column]:
    return [_count_if(category() == F.lit(name)).alias(f"_cat_{name}") for name in CATEGORIES]


def category_map(n: Column) -> Column:
    pairs = []
    for name in CATEGORIES:
        pairs += [F.lit(name), (F.col(f"_cat_{name}") / n).cast("double")]
    return F.create_map(*pairs)


def flag_aggs() -> list[Column]:
    return [_count_if(F.col("is_security_flag")).alias("security_event_count"),
            _count_if(F.col("is_anomalous")).alias("anomaly_count")]


def latency_mean_agg() -> list[Column]:
    return [_avg_or_zero(latency_sample()).alias("latency_avg_ms")]


def body_mean_agg() -> list[Column]:
    return [_avg_or_zero(body_size_sample()).alias("log_body_size_avg_bytes")]


# ------------------------------------------------------------ features

def _window_end(seconds: int) -> Column:
    return (F.col("window_start") + F.lit(seconds * 1000)).alias("window_end")


def volume_features(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return (with_window(hot, seconds).groupBy(*KEYS).agg(*volume_aggs())
            .select(*KEYS, _window_end(seconds), "event_count", "error_count", "warn_count"))


def distinct_features(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return with_window(hot, seconds).groupBy(*KEYS).agg(*distinct_aggs())


def rate_features(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return with_window(hot, seconds).groupBy(*KEYS).agg(*rate_aggs())


def gc_features(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return with_window(hot, seconds).groupBy(*KEYS).agg(*gc_aggs())


def dependency_features(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return with_window(hot, seconds).groupBy(*KEYS).agg(*dependency_aggs())


def severity_entropy(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return (with_window(hot, seconds).groupBy(*KEYS).agg(*entropy_aggs())
            .select(*KEYS, entropy_value().alias("severity_entropy")))


def category_distribution(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return (with_window(hot, seconds).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("_n"), *category_aggs())
            .select(*KEYS, category_map(F.col("_n")).alias("category_distribution")))


def flag_counts(hot: DataFrame, seconds: int = 300) -> DataFrame:
    return with_window(hot, seconds).groupBy(*KEYS).agg(*flag_aggs())


LATENCY_PS = {"latency_p50_ms": 0.50, "latency_p95_ms": 0.95, "latency_p99_ms": 0.99}


def _latency_percentiles(hot_w: DataFrame) -> DataFrame:
    samples = hot_w.select(*KEYS, latency_sample().alias("s"))
    return P.nearest_rank(samples, KEYS, "s", LATENCY_PS)


def _body_percentile(hot_w: DataFrame) -> DataFrame:
    samples = hot_w.select(*KEYS, body_size_sample().alias("b"))
    return P.nearest_rank(samples, KEYS, "b", {"log_body_size_p95_bytes": 0.95})


def _sample_percentiles(hot_w: DataFrame) -> DataFrame:
    """Latency p50/p95/p99 and body-size p95 from one rank pipeline: both
    sample kinds are ranked together, keyed by a tag, so the events are read
    once for all percentiles."""
    tagged = hot_w.select(*KEYS, F.explode(F.array(
        F.struct(F.lit("lat").alias("tag"), latency_sample().cast("double").alias("x")),
        F.struct(F.lit("body").alias("tag"), body_size_sample().cast("double").alias("x"))))
        .alias("_s")).select(*KEYS, "_s.tag", "_s.x")
    ranked = P.nearest_rank(tagged, [*KEYS, "tag"], "x", {"p50": 0.50, "p95": 0.95, "p99": 0.99})

    def pick(tag: str, col: str, name: str) -> Column:
        return F.max(F.when(F.col("tag") == tag, F.col(col))).alias(name)

    return ranked.groupBy(*KEYS).agg(
        pick("lat", "p50", "latency_p50_ms"), pick("lat", "p95", "latency_p95_ms"),
        pick("lat", "p99", "latency_p99_ms"), pick("body", "p95", "log_body_size_p95_bytes"))


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0)).alias(name)


def latency_features(hot: DataFrame, seconds: int = 300) -> DataFrame:
    hw = with_window(hot, seconds)
    base = hw.groupBy(*KEYS).agg(*latency_mean_agg())
    out = base.join(_latency_percentiles(hw), KEYS, "left")
    return out.select(*KEYS, "latency_avg_ms", *[_zero(n) for n in LATENCY_PS],
                      _ratio().alias("latency_p99_p50_ratio"))


def _ratio() -> Column:
    p50 = F.coalesce(F.col("latency_p50_ms"), F.lit(0.0))
    p99 = F.coalesce(F.col("latency_p99_ms"), F.lit(0.0))
    return F.when(p50 == 0, F.lit(0.0)).otherwise(p99 / p50)


def body_size_features(hot: DataFrame, seconds: int = 300) -> DataFrame:
    hw = with_window(hot, seconds)
    base = hw.groupBy(*KEYS).agg(*body_mean_agg())
    out = base.join(_body_percentile(hw), KEYS, "left")
    return out.select(*KEYS, "log_body_size_avg_bytes", _zero("log_body_size_p95_bytes"))


def representative_traces(hot: DataFrame, seconds: int = 300, k: int = 50) -> DataFrame:
    """First ``k`` non-null trace ids per window by (event_time, trace_id), repeats kept."""
    hw = with_window(hot, seconds).where(F.col("trace_id").isNotNull())
    order = Window.partitionBy(*KEYS).orderBy("event_time", "trace_id")
    top = hw.select(*KEYS, "event_time", "trace_id",
                    F.row_number().over(order).alias("_rn")).where(F.col("_rn") <= k)
    return (top.groupBy(*KEYS)
            .agg(F.array_sort(F.collect_list(F.struct("_rn", "trace_id"))).alias("_t"))
            .select(*KEYS, F.transform("_t", lambda x: x["trace_id"])
                    .alias("representative_trace_ids")))


def error_velocity(rates: DataFrame, seconds: int = 300) -> DataFrame:
    """(rate - previous non-empty window's rate) / window seconds, per service;
    0.0 for a service's first window. Gaps are not filled."""
    prev = F.lag("error_rate").over(Window.partitionBy("service_name").orderBy("window_start"))
    return rates.withColumn("error_velocity", F.when(prev.isNull(), F.lit(0.0))
                            .otherwise((F.col("error_rate") - prev) / F.lit(float(seconds))))


def error_velocity_features(hot: DataFrame, seconds: int = 300) -> DataFrame:
    rates = with_window(hot, seconds).groupBy(*KEYS).agg(rate_aggs()[0])
    return error_velocity(rates, seconds).select(*KEYS, "error_rate", "error_velocity")


# ------------------------------------------------------------ payload

CONTEXT_TYPE = ("array<struct<timestamp:string,trace_id:string,severity:string,"
                "body:string,ml_features:string>>")


def window_aggregates(hot_w: DataFrame) -> DataFrame:
    """Every simple window feature in one aggregate."""
    return hot_w.groupBy(*KEYS).agg(
        *volume_aggs(), *distinct_aggs(), *rate_aggs(), *latency_mean_agg(), *gc_aggs(),
        *dependency_aggs(), *entropy_aggs(), *body_mean_agg(), *category_aggs(), *flag_aggs())


def feature_payloads(hot: DataFrame, created_at_ms: Column, seconds: int = 300,
                     traces: int = 50, velocity: DataFrame | None = None) -> DataFrame:
    """The versioned payload per (service, window) with an empty context.

    ``velocity`` may supply ``error_velocity`` per (service_name,
    window_start), as a stream keeps it; by default it is computed over the
    windows present.
    """
    hw = with_window(hot, seconds)
    base = window_aggregates(hw)
    if velocity is None:
        base = error_velocity(base, seconds)
    else:
        base = base.join(velocity.select(*KEYS, "error_velocity"), KEYS, "left")
    full = (base.join(_sample_percentiles(hw), KEYS, "left")
            .join(representative_traces(hot, seconds, traces), KEYS, "left"))
    return assemble_payload(full, created_at_ms, seconds)


def stream_window_aggregates(traces: int = 50) -> list[Column]:
    """The window features as aggregates a streaming query can keep in state:
    exact distinct counts as set sizes, nearest-rank percentiles with
    ``percentile_disc`` and the representative traces as a sorted list."""
    exc = F.when(F.col("f_exception_type") != "", F.col("f_exception_type"))
    pct = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY _lat)").alias(name)
           for name, p in LATENCY_PS.items()]
    first = F.slice(F.array_sort(F.collect_list(
        F.when(F.col("trace_id").isNotNull(), F.struct("event_time", "trace_id")))), 1, traces)
    return [*volume_aggs(),
            F.size(F.collect_set("trace_id")).cast("bigint").alias("trace_count_distinct"),
            F.size(F.collect_set(exc)).cast("int").alias("exception_type_cardinality"),
            *rate_aggs(), *latency_mean_agg(), *gc_aggs(), *dependency_aggs(), *entropy_aggs(),
            *body_mean_agg(), *category_aggs(), *flag_aggs(), *pct,
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _body)")
            .alias("log_body_size_p95_bytes"),
            F.transform(first, lambda x: x["trace_id"]).alias("representative_trace_ids")]


def with_samples(hot: DataFrame) -> DataFrame:
    """Add the latency and body-size samples the percentiles read."""
    return hot.withColumn("_lat", latency_sample()).withColumn(
        "_body", body_size_sample().cast("double"))


def assemble_payload(full: DataFrame, created_at_ms: Column, seconds: int = 300) -> DataFrame:
    """Nest window aggregates (one row per service and window_start) into the
    payload schema."""
    n = F.col("event_count")
    return full.select(
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        payload_id(F.col("service_name"), F.col("window_start")).alias("payload_id"),
        "service_name",
        F.col("window_start").alias("window_start_epoch_ms"),
        (F.col("window_start") + F.lit(seconds * 1000)).alias("window_end_epoch_ms"),
        F.lit(seconds).alias("window_duration_sec"),
        F.struct("event_count", "error_count", "warn_count", "trace_count_distinct")
        .alias("volume_features"),
        F.struct("error_rate", F.coalesce("error_velocity", F.lit(0.0)).alias("error_velocity"),
                 "stack_trace_ratio", "server_error_rate").alias("rate_features"),
        F.struct("latency_avg_ms", *[_zero(c) for c in LATENCY_PS],
                 _ratio().alias("latency_p99_p50_ratio")).alias("latency_features"),
        F.struct("gc_event_count", "gc_pause_max_ms", "gc_pause_avg_ms").alias("gc_features"),
        F.struct("connection_failure_count", "connection_wait_avg_ms", "retry_total")
        .alias("dependency_features"),
        F.struct(entropy_value().alias("severity_entropy"), "exception_type_cardinality",
                 "log_body_size_avg_bytes", _zero("log_body_size_p95_bytes"))
        .alias("distribution_features"),
        category_map(n).alias("category_distribution"),
        F.struct("security_event_count").alias("security_features"),
        F.struct("anomaly_count",
                 F.coalesce("representative_trace_ids", F.array().cast("array<string>"))
                 .alias("representative_trace_ids"),
                 created_at_ms.cast("bigint").alias("created_at_epoch_ms")).alias("metadata"),
        F.array().cast(CONTEXT_TYPE).alias("historical_context"))


def payload_id(service: Column, window_start: Column) -> Column:
    """Deterministic id per (service, window), equal across replays."""
    return F.md5(F.concat_ws("|", F.lit(SCHEMA_VERSION), service, window_start.cast("string")))
