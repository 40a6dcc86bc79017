"""Decoding records of the cold topic into the ten staging columns.

Messages are consumed in blocks of up to ``block_size`` consecutive offsets
per partition; a block with more than ``budget`` broken messages fails the
job, as a consumer with a broken-message allowance would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.functions import json as J
from emberlog.functions import time as TM

STAGING_COLUMNS = ["timestamp", "trace_id", "span_id", "service_name", "severity", "body",
                   "ml_features", "is_anomalous", "anomaly_reason", "aggregator_received_at"]


class BrokenBudgetExceeded(RuntimeError):
    """A block of the cold topic held more broken messages than allowed."""


def staging_timestamp(x: Column) -> Column:
    """'YYYY-MM-DD hh:mm:ss[.fraction]' as UTC, an ISO instant, or an integer
    of epoch nanoseconds (number or text); microsecond precision."""
    t = J.string_or_null(x)
    ns = F.when(J.is_integer(x), F.try_variant_get(x, "$", "bigint")).when(
        t.rlike(J.INTEGER_TEXT), J.try_cast(t, "bigint"))
    return F.coalesce(TM.parse_spaced_utc(t), TM.parse_iso_instant(t),
                      F.timestamp_micros(J.int_div(ns, 1000)))


#: The fields that are read of a record's value: some as text whatever their type, the others as sent.
TEXT_FIELDS = ["trace_id", "span_id", "service_name", "severity", "body", "ml_features", "anomaly_reason"]
FIELDS = f"struct<{', '.join([f'{c}: string' for c in TEXT_FIELDS] + [f'{c}: variant' for c in ('timestamp', 'is_anomalous', 'aggregator_received_at')])}>"


def decode_cold_records(records: DataFrame, block_size: int = 100_000, event_times: bool = False) -> DataFrame:
    """Staging rows for every record, with ``broken`` marking the ones that are
    not a JSON object with a readable timestamp, and ``block`` numbering the
    consumer block of the record within its partition. With ``event_times``
    timestamps are read like those of hot records: in any form that events are
    sent with, or else as the record's own time."""
    staged = J.parse_once(records.select("topic_partition", "record_offset", "record_ts",
                                         "record_value"), "record_value").drop("record_value")
    staged = J.compute_once(staged, _event=F.col("v").try_cast(FIELDS))
    v = J.Fields("_event")
    sent = J.get(v, "timestamp")
    time = TM.event_time(J.text(sent), F.col("record_ts")) if event_times else staging_timestamp(sent)
    staged = J.compute_once(staged, _ts=F.when(F.col("v_lead") == "{", time))
    anomalous = J.get(v, "is_anomalous")
    out = staged.select(
        "topic_partition", "record_offset", "record_ts",
        F.floor(F.col("record_offset") / F.lit(block_size)).cast("bigint").alias("block"),
        F.col("_ts").alias("timestamp"),
        *[F.coalesce(J.get(v, k), F.lit("")).alias(k) for k in TEXT_FIELDS[:-1]],
        (J.is_true(anomalous) | F.coalesce(J.is_number(anomalous)
                                           & (F.try_variant_get(anomalous, "$", "double") == 1),
                                           F.lit(False))).alias("is_anomalous"),
        F.coalesce(J.get(v, "anomaly_reason"), F.lit("")).alias("anomaly_reason"),
        staging_timestamp(J.get(v, "aggregator_received_at")).alias("aggregator_received_at"))
    return out.withColumn("broken", F.col("timestamp").isNull())


def broken_blocks(decoded: DataFrame, budget: int = 10) -> DataFrame:
    """Blocks with more than ``budget`` broken messages (normally none)."""
    return (decoded.where("broken").groupBy("topic_partition", "block")
            .agg(F.count(F.lit(1)).alias("broken_messages"))
            .where(F.col("broken_messages") > budget))


def enforce_budget(decoded: DataFrame, budget: int = 10) -> None:
    """Fail when any block exceeds the broken-message budget.

    Runs one aggregate over the broken rows only; at most a few offending
    blocks come back to the driver.
    """
    over = broken_blocks(decoded, budget).limit(5).collect()
    if over:
        detail = ", ".join(f"partition {r['topic_partition']} block {r['block']}: "
                           f"{r['broken_messages']}" for r in over)
        raise BrokenBudgetExceeded(f"more than {budget} broken messages in a block ({detail})")


def staging_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("broken")).select("topic_partition", "record_offset",
                                                  *STAGING_COLUMNS)
