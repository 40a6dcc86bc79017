"""Timestamp resolution for the mixed time formats found in telemetry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlog.functions.json import int_div, try_cast

# A full ISO-8601 instant: date, "T", time with seconds, optional fraction of
# up to nine digits, then "Z" or an offset.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
               r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z")
# "YYYY-MM-DD hh:mm:ss[.fraction]", read as UTC.
SPACED_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NANOS_ABOVE = 1_000_000_000_000_000  # integers above this are nanoseconds


def _micro_text(text: Column) -> Column:
    """Cut a fraction to six digits; Spark timestamps hold microseconds."""
    return F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")


def parse_iso_instant(text: Column) -> Column:
    """An ISO instant with zone or offset as a timestamp, else NULL."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(_micro_text(text)))


def parse_spaced_utc(text: Column) -> Column:
    """'YYYY-MM-DD hh:mm:ss[.fraction]' read as UTC, else NULL."""
    return F.when(text.rlike(SPACED_UTC),
                  F.try_to_timestamp(F.concat(F.regexp_replace(_micro_text(text), " ", "T"),
                                              F.lit("Z"))))


def iso_epoch_nanos(text: Column) -> Column:
    """An ISO instant as epoch nanoseconds, keeping all nine fraction digits."""
    whole = F.regexp_replace(text, r"\.[0-9]+", "")
    frac = F.rpad(F.coalesce(F.regexp_extract(text, r"\.([0-9]+)", 1), F.lit("")), 9, "0")
    seconds = F.unix_seconds(F.try_to_timestamp(whole))
    return F.when(text.rlike(ISO_INSTANT),
                  seconds * F.lit(1_000_000_000) + try_cast(frac, "bigint"))


def event_time(ts_text: Column, fallback: Column) -> Column:
    """Event time of a record, at millisecond precision.

    Text containing "T" or "-" must be a full ISO instant. Otherwise an
    integer above 1e15 is epoch nanoseconds and any other integer epoch
    milliseconds. Anything else, or nothing, falls back to ``fallback``.
    """
    iso_like = ts_text.contains("T") | ts_text.contains("-")
    as_long = F.when(ts_text.rlike(INTEGER_TEXT), try_cast(ts_text, "bigint"))
    millis = (F.when(iso_like, F.unix_millis(parse_iso_instant(ts_text)))
              .when(as_long > F.lit(NANOS_ABOVE), int_div(as_long, 1_000_000))
              .otherwise(as_long))
    return F.coalesce(F.timestamp_millis(millis),
                      F.timestamp_millis(F.unix_millis(fallback)))


def event_time_fell_back(ts_text: Column) -> Column:
    iso_like = ts_text.contains("T") | ts_text.contains("-")
    as_long = F.when(ts_text.rlike(INTEGER_TEXT), try_cast(ts_text, "bigint"))
    ok = F.when(iso_like, parse_iso_instant(ts_text).isNotNull()).otherwise(as_long.isNotNull())
    return ~F.coalesce(ok, F.lit(False))


def utc_day(ts: Column) -> Column:
    """The UTC date as 'YYYY-MM-DD', whatever the session's time zone."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD hh:mm:ss.ffffff' in UTC, whatever the session's time zone."""
    micros = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))
    minutes, seconds = (F.call_function("div", micros, F.lit(size)) % 60 for size in (60_000_000, 1_000_000))
    return F.concat(utc_hour_text(ts), F.lit(":"), _digits(minutes, 2), F.lit(":"), _digits(seconds, 2), F.lit("."), _digits(micros % 1_000_000, 6))


def utc_hour_text(ts: Column) -> Column:
    """'YYYY-MM-DD hh' in UTC, whatever the session's time zone."""
    hour = F.call_function("div", F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)), F.lit(3_600_000_000))
    return F.concat(utc_day(ts), F.lit(" "), _digits(hour, 2))


def _digits(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def window_start_ms(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``, in epoch ms."""
    size = seconds * 1000
    return F.floor(F.unix_millis(ts) / F.lit(size)).cast("bigint") * F.lit(size)
