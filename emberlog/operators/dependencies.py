"""Which other services a service's messages name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.operators.alerts import is_error

#: What a name is made of: a name next to one of these is part of a longer word.
WORD = r"[\p{L}\p{N}_-]"


def plain_name(service: Column) -> Column:
    """A service name in lower case, without white space around it; 'unknown' if there is none."""
    return F.coalesce(F.regexp_replace(F.lower(service), r"^\s+|\s+$", ""), F.lit("unknown"))


def named_services(events: DataFrame) -> DataFrame:
    """Per hour, service and other service that its messages name: events, errors and connection failures.

    ``events`` has message (a key of its own for each row), hour, service_name, severity,
    body and connection_failure. Only services that have events themselves can be named.
    Names and messages meet by the name's first word, so no message is compared with
    all names, and a long message isn't copied for each of its words.
    """
    events = events.withColumn("service_name", plain_name(F.col("service_name")))
    known = events.select(F.col("service_name").alias("dependency")).distinct().where(r"dependency <> 'unknown' and dependency rlike '\\p{L}'")
    known = known.withColumn("word", F.regexp_extract("dependency", f"{WORD}+", 0))
    words = F.regexp_extract_all(F.lower("body"), F.lit(f"({WORD}+)"), F.lit(1))
    met = events.where("body is not null").select("message", F.explode(F.array_distinct(words)).alias("word")).join(known, "word")
    found = events.join(met, "message").where("dependency <> service_name")
    quoted = F.regexp_replace("dependency", r"([^\p{L}\p{N}_\s])", r"\\$1")
    whole = F.rlike(F.lower("body"), F.concat(F.lit(f"(?<!{WORD})"), quoted, F.lit(f"(?!{WORD})")))
    return found.where((F.col("dependency") == F.col("word")) | whole).groupBy("hour", "service_name", "dependency").agg(
        F.count("*").alias("events"), F.count_if(is_error(F.col("severity"))).alias("errors"), F.count_if("connection_failure").alias("connection_failures"))
