"""Tables whose parts are replaced in one step.

A part is a value of the table's first partition column, say an hour. Rows lie in
a folder for each write below ``rows``; each file below ``commits`` lists which of these
writes holds every part. A reader follows the newest list, so it sees all
replaced parts as they were or as they are now, also if a job stops in between. What an
interrupted write leaves behind is never read. One job at a time may replace parts.

Replaced rows stay on disk for readers that began before; a lifecycle rule of the
storage can delete write folders that no recent list names.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.sources.sinks import path_exists


def current_parts(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the newest list, and the write that holds each part; 0 and nothing for a new table."""
    if not path_exists(spark, f"{path}/commits"):
        return 0, {}
    lists = spark.read.schema("part string, written string, number long").parquet(f"{path}/commits")
    newest = lists.agg(F.max("number")).first()[0] or 0
    return newest, {r.part: r.written for r in lists.where(F.col("number") == newest).collect() if r.part is not None}


def replace_parts(rows: DataFrame, path: str, partitions: Sequence[str], parts: Collection[str] | None = None) -> None:
    """Put ``rows`` in place of the given parts of the table at ``path``, or of all of it.

    Given parts without rows are gone afterwards. Rows of other parts are an error, and
    nothing is replaced then.
    """
    spark, written = rows.sparkSession, f"w{uuid.uuid4().hex[:16]}"
    rows.write.option("compression", "zstd").partitionBy(*partitions).parquet(f"{path}/rows/written={written}")
    new = {r[0] for r in spark.read.schema(rows.schema).parquet(f"{path}/rows/written={written}").select(partitions[0]).distinct().collect()}
    number, held = current_parts(spark, path)
    if parts is not None and not new <= set(parts):
        raise ValueError(f"rows outside the parts to replace: {sorted(new - set(parts))[:5]}")
    kept = {part: by for part, by in held.items() if parts is not None and part not in parts}
    # An empty table has a list too, with one row that names no part.
    listed = [*kept.items(), *((part, written) for part in new)] or [(None, None)]
    lists = spark.createDataFrame(listed, "part string, written string").withColumn("number", F.lit(number + 1).cast("long"))
    lists.coalesce(1).write.partitionBy("number").mode("append").parquet(f"{path}/commits")


def read_parts(spark: SparkSession, path: str, schema: str, first: str) -> DataFrame:
    """The table as it is now; later replacements don't change what this DataFrame reads.

    ``first`` names the first partition column. Only folders of current parts are read.
    """
    by_write = defaultdict(list)
    for part, written in current_parts(spark, path)[1].items():
        by_write[written].append(part)
    current = reduce(lambda a, b: a | b, [(F.col("written") == w) & F.col(first).isin(parts) for w, parts in by_write.items()], F.lit(False))
    return spark.read.schema(f"{schema}, written string").parquet(f"{path}/rows").where(current).drop("written")
