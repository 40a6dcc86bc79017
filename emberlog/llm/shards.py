"""Dealing rows out to shards so that few of them move when shards are added."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored


def next_jump(key: Column, shard: Column) -> Column:
    """The number of shards at which a key in ``shard`` moves on, which is also the shard that it moves to.

    A number drawn for the key and its present shard makes that larger than n
    with a chance of (shard + 1) / n, so each of n shards gets an equal part.
    """
    draw = F.shiftrightunsigned(F.xxhash64(key, shard), 33) + 1
    return F.floor((shard + 1) * (float(1 << 31) / draw)).cast("long")


def jump_shard(key: Column | str, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of each key: jump consistent hashing.

    Nothing but the key and the number of shards decides. With one more shard, one key
    in ``shards`` + 1 moves, and only into the new shard. Null is a key like
    any other.
    """
    if shards < 1:
        raise ValueError("there has to be at least one shard")
    key = F.col(key) if isinstance(key, str) else key

    def settled(start: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, lambda at, _: F.when(next_jump(key, at) < shards, next_jump(key, at)).otherwise(at))

    # A key jumps about ln(shards) times. The few that have not settled after some more go on as long as it takes.
    usual = min(shards, 8 + 3 * math.ceil(math.log(shards)))
    start = F.array(settled(F.lit(0).cast("long"), usual))
    return F.transform(start, lambda at: F.when(next_jump(key, at) < shards, settled(at, shards)).otherwise(at))[0].cast("int")


def with_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Columns of these names are replaced. ``shard`` follows from the column ``key`` alone (see
    ``jump_shard``), so rows with equal keys, or without one, share a shard.
    ``slot`` follows the order in which the rows are read. The rows are written
    once to the shared folder; each part of them is then numbered on its
    own, so no task handles a whole shard, however uneven the keys are.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    dealt = stored(rows.select(row.alias("row"), jump_shard(key, shards).alias("shard"), F.monotonically_increasing_id().alias("read")), "sharded")
    # The upper bits of the row number name the task that read the row.
    parted = dealt.withColumn("part", F.shiftright("read", 33))
    counts = parted.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("read"))
    return (parted.withColumn("nth", nth).join(counts.withColumn("before", F.coalesce(before, F.lit(0))), ["shard", "part"])
            .select("row.*", "shard", (F.col("before") + F.col("nth") - 1).alias("slot")))
