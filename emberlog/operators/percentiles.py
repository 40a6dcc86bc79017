"""Exact percentiles that hold up under skew.

Spark's ``percentile`` and ``percentile_disc`` keep every distinct value of
a group in one in-memory map, so a hot service window can exhaust a task.
Here values are first counted per (group, value) with map-side combining.
The counts are then summed per (group, value bucket), where buckets are
ordered ranges of values (about 3% wide); a small sorted window over the
bucket sums finds, for every wanted rank, the one bucket that holds it.
Only the values of those buckets are then ranked exactly. No task ever
sorts a whole group, and memory per task is bounded by one bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 32


def value_bucket(x: Column) -> Column:
    """An order-preserving bucket of a value: equal buckets hold a
    contiguous range, larger values never fall in a smaller bucket."""
    mag = F.floor(F.log2(F.abs(x) + 1) * BUCKETS_PER_DOUBLING)
    return F.when(x < 0, -mag - 1).otherwise(mag).cast("bigint")


def values_at_ranks(df: DataFrame, keys: list[str], value: str,
                    ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """For each group, the value at each named 1-based rank (a function of
    the group's value count), plus ``_total``. NULL values are ignored."""
    src = df.select(*keys, value).where(F.col(value).isNotNull())
    counts = (src.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_b", value_bucket(F.col(value))))
    by_bucket = counts.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
    ordered = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    by_bucket = by_bucket.select(*keys, "_b", "_bn",
                                 F.sum("_bn").over(ordered).alias("_bcum"),
                                 F.sum("_bn").over(Window.partitionBy(*keys)).alias("_total"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), fn(F.col("_total")).alias("k"))
                       for name, fn in ranks.items()])
    targets = (by_bucket.select("*", F.explode(wanted).alias("_t"))
               .where((F.col("_t.k") > F.col("_bcum") - F.col("_bn"))
                      & (F.col("_t.k") <= F.col("_bcum")))
               .select(*keys, "_b", F.col("_t.name").alias("_name"), F.col("_t.k").alias("_k"),
                       (F.col("_bcum") - F.col("_bn")).alias("_before"), "_total"))
    candidates = counts.join(targets, [*keys, "_b"])
    within = Window.partitionBy(*keys, "_name").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, 0)
    candidates = candidates.withColumn("_cum", F.col("_before") + F.sum("_n").over(within))
    picked = (candidates.where(F.col("_cum") >= F.col("_k"))
              .groupBy(*keys, "_name")
              .agg(F.min(value).alias("_v"), F.max("_total").alias("_total")))
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in ranks],
        F.max("_total").alias("_total"))


def nearest_rank(df: DataFrame, keys: list[str], value: str,
                 ps: dict[str, float]) -> DataFrame:
    """The k-th smallest value, k = ceil(p * count), for each name -> p.

    Groups are those with at least one value; NULL values are ignored.
    """
    def rank(p: float) -> Callable[[Column], Column]:
        return lambda n: F.greatest(F.ceil(F.lit(p) * n), F.lit(1)).cast("bigint")

    out = values_at_ranks(df, keys, value, {name: rank(p) for name, p in ps.items()})
    return out.select(*keys, *[F.col(name).cast("double").alias(name) for name in ps])


def interpolated(df: DataFrame, keys: list[str], value: str,
                 ps: dict[str, float]) -> DataFrame:
    """Linear interpolation at position p * (n - 1) of the sorted values,
    with the same arithmetic as Spark's ``percentile``."""
    ranks = {}
    for name, p in ps.items():
        ranks[f"{name}_lo"] = (lambda q: lambda n: (F.floor(F.lit(q) * (n - 1)) + 1)
                               .cast("bigint"))(p)
        ranks[f"{name}_hi"] = (lambda q: lambda n: (F.ceil(F.lit(q) * (n - 1)) + 1)
                               .cast("bigint"))(p)
    out = values_at_ranks(df, keys, value, ranks)
    cols = []
    for name, p in ps.items():
        at = F.lit(p) * (F.col("_total") - 1)
        lo_v = F.col(f"{name}_lo").cast("double")
        hi_v = F.col(f"{name}_hi").cast("double")
        cols.append(F.when(F.ceil(at) == F.floor(at), lo_v)
                    .otherwise((F.ceil(at) - at) * lo_v + (at - F.floor(at)) * hi_v).alias(name))
    return out.select(*keys, *cols)
