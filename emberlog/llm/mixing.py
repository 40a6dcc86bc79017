"""Mixing sources: how often each document is repeated so that sources meet target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words are what ASCII white space separates.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn. The
    targets add up to ``share`` times all sizes; none exceeds ``most`` times
    its source's size, and what others can't take goes to the rest by weight.
    With a ``share`` over ``most``, every source is at its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limits in the order of limit / weight. The level at which the rest
    # share what is left is the same for all of them.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("level", (total - full) / rest).withColumn(
        "open", F.col("level") * F.col("weight") <= F.col("limit")).withColumn("nth", F.row_number().over(by_level))
    level = F.min(F.when(F.col("open"), F.struct("nth", "level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.coalesce(
        F.least("limit", level["level"] * F.col("weight")), "limit").alias("target"))


def drawn(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """``(row, size, source_size, target, copies)``; ``row`` holds the columns of ``docs``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text")
    # Maps and variants can't be hashed.
    others = [F.col(f"`{c}`") for c, kind in docs.dtypes if c != "text" and "map<" not in kind and "variant" not in kind]
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", size.alias("size"), draw.alias("draw"), F.xxhash64(*others).alias("order"))
    targets = source_targets(docs.select("source", size.alias("size")), weights, share, most).withColumnRenamed("source", "its_source")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    chance = F.pmod(F.xxhash64("draw", "nth"), F.lit(1 << 53)) / float(1 << 53)
    numbered = sized.withColumn("nth", F.row_number().over(Window.partitionBy("draw").orderBy("order")))
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
    return numbered.join(targets, F.col("source").eqNullSafe(F.col("its_source")), "left").select("row", "size", "source_size", "target", copies.alias("copies"))


def with_copies(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    A source's rate is its target over its size. Each document is taken
    floor(rate) times, and once more with the probability of the fraction,
    decided by a hash of ``seed``, ``doc_id`` and the text, so reruns agree. Rows
    that repeat both are numbered, and each decides on its own. Null texts
    and texts without words have size 0.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    new = ["size", "source_size", "target", "copies"]
    return drawn(docs, weights, share, most, seed).select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in new], *new)


def mixed(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with all its columns, each row as often as it is taken."""
    taken = drawn(docs, weights, share, most, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
