"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored
from emberlog.llm.vectors import matrix, vector_rows

#: Vectors and queries that one task compares.
BLOCK, QUERIES = 8192, 2048
#: Norms that share a bucket differ by at most a factor of 2 to the power of 1 / 8.
BUCKETS_PER_DOUBLING = 8
#: Up from this local cosine, one coordinate excludes more than length does.
COORDINATE_FROM = 0.3


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def products(vectors: np.ndarray, query: np.ndarray, longest: float) -> np.ndarray:
    """Integer inner products; floating point is used only where it is exact."""
    if longest * float(np.sqrt(query.astype(float) @ query)) < 2**52:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return vectors @ query


def highest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best of all other rows.

    Components count as ``floor(scale * x)``, and scores are exact as long as
    they fit a long. Ties go to the smaller ``vec_id``. Vectors that are null or
    empty or hold null or non-finite components take no part; vectors of
    different lengths aren't compared. ``is_query`` is a condition on ``vec_id``.

    Vectors are grouped into buckets by length. The longest ones give every
    query a score that its result has to reach. From it follows the cosine that a
    bucket's vectors need at least: whole buckets drop out, and inside a bucket
    either length or the query's largest coordinate narrows the vectors down
    before their products are taken.
    """
    rows = stored(vector_rows(vectors, lambda x: np.floor(scale * x).astype(np.int64)).withColumn(
        "bucket", F.when(F.col("norm") > 0, F.floor(BUCKETS_PER_DOUBLING * F.log2("norm"))).otherwise(-1).cast("int")), "vectors")
    buckets = rows.groupBy("dims", "bucket").agg(F.count("*").alias("n"), F.max("norm").alias("longest")).orderBy("dims", F.desc("bucket")).collect()
    if not buckets:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("norm").cast("long").alias("score"))
    blocks = {(b.dims, b.bucket): -(-b.n // BLOCK) for b in buckets}
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(F.create_map(*[F.lit(x) for (d, b), n in blocks.items() for x in (f"{d} {b}", n)]),
                                                      F.concat_ws(" ", "dims", "bucket"))).cast("int")
    rows = rows.withColumn("block", block)

    # One block of each of the longest buckets, until k others are sure to be there.
    first, so_far = F.lit(False), {}
    for b in buckets:
        if so_far.get(b.dims, 0) <= k:
            first |= (F.col("dims") == b.dims) & (F.col("bucket") == b.bucket) & (F.col("block") == 0)
            so_far[b.dims] = so_far.get(b.dims, 0) + b.n // blocks[b.dims, b.bucket] // 2
    longest = {dims: (g["vec_id"].to_numpy(), matrix(g["v"], np.int64), g["norm"].max())
               for dims, g in rows.where(first).select("dims", "vec_id", "norm", "v").toPandas().groupby("dims")}

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reach = []
            for dims, i, v in zip(batch["dims"], batch["vec_id"], batch["v"]):
                ids, there, norm = longest[dims]
                scores = products(there, np.frombuffer(v, np.int64), norm)[ids != i]
                reach.append(float(np.partition(scores, len(scores) - k)[-k]) if len(scores) >= k else -np.inf)
            yield batch.assign(reach=reach)

    queries = rows.where(is_query).select("vec_id", "dims", "norm", "v").mapInPandas(bound, "vec_id long, dims int, norm double, v binary, reach double")
    groups = max(1, -(-rows.where(is_query).count() // QUERIES))
    there = F.array(*[F.struct(F.lit(b.dims).alias("of"), F.lit(b.bucket).alias("bucket"), F.lit(b.longest).alias("longest"),
                               F.lit(blocks[b.dims, b.bucket]).alias("blocks")) for b in buckets])
    asked = (queries.withColumn("b", F.explode(F.filter(there, lambda b: (b["of"] == F.col("dims")) & (
                F.col("norm") * b["longest"] * (1 + 1e-12) >= F.col("reach")))))
             .select("vec_id", "dims", "norm", "v", "reach", "b.bucket", F.explode(F.sequence(F.lit(0), F.col("b.blocks").cast("int") - 1)).alias("block"),
                     F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("group")))
    offered = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("norm", ascending=False)
            ids, norms, there = vectors["vec_id"].to_numpy(), vectors["norm"].to_numpy(), matrix(vectors["v"], np.int64)
            units = there / np.maximum(norms, 1e-300)[:, None]
            for i, norm, v, reach in zip(queries["vec_id"], queries["norm"], queries["v"], queries["reach"]):
                query = np.frombuffer(v, np.int64)
                cosine = reach / max(norm * norms[0], 1e-300)
                if cosine >= COORDINATE_FROM:
                    at = int(np.abs(query).argmax())
                    x, c = query[at] / norm, min(cosine, 1.0)
                    middle, off = x * c, np.sqrt(max(0.0, 1 - x * x) * (1 - c * c)) + 1e-9
                    low, high = middle - off if x >= -c else -1.1, middle + off if x <= c else 1.1
                    left = np.flatnonzero((units[:, at] >= low) & (units[:, at] <= high))
                elif reach > 0:
                    left = np.arange(np.searchsorted(-norms, -reach / norm * (1 - 1e-12), "right"))
                else:
                    left = np.arange(len(ids))
                left = left[ids[left] != i]
                scores = products(there[left], query, norms[0])
                enough = scores >= reach
                left, scores = left[enough], scores[enough]
                top = best(scores, ids[left], k)
                found.append(pd.DataFrame({"query_id": i, "vec_id": ids[left[top]], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    keys = ["dims", "bucket", "block", "group"]
    pairs = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
