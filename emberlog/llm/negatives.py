"""Hard negatives: rows of another label that score nearly as high with an anchor as its own label's best."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

#: Candidates and anchors that one task compares, and anchors that it multiplies at a time.
BLOCK, ANCHORS, AT_ONCE = 16_384, 4096, 128
#: Integers up to two to this power are exact in double precision, which multiplies them fastest.
EXACT_BITS = 53
#: Scores count as at most this, so that a percentage of them still fits a long.
LARGEST = 1 << 56


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices, several with each multiplication.

    Components are biased to start at zero. Then no product is negative or has more
    than ``width`` bits, and the components of several candidates fit side by side into
    one wide integer. Multiplied by an anchor's component, it gives all their products, and
    the sums don't run into each other. What the bias added is taken off afterwards.
    """
    n, dims = candidates.shape
    low, least = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    width = max(1, (dims * (int(anchors.max(initial=0)) - low) * (int(candidates.max(initial=0)) - least)).bit_length())
    # Wider numbers than doubles can hold are multiplied as Python's own.
    fields, exact, fast = (EXACT_BITS // width, np.int64, np.float64) if width <= EXACT_BITS else (4, object, object)
    rows = -(-n // fields)
    anchors, candidates = anchors.astype(exact), candidates.astype(exact)
    wide = np.zeros((rows, dims), exact)
    for f in range(fields):  # candidate f * rows + i lies in field f of the i-th wide integer
        part = candidates[f * rows: (f + 1) * rows]
        wide[: len(part)] += (part - least) << (f * width)
    sums = ((anchors - low).astype(fast) @ wide.astype(fast).T).astype(exact)
    products = np.concatenate([(sums >> (f * width)) & ((1 << width) - 1) for f in range(fields)], axis=1)[:, :n]
    products += least * anchors.sum(1)[:, None] + low * candidates.sum(1) - dims * low * least
    return np.clip(products, -LARGEST, LARGEST).astype(np.int64)


def first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


class Vectors:
    """Rows of one task whose vectors have the same length."""

    def __init__(self, table: pa.Table, labels: np.ndarray, scale: int) -> None:
        self.ids, self.copies, self.labels = table["id"].to_numpy(), table["copy"].to_numpy(), labels
        components = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["embedding"].chunks])
        whole = np.floor(scale * components.astype(np.float64))
        self.whole = np.clip(whole, -(2.0**62), 2.0**62).astype(np.int64).reshape(table.num_rows, -1)


def of_one_length(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple[Vectors, Vectors, pa.Table]]:
    """Anchors and rows with vectors of the same length, and the anchors' other columns; labels are numbered alike."""
    labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    lengths = [pc.list_value_length(t["embedding"]).to_numpy() for t in (anchors, rows)]
    for length in np.intersect1d(*lengths):
        a, r = (np.flatnonzero(x == length) for x in lengths)
        yield Vectors(anchors.take(a), labels[a], scale), Vectors(rows.take(r), labels[anchors.num_rows + r], scale), anchors.take(a)


def compared(anchors: DataFrame, rows: DataFrame, find: Callable[[pa.Table, pa.Table], Iterator[tuple]], columns: Sequence[str]) -> DataFrame:
    """What ``find`` yields, as long ``columns``, for every block of anchors with every block of rows.

    Blocks hold a bounded number of rows whatever their labels, so a common label
    makes no task longer.
    """
    blocks, groups = max(1, -(-rows.count() // BLOCK)), max(1, -(-anchors.count() // ANCHORS))
    every_block, every_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")) for n in (blocks, groups))
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("id", "copy", F.lit(1)), F.lit(groups))).withColumn("block", every_block)
    offered = rows.withColumn("block", F.pmod(F.xxhash64("id", "copy"), F.lit(blocks))).withColumn("group", every_group)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.broadcast_arrays(*f) for f in find(left, right)] if left.num_rows and right.num_rows else []
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i, c in enumerate(columns)})

    return asked.groupBy("block", "group").cogroup(offered.groupBy("block", "group")).applyInArrow(search, ", ".join(f"{c} long" for c in columns))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, scale: int = 256, least: int = 80, most: int = 100) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of components ``floor(scale * x)``; they are exact up to
    2^56, and larger ones count as that. Higher scores come first, ties by
    smaller ``vec_id``. An anchor's positives are its first other rows of the same label.
    For each of them, its negatives are the first rows of other labels that
    score from ``least`` to ``most`` percent of the positive's score; for a
    negative positive score there are none.

    ``vectors`` has the columns ``vec_id``, ``label`` and ``embedding``; others are not
    read. ``is_anchor`` is a condition on them. Rows take no part if one of the
    three is null or the vector is empty or holds null or non-finite components.
    Rows that repeat all three count once. Different rows that share an id are
    told apart, and each is an anchor of its own. Vectors of different lengths
    aren't compared.

    All anchors are compared with all rows, block by block: first with those of
    their own label, and once the positives' scores are known, with the rest.
    """
    usable = "vec_id is not null and label is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    known = vectors.select("vec_id", "label", "embedding").where(usable).distinct()
    rows = stored(known.select(F.col("vec_id").cast("long").alias("id"), F.xxhash64("label", "embedding").alias("copy"), F.col("label").cast("string"),
                               "embedding", is_anchor.alias("is_anchor")), "labelled-vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def same_label(asked: pa.Table, offered: pa.Table) -> Iterator[tuple]:
        for a, r, _ in of_one_length(asked, offered, scale):
            for label in np.intersect1d(a.labels, r.labels):
                mine, theirs = np.flatnonzero(a.labels == label), np.flatnonzero(r.labels == label)
                for at in range(0, len(mine), AT_ONCE):
                    part = mine[at: at + AT_ONCE]
                    for i, scores in zip(part, packed_products(a.whole[part], r.whole[theirs])):
                        other = np.flatnonzero((r.ids[theirs] != a.ids[i]) | (r.copies[theirs] != a.copies[i]))
                        best = other[first(scores[other], r.ids[theirs[other]], positives)]
                        yield a.ids[i], a.copies[i], r.ids[theirs[best]], scores[best]

    near = compared(anchors, rows, same_label, ["id", "copy", "positive_id", "score"])
    in_order = Window.partitionBy("id", "copy").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("nth", F.row_number().over(in_order)).where(F.col("nth") <= positives)
    known = near.groupBy("id", "copy").agg(F.sort_array(F.collect_list(F.struct("nth", "positive_id", "score"))).alias("positives"))
    asking = stored(anchors.join(known, ["id", "copy"]).select("*", F.col("positives.positive_id").alias("positive_ids"), F.col("positives.score").alias("scores")).drop("positives"), "anchors")

    def other_labels(asked: pa.Table, offered: pa.Table) -> Iterator[tuple]:
        for a, r, table in of_one_length(asked, offered, scale):
            ids, reached = table["positive_ids"].to_pylist(), table["scores"].to_pylist()
            for at in range(0, len(a.ids), AT_ONCE):
                for i, scores in enumerate(packed_products(a.whole[at: at + AT_ONCE], r.whole), at):
                    left = np.flatnonzero((r.labels != a.labels[i]) & (100 * scores >= least * min(reached[i])) & (100 * scores <= most * max(reached[i])))
                    scores = scores[left]
                    for nth, (positive, score) in enumerate(zip(ids[i], reached[i])):
                        hard = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
                        best = hard[first(scores[hard], r.ids[left[hard]], negatives)]
                        yield a.ids[i], a.copies[i], nth, positive, score, r.ids[left[best]], scores[best]

    found = compared(asking, rows, other_labels, ["anchor_id", "copy", "nth", "positive_id", "positive_score", "negative_id", "negative_score"])
    rank = F.row_number().over(Window.partitionBy("anchor_id", "copy", "nth").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
