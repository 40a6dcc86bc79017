"""Near-duplicate vectors found through a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.components import connected_components, forest
from emberlog.llm.storage import stored
from emberlog.llm.vectors import USABLE, matrix, vector_rows

#: Vectors that a cell should have, and those from which on it is split again.
CELL, LARGEST = 1500, 4000
#: Cells that one is split into at most, vectors that their centres are fitted on, and vectors split in one task.
SPLIT, SAMPLE, TASK = 64, 4096, 20_000
#: Cells of one split that a vector is put into: its own, and near ones as a guest.
CELLS = 3
#: Neighbours considered for a vector and kept by pruning; how much longer a detour may be; links that a search follows from a vector.
NEAREST, KEPT, DETOUR, FOLLOWED = 48, 16, 1.2, 32
#: Best vectors that a search remembers, and how many of them it expands at a time.
BEAM, STEP = 16, 4
#: Numbers in a block of vectors that are compared in full.
BLOCK = 1_000_000
#: Distinct vectors whose links are counted in full to measure recall: so many of all, and so many of those with links.
AUDITED = 500

MEMBER = "id long, dims int, v binary, cell long, home boolean"


def centres(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means."""
    found = sample[:: max(1, len(sample) // k)][:k].copy()
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), found)
    return found


def pruned_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) between unit vectors, both ways.

    Of a vector's nearest others and a few far ones, the closest is kept and
    those that are much closer to it than to the vector are dropped, and so on.
    """
    n, found = len(x), [np.zeros((2, 0), int)]
    if n < 2:
        return found[0][0], found[0][1]
    take = min(NEAREST, n - 1)
    for at in range(0, n, 1000):
        mine = np.arange(at, min(n, at + 1000))
        near = x[mine] @ x.T
        near[mine - at, mine] = -2
        far = (mine[:, None] + np.linspace(1, n - 1, min(4, n - 1)).astype(int)) % n
        others = np.hstack([np.argpartition(-near, take - 1, axis=1)[:, :take], far])
        cosine = np.take_along_axis(near, others, 1)
        order = np.argsort(-cosine, axis=1, kind="stable")
        others, away = np.take_along_axis(others, order, 1), np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(cosine, order, 1)))
        open_, rows = np.ones_like(others, bool), np.arange(len(mine))
        for _ in range(KEPT):
            first = open_.argmax(1)
            rows = rows[open_[rows, first[rows]]]
            if not len(rows):
                break
            to = others[rows, first[rows]]
            found.append(np.stack([mine[rows], to]))
            between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ijk,ik->ij", x[others[rows]], x[to])))
            open_[rows] &= (DETOUR * between > away[rows]) & (others[rows] != to[:, None])
    a, b = np.concatenate(found, axis=1)
    return np.concatenate([a, b]), np.concatenate([b, a])


def range_search(queries: np.ndarray, x: np.ndarray, neighbours: np.ndarray, starts: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of at least ``least`` that a greedy search meets.

    ``neighbours`` has a row of links for each vector, filled up with -1. Each
    search begins at ``starts``, remembers the ``beam`` best vectors it has met and
    expands them until none is left. If all of these are in range, there may be
    more: the range then covers a good part of the vectors, and the search
    expands to all of them at once.
    """
    found = np.tile(starts, (len(queries), 1))
    cosine, done = queries @ x[starts].T, np.zeros(found.shape, bool)
    pairs, active, full = [], np.arange(len(queries)), []
    while len(active):
        if found.shape[1] > beam:
            best = np.argpartition(-cosine, beam - 1, axis=1)[:, :beam]
            found, cosine, done = (np.take_along_axis(c, best, 1) for c in (found, cosine, done))
        over = (done | (cosine <= -2)).all(1)
        crowded = (cosine >= least).all(1) & (found.shape[1] >= beam)
        full.append(active[crowded])
        row, place = np.nonzero((over & ~crowded)[:, None] & (cosine >= least))
        pairs.append(np.stack([active[row], found[row, place]]))
        go = ~over & ~crowded
        active, found, cosine, done = active[go], found[go], cosine[go], done[go]
        if not len(active):
            break
        waiting = np.where(done, -3, cosine)
        next_ = np.argpartition(-waiting, min(STEP, waiting.shape[1]) - 1, axis=1)[:, :STEP]
        to = np.where((np.take_along_axis(waiting, next_, 1) > -2)[:, :, None], neighbours[np.take_along_axis(found, next_, 1)], -1).reshape(len(active), -1)
        np.put_along_axis(done, next_, True, 1)
        # Vectors that are met twice count once, and stay expanded if they were.
        found, done = np.hstack([found, to]), np.hstack([done, np.zeros(to.shape, bool)])
        order = np.argsort(2 * found + ~done, axis=1)
        found, done = np.take_along_axis(found, order, 1), np.take_along_axis(done, order, 1)
        fresh = found >= 0
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        row, place = np.nonzero(fresh)
        cosine = np.full(found.shape, -3, np.float32)
        cosine[row, place] = np.einsum("ij,ij->i", queries[active[row]], x[found[row, place]])
    crowded = np.concatenate([np.zeros(0, int), *full])
    row, place = np.nonzero(queries[crowded] @ x.T >= least)
    q, j = np.concatenate([*pairs, np.stack([crowded[row], place])], axis=1)
    return q, j


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.95, overlap: float = 0.1) -> DataFrame:
    """``(vec_id, n_links, component_id, kept, recall)``, one row for each row of ``vectors``.

    Two vectors link if their cosine, in double precision, is at least
    ``least`` and the search connects them. ``n_links`` counts the other rows linked
    directly, equal vectors included; ``component_id`` is the smallest
    ``vec_id`` that links reach, and that row is ``kept``. Vectors that are null,
    empty or zero or hold null or non-finite components link with nothing;
    neither do vectors of different lengths, nor rows without a ``vec_id``. Rows that
    share an id are rows of their own; usable ones have the id's links together.

    Equal vectors are one node. Nodes are split into cells around centres, again
    and again until cells are small, and each is a guest in up to two cells that are at
    most ``overlap`` (an angle) farther than its own. Each cell's graph is pruned on its own, a
    node's links from all cells are united, and every node is searched for among the nodes of
    its cell and all that these link to. What the search connects is then compared in full,
    so that ``n_links`` is the same seen from both sides.

    The column ``recall`` says which share of the links of a sample was
    found, against a full comparison; it is null if the sample has no links. If it is below the
    parameter, the search is done again with twice the overlap and beam, and after
    three tries ``RuntimeError`` is raised.
    """
    packed = vector_rows(vectors.where("vec_id is not null"), lambda x: x / (np.abs(x).max() or 1.0))

    def normed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(v=[(np.frombuffer(v) / (norm or 1.0)).tobytes() for v, norm in zip(batch["v"], batch["norm"])])

    packed = stored(packed.mapInPandas(normed, "vec_id long, dims int, norm double, v binary").withColumn("key", F.md5("v")), "unit-vectors")
    rows = packed.where("norm > 0").drop("norm")
    nodes = stored(rows.groupBy("dims", "key").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("v").alias("v"))
                   .withColumn("id", F.xxhash64("dims", "key")), "nodes")
    beam = BEAM
    for _ in range(3):
        links = connecting_links(nodes.select("id", "dims", "v"), least, overlap, beam)
        groups = connected_components(links).withColumnRenamed("component_id", "component")
        members = stored(nodes.join(groups, "id"), "linked-nodes")
        counts = stored(links_within(members, least), "link-counts")
        reached = measured_recall(nodes, counts, least)
        if reached is None or reached >= recall:
            break
        overlap, beam = 2 * overlap, 2 * beam
    else:
        raise RuntimeError(f"the search found {reached:.3f} of the links of a sample, fewer than {recall}")
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    known = members.select("id", "component").join(smallest, "component").join(counts, "id", "left").select("id", "n", "component_id")
    each = nodes.join(known, "id", "left").select("dims", "key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    linked = rows.join(each, ["dims", "key"]).select("vec_id", "n_links", "component_id")
    others = vectors.where(f"vec_id is null or not coalesce({USABLE}, false)").select(F.col("vec_id").cast("long")).union(packed.where("norm = 0").select("vec_id"))
    alone = others.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumns({"kept": F.col("vec_id").eqNullSafe(F.col("component_id")), "recall": F.lit(reached).cast("double")})


def cells(nodes: DataFrame, overlap: float) -> DataFrame:
    """``nodes`` once for each cell they are in, as ``MEMBER``; ``home`` marks the one that is a node's own.

    Cells that are too large are split around centres fitted on a sample of
    each. Their number grows with the nodes, and no task holds a large cell.
    """
    members = nodes.select("id", "dims", "v", F.lit(0).cast("long").alias("cell"), F.lit(True).alias("home"))
    key = ["dims", "cell"]

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        k = int(np.clip(sample["n"].iloc[0] // CELL, 2, SPLIT))
        return sample[[*key, "n"]][:1].assign(centres=[centres(matrix(sample.sort_values("id")["v"], np.float64), k).tobytes()])

    def assign(block: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame({c.split()[0]: [] for c in f"{MEMBER}, part int".split(", ")})
        x = matrix(block["v"], np.float64)
        angle = np.arccos(np.clip(x @ np.frombuffer(fitted["centres"].iloc[0]).reshape(-1, x.shape[1]).T, -1, 1))
        nearest = np.argsort(angle, axis=1, kind="stable")[:, :CELLS]
        near = np.take_along_axis(angle, nearest, 1)
        home = block["home"].to_numpy(bool)
        # A guest goes on to one cell only, so that splitting again doesn't multiply guests.
        row, place = np.nonzero((near <= near[:, :1] + overlap) & (home[:, None] | (np.arange(near.shape[1]) == 0)))
        return block.iloc[row][["id", "dims", "v", "cell"]].assign(home=home[row] & (place == 0), part=nearest[row, place])

    for level in range(12):
        large = stored(members.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > LARGEST), "large-cells")
        if large.isEmpty():
            break
        open_ = members.join(large, key)
        sample = open_.where(F.pmod(F.xxhash64("id", F.lit(level)), "n") < SAMPLE).select(*key, "n", "id", "v")
        fitted = sample.groupBy(*key).applyInPandas(fit, "dims int, cell long, n long, centres binary")
        tasks = F.ceil(F.col("n") / TASK).cast("int")
        blocks = open_.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), tasks).cast("int")).drop("n")
        fitted = fitted.select(*key, "centres", F.explode(F.sequence(F.lit(0), tasks - 1)).alias("block"))
        split = blocks.groupBy(*key, "block").cogroup(fitted.groupBy(*key, "block")).applyInPandas(assign, f"{MEMBER}, part int")
        split = split.withColumn("cell", F.xxhash64("cell", "part")).drop("part")
        members = stored(members.join(large, key, "left_anti").select(*split.columns).unionByName(split), "cells")
    return members


def connecting_links(nodes: DataFrame, least: float, overlap: float, beam: int) -> DataFrame:
    """Links ``(a, b)`` that connect the nodes which the search found in range of each other."""
    members, key = stored(cells(nodes, overlap), "members"), ["dims", "cell"]

    def build(cell: pd.DataFrame) -> pd.DataFrame:
        ids = cell["id"].to_numpy()
        a, b = pruned_graph(matrix(cell["v"], np.float64).astype(np.float32))
        return pd.DataFrame({"id": ids[a], "b": ids[b]})

    united = stored(members.select(*key, "id", "v").groupBy(*key).applyInPandas(build, "id long, b long").groupBy("id").agg(F.collect_set("b").alias("to")), "graph")
    own = members.where("home").select(*key, "id")
    reached = own.join(united, "id").select(*key, F.explode("to").alias("id"))
    there = own.withColumn("asked", F.lit(True)).unionByName(reached.withColumn("asked", F.lit(False))).groupBy(*key, "id").agg(F.max("asked").alias("asked"))
    graph = there.join(nodes.select("id", "v"), "id").join(united, "id", "left")

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id")
        ids, x = cell["id"].to_numpy(), matrix(cell["v"], np.float64)
        lists = [np.zeros(0, np.int64) if t is None else np.asarray(t, np.int64) for t in cell["to"]]
        source, to = np.repeat(np.arange(len(ids)), [len(t) for t in lists]), np.concatenate(lists)
        at = np.searchsorted(ids, to).clip(max=len(ids) - 1)
        source, at = source[ids[at] == to], at[ids[at] == to]
        single = x.astype(np.float32)
        order = np.lexsort((-np.einsum("ij,ij->i", single[source], single[at]), source))
        source, at = source[order], at[order]
        place = np.arange(len(source)) - np.searchsorted(source, source)
        neighbours = np.full((len(ids), FOLLOWED), -1)
        neighbours[source[place < FOLLOWED], place[place < FOLLOWED]] = at[place < FOLLOWED]
        # The cell's medoid and those of slices of it.
        starts = np.unique([(single[s] @ single[s].mean(0)).argmax() + s.start for s in [slice(0, len(ids)), *(slice(i, i + 200) for i in range(0, len(ids), 200))]])
        a, b, asked = ids[:0], ids[:0], np.flatnonzero(cell["asked"])
        for part in range(0, len(asked), 500):
            mine = asked[part: part + 500]
            q, j = range_search(single[mine], single, neighbours, starts, least - 1e-5, beam)
            q = mine[q]
            q, j = q[q != j], j[q != j]
            true = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", x[q[i: i + 100_000]], x[j[i: i + 100_000]]) >= least for i in range(0, len(q), 100_000))])
            a, b = forest(np.concatenate([a, ids[q[true]]]), np.concatenate([b, ids[j[true]]]))
        return pd.DataFrame({"a": a, "b": b})

    return stored(graph.select(*key, "id", "asked", "v", "to").groupBy(*key).applyInPandas(search, "a long, b long"), "vector-links")


def links_within(members: DataFrame, least: float) -> DataFrame:
    """``(id, n)``: how many rows each node links with, by comparing each component's nodes in full.

    Small components are compared many at a time, large ones in pairs of blocks.
    """
    size = members.groupBy("component").agg(F.count("*").alias("size"))
    sized = members.join(size, "component").withColumn("blocks", F.ceil(F.col("size") * F.col("dims") / BLOCK).cast("int"))
    buckets = F.lit(max(1, members.count() // CELL))
    placed = sized.select("id", "component", "copies", "dims", "v", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
                          F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), buckets)).alias("bucket"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    key = ["dims", "blocks", "bucket", "i", "j"]
    asked = placed.withColumn("i", F.col("block")).withColumn("j", each).select(*key, "id", "component", "v")
    there = placed.withColumn("j", F.col("block")).withColumn("i", each).select(*key, "id", "component", "copies", "v")

    asked = asked.toDF(*asked.columns)  # as columns of its own, beside the other side's

    def count(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"id": [], "n": []})
        x, y = matrix(queries["v"], np.float64), matrix(block["v"], np.float64)
        (ids, group), (others, their) = ((t["id"].to_numpy(), t["component"].to_numpy()) for t in (queries, block))
        n = [((x[i: i + 500] @ y.T >= least) & (group[i: i + 500, None] == their) & (ids[i: i + 500, None] != others)) @ block["copies"].to_numpy() for i in range(0, len(x), 500)]
        return pd.DataFrame({"id": ids, "n": np.concatenate(n)})

    return asked.groupBy(*key).cogroup(there.groupBy(*key)).applyInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def measured_recall(nodes: DataFrame, counts: DataFrame, least: float) -> float | None:
    """Mean share of their links that nodes of a sample have in ``counts``, each node weighing the same.

    The sample holds nodes of all kinds and as many with links; those without any link don't count.
    """
    def some(table: DataFrame) -> DataFrame:
        n = table.count()
        return table.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(max(n, 1))) < AUDITED).select("id")

    chosen = some(nodes).union(some(counts.where("n > 0"))).distinct()
    sample = nodes.join(chosen, "id").join(counts, "id", "left").select("id", "dims", "v", F.coalesce("n", F.lit(0)).alias("n")).toPandas()
    by_dims = {dims: (g["id"].to_numpy(), matrix(g["v"], np.float64)) for dims, g in sample.groupby("dims")}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, g in batch.groupby("dims"):
                if dims in by_dims:
                    ids, there = by_dims[dims]
                    close = (there @ matrix(g["v"], np.float64).T >= least) & (ids[:, None] != g["id"].to_numpy())
                    yield pd.DataFrame({"id": ids, "all": close @ g["copies"].to_numpy()}).query("all > 0")

    true = nodes.select("id", "copies", "dims", "v").mapInPandas(count, "id long, all long").groupBy("id").agg(F.sum("all").alias("all")).toPandas()
    both = sample.merge(true, on="id")
    return float((both["n"] / both["all"]).mean()) if len(both) else None
