"""Exact removal of passages that occur earlier in the corpus, by suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

#: Bytes whose hash can be an anchor, a multiple of eight; shorter ones recur by chance more often.
ANCHOR = 40
#: Bytes that are searched for anchors at a time; a power of two.
SLICE = 1 << 20
#: Segments in a shard, and occurrences of one anchor up to which it stays in one shard.
SHARD = 20_000
NO_ID = 2**63 - 1


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of neighbouring strings of ``length`` bytes with the same anchor: hash, first string, end.

    A string's anchor is the place with the lowest hash of ANCHOR bytes inside
    it, the first of equals; so equal strings have equal anchors wherever they occur.
    """
    step = SLICE - length + 1
    parts = [anchors_of_slice(text[i: i + SLICE], length, i) for i in range(0, max(1, len(text) - length + 1), step)]
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return hashes, starts, ends


def anchors_of_slice(text: np.ndarray, length: int, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(text) < length:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    power = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in range(9)]
    eight = text.astype(np.uint64) + np.uint64(1)
    for n in (1, 2, 4):
        eight = eight[:-n] * power[n] + eight[n:]
    hashed = eight[: len(text) - ANCHOR + 1]
    for i in range(8, ANCHOR, 8):
        hashed = hashed * power[8] + eight[i: i + len(hashed)]
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The low bits give way to the place, which breaks ties.
    lowest = hashed & ~np.uint64(SLICE - 1) | np.arange(len(hashed), dtype=np.uint64)
    span, width = 1, length - ANCHOR + 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if width > span:
        lowest = np.minimum(lowest[: len(hashed) - width + 1], lowest[width - span:])
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    place = (lowest[starts] & np.uint64(SLICE - 1)).astype(int)
    return hashed[place], starts + offset, np.append(starts[1:], len(lowest)) + offset


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` or more bytes that follow them.

    Larsson-Sadakane refinement: after a first sort by eight bytes, only groups
    that are still tied are sorted on, by the groups of what follows; the known
    length doubles each time.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    first = np.zeros(n, np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | padded[i: i + n]
    order = np.argsort(first, kind="stable")
    new = np.concatenate([[True], first[order][1:] != first[order][:-1]])
    group = np.empty(n, np.int64)
    group[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = 8
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while known < depth and len(tied):
        at = order[tied]
        key = group[at] * (n + 1) + np.where(at + known < n, group[np.minimum(at + known, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[tied], key = at[by], key[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group[order[tied]] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
        tied = tied[~(new & np.append(new[1:], True))]
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each position shares with the one before it in ``order``, up to ``most`` or more.

    By Kasai's rule a position shares at least one byte less than its left
    neighbour. So only positions whose left neighbours aren't paired alike, or share
    nothing with their partners, are compared, and the others follow from them.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    own = np.ones(n, bool)
    own[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (before[1:] < 0) | (text[:-1] != text[before[1:] - 1])
    at = np.flatnonzero(own)
    shared, left = np.zeros(n, np.int64), at[before[at] >= 0]
    length = np.zeros(len(left), np.int64)
    padded = np.concatenate([text, np.zeros(1, np.uint8)])
    open_ = np.arange(len(left))
    while len(open_):  # a run can go on beyond ``most``, so that the positions after it are covered too
        i, j = left[open_] + length[open_], before[left[open_]] + length[open_]
        open_ = open_[(np.maximum(i, j) < n) & (padded[np.minimum(i, n)] == padded[np.minimum(j, n)])]
        length[open_] += 1
    shared[left] = length
    last = np.maximum.accumulate(np.where(own, np.arange(n), 0))
    return np.maximum(0, shared[last] - (np.arange(n) - last))


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def repeated_segments(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, n, doc, key, start, strings, bytes)``: text around anchors that occur more than once.

    Rows with the same ``doc`` and ``key`` are equal and give their segments once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                hashes, starts, _ = anchors(np.frombuffer((text.as_py() or "").encode(), np.uint8), length)
                if len(hashes):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), key)), pa.array(hashes.view(np.int64)), pa.array(starts.astype(np.int32))], ["key", "anchor", "start"])

    found = docs.mapInArrow(find, "key long, anchor long, start int")
    often = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors")
    places = found.join(often, "anchor").groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, text, places in zip(batch["doc"].to_pylist(), batch["key"].to_pylist(), batch["text"], batch["places"]):
                data = (text.as_py() or "").encode()
                hashes, starts, ends = anchors(np.frombuffer(data, np.uint8), length)
                at, n = (places.values.field(i).to_numpy() for i in (0, 1))
                chosen = np.searchsorted(starts, at).clip(max=max(0, len(starts) - 1))
                ok = starts[chosen] == at if len(starts) else np.zeros(len(at), bool)
                chosen, n = chosen[ok], n[ok]
                pieces = [data[s: e + length - 1] for s, e in zip(starts[chosen].tolist(), ends[chosen].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[chosen].view(np.int64)), pa.array(n), pa.array(np.full(len(chosen), doc)), pa.array(np.full(len(chosen), key)), pa.array(starts[chosen].astype(np.int64)),
                    pa.array((ends - starts)[chosen].astype(np.int64)), pa.array(pieces, pa.binary())], ["anchor", "n", "doc", "key", "start", "strings", "bytes"])

    return docs.join(places, "key").dropDuplicates(["key", "doc"]).mapInArrow(cut, "anchor long, n long, doc long, key long, start long, strings long, bytes binary")


def repeats(docs: DataFrame, length: int) -> DataFrame:
    """``(doc, key, start, end)``: stretches of documents made of strings of ``length`` bytes that start earlier elsewhere."""
    segments = stored(repeated_segments(docs, length), "segments")
    shards = max(1, segments.count() // SHARD)
    parts = F.ceil(F.col("n") / SHARD)
    # Texts without an id are documents of their own, in the order of their keys.
    own = F.when(F.col("doc") == NO_ID, F.col("key")).otherwise(0)
    dealt = segments.withColumns({"own": own, "shard": F.pmod(F.xxhash64("anchor"), F.lit(shards)), "part": F.when(parts > 1, F.concat_ws(
        " ", "anchor", F.pmod(F.xxhash64("doc", own), parts)))})

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc", "own", "start", "key"], ignore_index=True)
        doc, own, key, start, strings = (rows[c].to_numpy() for c in ("doc", "own", "key", "start", "strings"))
        same = pd.factorize(rows["bytes"])[0]
        earliest = np.unique(same, return_index=True)[1][same]
        new = (doc == doc[earliest]) & (own == own[earliest]) & (start == start[earliest])
        out = [pd.DataFrame({"doc": doc[~new], "key": key[~new], "start": start[~new], "end": (start + strings + length - 1)[~new]})]
        text = np.frombuffer(b"".join(rows["bytes"][new]), np.uint8)
        doc, own, key, start, strings = doc[new], own[new], key[new], start[new], strings[new]
        offset = np.cumsum(strings + length - 1) - (strings + length - 1)
        segment = np.repeat(np.arange(len(doc)), strings + length - 1)
        at = np.arange(len(text)) - offset[segment]
        whole = at < strings[segment]
        order = suffix_array(text, length)
        group = np.empty(len(text), np.int64)
        group[order] = np.cumsum(common_prefixes(text, order, length)[order] < length)
        # Positions follow the order of documents, so the first whole string of a group is the earliest.
        positions = np.flatnonzero(whole)
        _, first, its = np.unique(group[positions], return_index=True, return_inverse=True)
        later = whole.copy()
        later[positions[first]] = False
        if len(np.unique(np.stack([doc, own]), axis=1).T) < len(np.unique(np.stack([doc, key]), axis=1).T):
            # Several texts share an id; their strings at the same place are all first.
            s, t, p = segment[positions], segment[positions[first][its]], positions[first][its]
            later[positions[(doc[s] == doc[t]) & (own[s] == own[t]) & (start[s] + at[positions] == start[t] + at[p])]] = False
        later_runs = runs(later)
        i, j = later_runs[0], later_runs[1] - 1
        out.append(pd.DataFrame({"doc": doc[segment[i]], "key": key[segment[i]], "start": start[segment[i]] + at[i], "end": start[segment[i]] + at[j] + length}))
        if rows["part"].notna().any():  # other parts of this anchor have to be asked too
            data, p = text.tobytes(), positions[~later[positions]]
            out.append(pd.DataFrame({"doc": doc[segment[p]], "own": own[segment[p]], "key": key[segment[p]], "start": start[segment[p]] + at[p], "string": [xxhash.xxh3_128_digest(data[x: x + length]) for x in p.tolist()]}))
        return pd.concat(out).reindex(columns=["doc", "own", "key", "start", "end", "string"]).astype({"own": "Int64", "end": "Int64"}).replace({"string": {np.nan: None}})

    found = stored(dealt.groupBy(F.when(F.col("part").isNull(), F.col("shard")).alias("s"), F.col("part").alias("p")).applyInPandas(sort, "doc long, own long, key long, start long, end long, string binary"), "repeats")
    firsts = found.where("string is not null").select("doc", "own", "key", "start", "string")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        """Each part's first strings, looked up by binary search among those of all parts."""
        rows = rows.sort_values(["string", "doc", "own", "start", "key"], ignore_index=True)
        strings = rows["string"].to_numpy()
        place = rows[["doc", "own", "start"]].to_numpy()
        later = (place != place[np.searchsorted(strings, strings, "left")]).any(axis=1)
        return pd.DataFrame({"doc": rows["doc"][later], "key": rows["key"][later], "start": rows["start"][later], "end": rows["start"][later] + length})

    merged = firsts.groupBy(F.pmod(F.xxhash64("string"), F.lit(max(1, firsts.count() // 100_000))).alias("s")).applyInPandas(merge, "doc long, key long, start long, end long")
    return found.where("string is null").select("doc", "key", "start", "end").unionByName(merged)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``, one row for each row of ``docs``.

    Every byte goes that is covered by a string of ``length`` bytes which also
    starts earlier: in a document with a smaller ``doc_id``, or before in the same one.
    Strings are judged on the texts as they come. ``kept`` is what is left, as
    bytes; a cut can fall inside a character. Null texts count as empty. Rows with the
    same ``doc_id`` count as one document, in which strings at the same place don't
    repeat each other, so equal rows keep the same. Rows without an id come last and are
    documents of their own; of equal ones only the first keeps its text.

    Strings can only be equal if their anchors are, so text whose anchors occur
    once is never sorted. The rest is dealt out to shards by anchor; each shard is
    sorted by suffixes. An anchor with very many occurrences has several shards,
    whose results are merged.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.col("text").cast("string"))
    texts = texts.withColumn("key", F.xxhash64("doc", "text"))
    spans = repeats(texts, length).groupBy("key", "doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, nth, text, spans in zip(batch["doc"].to_pylist(), batch["nth"].to_pylist(), batch["text"], batch["spans"]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    for i, sign in ((0, 1), (1, -1)):
                        np.add.at(change, np.minimum(spans.values.field(i).to_numpy(), len(data)), sign)
                if doc == NO_ID and nth > 1 and len(data) >= length:
                    change[0] += 1 << 40  # more than all spans can end
                gone = np.cumsum(change)[:-1] > 0
                out.append((None if doc == NO_ID else doc, len(data), int(gone.sum()), len(runs(gone)[0]), data[~gone].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in list(zip(*out))[:-1]), pa.array([x[-1] for x in out], pa.binary())],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    numbered = texts.withColumn("nth", F.row_number().over(Window.partitionBy("key", "doc").orderBy("key")))
    return numbered.join(spans, ["key", "doc"], "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
