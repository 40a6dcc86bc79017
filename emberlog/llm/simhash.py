"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.components import connected_components, forest
from emberlog.llm.storage import stored

SEED = 42
#: Variants that one task joins at a time, and fingerprints that one task varies at a time.
VARIANTS_PER_BUCKET = 1_000_000
FINGERPRINTS_PER_BLOCK = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A bit is set if more than half of the shingles' hashes have it set. Words
    are separated by ASCII white space, and A-Z count as a-z.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends + 1).tolist()][: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(first, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, row_key, bits)``; ``bits`` is the fingerprint as a signed long, ``row_key`` comes from ``docs`` or is null."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(bits.view(np.int64))], ["doc_id", "row_key", "bits"])

    row_key = F.col("row_key") if "row_key" in docs.columns else F.lit(None).cast("string").alias("row_key")
    return docs.select(F.col("doc_id").cast("long"), row_key, F.col("text").cast("string")).mapInArrow(of, "doc_id long, row_key string, bits long")


def flips(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks to flip, and how many of them every fingerprint needs.

    Two fingerprints within ``distance`` bits share a variant if each one flips
    up to half of them. For an odd distance one side has to flip one more bit.
    The two sides then differ in parity, so only fingerprints with an even
    number of ones make those wider variants; and as two of any three bits lie
    in the same half of the word, wider variants that flip bits of both halves
    are not needed when the wider side flips two.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the distance has to be from 0 to 4 bits")
    bit = [1 << i for i in range(64)]
    pairs = [(i, j) for i in range(64) for j in range(i)]
    masks = [0]
    if distance >= 2:
        masks += bit
    if distance == 4:
        masks += [bit[i] | bit[j] for i, j in pairs]
    common = len(masks)
    if distance == 1:
        masks += bit
    if distance == 3:
        masks += [bit[i] | bit[j] for i, j in pairs if i // 32 == j // 32]
    return np.array(masks, np.uint64), np.array([common, len(masks)])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``bits`` within ``distance``.

    Every fingerprint meets the others at the variants in its ball of half the
    distance. Variants travel as two small numbers (which fingerprint of a
    block, which mask), packed by bucket, not as rows.
    """
    masks, (common, every) = flips(distance)
    n = prints.count()
    buckets = max(1, -(-n * int(common + every) // (2 * VARIANTS_PER_BUCKET)))
    tasks = -(-n // (4 * FINGERPRINTS_PER_BLOCK)) or 1  # the rows are few, but each makes hundreds of variants

    def vary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), FINGERPRINTS_PER_BLOCK):
                x = batch["bits"].to_numpy(np.int64)[at: at + FINGERPRINTS_PER_BLOCK].view(np.uint64)
                wide = np.flatnonzero(np.bitwise_count(x) % 2 == 0)
                which = np.concatenate([np.repeat(np.arange(len(x)), common), np.repeat(wide, every - common)]).astype(np.uint16)
                mask = np.concatenate([np.tile(np.arange(common), len(x)), np.tile(np.arange(common, every), len(wide))]).astype(np.uint16)
                bucket = (mixed(x[which] ^ masks[mask]) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                found, starts = np.unique(bucket[order], return_index=True)
                rows = []
                for k, part in zip(found.tolist(), np.split(order, starts[1:])):
                    used, index = np.unique(which[part], return_inverse=True)
                    rows.append((k, x[used].tobytes(), index.astype(np.uint16).tobytes(), mask[part].tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "bits", "which", "mask"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        x, mask = [], np.concatenate([np.frombuffer(m, np.uint16) for m in rows["mask"]])
        for bits, which in zip(rows["bits"], rows["which"]):
            x.append(np.frombuffer(bits, np.uint64)[np.frombuffer(which, np.uint16)])
        x = np.concatenate(x)
        variant = x ^ masks[mask]
        # The fingerprint with the fewest flips comes first and stands for all that meet at a variant.
        order = np.lexsort((np.bitwise_count(masks[mask]), variant))
        x, variant = x[order], variant[order]
        new = np.concatenate([[True], variant[1:] != variant[:-1]])
        leader = x[np.flatnonzero(new)[np.cumsum(new) - 1]]
        close = (x != leader) & (np.bitwise_count(x ^ leader) <= distance)
        a, b = forest(x[close].view(np.int64), leader[close].view(np.int64))
        return pd.DataFrame({"a": a, "b": b})

    return (prints.select("bits").repartition(tasks, "bits").mapInPandas(vary, "bucket long, bits binary, which binary, mask binary")
            .groupBy("bucket").applyInPandas(meet, "a long, b long"))


def with_component(known: DataFrame, distance: int) -> DataFrame:
    """``known``, rows of distinct ``bits``, with a ``component`` that is the same for all that links reach."""
    groups = connected_components(close_fingerprints(known, distance))
    return known.join(groups.withColumnRenamed("id", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component_id", "bits")).drop("component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    Fingerprints link if at most ``distance`` bits differ, and
    ``component_id`` is the smallest ``doc_id`` that links reach. Texts without
    words (null or empty too) share the fingerprint zero and link like others.
    A component that has only null ids has a null ``component_id``. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    known = with_component(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), distance)
    first = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = known.select("bits", "component").join(first, "component").select("bits", "component_id")
    return prints.join(found, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays, that with the smallest ``doc_id``.

    Rows are told apart by id and text, so different texts stay even if they
    share an id or have none. A column called ``row_key`` is dropped.
    """
    keyed = docs.withColumn("row_key", F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit("")))))
    prints = stored(fingerprints(keyed.select("doc_id", "text", "row_key"), shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key")).alias("first")
    known = with_component(prints.groupBy("bits").agg(first), distance)
    keep = known.groupBy("component").agg(F.min("first").alias("first")).select("first.row_key")
    return keyed.join(keep, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")
