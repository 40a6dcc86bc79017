"""Operators on documents against plain computations over the same rows."""

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberlog.llm import language, mixing, packing, repeats, simhash, token_files
from emberlog.llm.storage import new_folder


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    """Smallest id that each position reaches."""
    found = list(ids)
    while True:
        new = [min(found[j] for j in range(len(ids)) if linked(i, j)) for i in range(len(ids))]
        if new == found:
            return found
        found = new


def test_simhash_groups_equal_plain_groups(odd_docs):
    docs = odd_docs.where("doc_id is not null")
    rows = docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    expected = components([r.doc_id for r in rows], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (r.doc_id, f"{p:016x}", c) for r, p, c in zip(rows, prints, expected))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_every_distance_is_found(spark, distance):
    random = np.random.default_rng(distance)
    bits = random.integers(0, 2**63, 40, dtype=np.uint64)
    near = bits.copy()
    for i in range(len(near)):
        for b in random.choice(64, i % 6, replace=False):
            near[i] ^= np.uint64(1 << int(b))
    every = np.unique(np.concatenate([bits, near]))
    prints = spark.createDataFrame([(int(x),) for x in every.view(np.int64)], "bits long")
    found = {(r.a, r.b) for r in simhash.close_fingerprints(prints, distance).collect()}
    pairs = {tuple(sorted(p, reverse=True)) for p in zip(bits.view(np.int64).tolist(), near.view(np.int64).tolist()) if p[0] != p[1]}
    assert {tuple(sorted(p, reverse=True)) for p in found} == {p for p in pairs if ((p[0] ^ p[1]) & (2**64 - 1)).bit_count() <= distance}


def test_one_document_of_each_group_stays(odd_docs):
    assert {r.doc_id for r in simhash.first_of_each_group(odd_docs).collect()} >= {1, 4, 7, 8, None}
    assert simhash.first_of_each_group(odd_docs.where("doc_id in (1, 2)")).select("doc_id", "size").collect() == [(1, 1.5)]


@pytest.mark.parametrize("shard", [20_000, 2])
def test_repeats_equal_a_plain_scan(odd_docs, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    docs = odd_docs.dropDuplicates(["doc_id"])
    seen, expected = set(), {}
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0)):
        data = (row.text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i: i + 100] in seen:
                gone[i: i + 100] = [True] * 100
            seen.add(data[i: i + 100])
        expected[row.doc_id] = (len(data), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])),
                                hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    got = repeats.without_repeats(docs).withColumn("kept", F.sha2("kept", 256)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_token_files_round_trip(spark, odd_docs, tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    expected = [(r.doc_id, plain.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in
                sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))]
    folder = new_folder(spark, "tokens")
    files = token_files.write_token_files(odd_docs, folder, tokenizer_path)
    rows = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) for _, ids in expected[:-1])]).tolist()
    assert [r.doc_id for r in rows] == [doc for doc, _ in expected]
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted((str(d), ids) for d, ids in expected)
    first = files.orderBy("shard").first()
    assert token_files.TokenFile(folder, first.file)[0] == rows[0].ids


def test_packing_keeps_every_id_without_padding(odd_docs, tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    docs = odd_docs.where("doc_id <> 10")
    rows = packing.packed(docs, tokenizer_path, size=64).collect()
    for row in docs.collect():
        pieces = sorted((r.start, r.length, r.ids) for r in rows if r.doc_id == row.doc_id)
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert ids == plain.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces[:-1])]).tolist()
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n & (n - 1) == 0 and n <= 64 for n in sequences.values())


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "word " * (1 + i % 7), "abcd"[i % 10 % 4] if i % 3 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.with_copies(docs, (3, 1, 2), 1.5, 2.0).toPandas()
    total = got["size"].sum()
    sources = got.fillna({"source": "~"}).assign(taken=got["copies"] * got["size"]).groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    weights = dict(zip(sources.index, (3, 1, 2, 3, 1)))
    limit, expected = 2.0 * sources["size"], {}
    while len(expected) < len(sources):  # the plain rule: share by weight, cap, share the rest again
        rest = [s for s in sources.index if s not in expected]
        each = (1.5 * total - sum(expected.values())) / sum(weights[s] for s in rest)
        capped = [s for s in rest if each * weights[s] > limit[s]]
        expected |= {s: limit[s] for s in capped} if capped else {s: each * weights[s] for s in rest}
    assert sources["target"].to_dict() == pytest.approx(expected)
    assert (abs(sources["taken"] - sources["target"]) < 0.1 * sources["target"]).all() and got["copies"].max() <= 2
    assert mixing.mixed(docs, (3, 1, 2), 1.5, 2.0).count() == got["copies"].sum()


def test_languages_are_told_apart(spark):
    common = {"en": "the of and to in that was with from this", "de": "der die und nicht mit auch eine werden sich zwischen",
              "fr": "les des une dans pour avec est sur plus cette", "es": "los una por para con las del como pero esta"}
    rows = [(i, " ".join(words.split()[(i * k) % 10] for k in range(1, 30)), lang) for lang, words in common.items() for i in range(1, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id <= 40"))
    got = language.with_language(docs.where("doc_id > 40"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) >= 0.98 and all(0 <= r.score <= 1 for r in got)
    assert [model.predict(x) for x in (None, "", "12 ,!")] == [("und", 0.0)] * 3
    assert language.fit(docs.limit(0)).predict("the") == ("und", 0.0)


def test_empty_tables(odd_docs, tokenizer_path, spark):
    none = odd_docs.limit(0)
    folder = new_folder(spark, "tokens")
    for result in (simhash.near_duplicates(none), repeats.without_repeats(none), packing.packed(none, tokenizer_path),
                   mixing.with_copies(none, (1,), 1.0, 2.0),
                   token_files.read_token_files(token_files.write_token_files(none, folder, tokenizer_path), folder)):
        assert result.count() == 0
