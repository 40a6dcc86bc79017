"""Shards of keys against the rule applied step by step, and what moves when shards are added."""

import random

import pytest
from pyspark.sql import functions as F

from emberlog.llm import shards


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    numbers = [1, 2, 3, 7, 24, 25, 200, 201]
    got = keys.select("key", *[shards.jump_shard("key", n).alias(f"s{n}") for n in numbers]).toPandas()
    for n in numbers:
        counts = got[f"s{n}"].value_counts()
        assert set(counts.index) == set(range(n)) and abs(counts - 20_000 / n).max() < 6 * (20_000 / n) ** 0.5
    for a, b in ((1, 2), (2, 3), (24, 25), (200, 201)):
        moved = got[got[f"s{a}"] != got[f"s{b}"]]
        assert set(moved[f"s{b}"]) == {a} and abs(len(moved) - 20_000 / b) < 6 * (20_000 / b) ** 0.5
    far = got[got["s7"] != got["s24"]]
    assert (far["s24"] >= 7).all()


def test_unsettled_keys_go_on(spark, monkeypatch):
    """With hardly any steps before the check, all keys still end where they belong."""
    keys = spark.range(2000)
    expected = keys.select("id", shards.jump_shard("id", 100).alias("s")).collect()
    monkeypatch.setattr(shards.math, "log", lambda n: -2)
    assert keys.select("id", shards.jump_shard("id", 100).alias("s")).collect() == expected


@pytest.mark.parametrize("parts", [1, 7])
def test_slots_are_gapless_whatever_the_keys(spark, parts):
    """Made up for the test: a third of the rows without a key, a third with one key, repeated rows and clashing names."""
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"text {i % 50}", "mine", i) for i in range(3000)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "key long, text string, slot string, part long").repartition(parts)
    got = shards.with_shards(table, "key", 24).collect()
    assert sorted((r.key is None, r.key or 0, r.text, r.part) for r in got) == sorted((k is None, k or 0, t, n) for k, t, _, n in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.key is None}) == len({r.shard for r in got if r.key == 7}) == 1


def test_edges(spark):
    none = spark.createDataFrame([], "key string")
    assert shards.with_shards(none, "key", 3).count() == 0
    with pytest.raises(ValueError):
        shards.jump_shard("key", 0)
