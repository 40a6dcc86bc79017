"""Tables whose parts are replaced in one step, and ranges that are ingested again."""

from __future__ import annotations

import pytest
from emberlog.sources import versions

SCHEMA = "n long, day string, kind string"


def table(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def content(df):
    return sorted((r.day, r.kind, r.n) for r in df.collect())


def test_parts_are_replaced_in_one_step(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.replace_parts(table(spark, (1, "a", "x"), (2, "a", "y"), (3, "b", "x"), (4, "c", "x")), path, ["day", "kind"])
    before = versions.read_parts(spark, path, SCHEMA, "day")
    versions.replace_parts(table(spark, (5, "a", "y")), path, ["day", "kind"], ["a", "c"])
    assert content(before) == [("a", "x", 1), ("a", "y", 2), ("b", "x", 3), ("c", "x", 4)]
    assert content(versions.read_parts(spark, path, SCHEMA, "day")) == [("a", "y", 5), ("b", "x", 3)]
    with pytest.raises(ValueError, match="outside"):
        versions.replace_parts(table(spark, (6, "a", "x"), (7, "b", "x")), path, ["day", "kind"], ["a"])
    # A write that stopped before its list was there.
    table(spark, (8, "b", "x")).write.partitionBy("day", "kind").parquet(f"{path}/rows/written=stopped")
    assert content(versions.read_parts(spark, path, SCHEMA, "day")) == [("a", "y", 5), ("b", "x", 3)]
    versions.replace_parts(table(spark), path, ["day", "kind"], ["a", "b"])
    assert content(versions.read_parts(spark, path, SCHEMA, "day")) == []
    versions.replace_parts(table(spark, (9, "b", "z")), path, ["day", "kind"], ["b"])
    assert content(versions.read_parts(spark, path, SCHEMA, "day")) == [("b", "z", 9)]
