"""The mix of documents without ids, or with repeated ones."""

import pytest

from emberlog.llm import mixing


@pytest.mark.parametrize("doc_id", [None, 7])
def test_each_row_is_drawn_on_its_own(spark, doc_id):
    rows = [(doc_id, f"some words {i if i < 1000 else 0}", "a") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [sorted((r.text, r.copies) for r in mixing.with_copies(docs.repartition(n), (1,), 0.5, 1.0).collect()) for n in (2, 5)]
    assert taken[0] == taken[1]
    for half in ([c for t, c in taken[0] if t != "some words 0"], [c for t, c in taken[0] if t == "some words 0"]):
        assert 0.4 < sum(half) / len(half) < 0.6


def test_the_mix_keeps_all_columns(spark):
    """Columns named like those that the mix computes stay as they are."""
    columns = ["size", "target", "source_size", "copies", "copy", "its_source", "nth", "row"]
    rows = [(i, f"some words {i}", "ab"[i % 2], *[99] * len(columns)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} int" for c in columns))
    got = mixing.mixed(docs, (1, 1), 2.0, 2.0)
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == sorted(2 * rows)
