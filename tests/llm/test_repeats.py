"""Repeated passages: shared prefixes, repeated rows and documents without ids."""

import numpy as np
import pytest

from emberlog.llm import repeats


def test_common_prefixes_equal_a_plain_comparison():
    passage = bytes(97 + i * i % 23 for i in range(120))
    text = np.frombuffer(b"part 1" + passage + b"." + b"part 2" + passage + b"~", np.uint8)
    order = repeats.suffix_array(text, 100)
    got = repeats.common_prefixes(text, order, 100)
    for i, j in zip(order[1:].tolist(), order[:-1].tolist()):
        n = min(len(text) - i, len(text) - j)
        differ = np.flatnonzero(text[i: i + n] != text[j: j + n])
        assert got[i] == (differ[0] if len(differ) else n)


@pytest.mark.parametrize("shard", [20_000, 2])
def test_one_copy_stays_of_repeated_rows_and_rows_without_ids(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    a, b, c, d = ("".join(chr(97 + x) for x in np.random.default_rng(i).integers(0, 26, 300)) for i in range(4))
    rows = [(1, a), (1, a), (2, "Intro: " + a), (3, d + "!"), (3, d + "?"), (None, b), (None, b), (None, "One " + c), (None, "Another:" + c), (None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 9, bytes(r.kept).decode()) for r in got)
    assert kept[:5] == [(1, a), (1, a), (2, "Intro: "), (3, d + "!"), (3, d + "?")]
    without_id = sorted(text for _, text in kept[5:])
    assert without_id in (sorted(["", "", b, "One " + c, "Another:"]), sorted(["", "", b, "One ", "Another:" + c]))
