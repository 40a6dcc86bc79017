"""Fill-in-the-middle texts against a plain version with regular expressions and strings."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from emberlog.llm import middle

#: Made up for the tests: line ends of all kinds, sentinels and what looks like them, and long texts.
TEXTS = ["one\ntwo\nthree", "one\ntwo\n", "\n\n\n", "no line end", "ends with <\nand <M\n> or <S\n<P\n<", "has <S> inside\nand more", "<M>", "é\n漢字\n😀 ß\r\nx\x00y\n",
         "", None, " ", "word " * 100_000, "\n".join(f"line {i}" for i in range(30_000)), "one\ntwo\nthree"]


def plain(text, doc_id, rate, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in (0, 8, 16, 24)]
    if text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, mid, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(mid), f"<S>{suffix}<P>{prefix}<M>{mid}"
    return len(lines), "psm", len(prefix), len(mid), f"<P>{prefix}<S>{suffix}<M>{mid}"


@pytest.mark.parametrize("rate, suffix_first", [(100, 50), (40, 0), (0, 50)])
def test_texts_equal_a_plain_version_and_come_back(spark, rate, suffix_first):
    rows = [(i, TEXTS[i % len(TEXTS)], 1.5) for i in range(10 * len(TEXTS))] + [(None, TEXTS[0], 2.5), (7, TEXTS[0], 2.5), (7, TEXTS[0], 2.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output double")
    found = docs.withColumn("fim", middle.middle_last("text", "doc_id", rate, suffix_first)).withColumn("back", middle.middle_restored("fim.output", "fim.form"))
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        expected = plain(r.text, r.doc_id, rate, suffix_first)
        assert tuple(r.fim)[:5] == expected
        assert r.fim.output_sha256 == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert r.back == (r.text or "")
    forms = {r.fim.form for r in got}
    assert forms == ({"plain"} if not rate else {"plain", "psm", "spm"} if suffix_first else {"plain", "psm"})


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(middle.middle_last("text", "doc_id").alias("f")).select(middle.middle_restored("f.output", F.lit("psm"))).count() == 0
