"""Documents without ids, or with repeated ones, among near copies."""

from emberlog.llm import simhash


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i * 7 % 31}" for i in range(60)) for name in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[3]), (None, texts[3]), (None, None), (None, "")]
    got = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted([(0, texts[0]), (0, texts[1]), (5, texts[2]), (5, texts[3]), (0, "")])
