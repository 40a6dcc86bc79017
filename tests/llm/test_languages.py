"""Which rows count as being in a language, and what happens to their columns."""

from emberlog.llm import language


def test_only_lang_changes(spark):
    """The texts are made up for the test; one class is enough to tell text from what is none."""
    rows = [(i, "These are some words.", "xx", 0.5, "mine") for i in range(5)] + [(5, None, "xx", 0.5, "mine"), (6, "123 --", "xx", 0.5, "mine"), (6, "Words, " * 9999, None, 0.5, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    model = language.fit(docs)
    got = language.in_a_language(docs, model)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == sorted([*rows[:5], (6, "Words, " * 9999, "xx", 0.5, "mine")])
    assert language.in_a_language(docs.limit(0), model).count() == 0
