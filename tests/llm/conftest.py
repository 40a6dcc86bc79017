import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made up for the tests: null, empty and long texts, equal and nearly equal ones, and a column with a clashing name."""
    words = [f"word{i * 7 % 101}" for i in range(400)]
    long_ = " ".join(words)
    rows = [(1, long_, "a"), (2, long_, "a"), (3, long_ + " end", "b"), (4, None, None), (5, "", "b"), (6, " \n\t ", "c"),
            (7, "x" * 3000, "c"), (8, "Short.", "a"), (None, "an id is missing here", "b"), (9, "é ß 漢字 <|endoftext|> \x1c a b", "b"),
            (10, " ".join(words[50:200]), "a"), (10, " ".join(words[50:200]), "a"), (11, "the same line here\n" * 30, "c")]
    return spark.createDataFrame([(*r, 1.5, "de") for r in rows], "doc_id long, text string, source string, size double, lang string")
