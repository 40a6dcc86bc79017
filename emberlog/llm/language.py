"""Language identification: first the family, then the language within it."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Families of closely related languages by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
UNDETERMINED = "und"
FEATURES = 4096
LETTER = re.compile(r"[^\W\d_]")
#: Lower-case ASCII letters and all bytes of other characters stay; everything else separates words.
SEPARATED = np.array([c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint32)


def features(text: str) -> np.ndarray:
    """Unit-length square roots of the counts of one to four neighbouring bytes, hashed."""
    x = SEPARATED[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    x = x[np.concatenate([[True], (x[1:] != 32) | (x[:-1] != 32)])]
    counts, gram = np.zeros(FEATURES, np.int64), x
    for n in range(1, 5):
        if n > 1:
            gram = gram[:-1] * np.uint32(257) + x[n - 1:]
        if len(gram):
            counts += np.bincount(gram * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES)
    root = np.sqrt(counts)
    return (root / max(1.0, np.sqrt(counts.sum()))).astype(np.float32)


def linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last is the offset) that minimise the squared hinge loss, both classes weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient descent; rows have length sqrt(2), so the slope is at most 4 + penalty
        miss = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead - (penalty * ahead - 2 * x.T @ (share * y * miss)) / (4 + penalty)
        w, ahead = after, after + step / (step + 3) * (after - w)
    return w


@dataclass(frozen=True)
class Vote:
    """One-versus-one classifiers between the classes of one level."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fitted(cls, x: np.ndarray, labels: np.ndarray) -> Vote:
        classes = tuple(sorted(set(labels)))
        pairs = [linear_svm(x[(labels == a) | (labels == b)], labels[(labels == a) | (labels == b)] == a)
                 for a, b in combinations(classes, 2)]
        return cls(classes, np.array(pairs, np.float32).reshape(len(pairs), x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class with the most wins (ties: the larger margins), and its smallest chance against another."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        chance = np.full((len(self.classes),) * 2, np.nan)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), self.weights[:, :-1] @ x + self.weights[:, -1]):
            chance[a, b] = 1 / (1 + np.exp(-4 * np.clip(margin, -9, 9)))
            chance[b, a] = 1 - chance[a, b]
        best = max(range(len(self.classes)), key=lambda i: ((chance[i] > 0.5).sum(), np.nansum(chance[i]), -i))
        return self.classes[best], float(np.nanmin(chance[best]))


@dataclass(frozen=True)
class LanguageModel:
    """Tells families apart, then the languages of the winning family."""

    family: Vote
    within: Mapping[str, Vote]

    @classmethod
    def fitted(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        families = np.array([FAMILY_OF.get(language, language) for language in languages], object)
        return cls(Vote.fitted(x, families), {f: Vote.fitted(x[families == f], languages[families == f]) for f in set(families)})

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; ``und`` and 0 for null and for a text without letters."""
        if not self.within or text is None or not LETTER.search(text):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = self.family.predict(x)
        language, within = self.within[family].predict(x)
        return language, sure * within


def fit(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of up to ``per_language`` rows of each language.

    The rows are those whose ``doc_id`` hashes lowest, so a rerun takes the
    same. Features are counted by Spark over whole texts; only they, 16 KB a
    row, come to the driver. Rows without a language or letters teach nothing;
    without any rows the model answers ``und``.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang").distinct()
              .withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= per_language).select("doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if LETTER.search(text.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), pa.array([features(text.as_py()).tobytes()])], ["lang", "x"])

    rows = (labelled.where("lang is not null and text is not null").join(chosen, "doc_id", "left_semi")
            .select("lang", "text").mapInArrow(count, "lang string, x binary").toArrow())
    if not rows.num_rows:
        return LanguageModel(Vote((), np.zeros((0, FEATURES + 1), np.float32)), {})
    x = np.stack([np.frombuffer(v, np.float32) for v in rows["x"].to_pylist()])
    languages = np.array(rows["lang"].to_pylist(), object)
    order = np.lexsort((x @ np.arange(FEATURES, dtype=np.float32), languages.astype(str)))  # whatever order tasks ended in
    return LanguageModel.fitted(x[order], languages[order])


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, from the whole text alone."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["lang_pred", "score"])

    # Called nondeterministic, or a filter on the result would run it a second time.
    return predict.asNondeterministic()((F.col(text) if isinstance(text, str) else text).cast("string"))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")])
    return docs.select(row.alias("row"), language_of("text", model).alias("found")).select("row.*", "found.*")


def in_a_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a language, with ``lang`` as found and all other columns as they were."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = docs.select(row.alias("row"), language_of("text", model).alias("found")).where(F.col("found.lang_pred") != UNDETERMINED)
    return found.select(F.col("row").withField("lang", F.col("found.lang_pred")).alias("row")).select("row.*")
