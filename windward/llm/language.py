"""Language identification by words first, then by ever shorter n-grams.

A word that the training texts contain is scored by the logarithm of its
frequency in each language. A word they lack is scored by its character
4-grams, if the model knows any of them, else by 3-grams, and so on down to
single letters. The language with the highest sum over all words wins.

Word counts are taken with Spark from a bounded sample of labelled texts, and
the model keeps the most frequent entries of each language, so that it can be
broadcast and a rare language is not crowded out.

Defined results: ``und`` with score 0 for a text that is NULL or has no
letter; also where nothing could be learnt. Ties go to the language that comes
first in the alphabet.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windward.llm.quality import in_fold
from windward.llm.sampling import bounded_sample
from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

#: Labelled documents that are learnt from, and words and n-grams kept of each
#: language, at most.
TRAINING_ROWS, MODEL_WORDS, MODEL_GRAMS = 20_000, 20_000, 20_000
LONGEST_GRAM = 4
MEMO_WORDS = 200_000
UNKNOWN = "und"

find_words = regex.compile(r"\p{L}+").findall


class LanguageModel:
    """Log frequencies per language of words and character n-grams."""

    def __init__(self, languages: list[str], words: list[tuple], grams: list[tuple]):
        """``words`` and ``grams`` hold (text, language, count)."""
        self.languages = sorted(languages)
        self.words = self._frequencies(words)
        by_length = {n: [g for g in grams if len(g[0]) == n] for n in range(1, LONGEST_GRAM + 1)}
        self.grams = {n: self._frequencies(rows) for n, rows in by_length.items()}
        self._row: dict[str, int] = {}
        self._scores = np.empty((0, len(self.languages)))

    def _frequencies(self, rows: list[tuple]) -> dict[str, np.ndarray]:
        at = {language: i for i, language in enumerate(self.languages)}
        counts: dict[str, np.ndarray] = {}
        for text, language, n in rows:
            counts.setdefault(text, np.full(len(at), 0.5))[at[language]] += n
        total = sum(counts.values(), np.zeros(len(at)))
        return {text: np.log(c / total) for text, c in counts.items()}

    def word_scores(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        marked = f"^{word}$"
        for n in range(LONGEST_GRAM, 0, -1):
            grams = (marked[i : i + n] for i in range(len(marked) - n + 1))
            found = [self.grams[n][g] for g in grams if g in self.grams[n]]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        words = find_words(text.lower()) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0
        counts = Counter(words)
        if len(self._row) + len(counts) > len(self._scores):
            self._row = {}
            self._scores = np.empty((max(MEMO_WORDS, len(counts)), len(self.languages)))
        for word in [w for w in counts if w not in self._row]:
            self._scores[len(self._row)] = self.word_scores(word)
            self._row[word] = len(self._row)
        rows = np.fromiter(map(self._row.__getitem__, counts), np.int64, len(counts))
        total = np.fromiter(counts.values(), float, len(counts)) @ self._scores[rows]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows with a NULL are ignored."""
    labelled = docs.filter("text is not null and lang is not null")
    sample = bounded_sample(labelled, "doc_id", TRAINING_ROWS)
    spoken = sample.select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("term")
    )
    words = stage(
        spoken.groupBy("term", "lang").count(), run_folder(docs.sparkSession, "language"), "words"
    )
    marked = F.concat(F.lit("^"), "term", F.lit("$"))
    grams = F.flatten(
        F.array(
            *(
                F.transform(
                    F.sequence(F.lit(1), F.length(marked) - n + 1),
                    lambda i, n=n: F.substring(marked, i, F.lit(n)),
                )
                for n in range(1, 4)
            ),
            F.when(
                F.length(marked) >= 4,
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(marked) - 3, F.lit(1))),
                    lambda i: F.substring(marked, i, F.lit(4)),
                ),
            ).otherwise(F.array().cast("array<string>")),
        )
    )
    pieces = (
        words.select("lang", "count", F.explode(grams).alias("term"))
        .groupBy("term", "lang")
        .agg(F.sum("count").alias("count"))
    )

    def top(counts: DataFrame, most: int) -> list[tuple]:
        order = Window.partitionBy("lang").orderBy(F.desc("count"), "term")
        rows = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
        rows = rows.select("term", "lang", "count").toPandas()
        return list(rows.itertuples(index=False, name=None))

    known = top(words, MODEL_WORDS)
    return LanguageModel(sorted({row[1] for row in known}), known, top(pieces, MODEL_GRAMS))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [
                pa.array([x[0] for x in found], pa.string()),
                pa.array([x[1] for x in found], pa.float64()),
            ],
            names=["lang", "score"],
        )

    found = docs.withColumn("_found", predict.asNondeterministic()("text"))
    return found.withColumns(
        {"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}
    ).drop("_found")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn on two thirds of the documents and predict for all of them."""
    folded = docs.select("doc_id", "text", "lang", in_fold("doc_id", 3, 1).alias("held_out"))
    model = fit_language_model(folded.filter("not held_out"))
    found = predict_language(folded.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
