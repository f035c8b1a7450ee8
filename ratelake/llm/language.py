"""Language identification by known words, backing off to character n-grams.

Each word of a text is scored per language.  A word seen in training costs its
negative log frequency there.  An unseen word is scored by the longest character
n-grams of which the model knows any, from ``MAX_GRAM`` characters down to one.
A text belongs to the language with the least mean cost per word.

The model is fitted on a sample of at most about ``DOCUMENTS_PER_LANGUAGE``
labelled documents a language, and keeps the ``FEATURES`` most frequent words
and n-grams of each length, which bounds what is sent to the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ratelake.llm.common import held_out, read_table, written

DOCUMENTS_PER_LANGUAGE = 4_000
FEATURES = 20_000
MAX_GRAM = 5
FOLDS = 5
#: What a language pays for a word or n-gram that it lacks, in the log10 units of the others.
MISSING_COST = 7.0
UNKNOWN = "und"
CACHED_WORDS = 300_000
_LETTERS = re.compile(r"[^\W\d_]+")
_PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


@dataclass
class LanguageModel:
    """``costs`` has a row for each known word and n-gram, and a column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    costs: np.ndarray

    @cached_property
    def scorer(self) -> WordScorer:
        """One for each process, which keeps the words that it has met."""
        return WordScorer(self)


def fit(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE, features: int = FEATURES) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of ``labelled``.

    Without any labelled text the model has no languages.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {k: min(1.0, documents_per_language / n) for k, n in sizes.items()}, seed=1)
    words = written(
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''").groupBy("lang", "word").count(),
        "words")
    grams = words.withColumn("padded", F.concat(F.lit(" "), "word", F.lit(" "))).select("lang", "count", F.explode(F.expr(
        f"flatten(transform(filter(sequence(1, {MAX_GRAM}), n -> n <= length(padded)),"
        " n -> transform(sequence(1, length(padded) - n + 1), i -> substring(padded, i, n))))")).alias("feature"))
    counted = words.select("lang", "word", "count", F.lit(0).alias("length")).toDF("lang", "feature", "count", "length").unionByName(
        grams.groupBy("lang", "feature").agg(F.sum("count").alias("count")).withColumn("length", F.length("feature")))
    kind = Window.partitionBy("lang", "length")
    costs = counted.withColumn("cost", -F.log10(F.col("count") / F.sum("count").over(kind))).withColumn(
        "place", F.row_number().over(kind.orderBy(F.desc("count"), "feature"))).where(F.col("place") <= features)
    rows = costs.select("lang", "feature", (F.col("length") == 0).alias("is_word"), "cost").toPandas()
    languages = sorted(sizes)
    known: dict[bool, dict[str, int]] = {True: {}, False: {}}
    places = [known[w].setdefault(f, len(known[True]) + len(known[False])) for w, f in zip(rows["is_word"], rows["feature"])]
    table = np.full((len(known[True]) + len(known[False]), len(languages)), MISSING_COST, np.float32)
    table[places, [languages.index(x) for x in rows["lang"]]] = rows["cost"]
    return LanguageModel(languages, known[True], known[False], table)


class WordScorer:
    """Scores texts, and keeps a row of ``costs`` for each lower-case word that it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.nothing = len(model.costs)
        self.costs = np.full((self.nothing + 1 + CACHED_WORDS, len(model.languages)), MISSING_COST, np.float32)
        self.costs[:self.nothing] = model.costs
        self._forget()

    def _forget(self) -> None:
        self.places, self.used = dict(self.model.words), self.nothing + 1

    def _meet(self, words: set[str]) -> None:
        """Give each unseen word the mean costs of its longest known n-grams."""
        grams, found, starts = self.model.grams, [], []
        for word in words:
            starts.append(len(found))
            padded = f" {word} "
            for n in range(min(MAX_GRAM, len(padded)), 0, -1):
                if rows := [g for i in range(len(padded) - n + 1) if (g := grams.get(padded[i:i + n])) is not None]:
                    found += rows
                    break
            else:
                found.append(self.nothing)
        end = self.used + len(words)
        self.costs[self.used:end] = np.add.reduceat(self.costs[found], starts, axis=0) / np.diff([*starts, len(found)])[:, None]
        self.places.update(zip(words, range(self.used, end)))
        self.used = end

    def score(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the evidence of an average word."""
        words = _LETTERS.findall((text or "").lower())
        # Fractions and raised digits count as word characters too, but are no letters.
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), CACHED_WORDS // 2):
            part = words[i:i + CACHED_WORDS // 2]
            if self.used + len(part) > len(self.costs):
                self._forget()
            if unseen := set(part).difference(self.places):
                self._meet(unseen)
            total += self.costs[np.fromiter(map(self.places.__getitem__, part), np.int64, len(part))].sum(axis=0, dtype=np.float64)
        cost = total / len(words)
        best = int(cost.argmin())
        return self.model.languages[best], float(1 / (10 ** (cost[best] - cost)).sum())


def predictor(spark: SparkSession, model: LanguageModel):
    """A function of a text column that returns the struct ``lang, score``.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf(_PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sent.value.scorer.score(t) for t in texts], columns=["lang", "score"])

    return predict


def _fitted(docs: DataFrame):
    return predictor(docs.sparkSession, fit(docs.where(~held_out(F.col("doc_id"), FOLDS))))


def identified_documents(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Keep the documents whose language is clear; those without letters, or of mixed language, go."""
    found: Column = _fitted(docs)(F.col("row.text"))
    return docs.select(F.struct("*").alias("row")).withColumn("found", found).where(
        (F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= min_score)).select("row.*")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), _fitted(docs)(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
