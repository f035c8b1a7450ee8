"""Finding licence notices in text with a trained paragraph classifier.

Each line of a document is a paragraph.  A multinomial logistic regression over
sparse word pairs, fitted on the notices below and on all lines of the corpus that
share some pairs with them but hold none, names the licence family.  How sure it
must be is calibrated: no more than ``FALSE_ALARMS`` of the other lines may pass.
A named paragraph counts only if a comparison with the family's notices confirms it.

Everything is built of DataFrame functions and Spark's own estimators.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.common import read_table, written

#: The most that all lines without a licence weigh together, in notices, so that a large corpus doesn't drown these.
LINES_WEIGHT = 2_000.0
FALSE_ALARMS = 0.001
#: Word pairs that a paragraph must share with a notice, and the share of either that they must make up.
LEAST_PAIRS = 3
LEAST_SHARE = 0.6
UNKNOWN = "unknown"

#: Usual notices of public licences, by family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "gpl-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
    ],
}
FAMILIES = [UNKNOWN, *NOTICES]


def word_pairs(text: Column) -> Column:
    """Adjacent words of a text in lower case, each pair joined by a space."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The last word has no partner, and so gives null.
    return F.array_compact(F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda a, b: F.concat(a, F.lit(" "), b)))


def notice_pairs(spark: SparkSession) -> DataFrame:
    """One row per notice: its ``family`` and distinct word ``pairs``."""
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    return spark.createDataFrame(rows, "family string, notice string").select("family", F.array_distinct(word_pairs(F.col("notice"))).alias("pairs"))


def candidate_paragraphs(docs: DataFrame, known: list[str]) -> DataFrame:
    """Lines that share enough pairs with any notice: ``doc_id, text_hash, pairs, n_pairs``.

    ``pairs`` are the known ones; a line with fewer could never be confirmed.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode_outer(F.split("text", "\n")).alias("line"))
    found = lines.select("doc_id", "text_hash", F.array_distinct(word_pairs(F.col("line"))).alias("every"))
    return found.select("doc_id", "text_hash", F.filter("every", lambda p: p.isin(known)).alias("pairs"), F.size("every").alias("n_pairs")).where(
        F.size("pairs") >= LEAST_PAIRS)


def _likeness(pairs: str, n_pairs: str, notice: str) -> Column:
    """The share of the paragraph, or of the notice, that both have in common."""
    shared = F.size(F.array_intersect(pairs, notice))
    return F.when(shared >= LEAST_PAIRS, shared / F.least(F.col(n_pairs), F.size(notice))).otherwise(0.0)


class LicenseClassifier:
    """Names the licence family of paragraphs, or ``unknown``."""

    def __init__(self, vectors: CountVectorizerModel, model: LogisticRegressionModel, cutoff: float):
        self.vectors, self.model, self.cutoff = vectors, model, cutoff

    def probabilities(self, paragraphs: DataFrame) -> DataFrame:
        """Add the likeliest ``family`` and its ``score`` to rows with ``pairs``."""
        odds = vector_to_array("probability")
        result = self.model.transform(self.vectors.transform(paragraphs)).withColumn("odds", odds)
        best = F.array_position("odds", F.array_max("odds")).cast("int")
        return result.select(*paragraphs.columns, F.element_at(F.array(*map(F.lit, FAMILIES)), best).alias("family"), F.array_max("odds").alias("score"))


def fit(notices: DataFrame, others: DataFrame) -> LicenseClassifier:
    """Fit on ``notices`` and on ``others``: the ``pairs`` of all lines without a licence.

    Half of ``others`` calibrates the cutoff.  Parts of notices are learnt too,
    because texts often quote only some of one.
    """
    number = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    parts = notices.select(number.cast("double").alias("label"), F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("pairs") - 4, F.lit(1))), lambda s: F.slice("pairs", s, 5))).alias("pairs"))
    whole = notices.select(number.cast("double").alias("label"), "pairs")
    learnt = F.xxhash64("pairs") % 2 == 0
    nothing = notices.limit(1).select(F.lit(0.0).alias("label"), F.array().cast("array<string>").alias("pairs"))
    weight = F.lit(min(1.0, LINES_WEIGHT / max(others.where(learnt).count(), 1)))
    rows = whole.union(parts).union(nothing).withColumn("weight", F.lit(1.0)).union(
        others.where(learnt).select(F.lit(0.0).alias("label"), "pairs", weight.alias("weight")))
    vectors = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(notices)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60, weightCol="weight").fit(vectors.transform(rows).cache())
    classifier = LicenseClassifier(vectors, model, 0.5)
    alarms = classifier.probabilities(others.where(~learnt).select("pairs")).select(F.when(F.col("family") != UNKNOWN, F.col("score")).otherwise(0.0).alias("score"))
    classifier.cutoff = max(0.5, alarms.select(F.percentile("score", 1 - FALSE_ALARMS)).first()[0] or 0.0)
    return classifier


def scan(docs: DataFrame) -> DataFrame:
    """Confirmed licences of each distinct document that has any.

    Columns: ``doc_id``, ``text_hash``, ``licenses`` (sorted families),
    ``n_notices`` (paragraphs) and ``score`` (of the surest).
    """
    notices = notice_pairs(docs.sparkSession).cache()
    known = sorted({p for row in notices.collect() for p in row["pairs"]})
    found = written(candidate_paragraphs(docs, known), "paragraphs")
    templates = notices.groupBy("family").agg(F.collect_list("pairs").alias("notices"))
    every = F.array(*(F.array(*map(F.lit, row["pairs"])) for row in notices.collect()))
    like = F.array_max(F.transform(every, lambda n: _likeness("pairs", "n_pairs", n)))
    others = written(found.where(like < LEAST_SHARE / 2).select("pairs"), "other-lines")
    classifier = fit(notices, others)
    named = classifier.probabilities(found).where((F.col("family") != UNKNOWN) & (F.col("score") >= classifier.cutoff))
    confirmed = F.exists("notices", lambda n: _likeness("pairs", "n_pairs", n) >= LEAST_SHARE)
    return named.join(F.broadcast(templates), "family").where(confirmed).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("family")).alias("licenses"), F.count("*").alias("n_notices"), F.max("score").alias("score"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document's text names; none for most."""
    docs = read_table(spark, data_dir, "documents")
    found = scan(docs).withColumnRenamed("doc_id", "found_id").withColumnRenamed("text_hash", "found_hash")
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return every.join(found, every["doc_id"].eqNullSafe(found["found_id"]) & (every["text_hash"] == found["found_hash"]), "left").select(
        "doc_id", F.coalesce(F.array_join("licenses", ","), F.lit("")).alias("licenses"), F.coalesce("n_notices", F.lit(0).cast("long")).alias("n_notices"), "score")
