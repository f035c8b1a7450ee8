"""Quality rules whose cutoffs keep the share of good documents they reject under control.

Simple measures of a text (symbols per word, repeated lines, repeated passages)
each reject documents above a cutoff.  Cutoffs come from labelled documents, for
each language apart.  One half of the labels proposes them; on the other half an
exact binomial test must show, at ``CONFIDENCE`` over all tests together, that
the rule rejects no more than its part of ``MAX_FALSE_REJECTION`` of the good
documents.  A rule without such a proof rejects nothing in that language, so
languages with few labels keep everything that passes the fixed rules.

Everything is built of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.common import in_blocks, read_table, union_all, written

WINDOW_WORDS = 5
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
#: Cutoffs tried: these quantiles of the good and of the bad documents.
GOOD_QUANTILES = [0.95, 0.99, 0.999, 1.0]
BAD_QUANTILES = [0.0, 0.01, 0.05, 0.1, 0.25, 0.5]
#: A rule that catches fewer of the bad documents isn't worth its risk.
LEAST_CAUGHT = 0.05
#: What each rule compares with its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "lines": "try_divide(n_dup_lines, n_lines)",
    "passages": "try_divide(n_repeat_words, n_words)",
}
_SPACE = r"[ \t\n\x0B\f\r]+"


def _repeated_words(ranked: Column) -> Column:
    """Words inside windows that occur twice or more, given each window's ``hash`` and ``place`` in order of the hashes."""
    at = lambda i: F.get(ranked, i)["hash"]
    same = F.filter(F.sequence(F.lit(0), F.size(ranked) - 1), lambda i: (at(i) == at(i - 1)) | (at(i) == at(i + 1)))
    starts = F.sort_array(F.transform(same, lambda i: F.get(ranked, i)["place"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + WINDOW_WORDS - F.greatest(s, a["end"])).alias("n"), (s + WINDOW_WORDS).alias("end")), lambda a: a["n"])


def measured(docs: DataFrame) -> DataFrame:
    """Add counts of words, characters, symbols, lines and repetitions to ``docs``.

    A null text has none of them.  Columns that already have the name of a count
    are replaced, and all others stay.
    """
    text = F.coalesce("row.text", F.lit(""))
    split = docs.select(F.struct("*").alias("row")).withColumns({
        "words": F.array_remove(F.split(text, _SPACE), ""),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    hashes = F.when(F.size("words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1), lambda s: F.xxhash64(F.slice("words", s, WINDOW_WORDS))))
    hashed = split.select("*", hashes.alias("hashes"))
    repeats = F.size("hashes") > F.size(F.array_distinct("hashes"))
    ranked = hashed.select("*", F.when(repeats, F.sort_array(F.transform(
        "hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))).alias("ranked"))
    counts = {
        "n_symbols": F.col("n_symbols"),
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(_repeated_words(F.col("ranked")), F.lit(0)).cast("long"),
    }
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in counts]
    return ranked.select("row", F.struct(*(count.alias(name) for name, count in counts.items())).alias("counts")).select(*kept, "counts.*")


def binomial_tail(k: Column, n: Column, p: float | Column) -> Column:
    """The chance of ``k`` or fewer hits in ``n`` trials of probability ``p``."""
    p = F.lit(p)
    step = lambda a, i: F.struct((a["log"] + F.log((n - i) / (i + 1)) + F.log(p / (1 - p))).alias("log"), (a["sum"] + F.exp(a["log"])).alias("sum"))
    return F.aggregate(F.sequence(F.lit(0), k.cast("int")), F.struct((n * F.log(1 - p)).alias("log"), F.lit(0.0).alias("sum")), step, lambda a: a["sum"])


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE) -> DataFrame:
    """Cutoffs ``stratum, rule, cutoff`` that hold the promised risk.

    ``labelled`` has ``stratum``, ``good``, ``proposes`` (which half a row is in)
    and a column for each rule.  Of the proven cutoffs that catch nearly as many
    bad documents as the best one, the mildest is taken.
    """
    values = labelled.select("stratum", "good", "proposes", F.explode(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.coalesce(r, F.lit(0.0)).alias("value")) for r in RULES))).alias("v")).select("stratum", "good", "proposes", "v.*")
    quantiles = lambda good, at: F.percentile_approx(F.when(F.col("good") == good, F.col("value")), at, 10_000)
    tried = written(values.where("proposes").groupBy("stratum", "rule").agg(
        F.array_distinct(F.concat(F.coalesce(quantiles(True, GOOD_QUANTILES), F.array().cast("array<double>")),
                                  F.coalesce(quantiles(False, BAD_QUANTILES), F.array().cast("array<double>")))).alias("cutoffs")), "cutoffs")
    over = F.col("value") > F.col("cutoff")
    counted = union_all([
        values.where("not proposes").join(t, ["stratum", "rule"]).select("stratum", "rule", "good", "value", F.explode("cutoffs").alias("cutoff"))
        .groupBy("stratum", "rule", "cutoff").agg(
            F.count_if(F.col("good")).alias("n_good"), F.count_if(F.col("good") & over).alias("lost"),
            F.count_if(~F.col("good")).alias("n_bad"), F.count_if(~F.col("good") & over).alias("caught"))
        for t in in_blocks(tried, "stratum", 10_000)])
    counted = written(counted, "risks")
    tests, risk = max(1, counted.count()), max_false_rejection / len(RULES)
    proven = counted.where((F.col("n_good") > 0) & (F.col("lost") <= risk * F.col("n_good"))).where(
        binomial_tail(F.col("lost"), F.col("n_good"), risk) <= (1 - confidence) / tests).where(F.col("caught") >= LEAST_CAUGHT * F.col("n_bad")).where("caught > 0")
    best = proven.groupBy("stratum", "rule").agg(F.max("caught").alias("most"))
    return proven.join(best, ["stratum", "rule"]).where("caught >= 0.95 * most").groupBy("stratum", "rule").agg(F.max("cutoff").alias("cutoff"))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure ``docs`` and say which are ``kept``.

    A document fails outright with fewer than ten words, or with more than a
    fifth of its words in repeated passages; the proven rules reject others.
    """
    measures = written(measured(docs.select("doc_id", "lang", "text")).drop("text"), "measures").withColumns(
        {"stratum": F.coalesce(F.col("lang").cast("string"), F.lit("")),
         "base_failed": F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")} | {rule: F.expr(value) for rule, value in RULES.items()})
    # A document is evidence once, however often it is labelled, and good if any label says so.
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).withColumn(
        "proposes", F.crc32(F.col("doc_id").cast("string")) % 2 == 0)
    cutoffs = certified_cutoffs(measures.where("not base_failed").join(known, "doc_id"))
    rejected = F.lit(False)
    for row in cutoffs.collect():  # a few for each language
        rejected = rejected | ((F.col("stratum") == row["stratum"]) & (F.coalesce(row["rule"], F.lit(0.0)) > row["cutoff"]))
    return measures.withColumn("kept", ~F.col("base_failed") & ~rejected)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    return judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
