"""Finding benchmark text in a corpus with a positional inverted index.

Every benchmark item is read as phrases of ten consecutive words.  Each phrase
is looked up by its rarest word: the index holds a posting for every place where
such a word stands in the corpus, with the words around it.  A phrase shifts the
posting by the offset of its rarest word and compares the other words there, so
the long lists of common words never have to be stored or moved.

Changed copies are found by runs of words.  A phrase that may have two changes is
cut into three runs, one of which every such copy keeps whole.  Runs are far rarer
than words, so few places are left where the words are compared one by one.

Everything is built of DataFrame functions.  The terms and phrases are broadcast
in blocks of a fixed size; the corpus itself is only shuffled as the few places
that match.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.common import in_blocks, read_table, union_all, written

PHRASE_WORDS = 10
TERMS_PER_BROADCAST = 200_000
RUN_WORDS = 3
#: The share of a phrase's words that a changed copy must have.
LEAST_SHARE = 0.8
#: Everything in ASCII but digits and letters; all other characters belong to words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def item_phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """The distinct phrases of each item, as ``item_id, phrase``.

    An item of fewer words is one phrase; one without words, or null, has none.
    """
    worded = items.select("item_id", _words(_lower_ascii(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - phrase_words + 1, F.lit(1)))
    return worded.select(
        "item_id", F.explode(F.transform(starts, lambda s: F.array_join(F.slice("words", s, phrase_words), " "))).alias("phrase")
    ).distinct()


def _tokens(docs: DataFrame, *columns: Column) -> DataFrame:
    """One row per word of ``docs``: its ``position``, ``word`` and index ``term``."""
    words = docs.withColumn("words", _words(F.col("text")))
    # The outer form keeps Spark from testing the size of the array first, which would split the text twice.
    return words.select(*columns, "words", F.posexplode_outer("words").alias("position", "word")).withColumn("term", F.lower("word"))


def with_rarest_term(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """Give each distinct ``phrase`` its rarest ``term`` in the corpus and the term's ``offset``.

    Phrases with a word that the corpus lacks are left out: they occur nowhere.
    """
    distinct = phrases.select("phrase").distinct()
    terms = distinct.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "word")).withColumn("term", F.lower("word"))
    wanted = in_blocks(terms.select("term").distinct(), "term", TERMS_PER_BROADCAST)
    counts = written(union_all([_tokens(docs).select("term").join(w, "term").groupBy("term").count() for w in wanted]), "terms")
    return (
        terms.join(counts, "term", "left").groupBy("phrase")
        .agg(F.count("*").alias("n_words"), F.count("count").alias("n_known"), F.min(F.when(F.col("count").isNotNull(), F.struct("count", "term", "offset"))).alias("rarest"))
        .where("n_known = n_words").select("phrase", "n_words", "rarest.term", "rarest.offset")
    )


def build_index(docs: DataFrame, terms: DataFrame, reach: int = PHRASE_WORDS - 1) -> DataFrame:
    """Postings ``doc_id, text_hash, term, position, around, at`` of ``terms`` in ``docs``.

    ``around`` holds the words up to ``reach`` places away, and the term stands
    at place ``at`` of it.
    """
    around = F.slice("words", F.greatest(F.col("position") - reach, F.lit(0)) + 1, F.least("position", F.lit(reach)) + 1 + reach)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return written(union_all([
        _tokens(keyed, "doc_id", "text_hash").join(t, "term")
        .select("doc_id", "text_hash", "term", "position", around.alias("around"), F.least("position", F.lit(reach)).alias("at"))
        for t in in_blocks(terms.select("term").distinct(), "term", TERMS_PER_BROADCAST)
    ]), "postings")


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact occurrences: ``doc_id, text_hash, phrase, start, stop`` in word positions."""
    first = F.col("at") - F.col("offset")
    there = _lower_ascii(F.array_join(F.slice("around", F.greatest(first, F.lit(0)) + 1, F.col("n_words").cast("int")), " "))
    start = F.col("position") - F.col("offset")
    return union_all([
        index.join(p, "term").where((first >= 0) & (there == F.col("phrase")))
        .select("doc_id", "text_hash", "phrase", start.alias("start"), (start + F.col("n_words")).alias("stop"))
        for p in in_blocks(phrases, "phrase", TERMS_PER_BROADCAST)
    ])


def find_nearby(index: DataFrame, phrases: DataFrame, min_share: float = LEAST_SHARE) -> DataFrame:
    """Places where most words of a phrase stand near its rarest one, in any order.

    Returns ``doc_id, text_hash, phrase, position, share``, the last being the share
    of the phrase's distinct words that the posting holds.
    """
    wanted = F.array_distinct(F.split("phrase", " "))
    share = F.size(F.array_intersect(wanted, F.split(_lower_ascii(F.array_join("around", " ")), " "))) / F.size(wanted)
    return union_all([
        index.join(p, "term").withColumn("share", share).where(F.col("share") >= min_share)
        .select("doc_id", "text_hash", "phrase", "position", "share")
        for p in in_blocks(phrases, "phrase", TERMS_PER_BROADCAST)
    ])


def _run_key(word_at: Callable[[int], Column], length: int) -> Column:
    return F.xxhash64(*[F.lower(word_at(i)) for i in range(length)])


def phrase_runs(phrases: DataFrame) -> DataFrame:
    """The runs by which changed copies of each ``phrase`` are found: ``phrase, wanted, changes, length, offset, key``.

    There is one run more than the ``changes`` that the phrase may have.  Phrases
    too short for any change have no runs.
    """
    n = F.size("wanted")
    cut = (
        phrases.select("phrase").distinct().withColumn("wanted", F.split("phrase", " "))
        .withColumn("changes", F.floor(n * (1 - LEAST_SHARE) + 1e-9).cast("int")).where("changes > 0")
        .withColumn("part", F.floor(n / (F.col("changes") + 1)).cast("int")).withColumn("length", F.least("part", F.lit(RUN_WORDS)))
        .withColumn("offset", F.explode(F.transform(F.sequence(F.lit(0), F.col("changes")), lambda i: i * F.col("part")))).drop("part")
    )
    word_at = lambda i: F.get("wanted", F.col("offset") + i)
    return cut.withColumn("key", F.when(F.col("length") == RUN_WORDS, _run_key(word_at, RUN_WORDS)).otherwise(_run_key(word_at, RUN_WORDS - 1)))


def _is_changed_copy() -> Column:
    """Whether words around a run are its phrase with at most ``changes`` words changed, added or left out."""
    n, changes, first = F.size("wanted"), F.col("changes"), F.col("at") - F.col("offset")
    begin = F.greatest(first - changes, F.lit(0))
    around = F.slice(F.split("around", " "), begin + 1, first + n + changes - begin)
    # Each word becomes the character of its place in the phrase, and others a space.
    spelt = lambda words: F.array_join(F.transform(words, lambda w: F.char(F.array_position("wanted", w) + 32)), "")
    shifts = F.sequence(-changes, changes)
    stretch = lambda there, start, more: F.substring(there, F.greatest(start, F.lit(0)) - begin + 1, n + more + F.least(start, F.lit(0)))
    alike = lambda there, whole: (F.length(F.replace(there, F.lit(" "), F.lit(""))) >= n - changes) & F.exists(
        shifts, lambda d: F.exists(shifts, lambda more: F.levenshtein(stretch(there, first + d, more), whole) <= changes))
    return F.exists(F.array(F.struct(spelt(around).alias("there"), spelt(F.col("wanted")).alias("whole"))), lambda s: alike(s["there"], s["whole"]))


def find_changed(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Documents with a copy of a phrase in which at most a fifth of the words are changed, added or left out.

    Returns ``doc_id, text_hash, phrase``, once for each run that led to a copy.
    """
    runs = written(phrase_runs(phrases), "runs")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    word_at = lambda i: F.get("words", F.col("position") + i)
    found = [keyed.select("doc_id", "text_hash", F.lit("").alias("phrase")).limit(0)]
    for length, reach in runs.groupBy("length").agg(F.max(F.size("wanted") + F.col("changes"))).collect():
        of_length = runs.where(F.col("length") == length)
        before = F.least("position", F.lit(reach))
        around = _lower_ascii(F.array_join(F.slice("words", F.col("position") - before + 1, before + reach), " "))
        tokens = _tokens(keyed, "doc_id", "text_hash").withColumn("key", _run_key(word_at, length))
        # Written first, so that whole texts aren't carried along to the comparison.
        postings = written(union_all([
            tokens.join(k, "key").select("doc_id", "text_hash", "key", around.alias("around"), before.alias("at"))
            for k in in_blocks(of_length.select("key").distinct(), "key", TERMS_PER_BROADCAST)]), "run-postings")
        found += [postings.join(r, "key").where(_is_changed_copy()).select("doc_id", "text_hash", "phrase")
                  for r in in_blocks(of_length, "phrase", TERMS_PER_BROADCAST)]
    return union_all(found)


def contamination(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """One row per distinct document that holds a phrase of an item, or a changed copy of one.

    Columns: ``doc_id``, ``text_hash``, ``n_hit`` (words inside any exact
    occurrence), ``items`` (sorted ids as text; items without an id are not
    named) and ``near_items`` (the same for phrases with few changes, exact
    ones included).
    """
    by_item = written(item_phrases(items, phrase_words), "phrases")
    phrases = written(with_rarest_term(by_item, docs), "rarest")
    index = build_index(docs, phrases, phrase_words - 1)
    span = F.struct(F.col("start").cast("long").alias("start"), F.col("stop").cast("long").alias("stop"))
    exact = find_phrases(index, phrases).select("doc_id", "text_hash", "phrase", span.alias("span"))
    near = find_changed(docs, by_item).select("doc_id", "text_hash", "phrase", F.lit(None).cast("struct<start: bigint, stop: bigint>").alias("span"))
    covered = F.aggregate(
        F.sort_array("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["stop"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], s["stop"]).alias("end")),
        lambda a: a["n"])
    item = F.col("item_id").cast("string")
    return (
        exact.unionByName(near).join(by_item, "phrase").groupBy("doc_id", "text_hash")
        .agg(F.collect_set("span").alias("spans"), F.collect_set(F.when(F.col("span").isNotNull(), item)).alias("items"), F.collect_set(item).alias("near_items"))
        .select("doc_id", "text_hash", covered.alias("n_hit"), F.sort_array("items").alias("items"), F.sort_array("near_items").alias("near_items"))
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents that hold benchmark text, also with few changes; all columns of the others stay."""
    found = contamination(docs.select("doc_id", "text"), items).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    whole = docs.select(F.struct("*").alias("row"))
    same = whole["row.doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(whole["row.text"]) == found["found_hash"])
    return whole.join(found, same, "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents")
    found = contamination(docs, read_table(spark, data_dir, "benchmark")).withColumnRenamed("doc_id", "found_id").withColumnRenamed("text_hash", "found_hash")
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.size(_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return every.join(found, every["doc_id"].eqNullSafe(found["found_id"]) & (every["text_hash"] == found["found_hash"]), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"), F.col("found_hash").isNotNull().alias("near_contaminated"))
