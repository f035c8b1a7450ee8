"""How the sources of each language differ in the words they use.

Every term's count in a (language, source) group is a level, and a term's price
in a group depends on its level alone.  So two groups are compared through the
joint table of their levels: how many terms have level ``a`` in one and ``b`` in
the other.  All joint tables come from one matrix product: of the indicator
columns for (group, level), one row per term, with their own transpose.  It is
taken in blocks of terms, whose priced tables add up exactly.

Terms that a group lacks (level 0) need no column.  With ``f(a, b)`` the price of
a term at levels ``a`` and ``b``, the sum over all terms is that of ``f(0, 0)``,
plus ``f(a, 0) - f(0, 0)`` over the first group's terms, plus ``f(0, b) - f(0, 0)``
over the second's, plus ``f(a, b) - f(a, 0) - f(0, b) + f(0, 0)`` over shared ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.common import read_table, union_all, written

MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: The price of a term that makes up a whole group.
UNIT = 1_000_000_000
#: Columns of a block of the level matrix, unless a single term has more.
BLOCK_COLUMNS = 600
#: Groups whose totals are sent to the tasks at a time.
GROUPS_PER_PASS = 500

#: Turns capitals A-Z into small letters and every other character below 128 that is no letter into a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Terms of ``text`` by ``lang`` and ``source``: how often they occur and in how many rows."""
    text = batch.column(0)
    validity, offsets, letters = text.buffers()
    spaced = pa.StringArray.from_buffers(len(text), offsets, pa.py_buffer(letters.to_pybytes().translate(_LETTERS)) if letters else None, offset=text.offset)
    words = pc.split_pattern(spaced, " ")
    terms = words.flatten().dictionary_encode()
    lang, source = (c.dictionary_encode() for c in batch.columns[1:])
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    size = max(1, len(terms.dictionary))
    found, uses = np.unique(pc.list_parent_indices(words).to_numpy() * size + terms.indices.to_numpy(), return_counts=True)
    row, term = np.divmod(found, size)
    place, keys = pd.factorize(group[row] * size + term)
    group, term = np.divmod(keys, size)
    columns = [lang.dictionary.take(pa.array(group // max(1, len(source.dictionary)))), source.dictionary.take(pa.array(group % max(1, len(source.dictionary)))),
               terms.dictionary.take(pa.array(term)), pa.array(np.bincount(place, uses, len(keys)).astype(np.int64)),
               pa.array(np.bincount(place, minlength=len(keys)))]
    counted = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
    return counted.filter(pc.not_equal(counted.column(2), ""))


def _starts(*columns: pa.Array) -> np.ndarray:
    """True where a row of sorted columns differs from the row before it."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
    return new


def _frequent(rows: pa.Table, min_documents: int) -> pa.RecordBatch:
    """Fold rows sorted by term, language and source into one row for each frequent term of a language."""
    term, lang, source, n, documents = (c.combine_chunks() for c in rows.columns)
    first = np.flatnonzero(_starts(term, lang))
    frequent = np.add.reduceat(documents.to_numpy(), first) >= min_documents
    kept = np.repeat(frequent, np.diff(first, append=len(term)))
    if not kept.any():
        return pa.RecordBatch.from_pylist([], _TERMS)
    term, lang, source, n = (c.filter(pa.array(kept)) for c in (term, lang, source, n))
    by_term = _starts(term, lang)
    by_source = np.flatnonzero(by_term | _starts(source))
    uses = np.add.reduceat(n.to_numpy(), by_source)
    stops = np.append(np.flatnonzero(by_term[by_source]), len(by_source))
    counts = pa.StructArray.from_arrays([source.take(pa.array(by_source)), pa.array(uses)], fields=list(_TERMS.field("counts").type.value_type))
    by_term = pa.array(np.flatnonzero(by_term))
    return pa.RecordBatch.from_arrays(
        [lang.take(by_term), term.take(by_term), pa.array(np.add.reduceat(uses, stops[:-1])),
         pa.ListArray.from_arrays(pa.array(stops, pa.int32()), counts)], schema=_TERMS)


_TERMS = pa.schema([("lang", pa.string()), ("term", pa.string()), ("n", pa.int64()),
                    ("counts", pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64())])))])


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms that at least ``min_documents`` documents of a language have: ``lang, term, n, counts``.

    ``counts`` has an entry ``source, n`` for each source with the term, so a
    row is bounded by the number of sources.  Rows of a language lie together,
    common terms first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_counted, batches)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            last = int(np.flatnonzero(_starts(rows.column(0).combine_chunks(), rows.column(1).combine_chunks()))[-1])
            if last:
                yield _frequent(rows.slice(0, last), min_documents)
            rest = rows.slice(last)
        if rest:
            yield _frequent(rest, min_documents)

    partial = _named(docs).mapInArrow(count, "lang string, source string, term string, n long, documents long")
    by_term = partial.select("term", "lang", "source", "n", "documents").repartition("lang", "term").sortWithinPartitions("term", "lang", "source")
    return by_term.mapInArrow(fold, "lang string, term string, n long, counts array<struct<source: string, n: long>>").sortWithinPartitions("lang", F.desc("n"))


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))


def _price(count: Column, total: Column) -> Column:
    """One more than the whole part of ``UNIT * (count + 1) / total``; decimals take over where 64 bits end."""
    wide = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)"), total.cast("decimal(19,0)"))
    return F.lit(1) + F.when(count < (1 << 63) // UNIT - 1, F.call_function("div", UNIT * (count + 1), total)).otherwise(wide)


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def group_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Each group with its smoothed total, and the price of a term that it lacks: ``lang, source, total, absent``."""
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    used = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("used"))
    groups = _named(docs).select("lang", "source").distinct()
    return groups.join(used, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("used", F.lit(0)).alias("used")
    ).withColumn("total", F.greatest(F.col("used") + F.col("terms"), F.lit(1))).withColumn("absent", _price(F.lit(0), F.col("total")))


def _divergences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def priced_products(term: np.ndarray, group: np.ndarray, price: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """What terms add to the divergence of each pair of groups, over the case that no group has them.

    ``term, group`` and ``price`` have an entry per term and group that has it,
    by term; ``absent`` is each group's price of a term that it lacks.
    """
    levels, column = np.unique(group << 32 | price, return_inverse=True)
    if len(levels) > BLOCK_COLUMNS and term[0] != term[-1]:
        half = np.searchsorted(term, term[len(term) // 2])
        half = half or np.searchsorted(term, term[0], side="right")
        return sum(priced_products(term[part], group[part], price[part], absent) for part in (slice(half), slice(half, None)))
    indicators = np.zeros((term[-1] - term[0] + 1, len(levels)), np.float32)
    indicators[term - term[0], column] = 1
    joint = indicators.T @ indicators
    group, price = levels >> 32, levels & 0xFFFFFFFF
    sums = np.zeros((len(absent), len(absent)), np.int64)
    own, terms = absent[group], joint.diagonal().astype(np.int64)[:, None]
    neither = _divergences(own[:, None], absent), _divergences(absent, own[:, None])
    np.add.at(sums, group, terms * (_divergences(price[:, None], absent) - neither[0]))
    np.add.at(sums.T, group, terms * (_divergences(absent, price[:, None]) - neither[1]))
    a, b = np.nonzero(joint)
    p, q, p_absent, q_absent = price[a], price[b], own[a], own[b]
    shared = _divergences(p, q) - _divergences(p, q_absent) - _divergences(p_absent, q) + _divergences(p_absent, q_absent)
    np.add.at(sums, (group[a], group[b]), joint[a, b].astype(np.int64) * shared)
    return sums


def used_terms(terms: DataFrame, groups: list[Row], within: bool) -> DataFrame:
    """What the ``terms`` add to the divergence of each pair of ``groups``: ``lang, source, item, value``.

    Pairs are formed within a ``part`` of the groups, or else between two parts.
    """
    by_lang = {lang: sorted((g for g in groups if g["lang"] == lang), key=lambda g: g["source"]) for lang in {g["lang"] for g in groups}}

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(own), len(own)), np.int64) for lang, own in by_lang.items()}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                if lang not in by_lang:
                    continue
                names, total, absent = (list(c) for c in zip(*((g["source"], g["total"], g["absent"]) for g in by_lang[lang])))
                counts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                entries = counts.flatten()
                group = pc.index_in(entries.field("source"), value_set=pa.array(names, pa.string()))
                known = pc.is_valid(group).to_numpy(zero_copy_only=False)
                if known.any():
                    term, n = (c.to_numpy()[known] for c in (pc.list_parent_indices(counts), entries.field("n")))
                    group = group.drop_null().to_numpy().astype(np.int64)
                    sums[lang] += priced_products(term, group, _prices(n, np.array(total)[group]), np.array(absent))
        for lang, own in by_lang.items():
            part, names = np.array([g["part"] for g in own]), pa.array([g["source"] for g in own], pa.string())
            wanted = ((part[:, None] == part) == within) & ~np.eye(len(own), dtype=bool)
            a, b = np.nonzero(wanted & (sums[lang] != 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(sums[lang][a, b])],
                ["lang", "source", "item", "value"])

    return terms.select("lang", "counts").mapInArrow(multiply, "lang string, source string, item string, value long")


def _prices(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``_price`` for arrays; counts too large for 64 bits are worked out as Python's integers."""
    if n.max() >= (1 << 63) // UNIT - 1:
        n, total = n.astype(object), total.astype(object)
    return (1 + UNIT * (n + 1) // total).astype(np.int64)


def group_divergences(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """Divergence of every group from each other group of its language: ``lang, source, item, value``.

    The result has a row for each such pair.
    """
    numbered = totals.withColumn("part", F.pmod(F.xxhash64("source"), F.lit(-(-totals.count() // GROUPS_PER_PASS) or 1)))
    parts = sorted(r["part"] for r in numbered.select("part").distinct().collect())
    added = [used_terms(terms, numbered.where(F.col("part").isin(first, second)).collect(), first == second)
             for i, first in enumerate(parts) for second in parts[i:]]
    others = totals.select(F.col("lang").alias("of"), F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    unused = totals.join(others, (F.col("lang") == F.col("of")) & (F.col("source") != F.col("item"))).select(
        "lang", "source", "item", (F.col("terms") * _divergence(F.col("absent"), F.col("other_absent"))).alias("value"))
    return union_all([unused, *added]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """Terms that a group uses more than its language does, with their divergence: ``lang, source, item, value``."""
    whole = totals.groupBy("lang").agg(F.greatest(F.sum("used") + F.first("terms"), F.lit(1)).alias("lang_total"))
    listed = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("counts").alias("c")).select("lang", "term", "lang_n", "c.*")
    priced = listed.join(totals.select("lang", "source", "total"), ["lang", "source"]).join(whole, "lang").select(
        "lang", "source", F.col("term").alias("item"), _price(F.col("n"), F.col("total")).alias("p"), _price(F.col("lang_n"), F.col("lang_total")).alias("q"))
    return priced.where("p > q").select("lang", "source", "item", _divergence(F.col("p"), F.col("q")).alias("value"))


def divergence_audit(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks all other sources of the language by their divergence
    from the source; part ``term`` ranks the ``top_terms`` terms that set the
    source apart from its language.  Nulls in ``text``, ``lang`` and ``source``
    are read as empty; repeated rows count as documents of their own; a group
    without terms is compared like any other.  No documents give no rows.
    """
    terms = written(term_counts(docs), "terms")
    totals = written(group_totals(docs, terms), "groups")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(group_divergences(terms, totals), "pair").unionByName(ranked(typical_terms(terms, totals), "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ, language by language."""
    return divergence_audit(read_table(spark, data_dir, "documents"))
