"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle hashing.

Two fingerprints at distance ``2r`` or less have some value within ``r`` bits of
both.  So every distinct fingerprint emits all values within ``r`` bits of
itself, and fingerprints that meet at a value are linked.  All members of such a
bucket lie within ``2r`` bits of each other, so linking each to the smallest
loses no group, and a bucket never needs all of its pairs.  Copies share a
fingerprint and are folded before anything is emitted.
"""

from __future__ import annotations

from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ratelake.llm.common import read_table, written

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 if it has no words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *stops[:-1]]
    number = max(1, len(words) - shingle_words + 1)
    shingles = map(joined.__getitem__, map(slice, starts[:number], [s - 1 for s in stops[-number:]]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, number)
    ones = sum(np.unpackbits(hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, number, _BLOCK))
    return int(np.packbits(2 * ones > number, bitorder="little").view(np.int64)[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([simhash(t) for t in texts], dtype="int64")


def _ball(value: Column, radius: int) -> Column:
    """All 64-bit values within ``radius`` bits of ``value``."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.array(*map(F.lit, signed)), lambda m: m.bitwiseXOR(value))


def links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values at ``max_distance`` or less.

    Only enough links are kept to hold each group together.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: each side covers half of it")
    met = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(_ball(F.col("fingerprint"), max_distance // 2)).alias("at"))
    return (
        met.withColumn("a", F.min("b").over(Window.partitionBy("at")))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b").distinct()
    )


def _shuffled(node: str, turn: int) -> Column:
    """A node that compares by an order of its own in each turn."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("order"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node of ``edges`` (``a``, ``b``), as ``node, root``.

    In each round every node joins the neighbour that comes first in an order
    drawn anew, and the links are redrawn between the nodes that are left.  The
    number of nodes falls by a constant factor a round on average, whatever the
    shape of the graph.  All state stays in tables.
    """
    edges = written(edges.select("a", "b").where("a <> b"), "links")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    roots = nodes.withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(_shuffled("b", turn)).alias("m")).select(
            F.col("a").alias("was"), F.least("m", _shuffled("a", turn))["node"].alias("now"))
        first = written(first, "joined")
        roots = written(
            roots.join(first, roots["root"] == first["was"], "left").select("node", F.coalesce("now", "root").alias("root")), "roots")
        left = edges.join(first, edges["a"] == first["was"]).select(F.col("now").alias("a"), "b")
        edges = written(
            left.join(first, left["b"] == first["was"]).select(F.least("a", "now").alias("a"), F.greatest("a", "now").alias("b"))
            .where("a <> b").distinct(), "links")
        turn += 1
    return roots


def components(docs: DataFrame, id_column: str = "doc_id", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Give each row of ``docs`` (an id and a ``fingerprint``) its ``component_id``.

    That is the smallest id that can be reached over links, its own included;
    null only where no member has an id.  Repeated rows stay.
    """
    least = docs.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    least = written(least, "fingerprints")
    roots = connected_components(links(least, max_distance))
    rooted = least.join(roots, least["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least")
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(ids, "root").select("fingerprint", "component_id")
    return docs.join(named, "fingerprint", "left")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate group: of its smallest id, then the least row hash.

    All columns stay, whatever their names.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    keyed = whole.withColumn("key", F.xxhash64("row"))
    prints = written(keyed.select("id", "key", fingerprint("row.text").alias("fingerprint")), "prints")
    grouped = components(prints.select(F.struct(F.col("id").isNull().alias("no_id"), "id", "key").alias("doc"), "fingerprint"), "doc")
    kept = grouped.select("component_id.*").distinct().select(F.col("id").alias("kept_id"), F.col("key").alias("kept_key"))
    once = keyed.withColumn("copy", F.row_number().over(Window.partitionBy("id", "key").orderBy("key"))).where("copy = 1")
    return once.join(kept, once["id"].eqNullSafe(kept["kept_id"]) & (once["key"] == kept["kept_key"]), "left_semi").select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    prints = written(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "prints")
    return components(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
