"""Near-duplicate documents by the shingles they share, found with SetSketch registers.

Each document's set of word shingles is sketched: a register holds the least of
one hash over all shingles, on a scale of powers of ``BASE`` and cut off at both
ends.  Registers of a union are the larger of both, and the more two sets share,
the more registers agree.  So:

* Sets that agree in a whole band of registers share a bucket.  With 32 bands of
  4 registers, sets at a similarity of 0.8 miss each other in all of them once in
  20 million times.
* Within a bucket, the likelihood of the similarity given both sizes and both
  sketches tells which pairs may be similar enough.  They form clusters.
* Within a cluster the full sets meet once, and every link is confirmed on them.

Equal sets are folded first.  A bucket or cluster too large for a task is cut into
parts, and each two parts meet in a task of their own.  Tasks hand on only enough
links to hold each group together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.common import join_copies, read_table, written
from ratelake.llm.near_duplicates import connected_components

SHINGLE_WORDS = 4
#: Sets are linked if they share this percentage of their union.
MIN_PERCENT = 80
#: Estimates this low can't belong to a link: over five standard deviations below 0.8.
LEAST_ESTIMATE = 0.6
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001
#: Scale of the hashes: with it a register of a single shingle is hardly ever cut off at zero.
RATE = 20.0
HASH_SEED = 42
#: Texts are told apart by this many values before they are shuffled, which bounds the table that is broadcast for it.
TEXT_SIEVE = 1 << 20
MEMBERS_PER_TASK = 4_000
SHINGLES_PER_TASK = 4_000_000
_BLOCK = 1 << 12

_FACTORS = np.random.default_rng(HASH_SEED).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; of all its words if it has too few."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    stops = list(accumulate(len(w) + 1 for w in words))
    number = max(1, len(words) - shingle_words + 1)
    shingles = set(map(joined.__getitem__, map(slice, [0, *stops[:number - 1]], [s - 1 for s in stops[-number:]])))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes, at least one."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), _BLOCK):
        np.minimum(least, (hashes[i:i + _BLOCK, None] * _FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-15)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def may_be_similar(sketch: np.ndarray, size: int, sketches: np.ndarray, sizes: np.ndarray, least: float = LEAST_ESTIMATE) -> np.ndarray:
    """Whether the likeliest similarity of a set to each of others is at least ``least``, and their sizes allow a link.

    The likelihood has one peak, so it is enough to see if it still rises at ``least``.
    """
    larger = (sketch > sketches).sum(axis=1)
    smaller = (sketch < sketches).sum(axis=1)
    u = size / (size + sizes)
    v = 1 - u

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that one register is the larger, given the share of the union only its set has, and its slope."""
        rest = 1 - x * (BASE - 1) / BASE
        return -np.log(rest) / np.log(BASE), (BASE - 1) / BASE / rest / np.log(BASE)

    (p, p_slope), (q, q_slope) = chance(np.maximum(u - v * least, 1e-12)), chance(np.maximum(v - u * least, 1e-12))
    slope = (REGISTERS - larger - smaller) * (v * p_slope + u * q_slope) / (1 - p - q) - larger * v * p_slope / p - smaller * u * q_slope / q
    return (slope >= 0) & (100 * np.minimum(size, sizes) >= MIN_PERCENT * np.maximum(size, sizes))


def forest(number: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join what ``linked`` joins, one for each member but the first of a group.

    ``linked(i, others)`` tells which of the others member ``i`` is linked to.
    Members already reached are never compared again.
    """
    left = np.arange(number)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            member = reached.pop()
            hit = linked(member, left)
            found = left[hit]
            yield from ((member, other) for other in found)
            reached.extend(found)
            left = left[~hit]


def _likely(rows: pa.Table) -> Iterator[tuple[int, int]]:
    sketches = np.frombuffer(b"".join(rows.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
    sizes = rows.column("n_shingles").to_numpy()
    return forest(len(sizes), lambda i, others: may_be_similar(sketches[i], sizes[i], sketches[others], sizes[others]))


def _confirmed(rows: pa.Table) -> Iterator[tuple[int, int]]:
    sets = [np.frombuffer(h, "<u8") for h in rows.column("hashes").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    known, place = np.unique(np.concatenate(sets), return_inverse=True)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = np.zeros(len(known), bool)
        own[place[starts[i]:starts[i] + sizes[i]]] = True
        both = np.add.reduceat(own[place], starts, dtype=np.int64)[others]
        return 100 * both >= MIN_PERCENT * (sizes[i] + sizes[others] - both)

    return forest(len(sets), linked)


def links_within(members: DataFrame, group: str, weight: str, limit: int, find: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links ``a, b`` between members (``node`` and other columns) of the same group, as found by ``find``.

    Groups of one are left out.  Groups with more than ``limit`` of ``weight``
    are cut into parts, and a task sees two parts of a group at a time.
    """
    totals = members.groupBy(group).agg(F.count("*").alias("_members"), F.sum(weight).alias("_total")).where("_members > 1")
    parts = F.ceil(F.col("_total") / limit)
    cells = members.join(totals.select(group, parts.alias("_parts")), group).withColumn("_part", F.pmod(F.xxhash64("node"), F.col("_parts"))).withColumn(
        "_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).withColumn(
        "_cell", F.struct(F.col(group).alias("group"), F.least("_part", "_other").alias("first"), F.greatest("_part", "_other").alias("second")))
    cells = cells.withColumn("_cell", F.xxhash64("_cell")).drop(group, "_parts", "_part", "_other").repartition("_cell").sortWithinPartitions("_cell")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            cell, node = rows.column("_cell").to_numpy(), rows.column("node").to_numpy()
            starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1 if cell[0] > 0 else cell[0] + 1)).tolist()
            found = [(node[start + i], node[start + j]) for start, stop in zip(starts, [*starts[1:], len(cell)]) if stop - start > 1
                     for i, j in find(rows.slice(start, stop - start))]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.mapInArrow(search, "a long, b long").distinct()


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no cell reaches over two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("_cell").to_numpy()
        last = int(np.searchsorted(cell, cell[-1]))
        if last or (waiting and waiting[-1].column("_cell")[-1].as_py() != cell[0]):
            if rows := [*waiting, *([batch.slice(0, last)] if last else [])]:
                yield pa.Table.from_batches(rows).combine_chunks()
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _sketched(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        sizes, keys, sketches = [], [], []
        for text in batch.column("text"):
            hashes = shingle_hashes(text.as_py(), shingle_words)
            sizes.append(len(hashes))
            keys.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
            sketches.append(registers(hashes).tobytes() if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "key", "registers"])


def _hashed(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [shingle_hashes(text.as_py(), shingle_words) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("cluster"), batch.column("node"), pa.array(map(len, hashes), pa.int64()), pa.array([h.tobytes() for h in hashes], pa.binary())],
            ["cluster", "node", "n_shingles", "hashes"])


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Give each row of ``docs`` (``doc_id``, ``text``) the size of its shingle set and its ``component_id``.

    That is the smallest id that can be reached over links, its own included;
    null only where no member has an id.  A text without words is linked with
    nothing.  Repeated rows stay.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    prints = written(rows.mapInArrow(
        partial(_sketched, shingle_words=shingle_words), f"doc_id {kind}, text_key long, n_shingles long, key binary, registers binary"), "sketches")

    # One row stands for all documents with the same set: the one with the smallest id.
    found_at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    sets = prints.where("key is not null").groupBy("key").agg(
        F.min(found_at).alias("at"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    sets = written(sets.withColumn("node", F.monotonically_increasing_id()), "sets")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * (2 * BAND_REGISTERS) + 1, F.lit(2 * BAND_REGISTERS))))
    buckets = sets.select("node", F.explode(bands).alias("bucket"))
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    shared = written(buckets.join(shared, "bucket"), "buckets")
    likely = links_within(shared.join(sets.select("node", "n_shingles", "registers"), "node").withColumn("one", F.lit(1)), "bucket", "one", MEMBERS_PER_TASK, _likely)

    clusters = connected_components(likely).withColumnRenamed("root", "cluster")
    wanted = written(clusters.join(sets, "node").select("node", "cluster", F.col("at.doc_id").alias("wanted_id"), F.col("at.text_key").alias("wanted_key")), "clusters")
    # Most texts are in no cluster, and a small table of remainders keeps nearly all of these out of the shuffle.
    sieve = F.broadcast(wanted.select(F.pmod("wanted_key", F.lit(TEXT_SIEVE)).alias("remainder")).distinct())
    sifted = rows.join(sieve, F.pmod("text_key", F.lit(TEXT_SIEVE)) == F.col("remainder"), "left_semi")
    texts = sifted.join(wanted, (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    full = written(texts.select("cluster", "node", "text").mapInArrow(
        partial(_hashed, shingle_words=shingle_words), "cluster long, node long, n_shingles long, hashes binary").dropDuplicates(["node"]), "full-sets")
    roots = connected_components(links_within(full, "cluster", "n_shingles", SHINGLES_PER_TASK, _confirmed).where("a <> b"))

    rooted = sets.join(roots, "node", "left").select("key", "copies", "at", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("at").alias("least"))
    named = written(rooted.join(least, "root").select("key", "copies", F.col("least.doc_id").alias("component_id")), "components")
    joined = join_copies(prints.where("key is not null").select("doc_id", "n_shingles", "key"), named, "key", "copies")
    return joined.select("doc_id", "n_shingles", "component_id").unionByName(
        prints.where("key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by shared shingles, and whether it is the one to keep."""
    return similar_documents(read_table(spark, data_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
