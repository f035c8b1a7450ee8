"""Scoring text with a bigram language model that is counted over the whole corpus.

The model grows with the corpus, so no process ever holds all of it.  Words and
word pairs are dealt over shards by hash.  A shard keeps its part as a trie in
compact levels: sorted contexts, Elias-Fano coded pointers to their successors,
and for each successor its probability in 16 bits.  A pair is found by a search
among the successors of its context alone.

Texts are read in blocks of some thousand documents.  A block sends each distinct
word and pair once to the shard that owns it, with its count, and gets back what
the corpus knows about it.  That makes the traffic independent of how often a word
is repeated in a block, and lets the same exchange serve counting and scoring.
Contexts that are followed by very many words are spread over several shards.

A token's probability is the pair's share smoothed with the word's own:
``(pair count + PRIOR * word probability) / (context count + PRIOR)``.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.common import held_out, read_table, written

FOLDS = 10
PRIOR = 1000.0
ADDED = 0.1
TOKENS_PER_SHARD = 1_000_000
#: A context's successors are spread over one more shard for each so many occurrences.
SPREAD = 500_000
#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 8_000_000
#: Words have no spaces, so these can't be the hash input of a word.
END, START = (np.uint64(xxhash.xxh64_intdigest(x)) for x in (b" end", b" start"))
#: 16-bit codes hold the negative log10 of a probability in steps of 1 / 4096.
_STEPS, _ABSENT = 4096, 65535
_PAIR_BITS = np.uint64((1 << 40) - 1)


class EliasFano:
    """A monotone sequence of integers in about two bits and the low bits of each."""

    def __init__(self, values: np.ndarray, universe: int):
        self.length = len(values)
        self.low_bits = min(32, max(0, (universe // max(1, self.length)).bit_length() - 1))
        self.low = (values & ((1 << self.low_bits) - 1)).astype("<u4" if self.low_bits > 16 else "<u2" if self.low_bits > 8 else "u1")
        ones = (values >> self.low_bits) + np.arange(self.length)
        bits = np.zeros(int(ones[-1]) + 1 if self.length else 0, np.uint8)
        bits[ones] = 1
        self.high = np.packbits(bits)

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.length)
        return (high << self.low_bits) | self.low


def _mapped(array: np.ndarray) -> np.ndarray:
    """The array as a memory-mapped file, which goes when it is no longer used."""
    if not len(array):
        return array
    with tempfile.TemporaryFile() as file:
        file.write(array.tobytes())
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class PairTrie:
    """Smoothed shares of successors by context."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, codes: np.ndarray):
        """All three have one entry per pair, sorted by context and then successor."""
        first = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]]) if len(contexts) else np.zeros(0, np.int64)
        self.contexts = _mapped(contexts[first])
        self.pointers = EliasFano(np.r_[first, len(contexts)].astype(np.int64), len(contexts) + 1)
        self.low, self.high = _mapped(successors.astype("<u4")), _mapped((successors >> np.uint64(32)).astype("u1"))
        self.codes = _mapped(codes)

    def find(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The code of each pair, or ``_ABSENT``."""
        result = np.full(len(contexts), _ABSENT, "<u2")
        if not len(self.contexts):
            return result
        pointers = self.pointers.values()
        context = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        asked = np.flatnonzero(self.contexts[context] == contexts)
        left, stop = pointers[context[asked]], pointers[context[asked] + 1]
        right, wanted = stop.copy(), successors[asked]
        while len(going := np.flatnonzero(left < right)):
            middle = (left[going] + right[going]) >> 1
            less = self._successor(middle) < wanted[going]
            left[going[less]] = middle[less] + 1
            right[going[~less]] = middle[~less]
        hit = np.flatnonzero(left < stop)
        hit = hit[self._successor(left[hit]) == wanted[hit]]
        result[asked[hit]] = self.codes[left[hit]]
        return result

    def _successor(self, places: np.ndarray) -> np.ndarray:
        return (self.high[places].astype(np.uint64) << np.uint64(32)) | self.low[places]


def _slices(batches: Iterator[pa.RecordBatch], column: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches into single rows, or into blocks by the length of a text column."""
    for batch in batches:
        sizes = np.ones(batch.num_rows) if column is None else pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and (column is None or held + size > BLOCK_BYTES):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if batch.num_rows:
            yield batch.slice(start)


def _packed(ids: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def tokenized(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the words' numbers in order, and the tokens per text.

    Words are lower-cased in ASCII; every text ends with the end token.  The
    first two hashes are those of the end and the start.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, parents = parts.flatten(), pc.list_parent_indices(parts)
    filled = pc.not_equal(flat, "")
    flat, parents = flat.filter(filled).dictionary_encode(), parents.filter(filled).to_numpy()
    own = np.fromiter((xxhash.xxh64_intdigest(w) for w in flat.dictionary.to_pylist()), np.uint64, len(flat.dictionary))
    sizes = np.bincount(parents, minlength=len(texts)).astype(np.int64) + 1
    ids = np.zeros(sizes.sum(), np.int64)
    within = np.ones(len(ids), bool)
    within[np.cumsum(sizes) - 1] = False
    ids[within] = flat.indices.to_numpy() + 2
    return np.r_[END, START, own], ids, sizes


class Block:
    """Some thousand tokenized texts, and what the corpus has sent back about them."""

    def __init__(self, row: dict):
        self.ids, self.hashes = _unpacked(row["tokens"]).astype(np.int64), np.frombuffer(row["words"], "<u8")
        self.sizes, self.learnt = np.array(row["sizes"], np.int64), ~np.array(row["held_out"], bool)
        self.learnt_tokens = np.repeat(self.learnt, self.sizes)

    def word_counts(self) -> np.ndarray:
        counts = np.bincount(self.ids[self.learnt_tokens], minlength=len(self.hashes))
        counts[1] = self.learnt.sum()
        return counts

    def word_order(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        owner = (self.hashes % np.uint64(shards)).astype(np.int64)
        return np.argsort(owner, kind="stable"), owner

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Context and successor of each distinct pair, the pair of each token, and learnt counts."""
        before = np.r_[1, self.ids[:-1]]
        before[np.cumsum(self.sizes)[:-1]] = 1
        codes, pair = np.unique(before * len(self.hashes) + self.ids, return_inverse=True)
        return codes // len(self.hashes), codes % len(self.hashes), pair, np.bincount(pair[self.learnt_tokens], minlength=len(codes))

    def pair_order(self, contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
        part = self.hashes[successors] % (counts[contexts] // SPREAD + 1).astype(np.uint64)
        mixed = (self.hashes[contexts] + part * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(16)
        owner = (mixed % np.uint64(shards)).astype(np.int64)
        return np.argsort(owner, kind="stable"), owner


def _sent_back(order: np.ndarray, answers: list[dict], kind: str) -> np.ndarray:
    """Put the shards' answers, which follow ``order``, at the places they were asked for."""
    result = np.empty(len(order), kind)
    result[order] = np.concatenate([np.frombuffer(a["found"], kind) for a in sorted(answers, key=lambda a: a["shard"])])
    return result


def _by_shard(order: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    shards, starts = np.unique(owner[order], return_index=True)
    for shard, a, b in zip(shards.tolist(), starts, [*starts[1:], len(order)]):
        yield shard, order[a:b]


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table.column(column).to_pylist()])


def _answers(table: pa.Table, sizes: list[int], found: np.ndarray, **more: list[int]) -> pa.Table:
    ends = np.cumsum(sizes)
    return pa.table({"block": table.column("block"), "shard": table.column("shard"), **more,
                     "found": pa.array([found[e - s:e].tobytes() for s, e in zip(sizes, ends)], pa.binary())})


def count_words(table: pa.Table) -> pa.Table:
    """Sum one shard's word counts over all blocks and answer each block."""
    hashes, counts = _joined(table, "words", "<u8"), _joined(table, "counts", "<u4")
    words, place = np.unique(hashes, return_inverse=True)
    total = np.bincount(place, counts).astype("<i8")
    own, rest = total[words != START], [0] * (table.num_rows - 1)
    return _answers(table, [len(x) // 8 for x in table.column("words").to_pylist()], total[place],
                    tokens=[int(own.sum()), *rest], distinct=[int((own > 0).sum()), *rest])


def count_pairs(table: pa.Table) -> pa.Table:
    """Build one shard's trie from the counts of all blocks and look up every block's pairs."""
    widths = _joined(table, "widths", "<u4")
    contexts, totals = np.repeat(_joined(table, "contexts", "<u8"), widths), np.repeat(_joined(table, "totals", "<i8"), widths)
    successors = _joined(table, "low", "<u4") | (_joined(table, "high", "u1").astype(np.uint64) << np.uint64(32))
    counts = _joined(table, "counts", "<u4")
    known = np.flatnonzero(counts)
    known = known[np.lexsort((successors[known], contexts[known]))]
    a, b = contexts[known], successors[known]
    first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(known) else known
    share = (np.add.reduceat(counts[known].astype(float), first) if len(known) else np.zeros(0)) / (totals[known[first]] + PRIOR)
    trie = PairTrie(a[first], b[first], np.minimum(np.round(-np.log10(share) * _STEPS), _ABSENT - 1).astype("<u2"))
    return _answers(table, [len(x) // 4 for x in table.column("low").to_pylist()], trie.find(contexts, successors))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text, held_out``), learning from those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    A null text counts as empty and has only its end token.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            words, ids, sizes = tokenized(batch.column(1))
            order = np.r_[0, 1, 2 + np.argsort(-np.bincount(ids, minlength=len(words))[2:], kind="stable")]  # small numbers pack better
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            whole = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays(whole, batch.column(0)), pa.ListArray.from_arrays(whole, batch.column(2)),
                 pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([_packed(place[ids])]), pa.array([words[order].tobytes()])],
                ["block", "doc_ids", "held_out", "sizes", "tokens", "words"])

    blocks = written(docs.select("doc_id", "text", "held_out").mapInArrow(
        read, f"block string, doc_ids array<{id_type}>, held_out array<boolean>, sizes array<long>, tokens binary, words binary"), "blocks")
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    shards = total // TOKENS_PER_SHARD + 1

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.to_pylist()[0] for b in _slices(batches)):
            block = Block(row)
            counts = block.word_counts().astype("<u4")
            yield pa.RecordBatch.from_pylist([
                {"shard": s, "block": row["block"], "words": block.hashes[w].tobytes(), "counts": counts[w].tobytes()}
                for s, w in _by_shard(*block.word_order(shards))])

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.to_pylist()[0] for b in _slices(batches)):
            block = Block(row)
            known = _sent_back(block.word_order(shards)[0], row["word_answers"], "<i8")
            contexts, successors, _, counts = block.pairs()
            rows = []
            for shard, pairs in _by_shard(*block.pair_order(contexts, successors, known, shards)):
                own, widths = np.unique(contexts[pairs], return_counts=True)
                after = block.hashes[successors[pairs]] & _PAIR_BITS
                rows.append({"shard": shard, "block": row["block"], "contexts": block.hashes[own].tobytes(), "totals": known[own].tobytes(),
                             "widths": widths.astype("<u4").tobytes(), "low": after.astype("<u4").tobytes(),
                             "high": (after >> np.uint64(32)).astype("u1").tobytes(), "counts": counts[pairs].astype("<u4").tobytes()})
            yield pa.RecordBatch.from_pylist(rows)

    of_block = lambda answers, name: answers.groupBy("block").agg(F.collect_list(F.struct("shard", "found")).alias(name))
    words = written(
        blocks.mapInArrow(ask_words, "shard long, block string, words binary, counts binary").groupBy("shard")
        .applyInArrow(count_words, "block string, shard long, tokens long, distinct long, found binary"), "word-counts")
    tokens, distinct = words.select(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = tokens or 0, distinct or 0
    told = blocks.join(of_block(words, "word_answers"), "block")
    pairs = written(
        told.mapInArrow(ask_pairs, "shard long, block string, contexts binary, totals binary, widths binary, low binary, high binary, counts binary")
        .groupBy("shard").applyInArrow(count_pairs, "block string, shard long, found binary"), "pair-shares")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            row = batch.drop_columns(["doc_ids"]).to_pylist()[0]
            block = Block(row)
            known = _sent_back(block.word_order(shards)[0], row["word_answers"], "<i8")
            contexts, successors, pair, _ = block.pairs()
            codes = _sent_back(block.pair_order(contexts, successors, known, shards)[0], row["pair_answers"], "<u2")
            alone = (known + ADDED) / (tokens + ADDED * (distinct + 1))
            share = np.where(codes == _ABSENT, 0, 10 ** (-codes.astype(float) / _STEPS))
            both = np.log10(share + PRIOR / (known[contexts] + PRIOR) * alone[successors])
            starts = np.cumsum(block.sizes) - block.sizes
            each = lambda x: np.add.reduceat(x, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids")[0].values, pa.array(row["held_out"]), pa.array(block.sizes), pa.array(each((known > 0).astype(np.int64)[block.ids])),
                 pa.array(np.full(len(starts), tokens)), pa.array(each(np.log10(alone)[block.ids])), pa.array(each(both[pair]))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return told.join(of_block(pairs, "pair_answers"), "block").mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, by a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs.select("doc_id", "text", held_out(F.col("doc_id"), FOLDS).alias("held_out")))
