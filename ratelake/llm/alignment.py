"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Copies of a text are folded by a shuffle on the full text, so each distinct text
is tokenised and aligned once, and its pairs count as often as the text occurs.
The measures then go back to the documents by the text's digest.

Tokens of both kinds are laid out over the same bytes.  Where two tokens end
together a group ends, and each stretch between two neighbouring ends, of either
kind, is one pair of tokens that overlap.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.common import join_copies, read_table, written
from ratelake.llm.packing import SPLIT_PATTERN

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Characters of text whose links are counted together before they are shuffled.
BLOCK_CHARACTERS = 2_500_000
PAIRS_PER_ROW = 20_000
CACHED_CHUNKS = 300_000

#: White space, a word, and all that follows up to the next space or line break.  No piece reaches over such a cut.
_CHUNK = re.compile(r"\s*+\S++(?:(?![ \n])\s++\S*+)*+|\s++")


def _printed_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()


class PieceEncoder(dict):
    """Maps a chunk of text to its piece ids, as unsigned 32-bit integers."""

    def __init__(self, model: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        self.spelled = [_piece_bytes(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        self.space = self.model.piece_to_id("▁")

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks.  The model puts a space before each text, which stands for the chunk's own."""
        found = self.model.encode([c[1:] if c[0] == " " else c for c in chunks], num_threads=1)
        for chunk, ids in zip(chunks, found):
            self[chunk] = array("I", [self.space] if chunk == " " else ids if chunk[0] == " " else ids[1:]).tobytes()

    def ids(self, text: str) -> np.ndarray | None:
        """Pieces of a text that starts with a space; None if they spell another text."""
        chunks = _CHUNK.findall(text)
        parts = list(map(self.get, chunks))
        if None in parts:
            if len(self) > CACHED_CHUNKS:
                self.clear()
                parts = [None] * len(chunks)
            self.learn(list({c for c, p in zip(chunks, parts) if p is None}))
            parts = map(self.__getitem__, chunks)
        ids = array("I", b"".join(parts))
        return np.array(ids) if b"".join(map(self.spelled.__getitem__, ids)) == text.encode() else None


class Aligner:
    """The two tokenizers, and how they align on many texts at once."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        import tiktoken

        with open(byte_vocabulary, encoding="utf-8") as file:
            parsed = json.load(file)
        byte_of = _printed_bytes()
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = PieceEncoder(piece_model)
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_length[list(ranks.values())] = list(map(len, ranks))
        self.b_length = np.array(list(map(len, self.pieces.spelled)), np.int64)
        #: Ids as text with the sign that follows: a comma, or the end of the side.
        self.printed = [f"{i}{sign}" for size, signs in ((len(self.a_length), ",|"), (len(self.b_length), ",;")) for i in range(size) for sign in signs]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizations of a space and ``text``; none if it is empty or a tokenizer changes it."""
        none = np.zeros(0, np.int64)
        b = self.pieces.ids(f" {text}") if text else None
        return (none, none) if b is None else (np.array(self.bytes.encode_ordinary(f" {text}"), np.int64), b.astype(np.int64))

    def align(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> "Alignment":
        a, b = (np.concatenate([t[side] for t in texts]) for side in (0, 1))
        return Alignment(self, a, b, np.cumsum([len(t[0]) for t in texts]), np.cumsum([len(t[1]) for t in texts]))


def _counted(ends: np.ndarray) -> np.ndarray:
    return np.diff(ends, prepend=0)


class Alignment:
    """Token groups and links of many texts, laid end to end."""

    def __init__(self, of: Aligner, a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray):
        self.of, self.a, self.b = of, a, b
        a_end, b_end = np.cumsum(of.a_length[a]), np.cumsum(of.b_length[b])
        text_end = np.concatenate([[0], a_end])[a_stops]
        self.a_closes, self.b_closes = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        ends = np.sort(np.concatenate([a_end, b_end[~self.b_closes]]), kind="stable")
        #: Each pair of tokens that share a byte, as ``a << 32 | b``, in the order of the text.
        self.links = a[np.searchsorted(a_end, ends)] << 32 | b[np.searchsorted(b_end, ends)] if len(a) else a
        self.link_stops = np.searchsorted(ends, text_end, side="right")
        self.a_stops, self.b_stops = a_stops, b_stops
        self.group_stops = np.concatenate([[0], np.cumsum(self.a_closes)])[a_stops]

    def groups(self) -> Iterator[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a_before = np.concatenate([[0], np.flatnonzero(self.a_closes) + 1])
        b_before = np.concatenate([[0], np.flatnonzero(self.b_closes) + 1])
        a_group = np.cumsum(self.a_closes) - self.a_closes
        b_group = np.cumsum(self.b_closes) - self.b_closes
        signs = np.empty(len(self.a) + len(self.b), np.int64)
        signs[np.arange(len(self.a)) + b_before[a_group]] = 2 * self.a + self.a_closes
        signs[np.arange(len(self.b)) + a_before[b_group + 1]] = 2 * (len(self.of.a_length) + self.b) + self.b_closes
        start = 0
        for stop in (self.a_stops + self.b_stops).tolist():
            yield "".join(map(self.of.printed.__getitem__, signs[start:stop].tolist()))[:-1]
            start = stop


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


_TEXT_FIELDS = [("block", pa.int64()), ("key", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("groups", pa.string()),
                ("linked", pa.binary()), ("times", pa.binary())]
_PAIR_FIELDS = [("first", pa.int32()), ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64()))]
_SCHEMA = pa.schema(_TEXT_FIELDS + _PAIR_FIELDS)
_SQL_SCHEMA = ("block long, key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
               "linked binary, times binary, first int, pairs array<long>, documents array<long>")


def _block(number: int, texts: list[tuple[bytes, int]], found: Alignment, keep_groups: bool) -> Iterator[pa.RecordBatch]:
    """Rows of texts (digest and copies) whose pairs are counted together, and of those pairs.

    Pairs get small numbers, by which the texts name them.
    """
    place, pairs = pd.factorize(found.links)
    sizes = _counted(found.link_stops)
    named, times = np.unique(np.repeat(np.arange(len(texts)), sizes) * (len(pairs) + 1) + place, return_counts=True)
    text, own = np.divmod(named, len(pairs) + 1)
    copies = np.array([t[1] for t in texts], np.int64)
    documents = np.bincount(own, weights=copies[text], minlength=len(pairs)).astype(np.int64)
    stops = (4 * np.searchsorted(text, np.arange(len(texts)), side="right")).tolist()
    linked, times = own.astype("<u4").tobytes(), times.astype("<u4").tobytes()
    digests, groups = [], []
    for g in found.groups():
        digests.append(hashlib.sha256(g.encode()).hexdigest() if g else "")
        groups.append(g if keep_groups else None)
    columns = [[number] * len(texts), [t[0] for t in texts], copies, _counted(found.a_stops), _counted(found.b_stops),
               _counted(found.group_stops), sizes, digests, groups,
               *([packed[i:j] for i, j in zip([0, *stops], stops)] for packed in (linked, times))]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, (_, t) in zip(columns, _TEXT_FIELDS)] + [pa.nulls(len(texts), t) for _, t in _PAIR_FIELDS], schema=_SCHEMA)
    firsts = list(range(0, len(pairs), PAIRS_PER_ROW))
    cut = [pa.array([c[i:i + PAIRS_PER_ROW] for i in firsts], pa.list_(pa.int64())) for c in (pairs, documents)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([number] * len(firsts), pa.int64()), *(pa.nulls(len(firsts), t) for _, t in _TEXT_FIELDS[1:]), pa.array(firsts, pa.int32()), *cut],
        schema=_SCHEMA)


def _aligned_blocks(texts: DataFrame, byte_vocabulary: str, piece_model: str, keep_groups: bool) -> DataFrame:
    """Align each of the distinct ``texts`` (``text``, ``copies``).

    Rows with a ``key`` measure a text and name its pairs by their place in
    the block; rows with ``pairs`` list the block's pairs from place ``first``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = aligner(byte_vocabulary, piece_model)
        number, texts, encoded, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for text, copies in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                texts.append((hashlib.sha256(text.encode()).digest(), copies.as_py()))
                encoded.append(tokenizers.encode(text))
                size += len(text) + 100
                if size >= BLOCK_CHARACTERS:
                    yield from _block(number, texts, tokenizers.align(encoded), keep_groups)
                    number, texts, encoded, size = number + 1, [], [], 0
        if texts:
            yield from _block(number, texts, tokenizers.align(encoded), keep_groups)

    return texts.select("text", "copies").mapInArrow(cut, _SQL_SCHEMA)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many documents hold each linked pair: ``pair, a_id, b_id, documents, best``.

    ``best`` marks the pairs that no other pair of the same first token beats.
    """
    listed = blocks.where("key is null").select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    counts = written(listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.documents").alias("documents")), "pairs")
    a_id = F.shiftright("pair", 32)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))
    return counts.withColumn("a_id", a_id).join(most, "a_id").select(
        "pair", "a_id", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id"), "documents", (F.col("documents") == F.col("most")).alias("best"))


def _priced(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the counts of each text's links within one block."""
    size = int(pa.compute.max(pairs.column("place")).as_py() or 0) + 1 if pairs.num_rows else 0
    documents, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    place = pairs.column("place").to_numpy()
    documents[place], best[place] = pairs.column("documents").to_numpy(), pairs.column("best").to_numpy()
    n_best, count_sum = [], []
    for linked, times in zip(texts.column("linked"), texts.column("times")):
        own, count = np.frombuffer(linked.as_py(), "<u4"), np.frombuffer(times.as_py(), "<u4").astype(np.int64)
        n_best.append(int(best[own] @ count))
        count_sum.append(int(documents[own] @ count))
    return texts.select(["key"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def aligned_documents(docs: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None,
                      keep_groups: bool = False) -> DataFrame:
    """Measure how the two tokenizers align on the ``text`` of each row of ``docs`` (``doc_id``, ``text``).

    The files default to those in ``TOKENIZER_DIR``.  ``groups`` holds the
    aligned groups themselves if ``keep_groups`` is set, else null.  A null or
    empty text, and one that a tokenizer does not give back, has no tokens.
    Repeated rows stay, and each counts as a document.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("copies"))
    blocks = written(_aligned_blocks(texts, byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY),
                                     piece_model or os.path.join(folder, PIECE_MODEL), keep_groups), "aligned")
    places = blocks.where("key is null").select(F.col("block").alias("home"), F.col("first"), F.posexplode("pairs").alias("at", "pair"))
    priced = places.join(pair_counts(blocks), "pair").select("home", (F.col("first") + F.col("at")).alias("place"), "documents", F.col("best").cast("long"))
    measured = blocks.where("key is not null")
    sums = measured.select("block", "key", "linked", "times").groupBy("block").cogroup(priced.groupBy("home")).applyInArrow(
        _priced, "key binary, n_best long, count_sum long")
    columns = ["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"]
    by_text = written(measured.select(*columns).join(sums, "key"), "measures")
    keys = docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("key"))
    return join_copies(keys, by_text, "key", "copies").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary align on every document."""
    return aligned_documents(read_table(spark, data_dir, "documents")).drop("groups")
