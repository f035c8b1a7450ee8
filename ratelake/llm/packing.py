"""Packing token sequences: best-fit decreasing over whole documents.

Documents become ids of a byte-level BPE vocabulary plus one end id.  Documents
longer than a sequence are cut into full pieces (the first one takes the
remainder); every other document stays whole.  Pieces are dealt evenly over
partitions of at most about ``PIECES_PER_TASK`` rows and ``TOKENS_PER_TASK``
tokens, and each partition is packed by best-fit decreasing: longest piece first, each into the fullest open sequence that still
has room, which a segment tree over the remaining capacities finds in
logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.common import read_table, written

SEQUENCE_TOKENS = 1024
END_ID = 2
PIECES_PER_TASK = 100_000
TOKENS_PER_TASK = 16_000_000
#: Ids that a task gathers before it hands them on.
TOKENS_PER_BATCH = 2_000_000
CACHED_CHUNKS = 400_000
VOCABULARY_FILE = "byte_bpe_50k.json"

#: How the vocabulary cuts text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word with the white space before it.  No token reaches over such a cut.
_CHUNK = re.compile(r"\s*+\S+|\s+")
#: White space to Python's patterns, but symbols to the vocabulary's.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ChunkEncoder(dict):
    """Maps a chunk of text to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        import tiktoken

        super().__init__()
        with open(vocabulary, encoding="utf-8") as file:
            parsed = json.load(file)
        byte_of = _printed_bytes()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.encoding.encode(chunk, allowed_special="all"), dtype="<u4").tobytes()
        if len(chunk) <= 64:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(c in text for c in _SEPARATORS):
            return self.__missing__(text)
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


@lru_cache(maxsize=1)
def chunk_encoder(vocabulary: str) -> ChunkEncoder:
    return ChunkEncoder(vocabulary)


def pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers.
    A null or empty text is one piece that holds only the end id.  Repeated
    rows give repeated pieces.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(vocabulary)
        for batch in batches:
            row, number, starts, lengths, ids, gathered = [], [], [], [], [], 0

            def rows() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(number, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

            for i, text in enumerate(batch.column(1)):
                data = encoder.ids(text.as_py() or "") + end
                total = len(data) // 4
                start, stop = 0, total % sequence_tokens or min(total, sequence_tokens)
                count = 0
                while start < total:
                    row.append(i)
                    number.append(count)
                    starts.append(start)
                    lengths.append(stop - start)
                    ids.append(data[4 * start:4 * stop])
                    gathered += stop - start
                    start, stop, count = stop, stop + sequence_tokens, count + 1
                    if gathered >= TOKENS_PER_BATCH:
                        yield rows()
                        row, number, starts, lengths, ids, gathered = [], [], [], [], [], 0
            yield rows()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.with_room[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``need``."""
        count, node = self.count, need + self.leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.with_room[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place in it, packed longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, free = 0, OpenSequences(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = free.take_tightest(need)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > need:
            free.add(found[0], found[1] - need)
    return sequence, offset


def pack(cut: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``.

    Pieces as long as a sequence are one each, and stay where they are.  All
    others are dealt out evenly whatever their ids, so no key can fill a task.
    An empty table gives an empty table.
    """
    whole = cut.where(F.col("length") == sequence_tokens).withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("long"))
    cut = cut.where(F.col("length") < sequence_tokens)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        sequence, offset = best_fit(table.column("length").to_numpy(), sequence_tokens)
        sequence += TaskContext.get().partitionId() << 32
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    size = cut.agg(F.count("*").alias("pieces"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
    tasks = max(1, -(-size["pieces"] // pieces_per_task), -(-size["tokens"] // TOKENS_PER_TASK))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema.fields)
    return cut.repartition(tasks).mapInArrow(fill, f"{fields}, sequence_id long, offset long").unionByName(whole)


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Cut and pack all documents; the vocabulary defaults to the file in ``TOKENIZER_DIR``.

    A sequence is the ``ids`` of its pieces by ``offset``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack(written(pieces(docs, vocabulary), "pieces"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset"))
