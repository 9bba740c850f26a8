"""Packing documents into training sequences of a fixed token length.

Texts are tokenised where they lie; only the sizes of their pieces move.  Each
task then packs its pieces by best fit with a fixed number of open sequences: a
piece goes into the fullest one that still holds it.  Open sequences are kept
by their free space, and a bitset of the free sizes in use gives the best fit
in one step.  When no more may be open, the fullest closes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from veld.llm.staging import stage
from veld.llm.tokens import TextEncoder
from veld.llm.words import small_batches
from veld.sources.tables import read_table

OPEN_SEQUENCES = 65_536
PIECES_PER_TASK = 32_768
END_OF_DOCUMENT = 2


class OpenSequences:
    """Best fit over at most ``limit`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_sizes = 0  # bit f is set while a sequence with f free tokens is open
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """``(sequence, offset)`` for a piece of ``length`` tokens."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.started
            self.started += 1
        left = free - length
        if left:
            if self.open == self.limit:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: bytes, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(vocabulary)
    for batch in small_batches(batches, "text"):
        rows, pieces = [], []
        for row, text in enumerate(batch.column("text")):
            ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
            start, stop = 0, (len(ids) - 1) % capacity + 1  # only the first piece may be short
            for piece in range(-(-len(ids) // capacity)):
                rows.append(row)
                pieces.append((piece, start, stop - start, zlib.crc32(ids[start:stop])))
                start, stop = stop, stop + capacity
        columns = np.array(pieces, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)),
             *(pa.array(c) for c in columns[1:])], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = 1024, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut each tokenised text of ``docs``, with ``end_id`` at its end, into pieces of at most ``capacity`` tokens.

    Columns: doc_id, piece (from 0), start (tokens before it), length,
    ids_crc32 (CRC-32 of its ids as little-endian 32-bit integers).  A null text
    is empty and has only its end token.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: a few MB
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids_crc32", LongType())])
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, vocabulary.value, capacity, end_id), schema)


def _packed(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    sequences, base = OpenSequences(capacity, OPEN_SEQUENCES), TaskContext.get().partitionId() << 40
    for batch in batches:
        placed = [sequences.place(length) for length in batch.column("length").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
            names=[*batch.schema.names, "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each of ``pieces`` (column ``length``, at most ``capacity``) a sequence_id and its offset there.

    Pieces fill a sequence from offset 0 without gaps.  Tasks pack about
    ``PIECES_PER_TASK`` pieces each, the longest first, so at most one sequence
    per task is left half empty.
    """
    tasks = pieces.count() // PIECES_PER_TASK + 1
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return (pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
            .mapInArrow(lambda batches: _packed(batches, capacity), schema))


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 1024) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and place every piece in a training sequence."""
    return pack(stage(token_pieces(docs, vocabulary_file, capacity), "token-pieces"), capacity)


def packing_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; ``TOKENIZER_DIR`` names the vocabulary folder."""
    return pack_documents(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
