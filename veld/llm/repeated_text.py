"""Removal of long byte strings that occur earlier in the corpus.

A full suffix array holds an entry for every byte.  Here only anchors have one:
of the 69 substrings of ``SEED`` bytes in each ``MATCH``-byte window, the one
with the smallest hash.  Equal windows choose equal anchors, so every long match
still meets in the sorted array, at about a thirtieth of its size.

An entry stands for the run of windows that share its anchor.  Sorted by anchor
and run, equal runs lie side by side, and all but the first are repeats.  Where
runs of one anchor differ, a match ends inside them; only these are compared
window by window.  Arrays are kept in levels: the array of a new batch is scanned
together with the existing ones, and levels of equal size are merged, so a
corpus of n batches has about log n arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from veld.llm.staging import stage
from veld.llm.words import mix, small_batches, text_buffer
from veld.sources.tables import read_table

MATCH = 100
SEED = 32
SEGMENT = 1 << 19  # window starts handled at a time; an anchor's place must fit 20 bits

_BASE = np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.concatenate([[np.uint64(1)], np.cumprod(np.full(SEGMENT + 2 * MATCH, _BASE))])
_INVERSE = np.concatenate([[np.uint64(1)], np.cumprod(np.full(SEGMENT + 2 * MATCH, np.uint64(pow(int(_BASE), -1, 2**64))))])


class _Segment:
    """Hashes of the substrings of a stretch of bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _POWERS[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _INVERSE[starts])


def _runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(anchor, run, start, windows)`` of every run of windows in ``data`` with one anchor."""
    segment = _Segment(data)
    places = np.arange(len(data) - SEED + 1)
    seeds = segment.hashes(places, places + SEED)
    least = (seeds & ~np.uint64(0xFFFFF)) | places.astype(np.uint64)  # the leftmost of equal seeds wins
    span, wanted = 1, MATCH - SEED + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    anchors = (least & np.uint64(0xFFFFF)).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
    windows = np.diff(np.append(starts, len(anchors)))
    return seeds[anchors[starts]], segment.hashes(starts, starts + windows + MATCH - 1), starts, windows


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", 4 << 20):
        data, offsets = text_buffer(batch.column("text"))
        rows, parts = [], []
        for row, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
            for start in range(low, high - MATCH + 1, SEGMENT):
                anchor, run, at, windows = _runs(data[start:min(high, start + SEGMENT + MATCH - 1)])
                rows.append(np.full(len(at), row))
                parts.append((anchor.view(np.int64), run.view(np.int64), at + (start - low), windows))
        if parts:
            anchor, run, start, windows = (np.concatenate(c) for c in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(run), batch.column("doc_id").take(pa.array(np.concatenate(rows))),
                 pa.array(start), pa.array(windows.astype(np.int32))], names=["anchor", "run", "doc_id", "start", "windows"])


def anchor_array(docs: DataFrame) -> DataFrame:
    """The unsorted entries of ``docs``: anchor, run, doc_id, start, windows."""
    schema = StructType([StructField("anchor", LongType()), StructField("run", LongType()), docs.schema["doc_id"],
                         StructField("start", LongType()), StructField("windows", IntegerType())])
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(_entries, schema)


def _first(*key: str) -> F.Column:
    """Whether a row is the earliest of those with its ``key``."""
    own = Window.partitionBy(*key).orderBy("doc_id", "start")
    return F.rank().over(own) == 1


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor and hash of every window of the runs listed beside each text."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        rows, parts = [], []
        for row, runs in enumerate(batch.column("runs").to_pylist()):
            for run in runs or ():
                low = offsets[row] + run["start"]
                places = np.arange(run["windows"])
                hashes = _Segment(data[low:low + run["windows"] + MATCH - 1]).hashes(places, places + MATCH)
                rows.append(np.full(len(places), row))
                parts.append((np.full(len(places), run["anchor"]), hashes.view(np.int64), places + run["start"]))
        if parts:
            anchor, window, start = (np.concatenate(c) for c in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(window), batch.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(start)],
                names=["anchor", "window", "doc_id", "start"])


def repeats(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Ranges ``(doc_id, start, end)`` of bytes in strings of ``MATCH`` bytes that start earlier too.

    ``entries`` is the array, or several joined, of all ``texts``.
    """
    group = Window.partitionBy("anchor")
    placed = stage(
        entries.repartition("anchor").withColumn("first", _first("anchor", "run"))
        .withColumn("differ", F.min("run").over(group) != F.max("run").over(group))
        .where("NOT first OR differ").select("anchor", "doc_id", "start", "windows", "first"), "repeated-runs")
    ends = placed.where("NOT first").select("doc_id", "start", (F.col("start") + F.col("windows") + MATCH - 1).alias("end"))
    listed = placed.where("first").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("runs"))
    schema = StructType([StructField("anchor", LongType()), StructField("window", LongType()), texts.schema["doc_id"],
                         StructField("start", LongType())])
    # A left join, so that Spark can use the same shuffled texts again where their repeats are cut out.
    windows = (texts.select("doc_id", "text").join(listed.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"), "left")
               .select("doc_id", "text", "runs").mapInArrow(_compared, schema))
    later = (windows.repartition("anchor", "window").withColumn("first", _first("anchor", "window")).where("NOT first")
             .select("doc_id", "start", (F.col("start") + MATCH).alias("end")))
    return ends.unionByName(later)


@dataclass
class _Level:
    batches: int
    array: DataFrame
    texts: DataFrame


class RepeatIndex:
    """Anchor arrays of all batches so far, in levels of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[_Level] = []

    def scan(self, docs: DataFrame) -> DataFrame:
        """``repeats`` of a batch against itself and all levels; its doc_ids must be larger than theirs."""
        entries, texts = anchor_array(docs), docs.select("doc_id", "text")
        for level in self.levels:
            entries, texts = entries.unionByName(level.array), texts.unionByName(level.texts)
        found = repeats(entries, texts)
        return found.join(docs.select("doc_id").distinct(), "doc_id", "left_semi") if self.levels else found

    def append(self, docs: DataFrame) -> None:
        """Add a batch's array as a new level and merge levels that have become equal in size."""
        level = _Level(1, self._sorted(anchor_array(docs)), docs.select("doc_id", "text"))
        while self.levels and self.levels[-1].batches == level.batches:
            other = self.levels.pop()
            level = _Level(2 * level.batches, self._sorted(other.array.unionByName(level.array)),
                           other.texts.unionByName(level.texts))
        self.levels.append(level)

    @staticmethod
    def _sorted(entries: DataFrame) -> DataFrame:
        """The first entry of each run, sorted by anchor."""
        firsts = entries.repartition("anchor").withColumn("first", _first("anchor", "run")).where("first").drop("first")
        return stage(firsts.sortWithinPartitions("anchor", "run"), "anchor-level")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, removed bytes and digest of what remains of each text."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        rows = []
        for row, spans in enumerate(batch.column("spans")):
            text = data[offsets[row]:offsets[row + 1]]
            depth = np.zeros(len(text) + 1, np.int64)
            if spans.is_valid and len(spans):
                for name, step in (("start", 1), ("end", -1)):
                    np.add.at(depth, np.minimum(spans.values.field(name).to_numpy(), len(text)), step)
            removed = np.cumsum(depth)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]])))
            rows.append((len(text), int(removed.sum()), len(edges) // 2, hashlib.sha256(text[~removed].tobytes()).hexdigest()))
        columns = list(zip(*rows)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, index: RepeatIndex) -> DataFrame:
    """What removing repeated strings does to each row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256 (of the remaining bytes).  Earlier means a smaller ``doc_id``, or
    an earlier start in the same text.  Rows that repeat an id must repeat its
    text; they are not each other's earlier copy.  A null text is empty, and a
    text without an id is compared with nothing.
    """
    spans = index.scan(docs).groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return (docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "text", "spans").mapInArrow(_without, schema))


def repeated_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the 100-byte strings that an earlier place in the corpus has."""
    return remove_repeats(read_table(spark, tables, "documents"), RepeatIndex())
