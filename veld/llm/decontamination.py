"""Benchmark decontamination by a prefix-filtered set join over word windows.

A benchmark item occurs in a document where ``WINDOW`` of its words follow each
other there.  Each window is a set of word shingles that the document must hold
whole, so it is enough to look for one of them: the rarest in the corpus.  A
match fixes where the window would start; windows that would leave the document
are dropped, and the words at that place decide.

The benchmark is cut into blocks of at most ``BLOCK_WINDOWS`` windows.  Only
one block at a time is sent to the tasks, and each block is held against all
documents, so neither the driver nor a task holds more as the benchmark grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from veld.llm.staging import share, shared, stage
from veld.llm.words import LETTERS_AND_DIGITS, hash_words, mix, shingles, small_batches
from veld.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
BLOCK_WINDOWS = 1_000_000
PIECE_WINDOWS = 4096  # longer items are cut into pieces of so many windows

_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def _item_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of each item, in pieces that overlap by one word less than a window."""
    for batch in batches:
        words, bounds = hash_words(batch.column("text"), LETTERS_AND_DIGITS)
        ids, pieces = [], []
        for item, start, end in zip(batch.column("item_id").to_pylist(), bounds[:-1], bounds[1:]):
            for at in range(start, max(end - WINDOW + 1, start + 1) if end > start else start, PIECE_WINDOWS):
                ids.append(item)
                pieces.append(words[at:min(end, at + PIECE_WINDOWS + WINDOW - 1)].view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(pieces, pa.list_(pa.int64()))],
                                         names=["item", "words"])


class Windows:
    """The windows of one block, with the shingle that each is looked up by."""

    def __init__(self, rows: list):
        rows = sorted(rows, key=lambda r: (r["item"], r["words"]))  # the same order whatever order they came in
        self.items = [r["item"] for r in rows]
        lengths = np.array([len(r["words"]) for r in rows], np.int64)
        self.words = np.concatenate([np.array(r["words"], np.int64) for r in rows] or [np.empty(0, np.int64)]).view(np.uint64)
        first = np.cumsum(lengths) - lengths
        counts = np.maximum(lengths - WINDOW + 1, 1)
        self.item = np.repeat(np.arange(len(rows)), counts)
        self.start = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.length = np.minimum(lengths, WINDOW)[self.item]
        self.width = np.minimum(self.length, SHINGLE)
        self.keys = {int(w): shingles(self.words, int(w)) for w in np.unique(self.width)}

    def vocabulary(self) -> dict[int, np.ndarray]:
        """All shingles of the block, sorted, by their width."""
        return {w: np.unique(keys) for w, keys in self.keys.items()}

    def choose(self, counts: dict[int, np.ndarray]) -> None:
        """Look each window up by its rarest shingle: ``counts`` follow ``vocabulary()``."""
        self.index = {}
        for w, vocabulary in self.vocabulary().items():
            own = np.flatnonzero(self.width == w)
            places = np.minimum(self.start[own, None] + np.arange(WINDOW - w + 1), len(self.keys[w]) - 1)
            keys = self.keys[w][places]
            rarity = counts[w][np.searchsorted(vocabulary, keys)]
            rarity[np.arange(WINDOW - w + 1) > (self.length[own] - w)[:, None]] = np.iinfo(np.int64).max
            offset = rarity.argmin(1)
            key = keys[np.arange(len(own)), offset]
            order = np.argsort(key, kind="stable")
            self.index[w] = key[order], own[order], offset[order]

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(start, window)`` of every place in ``words`` where a window occurs inside one text."""
        starts, windows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for w, (keys, owner, offset) in self.index.items():
            if len(words) < w:
                continue
            seen = shingles(words, w)
            low = np.minimum(np.searchsorted(keys, seen), len(keys) - 1)
            at = np.flatnonzero(keys[low] == seen)
            low, high = low[at], np.searchsorted(keys, seen[at], "right")
            entry = np.repeat(low, high - low) + np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            start, window = np.repeat(at, high - low) - offset[entry], owner[entry]
            text = np.searchsorted(bounds, np.repeat(at, high - low), "right") - 1
            inside = (start >= bounds[text]) & (start + self.length[window] <= bounds[text + 1])
            start, window = start[inside], window[inside]
            for i in range(WINDOW):
                same = (i >= self.length[window]) | (words[np.minimum(start + i, len(words) - 1)]
                                                     == self.words[np.minimum(self.start[window] + i, len(self.words) - 1)])
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def _count(docs: DataFrame, vocabulary: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each shingle of a block occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {w: np.zeros(len(v), np.int64) for w, v in sent.value.items()}
        for batch in small_batches(batches, "text"):
            words, _ = hash_words(batch.column("text"), LETTERS_AND_DIGITS)
            for w, known in sent.value.items():
                if len(words) >= w:
                    seen = shingles(words, w)
                    at = np.minimum(np.searchsorted(known, seen), len(known) - 1)
                    totals[w] += np.bincount(at[known[at] == seen], minlength=len(known))
        for w, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), w)), pa.array(at), pa.array(total[at])],
                                             names=["width", "at", "n"])

    sums = (docs.select("text").mapInArrow(counted, "width long, at long, n long")
            .groupBy("width", "at").agg(F.sum("n").alias("n")).toPandas())
    counts = {w: np.zeros(len(v), np.int64) for w, v in vocabulary.items()}
    for w, part in sums.groupby("width"):
        counts[w][part["at"].to_numpy()] = part["n"].to_numpy()
    sent.unpersist()
    return counts


def benchmark_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Windows]:
    """The windows of ``benchmark`` in bounded blocks, each ready to be looked up in ``docs``."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    pieces = stage(items.mapInArrow(_item_pieces, "item string, words array<long>"), "benchmark")
    total = pieces.agg(F.sum(F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))).first()[0] or 0
    # Half full on average, so that uneven blocks stay within the bound too.
    blocks = 1 if total <= BLOCK_WINDOWS else -(-2 * total // BLOCK_WINDOWS)
    for block in range(blocks):
        windows = Windows(pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect())
        windows.choose(_count(docs, windows.vocabulary()))
        yield windows


def _hits(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    """Words, found items and word ranges of each text; ``mark`` tells texts under one id apart."""
    for batch in small_batches(batches, "text"):
        words, bounds = hash_words(batch.column("text"), LETTERS_AND_DIGITS)
        start, window = windows.find(words, bounds)
        spans, items = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
        for i in np.argsort(start, kind="stable"):
            text = int(np.searchsorted(bounds, start[i], "right")) - 1
            first = int(start[i] - bounds[text])
            last = first + int(windows.length[window[i]])
            items[text].add(windows.items[windows.item[window[i]]])
            if spans[text] and first <= spans[text][-1]["end"]:
                spans[text][-1]["end"] = max(last, spans[text][-1]["end"])
            else:
                spans[text].append({"start": first, "end": last})
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words), dtype=np.uint64)])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
            pa.array(np.diff(bounds)), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
            pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
            names=["doc_id", "mark", "n_words", "spans", "items"])


def _covered(spans: Column) -> Column:
    """Words inside the union of ranges that may overlap."""
    step = lambda done, span: F.struct(
        F.greatest(done["until"], span["end"]).alias("until"),
        (done["n"] + F.greatest(span["end"] - F.greatest(done["until"], span["start"]), F.lit(0))).alias("n"))
    zero = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), zero, step, lambda done: done["n"])


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where texts of ``benchmark`` (``item_id``, ``text``) occur in ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside an
    occurrence), items (ids of the items found, as sorted text) and spans (word
    ranges of the occurrences).  Words are runs of ASCII letters and digits and
    of all characters beyond ASCII; ASCII case is ignored.  An item of fewer
    than ``WINDOW`` words is one window, one without words never occurs.  Null
    texts have no words; an item without an id is named by the empty text.
    """
    schema = StructType([docs.schema["doc_id"], StructField("mark", LongType()), StructField("n_words", LongType()),
                         StructField("spans", ArrayType(_SPAN)), StructField("items", ArrayType(StringType()))])
    blocks = 0
    for windows in benchmark_blocks(docs, benchmark):
        sent = share(docs.sparkSession, windows)
        part = docs.select("doc_id", "text").mapInArrow(lambda batches, sent=sent: _hits(batches, shared(sent)), schema)
        found = part if blocks == 0 else found.unionByName(part)
        blocks += 1
    # Every block returns every row once; rows repeated whole come back as often as they came.
    merged = found.groupBy("doc_id", "mark", "n_words").agg(
        F.count("*").alias("n"), F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    copies = F.explode(F.sequence(F.lit(1), (F.col("n") / blocks).cast("int")))
    return merged.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "items", "spans", copies.alias("copy")).drop("copy")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark item occurs."""
    def clean(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, bounds = hash_words(batch.column("text"), LETTERS_AND_DIGITS)
            start, _ = windows.find(words, bounds)
            hit = np.zeros(batch.num_rows, bool)
            hit[np.searchsorted(bounds, start, "right") - 1] = True
            yield batch.filter(pa.array(~hit))

    for windows in benchmark_blocks(docs, benchmark):
        sent = share(docs.sparkSession, windows)
        docs = stage(docs.mapInArrow(lambda batches, sent=sent: clean(batches, shared(sent)), docs.schema), "clean")
    return docs


def contamination_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the benchmark items that it holds."""
    found = find_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
