"""Exact nearest neighbours by inner product, with a uniform threshold in three phases.

The components of all vectors are dealt into parts, each a column of its own,
and a score is the sum of its partial scores.

1. Every part lists its best partial scores for each query.  The exact scores of
   what is listed give a cutoff that the results reach.
2. Whatever reaches the cutoff has at least an equal share of it in some part,
   so every part hands over the entries with that share.
3. Entries that not every part has handed over get their exact scores.

Equal vectors are searched once, so copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from veld.llm.staging import new_folder, stage
from veld.llm.vectors import integer_vectors, matrix, products
from veld.sources.tables import read_table

PARTS = 2
LISTED = 32  # entries of each part's list whose exact scores are looked up for the cutoff
QUERY_BLOCK = 8192  # distinct query vectors searched at a time, about; bounds what is broadcast
CELLS = 1 << 22  # partial scores a task holds at a time

PARTIAL = "query int, class long, score long"


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _entries(query: np.ndarray, found: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(query.astype(np.int32)), pa.array(found), pa.array(score.astype(np.int64))], names=["query", "class", "score"])


def _partial_scores(batches: Iterator[pa.RecordBatch], own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes and the scores of every query with them, a bounded number at a time."""
    for batch in _chunks(batches, max(1, CELLS // max(1, len(own)))):
        yield np.asarray(batch.column(0)), products(own, matrix(batch.column(1), own.shape[1]))


def _best(depth: int, part: int, queries: Broadcast) -> Callable:
    """The ``depth`` best partial scores of each query in a task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = queries.value[part]
        classes, best = np.zeros((len(own), 0), np.int64), np.zeros((len(own), 0), np.float32)
        for found, scores in _partial_scores(batches, own):
            classes = np.concatenate([classes, np.broadcast_to(found, scores.shape)], axis=1)
            best = np.concatenate([best, scores], axis=1)
            if best.shape[1] > depth:
                top = np.argpartition(best, best.shape[1] - depth, axis=1)[:, -depth:]
                classes, best = np.take_along_axis(classes, top, 1), np.take_along_axis(best, top, 1)
        yield _entries(np.repeat(np.arange(len(own)), best.shape[1]), classes.ravel(), best.ravel())
    return run


def _reaching(part: int, parts: int, queries: Broadcast, cutoffs: Broadcast) -> Callable:
    """All entries whose partial score is at least an equal share of the query's cutoff."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = -(-cutoffs.value // parts)
        for found, scores in _partial_scores(batches, queries.value[part]):
            query, at = np.nonzero(scores >= least[:, None])
            yield _entries(query, found[at], scores[query, at])
    return run


def _exact(queries: Broadcast) -> Callable:
    """Whole scores of ``(query, class, ids, parts...)`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches, 1 << 14):
            query = np.asarray(batch.column("query"))
            score = np.zeros(len(query), np.int64)
            for part, own in enumerate(queries.value):
                score += (own[query] * matrix(batch.column(f"part_{part}"), own.shape[1])).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("ids"), pa.array(score)],
                                             names=["query", "ids", "score"])
    return run


class VectorLists:
    """Vectors stored part by part for threshold searches.

    ``vectors`` has ``vec_id`` (not null, no value twice) and ``vector`` (whole
    numbers).  Only the ``k + 1`` smallest ids of equal vectors are kept, as no
    search for ``k`` neighbours returns more of them.
    """

    def __init__(self, vectors: DataFrame, k: int, parts: int = PARTS):
        self.spark, self.k, self.parts = vectors.sparkSession, k, parts
        copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        few = vectors.select("vec_id", "vector").withColumn("copy", copy).where(F.col("copy") <= k + 1)
        self.classes = stage(few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(
            F.monotonically_increasing_id().alias("class"), "ids", *self.dealt()), "vector-lists")

    def dealt(self) -> list:
        """The columns ``part_0``, ``part_1``, ... of ``vector``: every part gets each ``parts``-th component."""
        every = lambda part: F.filter("vector", lambda x, i: i % self.parts == part)
        return [every(part).alias(f"part_{part}") for part in range(self.parts)]

    def _each_part(self, task: Callable[[int], Callable]) -> DataFrame:
        """Entries of all parts; each reads its own column alone."""
        lists = [self.classes.select("class", f"part_{part}").mapInArrow(task(part), PARTIAL).withColumn("part", F.lit(part))
                 for part in range(self.parts)]
        out = lists[0]
        for more in lists[1:]:
            out = out.unionByName(more)
        return out

    def _ranked(self, scored: DataFrame, least: int) -> DataFrame:
        """The best ids of each query, the smaller first among equals, up to rank ``least``."""
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ids = scored.select("query", "score", F.explode("ids").alias("vec_id"))
        return ids.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= least)

    def search(self, block: pa.Table) -> DataFrame:
        """``(query, vec_id, score)`` of the ``k + 1`` best for each row of ``block``; ``query`` is the row's number."""
        sent = self.spark.sparkContext.broadcast
        columns = [block.column(f"part_{part}").combine_chunks() for part in range(self.parts)]
        widest = [int(np.asarray(c.value_lengths()).max(initial=0)) for c in columns]
        queries = sent([matrix(c, width) for c, width in zip(columns, widest)])
        resolve = lambda pairs: pairs.join(self.classes, "class").drop("class").mapInArrow(
            _exact(queries), "query int, ids array<long>, score long")

        by_score = Window.partitionBy("query", "part").orderBy(F.desc("score"), "class")
        listed = self._each_part(lambda part: _best(self.k + 1, part, queries)).withColumn(
            "rank", F.row_number().over(by_score)).where(F.col("rank") <= LISTED)
        reached = self._ranked(resolve(listed.select("query", "class").distinct()), self.k + 1)
        lowest = reached.where(F.col("rank") == self.k + 1).select("query", "score").toArrow()
        cutoff = np.full(block.num_rows, -2**62, np.int64)  # for fewer rows than asked for, all are wanted
        cutoff[np.asarray(lowest.column("query"))] = np.asarray(lowest.column("score"))

        cutoffs = sent(cutoff)
        handed = self._each_part(lambda part: _reaching(part, self.parts, queries, cutoffs))
        sums = stage(handed.groupBy("query", "class").agg(F.sum("score").alias("score"), F.count("*").alias("seen")),
                     "reaching-entries")
        known = sums.where(F.col("seen") == self.parts).join(self.classes.select("class", "ids"), "class")
        rest = resolve(sums.where(F.col("seen") < self.parts).select("query", "class"))
        return self._ranked(known.select("query", "ids", "score").unionByName(rest), self.k + 1).drop("rank")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, parts: int = PARTS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, never the query's own row.

    Both tables have ``vec_id`` (not null, no value twice) and ``vector`` (whole
    numbers, see ``integer_vectors``); other columns are ignored.  Returns
    query_id, rank (from 1), vec_id and score.  Ties go to the smaller
    ``vec_id``.  Where fewer than ``k`` other rows exist, all are returned; an
    empty table gives no rows.  Shorter vectors count as if filled up with zeros.
    """
    spark: SparkSession = vectors.sparkSession
    lists = VectorLists(vectors, k, parts)
    own = stage(queries.select(F.col("vec_id").alias("query_id"), F.col("vector")), "query-vectors")
    asked = own.select("vector").distinct()
    blocks = math.ceil(asked.count() / QUERY_BLOCK)
    numbered = stage(asked.select("vector", F.pmod(F.xxhash64("vector"), F.lit(max(blocks, 1))).alias("block"),
                                  F.monotonically_increasing_id().alias("number")), "distinct-queries")
    folder = new_folder(spark, "neighbours")
    spark.createDataFrame([], "number long, vec_id long, score long").write.parquet(folder)
    for at in range(blocks):
        block = numbered.where(F.col("block") == at).select("number", *lists.dealt()).toArrow()
        if block.num_rows:
            numbers = spark.createDataFrame(pa.table({"query": pa.array(np.arange(block.num_rows, dtype=np.int32)),
                                                      "number": block.column("number")}))
            lists.search(block).join(numbers, "query").select("number", "vec_id", "score").write.mode("append").parquet(folder)
    found = spark.read.schema("number long, vec_id long, score long").parquet(folder)
    others = (own.join(numbered, "vector").select("query_id", "number").join(found, "number")
              .where(F.col("vec_id") != F.col("query_id")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return others.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = stage(integer_vectors(read_table(spark, tables, "embeddings")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
