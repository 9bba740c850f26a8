"""Hard negatives for contrastive training: close to an anchor, but with another label.

Anchors are clustered.  For a whole cluster, the angle between a candidate and
the cluster's centre bounds the candidate's score with any member, so the
candidates are sorted by that bound once and every member walks the same list.
It stops where the bound proves that nothing further on can enter its result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from veld.llm.staging import new_folder, stage
from veld.llm.vectors import matrix, products

ANCHOR_BLOCK = 8192  # anchors mined at a time, about; bounds what is broadcast
STEP = 512  # candidates of a list that are scored at a time
ROUNDS = 8  # of clustering
NEVER, ANY = 2**62, -2**62  # least useful score: none is, all are

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths of the rows; a zero vector keeps no direction."""
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return vectors / np.maximum(length, 1e-300)[:, None], length


def cluster(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(centres, own)``: about the square root of the number of vectors in clusters of similar direction."""
    directions, _ = unit(vectors)
    centres = directions[np.linspace(0, len(directions) - 1, math.isqrt(len(directions) - 1) + 1).astype(int)]
    for _ in range(ROUNDS):
        own = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, directions)
        centres = np.where(np.any(sums, axis=1)[:, None], unit(sums)[0], centres)
    return centres, (directions @ centres.T).argmax(axis=1)


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


class Best:
    """The best ``k`` entries of each group: highest score, then smallest id."""

    def __init__(self, groups: int, k: int):
        self.k, self.lowest = k, np.full(groups, ANY, np.int64)  # score that an entry needs to come in
        self.group, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        if not len(group):
            return
        group, score, id_ = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, group))
        group, score, id_ = group[order], score[order], id_[order]
        opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        rank = np.arange(len(group)) - np.repeat(opens, np.diff(np.append(opens, len(group))))
        kept, last = rank < self.k, rank == self.k - 1
        self.lowest[group[last]] = score[last]
        self.group, self.score, self.id = group[kept], score[kept], id_[kept]


class SameLabel:
    """Collects the best candidates with the anchor's own label, without the anchor."""

    def __init__(self, anchors: dict, members: np.ndarray, k: int):
        self.id, self.label = anchors["id"][members], anchors["label"][members]
        self.best = Best(len(members), k)

    def least(self) -> np.ndarray:
        """The score below which a candidate is of no use, for each member."""
        return self.best.lowest

    def take(self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        useful = ((self.label[active][:, None] == labels) & (self.id[active][:, None] != ids)
                  & (scores >= self.best.lowest[active][:, None]))
        one, other = np.nonzero(useful)
        self.best.add(active[one], scores[one, other].astype(np.int64), ids[other])

    def rows(self) -> list[np.ndarray]:
        none = np.zeros(len(self.best.id), np.int64)
        return [self.id[self.best.group], none, none, self.best.id, self.best.score]


class OtherLabel:
    """Collects, for each positive, the best candidates with another label that score in its range."""

    def __init__(self, anchors: dict, members: np.ndarray, k: int, percent: int):
        self.id, self.label = anchors["id"][members], anchors["label"][members]
        self.positive, self.high = anchors["positive_id"][members], anchors["positive_score"][members]
        low = -(-percent * self.high // 100)
        self.low = np.where((low <= self.high) & (self.high > ANY), low, NEVER)  # an empty range needs no search
        self.best = Best(self.low.size, k)

    def needed(self) -> np.ndarray:
        return np.maximum(self.low, self.best.lowest.reshape(self.low.shape))

    def least(self) -> np.ndarray:
        return self.needed().min(axis=1)

    def take(self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        other_label = self.label[active][:, None] != labels
        for rank, (low, high) in enumerate(zip(self.needed()[active].T, self.high[active].T)):
            one, other = np.nonzero(other_label & (scores >= low[:, None]) & (scores <= high[:, None]))
            self.best.add(active[one] * self.low.shape[1] + rank, scores[one, other].astype(np.int64), ids[other])

    def rows(self) -> list[np.ndarray]:
        member, rank = np.divmod(self.best.group, self.low.shape[1])
        return [self.id[member], self.positive[member, rank], self.high[member, rank], self.best.id, self.best.score]


def walk(own: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray,
         result: SameLabel | OtherLabel) -> int:
    """Let all members of a cluster walk the list of candidates; returns how many candidates were scored.

    ``own`` are the members' vectors and ``lengths`` their lengths; ``bounds``
    is the highest score of each candidate with any vector of length 1 in the cluster.
    """
    order = np.argsort(-bounds, kind="stable")
    active, scored = np.arange(len(own)), 0
    for at in range(0, len(order), STEP):
        active = active[lengths[active] * bounds[order[at]] >= result.least()[active]]
        if not len(active):
            break
        step = order[at:at + STEP]
        result.take(active, products(own[active], vectors[step]), ids[step], labels[step])
        scored += len(active) * len(step)
    return scored


def _mined(anchors: Broadcast, collect: Callable) -> Callable:
    """Task that walks its candidates for all clusters; ``collect`` makes the result of a cluster's members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = anchors.value
        centres, cluster_of, width = known["centres"], known["cluster"], known["vector"].shape[1]
        directions, lengths = unit(known["vector"])
        clusters = []
        for number in range(len(centres)):
            members = np.flatnonzero(cluster_of == number)
            if len(members):
                reach = np.where(lengths[members] > 0, angles(directions[members], centres[[number]])[:, 0], 0).max()
                clusters.append((number, members, reach, collect(known, members)))
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            ids, labels = np.asarray(batch.column("vec_id")), np.asarray(batch.column("label"))
            towards, size = unit(vectors)
            apart = angles(centres, towards)
            for number, members, reach, result in clusters:
                # The last term covers rounding; it only makes the walk a little longer.
                bounds = size * (np.cos(np.maximum(apart[number] - reach, 0)) + 1e-6)
                walk(known["vector"][members], lengths[members], bounds, vectors, ids, labels, result)
        for *_, result in clusters:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in result.rows()],
                                             names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _first(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    """The best ``k`` of each key over all tasks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mine_block(rows: DataFrame, block: pa.Table, positives: int, negatives: int, percent: int) -> DataFrame:
    send = rows.sparkSession.sparkContext.broadcast
    vectors = block.column("vector").combine_chunks()
    known = {"id": np.asarray(block.column("vec_id")), "label": np.asarray(block.column("label")),
             "vector": matrix(vectors, int(np.asarray(vectors.value_lengths()).max()))}
    known["centres"], known["cluster"] = cluster(known["vector"])
    near = rows.mapInArrow(_mined(send(known), lambda anchors, members: SameLabel(anchors, members, positives)), FOUND)
    near = _first(near, positives, "anchor_id").select("anchor_id", "rank", "vec_id", "score").toArrow()
    by_id = np.argsort(known["id"])
    at = by_id[np.searchsorted(known["id"], np.asarray(near.column("anchor_id")), sorter=by_id)], np.asarray(near.column("rank")) - 1
    known["positive_id"] = np.full((len(by_id), positives), -1, np.int64)
    known["positive_score"] = np.full((len(by_id), positives), ANY, np.int64)
    known["positive_id"][at], known["positive_score"][at] = np.asarray(near.column("vec_id")), np.asarray(near.column("score"))
    far = rows.mapInArrow(_mined(send(known), lambda anchors, members: OtherLabel(anchors, members, negatives, percent)), FOUND)
    return _first(far, negatives, "anchor_id", "positive_id")


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of another label that are not closer than the positive.

    ``rows`` and ``anchors`` (some of the rows) have ``vec_id`` (not null, no
    value twice), ``vector`` (whole numbers, see ``integer_vectors``) and
    ``label`` (not null); other columns are ignored.  An anchor's positives are
    the ``positives`` rows of its label with the highest inner products.  A
    negative's product is at least ``percent`` per cent of the positive's and at
    most equal to it.  Ties go to the smaller ``vec_id``.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score;
    fewer rows where fewer qualify, none for an empty table or a positive below 0.
    """
    spark = rows.sparkSession
    columns = [F.col("vec_id").cast("long"), "vector", F.col("label").cast("long")]
    rows, anchors = rows.select(*columns), stage(anchors.select(*columns), "anchors")
    blocks = math.ceil(anchors.count() / ANCHOR_BLOCK)
    folder, schema = new_folder(spark, "hard-negatives"), f"{FOUND}, rank int"
    spark.createDataFrame([], schema).write.parquet(folder)
    for at in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == at).toArrow()
        if block.num_rows:
            _mine_block(rows, block, positives, negatives, percent).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
