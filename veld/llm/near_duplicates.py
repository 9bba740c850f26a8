"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every shingle gets one hash, and a document keeps its k smallest values.  Two
similar documents share most of them, so inverted lists of retained values give
the candidate pairs.  The sketch of their union then estimates the similarity
and drops most candidates, and the full shingle sets decide.

Texts with equal shingle sets form one class and are compared once.  A class
looks only into the lists of its rarest values: similar sketches share at least
``_shared(k)`` values, so they must meet within the first ``k - shared + 1``.
In every list each class is first paired with a hub, which links most copies of a
text.  In a list of up to ``LIST_PAIRS`` classes, all pairs that are still in
different groups are candidates then.  Longer lists come from texts or passages
copied thousands of times.  What is in different groups there is compared with
one pivot, the class of the list with the fewest values of its own.  How much of the pivot a text has, and
how much else it shares with any text beside the pivot, bounds its similarity to
all others, so only pairs that the bound allows are compared.  No pair is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from veld.llm.components import connected_components
from veld.llm.staging import stage
from veld.llm.words import SPACE_SEPARATED, hash_words, mix, shingles, small_batches
from veld.sources.tables import read_table

SKETCH = 64
LIST_PAIRS = 64
SENT_IDS = 2_000_000  # ids of texts to look at again that are broadcast at most; more are joined by a shuffle
PARTS = 64  # of the hash range, by which lacking shingles are counted; a power of two


def _shared(k: int, similarity: float, sigmas: float) -> int:
    """Values that two sketches of ``k`` share at ``similarity``, less ``sigmas`` standard deviations."""
    return math.floor(k * similarity - sigmas * math.sqrt(k * similarity * (1 - similarity)))


def _sets(batches: Iterator[pa.RecordBatch], width: int, full: bool) -> Iterator[pa.RecordBatch]:
    """Shingle set size, set hash and smallest values (or all of them) of each text."""
    for batch in small_batches(batches, "text"):
        words, bounds = hash_words(batch.column("text"), SPACE_SEPARATED)
        sizes, classes, kept = [], [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            values = np.unique(shingles(words[start:end], width))
            sizes.append(len(values))
            whole = mix(values).sum(dtype=np.uint64) + np.uint64(len(values))
            classes.append(int(mix(np.array([whole], np.uint64)).view(np.int64)[0]) if len(values) else None)
            kept.append((values if full else values[:SKETCH]).view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(kept)))],
            names=["doc_id", "n_shingles", "class", "shingles"])


def shingle_sets(docs: DataFrame, width: int, full: bool = False) -> DataFrame:
    """``doc_id``, set size, class and the ``SKETCH`` smallest shingle values (all with ``full``).

    The class is null for a text without words.
    """
    schema = StructType([docs.schema["doc_id"], StructField("n_shingles", LongType()), StructField("class", LongType()),
                         StructField("shingles", ArrayType(LongType()))])
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _sets(batches, width, full), schema)


def _must(similarity: float) -> Column:
    """How many values the sketch of a set of ``n`` shares with that of any similar set."""
    return F.when(F.col("n") <= int(SKETCH * similarity), F.ceil(F.col("n") * similarity)).otherwise(
        _shared(SKETCH, similarity, 5.5))


def _lists(classes: DataFrame, similarity: float) -> DataFrame:
    """Inverted-list entries of each class's rarest retained values.

    Columns: value, class, n, own (retained values that no other class has) and
    size (of the list).
    """
    entries = classes.select("class", "n", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    common = entries.groupBy("value").count().where("count > 1")
    ranked = entries.join(common, "value").withColumns({
        "rank": F.row_number().over(Window.partitionBy("class").orderBy("count", "value")),
        "common": F.count("*").over(Window.partitionBy("class"))})
    # The values that no other class has are the rarest and come first, though they need no list.
    chosen = stage(ranked.where(F.col("rank") + F.col("k") - F.col("common") <= F.col("k") - _must(similarity) + 1)
                   .select("value", "class", "n", (F.col("k") - F.col("common")).alias("own")), "sketch-lists")
    sizes = chosen.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    return chosen.join(sizes, "value")


def hub_pairs(lists: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``(a, b)`` of each class with the hub of its list, so at most one pair per entry.

    A hub is the class with the fewest values of its own, so all copies of a text
    tend to meet the same one.  Pairs whose set sizes rule the similarity out are
    left out.
    """
    hubs = lists.groupBy("value").agg(F.min(F.struct("own", "class", "n")).alias("hub"))
    near = (F.least("n", "hub.n") >= F.greatest("n", "hub.n") * similarity) & (F.col("class") != F.col("hub.class"))
    return lists.join(hubs, "value").where(near).select(
        F.greatest("class", "hub.class").alias("a"), F.least("class", "hub.class").alias("b")).distinct()


def pairs_across_groups(lists: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``(a, b)`` that meet in a short list and are in different groups still."""
    short = (lists.where(F.col("size") <= LIST_PAIRS).join(roots, F.col("class") == F.col("node"), "left")
             .select("value", "class", "n", F.coalesce("root", "class").alias("root")))
    mixed = short.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = short.join(mixed.select("value"), "value")
    other = left.select("value", F.struct("class", "n", "root").alias("other"))
    near = F.least("n", "other.n") >= F.greatest("n", "other.n") * similarity
    return left.join(other, "value").where(near & (F.col("root") < F.col("other.root"))).select(
        F.greatest("class", "other.class").alias("a"), F.least("class", "other.class").alias("b")).distinct()


def _with_pivots(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """``(pivot, class, n, root)`` for the long lists that hold several groups; every class of a list meets its pivot."""
    long = (lists.where(F.col("size") > LIST_PAIRS).join(roots, F.col("class") == F.col("node"), "left")
            .select("value", "class", "n", "own", F.coalesce("root", "class").alias("root")))
    mixed = long.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                      F.min(F.struct("own", "class"))["class"].alias("pivot")).where("low < high")
    return long.join(mixed.select("value", "pivot"), "value").select("pivot", "class", "n", "root").distinct()


def _beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a class has beside its pivot, and how many of the pivot's shingles it lacks, by part of the hash range."""
    for batch in batches:
        missing, extra = [], []
        for i in range(batch.num_rows):
            own, pivot = (np.asarray(batch.column(name)[i].values) for name in ("set_a", "set_b"))
            extra.append(np.setdiff1d(own, pivot, assume_unique=True))
            missing.append(np.bincount(np.setdiff1d(pivot, own, assume_unique=True) & (PARTS - 1), minlength=PARTS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("pivot"), batch.column("class"), batch.column("n"), batch.column("root"),
             pa.array(missing, pa.list_(pa.int32())), pa.array(extra, pa.list_(pa.int64()))],
            names=["pivot", "class", "n", "root", "missing", "extra"])


def _band(size: Column) -> Column:
    """Sets of about the same size share a band."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / math.log(1.02)).cast("int")


def pairs_beside_pivots(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of classes in different groups that may be similar, judged by what they share with their pivot.

    Within the pivot, two sets have at most what is left when, in each part of the
    hash range, only the larger number of lacking shingles is taken away.  Beside
    it, they have at most the smaller number of shingles that are not one class's
    alone (``loose``).  Every member that is similar to the pivot comes out paired with it, which
    settles the rest of its group too.
    """
    schema = "pivot long, class long, n long, root long, missing array<int>, extra array<long>"
    compared = stage(members.join(sets.toDF("class", "set_a"), "class").join(sets.toDF("pivot", "set_b"), "pivot")
                     .mapInArrow(_beside, schema), "pivot-overlaps")
    extra = compared.select("pivot", "class", F.explode("extra").alias("value")).withColumn(
        "copies", F.count("*").over(Window.partitionBy("pivot", "value")))
    loose = extra.where("copies > 1").groupBy("pivot", "class").agg(F.count("*").alias("loose"))
    pivots = compared.where("class = pivot").select("pivot", F.col("n").alias("pivot_n"), F.col("root").alias("pivot_root"))
    shared = F.col("n") - F.size("extra")
    known = stage(compared.withColumn("shared", shared).drop("extra").join(loose, ["pivot", "class"], "left").join(pivots, "pivot").withColumns({
        "loose": F.coalesce("loose", F.lit(0)),
        "similar": F.col("shared") * 100 >= percent * (F.col("n") + F.col("pivot_n") - F.col("shared"))}), "pivot-members")
    joined = known.where("similar AND root != pivot_root").select("pivot", "root").distinct()
    apart = known.where("root != pivot_root").join(joined, ["pivot", "root"], "left_anti")

    most = (F.col("shared") + F.col("loose")) * (100 + percent) / percent - F.col("n")  # size of the largest set that can be similar
    least = F.ceil(F.col("n") * percent / 100)
    sizes = F.explode(F.sequence(_band(least), _band(F.least(most, F.col("n") * 100 / percent))))
    about = F.struct("class", "n", "root", "missing", "loose")
    one = apart.where(most >= least).select("pivot", "pivot_n", sizes.alias("band"), about.alias("x"))
    other = known.join(apart.select("pivot", "class", F.lit(True).alias("apart")), ["pivot", "class"], "left").select(
        "pivot", _band(F.col("n")).alias("band"), about.alias("y"), "apart")
    lacking = F.aggregate(F.zip_with("x.missing", "y.missing", lambda a, b: F.greatest(a, b)), F.lit(0), lambda total, n: total + n)
    common = F.col("pivot_n") - lacking + F.least("x.loose", "y.loose")
    possible = ((common * 100 >= percent * (F.col("x.n") + F.col("y.n") - common)) & (F.col("x.root") != F.col("y.root"))
                & (F.col("apart").isNull() | (F.col("x.class") > F.col("y.class"))))
    found = one.join(other, ["pivot", "band"]).where(possible).select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
    to_pivot = known.where("similar AND root != pivot_root").select(F.col("class").alias("a"), F.col("pivot").alias("b"))
    both = found.unionByName(to_pivot)
    return both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _estimated(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose union sketch does not rule the similarity out."""
    def side(name: str) -> DataFrame:
        return classes.select(F.col("class").alias(name), F.col("sketch").alias(f"s_{name}"))

    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, SKETCH)
    both = F.size(F.array_intersect("union", F.array_intersect("s_a", "s_b")))
    enough = F.when(F.size("union") < SKETCH, F.size("union") * similarity).otherwise(_shared(SKETCH, similarity, 5.5))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("union", union)
            .where(both >= enough).select("a", "b"))


def _verified(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(name) for name in ("set_a", "set_b"))
        keep = []
        for i in range(batch.num_rows):
            x, y = (np.asarray(side[i].values) for side in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _full_sets(docs: DataFrame, needed: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """``(class, shingles)`` with the whole sets of the classes in ``needed``."""
    first = stage(needed.distinct().join(classes, "class").select("first_id").distinct(), "needed-documents")
    if first.count() <= SENT_IDS:  # then the texts need not be shuffled
        first = F.broadcast(first)
    texts = docs.select("doc_id", "text").join(first, F.col("doc_id") == F.col("first_id"), "left_semi")
    return stage(shingle_sets(texts, width, full=True).where("class IS NOT NULL").select("class", "shingles")
                 .dropDuplicates(["class"]), "full-sets")


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` whose full shingle sets are similar."""
    pairs = stage(_estimated(pairs, classes, percent / 100), "candidate-pairs")
    whole = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("class")), classes, width)
    return (pairs.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b")
            .mapInArrow(lambda batches: _verified(batches, percent), pairs.schema))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` per cent similar (Jaccard).

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest ``doc_id`` linked with it, directly or over others) and kept
    (``doc_id`` is that smallest one).  Words end at white space and ignore
    ASCII case.  A text of fewer than ``width`` words is one shingle.  Texts
    that are null or have no words link with nothing.  Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """
    similarity = percent / 100
    sets = stage(shingle_sets(docs, width), "sketches")
    worded = sets.where("class IS NOT NULL")
    classes = stage(worded.groupBy("class").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"),
                                                F.first("shingles").alias("sketch")), "sketch-classes")
    lists = _lists(classes, similarity)
    links = connected_components(_links(docs, classes, hub_pairs(lists, similarity), width, percent))
    more = pairs_across_groups(lists, links, similarity)
    unsettled = stage(_with_pivots(lists, links), "unsettled-classes")
    if not unsettled.isEmpty():
        whole = _full_sets(docs, unsettled.select("class"), classes, width)
        more = more.unionByName(pairs_beside_pivots(unsettled, whole, percent)).distinct()
    roots = connected_components(links.toDF("a", "b").unionByName(_links(docs, classes, more, width, percent)))
    firsts = stage(classes.join(roots, F.col("class") == F.col("node"), "left")
                   .select("class", "first_id", F.coalesce("root", "class").alias("root")), "class-roots")
    smallest = firsts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = firsts.join(smallest, "root").select("class", "component_id")
    found = worded.join(members, "class").select("doc_id", "n_shingles", "component_id")
    empty = sets.where("class IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(empty).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that a near duplicate with a smaller ``doc_id`` stands for."""
    dropped = near_duplicates(docs, width, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"), width=3, percent=85)
