"""Exact de-duplication against a persistent digest index.

The index is a table bucketed and sorted by digest, with one row per distinct
text.  A new batch is reduced to one row per digest, compared with the index by
a sort-merge anti-join that does not move the index, and what is new is
appended.  Two texts are equal when they match after white space is deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veld.llm.staging import new_folder, stage
from veld.sources.tables import read_table
from veld.streaming.batches import table_exists

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


class DigestIndex:
    """Digests of all texts seen so far, with the document that stands for each.

    ``path`` is the index's folder; an existing index there is opened with the
    number of buckets that it was made with.  Size ``buckets`` so that one bucket
    of digests fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint"):
        layout = f"{path}/_layout"  # readers of the index skip it
        if table_exists(spark, layout):
            buckets = spark.read.parquet(layout).first()["buckets"]
        else:
            spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(layout)
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, docs: DataFrame) -> DataFrame:
        """Add ``docs`` (``doc_id``, ``text``) and return a decision for each row.

        Columns: doc_id, text_sha256, keep_id, group_size (rows of this batch
        with the text), kept.  A text known from an earlier batch keeps its
        earlier document, so a batch that is added again, say after a crash, gets
        the decisions that it had.  Within a batch the row with the most code points
        stays, then the smallest ``doc_id`` (null last).  Rows repeated whole
        get the same decision.  An empty batch changes nothing.
        """
        rows = stage(docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                                 text_digest(F.col("text")).alias("digest")), "digests")
        best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id"))["doc_id"]
        groups = rows.groupBy("digest").agg(best.alias("first_id"), F.count("*").alias("group_size"))
        index = self.spark.table(self.table)
        known = groups.join(index, "digest").select("digest", "group_size", "keep_id", F.lit(False).alias("new"))
        fresh = groups.join(index, "digest", "left_anti").select(
            "digest", "group_size", F.col("first_id").alias("keep_id"), F.lit(True).alias("new"))
        decided = stage(known.unionByName(fresh), "digest-groups")
        (decided.where("new").select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.insertInto(self.table))
        return rows.join(decided, "digest").select(
            "doc_id", F.col("digest").alias("text_sha256"), "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def keep_first(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stand for their text in ``index``, one per text, with all their columns."""
    kept = index.add(docs).where("kept").select(F.col("text_sha256").alias("_digest"), F.col("doc_id").alias("_id")).distinct()
    # Texts are dealt by digest alone, for the join and for removing repeated rows.
    chosen = docs.withColumn("_digest", text_digest(F.col("text"))).join(kept, "_digest").where(F.col("doc_id").eqNullSafe(F.col("_id")))
    return chosen.dropDuplicates(["_digest"]).select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    index = DigestIndex(spark, new_folder(spark, "digest-index"))
    return index.add(read_table(spark, tables, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS n,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents),
g AS (SELECT text_sha256, first(doc_id ORDER BY n DESC, doc_id NULLS LAST) AS keep_id, count(*) AS group_size
      FROM d GROUP BY 1)
SELECT doc_id, text_sha256, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept FROM d JOIN g USING (text_sha256)
"""
