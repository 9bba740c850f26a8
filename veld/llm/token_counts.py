"""Token counts of the documents in flat token files.

Such a file is nothing but token ids of fixed width, with an end-of-document id
after each document, and no index.  Files are cut into blocks.  Each block is
searched for the id on its own; a running sum and maximum over the blocks of a
file then tell how many documents ended before a block, and where the one that
runs into it began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_TOKENS = 1 << 19


def _ends(batches: Iterator[pa.RecordBatch], end_id: int, width: int) -> Iterator[pa.RecordBatch]:
    """Place in the file of each end-of-document id of a block; the end of a file also ends a document."""
    for batch in batches:
        found = []
        for block, first, total in zip(batch.column("block"), *(batch.column(c).to_pylist() for c in ("first", "total"))):
            ids = np.frombuffer(block.as_buffer(), f"<u{width}")
            ends = np.flatnonzero(ids == end_id) + first
            if first + len(ids) == total and ids[-1] != end_id:
                ends = np.append(ends, total)
            found.append(ends)
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("first"), pa.array(found, pa.list_(pa.int64()))],
                                         names=["file", "first", "ends"])


def count_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2) -> DataFrame:
    """One row per document in the token files under ``path``: file, document (from 0), start, n_tokens.

    ``width`` is the bytes of an id, little-endian.  ``start`` is the document's
    first place in its file; its end-of-document id is not counted.  A last
    document without that id counts too, and an empty file has no document.
    Bytes after the last whole id are ignored.  A file is read as one row, so
    write corpora as many part files, each well below 2 GB.
    """
    total = F.floor(F.length("content") / width)
    starts = F.sequence(F.lit(0).cast("long"), total - 1, F.lit(BLOCK_TOKENS).cast("long"))
    cut = lambda first: F.struct(first.alias("first"), F.substring(
        F.col("content"), (first * width + 1).cast("int"),
        F.least(F.lit(BLOCK_TOKENS), F.col("total") - first).cast("int") * width).alias("block"))
    blocks = (spark.read.format("binaryFile").load(path).where(F.col("length") >= width)
              .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content", total.alias("total"))
              .select("file", "total", F.inline(F.transform(starts, cut))))
    ends = blocks.mapInArrow(lambda batches: _ends(batches, end_id, width), "file string, first long, ends array<long>")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = ends.withColumns({"documents": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
                                 "last": F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1))})
    previous = F.when(F.col("i") == 0, F.col("last")).otherwise(F.get("ends", F.col("i") - 1))
    return (stitched.select("*", F.posexplode("ends").alias("i", "end"))
            .select("file", (F.col("documents") + F.col("i")).alias("document"), (previous + 1).alias("start"),
                    (F.col("end") - previous - 1).alias("n_tokens")))
