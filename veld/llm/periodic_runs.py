"""Stretches of text that repeat themselves word by word: repetition loops, copied lines, filler.

A run is a stretch of words with a period: words that far apart are identical.
Each batch of documents gets a suffix array of its words, and its LCP-interval
tree is walked bottom-up.  Every interval lists where its words occur and which
word stands to the left.  When two intervals join, neighbouring occurrences
with different left words form a maximal pair, which no word extends on either
side.  A pair whose distance is a small enough part of its length is a run as
it stands.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from veld.llm.words import small_batches

MIN_WORDS, MIN_REPEATS = 6, 4
BATCH_BYTES = 4 << 20  # of text in one suffix array; a longer text has its own

RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``(words, bounds)``: text ``i`` has the words ``words[bounds[i]:bounds[i + 1]]``.  Words end at white space."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    pieces = lists.flatten()
    is_word = np.asarray(pc.not_equal(pieces, ""))
    counts = np.concatenate([[0], np.cumsum(is_word)])
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lists), np.int64))])
    return pieces.filter(pa.array(is_word)), counts[ends]


def prefix_ranks(keys: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until every suffix has a rank of its own.

    ``keys`` are the words as numbers, different in each text; ``ends`` is where
    each word's text ends.  Equal prefixes share the rank of the first of them.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]))
    sizes = np.diff(np.append(heads, n))
    rank = np.empty(n + 1, np.int32)
    rank[n] = -1
    rank[order] = np.repeat(heads, sizes)
    levels, width = [rank], 1
    tied = order[np.repeat(sizes > 1, sizes)]
    while len(tied):
        follow = tied + width
        follow = np.where(follow < ends[tied], rank[np.minimum(follow, n)].astype(np.int64) + 1, 0)
        key = rank[tied].astype(np.int64) * (n + 1) + follow
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        group = key // (n + 1)  # the shared rank so far is also the first place of the group
        opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        place = group + np.arange(len(tied)) - np.repeat(opens, np.diff(np.append(opens, len(tied))))
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(heads, len(tied)))
        rank = rank.copy()
        rank[tied] = np.repeat(place[heads], sizes)
        levels.append(rank)
        tied = tied[np.repeat(sizes > 1, sizes)]
        width *= 2
    return levels


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and at ``b`` have in common."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        length += (levels[level][a + length] == levels[level][b + length]).astype(np.int64) << level
    return length


def maximal_pairs(places: list[int], shared: list[int], left: list[int], min_words: int, min_repeats: int) -> list[tuple]:
    """``(start, length, period)`` of the maximal pairs that are close enough to be runs.

    ``places`` are suffixes in sorted order; ``shared[i]`` words are common to
    the i-th and the next.  ``left`` is the word before each place.  Only
    neighbouring occurrences are paired: between two that are one period apart
    there is never a third, or the period would be shorter.
    """
    found, open_ = [], []  # open intervals: words shared with what follows, sorted occurrences
    for place, following in zip(places, shared):
        here = [place]
        while open_ and open_[-1][0] >= following:
            depth, there = open_.pop()
            few, many = (here, there) if len(here) < len(there) else (there, here)
            for one in few:
                at = bisect_left(many, one)
                for other in many[max(at - 1, 0):at + 1]:
                    period = abs(one - other)
                    if ((min_repeats - 1) * period <= depth >= min_words - period) and left[one] != left[other]:
                        found.append((min(one, other), depth + period, period))
            if len(few) == 1:
                many.insert(bisect_left(many, few[0]), few[0])
            else:
                many += few
                many.sort()  # joins two sorted lists in linear time
            here = many
        if following:
            open_.append((following, here))
    return found


def find_runs(words: pa.Array, bounds: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start then period; starts count over all texts."""
    none = np.empty((0, 3), np.int64)
    if not len(words):
        return none
    ids = np.asarray(words.dictionary_encode().indices, np.int64)
    lengths = np.diff(bounds)
    keys = np.repeat(np.arange(len(lengths)), lengths) * (int(ids.max()) + 1) + ids
    levels = prefix_ranks(keys, np.repeat(bounds[1:], lengths))
    suffixes = np.empty(len(keys), np.int64)
    suffixes[levels[-1][:-1]] = np.arange(len(keys))
    # Both ends of a pair share this many words at least, so most suffixes need no interval.
    least = min(max(min_words - period, (min_repeats - 1) * period) for period in range(1, min_words + 1))
    level = min(least.bit_length(), len(levels)) - 1
    prefix = levels[level][suffixes]
    joined = np.flatnonzero(prefix[1:] == prefix[:-1])
    if not len(joined):
        return none
    shared = np.zeros(len(suffixes), np.int64)
    shared[joined] = common_words(levels, suffixes[joined], suffixes[joined + 1])
    shared[shared < least] = 0
    needed = (shared > 0) | np.concatenate([[False], shared[:-1] > 0])
    first = np.zeros(len(keys), bool)
    first[bounds[:-1][lengths > 0]] = True
    left = np.where(first, -1, np.concatenate([[-1], keys[:-1]]))
    pairs = maximal_pairs(suffixes[needed].tolist(), shared[needed].tolist(), left.tolist(), min_words, min_repeats)
    if not pairs:
        return none
    runs = np.array(pairs, np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period gives the same stretch again.
    smallest = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _with_runs(batches: Iterator[pa.RecordBatch], min_words: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", BATCH_BYTES):
        words, bounds = split_words(batch.column("text"))
        runs = find_runs(words, bounds, min_words, min_repeats)
        start, length, period = runs.T
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        kept = np.cumsum(edges[:-1]) == 0
        kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        kept_words = pa.ListArray.from_arrays(pa.array(kept_bounds.astype(np.int32)), words.filter(pa.array(kept)))
        once = pc.binary_join(kept_words, pa.scalar(" ", pa.large_string()))
        text = np.searchsorted(bounds, start, "right") - 1
        fields = [pa.array(start - bounds[text]), pa.array(length), pa.array(period)]
        offsets = np.searchsorted(start, bounds).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names=RUN.names))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), lists, once.cast(pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed_text"])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Every run of at least ``min_words`` words and ``min_repeats`` periods (3 or more) in each text.

    Returns one row per row of ``docs``, repeated ones too: doc_id, n_words,
    runs (start, length and smallest period in words, by start, then period) and
    collapsed_text, the words joined by a space, of each run only its first
    period.  Words end at white space and must be equal to the letter.  A null
    text counts as empty and gives no runs and an empty text.  Only ``doc_id``
    and ``text`` are read, so other columns may have any name.
    """
    if min_repeats < 3:
        raise ValueError("a run needs at least three periods")
    schema = StructType([docs.schema["doc_id"], StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)),
                         StructField("collapsed_text", StringType())])
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _with_runs(batches, min_words, min_repeats), schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Result of ``periodic_runs`` in fixed-size columns: the number of runs, the longest one, and digests."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"),
                                                                 (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("longest.length * 1000 div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
