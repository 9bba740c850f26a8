"""Periods of validity: from a change log to periods, to one holder at a time, to facts matched with it.

Every step is split by time or by position, so a key with a very long history,
or a number that very many accounts hold at once, is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veld.functions.time import time_bucket
from veld.operators.ordered import number_rows
from veld.session import work_dir

FOREVER = "9999-12-31 00:00:00"  # end of what is still valid
SPAN = 100_000  # positions of the log that one task orders at a time


def version_periods(versions: DataFrame, key: str, order: str, since: str) -> DataFrame:
    """Each version with ``valid_from`` and ``valid_to``: when it is the newest of its key by ``order``.

    ``order`` is a whole number, different for each version of a key.  A version
    counts from its ``since`` until the first ``since`` of any newer version; if
    that came no later, its period is empty (both ends equal).
    """
    spans = versions.withColumn("__span", F.floor(F.col(order) / SPAN))
    firsts = spans.groupBy(key, "__span").agg(F.min(since).alias("__first"))
    newer = lambda *keys, by: Window.partitionBy(*keys).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)
    after = firsts.withColumn("__after", F.min("__first").over(newer(key, by="__span"))).drop("__first")
    until = F.least(F.min(since).over(newer(key, "__span", by=order)), "__after", F.lit(FOREVER).cast("timestamp_ntz"))
    return (spans.join(after, [key, "__span"]).withColumn("valid_from", F.col(since))
            .withColumn("valid_to", F.greatest(until, since)).drop("__span", "__after"))


def one_at_a_time(periods: DataFrame, key: str, rank: str, value: str) -> DataFrame:
    """``(key, valid_from, value)``: from when on which ``value`` counts, if the period of highest ``rank`` wins.

    ``value`` is null from when on no period holds.  The ends of a key's periods
    are numbered.  A period is then a range of numbers, stored as a few aligned
    blocks of 1, 2, 4, ... numbers, and every number looks up the winner of the
    blocks around it.  So ``n`` periods that all overlap cost ``n log n`` rows.
    """
    periods = periods.where("valid_from < valid_to")
    ends = periods.select(key, F.explode(F.array("valid_from", "valid_to")).alias("at")).distinct()
    work_dir(periods.sparkSession)
    numbered = number_rows(ends, [key], ["at"], "at").withColumnRenamed("__ord", "place").checkpoint()
    place = lambda end, name: numbered.select(key, F.col("at").alias(end), F.col("place").alias(name))
    ranges = periods.join(place("valid_from", "i"), [key, "valid_from"]).join(place("valid_to", "j"), [key, "valid_to"])
    blocks = F.expr("""filter(flatten(transform(sequence(0, 62), level -> array(
        struct(level, ceil(i / double(shiftleft(1L, level))) AS block, true AS left),
        struct(level, shiftright(j, level) - 1 AS block, false AS left)))),
        b -> ceil(i / double(shiftleft(1L, b.level))) < shiftright(j, b.level) AND (b.block % 2 = 1) = b.left)""")
    winners = (ranges.select(key, F.explode(blocks).alias("b"), F.struct(rank, value).alias("holder"))
               .groupBy(key, "b.level", "b.block").agg(F.max("holder").alias("holder")))
    levels = winners.groupBy(key).agg(F.max("level").alias("top"))
    around = numbered.join(levels, key).select(key, "at", F.explode(F.sequence(F.lit(0), "top")).alias("level"), "place")
    around = around.withColumn("block", F.expr("shiftright(place, level)")).drop("place")
    found = around.join(winners, [key, "level", "block"], "left").groupBy(key, "at").agg(F.max("holder").alias("holder"))
    return found.select(key, F.col("at").alias("valid_from"), F.col(f"holder.{value}").alias(value))


def with_latest(facts: DataFrame, marks: DataFrame, key: str, ts: str, since: str, value: str, bucket: str = "1 hour") -> DataFrame:
    """``facts`` with the ``value`` of the key's latest mark at or before ``ts``; null if there is none, or no ``ts``.

    Marks are ``(key, since, value)``, at most one at a time per key.  Facts and
    marks meet per key and time bucket; a small row per bucket carries the last
    mark on to later ones.
    """
    names = facts.columns
    own = facts.withColumns({"__at": F.col(ts), "__mark": F.lit(None).cast("timestamp_ntz"), "__value": F.lit(None).cast(marks.schema[value].dataType)})
    other = marks.select(key, F.col(since).alias("__at"), F.col(since).alias("__mark"), F.col(value).alias("__value"))
    both = own.unionByName(other, allowMissingColumns=True).withColumn("__bucket", time_bucket("__at", bucket))
    work_dir(facts.sparkSession)
    both = both.repartition(key, "__bucket").checkpoint()  # read twice below
    state = lambda: F.struct("__mark", "__value")
    last = both.groupBy(key, "__bucket").agg(F.max(F.when(F.col("__mark").isNotNull(), state())).alias("__last"))
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "__bucket", F.max("__last").over(before).alias("__carried"))
    within = Window.partitionBy(key, "__bucket").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.max(F.when(F.col("__mark").isNotNull(), state())).over(within)
    matched = both.withColumn("__here", here).where("__mark IS NULL").join(carried, [key, "__bucket"], "left")
    return matched.select(*names, F.coalesce("__here", "__carried")["__value"].alias(value))
