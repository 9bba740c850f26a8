"""Customer profile reports from the lines of a customer CSV file.

Lines are split on every comma (the file has no quoting) and each field is
stripped of surrounding white space, tabs included.  A header line starts with
``User,`` and may recur, because several files are concatenated.  The reports
are: a semicolon-separated marketing file, each gender's share of the lines,
customers per join date and customers per state.

All parsing is native column expressions; counts are partial aggregates.  The
one-pass report parses once, cuts the lineage with a reliable checkpoint, and
derives every output from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veld.functions.rating import half_even_div
from veld.functions.text import hyphen_part, strip_ws
from veld.session import table_path, work_dir
from veld.sources import sinks
from veld.sources.files import strip_line_break
from veld.sources.tables import read_table

HEADER_PREFIX = "User,"
MARKETING_HEADER = "User;Gender;Age;Address;Date joined"
FIELD_NAMES = ["name", "gender", "age", "address", "date_joined"]


def split_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``line``, ``is_header`` and stripped ``fields`` for every input line."""
    line = strip_line_break(F.col(column))
    return lines.select(
        line.alias("line"),
        line.startswith(HEADER_PREFIX).alias("is_header"),
        F.transform(F.split(line, ","), lambda f: strip_ws(f)).alias("fields"),
    )


def _field(n: int) -> Column:
    return F.get(F.col("fields"), n - 1)


def _records(split: DataFrame, min_fields: int) -> DataFrame:
    return split.where(~F.col("is_header") & (F.size("fields") >= min_fields))


def parse_lines(lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """One row per non-header line with at least ``min_fields`` fields: the five text fields."""
    return _records(split_lines(lines), min_fields).select(
        *[_field(i + 1).alias(name) for i, name in enumerate(FIELD_NAMES)]
    )


def marketing_lines(split: DataFrame) -> DataFrame:
    """``name;gender;age;City,ST,Zip;yyyy-MM-dd`` per record; the header line per header."""
    record = F.concat_ws(
        ";",
        _field(1),
        F.lower(_field(2)),
        _field(3),
        F.translate(_field(4), "-", ","),
        F.translate(_field(5), "/", "-"),
    )
    value = F.when(F.col("is_header"), F.lit(MARKETING_HEADER)).when(F.size("fields") >= 5, record)
    return split.select(value.alias("value")).where(F.col("value").isNotNull())


def customers_by_join_date(split: DataFrame) -> DataFrame:
    """Customers per join date text (``/`` becomes ``-``)."""
    return (
        _records(split, 5)
        .groupBy(F.translate(_field(5), "/", "-").alias("date_joined"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customers_by_state(split: DataFrame) -> DataFrame:
    """Customers per second hyphen part of the address; lines without one are dropped."""
    state = hyphen_part(_field(4), 1)
    return (
        _records(split, 4)
        .select(state.alias("state"))
        .where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def category_share(df: DataFrame, col: str, digits: int = 2) -> DataFrame:
    """Rows per value of ``col`` (case kept) and each value's share, half-even to ``digits`` places.

    The total is a window sum over the already-aggregated counts, one row per
    distinct value, so no row-level data is gathered in one place.  Shares are
    rounded on integers, so a tie is decided exactly.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    scale = 10**digits
    return counts.withColumn("__total", total).select(
        col, "customers", (half_even_div(F.col("customers") * scale, F.col("__total")) / scale).alias("share")
    )


def gender_counts(split: DataFrame) -> DataFrame:
    """Lines per gender value (field 2, case kept) with each value's share of all counted lines."""
    return category_share(_records(split, 2).select(_field(2).alias("gender")), "gender")


def gender_share(split: DataFrame) -> DataFrame:
    """Each gender value's share of the counted lines."""
    return gender_counts(split).select("gender", "share")


def share_map(split: DataFrame) -> DataFrame:
    """All gender shares as one map in one row (built from the per-value rows)."""
    shares = gender_share(split).where(F.col("gender").isNotNull())
    return shares.agg(F.map_from_entries(F.collect_list(F.struct("gender", "share"))).alias("shares"))


# ---------------------------------------------------------------- jobs


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_lines", ["value"])


def share_map_job(spark: SparkSession, base: str) -> DataFrame:
    """Every gender's share of all customer lines in one map, as a report page takes it."""
    return share_map(split_lines(_lines(spark, base)))


def profile_line_parse_job(spark: SparkSession, base: str) -> DataFrame:
    """The customer file's records as five text fields."""
    return parse_lines(_lines(spark, base))


def marketing_format_job(spark: SparkSession, base: str) -> DataFrame:
    """The marketing file, written as a text file set; returns its lines."""
    target = table_path(spark, base, "reports/marketing")
    sinks.write_lines(marketing_lines(split_lines(_lines(spark, base))), target)
    return spark.read.option("lineSep", "\n").text(target)


def customers_by_join_date_job(spark: SparkSession, base: str) -> DataFrame:
    """Customers per join date."""
    return customers_by_join_date(split_lines(_lines(spark, base)))


def customers_by_state_job(spark: SparkSession, base: str) -> DataFrame:
    """Customers per state."""
    return customers_by_state(split_lines(_lines(spark, base)))


def gender_share_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of each gender value."""
    return gender_share(split_lines(_lines(spark, base)))


def profile_reports_job(spark: SparkSession, base: str) -> DataFrame:
    """One scan of the customer file feeding all four reports.

    The parsed lines are checkpointed (reliably, in the session's checkpoint
    folder) so the four writes read that copy instead of rescanning the input.
    Returns the three counts in one shape: ``report, item, customers, share``.
    """
    work_dir(spark)
    split = split_lines(_lines(spark, base)).checkpoint(eager=True)
    root = table_path(spark, base, "reports/profiles")
    sinks.write_lines(marketing_lines(split), f"{root}/marketing")
    genders = gender_counts(split).select(
        F.lit("gender_share").alias("report"), F.col("gender").alias("item"), "customers", "share"
    )
    dates = customers_by_join_date(split).select(
        F.lit("join_date").alias("report"), F.col("date_joined").alias("item"), "customers",
        F.lit(None).cast("double").alias("share"),
    )
    states = customers_by_state(split).select(
        F.lit("state").alias("report"), F.col("state").alias("item"), "customers",
        F.lit(None).cast("double").alias("share"),
    )
    for name, df in (("gender_share", genders), ("join_date", dates), ("state", states)):
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return spark.read.parquet(*[f"{root}/{n}" for n in ("gender_share", "join_date", "state")])


# ------------------------------------------------- reference SQL (DuckDB)

_SPLIT_SQL = r"""
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM profile_lines),
     s AS (SELECT line, starts_with(line, 'User,') AS is_header,
                  list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS fields
           FROM l)
"""

PARSED_PROFILE_FIELDS_SQL = _SPLIT_SQL + r"""
SELECT fields[1] AS name, fields[2] AS gender, fields[3] AS age, fields[4] AS address, fields[5] AS date_joined
FROM s WHERE NOT is_header AND len(fields) >= 5
"""

MARKETING_LINES_SQL = _SPLIT_SQL + r"""
SELECT CASE WHEN is_header THEN 'User;Gender;Age;Address;Date joined'
            ELSE concat_ws(';', fields[1], lower(fields[2]), fields[3], replace(fields[4], '-', ','),
                           replace(fields[5], '/', '-')) END AS value
FROM s WHERE is_header OR len(fields) >= 5
"""

CUSTOMERS_PER_JOIN_DATE_SQL = _SPLIT_SQL + r"""
SELECT replace(fields[5], '/', '-') AS date_joined, COUNT(*) AS customers
FROM s WHERE NOT is_header AND len(fields) >= 5 GROUP BY 1
"""

CUSTOMERS_PER_STATE_SQL = _SPLIT_SQL + r"""
SELECT string_split(fields[4], '-')[2] AS state, COUNT(*) AS customers
FROM s WHERE NOT is_header AND len(fields) >= 4 AND len(string_split(fields[4], '-')) >= 2 GROUP BY 1
"""

GENDER_SHARES_SQL = _SPLIT_SQL + r"""
, g AS (SELECT fields[2] AS gender, COUNT(*) AS c FROM s WHERE NOT is_header AND len(fields) >= 2 GROUP BY 1),
     t AS (SELECT gender, c, SUM(c) OVER () AS n FROM g)
SELECT gender, ((100 * c) // n + CASE WHEN 2 * ((100 * c) % n) > n
                                      OR (2 * ((100 * c) % n) = n AND ((100 * c) // n) % 2 = 1)
                                      THEN 1 ELSE 0 END) / 100.0 AS share
FROM t
"""

PROFILE_REPORT_COUNTS_SQL = _SPLIT_SQL + r"""
, g AS (SELECT fields[2] AS item, COUNT(*) AS c FROM s WHERE NOT is_header AND len(fields) >= 2 GROUP BY 1),
     t AS (SELECT item, c, SUM(c) OVER () AS n FROM g)
SELECT 'gender_share' AS report, item, c AS customers,
       ((100 * c) // n + CASE WHEN 2 * ((100 * c) % n) > n
                              OR (2 * ((100 * c) % n) = n AND ((100 * c) // n) % 2 = 1)
                              THEN 1 ELSE 0 END) / 100.0 AS share
FROM t
UNION ALL
SELECT 'join_date', replace(fields[5], '/', '-'), COUNT(*), NULL
FROM s WHERE NOT is_header AND len(fields) >= 5 GROUP BY 2
UNION ALL
SELECT 'state', string_split(fields[4], '-')[2], COUNT(*), NULL
FROM s WHERE NOT is_header AND len(fields) >= 4 AND len(string_split(fields[4], '-')) >= 2 GROUP BY 2
"""
