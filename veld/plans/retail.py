"""Retail ETL: shoppers, their purchases and the stores they buy at.

Raw extracts are cast to declared types, stamped with a load time, gated on
their schema and stored as daily snapshots; reports join orders to users and
stores and count purchases.  Extracts repeat rows, so every join input is
de-duplicated first ("exact repeated rows count once").

Scale notes: ``stores`` is a small dimension; Spark broadcasts it only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
shuffles.  A shopper with very many orders is one hot join key; adaptive skew
join splits that partition, and every count is a partial (map-side) aggregate.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.functions.text import province
from veld.functions.time import ntz_literal, whole_seconds
from veld.operators.dedup import distinct_rows
from veld.operators.schema import check_schema, mismatch_frame, require_keys, schema_mismatches
from veld.session import table_path, use_utc
from veld.sources import sinks
from veld.sources.files import read_csv, read_documents, read_parquet_day
from veld.sources.tables import read_table, table_uri

DEFAULT_SNAPSHOT_DATE = "2026-03-10"
DEFAULT_LOAD_TIME = "2026-03-10 06:00:00"
DEFAULT_DAY = "2025-06-15"

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("date_joined", T.TimestampNTZType()),
    ]
)
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_list", T.StringType()),
        T.StructField("date_purchased", T.TimestampNTZType()),
        T.StructField("store_id", T.LongType()),
    ]
)
STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("hours", T.StringType()),
    ]
)
STORE_DOC_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("hours", T.StringType()),
    ]
)
INGEST = T.StructField("_ingest_time", T.TimestampNTZType())


def with_ingest(schema: T.StructType) -> T.StructType:
    """The schema with the load-time column appended."""
    return T.StructType(list(schema.fields) + [INGEST])


# ---------------------------------------------------------------- load steps


def add_ingest_time(df: DataFrame, at: str | dt.datetime | None = None, name: str = "_ingest_time") -> DataFrame:
    """Stamp one load time on every row (``at``, or the query's current time)."""
    stamp = ntz_literal(at) if at is not None else F.localtimestamp()
    return df.withColumn(name, stamp)


def _conform(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """The given columns, as far as ``df`` has them; the schema gate reports those it lacks."""
    return df.select(*[column.alias(name) for name, column in columns.items() if name in df.columns])


def conform_users(df: DataFrame) -> DataFrame:
    """Users cast to the declared types, join time cut to whole seconds."""
    return _conform(df, {
        "user_id": F.col("user_id").cast("long"),
        "name": F.col("name").cast("string"),
        "gender": F.col("gender").cast("string"),
        "age": F.col("age").cast("long"),
        "address": F.col("address").cast("string"),
        "date_joined": whole_seconds(F.col("date_joined").cast("timestamp_ntz")),
    })


def conform_orders(df: DataFrame) -> DataFrame:
    """Orders cast to the declared types, purchase time cut to whole seconds."""
    return _conform(df, {
        "order_no": F.col("order_no").cast("long"),
        "user_id": F.col("user_id").cast("long"),
        "product_list": F.col("product_list").cast("string"),
        "date_purchased": whole_seconds(F.col("date_purchased").cast("timestamp_ntz")),
        "store_id": F.col("store_id").cast("long"),
    })


def conform_stores(df: DataFrame) -> DataFrame:
    """Stores with the text id read as an integer."""
    return _conform(df, {
        "store_id": F.col("store_id").cast("string").try_cast("long"),
        "name": F.col("name").cast("string"),
        "address": F.col("address").cast("string"),
        "hours": F.col("hours").cast("string"),
    })


def load_snapshot(spark: SparkSession, df: DataFrame, expected: T.StructType, target: str,
                  snapshot_date: str, at: str | None) -> DataFrame:
    """Stamp, gate and store one day's snapshot; return the rows stored for that day."""
    stamped = add_ingest_time(df, at)
    check_schema(stamped, expected)
    sinks.write_snapshot(stamped.select(*[f.name for f in expected.fields]), target, snapshot_date)
    return sinks.read_snapshot(spark, target, snapshot_date)


# ----------------------------------------------------------- transformations


def join_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with the columns of their user; null ``user_id`` never matches."""
    return orders.join(users, "user_id", "inner").select(*orders.columns, *[c for c in users.columns if c != "user_id"])


def store_provinces(stores: DataFrame) -> DataFrame:
    """Store id read as an integer, with the province from the address."""
    return stores.select(
        F.col("store_id").cast("string").try_cast("long").alias("store_id"),
        province("address").alias("province"),
    )


def loyalty(date_joined: str = "date_joined", date_purchased: str = "date_purchased"):
    """True when the user joined in the purchase's calendar year; false when unknown."""
    return F.coalesce(F.year(date_joined) == F.year(date_purchased), F.lit(False))


def sales_aggregated(users: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Purchases per day, province, store, gender and loyalty."""
    # Distinct whole rows first (a repeated extract row counts once), then narrow.
    o = distinct_rows(orders.select(*[f.name for f in ORDERS_SCHEMA.fields])).select(
        "user_id", "date_purchased", "store_id"
    )
    u = distinct_rows(users.select(*[f.name for f in USERS_SCHEMA.fields])).select("user_id", "gender", "date_joined")
    joined = o.join(u, "user_id").join(store_provinces(stores), "store_id")
    return (
        joined.where(F.col("date_purchased").isNotNull() & F.col("gender").isNotNull())
        .groupBy(
            F.to_date("date_purchased").alias("date_purchased"),
            "province",
            "store_id",
            "gender",
            loyalty().alias("loyalty"),
        )
        .agg(F.count(F.lit(1)).alias("total_purchases"))
    )


def purchases_per_user(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct purchases per user that exists; users without purchases are absent."""
    known = users.select("user_id").where(F.col("user_id").isNotNull())
    # Counted before the join, so a user with very many orders is one row there.
    counts = distinct_rows(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("purchase_count"))
    return counts.join(known, "user_id", "left_semi")


def purchases_by_day_gender(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Joined purchases per purchase date and gender."""
    joined = join_users(distinct_rows(orders), distinct_rows(users))
    return (
        joined.where(F.col("date_purchased").isNotNull() & F.col("gender").isNotNull())
        .groupBy(F.to_date("date_purchased").alias("date_purchased"), "gender")
        .agg(F.count(F.lit(1)).alias("total_purchases"))
    )


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """How many of the shoppers who joined in a month buy in each month since.

    A shopper's cohort is the month of its earliest join date.  Orders without a
    date, without a shopper or from before the cohort month do not count.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    joined = (require_keys(users, ["user_id", "date_joined"]).groupBy("user_id")
              .agg(month(F.min("date_joined")).alias("cohort_month")))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per order first, so a shopper with very many orders meets the join aggregated.
    bought = (require_keys(orders, ["user_id", "date_purchased"])
              .select("user_id", "order_no", month("date_purchased").alias("month")).distinct())
    active = (bought.join(joined, "user_id").where("month >= cohort_month")
              .withColumn("months_since_join", F.months_between("month", "cohort_month").cast("int")))
    # Distinct shoppers and distinct orders, each by a plain two-step count.
    keys = ["cohort_month", "months_since_join"]
    shoppers = active.select(*keys, "user_id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("active_shoppers"))
    numbers = active.select(*keys, "order_no").distinct().groupBy(*keys).agg(F.count("order_no").alias("orders"))
    return shoppers.join(numbers, keys).join(sizes, "cohort_month").select(
        *keys, "cohort_size", "active_shoppers", "orders", (F.col("active_shoppers") / F.col("cohort_size")).alias("retention"))


def purchases_with_stores(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders with their store's id and province."""
    return orders.select("order_no", "user_id", "date_purchased", "store_id").join(
        store_provinces(stores), "store_id"
    ).select("order_no", "user_id", "date_purchased", "store_id", "province")


def loyalty_flags(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Joined purchases with the same-year loyalty flag."""
    joined = join_users(distinct_rows(orders), distinct_rows(users))
    return joined.select("order_no", "user_id", "date_joined", "date_purchased", loyalty().alias("loyalty"))


def wide_sales(users: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders with all user and store columns (store name and address renamed)."""
    s = stores.select(
        F.col("store_id").cast("string").try_cast("long").alias("store_id"),
        F.col("name").alias("store_name"),
        F.col("address").alias("store_address"),
        "hours",
    )
    return join_users(distinct_rows(orders), distinct_rows(users)).join(s, "store_id").select(
        "order_no", "user_id", "product_list", "date_purchased", "store_id", "name", "gender", "age", "address",
        "date_joined", "store_name", "store_address", "hours",
    )


# ---------------------------------------------------------------- jobs


def _shoppers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shoppers")


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchases")


def _stores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stores")


def shoppers_snapshot_load(spark: SparkSession, base: str, snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
                           at: str | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """Cast, stamp, gate and store the day's users; returns the stored day."""
    use_utc(spark)
    target = table_path(spark, base, "snapshots/users")
    return load_snapshot(spark, conform_users(_shoppers(spark, base)), with_ingest(USERS_SCHEMA), target,
                         snapshot_date, at)


def purchases_snapshot_load(spark: SparkSession, base: str, snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
                            at: str | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """Cast, stamp, gate and store the day's orders; returns the stored day."""
    use_utc(spark)
    target = table_path(spark, base, "snapshots/orders")
    return load_snapshot(spark, conform_orders(_purchases(spark, base)), with_ingest(ORDERS_SCHEMA), target,
                         snapshot_date, at)


def load_store_documents(spark: SparkSession, uri: str, target: str, snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
                         at: str | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every document of a JSON store collection, id cast to integer, stamped, gated, stored."""
    use_utc(spark)
    docs = read_documents(spark, uri, STORE_DOC_SCHEMA)
    return load_snapshot(spark, conform_stores(docs), with_ingest(STORES_SCHEMA), target, snapshot_date, at)


def stores_snapshot(spark: SparkSession, base: str, snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
                    at: str | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """Store snapshot straight from the landed store table."""
    target = table_path(spark, base, "snapshots/stores")
    return load_snapshot(spark, conform_stores(_stores(spark, base)), with_ingest(STORES_SCHEMA), target,
                         snapshot_date, at)


def sales_aggregated_job(spark: SparkSession, base: str, snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
                         at: str | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """Daily sales report: snapshot the inputs, aggregate the day's snapshots, snapshot the result."""
    use_utc(spark)
    # The three loads are independent small jobs; submitting them together
    # lets the scheduler run them side by side instead of one after another.
    loads = (shoppers_snapshot_load, purchases_snapshot_load, stores_snapshot)
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = [pool.submit(load, spark, base, snapshot_date, at) for load in loads]
        users, orders, stores = [f.result().drop("snapshot_date", "_ingest_time") for f in futures]
    result = sales_aggregated(users, orders, stores)
    target = table_path(spark, base, "reports/sales_aggregated")
    sinks.write_snapshot(result, target, snapshot_date)
    return sinks.read_snapshot(spark, target, snapshot_date).drop("snapshot_date")


def _csv_report(spark: SparkSession, df: DataFrame, target: str, schema: str) -> DataFrame:
    sinks.write_csv(df, target)
    return spark.read.schema(schema).option("header", True).csv(target)


def cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    """Retention of every monthly cohort of shoppers."""
    return cohort_retention(read_table(spark, base, "shoppers"), read_table(spark, base, "purchases"))


def purchases_per_user_job(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per user, written as a header CSV report (replacing earlier output)."""
    use_utc(spark)
    df = purchases_per_user(_shoppers(spark, base), _purchases(spark, base))
    return _csv_report(spark, df, table_path(spark, base, "reports/purchases_per_user"),
                       "user_id bigint, purchase_count bigint")


def purchases_by_day_gender_job(spark: SparkSession, base: str) -> DataFrame:
    """Purchases per day and gender, written as a header CSV report."""
    use_utc(spark)
    df = purchases_by_day_gender(_shoppers(spark, base), _purchases(spark, base))
    return _csv_report(spark, df, table_path(spark, base, "reports/purchases_by_day_gender"),
                       "date_purchased date, gender string, total_purchases bigint")


def purchases_with_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders joined to distinct users."""
    use_utc(spark)
    return join_users(distinct_rows(_purchases(spark, base)), distinct_rows(_shoppers(spark, base)))


def purchases_with_stores_job(spark: SparkSession, base: str) -> DataFrame:
    """Orders (repeats kept) joined to their store."""
    use_utc(spark)
    return purchases_with_stores(_purchases(spark, base), _stores(spark, base))


def loyalty_flag_job(spark: SparkSession, base: str) -> DataFrame:
    """Loyalty flag of every joined purchase."""
    use_utc(spark)
    return loyalty_flags(_shoppers(spark, base), _purchases(spark, base))


def parquet_day_scan_job(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day of orders; the day bound is pushed into the Parquet scan."""
    use_utc(spark)
    return read_parquet_day(spark, table_uri(base, "purchases"), "date_purchased", day)


def schema_gate_job(spark: SparkSession, base: str) -> DataFrame:
    """Every mismatch between the landed users and the declared users schema."""
    actual = _shoppers(spark, base).schema
    return mismatch_frame(spark, schema_mismatches(actual, with_ingest(USERS_SCHEMA)))


def extract_users_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Users from a header CSV with ``#`` comment lines, typed by the declared schema."""
    return read_csv(spark, uri, USERS_SCHEMA, sep=",", comment="#")


def join_load(spark: SparkSession, users_csv: str, orders_parquet: str, stores_json: str, target: str) -> DataFrame:
    """Extract users (CSV), orders (Parquet) and stores (JSON documents), join them and replace ``target``."""
    use_utc(spark)
    users = extract_users_csv(spark, users_csv)
    orders = spark.read.parquet(orders_parquet)
    stores = read_documents(spark, stores_json, STORE_DOC_SCHEMA).drop("_doc_id")
    sinks.replace_table(wide_sales(users, orders, stores), target)
    return spark.read.parquet(target)


# ------------------------------------------------- reference SQL (DuckDB)

SALES_PER_DAY_PROVINCE_STORE_GENDER_LOYALTY_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM shoppers),
     o AS (SELECT DISTINCT * FROM purchases),
     s AS (SELECT TRY_CAST(store_id AS BIGINT) AS store_id,
                  regexp_replace(string_split(address, ',')[-1], '^\s+|\s+$', '', 'g') AS province
           FROM stores)
SELECT CAST(o.date_purchased AS DATE) AS date_purchased, s.province, o.store_id, u.gender,
       COALESCE(year(u.date_joined) = year(o.date_purchased), false) AS loyalty,
       COUNT(*) AS total_purchases
FROM o JOIN u ON o.user_id = u.user_id JOIN s ON o.store_id = s.store_id
WHERE o.date_purchased IS NOT NULL AND u.gender IS NOT NULL
GROUP BY ALL
"""

PURCHASES_PER_USER_SQL = r"""
SELECT user_id, COUNT(*) AS purchase_count
FROM (SELECT DISTINCT * FROM purchases) o
WHERE user_id IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

PURCHASES_PER_DAY_GENDER_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM shoppers), o AS (SELECT DISTINCT * FROM purchases)
SELECT CAST(o.date_purchased AS DATE) AS date_purchased, u.gender, COUNT(*) AS total_purchases
FROM o JOIN u ON o.user_id = u.user_id
WHERE o.date_purchased IS NOT NULL AND u.gender IS NOT NULL
GROUP BY ALL
"""

ORDERS_WITH_USERS_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM shoppers), o AS (SELECT DISTINCT * FROM purchases)
SELECT o.order_no, o.user_id, o.product_list, o.date_purchased, o.store_id,
       u.name, u.gender, u.age, u.address, u.date_joined
FROM o JOIN u ON o.user_id = u.user_id
"""

ORDERS_WITH_STORE_PROVINCE_SQL = r"""
SELECT p.order_no, p.user_id, p.date_purchased, p.store_id,
       regexp_replace(string_split(s.address, ',')[-1], '^\s+|\s+$', '', 'g') AS province
FROM purchases p JOIN stores s ON p.store_id = TRY_CAST(s.store_id AS BIGINT)
"""

ORDERS_LOYALTY_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM shoppers), o AS (SELECT DISTINCT * FROM purchases)
SELECT o.order_no, o.user_id, u.date_joined, o.date_purchased,
       COALESCE(year(u.date_joined) = year(o.date_purchased), false) AS loyalty
FROM o JOIN u ON o.user_id = u.user_id
"""

ORDERS_OF_ONE_DAY_SQL = r"""
SELECT * FROM purchases WHERE CAST(date_purchased AS DATE) = DATE '2025-06-15'
"""

USERS_SNAPSHOT_SQL = r"""
SELECT user_id, name, gender, age, address, date_trunc('second', date_joined) AS date_joined,
       TIMESTAMP '2026-03-10 06:00:00' AS _ingest_time, DATE '2026-03-10' AS snapshot_date
FROM shoppers
"""

ORDERS_SNAPSHOT_SQL = r"""
SELECT order_no, user_id, product_list, date_trunc('second', date_purchased) AS date_purchased, store_id,
       TIMESTAMP '2026-03-10 06:00:00' AS _ingest_time, DATE '2026-03-10' AS snapshot_date
FROM purchases
"""

STORES_SNAPSHOT_SQL = r"""
SELECT TRY_CAST(store_id AS BIGINT) AS store_id, name, address, hours,
       TIMESTAMP '2026-03-10 06:00:00' AS _ingest_time, DATE '2026-03-10' AS snapshot_date
FROM stores
"""

WIDE_SALES_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM shoppers), o AS (SELECT DISTINCT * FROM purchases)
SELECT o.order_no, o.user_id, o.product_list, o.date_purchased, o.store_id,
       u.name, u.gender, u.age, u.address, u.date_joined,
       s.name AS store_name, s.address AS store_address, s.hours
FROM o JOIN u ON o.user_id = u.user_id JOIN stores s ON o.store_id = TRY_CAST(s.store_id AS BIGINT)
"""

USERS_SCHEMA_GATE_SQL = r"""
SELECT '_ingest_time' AS column_name, 'timestamp_ntz' AS expected_type,
       CAST(NULL AS VARCHAR) AS actual_type, 'missing' AS problem
"""

COHORT_RETENTION_SQL = r"""
WITH j AS (SELECT user_id, CAST(date_trunc('month', min(date_joined)) AS DATE) AS cohort_month FROM shoppers
           WHERE user_id IS NOT NULL AND date_joined IS NOT NULL GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM j GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, CAST(date_purchased AS DATE))::INT AS months_since_join, cohort_size,
       count(DISTINCT user_id) AS active_shoppers, count(DISTINCT order_no) AS orders,
       count(DISTINCT user_id) / cohort_size::DOUBLE AS retention
FROM purchases JOIN j USING (user_id) JOIN s USING (cohort_month)
WHERE date_purchased >= cohort_month GROUP BY 1, 2, 3
"""
