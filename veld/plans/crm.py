"""CRM change log to current tables, a flattened account view and running balances.

``crm_changes`` is a change-data-capture log of three tables (accounts,
addresses, devices): ``lsn`` orders the log, ``op`` is r (snapshot), c, u or d,
and ``before``/``after`` are JSON row images.  An event can be delivered twice
(same lsn).  Current state is "latest write wins" per key, and a delete removes
the key until it is written again.  A device keeps the account of its first
write (after its latest delete).

Every step is a hash aggregate per key (``max(struct(lsn, ...))``), so repeated
deliveries and a key with a long history are combined map-side; no window
holds a key's whole history.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.operators.dedup import last_per_key
from veld.plans.forex import HOURLY_ZAR_TO_WAK_SQL, conversion_rates
from veld.plans.forex import ticks as fx_ticks
from veld.plans.telecom import HOURLY_ZAR_COST_SQL, cdr_data, cdr_voice, hourly_usage_cost
from veld.session import table_path, use_utc, work_dir
from veld.sources import sinks
from veld.sources.tables import read_table

ACCOUNT_IMAGE = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("modified_ts", T.StringType()),
    ]
)
ADDRESS_IMAGE = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("street_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("modified_ts", T.StringType()),
    ]
)
DEVICE_IMAGE = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("modified_ts", T.StringType()),
    ]
)
IMAGES = {"accounts": ACCOUNT_IMAGE, "addresses": ADDRESS_IMAGE, "devices": DEVICE_IMAGE}
WRITE_OPS = ("r", "c", "u")


def changes(spark: SparkSession, base: str) -> DataFrame:
    """The CRM change log table."""
    return read_table(spark, base, "crm_changes")


def parse_ts(text: Column) -> Column:
    """``modified_ts`` text (``yyyy-MM-dd HH:mm:ss.ffffff``) to a zone-less timestamp; null if malformed."""
    return text.try_cast("timestamp_ntz")


def reduced_log(log: DataFrame) -> DataFrame:
    """The change log cut down to what the current tables need, checkpointed once.

    Per (table, key): the deciding event; for devices also every write after
    the key's latest delete (the owner is the first of them).  Jobs that build
    all three tables read this instead of scanning the full log five times.
    """
    latest = log.groupBy("source_table", "key_id").agg(
        F.max(F.struct("lsn", "op", "after")).alias("__e"),
        F.max(F.when(F.col("op") == "d", F.col("lsn"))).alias("__last_delete"),
    )
    deciding = latest.select(
        F.col("__e.lsn").alias("lsn"), F.lit(None).cast("long").alias("ts_ms"), "source_table",
        F.col("__e.op").alias("op"), "key_id", F.lit(None).cast("string").alias("before"),
        F.col("__e.after").alias("after"),
    )
    last_delete = latest.where(F.col("source_table") == "devices").select("key_id", "__last_delete")
    device_writes = (
        log.where((F.col("source_table") == "devices") & F.col("op").isin(*WRITE_OPS))
        .join(last_delete, "key_id")
        .where(F.col("__last_delete").isNull() | (F.col("lsn") > F.col("__last_delete")))
        .groupBy("key_id").agg(F.min(F.struct("lsn", "after")).alias("__w"))
        .select(F.col("__w.lsn").alias("lsn"), F.lit(None).cast("long").alias("ts_ms"),
                F.lit("devices").alias("source_table"), F.lit("c").alias("op"), "key_id",
                F.lit(None).cast("string").alias("before"), F.col("__w.after").alias("after"))
    )
    # The first write after the last delete is kept as a write and the deciding
    # event keeps its own op.  When they are the same event it appears twice
    # with one lsn and one image, which neither reducer can tell apart.
    reduced = deciding.unionByName(device_writes)
    work_dir(log.sparkSession)
    return reduced.checkpoint(eager=True)


def folded_log(log: DataFrame) -> DataFrame:
    """The change log without what no later event can make matter again.

    Per (table, key) it keeps the deciding event and the latest delete.  For
    devices it also keeps when each write since that delete happened and the
    account it names: should an older delete still arrive, the first write
    after it gives the owner.  Folding again, alone or with more events in any
    order, leads to the same current tables.
    """
    log = log.where(F.col("source_table").isin(*IMAGES)).select("lsn", "source_table", "op", "key_id", "after")
    latest = log.groupBy("source_table", "key_id").agg(
        F.max(F.struct("lsn", "op", "after")).alias("e"), F.max(F.when(F.col("op") == "d", F.col("lsn"))).alias("deleted"))
    deciding = latest.select("e.lsn", "source_table", "e.op", "key_id", "e.after")
    deletes = latest.where(F.col("deleted") < F.col("e.lsn")).select(
        F.col("deleted").alias("lsn"), "source_table", F.lit("d").alias("op"), "key_id", F.lit(None).cast("string").alias("after"))
    devices = latest.where("source_table = 'devices'").select("key_id", F.col("e.lsn").alias("decided"), "deleted")
    account = F.from_json("after", DEVICE_IMAGE)["account_id"].alias("account_id")
    writes = (log.where((F.col("source_table") == "devices") & F.col("op").isin(*WRITE_OPS)).join(devices, "key_id")
              .where((F.col("lsn") < F.col("decided")) & (F.col("deleted").isNull() | (F.col("lsn") > F.col("deleted"))))
              .select("lsn", "source_table", F.lit("c").alias("op"), "key_id", F.to_json(F.struct(account)).alias("after")).distinct())
    return deciding.unionByName(deletes).unionByName(writes).select(
        "lsn", F.lit(None).cast("long").alias("ts_ms"), "source_table", "op", "key_id", F.lit(None).cast("string").alias("before"), "after")


def current_state(log: DataFrame) -> DataFrame:
    """One row per (table, key) with any event: the deciding event, its image unless deleted, and a device's owner."""
    log = log.where(F.col("source_table").isin(*IMAGES))
    latest = log.groupBy("source_table", "key_id").agg(F.max(F.struct("lsn", "op", "after")).alias("e"))
    owners = device_owners(log).withColumn("source_table", F.lit("devices"))
    present = F.col("e.op") != "d"
    return latest.join(owners, ["source_table", "key_id"], "left").select(
        "source_table", "key_id", F.col("e.lsn").alias("last_lsn"), (~present).alias("is_deleted"),
        F.when(present, F.col("owner_account_id")).alias("account_id"), F.when(present, F.col("e.after")).alias("image"))


def latest_events(log: DataFrame, table: str) -> DataFrame:
    """The deciding event per key of one table: greatest lsn (a redelivered lsn is a copy)."""
    events = log.where(F.col("source_table") == table)
    latest = events.groupBy("key_id").agg(F.max(F.struct("lsn", "op", "after")).alias("__e"))
    return latest.select("key_id", F.col("__e.lsn").alias("last_lsn"), F.col("__e.op").alias("op"),
                         F.col("__e.after").alias("after"))


def current_rows(log: DataFrame, table: str) -> DataFrame:
    """Present keys of ``table`` with their newest after image parsed; deleted keys dropped."""
    latest = latest_events(log, table).where(F.col("op") != "d")
    image = F.from_json("after", IMAGES[table])
    return latest.select("key_id", "last_lsn", image.alias("__img"))


def current_accounts(log: DataFrame) -> DataFrame:
    """Present accounts: the deciding event's after image per account."""
    rows = current_rows(log, "accounts")
    return rows.select(
        F.col("key_id").alias("account_id"),
        "__img.owner_name", "__img.email", "__img.phone_number",
        parse_ts(F.col("__img.modified_ts")).alias("modified_ts"),
    )


def current_addresses(log: DataFrame) -> DataFrame:
    """Present addresses: the deciding event's after image per account."""
    rows = current_rows(log, "addresses")
    return rows.select(
        F.col("key_id").alias("account_id"),
        "__img.street_address", "__img.city", "__img.state", "__img.postal_code", "__img.country",
        parse_ts(F.col("__img.modified_ts")).alias("modified_ts"),
    )


def device_owners(log: DataFrame) -> DataFrame:
    """Insert-only owner per device: account of its first write after its latest delete."""
    events = log.where(F.col("source_table") == "devices")
    last_delete = events.groupBy("key_id").agg(
        F.max(F.when(F.col("op") == "d", F.col("lsn"))).alias("__last_delete")
    )
    writes = events.where(F.col("op").isin(*WRITE_OPS)).join(last_delete, "key_id")
    live = writes.where(F.col("__last_delete").isNull() | (F.col("lsn") > F.col("__last_delete")))
    first = live.groupBy("key_id").agg(F.min(F.struct("lsn", "after")).alias("__w"))
    return first.select(
        "key_id", F.from_json(F.col("__w.after"), DEVICE_IMAGE)["account_id"].alias("owner_account_id")
    )


def current_devices(log: DataFrame) -> DataFrame:
    """Present devices with their insert-only owning account."""
    rows = current_rows(log, "devices").join(device_owners(log), "key_id", "left")
    return rows.select(
        F.col("key_id").alias("device_id"),
        F.col("owner_account_id").alias("account_id"),
        "__img.device_name", "__img.device_type", "__img.device_os",
        parse_ts(F.col("__img.modified_ts")).alias("modified_ts"),
    )


def current_state_summary(log: DataFrame) -> DataFrame:
    """One row per present (table, key): the deciding lsn and its modified time."""
    parts = []
    for table in IMAGES:
        rows = current_rows(log, table)
        parts.append(rows.select(
            F.lit(table).alias("source_table"), "key_id", "last_lsn",
            parse_ts(F.col("__img.modified_ts")).alias("modified_ts"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DEVICE_ENTRY = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("device_os", T.StringType()),
    ]
)


def flatten(accounts: DataFrame, addresses: DataFrame, devices: DataFrame) -> DataFrame:
    """One record per current account with its address and its devices (ordered by id)."""
    owned = devices.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("device_count"),
        F.sort_array(F.collect_list(F.struct("device_id", "device_name", "device_type", "device_os"))).alias(
            "devices"
        ),
    )
    addr = addresses.drop("modified_ts")
    out = accounts.join(addr, "account_id", "left").join(owned, "account_id", "left")
    empty = F.array().cast(T.ArrayType(DEVICE_ENTRY))
    return out.select(
        "account_id", "owner_name", "email", "phone_number",
        "street_address", "city", "state", "postal_code", "country",
        F.coalesce("device_count", F.lit(0)).cast("long").alias("device_count"),
        F.coalesce("devices", empty).alias("devices"),
    )


def flattened_accounts(log: DataFrame, reduce: bool = True) -> DataFrame:
    """Accounts with address and devices; the log is reduced once first (see ``reduced_log``)."""
    small = reduced_log(log) if reduce else log
    return flatten(current_accounts(small), current_addresses(small), current_devices(small))


def phone_owners(accounts: DataFrame) -> DataFrame:
    """Each phone number's account: the latest modified, then the larger id, when shared."""
    phones = accounts.where(F.col("phone_number").isNotNull()).select("phone_number", "modified_ts", "account_id")
    best = last_per_key(phones, ["phone_number"], ["modified_ts", "account_id"])
    return best.select(F.col("phone_number").alias("msisdn"), "account_id")


def running_balance(log: DataFrame, data: DataFrame, voice: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per account and hour: ZAR cost, WAK at the hour's rate, and the running WAK total.

    The running total is a window per account over already-aggregated hourly
    rows, so its size follows the number of hours, not the usage records.
    """
    # The reduced change log and the hourly rates are independent eager steps:
    # submit them together so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        small_f = pool.submit(reduced_log, log)
        rates_f = pool.submit(conversion_rates, ticks)
        small, rates = small_f.result(), rates_f.result().select("hour_start", "wak_per_zar")
    flat = flattened_accounts(small, reduce=False)
    owners = phone_owners(current_accounts(small))
    usage = hourly_usage_cost(data, voice).join(owners, "msisdn")
    hourly = usage.groupBy("account_id", "hour_start").agg(F.sum("total_zar").alias("hour_zar")).join(
        rates, "hour_start", "left"
    ).withColumn("hour_wak", F.col("hour_zar") * F.col("wak_per_zar"))
    to_date = Window.partitionBy("account_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    hourly = hourly.withColumn("running_wak", F.coalesce(F.sum("hour_wak").over(to_date), F.lit(0.0)))
    details = flat.select(
        "account_id", "owner_name", "email", "phone_number", "device_count",
        F.transform("devices", lambda d: d["device_name"]).alias("device_names"),
    )
    return hourly.join(details, "account_id").select(
        "account_id", "hour_start", "owner_name", "email", "phone_number", "device_count", "device_names",
        "hour_zar", "hour_wak", "running_wak",
    )


# ---------------------------------------------------------------- jobs


def _write_and_read(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    sinks.replace_table(df, target)
    return spark.read.parquet(target)


def latest_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the current accounts table."""
    use_utc(spark)
    return _write_and_read(spark, current_accounts(changes(spark, base)), table_path(spark, base, "crm/accounts"))


def latest_addresses_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the current addresses table."""
    use_utc(spark)
    return _write_and_read(spark, current_addresses(changes(spark, base)), table_path(spark, base, "crm/addresses"))


def latest_devices_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the current devices table."""
    use_utc(spark)
    work_dir(spark)
    # Images and owners come from different events, so the devices' part of the log is kept and the log itself read once.
    events = changes(spark, base).where("source_table = 'devices'").select("lsn", "source_table", "op", "key_id", "after")
    return _write_and_read(spark, current_devices(events.checkpoint()), table_path(spark, base, "crm/devices"))


def flatten_job(spark: SparkSession, base: str) -> DataFrame:
    """One record per current account with its address and devices."""
    use_utc(spark)
    return flattened_accounts(changes(spark, base))


def running_balance_job(spark: SparkSession, base: str) -> DataFrame:
    """Replaces the prepared running-balance table."""
    use_utc(spark)
    df = running_balance(changes(spark, base), cdr_data(spark, base), cdr_voice(spark, base), fx_ticks(spark, base))
    return _write_and_read(spark, df, table_path(spark, base, "prepared/running_balance"))


# ------------------------------------------------- reference SQL (DuckDB)


def _latest_cte(table: str, name: str) -> str:
    return f"""{name}_l AS (
  SELECT key_id, arg_max(op, lsn) AS op, arg_max_null(after, lsn) AS after, max(lsn) AS last_lsn
  FROM crm_changes WHERE source_table = '{table}' GROUP BY key_id)"""


_TS = "strptime(json_extract_string(after, '$.modified_ts'), '%Y-%m-%d %H:%M:%S.%f')"

_CURRENT_CTES = f"""
WITH {_latest_cte("accounts", "acc")},
acc AS (
  SELECT key_id AS account_id, json_extract_string(after, '$.owner_name') AS owner_name,
         json_extract_string(after, '$.email') AS email,
         json_extract_string(after, '$.phone_number') AS phone_number, {_TS} AS modified_ts
  FROM acc_l WHERE op <> 'd'),
{_latest_cte("addresses", "adr")},
adr AS (
  SELECT key_id AS account_id, json_extract_string(after, '$.street_address') AS street_address,
         json_extract_string(after, '$.city') AS city, json_extract_string(after, '$.state') AS state,
         json_extract_string(after, '$.postal_code') AS postal_code,
         json_extract_string(after, '$.country') AS country, {_TS} AS modified_ts
  FROM adr_l WHERE op <> 'd'),
{_latest_cte("devices", "dev")},
dev_del AS (SELECT key_id, max(lsn) FILTER (WHERE op = 'd') AS last_delete
            FROM crm_changes WHERE source_table = 'devices' GROUP BY key_id),
dev_own AS (
  SELECT c.key_id, arg_min_null(CAST(json_extract(c.after, '$.account_id') AS BIGINT), c.lsn) AS owner
  FROM crm_changes c JOIN dev_del d ON c.key_id = d.key_id
  WHERE c.source_table = 'devices' AND c.op IN ('r', 'c', 'u') AND (d.last_delete IS NULL OR c.lsn > d.last_delete)
  GROUP BY c.key_id),
dev AS (
  SELECT l.key_id AS device_id, o.owner AS account_id, json_extract_string(after, '$.device_name') AS device_name,
         json_extract_string(after, '$.device_type') AS device_type,
         json_extract_string(after, '$.device_os') AS device_os, {_TS} AS modified_ts
  FROM dev_l l LEFT JOIN dev_own o ON l.key_id = o.key_id WHERE l.op <> 'd'),
flat AS (
  SELECT acc.account_id, owner_name, email, phone_number, street_address, city, state, postal_code, country,
         coalesce(x.n, 0)::BIGINT AS device_count,
         coalesce(x.devices, []) AS devices
  FROM acc LEFT JOIN adr ON acc.account_id = adr.account_id
  LEFT JOIN (SELECT account_id, COUNT(*) AS n,
                    list({{'device_id': device_id, 'device_name': device_name, 'device_type': device_type,
                           'device_os': device_os}} ORDER BY device_id) AS devices
             FROM dev GROUP BY account_id) x ON acc.account_id = x.account_id)
"""

CURRENT_ACCOUNTS_SQL = _CURRENT_CTES + "SELECT * FROM acc"
CURRENT_ADDRESSES_SQL = _CURRENT_CTES + "SELECT * FROM adr"
CURRENT_DEVICES_SQL = _CURRENT_CTES + "SELECT * FROM dev"
FLATTENED_ACCOUNTS_SQL = _CURRENT_CTES + "SELECT * FROM flat"


def _running_balance_sql() -> str:
    return _CURRENT_CTES + f""",
usage AS ({HOURLY_ZAR_COST_SQL}),
rates AS ({HOURLY_ZAR_TO_WAK_SQL}),
owners AS (SELECT phone_number AS msisdn, arg_max(account_id, (modified_ts, account_id)) AS account_id
           FROM acc WHERE phone_number IS NOT NULL GROUP BY phone_number),
h AS (SELECT o.account_id, u.hour_start, SUM(u.total_zar) AS hour_zar
      FROM usage u JOIN owners o ON u.msisdn = o.msisdn GROUP BY ALL),
r AS (SELECT h.account_id, h.hour_start, h.hour_zar, h.hour_zar * rates.wak_per_zar AS hour_wak
      FROM h LEFT JOIN rates ON h.hour_start = rates.hour_start)
SELECT r.account_id, r.hour_start, f.owner_name, f.email, f.phone_number, f.device_count,
       list_transform(f.devices, lambda d: d.device_name) AS device_names, r.hour_zar, r.hour_wak,
       coalesce(SUM(r.hour_wak) OVER (PARTITION BY r.account_id ORDER BY r.hour_start ROWS UNBOUNDED PRECEDING),
                0) AS running_wak
FROM r JOIN flat f ON r.account_id = f.account_id
"""


HOURLY_RUNNING_WAK_BALANCE_SQL = _running_balance_sql()
