"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES_ENV = "TEST_DATA_DIR"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ[TABLES_ENV], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows, digits: int = 9) -> collections.Counter:
    return collections.Counter(tuple(norm(v, digits) for v in r) for r in rows)


def diff(actual_rows, expected_rows, digits: int = 9) -> tuple[list, list]:
    a, e = multiset(actual_rows, digits), multiset(expected_rows, digits)
    return list((a - e).elements()), list((e - a).elements())


def _split_floats(row):
    key, floats = [], []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            key.append("<float>")
            floats.append(v)
        else:
            key.append(norm(v))
    return tuple(key), floats


def _close(a, b, rel: float) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(a, b))


def _match_with_tolerance(actual_rows, expected_rows, rel: float) -> bool:
    """True when the rows pair up, equal except for floats within ``rel`` of each other."""
    if len(actual_rows) != len(expected_rows):
        return False
    groups = collections.defaultdict(lambda: ([], []))
    for r in actual_rows:
        k, f = _split_floats(r)
        groups[k][0].append(f)
    for r in expected_rows:
        k, f = _split_floats(r)
        groups[k][1].append(f)
    for got, want in groups.values():
        if len(got) != len(want):
            return False
        if not all(_close(a, b, rel) for a, b in zip(sorted(got), sorted(want))):
            return False
    return True


def assert_same(actual_rows, expected_rows, digits: int = 9, show: int = 5, rel: float = 1e-9) -> None:
    extra, missing = diff(actual_rows, expected_rows, digits)
    if (extra or missing) and _match_with_tolerance(actual_rows, expected_rows, rel):
        return
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected and {len(missing)} missing rows "
            f"(of {len(actual_rows)} vs {len(expected_rows)});\nunexpected: {extra[:show]}\nmissing: {missing[:show]}"
        )
