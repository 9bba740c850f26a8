"""Every job with a SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.support import assert_same, duck, rows_of_spark
from veld.plans import  forex, telecom, text
from veld.streaming import  ticks

# Jobs whose result carries a run-time column; compared without it.
RUN_TIME = {
    "tower_sessions": (telecom.tower_session_layer_job, telecom.TOWER_SESSIONS_SQL, "ingested_at"),
    "prepared_bars": (forex.prepared_bars_job, forex.PREPARED_BARS_NO_RUN_TIME_SQL, "ingested_at"),
}


@pytest.mark.parametrize("name", sorted(RUN_TIME))
def test_job_matches_sql_except_run_time(spark, tables, name):
    job, sql, column = RUN_TIME[name]
    got = rows_of_spark(job(spark, tables).drop(column))
    assert_same(got, duck(tables).execute(sql).fetchall())
