"""Every query with expected SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from candlewick.plans import candle_jobs, outcome_jobs, report_jobs, snapshot_jobs, stream_jobs, training_jobs
from candlewick.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same_rows, norm, rows_of_spark

JOB_MODULES = [candle_jobs, outcome_jobs, report_jobs, snapshot_jobs, stream_jobs, training_jobs]
TABLES = ["candles", "assets", "snapshot_files", "cv_predictions", "fold_importances", "score_log"]


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(v) for v in r) for r in res.fetchall()]




@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, sf01, name):
    df = job(name)(spark, sf01)
    cols, want = duck_rows(sf01, EXPECTED_SQL[name])
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(rows_of_spark(df), want, name)
