"""Every query with reference SQL returns exactly what the SQL returns.

The SQL (one file per query, beside the plan modules) is an independent
formulation run by DuckDB over the same tables; see ``pageperf.oracles``.
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_views, rows_of_duckdb, rows_of_spark
from pageperf import jobs
from pageperf.oracles import oracle_sql

# Query name -> job.  The incremental refresh replays every arrival day and
# has its own, smaller test.
JOBS = {name: getattr(jobs, name) for name in oracle_sql() if name != "cls_facts_incremental_refresh"}


def _check(spark, data_dir, name):
    con = duckdb_views(data_dir)
    expected = rows_of_duckdb(con, oracle_sql()[name])
    got = rows_of_spark(JOBS[name](spark, data_dir))
    problems = diff(got, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_scale(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows(spark, odd, name):
    _check(spark, odd, name)
