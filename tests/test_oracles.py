"""Every job with reference SQL is compared row for row with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from scriptorium.plans import  incremental
from scriptorium.streaming import logs_sql as log_stream_sql
from tests.oracle import assert_same

SLOW = [(incremental.payload_stats_incremental, log_stream_sql.PAYLOAD_STATS_STREAMING_SQL)]


@pytest.mark.parametrize("job,sql", SLOW, ids=[j.__name__ for j, _ in SLOW])
def test_slow_jobs_match_reference_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)
