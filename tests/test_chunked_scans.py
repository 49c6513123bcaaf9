"""Running values must not depend on how rows are cut into chunks.

The default chunks are far larger than the sample tables, so every key sits in
one chunk.  Here the chunk sizes are forced down to a few dozen rows (or a few
seconds of event time), which spreads each user over many chunks and exercises
the carry between them.  Results must still equal the SQL statement of each job.
"""

from __future__ import annotations

import os

import pytest

from sluiceway.operators.scan import SEQ_CHUNK_CONF, TIME_CHUNK_CONF
from sluiceway.plans import actions
from tests.conftest import data_root
from tests.oracle import assert_same, duck

JOBS = [
    "user_running_totals", "user_running_max_amount", "user_running_max_row",
    "campaign_running_visitors", "user_recent_actions", "user_expiring_count",
    "city_running_income", "user_count_windows", "count_windows_all",
    "user_sliding_count_windows", "late_action_split", "user_sessions",
    "global_sessions", "action_dynamic_sessions",
]


@pytest.fixture()
def tiny_chunks(spark):
    spark.conf.set(SEQ_CHUNK_CONF, "37")
    spark.conf.set(TIME_CHUNK_CONF, "7000")
    yield
    spark.conf.unset(SEQ_CHUNK_CONF)
    spark.conf.unset(TIME_CHUNK_CONF)


@pytest.mark.parametrize("name", JOBS)
def test_tiny_chunks_match_sql(spark, tiny_chunks, name):
    folder = os.path.join(data_root(), "odd")
    df = getattr(actions, name)(spark, folder)
    assert_same(df, duck(folder), getattr(actions, f"{name.upper()}_SQL"))
