"""Sessions and post reactions as streams: rows arrive shuffled, in two runs, and equal the reference SQL over all rows."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyflow.operators.sessions import USER_SESSIONS_SQL, user_sessions
from tallyflow.plans import streams
from tests.oracle import assert_same, duck_rows


def _shuffled_parts(source: str, folder: str, numbers: range, parts: int) -> None:
    """Write some of the ``parts`` that the shuffled rows of a table fall into."""
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    random.Random(4).shuffle(order)
    os.makedirs(folder, exist_ok=True)
    for i in numbers:
        pq.write_table(table.take(order[i::parts]), os.path.join(folder, f"part-{i}.parquet"))


@pytest.mark.parametrize("name,tables,sql", [("streaming_user_sessions", ["events"], USER_SESSIONS_SQL),
                                             ("streaming_post_reactions", ["messages", "follow_requests"], streams.POST_REACTIONS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_rows_and_a_restart(spark, data_root, tmp_out, name, tables, sql, folder):
    data_dir, query = os.path.join(data_root, folder), getattr(streams, name)
    for numbers in (range(0, 2), range(2, 3)):
        for t in tables:
            _shuffled_parts(f"{data_dir}/{t}.parquet", f"{tmp_out}/live/{t}.parquet", numbers, 3)
        got = query(spark, f"{tmp_out}/live", f"{tmp_out}/work")
    assert_same(got, data_dir, sql, tables)
    assert query(spark, f"{tmp_out}/live", f"{tmp_out}/work").count() == len(duck_rows(data_dir, sql, tables)[1])


def test_sessions_meet_at_the_gap(spark):
    rows = [(1, 5, "2024-01-01 00:00:00"), (2, 5, "2024-01-01 05:59:59"), (2, 5, "2024-01-01 05:59:59"), (3, 5, "2024-01-01 11:59:59"), (4, None, "2024-01-01 00:00:00"), (5, 5, None)]
    events = spark.createDataFrame(rows, "event_id long, user_id long, ts string").withColumn("ts", F.to_timestamp("ts"))
    assert sorted((str(r.started_at), str(r.ended_at), r.events) for r in user_sessions(events).collect()) == [
        ("2024-01-01 00:00:00", "2024-01-01 05:59:59", 2), ("2024-01-01 11:59:59", "2024-01-01 11:59:59", 1)]

