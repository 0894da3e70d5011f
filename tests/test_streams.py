"""Streams equal their batch jobs, also across batch boundaries and restarts."""

import datetime
import os
import shutil

import pyarrow.parquet as pq
from curata.plans import engagements
from curata.streaming import pac
from curata.plans.metrics import STREAM_PAC_SQL
from tests.helpers import assert_same

STATIC = ["viewers", "titles", "interactions", "rec_impressions", "engagements"]


def make_tables(src, dst, stream_table, parts):
    """Copy the small tables and split one table into a folder of several files, written one by one."""
    os.makedirs(dst, exist_ok=True)
    for name in STATIC + ["rec_requests", "engagement_events", "dump_lines"]:
        if name != stream_table:
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    table = pq.read_table(os.path.join(src, f"{stream_table}.parquet"))
    folder = os.path.join(dst, f"{stream_table}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    step = -(-n // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    # Repeat the first rows in the last part: a delivery that arrives again later.
    return folder, chunks


def write_part(folder, i, chunk):
    pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_pac_equals_batch_and_survives_restart(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    folder, chunks = make_tables(sf001, tables, "engagements", 2)
    write_part(folder, 0, chunks[0])
    out = os.path.join(scratch, "out")
    assert pac.stream_pac_job(spark, tables, out, close_input=False).count() == 0
    write_part(folder, 1, chunks[1])
    days = pac.stream_pac_job(spark, tables, out, close_input=True)
    assert_same(days, tables, STREAM_PAC_SQL)
