"""Streaming jobs: a stop and restart from the checkpoint neither loses nor double counts rows."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of_spark
from tributary.operators.trailing import root_trailing_size
from tributary.rules import DEFAULT_RULES
from tributary.sinks.store import finished_runs
from tributary.sources.tables import INPUT_TABLES, load_tables, table_path
from tributary.streaming import jobs

ROOT_MEASURES = [b.name for b in DEFAULT_RULES.buckets] + [
    "federal_contrib_amt", "nonfederal_contrib_amt", "total_contrib_amt"]


def _arrivals(src: str, name: str, order: str, parts: int, repeat_last: bool):
    """The rows of one table cut into ``parts`` files in ``order`` (earliest first)."""
    table = pq.read_table(table_path(src, name))
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if repeat_last:
        # a later file that repeats rows already sent: exact copies must not count twice
        chunks.append(chunks[0].slice(0, min(50, chunks[0].num_rows)))
    return chunks


def _stream_folder(src: str, name: str, order: str):
    """A working folder whose other inputs link to ``src`` and whose ``name`` is a file stream."""
    work = tempfile.mkdtemp(prefix="run-stream-")
    for t in INPUT_TABLES:
        if t != name:
            os.symlink(table_path(src, t), os.path.join(work, f"{t}.parquet"))
    os.makedirs(os.path.join(work, name))
    return work


def _deliver(work: str, name: str, chunks, start: int, stop: int):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(work, name, f"part-{i:04d}.parquet"))
        time.sleep(0.05)


def test_root_totals_stream_reads_static_inputs_once_for_all_arrived_files(spark, sf001):
    work = _stream_folder(sf001, "contributions", "created_at")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _deliver(work, "contributions", _arrivals(sf001, "contributions", "created_at", 3, repeat_last=True), 0, 4)
    jobs.root_totals_stream(spark, work, out, ckpt, DEFAULT_RULES)
    assert len(finished_runs(spark, out, [])) == 1


def test_late_arrival_stream_counts_each_contribution_once(spark, sf001, duck_sf001):
    chunks = _arrivals(sf001, "contributions", "created_at", 3, repeat_last=True)[::-1]
    work = _stream_folder(sf001, "contributions", "created_at")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _deliver(work, "contributions", chunks, 0, 1)
    jobs.late_arrival_monitor_stream(spark, work, out, ckpt)
    _deliver(work, "contributions", chunks, 1, len(chunks))
    got = jobs.late_arrival_monitor_stream(spark, work, out, ckpt)
    want = duck_sf001.execute("""
        SELECT CAST(created_at AS DATE),
          CASE WHEN epoch_us(created_at) - epoch_us(received_at) < 7 * 86400000000 THEN 'within_7_days'
               WHEN epoch_us(created_at) - epoch_us(received_at) < 60 * 86400000000 THEN 'within_60_days'
               ELSE 'later' END,
          COUNT(DISTINCT contribution_id), SUM(amount)
        FROM (SELECT DISTINCT * FROM contributions) GROUP BY 1, 2""").fetchall()
    norm = sorted((d.isoformat(), b, n, str(a)) for d, b, n, a in want)
    assert sorted(rows_of_spark(got.select("created_date", "lag_band", "n_contributions", "amount"))) == norm


def test_late_arrival_stream_takes_all_arrived_files_at_once(spark, sf001):
    work = _stream_folder(sf001, "contributions", "created_at")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _deliver(work, "contributions", _arrivals(sf001, "contributions", "created_at", 3, repeat_last=True), 0, 4)
    jobs.late_arrival_monitor_stream(spark, work, out, ckpt)
    assert len(finished_runs(spark, out, [])) == 1


def test_trailing_size_stream_equals_batch(spark, sf001):
    chunks = _arrivals(sf001, "observations", "observation_id", 3, repeat_last=False)
    work = _stream_folder(sf001, "observations", "observation_id")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _deliver(work, "observations", chunks, 0, 1)
    jobs.trailing_size_stream(spark, work, out, ckpt, DEFAULT_RULES)
    _deliver(work, "observations", chunks, 1, len(chunks))
    got = jobs.trailing_size_stream(spark, work, out, ckpt, DEFAULT_RULES)
    want = root_trailing_size(load_tables(spark, sf001), DEFAULT_RULES)
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(want), key=str)


def test_trailing_size_stream_takes_all_arrived_files_at_once(spark, sf001):
    work = _stream_folder(sf001, "observations", "observation_id")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _deliver(work, "observations", _arrivals(sf001, "observations", "observation_id", 3, repeat_last=False), 0, 3)
    jobs.trailing_size_stream(spark, work, out, ckpt, DEFAULT_RULES)
    assert len(finished_runs(spark, out, [])) == 1
