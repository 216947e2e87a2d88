"""Streams give the batch result whatever the micro-batch split, across a stop and restart."""

from __future__ import annotations

import os
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.oracle import rows
from vigil.streaming import jobs
from vigil.operators import reports as R
from vigil.session import durable_root
from vigil.sources import TableSet
from vigil.streaming.campaigns import run_campaign_funnel, run_campaign_hourly
from vigil.streaming.io import stream_table
from vigil.streaming.risk import run_risk_scores

PARTS = 4


def _split(src_folder: str, table: str, dest: str, order: str) -> list[str]:
    """Write the table as PARTS files (in ``order``), returning their paths (not yet visible)."""
    data = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(order, "ascending")]))
    step = -(-data.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path + ".hidden")
        paths.append(path)
    return paths


def _publish(paths):
    for p in paths:
        os.rename(p + ".hidden", p)


@pytest.fixture()
def drip(spark):
    base = os.path.join(durable_root(spark).replace("file:", ""), "vigil-stream-tests", uuid.uuid4().hex)
    os.makedirs(os.path.join(base, "in"))
    return base


def _stream(spark, folder, table):
    return stream_table(spark, folder, table, pattern=f"{table}-*.parquet", max_files_per_trigger=1)


def test_funnel_and_hourly_survive_restart(spark, small, drip):
    paths = _split(small, "simulation_events", os.path.join(drip, "in"), "id")
    _publish(paths[:2])
    run_campaign_funnel(spark, _stream(spark, os.path.join(drip, "in"), "simulation_events"), drip)
    run_campaign_hourly(spark, _stream(spark, os.path.join(drip, "in"), "simulation_events"), drip)
    _publish(paths[2:])
    funnel = run_campaign_funnel(spark, _stream(spark, os.path.join(drip, "in"), "simulation_events"), drip)
    hourly = run_campaign_hourly(spark, _stream(spark, os.path.join(drip, "in"), "simulation_events"), drip)
    events = TableSet(spark, small).simulation_events
    assert spark.read.parquet(f"{drip}/funnel").select("batch").distinct().count() >= PARTS
    assert sorted(rows(funnel.collect())) == sorted(rows(R.campaign_stage_counts(events).collect()))
    batch_hourly = R.campaign_hourly(events).select("sim_id", "event_type", "hour", "count")
    assert sorted(rows(hourly.collect())) == sorted(rows(batch_hourly.collect()))


def test_risk_stream_equals_ordered_application(spark, small, drip):
    from tests.change_feeds import risk_changes_for_tests
    t = TableSet(spark, small)
    paths = _split(small, "api_requests", os.path.join(drip, "in"), "seq")
    _publish(paths[:2])
    run_risk_scores(spark, risk_changes_for_tests(_stream(spark, os.path.join(drip, "in"), "api_requests")),
                    t.users, drip)
    _publish(paths[2:])
    got = run_risk_scores(spark, risk_changes_for_tests(_stream(spark, os.path.join(drip, "in"), "api_requests")),
                          t.users, drip)
    stored = {r.id: r.risk_score for r in t.users.collect()}
    changes = sorted(risk_changes_for_tests(t.api_requests).collect(), key=lambda r: r.seq)
    expected = {}
    for c in changes:
        if c.user_id not in stored:
            continue
        cur = expected.get(c.user_id, stored[c.user_id])
        if c.kind == "set":
            cur = c.amount
        elif cur is not None:
            cur = max(0, cur - c.amount)
        expected[c.user_id] = cur
    assert {r.user_id: r.risk_score for r in got.collect()} == expected


def test_replayed_micro_batch_writes_nothing(spark, small, drip):
    from vigil.sources.snapshots import committed_versions
    from vigil.streaming.learning import apply_batch, ensure_aggregates
    root = f"{drip}/state"
    ensure_aggregates(spark, small, root)
    requests = TableSet(spark, small).api_requests.dropDuplicates(["seq"])
    apply_batch(spark, small, root, requests, 0)
    first = spark.read.parquet(f"{root}/v=0/graded.parquet").count()
    apply_batch(spark, small, root, requests, 0)  # the same batch delivered again after a restart
    assert committed_versions(spark, root) == [0]
    assert spark.read.parquet(f"{root}/v=0/graded.parquet").count() == first


def test_a_table_stored_as_a_folder_streams_like_one_file(spark, small, drip):
    parts = os.path.join(drip, "tables")
    for name in ("simulation_events", "simulations"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    found, wanted = jobs.stream_campaign_hourly(spark, parts), jobs.stream_campaign_hourly(spark, small)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect())) != []
