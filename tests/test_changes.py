"""Tracking-hit ingestion and bulk table changes, judged against a snapshot."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.build import frame, table, ts
from vigil.operators import changes as C

HITS = "seq bigint, ts timestamp, sim_id string, user_id string, event_type string, payload string, body_ok boolean"


def _campaign_tables(spark):
    sims = table(spark, "simulations", [{"id": "live", "org_id": "o", "name": "L", "type": "Phishing",
                                         "status": "active"},
                                        {"id": "done", "org_id": "o", "name": "D", "type": "Phishing",
                                         "status": "completed"}])
    events = table(spark, "simulation_events", [
        {"id": "e1", "sim_id": "live", "user_id": "u", "event_type": "sent"},
        {"id": "e2", "sim_id": "done", "user_id": "u", "event_type": "sent"},
        {"id": "e3", "sim_id": "live", "user_id": "w", "event_type": "sent"},
        {"id": "e4", "sim_id": "live", "user_id": "w", "event_type": "opened"}])
    users = table(spark, "users", [{"id": "u", "org_id": "o", "risk_score": 30, "role": "employee"},
                                   {"id": "w", "org_id": "o", "risk_score": None, "role": "employee"}])
    return sims, events, users


def test_launch_complete_launch_adds_second_sent_rows(spark):
    sims, events, users = _campaign_tables(spark)
    cmd = "req string, sim_id string, ts timestamp"
    first = C.launch_campaigns(sims, users, events, frame(spark, cmd, [("1", "done", ts("2026-12-01 00:00:00")),
                                                                      ("2", "live", ts("2026-12-01 00:00:00"))]))
    assert {r.sim_id: (r.targets, r.outcome) for r in first["report"].collect()} == {
        "done": (2, "launched"), "live": (0, "already_active")}
    done = C.complete_campaigns(first["simulations"], frame(spark, "sim_id string", [("done",)]))
    second = C.launch_campaigns(done["simulations"], users, first["simulation_events"],
                                frame(spark, cmd, [("3", "done", ts("2026-12-05 00:00:00"))]))
    sent = second["simulation_events"].where((F.col("sim_id") == "done") & (F.col("event_type") == "sent"))
    assert sent.count() == 5  # one stored, two per launch
    row = second["simulations"].where(F.col("id") == "done").collect()[0]
    assert row.status == "active" and row.launched_at == ts("2026-12-05 00:00:00")


def test_patches_keep_values_for_empty_and_null(spark):
    users = table(spark, "users", [{"id": "a", "name": "Ann  Lee", "department": "Sales", "avatar": "AL"},
                                   {"id": "b", "name": "Bo", "department": None, "avatar": "B"}])
    feed = frame(spark, "req int, id string, name string, department string", [
        (1, "a", None, "SALES"), (2, "a", "Ann Lee", ""), (1, "b", "", None)])
    out = C.apply_patches(users, feed, ["name", "department"])["table"]
    assert {r.id: (r.name, r.department, r.avatar) for r in out.collect()} == {
        "a": ("Ann Lee", "SALES", "AL"), "b": ("Bo", None, "B")}
    lessons = table(spark, "lessons", [{"id": "l", "module_id": "m", "title": "L", "order_index": 4}])
    patched = C.apply_patches(lessons, frame(spark, "req int, id string, order_index int", [(1, "l", 0)]),
                              ["order_index"], keep_empty=("order_index",))["table"]
    assert patched.collect()[0].order_index == 0


def test_creates_report_every_request(spark):
    orgs = table(spark, "organizations", [{"id": "o", "name": "Acme"}])
    feed = frame(spark, "req bigint, name string", [(1, "Acme"), (2, " Acme Labs "), (3, "Acme Labs"), (4, "  ")])
    out = C.create_orgs(orgs, feed, "2026-12-01 00:00:00")
    assert [(r.req, r.name, r.outcome) for r in out["report"].orderBy("req").collect()] == [
        (1, "Acme", "name_taken"), (2, "Acme Labs", "created"), (3, "Acme Labs", "repeat"), (4, "", "invalid")]
    made = out["organizations"].where(F.col("name") == "Acme Labs").collect()
    assert len(made) == 1 and made[0].plan == "Starter" and made[0].status == "active"
