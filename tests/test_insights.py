"""Reports on launches, due dates, questions, past scores and the click forecast, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.build import empty, table, ts
from vigil.operators.forecast import click_forecast
from vigil.operators.launches import launch_response
from vigil.operators.overdue import overdue_training
from vigil.operators.questions import question_analysis

FOLDERS = ["small", "odd"]


def plain_launches(events):
    """(sim_id, launch) -> values, event by event."""
    events = [e for e in events if None not in (e["user_id"], e["occurred_at"], e["sim_id"])]
    out = {}
    for sim in {e["sim_id"] for e in events}:
        mine = sorted((e for e in events if e["sim_id"] == sim), key=lambda e: (e["occurred_at"], e["event_type"] != "sent"))
        launch, last, start, latest, seen = 0, None, {}, {}, defaultdict(dict)
        for e in mine:
            user, at, kind = e["user_id"], e["occurred_at"], e["event_type"]
            if kind == "sent":
                if last is None or at - last > dt.timedelta(hours=1):
                    launch += 1
                    start[launch] = at
                last, latest[user] = at, launch
            if kind in ("sent", "opened", "clicked", "submitted") and user in latest:
                seen[latest[user], user].setdefault(kind, at)
        for n, at in start.items():
            people = {u: s for (launch, u), s in seen.items() if launch == n}
            clicks = {u: (s["clicked"] - s["sent"]) / dt.timedelta(minutes=1) for u, s in people.items() if "clicked" in s}
            again = sum(any("clicked" in seen.get((m, u), {}) for m in range(1, n)) for u in clicks)
            out[sim, n] = (at, *[sum(k in s for s in people.values()) for k in ("sent", "opened", "clicked", "submitted")],
                           again, statistics.median(clicks.values()) if clicks else None)
    return out


def _same_launches(got, want):
    assert set(got) == set(want)
    for key, row in got.items():
        values = list(row.values())[2:]
        assert values[0].replace(tzinfo=None) == want[key][0].replace(tzinfo=None)
        assert values[1:] == pytest.approx(list(want[key][1:]))


def _day(text):
    if text and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            pass
    return None


def test_due_dates_are_exact_days(spark):
    texts = ["2026-02-30", "2026-1-05", "2026-03-01 ", "2026-03-01\n", None, "2026-03-02", "2026-03-05", "2026-12-01"]
    due = table(spark, "org_module_assignments", [
        {"id": str(i), "org_id": "o", "module_id": "m" if i in (5, 6) else f"m{i}", "due_date": d} for i, d in enumerate(texts)])
    modules = table(spark, "training_modules", [{"id": m} for m in ("m", *[f"m{i}" for i in range(8)])])
    users = table(spark, "users", [{"id": "u", "org_id": "o", "role": "employee"}, {"id": "v", "org_id": "o", "role": "Employee"},
                                   {"id": "w", "role": "employee"}])
    got = overdue_training(due, modules, users, empty(spark, "user_module_progress"), "2026-12-01").collect()
    assert [tuple(r) for r in got] == [("o", "u", "m", dt.date(2026, 3, 2), 274, 0)]


def _json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("kinds, chance", [([], None), (["sent"], 0.0), (["sent", "clicked"], 1.0)])
def test_forecast_without_a_choice(spark, kinds, chance):
    events = table(spark, "simulation_events", [{"id": k, "sim_id": "s", "user_id": "u", "event_type": k,
                                                 "occurred_at": ts("2026-01-01T10:00+00:00")} for k in kinds])
    users = table(spark, "users", [{"id": "u"}, {"id": "v"}])
    got = click_forecast(users, events, empty(spark, "user_module_progress"), empty(spark, "quiz_results"), "2026-12-01")
    assert {r.user_id: r.probability for r in got.collect()} == {"u": chance, "v": chance}
