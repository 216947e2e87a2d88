"""Jobs over administrators' requests and the comparing reports, against plain versions over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from tests.build import table, ts
from vigil.operators.effect import training_effect
from vigil.operators.search import directory_search
from vigil.plans import reports

SCALES = pytest.mark.parametrize("scale", ["medium", "odd"])


def trim(text):
    return text and text.strip("".join(chr(c) for c in range(0x10000) if chr(c).isspace() and not 0x1C <= c <= 0x1F) + "\ufeff")


def found_by(search, people):
    """Ids that a search finds among ``people``, in order."""
    by = people.get(search["actor_id"])
    if by is None or not (by["role"] == "super_admin" or by["role"] in ("org_admin", "analyst") and by["org_id"] is not None):
        return []
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in fold(search["search"] or ""))
    low, high = {"critical": (-99, 39), "high": (40, 59)}.get(search["risk"], (None, None))
    out = [p for p in people.values() if p["role"] != "super_admin" and (by["role"] == "super_admin" or p["org_id"] == by["org_id"])
           and all(not search[c] or p[c] == search[c] for c in ("department", "role"))
           and (low is None or p["risk_score"] is not None and low <= p["risk_score"] <= high)
           and any(re.search(pattern, fold(p[c]), re.S) for c in ("name", "email"))]
    return [p["id"] for p in sorted(out, key=lambda p: (p["risk_score"] is not None, p["risk_score"], p["id"]))]


def test_search_texts_with_wildcards_and_short_pieces(spark):
    names = ["Ann Lee", "ANN_LEE", "\u00c9va \\ Long", "Bo", "annlee annlee", "a%b"]
    people = [{"id": f"u{i}", "name": n, "email": f"{i}@x.org", "role": "employee", "risk_score": i or None, "org_id": "o",
               "department": None} for i, n in enumerate(names)] + [
        {"id": "boss", "name": "Boss", "email": "b@x.org", "role": "super_admin", "risk_score": 1, "org_id": None, "department": ""}]
    texts = ["ann", "n_l", "ann%lee", "\\", "\u00e9va", "\u00c9VA", "%", "", "nobody here", "e a", "LEE", "x.org", "a%b_", "%%%ann__"]
    asked = [{"seq": i, "ts": ts("2026-12-01 00:00:00"), "kind": "people_search", "actor_id": "boss", "search": t, "risk": None,
              "role": None, "department": None} for i, t in enumerate(texts)]
    rows = directory_search(table(spark, "users", people), table(spark, "admin_requests", asked)).collect()
    got = defaultdict(list)
    for r in sorted(rows):
        got[r.seq].append(r.user_id)
    by_id = {p["id"]: p for p in people}
    assert {i: got[i] for i in range(len(texts))} == {r["seq"]: found_by(r, by_id) for r in asked}


def plain_effect(modules, progress, events):
    done, sent, clicked = {}, {}, set()
    for p in progress:
        m = re.fullmatch(r"(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d(?:\.\d+)?)Z?", p["completed_at"] or "")
        if p["completed"] == 1 and m and ("T" in m[0]) == m[0].endswith("Z"):
            at, key = datetime.fromisoformat(f"{m[1]}T{m[2]}+00:00"), (p["user_id"], p["module_id"])
            done[key] = min(at, done.get(key, at))
    for e in events:
        key = e["sim_id"], e["user_id"]
        if e["event_type"] == "sent" and e["occurred_at"] and e["user_id"]:
            sent[key] = min(e["occurred_at"], sent.get(key, e["occurred_at"]))
        if e["event_type"] == "clicked":
            clicked.add(key)
    by_user = defaultdict(list)
    for key, at in sent.items():
        by_user[key[1]].append((at if at.tzinfo else at.replace(tzinfo=timezone.utc), key in clicked))
    counts = defaultdict(Counter)
    for (user, module), at in done.items():
        counts[module]["people"] += 1
        for when, hit in by_user[user]:
            side = "before" if when < at else "after"
            counts[module][f"sent_{side}"] += 1
            counts[module][f"clicked_{side}"] += hit
    rate = lambda c, s: 100 * c[f"clicked_{s}"] / c[f"sent_{s}"] if c[f"sent_{s}"] else None
    return {m["id"]: (c["people"], c["sent_before"], c["clicked_before"], rate(c, "before"), c["sent_after"], c["clicked_after"],
                      rate(c, "after")) for m in modules for c in [counts[m["id"]]]}


def test_exposures_at_the_very_time_of_completion_come_after_it(spark):
    at = [ts(f"2026-0{m}-01 00:00:00") for m in (1, 2, 3)]
    progress = table(spark, "user_module_progress", [
        {"id": "p", "user_id": "u", "module_id": "m", "completed": 1, "completed_at": at[1]},
        {"id": "q", "user_id": "u", "module_id": "n", "completed": 0, "completed_at": at[1]}])
    sent = [{"id": f"{i}", "sim_id": f"s{i}", "user_id": "u", "event_type": "sent", "occurred_at": t} for i, t in enumerate(at)]
    hits = [{"id": f"c{i}", "sim_id": "s1", "user_id": "u", "event_type": "clicked", "occurred_at": at[2]} for i in range(2)]
    modules = table(spark, "training_modules", [{"id": "m"}, {"id": "n"}])
    rows = training_effect(modules, progress, table(spark, "simulation_events", sent + hits)).collect()
    assert {tuple(r) for r in rows} == {("m", 1, 1, 0, 0.0, 2, 1, 50.0), ("n", 0, 0, 0, None, 0, 0, None)}
