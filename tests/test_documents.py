"""Report documents are valid JSON and agree with the flat reports they are built from."""

from __future__ import annotations

import json

from vigil.operators import rankings as K
from vigil.operators import reports as R
from vigil.plans import documents as D
from vigil.sources import TableSet


def _docs(df, key):
    return {r[key]: json.loads(r.document) for r in df.collect()}


def test_org_report_sections(spark, small):
    t = TableSet(spark, small)
    docs = _docs(D.org_report(spark, small), "org_id")
    assert set(docs) == {r.id for r in t.organizations.collect()}
    overview = {r.org_id: r.asDict() for r in R.org_overview(t.organizations, t.users, t.user_module_progress,
                                                             t.quiz_results, t.quizzes).collect()}
    risky = K.top_risk_employees(t.users, 5).collect()
    for org, doc in docs.items():
        assert set(doc) == {"overview", "deptBreakdown", "moduleCompletion", "categoryScores", "topRisk"}
        want = {k: v for k, v in overview[org].items() if k != "org_id"}
        assert doc["overview"] == want
        ranks = [r["rank"] for r in doc["topRisk"]]
        assert ranks == sorted(ranks) and len(ranks) <= 5
        assert [r["id"] for r in doc["topRisk"]] == [r.id for r in sorted(
            (x for x in risky if x.org_id == org), key=lambda x: x.rank)]
        scores = [d["avg_score"] for d in doc["deptBreakdown"]]
        present = [s for s in scores if s is not None]
        assert present == sorted(present, reverse=True) and scores[:len(present)] == present


def test_platform_report_matches_flat_reports(spark, small):
    t = TableSet(spark, small)
    doc = json.loads(D.platform_report(spark, small).collect()[0].document)
    board = [r.asDict() for r in R.org_leaderboard(t.organizations, t.users, t.user_module_progress).collect()]
    assert doc["orgLeaderboard"] == board
    clicks = R.platform_click_rate(t.simulations, t.simulation_events).collect()[0].asDict()
    assert doc["simStats"] == clicks
    assert len(doc["modulePopularity"]) == t.training_modules.count()


def test_campaign_and_user_documents(spark, small):
    t = TableSet(spark, small)
    camp = _docs(D.campaign_report(spark, small), "sim_id")
    funnel = {r.id: r for r in R.campaign_funnel(t.simulations, t.users, t.simulation_events).collect()}
    for sim, doc in camp.items():
        f = funnel[sim]
        assert doc["summary"] == {"sent": f.sent, "opened": f.opened, "clicked": f.clicked, "submitted": f.submitted}
        assert doc["id"] == sim and doc["launched_at"] == (None if f.launched_at is None else doc["launched_at"])
        hours = [(x["hour"] or "", x["event_type"]) for x in doc["timeline"]]
        assert hours == sorted(hours)
    users = _docs(D.user_activity_report(spark, small), "user_id")
    assert len(users) == t.users.count()
    for doc in users.values():
        times = [x["submitted_at"] for x in doc["quizHistory"] if x["submitted_at"]]
        assert times == sorted(times, reverse=True)
        assert "password_hash" not in json.dumps(doc)
    profiles = _docs(D.user_profile_report(spark, small), "user_id")
    assert all(len(d["simEvents"]) <= 10 for d in profiles.values())
