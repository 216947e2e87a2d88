"""Report-document jobs: one JSON document per platform, tenant, person or campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import documents as D
from vigil.operators import lists as L
from vigil.operators import rankings as K
from vigil.operators import reports as R
from vigil.operators.population import certificates
from vigil.sources import TableSet

_ORG_FIELDS = ["total_employees", "avg_score", "critical_count", "safe_count", "completions", "certs_issued"]


def platform_report(spark: SparkSession, folder: str) -> DataFrame:
    """The platform report: overview, tenant leaderboard, module popularity and click statistics."""
    t = TableSet(spark, folder)
    overview = R.platform_overview(t.organizations, t.users, t.user_module_progress, t.quiz_results, t.quizzes)
    board = R.org_leaderboard(t.organizations, t.users, t.user_module_progress, ordered=False)
    popular = R.module_popularity(t.training_modules, t.user_module_progress, t.quizzes, t.quiz_results,
                                    ordered=False)
    clicks = R.platform_click_rate(t.simulations, t.simulation_events)
    return D.single_row_document({
        "overview": D.as_object(overview, overview.columns),
        "orgLeaderboard": D.as_array(board, board.columns, [D.desc_key(F.col("score")), F.col("id")]),
        "modulePopularity": D.as_array(popular, popular.columns,
                                       [D.desc_key(F.col("enrolled")), F.col("module_id")]),
        "simStats": D.as_object(clicks, clicks.columns),
    }, arrays={"orgLeaderboard", "modulePopularity"})


def org_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: overview, department bands, module completion, category scores, riskiest employees."""
    t = TableSet(spark, folder)
    overview = R.org_overview(t.organizations, t.users, t.user_module_progress, t.quiz_results, t.quizzes)
    bands = R.dept_risk_bands(t.users, ordered=False)
    completion = R.module_completion(t.org_module_assignments, t.training_modules, t.users, t.user_module_progress,
                                     t.quizzes, t.quiz_results)
    categories = R.category_scores(t.quiz_results, t.quizzes, t.training_modules, t.users)
    risky = K.top_risk_employees(t.users, 5)
    sections = [
        D.object_section(overview, "org_id", "overview", _ORG_FIELDS),
        D.section(bands, "org_id", "deptBreakdown", ["department", "count", "avg_score", "critical", "safe"],
                  [D.desc_key(F.col("avg_score")), F.col("department")]),
        D.section(completion, "org_id", "moduleCompletion",
                  ["module_id", "title", "category", "assigned", "completed", "avg_score"], [F.col("module_id")]),
        D.section(categories, "org_id", "categoryScores", ["category", "avg_score", "attempts"], [F.col("category")]),
        D.section(risky, "org_id", "topRisk", ["rank", "id", "name", "email", "department", "risk_score", "avatar",
                                               "last_active"], [F.col("rank")]),
    ]
    names = ["overview", "deptBreakdown", "moduleCompletion", "categoryScores", "topRisk"]
    orgs = t.organizations.select(F.col("id").alias("org_id"))
    return D.assemble(orgs, "org_id", sections, names, arrays=set(names) - {"overview"})


def org_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: sign-up cohort trend, department at-risk counts, module enrolment and campaign funnels."""
    t = TableSet(spark, folder)
    trend = K.risk_trend(t.users, 6, ordered=False)
    at_risk = R.dept_at_risk(t.users)
    enrolment = R.module_enrollment(t.org_module_assignments, t.training_modules, t.users, t.user_module_progress)
    funnel = R.campaign_funnel(t.simulations, t.users, t.simulation_events, ordered=False)
    sections = [
        D.section(trend, "org_id", "riskTrend", ["month", "avg_score"], [F.col("month")]),
        D.section(at_risk, "org_id", "deptBreakdown", ["department", "count", "avg_score", "at_risk"],
                  [F.col("department")]),
        D.section(enrolment, "org_id", "completionByModule", ["module_id", "title", "category", "completed",
                                                              "enrolled"], [F.col("module_id")]),
        D.section(funnel, "org_id", "simStats", ["name", "type", "launched_at", "sent", "opened", "clicked",
                                                 "submitted"], [D.desc_ts(F.col("created_at")), F.col("id")]),
    ]
    names = ["riskTrend", "deptBreakdown", "completionByModule", "simStats"]
    orgs = t.organizations.select(F.col("id").alias("org_id"))
    return D.assemble(orgs, "org_id", sections, names, arrays=set(names))


def user_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: profile with tenant name, assigned-module progress, certificates, ten latest events."""
    t = TableSet(spark, folder)
    profile = L.user_profiles(t.users, t.organizations).withColumnRenamed("id", "user_id")
    progress = L.assigned_progress(t.users, t.org_module_assignments, t.training_modules, t.user_module_progress)
    certs = L.certificate_list(certificates(t.quiz_results, t.quizzes), t.users, t.training_modules,
                               ordered=False)
    recent = K.recent_campaign_events(t.simulation_events, t.simulations, 10)
    user_fields = ["user_id", "org_id", "name", "email", "role", "department", "avatar", "risk_score", "last_active",
                   "created_at", "org_name"]
    user = profile.select(*user_fields).withColumn("id", F.col("user_id"))
    sections = [
        D.object_section(user, "user_id", "user", ["id"] + user_fields[1:]),
        D.section(progress, "user_id", "progress", ["module_id", "title", "category", "difficulty", "progress",
                                                    "completed", "started_at", "completed_at"],
                  [F.col("module_id")]),
        D.section(certs, "user_id", "certs", ["module_id", "quiz_result_id", "score", "issued_at", "module_title",
                                              "category"], [D.desc_ts(F.col("issued_at")), F.col("quiz_result_id")]),
        D.section(recent, "user_id", "simEvents", ["user_id", "rank", "event_id", "name", "type", "event_type",
                                                   "occurred_at"], [F.col("rank")]),
    ]
    names = ["user", "progress", "certs", "simEvents"]
    people = t.users.select(F.col("id").alias("user_id"))
    return D.assemble(people, "user_id", sections, names, arrays={"progress", "certs", "simEvents"})


def user_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: profile summary, every quiz attempt and every campaign event, newest first."""
    t = TableSet(spark, folder)
    profile = L.user_profiles(t.users, t.organizations)
    history = L.quiz_history(t.quiz_results, t.quizzes, t.training_modules, ordered=False)
    events = L.campaign_history(t.simulation_events, t.simulations, ordered=False)
    user = profile.select(F.col("id").alias("user_id"), "id", "name", "email", "department", "avatar", "risk_score",
                          "last_active", "org_name")
    sections = [
        D.object_section(user, "user_id", "user", ["id", "name", "email", "department", "avatar", "risk_score",
                                                   "last_active", "org_name"]),
        D.section(history, "user_id", "quizHistory", ["result_id", "score", "passed", "submitted_at", "title",
                                                      "category"],
                  [D.desc_ts(F.col("submitted_at")), F.col("result_id")]),
        D.section(events, "user_id", "simHistory", ["event_id", "name", "type", "event_type", "occurred_at"],
                  [D.desc_ts(F.col("occurred_at")), F.col("event_id")]),
    ]
    names = ["user", "quizHistory", "simHistory"]
    people = t.users.select(F.col("id").alias("user_id"))
    return D.assemble(people, "user_id", sections, names, arrays={"quizHistory", "simHistory"})


def campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: its fields, funnel summary, per-recipient stage flags and hourly timeline."""
    t = TableSet(spark, folder)
    counts = R.campaign_stage_counts(t.simulation_events)
    flags = R.campaign_user_flags(t.simulation_events, t.users, ordered=False)
    hourly = R.campaign_hourly(t.simulation_events, ordered=False)
    sims = t.simulations.withColumnRenamed("id", "sim_id")
    summary = sims.select("sim_id").join(counts, "sim_id", "left").select(
        "sim_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sent", "opened", "clicked",
                                                                              "submitted")])
    sections = [
        D.object_section(summary, "sim_id", "summary", ["sent", "opened", "clicked", "submitted"]),
        D.section(flags, "sim_id", "userBreakdown", ["name", "email", "department", "avatar", "sent", "opened",
                                                     "clicked", "submitted"],
                  [F.col("department"), F.col("name"), F.col("user_id")]),
        D.section(hourly, "sim_id", "timeline", ["event_type", "hour", "count"], [F.col("hour"), F.col("event_type")]),
    ]
    base = ["id", "org_id", "name", "type", "status", "template", "target_dept", "created_by", "launched_at",
            "created_at"]
    entities = sims.withColumn("id", F.col("sim_id"))
    return D.assemble(entities, "sim_id", sections, ["summary", "userBreakdown", "timeline"],
                      arrays={"userBreakdown", "timeline"}, base_fields=base)
