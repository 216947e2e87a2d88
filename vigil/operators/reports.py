"""Tenant, platform, module and campaign reports.

Every report answers for all entities at once (one row per tenant, module or
campaign); filtering on the key gives the answer for one. Weighted averages
reproduce how the platform's reports weight a person by their activity:
``sum(score * w) / sum(w)`` over people with a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.numeric import half_up, weighted_mean, whole
from vigil.operators.population import (STAGES, assigned_per_org, certificates_per_user, employees, is_member,
                                        members, progress_per_user, quiz_modules, stage_flags)

def _score() -> F.Column:
    return F.col("risk_score")


def _zero(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def _person_activity(people: DataFrame, progress: DataFrame, results: DataFrame | None = None,
                     quizzes: DataFrame | None = None) -> DataFrame:
    """people + c (completions), rows (progress rows) and, when results are given, k (certificates)."""
    out = people.join(progress_per_user(progress).withColumnRenamed("user_id", "id"), "id", "left")
    out = out.withColumn("c", F.coalesce("completions", F.lit(0))).withColumn("rows", F.coalesce("progress_rows",
                                                                                                   F.lit(0)))
    if results is not None:
        certs = certificates_per_user(results, quizzes).withColumnRenamed("user_id", "id")
        out = out.join(certs, "id", "left").withColumn("k", F.coalesce("certs", F.lit(0)))
    return out


def platform_overview(orgs: DataFrame, users: DataFrame, progress: DataFrame, results: DataFrame,
                      quizzes: DataFrame) -> DataFrame:
    """One row of platform headline numbers.

    Members must belong to an existing organization. The average weights each
    member by max(1, completions) x max(1, certificates), one decimal.
    """
    mem = members(users).join(orgs.select(F.col("id").alias("org_id")), "org_id", "left_semi")
    per = _person_activity(mem.select("id", "risk_score"), progress, results, quizzes)
    w = F.greatest(F.lit(1), F.col("c")) * F.greatest(F.lit(1), F.col("k"))
    people = per.select(F.lit(0).alias("is_org"), F.lit(1).alias("is_member"), "risk_score",
                        F.col("c"), F.col("k"), w.alias("w"))
    tenants = orgs.select(F.lit(1).alias("is_org"), F.lit(0).alias("is_member"),
                          F.lit(None).cast("int").alias("risk_score"), F.lit(0).cast("bigint").alias("c"),
                          F.lit(0).cast("bigint").alias("k"), F.lit(0).cast("bigint").alias("w"))
    num, den = weighted_mean(_score(), F.col("w"))
    both = people.unionByName(tenants)
    return both.agg(
        F.coalesce(F.sum("is_org"), F.lit(0)).cast("bigint").alias("total_orgs"),
        F.coalesce(F.sum("is_member"), F.lit(0)).cast("bigint").alias("total_users"),
        F.count_if((F.col("is_member") == 1) & (_score() < 40)).alias("critical_users"),
        half_up(num / den, 1).alias("platform_avg_score"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("total_completions"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("total_certs"),
    )


def org_leaderboard(orgs: DataFrame, users: DataFrame, progress: DataFrame, ordered: bool = True) -> DataFrame:
    """Tenants by weighted member score (weight max(1, progress rows)); NULL scores last, ties by id."""
    per = _person_activity(members(users).select("id", "org_id", "risk_score"), progress)
    num, den = weighted_mean(_score(), F.greatest(F.lit(1), F.col("rows")))
    by_org = per.groupBy("org_id").agg(F.count(F.lit(1)).alias("users"), F.sum("c").alias("completions"),
                                       (num / den).alias("mean"))
    out = orgs.select("id", "name", "plan").join(by_org.withColumnRenamed("org_id", "id"), "id", "left")
    out = out.select("id", "name", "plan", _zero("users"), whole(F.col("mean")).alias("score"), _zero("completions"))
    return out.orderBy(F.col("score").desc_nulls_last(), F.col("id")) if ordered else out


def module_popularity(modules: DataFrame, progress: DataFrame, quizzes: DataFrame, results: DataFrame,
                      ordered: bool = True) -> DataFrame:
    """Per module: distinct learners enrolled and completed, and mean score of every attempt at its quiz."""
    learners = (progress.groupBy("module_id", "user_id")
                .agg(F.max(F.when(F.col("completed") == 1, 1).otherwise(0)).alias("done"))
                .groupBy("module_id").agg(F.count(F.lit(1)).alias("enrolled"), F.sum("done").alias("completed")))
    scores = (results.groupBy("quiz_id").agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("n"))
              .join(quiz_modules(quizzes), "quiz_id")
              .groupBy("module_id").agg((F.sum("s") / F.sum("n")).alias("mean")))
    out = (modules.select(F.col("id").alias("module_id"), "title", "category")
           .join(learners, "module_id", "left").join(scores, "module_id", "left"))
    out = out.select("module_id", "title", "category", _zero("enrolled"), _zero("completed"),
                     whole(F.col("mean")).alias("avg_quiz_score"))
    return out.orderBy(F.col("enrolled").desc(), F.col("module_id")) if ordered else out


def platform_click_rate(sims: DataFrame, events: DataFrame) -> DataFrame:
    """One row: campaigns, click events, and 100 x distinct clickers / distinct recipients over all campaigns."""
    known = events.join(sims.select(F.col("id").alias("sim_id")), "sim_id", "left_semi")
    t = F.col("event_type")
    per_user = (known.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.max(F.when(t == "sent", 1).otherwise(0)).alias("got"),
                     F.max(F.when(t == "clicked", 1).otherwise(0)).alias("hit")))
    clicks = known.where(t == "clicked").select(F.lit(1).alias("n"))
    rows = (per_user.select(F.lit(0).alias("campaign"), F.lit(0).alias("n"), "got", "hit")
            .unionByName(clicks.select(F.lit(0).alias("campaign"), "n", F.lit(0).alias("got"), F.lit(0).alias("hit")))
            .unionByName(sims.select(F.lit(1).alias("campaign"), F.lit(0).alias("n"), F.lit(0).alias("got"),
                                     F.lit(0).alias("hit"))))
    got = F.sum("got")
    return rows.agg(
        F.coalesce(F.sum("campaign"), F.lit(0)).cast("bigint").alias("campaigns"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_clicks"),
        half_up(F.when(got > 0, F.lit(100.0) * F.sum("hit") / got), 1).alias("avg_click_rate"),
    )


def org_overview(orgs: DataFrame, users: DataFrame, progress: DataFrame, results: DataFrame,
                 quizzes: DataFrame) -> DataFrame:
    """Per tenant: members, weighted score (max(1,c) x max(1,k)), bands, completions, certificates."""
    per = _person_activity(members(users).select("id", "org_id", "risk_score"), progress, results, quizzes)
    num, den = weighted_mean(_score(), F.greatest(F.lit(1), F.col("c")) * F.greatest(F.lit(1), F.col("k")))
    by_org = per.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("total_employees"), (num / den).alias("mean"),
        F.count_if(_score() < 40).alias("critical_count"), F.count_if(_score() >= 80).alias("safe_count"),
        F.sum("c").alias("completions"), F.sum("k").alias("certs_issued"))
    out = orgs.select(F.col("id").alias("org_id")).join(by_org, "org_id", "left")
    return out.select("org_id", _zero("total_employees"), whole(F.col("mean")).alias("avg_score"),
                      _zero("critical_count"), _zero("safe_count"), _zero("completions"), _zero("certs_issued"))


def _dept_groups(users: DataFrame) -> DataFrame:
    return members(users).where(F.col("department").isNotNull())


def dept_risk_bands(users: DataFrame, ordered: bool = True) -> DataFrame:
    """Per tenant and department (text as stored): members, mean score, critical (<40), safe (>=80)."""
    out = _dept_groups(users).groupBy("org_id", "department").agg(
        F.count(F.lit(1)).alias("count"), whole(F.avg(_score())).alias("avg_score"),
        F.count_if(_score() < 40).alias("critical"), F.count_if(_score() >= 80).alias("safe"))
    return out.orderBy("org_id", F.col("avg_score").desc_nulls_last(), "department") if ordered else out


def dept_at_risk(users: DataFrame) -> DataFrame:
    """Per tenant and department: members, mean score and members below 50."""
    return _dept_groups(users).groupBy("org_id", "department").agg(
        F.count(F.lit(1)).alias("count"), whole(F.avg(_score())).alias("avg_score"),
        F.count_if(_score() < 50).alias("at_risk"))


def _assigned_modules(assignments: DataFrame, modules: DataFrame) -> DataFrame:
    return assignments.select("org_id", "module_id").join(
        modules.select(F.col("id").alias("module_id"), "title", "category"), "module_id")


def _completions_by_org(progress: DataFrame, people: DataFrame) -> DataFrame:
    """org_id, module_id, completed = distinct people of the org with a completed row for the module."""
    done = progress.where(F.col("completed") == 1).select("user_id", "module_id").distinct()
    return (done.join(people.select(F.col("id").alias("user_id"), "org_id"), "user_id")
            .groupBy("org_id", "module_id").agg(F.count(F.lit(1)).alias("completed")))


def module_completion(assignments: DataFrame, modules: DataFrame, users: DataFrame, progress: DataFrame,
                      quizzes: DataFrame, results: DataFrame) -> DataFrame:
    """Per tenant and assigned module, among employees: headcount, completions, mean attempt score."""
    staff = employees(users)
    heads = staff.groupBy("org_id").agg(F.count(F.lit(1)).alias("assigned"))
    scores = (results.select("user_id", "quiz_id", "score").join(quiz_modules(quizzes), "quiz_id")
              .join(staff.select(F.col("id").alias("user_id"), "org_id"), "user_id")
              .groupBy("org_id", "module_id").agg(F.avg("score").alias("mean")))
    out = (_assigned_modules(assignments, modules).join(heads, "org_id")
           .join(_completions_by_org(progress, staff), ["org_id", "module_id"], "left")
           .join(scores, ["org_id", "module_id"], "left"))
    return out.select("org_id", "module_id", "title", "category", F.col("assigned").cast("bigint"),
                      _zero("completed"), whole(F.col("mean")).alias("avg_score"))


def category_scores(results: DataFrame, quizzes: DataFrame, modules: DataFrame, users: DataFrame) -> DataFrame:
    """Per tenant and module category: mean attempt score and attempts, by every person of the tenant."""
    people = users.where(F.col("org_id").isNotNull()).select(F.col("id").alias("user_id"), "org_id")
    per_user_quiz = results.groupBy("user_id", "quiz_id").agg(F.sum("score").alias("s"),
                                                              F.count(F.lit(1)).alias("n"))
    cats = quiz_modules(quizzes).join(modules.select(F.col("id").alias("module_id"), "category"), "module_id")
    out = (per_user_quiz.join(people, "user_id").join(cats, "quiz_id")
           .groupBy("org_id", "category").agg(F.sum("s").alias("s"), F.sum("n").alias("attempts")))
    return out.select("org_id", "category", whole(F.col("s") / F.col("attempts")).alias("avg_score"),
                      F.col("attempts").cast("bigint"))


def org_summary(orgs: DataFrame, users: DataFrame) -> DataFrame:
    """Tenants with member count and plain mean member score; newest first, ties by id."""
    by_org = members(users).groupBy("org_id").agg(F.count(F.lit(1)).alias("employee_count"),
                                                  F.avg(_score()).alias("mean"))
    out = orgs.join(by_org.withColumnRenamed("org_id", "id"), "id", "left")
    return (out.select("id", "name", "plan", "status", "industry", "size", "created_at", _zero("employee_count"),
                       whole(F.col("mean")).alias("avg_risk_score"))
            .orderBy(F.col("created_at").desc(), F.col("id")))


def org_detail_stats(orgs: DataFrame, users: DataFrame, progress: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per tenant: members, bands, completion-weighted score, completions, assigned modules (0 without members)."""
    per = _person_activity(members(users).select("id", "org_id", "risk_score"), progress)
    num, den = weighted_mean(_score(), F.greatest(F.lit(1), F.col("c")))
    by_org = per.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if(_score() < 40).alias("critical_users"),
        F.count_if(_score() >= 80).alias("safe_users"), (num / den).alias("mean"),
        F.sum("c").alias("total_completions"))
    out = (orgs.join(by_org.withColumnRenamed("org_id", "id"), "id", "left")
           .join(assigned_per_org(assignments).withColumnRenamed("org_id", "id"), "id", "left"))
    has_members = F.coalesce(F.col("total_users"), F.lit(0)) > 0
    return out.select(
        "id", "name", "plan", "status", "industry", "size", "created_at", _zero("total_users"),
        _zero("critical_users"), _zero("safe_users"), whole(F.col("mean")).alias("avg_risk_score"),
        _zero("total_completions"),
        F.when(has_members, F.coalesce("assigned", F.lit(0))).otherwise(0).cast("bigint").alias("assigned_modules"))


def module_enrollment(assignments: DataFrame, modules: DataFrame, users: DataFrame, progress: DataFrame) -> DataFrame:
    """Per tenant and assigned module: completions among all the tenant's people, and its headcount."""
    people = users.where(F.col("org_id").isNotNull())
    heads = people.groupBy("org_id").agg(F.count(F.lit(1)).alias("enrolled"))
    out = (_assigned_modules(assignments, modules).join(heads, "org_id")
           .join(_completions_by_org(progress, people), ["org_id", "module_id"], "left"))
    return out.select("org_id", "module_id", "title", "category", _zero("completed"),
                      F.col("enrolled").cast("bigint"))


def campaign_stage_counts(events: DataFrame) -> DataFrame:
    """sim_id + distinct users per stage (sent, opened, clicked, submitted)."""
    return stage_flags(events).groupBy("sim_id").agg(*[F.sum(s).cast("bigint").alias(s) for s in STAGES])


def campaign_funnel(sims: DataFrame, users: DataFrame, events: DataFrame, ordered: bool = True) -> DataFrame:
    """Every campaign with its creator's name and distinct users per stage; newest first, ties by id."""
    creators = users.select(F.col("id").alias("created_by"), F.col("name").alias("created_by_name"))
    counts = campaign_stage_counts(events).withColumnRenamed("sim_id", "id")
    out = sims.join(creators, "created_by", "left").join(counts, "id", "left")
    out = out.select("id", "org_id", "name", "type", "status", "template", "target_dept", "created_by",
                     "launched_at", "created_at", "created_by_name", *[_zero(s) for s in STAGES])
    return out.orderBy(F.col("created_at").desc(), F.col("id")) if ordered else out


def campaign_user_flags(events: DataFrame, users: DataFrame, ordered: bool = True) -> DataFrame:
    """Per campaign and known person with any event: contact details and 0/1 stage flags."""
    people = users.select(F.col("id").alias("user_id"), "name", "email", "department", "avatar")
    out = stage_flags(events).join(people, "user_id")
    out = out.select("sim_id", "user_id", "name", "email", "department", "avatar",
                     *[F.col(s).cast("int").alias(s) for s in STAGES])
    if not ordered:
        return out
    return out.orderBy("sim_id", F.col("department").asc_nulls_first(), F.col("name").asc_nulls_first(), "user_id")


def campaign_hourly(events: DataFrame, ordered: bool = True) -> DataFrame:
    """Event rows per campaign, event type and UTC hour of day ('00'-'23', days merged)."""
    out = (events.groupBy("sim_id", "event_type", F.date_format("occurred_at", "HH").alias("hour"))
           .agg(F.count(F.lit(1)).alias("count")))
    return out.orderBy("sim_id", F.col("hour").asc_nulls_first(), "event_type") if ordered else out


__all__ = ["platform_overview", "org_leaderboard", "module_popularity", "platform_click_rate", "org_overview",
           "dept_risk_bands", "dept_at_risk", "module_completion", "category_scores", "org_summary",
           "org_detail_stats", "module_enrollment", "campaign_stage_counts", "campaign_funnel",
           "campaign_user_flags", "campaign_hourly", "is_member"]
