"""Bulk table changes: creates, patches, replacements, launches and cascading deletes.

Each operator takes the current tables and a feed of change requests (one row
per request, with a request key ``req`` that fixes their order) and returns a
dict holding a ``report`` frame (one row per request or per changed entity) and
the new versions of every table it changes. Callers commit the new versions
together with :func:`vigil.sources.write_snapshot`; only a delete's verdict is
staged at once, as every table of its version builds on it.

New ids are derived from the request (a hash of its kind and key), so a retried
job produces the same ids instead of new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import blank_to_null, initials, trim_ws
from vigil.operators.references import (assignment_references, campaign_references, event_references,
                                        module_references, references_after, user_references)
from vigil.sources.snapshots import written

_MODULE_COLS = ["id", "title", "description", "category", "duration", "difficulty", "lessons", "rating", "status",
                "created_by", "created_at"]


def new_id(kind: str, *parts: Column) -> Column:
    """Deterministic id for a row created by a request."""
    digest = F.sha2(F.concat_ws("|", F.lit(kind), *[p.cast("string") for p in parts]), 256)
    return F.concat(F.lit(kind[0]), F.lit("-"), F.substring(digest, 1, 32))


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp") if not isinstance(value, Column) else value


def _first_per(df: DataFrame, key: list[str], order: str = "req") -> DataFrame:
    """Flag the first request per key (by ``order``) as ``_first``.

    A min aggregate joined back (not a window), so a key repeated by a large
    share of the feed is combined map-side instead of sorted in one task.
    """
    names = [f"_key{i}" for i in range(len(key))]
    first = df.groupBy(*[F.col(k).alias(n) for k, n in zip(key, names)]).agg(F.min(order).alias("_first_order"))
    joined = df.join(first, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(key, names)], "left")
    return joined.select(*df.columns, (F.col(order) == F.col("_first_order")).alias("_first"))


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------- creates

def create_orgs(orgs: DataFrame, feed: DataFrame, as_of) -> dict[str, DataFrame]:
    """Add tenants whose (trimmed) name is new: plan Starter and status active unless given.

    Outcomes: 'invalid' (empty name), 'name_taken' (an existing tenant has the
    name, case-sensitive), 'repeat' (an earlier request created it), 'created'.
    """
    f = feed.withColumn("name", trim_ws(F.col("name")))
    taken = orgs.select("name").distinct().withColumn("_taken", F.lit(True))
    f = _first_per(f.join(taken, "name", "left"), ["name"])
    outcome = (F.when(F.coalesce(F.col("name"), F.lit("")) == "", "invalid").when(F.col("_taken"), "name_taken")
               .when(F.col("_first"), "created").otherwise("repeat"))
    f = f.withColumn("outcome", outcome)
    made = f.where(F.col("outcome") == "created").select(
        new_id("org", F.col("name")).alias("id"), "name",
        F.coalesce(blank_to_null(F.col("plan")) if "plan" in f.columns else F.lit(None), F.lit("Starter")).alias("plan"),
        F.coalesce(blank_to_null(F.col("status")) if "status" in f.columns else F.lit(None), F.lit("active")).alias("status"),
        (F.col("industry") if "industry" in f.columns else F.lit(None)).cast("string").alias("industry"),
        F.lit(0).alias("size"), _ts(as_of).alias("created_at"))
    return {"report": f.select("req", "name", "outcome"),
            "organizations": orgs.unionByName(made.select(*orgs.columns))}


def _email(c: Column) -> Column:
    return F.lower(trim_ws(c))


def new_people(rows: DataFrame, org: Column, role: Column, as_of) -> DataFrame:
    """Rows of the users table for accepted requests with a trimmed name and a lower-case email."""
    dept = blank_to_null(trim_ws(F.col("department"))) if "department" in rows.columns else F.lit(None)
    return rows.select(
        new_id("user", F.col("email")).alias("id"), org.alias("org_id"), "name", "email", role.alias("role"),
        dept.cast("string").alias("department"), initials(F.col("name")).alias("avatar"), F.lit(50).alias("risk_score"),
        _ts(as_of).alias("last_active"), _ts(as_of).alias("created_at"))


def onboard_users(users: DataFrame, feed: DataFrame, as_of) -> dict[str, DataFrame]:
    """Add people when the (trimmed, lower-cased) email is new.

    The org is the actor's, unless the actor is a super_admin (then the
    request's). Defaults: role employee, score 50, initials as avatar,
    last_active and created_at the job's time. Outcomes: 'invalid' (empty name
    or unknown actor), 'email_taken' (stored, or used by an earlier request), 'created'.
    """
    actors = users.dropDuplicates(["id"]).select(F.col("id").alias("actor_id"), F.col("org_id").alias("_actor_org"),
                          F.col("role").alias("_actor_role"))
    f = (feed.withColumn("email", _email(F.col("email"))).withColumn("name", trim_ws(F.col("name")))
         .join(actors, "actor_id", "left"))
    taken = users.select(F.lower(F.col("email")).alias("email")).distinct().withColumn("_taken", F.lit(True))
    f = _first_per(f.join(taken, "email", "left"), ["email"])
    org = F.when(F.col("_actor_role") == "super_admin",
                 F.col("org_id") if "org_id" in f.columns else F.lit(None)).otherwise(F.col("_actor_org"))
    role = F.coalesce(blank_to_null(F.col("role")) if "role" in f.columns else F.lit(None), F.lit("employee"))
    outcome = (F.when((F.coalesce(F.col("name"), F.lit("")) == "") | F.col("_actor_role").isNull(), "invalid")
               .when(F.col("_taken") | ~F.col("_first"), "email_taken").otherwise("created"))
    f = f.withColumn("outcome", outcome).withColumn("_org", org).withColumn("_role", role)
    created = F.col("outcome") == "created"
    report = f.select("req", "email", "outcome",
                      F.when(created, F.col("_org")).alias("org_id"), F.when(created, F.col("_role")).alias("role"),
                      F.when(created, F.lit(50)).alias("risk_score"),
                      F.when(created, initials(F.col("name"))).alias("avatar"))
    made = new_people(f.where(created), F.col("_org"), F.col("_role"), as_of)
    return {"report": report, "users": users.unionByName(made.select(*users.columns))}


def register_users(users: DataFrame, orgs: DataFrame, feed: DataFrame, as_of,
                   allow_super_admin: bool = False) -> dict[str, DataFrame]:
    """Self-registration: find or create the named tenant (Starter, trial), then add the person.

    Outcomes: 'email_taken' (stored, or used by an earlier request; creates no
    org), 'no_org' (neither org_id nor org_name: that would create a platform
    super admin, refused unless ``allow_super_admin``), 'created'. created_org is
    true for the first created registration naming a tenant that does not exist.
    """
    f = feed.withColumn("email", _email(F.col("email"))).withColumn("org_name", trim_ws(F.col("org_name")))
    taken = users.select(F.lower(F.col("email")).alias("email")).distinct().withColumn("_taken", F.lit(True))
    f = _first_per(f.join(taken, "email", "left"), ["email"])
    has_org = F.col("org_id").isNotNull() | (F.coalesce(F.col("org_name"), F.lit("")) != "")
    outcome = (F.when(F.col("_taken") | ~F.col("_first"), "email_taken")
               .when(~has_org & F.lit(not allow_super_admin), "no_org").otherwise("created"))
    f = f.withColumn("outcome", outcome)
    by_name = orgs.groupBy(F.col("name").alias("org_name")).agg(F.min("id").alias("_found"))
    f = f.join(by_name, "org_name", "left")
    needs_org = (F.col("outcome") == "created") & F.col("org_id").isNull() & F.col("_found").isNull() & has_org
    f = _first_per(f.withColumn("_needs", needs_org).drop("_first"), ["org_name", "_needs"])
    f = f.withColumn("created_org", F.col("_needs") & F.col("_first"))
    f = f.withColumn("_org", F.coalesce(F.col("org_id"), F.col("_found"),
                                        F.when(F.col("_needs"), new_id("org", F.col("org_name")))))
    made_orgs = f.where("created_org").select(
        F.col("_org").alias("id"), F.col("org_name").alias("name"), F.lit("Starter").alias("plan"),
        F.lit("trial").alias("status"), F.lit(None).cast("string").alias("industry"), F.lit(0).alias("size"),
        _ts(as_of).alias("created_at"))
    role = F.coalesce(blank_to_null(F.col("role")), F.when(F.col("_org").isNull(), "super_admin"),
                      F.lit("employee"))
    made_users = f.where(F.col("outcome") == "created").select(
        new_id("user", F.col("email")).alias("id"), F.col("_org").alias("org_id"), trim_ws(F.col("name")).alias("name"),
        "email", role.alias("role"), F.lit(None).cast("string").alias("department"),
        initials(trim_ws(F.col("name"))).alias("avatar"), F.lit(50).alias("risk_score"),
        _ts(as_of).alias("last_active"), _ts(as_of).alias("created_at"))
    return {"report": f.select("req", "email", "outcome", "org_name", "created_org"),
            "users": users.unionByName(made_users.select(*users.columns)),
            "organizations": orgs.unionByName(made_orgs.select(*orgs.columns))}


def create_modules(modules: DataFrame, assignments: DataFrame, users: DataFrame, feed: DataFrame,
                   as_of) -> dict[str, DataFrame]:
    """Add courses (difficulty Beginner and status draft unless given, 0 lessons, rating 0) and assign
    each to its creator's tenant when the creator has one."""
    actors = users.dropDuplicates(["id"]).select(F.col("id").alias("actor_id"), F.col("org_id").alias("assigned_org_id"))
    f = feed.join(actors, "actor_id", "left").withColumn("id", new_id("module", F.col("req")))
    made = f.select(
        "req", "assigned_org_id", "id", trim_ws(F.col("title")).alias("title"), F.col("description").cast("string"),
        "category", F.col("duration").cast("string"),
        F.coalesce(blank_to_null(F.col("difficulty")), F.lit("Beginner")).alias("difficulty"),
        F.lit(0).alias("lessons"), F.lit(0.0).alias("rating"),
        F.coalesce(blank_to_null(F.col("status")), F.lit("draft")).alias("status"),
        F.col("actor_id").alias("created_by"), _ts(as_of).alias("created_at"))
    new_assign = made.where(F.col("assigned_org_id").isNotNull()).select(
        new_id("assignment", F.col("assigned_org_id"), F.col("id")).alias("id"),
        F.col("assigned_org_id").alias("org_id"), F.col("id").alias("module_id"), F.col("created_by").alias("assigned_by"),
        F.lit(None).cast("string").alias("due_date"), F.col("created_at").alias("assigned_at"))
    report = made.select("req", F.col("id").alias("module_id"), "title", "difficulty", "status", "lessons", "rating",
                         "created_by", "assigned_org_id")
    return {"report": report, "training_modules": modules.unionByName(made.select(*modules.columns)),
            "org_module_assignments": assignments.unionByName(new_assign.select(*assignments.columns))}


def assign_modules(assignments: DataFrame, users: DataFrame, feed: DataFrame, as_of) -> dict[str, DataFrame]:
    """Add absent tenant-module pairs; among repeats the first request's due date is kept.

    The tenant is the request's org_id, or else the actor's.
    """
    actors = users.dropDuplicates(["id"]).select(F.col("id").alias("actor_id"), F.col("org_id").alias("_actor_org"))
    f = feed.join(actors, "actor_id", "left").withColumn("org_id", F.coalesce("org_id", "_actor_org"))
    f = f.where(F.col("org_id").isNotNull() & F.col("module_id").isNotNull())
    first = f.groupBy("org_id", "module_id").agg(F.min(F.struct("req", "due_date", "actor_id")).alias("r"))
    fresh = first.join(assignments.select("org_id", "module_id"), ["org_id", "module_id"], "left_anti")
    added = fresh.select(
        new_id("assignment", F.col("org_id"), F.col("module_id")).alias("id"), "org_id", "module_id",
        F.col("r.actor_id").alias("assigned_by"), F.col("r.due_date").alias("due_date"),
        _ts(as_of).alias("assigned_at"))
    return {"report": added.select("org_id", "module_id", "due_date"),
            "org_module_assignments": assignments.unionByName(added.select(*assignments.columns))}


def add_lessons(lessons: DataFrame, modules: DataFrame, feed: DataFrame, as_of) -> dict[str, DataFrame]:
    """Append lessons to known modules and recount the stored lesson count of each module touched."""
    known = modules.select(F.col("id").alias("module_id"), F.col("lessons").alias("old_lessons"))
    ok = feed.join(known.select("module_id"), "module_id", "left_semi")
    rejected = feed.join(known.select("module_id"), "module_id", "left_anti").withColumn("reason",
                                                                                        F.lit("unknown_module"))
    made = ok.select(new_id("lesson", F.col("req")).alias("id"), "module_id", trim_ws(F.col("title")).alias("title"),
                     F.col("content").cast("string"), F.col("video_url").cast("string"),
                     F.coalesce(F.col("order_index"), F.lit(0)).cast("int").alias("order_index"),
                     F.col("duration").cast("string"), _ts(as_of).alias("created_at"))
    new_lessons = lessons.unionByName(made.select(*lessons.columns))
    touched = made.select("module_id").distinct()
    counts = _count_by(new_lessons.join(touched, "module_id", "left_semi"), "module_id", "lessons")
    report = touched.join(known, "module_id").join(counts, "module_id").select(
        "module_id", "old_lessons", F.col("lessons").cast("int"))
    new_modules = modules.join(counts.withColumnRenamed("module_id", "id").withColumnRenamed("lessons", "_n"),
                               "id", "left")
    new_modules = new_modules.select([F.coalesce(F.col("_n").cast("int"), F.col("lessons")).alias("lessons")
                                      if c == "lessons" else F.col(c) for c in modules.columns])
    return {"report": report, "lessons": new_lessons, "training_modules": new_modules, "rejected": rejected}


def create_campaigns(sims: DataFrame, users: DataFrame, feed: DataFrame, as_of) -> dict[str, DataFrame]:
    """Add draft campaigns under the actor's tenant, or the requested tenant when the actor has none.

    Rejected when the actor is missing or no tenant results.
    """
    actors = users.dropDuplicates(["id"]).select(F.col("id").alias("actor_id"), F.col("org_id").alias("_actor_org"),
                          F.lit(True).alias("_known"))
    f = feed.join(actors, "actor_id", "left")
    org = F.when(F.col("_known"), F.coalesce("_actor_org", "org_id"))
    f = f.withColumn("_org", org).withColumn(
        "outcome", F.when(F.col("_org").isNull() | (F.coalesce(trim_ws(F.col("name")), F.lit("")) == ""), "rejected")
        .otherwise("created"))
    made = f.where(F.col("outcome") == "created").select(
        new_id("sim", F.col("req")).alias("id"), F.col("_org").alias("org_id"), trim_ws(F.col("name")).alias("name"),
        F.coalesce(blank_to_null(F.col("type")), F.lit("Phishing")).alias("type"), F.lit("draft").alias("status"),
        F.col("template").cast("string"), F.col("target_dept").cast("string"), F.col("actor_id").alias("created_by"),
        F.lit(None).cast("timestamp").alias("launched_at"), _ts(as_of).alias("created_at"))
    report = f.select("req", "outcome", F.when(F.col("outcome") == "created", F.col("_org")).alias("org_id"))
    return {"report": report, "simulations": sims.unionByName(made.select(*sims.columns))}


# ---------------------------------------------------------------- updates

def apply_patches(table: DataFrame, feed: DataFrame, columns: list[str],
                  keep_empty: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Partial updates by id: per column, the latest patch (by ``req``) with a value wins.

    A NULL or empty-string value keeps the current value (a patch cannot clear
    a field); columns in ``keep_empty`` only skip NULL. Returns the touched rows
    after patching and the new table.
    """
    def has_value(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() if c in keep_empty else (v.isNotNull() & (v.cast("string") != ""))

    latest = feed.groupBy("id").agg(*[F.max(F.when(has_value(c), F.struct("req", c))).alias(f"_p_{c}")
                                      for c in columns])
    out = table.join(latest, "id", "left")
    cols = [F.coalesce(F.col(f"_p_{c}")[c].cast(table.schema[c].dataType), F.col(c)).alias(c) if c in columns
            else F.col(c) for c in table.columns]
    new = out.select(cols)
    touched = new.join(latest.select("id"), "id", "left_semi")
    return {"report": touched, "table": new}


ADMIN_ROLES = ("super_admin", "org_admin")


def patch_users(users: DataFrame, feed: DataFrame) -> dict[str, DataFrame]:
    """Partial updates of people (name, department, role): a role change counts only when its actor is an admin.

    Feed: req, id, actor_id, name, department, role.
    """
    actors = users.dropDuplicates(["id"]).select(F.col("id").alias("actor_id"), F.col("role").alias("_actor_role"))
    f = feed.join(actors, "actor_id", "left")
    f = f.withColumn("role", F.when(F.col("_actor_role").isin(*ADMIN_ROLES), F.col("role")))
    return apply_patches(users, f.drop("_actor_role"), ["name", "department", "role"])


def replace_quizzes(quizzes: DataFrame, questions: DataFrame, feed: DataFrame, as_of) -> dict[str, DataFrame]:
    """Upsert each module's quiz from a definition, keeping an existing quiz id, and replace all its
    questions with the definition's, in definition order. An omitted pass mark resets to 70.

    Feed: req, module_id, title, pass_score, questions (array of struct(question, options, answer_index)).
    The latest definition per module (by req) wins. Stored attempts are not regraded.
    """
    latest = feed.groupBy("module_id").agg(F.max(F.struct("req", "title", "pass_score", "questions")).alias("d"))
    existing = quizzes.groupBy("module_id").agg(F.min(F.struct("id", "created_at")).alias("q"))
    defs = latest.join(existing, "module_id", "left").select(
        F.coalesce(F.col("q.id"), new_id("quiz", F.col("module_id"))).alias("id"), "module_id",
        F.col("d.title").alias("title"), F.coalesce(F.col("d.pass_score"), F.lit(70)).cast("int").alias("pass_score"),
        F.coalesce(F.col("q.created_at"), _ts(as_of)).alias("created_at"), F.col("d.req").alias("req"),
        F.col("d.questions").alias("questions"))
    new_quizzes = quizzes.join(defs.select("module_id"), "module_id", "left_anti").unionByName(
        defs.select(*quizzes.columns))
    made = defs.select(F.col("id").alias("quiz_id"), "req", "pass_score",
                       F.posexplode("questions").alias("order_index", "q")).select(
        new_id("question", F.col("quiz_id"), F.col("req"), F.col("order_index")).alias("id"), "quiz_id",
        F.col("q.question").alias("question"), F.col("q.options").alias("options"),
        F.col("q.answer_index").cast("int").alias("answer_index"), F.col("order_index").cast("int"), "pass_score")
    replaced = defs.select(F.col("id").alias("quiz_id"))
    new_questions = questions.join(replaced, "quiz_id", "left_anti").unionByName(made.select(*questions.columns))
    report = made.select("quiz_id", "order_index", "question", "options", "answer_index", "pass_score")
    return {"report": report, "quizzes": new_quizzes, "quiz_questions": new_questions}


def launch_campaigns(sims: DataFrame, users: DataFrame, events: DataFrame, feed: DataFrame,
                     references: DataFrame | None = None) -> dict[str, DataFrame]:
    """Launch campaigns: one 'sent' event per targeted employee at the command's time.

    Targets are users of the campaign's tenant with role exactly 'employee' and,
    when target_dept is set, that exact department. Outcomes: 'not_found',
    'already_active' (an active campaign cannot be launched), 'no_targets'
    (nothing changes), 'launched' (status active, launched_at = command time).
    A completed campaign launched again gets a second round of 'sent' events.
    The first command per campaign (by ts, req) is applied. With ``references``,
    the index of :func:`user_references`, its next version is returned too.
    ``simulation_events_added`` has the new events alone: commit either it or the whole table.
    """
    cmd = (feed.groupBy("sim_id").agg(F.min(F.struct("ts", "req")).alias("c"))
           .select("sim_id", F.col("c.ts").alias("ts"), F.col("c.req").alias("req")))
    camp = sims.dropDuplicates(["id"]).select(F.col("id").alias("sim_id"), "org_id", "status", "target_dept",
                                              F.lit(True).alias("_found"))
    j = cmd.join(camp, "sim_id", "left")
    staff = users.where(F.col("role") == "employee").select(F.col("id").alias("user_id"), "org_id", "department")
    launchable = F.col("_found") & ~F.col("status").eqNullSafe("active")
    targets = j.where(launchable).join(staff, "org_id").where(
        F.col("target_dept").isNull() | (F.col("department") == F.col("target_dept")))
    counts = _count_by(targets, "sim_id", "targets")
    j = j.join(counts, "sim_id", "left").withColumn("targets", F.coalesce("targets", F.lit(0)).cast("bigint"))
    outcome = (F.when(F.col("_found").isNull(), "not_found").when(F.col("status") == "active", "already_active")
               .when(F.col("targets") == 0, "no_targets").otherwise("launched"))
    j = j.withColumn("outcome", outcome)
    sent = targets.select(new_id("event", F.col("sim_id"), F.col("user_id"), F.col("req")).alias("id"), "sim_id",
                          "user_id", F.lit("sent").alias("event_type"), F.lit(None).cast("string").alias("metadata"),
                          F.col("ts").alias("occurred_at"))
    launched = j.where(F.col("outcome") == "launched").select(F.col("sim_id").alias("id"), F.col("ts").alias("_ts"))
    new_sims = sims.join(launched, "id", "left").select(
        [F.when(F.col("_ts").isNotNull(), F.lit("active")).otherwise(F.col("status")).alias("status")
         if c == "status" else
         F.coalesce(F.col("_ts"), F.col("launched_at")).alias("launched_at") if c == "launched_at" else F.col(c)
         for c in sims.columns])
    index = {} if references is None else {"user_references": references_after(
        references, added=[event_references(sent, sims)])}
    added = sent.select(*events.columns)
    return {"report": j.select("sim_id", "targets", "outcome"), **index, "simulation_events_added": added,
            "simulation_events": events.unionByName(added), "simulations": new_sims}


def complete_campaigns(sims: DataFrame, feed: DataFrame) -> dict[str, DataFrame]:
    """Mark commanded campaigns completed, from any status; launched_at is unchanged."""
    hit = feed.select(F.col("sim_id").alias("id")).distinct().withColumn("_hit", F.lit(True))
    out = sims.join(hit, "id", "left")
    status = F.when(F.col("_hit"), F.lit("completed")).otherwise(F.col("status"))
    new = out.select([status.alias("status") if c == "status" else F.col(c) for c in sims.columns])
    report = out.select("id", F.col("status").alias("old_status"), status.alias("status"))
    return {"report": report, "simulations": new}


# ---------------------------------------------------------------- deletes

def delete_campaigns(sims: DataFrame, events: DataFrame, feed: DataFrame,
                     references: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remove campaigns and all their events (nothing blocks a campaign delete).

    With ``references``, the index of :func:`user_references`, its next version is returned too.
    """
    gone = feed.select(F.col("sim_id").alias("id")).distinct().join(sims.select("id"), "id", "left_semi")
    per_sim = _count_by(events.join(gone.withColumnRenamed("id", "sim_id"), "sim_id", "left_semi"), "sim_id",
                        "removed_events")
    report = gone.withColumnRenamed("id", "sim_id").join(per_sim, "sim_id", "left").select(
        "sim_id", F.coalesce("removed_events", F.lit(0)).cast("bigint").alias("removed_events"))
    index = {} if references is None else {"user_references": references_after(references, removed=[
        campaign_references(sims.join(gone, "id", "left_semi")),
        event_references(events.join(gone.withColumnRenamed("id", "sim_id"), "sim_id", "left_semi"), sims)])}
    return {"report": report, **index, "simulations": sims.join(gone, "id", "left_anti"),
            "simulation_events": events.join(gone.withColumnRenamed("id", "sim_id"), "sim_id", "left_anti")}


def _removed(count: str) -> Column:
    """A removed-row count of the report: 0 for a blocked request or when nothing matched."""
    return F.when(F.col("outcome") == "blocked", F.lit(0)).otherwise(
        F.coalesce(F.col(count), F.lit(0))).cast("bigint").alias(count)


def delete_users(tables, feed: DataFrame, references: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remove people with their progress and quiz attempts (and so their certificates).

    Each request is judged alone against the snapshot: a person named by an
    event, a module's or campaign's creator or an assignment's assigner is
    'blocked' and nothing is removed. With ``references``, the index of
    :func:`user_references`, the event log is not read; the index stays valid,
    as the people removed are not in it.
    """
    users, progress, results = tables["users"], tables["user_module_progress"], tables["quiz_results"]
    asked = feed.select("user_id").distinct().join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    named = user_references(tables, asked) if references is None else references
    blockers = named.select("user_id").distinct().withColumn("_blocked", F.lit(True))
    judged = written(asked.join(blockers, "user_id", "left").select(
        "user_id", F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome")), "deletes")
    gone = judged.where(F.col("outcome") == "deleted").select("user_id")
    n_prog = _count_by(progress.join(gone, "user_id", "left_semi"), "user_id", "removed_progress")
    n_res = _count_by(results.join(gone, "user_id", "left_semi"), "user_id", "removed_results")
    report = judged.join(n_prog, "user_id", "left").join(n_res, "user_id", "left").select(
        "user_id", "outcome", *[_removed(c) for c in ("removed_progress", "removed_results")])
    return {"report": report,
            "users": users.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti"),
            "user_module_progress": progress.join(gone, "user_id", "left_anti"),
            "quiz_results": results.join(gone, "user_id", "left_anti")}


def delete_modules(tables, feed: DataFrame, references: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remove modules with their lessons, quiz, questions, attempts, progress and assignments.

    A module whose quiz has any passing attempt (a certificate) is 'blocked'.
    ``references`` as in :func:`delete_users`; its next version is returned too.
    """
    modules, quizzes = tables["training_modules"], tables["quizzes"]
    asked = feed.select("module_id").distinct().join(modules.select(F.col("id").alias("module_id")), "module_id",
                                                     "left_semi")
    quiz_of = quizzes.select(F.col("id").alias("quiz_id"), "module_id")
    asked_quiz = quiz_of.join(asked, "module_id", "left_semi")
    certified = (tables["quiz_results"].where(F.col("passed") == 1).select("quiz_id")
                 .join(asked_quiz, "quiz_id").select("module_id").distinct().withColumn("_blocked", F.lit(True)))
    judged = written(asked.join(certified, "module_id", "left").select(
        "module_id", F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome")), "deletes")
    gone = judged.where(F.col("outcome") == "deleted").select("module_id")
    gone_quiz = quiz_of.join(gone, "module_id", "left_semi")
    n_les = _count_by(tables["lessons"].join(gone, "module_id", "left_semi"), "module_id", "removed_lessons")
    n_res = _count_by(tables["quiz_results"].join(gone_quiz, "quiz_id"), "module_id", "removed_results")
    n_prog = _count_by(tables["user_module_progress"].join(gone, "module_id", "left_semi"), "module_id",
                       "removed_progress")
    n_asg = _count_by(tables["org_module_assignments"].join(gone, "module_id", "left_semi"), "module_id",
                      "removed_assignments")
    report = judged
    for part in (n_les, n_res, n_prog, n_asg):
        report = report.join(part, "module_id", "left")
    report = report.select("module_id", "outcome", *[_removed(c) for c in (
        "removed_lessons", "removed_results", "removed_progress", "removed_assignments")])
    index = {} if references is None else {"user_references": references_after(references, removed=[
        module_references(modules.join(gone.withColumnRenamed("module_id", "id"), "id", "left_semi")),
        assignment_references(tables["org_module_assignments"].join(gone, "module_id", "left_semi"))])}
    return {"report": report, **index,
            "training_modules": modules.join(gone.withColumnRenamed("module_id", "id"), "id", "left_anti"),
            "lessons": tables["lessons"].join(gone, "module_id", "left_anti"),
            "quizzes": quizzes.join(gone, "module_id", "left_anti"),
            "quiz_questions": tables["quiz_questions"].join(gone_quiz.select("quiz_id"), "quiz_id", "left_anti"),
            "quiz_results": tables["quiz_results"].join(gone_quiz.select("quiz_id"), "quiz_id", "left_anti"),
            "user_module_progress": tables["user_module_progress"].join(gone, "module_id", "left_anti"),
            "org_module_assignments": tables["org_module_assignments"].join(gone, "module_id", "left_anti")}


def delete_orgs(tables, feed: DataFrame, references: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remove tenants with their people, campaigns and events, assignments and the people's activity.

    Each request is judged alone against the snapshot. It is 'blocked' (nothing
    removed) when a row outside its cascade names one of its people: an event
    of another tenant's campaign, a module's creator, another tenant's campaign
    creator or another tenant's assigner. ``references`` as in
    :func:`delete_users`; its next version is returned too.
    """
    orgs, users, sims = tables["organizations"], tables["users"], tables["simulations"]
    asked = feed.select("org_id").distinct().join(orgs.select(F.col("id").alias("org_id")), "org_id", "left_semi")
    people = users.where(F.col("org_id").isNotNull()).select(F.col("id").alias("user_id"), "org_id")
    members = people.join(asked, "org_id", "left_semi")
    refs = (user_references(tables, members) if references is None else references).join(members, "user_id")
    outside = refs.where(~F.col("owner_org").eqNullSafe(F.col("org_id")))
    blocked = outside.select("org_id").distinct().withColumn("_blocked", F.lit(True))
    judged = written(asked.join(blocked, "org_id", "left").select(
        "org_id", F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome")), "deletes")
    gone = judged.where(F.col("outcome") == "deleted").select("org_id")
    gone_users = people.join(gone, "org_id", "left_semi")
    gone_sims = sims.select(F.col("id").alias("sim_id"), "org_id").join(gone, "org_id", "left_semi")
    # Events are counted per campaign first, so a large campaign adds one partial row per task.
    events_per_sim = _count_by(tables["simulation_events"].join(gone_sims.select("sim_id"), "sim_id", "left_semi"),
                               "sim_id", "n")
    n_users = _count_by(gone_users, "org_id", "removed_users")
    n_sims = _count_by(gone_sims, "org_id", "removed_campaigns")
    n_events = (events_per_sim.join(gone_sims, "sim_id").groupBy("org_id")
                .agg(F.sum("n").alias("removed_events")))
    report = judged
    for part in (n_users, n_sims, n_events):
        report = report.join(part, "org_id", "left")
    report = report.select("org_id", "outcome", *[_removed(c) for c in (
        "removed_users", "removed_campaigns", "removed_events")])
    uid = gone_users.select("user_id")
    index = {} if references is None else {"user_references": references.join(
        gone.withColumnRenamed("org_id", "owner_org"), "owner_org", "left_anti")}
    return {"report": report, **index,
            "organizations": orgs.join(gone.withColumnRenamed("org_id", "id"), "id", "left_anti"),
            "users": users.join(uid.withColumnRenamed("user_id", "id"), "id", "left_anti"),
            "simulations": sims.join(gone_sims.select(F.col("sim_id").alias("id")), "id", "left_anti"),
            "simulation_events": tables["simulation_events"].join(gone_sims.select("sim_id"), "sim_id", "left_anti"),
            "org_module_assignments": tables["org_module_assignments"].join(gone, "org_id", "left_anti"),
            "user_module_progress": tables["user_module_progress"].join(uid, "user_id", "left_anti"),
            "quiz_results": tables["quiz_results"].join(uid, "user_id", "left_anti")}


def update_last_active(users: DataFrame, logins: DataFrame) -> dict[str, DataFrame]:
    """Move each person's last_active to their latest sign-in (logins: user_id, ts); others keep theirs."""
    latest = logins.groupBy("user_id").agg(F.max("ts").alias("last_active"))
    stored = users.dropDuplicates(["id"]).select(F.col("id").alias("user_id"),
                                                 F.col("last_active").alias("old_last_active"))
    report = latest.join(stored, "user_id").select("user_id", "old_last_active", "last_active")
    moved = latest.select(F.col("user_id").alias("id"), F.col("last_active").alias("_new"))
    new = users.join(moved, "id", "left").select(
        [F.coalesce("_new", "last_active").alias("last_active") if c == "last_active" else F.col(c)
         for c in users.columns])
    return {"report": report, "users": new}
