"""Who counts, and per-person pre-aggregates shared by the reports.

Several reports weight or count per person. Each fact table is reduced to one
row per person (or per person and module) before it is joined, so no join
multiplies rows and every later aggregate runs over a small, evenly keyed frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_member() -> Column:
    """Members are users whose role is not exactly 'super_admin' (a NULL role is a member)."""
    return ~F.col("role").eqNullSafe("super_admin")


def is_employee() -> Column:
    """Role exactly 'employee'; as a filter a NULL role is simply not an employee (and it pushes down)."""
    return F.col("role") == "employee"


def members(users: DataFrame, with_org: bool = True) -> DataFrame:
    out = users.where(is_member())
    return out.where(F.col("org_id").isNotNull()) if with_org else out


def employees(users: DataFrame) -> DataFrame:
    return users.where(is_employee() & F.col("org_id").isNotNull())


def progress_per_user(progress: DataFrame) -> DataFrame:
    """user_id, progress_rows (any state), completions (rows with completed = 1)."""
    return progress.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("progress_rows"),
        F.count_if(F.col("completed") == 1).alias("completions"),
    )


def quiz_modules(quizzes: DataFrame) -> DataFrame:
    """quiz_id -> module_id."""
    return quizzes.select(F.col("id").alias("quiz_id"), "module_id")


def certificates(results: DataFrame, quizzes: DataFrame) -> DataFrame:
    """A certificate per person and module: the earliest passing attempt at the module's quiz.

    Earliest is by submitted_at (NULL first), then result id. Later passes and
    failures never change it. Columns: user_id, module_id, quiz_result_id,
    score, issued_at.
    """
    passing = results.where(F.col("passed") == 1).join(quiz_modules(quizzes), "quiz_id")
    first = passing.groupBy("user_id", "module_id").agg(
        F.min(F.struct("submitted_at", "id", "score")).alias("c"))
    return first.select(
        "user_id", "module_id",
        F.col("c.id").alias("quiz_result_id"),
        F.col("c.score").alias("score"),
        F.col("c.submitted_at").alias("issued_at"),
    )


def certificates_per_user(results: DataFrame, quizzes: DataFrame) -> DataFrame:
    """user_id, certs = modules with a passing attempt."""
    passing = results.where(F.col("passed") == 1).join(quiz_modules(quizzes), "quiz_id")
    return passing.select("user_id", "module_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("certs"))


def attempts_per_user(results: DataFrame) -> DataFrame:
    """user_id, attempts, avg_attempt (unrounded mean score of every attempt)."""
    return results.groupBy("user_id").agg(F.count(F.lit(1)).alias("attempts"), F.avg("score").alias("avg_attempt"))


def clicks_per_user(events: DataFrame) -> DataFrame:
    """user_id, clicks = stored 'clicked' event rows, repeats included."""
    return (events.where((F.col("event_type") == "clicked") & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks")))


def completed_modules_per_user(progress: DataFrame) -> DataFrame:
    """user_id, completed_distinct = distinct modules with a completed progress row."""
    return (progress.where(F.col("completed") == 1).select("user_id", "module_id").distinct()
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("completed_distinct")))


def assigned_per_org(assignments: DataFrame) -> DataFrame:
    """org_id, assigned = distinct modules assigned to the org."""
    return (assignments.select("org_id", "module_id").distinct()
            .groupBy("org_id").agg(F.count(F.lit(1)).alias("assigned")))


def assignment_rows_per_org(assignments: DataFrame) -> DataFrame:
    """org_id, assignment_rows = assignment rows of the org (repeats included)."""
    return assignments.groupBy("org_id").agg(F.count(F.lit(1)).alias("assignment_rows"))


def stage_flags(events: DataFrame) -> DataFrame:
    """One row per campaign and non-NULL user: 0/1 flags for each funnel stage.

    This is the grain at which distinct-user counts become plain sums, so the
    per-campaign counts aggregate map-side even for a campaign holding a large
    share of all events.
    """
    t = F.col("event_type")
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("sim_id", "user_id")
            .agg(*[F.max(F.when(t == s, 1).otherwise(0)).alias(s) for s in STAGES]))


STAGES = ("sent", "opened", "clicked", "submitted")
