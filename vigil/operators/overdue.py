"""Courses that employees should have completed by now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.population import employees


def due_day(c: F.Column) -> F.Column:
    """The day that a text names exactly as YYYY-MM-DD; NULL for any other text and for impossible days."""
    return F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def overdue_training(assignments: DataFrame, modules: DataFrame, users: DataFrame, progress: DataFrame,
                     today: str) -> DataFrame:
    """Each employee and course of their tenant that was due before ``today`` and is not completed, with the progress made.

    A course assigned several times is due on the earliest day. Only ``completed`` tells whether a course is done.
    """
    day = F.to_date(F.lit(today))
    due = (assignments.groupBy("org_id", "module_id").agg(F.min(due_day(F.col("due_date"))).alias("due_date"))
           .where(F.col("due_date") < day).join(modules.select(F.col("id").alias("module_id")), "module_id", "left_semi"))
    made = progress.groupBy("user_id", "module_id").agg(
        F.max("progress").alias("progress"), F.max((F.col("completed") == 1).cast("int")).alias("done"))
    people = employees(users).select(F.col("id").alias("user_id"), "org_id")
    return (people.join(due, "org_id").join(made, ["user_id", "module_id"], "left").where("coalesce(done, 0) = 0")
            .select("org_id", "user_id", "module_id", "due_date", F.datediff(day, "due_date").alias("days_overdue"),
                    F.coalesce("progress", F.lit(0)).alias("progress")))
