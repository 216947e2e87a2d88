"""Risk scores as they stood at the end of past months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.population import members
from vigil.operators.risk import recalculated_score

COUNTS = ["completed_distinct", "attempts", "score_sum", "clicks"]


def _month(c: str, first: str) -> Column:
    """Months from ``first`` (YYYY-MM) to a time; 0 for earlier and missing ones."""
    year, month = (int(p) for p in first.split("-"))
    passed = (F.year(c) - year) * 12 + F.month(c) - month
    return F.greatest(F.lit(0), F.coalesce(passed, F.lit(0)))


def _upto(steps: str, name: str) -> Column:
    """Sum of a field of the monthly ``steps`` up to the row's month."""
    until = F.filter(steps, lambda s: s["month"] <= F.col("m"))
    return F.aggregate(until, F.lit(0).cast("long"), lambda total, s: total + s[name])


def risk_history(users: DataFrame, progress: DataFrame, assignments: DataFrame, results: DataFrame, events: DataFrame,
                 first: str, months: int) -> DataFrame:
    """Per tenant and month: members by its end, their mean recalculated score then, and how many scored below 40.

    Covers ``months`` calendar months from ``first``. What has no readable time counts from the start. Each person's
    facts are added up by month once, so that a month costs no reading of the logs.
    """
    def steps(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.where(F.col("month") < months).groupBy("user_id", "month").agg(
            *[F.sum(values.get(c, F.lit(0))).cast("long").alias(c) for c in COUNTS])

    done = progress.where("completed = 1").groupBy("user_id", "module_id").agg(
        F.min(_month("completed_at", first)).alias("month"))
    parts = [steps(done, completed_distinct=F.lit(1)),
             steps(results.withColumn("month", _month("submitted_at", first)),
                   attempts=F.col("score").isNotNull().cast("int"), score_sum=F.coalesce("score", F.lit(0))),
             steps(events.where("event_type = 'clicked'").withColumn("month", _month("occurred_at", first)),
                   clicks=F.lit(1))]
    facts = reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(
        F.collect_list(F.struct("month", *COUNTS)).alias("steps"))
    assigned = assignments.groupBy("org_id", "module_id").agg(F.min(_month("assigned_at", first)).alias("month"))
    assigned = assigned.groupBy("org_id", "month").agg(F.count("*").alias("assigned")).groupBy("org_id").agg(
        F.collect_list(F.struct("month", "assigned")).alias("org_steps"))

    people = members(users).select(F.col("id").alias("user_id"), "org_id", _month("created_at", first).alias("joined"))
    people = people.where(F.col("joined") < months).join(facts, "user_id", "left").join(assigned, "org_id", "left")
    each = people.select("org_id", "steps", "org_steps", F.explode(F.sequence("joined", F.lit(months - 1))).alias("m"))
    state = each.select("org_id", "m", *[_upto("steps", c).alias(c) for c in COUNTS],
                        _upto("org_steps", "assigned").alias("assigned"))
    state = state.withColumn("avg_attempt", F.when(F.col("attempts") > 0, F.col("score_sum") / F.col("attempts")))
    month = F.date_format(F.add_months(F.to_date(F.lit(f"{first}-01")), F.col("m")), "yyyy-MM")
    return state.select("org_id", "m", recalculated_score().alias("score")).groupBy("org_id", "m").agg(
        F.count("*").alias("members"), F.avg("score").alias("avg_score"),
        F.count_if(F.col("score") < 40).alias("critical")).select(
        "org_id", month.alias("month"), "members", "avg_score", "critical")
