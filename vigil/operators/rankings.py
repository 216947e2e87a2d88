"""Per-group top-k and latest-row selections.

Ranking windows always have a partition key. ``row_number() <= k`` lets Spark
apply a per-group limit before the shuffle (WindowGroupLimit), so a tenant with a
large share of all people ships at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.numeric import whole
from vigil.operators.population import employees, members


def top_risk_employees(users: DataFrame, k: int = 5) -> DataFrame:
    """Per tenant, the k employees with the lowest scores (NULL first, ties by id)."""
    w = Window.partitionBy("org_id").orderBy(F.col("risk_score").asc_nulls_first(), F.col("id"))
    ranked = employees(users).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("org_id", F.col("rank").cast("int"), "id", "name", "email", "department", "risk_score",
                         "avatar", "last_active")


def risk_trend(users: DataFrame, months: int = 6, ordered: bool = True) -> DataFrame:
    """Per tenant: mean current member score by sign-up month, latest ``months`` months with sign-ups."""
    cohorts = (members(users).groupBy("org_id", F.date_format("created_at", "yyyy-MM").alias("month"))
               .agg(F.avg("risk_score").alias("mean")))
    w = Window.partitionBy("org_id").orderBy(F.col("month").desc_nulls_last())
    latest = cohorts.withColumn("n", F.row_number().over(w)).where(F.col("n") <= months)
    out = latest.select("org_id", "month", whole(F.col("mean")).alias("avg_score"))
    return out.orderBy("org_id", "month") if ordered else out


def recent_campaign_events(events: DataFrame, sims: DataFrame, k: int = 10) -> DataFrame:
    """Per person, their k latest campaign events (ties by event id) with campaign name and type."""
    known = (events.where(F.col("user_id").isNotNull())
             .join(sims.select(F.col("id").alias("sim_id"), "name", "type"), "sim_id"))
    w = Window.partitionBy("user_id").orderBy(F.col("occurred_at").desc_nulls_last(), F.col("id"))
    ranked = known.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int"), F.col("id").alias("event_id"), "name", "type",
                         "event_type", "occurred_at")


def latest_quiz_result(results: DataFrame) -> DataFrame:
    """Per person and quiz, the latest attempt (greatest submitted_at, NULL earliest; ties by greatest id)."""
    last = results.groupBy("user_id", "quiz_id").agg(F.max(F.struct("submitted_at", "id", "score", "passed"))
                                                     .alias("r"))
    return last.select("user_id", "quiz_id", F.col("r.id").alias("result_id"), F.col("r.score").alias("score"),
                       F.col("r.passed").alias("passed"), F.col("r.submitted_at").alias("submitted_at"))
