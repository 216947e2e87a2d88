"""Reports that compare: averages by different weights, and clicks before and after training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.numeric import half_up, whole
from vigil.operators import reports as R
from vigil.operators.effect import training_effect as _effect
from vigil.operators.population import members
from vigil.sources import TableSet


def training_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per course, how often people fell for mock phishing before and after completing it."""
    t = TableSet(spark, folder)
    return _effect(t.training_modules, t.user_module_progress, t.simulation_events)


def average_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's activity-weighted average score beside the plain mean of the same people."""
    t = TableSet(spark, folder)
    orgs, progress = t.organizations, t.user_module_progress
    people = members(t.users).join(orgs.select(F.col("id").alias("org_id")), "org_id", "left_semi")
    mean = people.groupBy("org_id").agg(whole(F.avg("risk_score")).cast("double").alias("plain"))
    weighted = {
        "org_leaderboard": R.org_leaderboard(orgs, t.users, progress, ordered=False).select(
            F.col("id").alias("org_id"), "score"),
        "org_overview": R.org_overview(orgs, t.users, progress, t.quiz_results, t.quizzes).select("org_id", "avg_score"),
        "org_detail_stats": R.org_detail_stats(orgs, t.users, progress, t.org_module_assignments).select(
            F.col("id").alias("org_id"), "avg_risk_score"),
    }
    parts = [df.toDF("org_id", "weighted").join(mean, "org_id", "left").select(
        F.lit(name).alias("report"), "org_id", F.col("weighted").cast("double"), "plain") for name, df in weighted.items()]
    platform = R.platform_overview(orgs, t.users, progress, t.quiz_results, t.quizzes).select(
        F.col("platform_avg_score").cast("double").alias("weighted"), F.lit(None).cast("double").alias("plain"))
    overall = people.agg(F.lit(None).cast("double").alias("weighted"), half_up(F.avg("risk_score"), 1).alias("plain"))
    parts.append(platform.unionByName(overall).agg(F.max("weighted").alias("weighted"), F.max("plain").alias("plain")).select(
        F.lit("platform_overview").alias("report"), F.lit(None).cast("string").alias("org_id"), "weighted", "plain"))
    return reduce(DataFrame.unionByName, parts)
