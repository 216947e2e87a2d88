"""Reports that tell where training and campaigns need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import forecast, launches, monthly, overdue, questions
from vigil.sources import TableSet

TODAY = "2026-12-01"  # the day after the snapshot
FIRST_MONTH, MONTHS = "2024-01", 35


def launch_response(spark: SparkSession, folder: str) -> DataFrame:
    """Per launch of a campaign, how many people fell for it, how fast, and how many of them again."""
    return launches.launch_response(TableSet(spark, folder).simulation_events)


def overdue_training(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with an assigned course that is past its due date and not completed."""
    t = TableSet(spark, folder)
    return overdue.overdue_training(t.org_module_assignments, t.training_modules, t.users, t.user_module_progress, TODAY)


def question_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per quiz question, how often it is answered rightly, whom it tells apart, and its most tempting wrong option."""
    t = TableSet(spark, folder)
    return questions.question_analysis(t.raw("quiz_results"), t.quiz_questions)


def risk_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and month, the mean score of its members as it stood at the month's end."""
    t = TableSet(spark, folder)
    return monthly.risk_history(t.users, t.user_module_progress, t.org_module_assignments, t.quiz_results,
                                t.simulation_events, FIRST_MONTH, MONTHS)


def click_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's chance to click in the next mock phishing campaign, learned from all earlier ones."""
    t = TableSet(spark, folder)
    return forecast.click_forecast(t.users, t.simulation_events, t.user_module_progress, t.quiz_results, TODAY)
