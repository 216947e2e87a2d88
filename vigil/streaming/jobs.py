"""Stream jobs over a table folder: each consumes its log as a stream to the end and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import new_work_dir, prepare
from vigil.sources import TableSet
from vigil.streaming.campaigns import run_campaign_funnel, run_campaign_hourly, run_track_events
from vigil.streaming.io import stream_table
from vigil.streaming.learning import run_learning_activity


def stream_campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel counts per campaign, kept current from the event log read as a stream."""
    prepare(spark)
    events = stream_table(spark, folder, "simulation_events")
    return run_campaign_funnel(spark, events, new_work_dir(spark, "stream_campaign_funnel"))


def stream_campaign_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day event histogram per campaign, kept current from the event log read as a stream."""
    prepare(spark)
    events = stream_table(spark, folder, "simulation_events")
    return run_campaign_hourly(spark, events, new_work_dir(spark, "stream_campaign_hourly"))


def stream_track_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events added by tracking hits of the request log read as a stream."""
    t = TableSet(spark, folder)
    requests = stream_table(spark, folder, "api_requests")
    return run_track_events(spark, requests, t.simulations, t.simulation_events,
                            new_work_dir(spark, "stream_track_events"))


def stream_learning_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Graded submissions of the learning-activity job run over the request log as a stream."""
    prepare(spark)
    requests = stream_table(spark, folder, "api_requests")
    return run_learning_activity(spark, requests, folder, new_work_dir(spark, "stream_learning_activity"))
