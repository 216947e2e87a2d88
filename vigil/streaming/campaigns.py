"""Campaign streams: funnel counts, the hourly histogram, and tracking-hit ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.population import STAGES
from vigil.operators.requests import TRACK_EVENTS
from vigil.functions.parse import is_json
from vigil.sources.snapshots import is_committed, read_version, write_snapshot
from vigil.streaming.io import changelog_writer, read_changelog, run_to_end

FUNNEL_SCHEMA = "sim_id string, sent bigint, opened bigint, clicked bigint, submitted bigint"
HOURLY_SCHEMA = "sim_id string, event_type string, hour string, count bigint"
TRACK_KEY = ["sim_id", "user_id", "event_type"]


def funnel_counts(events: DataFrame) -> DataFrame:
    """Distinct users per stage and campaign over an event stream (or table).

    Streams refuse distinct aggregates, so events are first reduced to unique
    (campaign, person, type) keys by stateful deduplication; the counts are then
    plain conditional counts, updated per micro-batch.
    """
    keys = events.select("sim_id", "user_id", "event_type").dropDuplicates(TRACK_KEY)
    has_user = F.col("user_id").isNotNull()
    return keys.groupBy("sim_id").agg(
        *[F.count_if(has_user & (F.col("event_type") == s)).alias(s) for s in STAGES])


def run_campaign_funnel(spark: SparkSession, events: DataFrame, work_dir: str) -> DataFrame:
    """Run the funnel stream over what is available, then return the current counts."""
    sink = f"{work_dir}/funnel"
    run_to_end(funnel_counts(events).writeStream.outputMode("update").foreachBatch(changelog_writer(sink)),
               f"{work_dir}/checkpoint-funnel")
    return read_changelog(spark, sink, ["sim_id"], FUNNEL_SCHEMA)


def hourly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("sim_id", "event_type", F.date_format("occurred_at", "HH").alias("hour")).agg(
        F.count(F.lit(1)).alias("count"))


def run_campaign_hourly(spark: SparkSession, events: DataFrame, work_dir: str) -> DataFrame:
    """Run the hourly-histogram stream over what is available, then return the current counts."""
    sink = f"{work_dir}/hourly"
    run_to_end(hourly_counts(events).writeStream.outputMode("update").foreachBatch(changelog_writer(sink)),
               f"{work_dir}/checkpoint-hourly")
    return read_changelog(spark, sink, ["sim_id", "event_type", "hour"], HOURLY_SCHEMA)


def snapshot_keys(spark: SparkSession, sims: DataFrame, events: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    """The snapshot's lookup keys for tracking, written once into the work folder.

    A stream-static join re-runs its static side every micro-batch; reading these
    narrow, already distinct key tables costs far less than re-scanning and
    deduplicating the event log each time. A restarted job reuses them.
    """
    keys = {
        "active": sims.where(F.col("status") == "active").select(F.col("id").alias("sim_id")).distinct(),
        "sent": events.where((F.col("event_type") == "sent") & F.col("user_id").isNotNull()).select(
            "sim_id", "user_id").distinct(),
        "stored": events.where(F.col("user_id").isNotNull()).select(*TRACK_KEY).distinct(),
    }
    root = f"{work_dir}/snapshot-keys"
    if not is_committed(spark, root, 0):
        write_snapshot(spark, keys, root, 0)
    return {name: read_version(spark, root, 0, name) for name in keys}


def new_tracked_events(requests: DataFrame, sims: DataFrame, events: DataFrame,
                       keys: dict[str, DataFrame] | None = None) -> DataFrame:
    """Tracking hits that add an event: valid body and type, active campaign, a stored 'sent'
    for the person, key not stored yet; each key once across all micro-batches.

    Campaign state and stored events are the given snapshot (stream-static joins),
    or its precomputed ``keys`` (active, sent, stored) when given. Every key is
    remembered, so a repeat adds nothing however late it comes.
    """
    hits = requests.where((F.col("kind") == "track") & F.col("event_type").isin(*TRACK_EVENTS)
                          & (F.col("payload").isNull() | is_json(F.col("payload"))))
    if keys is None:
        keys = {
            "active": sims.where(F.col("status") == "active").select(F.col("id").alias("sim_id")),
            "sent": events.where((F.col("event_type") == "sent") & F.col("user_id").isNotNull()).select(
                "sim_id", "user_id").distinct(),
            "stored": events.where(F.col("user_id").isNotNull()).select(*TRACK_KEY).distinct(),
        }
    active, sent, stored = keys["active"], keys["sent"], keys["stored"]
    fresh = (hits.join(active, "sim_id", "left_semi").join(sent, ["sim_id", "user_id"], "left_semi")
             .join(stored, TRACK_KEY, "left_anti"))
    out = fresh.select("sim_id", "user_id", "event_type", F.col("ts").alias("occurred_at"),
                       F.col("payload").alias("metadata"))
    return out.dropDuplicates(TRACK_KEY)


def run_track_events(spark: SparkSession, requests: DataFrame, sims: DataFrame, events: DataFrame,
                     work_dir: str) -> DataFrame:
    """Append new tracked events to an event sink (exactly once per key), then read the sink."""
    sink = f"{work_dir}/tracked"
    keys = snapshot_keys(spark, sims, events, work_dir)
    tracked = new_tracked_events(requests, sims, events, keys)
    writer = tracked.writeStream.format("parquet").option("path", sink)
    run_to_end(writer, f"{work_dir}/checkpoint-tracked")
    return spark.read.schema("sim_id string, user_id string, event_type string, occurred_at timestamp, "
                             "metadata string").parquet(sink)
