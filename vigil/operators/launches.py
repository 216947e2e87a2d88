"""How people respond to each launch of a mock phishing campaign that is sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds; also the longest pause within a launch
LAUNCH = ["sim_id", "launch"]


def _launch_hours(sent: DataFrame) -> DataFrame:
    """``sim_id, hour, launch, start``: the launch that a campaign's messages of each hour belong to.

    Two messages of one clock hour are never more than an hour apart, so a launch can only end between hours, and a row
    for each hour is enough to find where.
    """
    order = Window.partitionBy("sim_id").orderBy("hour")
    hours = sent.groupBy("sim_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > HOUR, F.lit(True))
    numbered = hours.withColumn("starts", starts.cast("int")).withColumn("launch", F.sum("starts").over(order).cast("int"))
    return numbered.select("sim_id", "hour", "launch", "first")


def _median_delay(delays: DataFrame) -> DataFrame:
    """``sim_id, launch, median_minutes`` of ``delay`` (microseconds), exactly.

    Delays are counted by whole seconds first. Only those in the seconds that hold the middle are then put in order.
    """
    delays = delays.withColumn("second", F.floor(F.col("delay") / 1_000_000))
    order = Window.partitionBy(*LAUNCH).orderBy("second")
    counts = delays.groupBy(*LAUNCH, "second").agg(F.count("*").alias("n")).select(
        *LAUNCH, "second", "n", F.sum("n").over(order).alias("upto"), F.sum("n").over(Window.partitionBy(*LAUNCH)).alias("all"))
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    middle = counts.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high))
    rank = F.row_number().over(Window.partitionBy(*LAUNCH, "second").orderBy("delay")) + F.col("upto") - F.col("n")
    ranked = delays.join(middle, [*LAUNCH, "second"]).withColumn("rank", rank)
    return ranked.where((F.col("rank") == low) | (F.col("rank") == high)).groupBy(*LAUNCH).agg(
        (F.avg("delay") / 60_000_000).alias("median_minutes"))


def launch_response(events: DataFrame) -> DataFrame:
    """Per campaign and launch: people reached, opening, clicking and submitting, and how long clickers took.

    A launch is a run of 'sent' events with pauses of at most an hour. Other events belong to the launch that last
    reached their person, and are ignored before any did. ``clicked_before`` counts clickers who had also clicked in an
    earlier launch of the campaign.
    """
    rows = events.where("user_id is not null and occurred_at is not null and sim_id is not null").where(
        F.col("event_type").isin("sent", "opened", "clicked", "submitted")).select(
        "sim_id", "user_id", "event_type", F.unix_micros("occurred_at").alias("at"))
    sent = rows.where("event_type = 'sent'").withColumn("hour", F.floor(F.col("at") / HOUR))
    hours = _launch_hours(sent)
    reached = sent.join(hours.select("sim_id", "hour", "launch"), ["sim_id", "hour"]).groupBy(
        "sim_id", "user_id", "launch").agg(F.min("at").alias("at"))
    # as many entries as launches that reached the person
    reached = reached.groupBy("sim_id", "user_id").agg(F.collect_list(F.struct("at", "launch")).alias("reached"))

    latest = F.array_max(F.filter("reached", lambda r: r["at"] <= F.col("at")))
    placed = rows.join(reached, ["sim_id", "user_id"]).withColumn("latest", latest).where("latest is not null")
    kind = F.col("event_type")
    people = placed.groupBy("sim_id", "user_id", F.col("latest.launch").alias("launch")).agg(
        F.min("latest.at").alias("sent_at"), F.min(F.when(kind == "clicked", F.col("at"))).alias("clicked_at"),
        *[F.max((kind == k).cast("int")).alias(k) for k in ("opened", "clicked", "submitted")])
    first = F.min(F.when(F.col("clicked") == 1, F.col("launch"))).over(Window.partitionBy("sim_id", "user_id"))
    people = people.withColumn("again", (F.col("clicked") == 1) & (first < F.col("launch")))

    counts = people.groupBy(*LAUNCH).agg(F.count("*").alias("sent"), *[F.sum(k).alias(k) for k in (
        "opened", "clicked", "submitted")], F.count_if("again").alias("clicked_before"))
    delays = people.where("clicked = 1").select(*LAUNCH, (F.col("clicked_at") - F.col("sent_at")).alias("delay"))
    started = hours.groupBy(*LAUNCH).agg(F.timestamp_micros(F.min("first")).alias("started_at"))
    return started.join(counts, LAUNCH).join(_median_delay(delays), LAUNCH, "left").select(
        *LAUNCH, "started_at", "sent", "opened", "clicked", "submitted", "clicked_before", "median_minutes")
