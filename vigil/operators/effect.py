"""Whether training works: how people fare in mock phishing before and after completing a course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.timeline import running_sums


def exposures(events: DataFrame) -> DataFrame:
    """``user_id, ts, clicked`` for each campaign that reached a person: when first sent, and whether they clicked."""
    t = F.col("event_type")
    per = events.where("user_id is not null").groupBy("sim_id", "user_id").agg(
        F.min(F.when(t == "sent", F.col("occurred_at"))).alias("ts"), F.max((t == "clicked").cast("int")).alias("clicked"))
    return per.where("ts is not null").select("user_id", "ts", "clicked")


def training_effect(modules: DataFrame, progress: DataFrame, events: DataFrame) -> DataFrame:
    """Per course: people who completed it, and their mock phishing and clicks before, and at or after, that time.

    Completions look up running counts on their person's timeline, so that no row per exposure and course is made.
    Rates are per cent, and NULL where nothing was sent.
    """
    done = progress.where("completed = 1 and completed_at is not null").groupBy("user_id", "module_id").agg(
        F.min("completed_at").alias("ts"))
    seen = exposures(events).join(done.select("user_id").distinct(), "user_id", "left_semi")
    # of equal times, completions come first: an exposure at that very time is one after it
    rows = done.select("user_id", "ts", F.lit(0).alias("seq"), "module_id", F.lit(0).alias("sent"), F.lit(0).alias("clicked"))
    rows = rows.unionByName(seen.select("user_id", "ts", F.lit(1).alias("seq"), F.lit(None).cast("string").alias("module_id"),
                                        F.lit(1).alias("sent"), "clicked"))
    before = running_sums(rows, ["user_id"], ["sent", "clicked"]).where("module_id is not null")
    total = seen.groupBy("user_id").agg(F.count("*").alias("all_sent"), F.sum("clicked").alias("all_clicked"))
    per = before.join(total, "user_id", "left").groupBy("module_id").agg(
        F.count("*").alias("people"), F.sum("sent").alias("sent_before"), F.sum("clicked").alias("clicked_before"),
        F.sum(F.coalesce("all_sent", F.lit(0)) - F.col("sent")).alias("sent_after"),
        F.sum(F.coalesce("all_clicked", F.lit(0)) - F.col("clicked")).alias("clicked_after"))
    counts = ["people", "sent_before", "clicked_before", "sent_after", "clicked_after"]
    out = modules.select(F.col("id").alias("module_id")).join(per, "module_id", "left").na.fill(0, counts)

    def rate(when: str):
        sent = F.col(f"sent_{when}")
        return F.when(sent > 0, F.lit(100.0) * F.col(f"clicked_{when}") / sent).alias(f"rate_{when}")

    return out.select("module_id", "people", "sent_before", "clicked_before", rate("before"), "sent_after", "clicked_after",
                      rate("after"))
