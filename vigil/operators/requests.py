"""The raw request log as typed change feeds.

Requests arrive with a log sequence number ``seq``; a request delivered twice
byte for byte keeps its ``seq``, so every feed keeps one row per ``seq``. Feed
rows apply in ``(ts, seq)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.parse import answer_map, is_json, is_json_object

TRACK_EVENTS = ("opened", "clicked", "submitted")
KINDS = ("track", "progress", "quiz", "login")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq (copies of a request share every column)."""
    return requests.dropDuplicates(["seq"])


def of_kind(requests: DataFrame, kind: str) -> DataFrame:
    return distinct_requests(requests.where(F.col("kind") == kind))


def known_actor(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Rows whose actor_id is a known user."""
    return feed.join(users.select(F.col("id").alias("actor_id")), "actor_id", "left_semi")


def quiz_submissions(requests: DataFrame, quizzes: DataFrame) -> DataFrame:
    """Quiz requests whose module has a quiz and whose payload is a JSON object.

    Columns: seq, ts, user_id (the actor), module_id, quiz_id, pass_score,
    payload (text as sent) and answers (decoded ``map<string, variant>``).
    """
    subs = of_kind(requests, "quiz").where(is_json_object(F.col("payload")))
    quiz = quizzes.select("module_id", F.col("id").alias("quiz_id"), "pass_score")
    return subs.join(quiz, "module_id").select(
        "seq", "ts", "actor_id", F.col("actor_id").alias("user_id"), "module_id", "quiz_id", "pass_score",
        "payload", answer_map(F.col("payload")).alias("answers"))


def progress_updates(requests: DataFrame, users: DataFrame, modules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid progress updates (seq, ts, user_id, module_id, progress) and rejected ones with a reason."""
    feed = of_kind(requests, "progress")
    known_user = users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_user"))
    known_module = modules.select(F.col("id").alias("module_id"), F.lit(True).alias("_module"))
    checked = feed.join(known_user, "actor_id", "left").join(known_module, "module_id", "left")
    p = F.col("progress")
    reason = (F.when(p.isNull() | (p < 0) | (p > 100), "bad_progress")
              .when(F.col("_user").isNull(), "unknown_user")
              .when(F.col("_module").isNull(), "unknown_module"))
    checked = checked.withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull()).select(
        "seq", "ts", F.col("actor_id").alias("user_id"), "module_id", "progress")
    rejected = checked.where(F.col("reason").isNotNull()).select("seq", "ts", "actor_id", "module_id", "progress",
                                                                 "reason")
    return ok, rejected


def tracking_hits(requests: DataFrame) -> DataFrame:
    """Tracking requests: seq, ts, sim_id, user_id, event_type (raw), payload, body_ok."""
    return of_kind(requests, "track").select(
        "seq", "ts", "sim_id", "user_id", "event_type", "payload",
        (F.col("payload").isNull() | is_json(F.col("payload"))).alias("body_ok"))
