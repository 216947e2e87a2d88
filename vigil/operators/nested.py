"""Nested results: a module page with its lessons, a quiz sheet with its questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.lists import DEFAULT_FANOUT, bucket_of, fanout_for, of_module, replicate, with_progress


def lesson_arrays(lessons: DataFrame) -> DataFrame:
    """module_id, lessons = array<struct<id, title, order_index, duration>> sorted by order_index, then id."""
    sorted_ = F.array_sort(F.collect_list(F.struct("order_index", "id", "title", "duration")))
    return lessons.groupBy("module_id").agg(sorted_.alias("l")).select(
        "module_id",
        F.transform("l", lambda x: F.struct(x["id"].alias("id"), x["title"].alias("title"),
                                            x["order_index"].alias("order_index"),
                                            x["duration"].alias("duration"))).alias("lessons"))


def module_detail(users: DataFrame, modules: DataFrame, lessons: DataFrame, quizzes: DataFrame,
                  progress: DataFrame, fanout: int | None = DEFAULT_FANOUT) -> DataFrame:
    """Per viewer and module: module fields, the viewer's progress, ordered lessons and the quiz header."""
    fanout = fanout_for(users, fanout)
    empty = F.array().cast("array<struct<id:string,title:string,order_index:int,duration:string>>")
    quiz = quizzes.select("module_id", F.col("id").alias("quiz_id"), F.col("title").alias("quiz_title"),
                          "pass_score")
    pages = (modules.select(F.col("id").alias("module_id"), "title", "status")
             .join(lesson_arrays(lessons), "module_id", "left").join(quiz, "module_id", "left")
             .withColumn("lessons", F.coalesce("lessons", empty)))
    viewers = users.select(F.col("id").alias("viewer_id"), bucket_of(F.col("id"), fanout).alias("bucket"))
    viewers = with_progress(viewers, progress, "progress", "started_at", "completed_at")
    out = viewers.join(replicate(pages, fanout), "bucket").withColumn("own", of_module())
    return out.select("viewer_id", "module_id", "title", "status",
                      F.coalesce("own.progress", F.lit(0)).cast("int").alias("progress"), "own.started_at",
                      "own.completed_at", "lessons", "quiz_id", "quiz_title", "pass_score")


def quiz_sheet(quizzes: DataFrame, questions: DataFrame) -> DataFrame:
    """Per quiz: header and questions (id, question, decoded options) by order_index then id; no answer key."""
    empty = F.array().cast("array<struct<id:string,question:string,options:array<string>>>")
    per_quiz = questions.groupBy("quiz_id").agg(
        F.array_sort(F.collect_list(F.struct("order_index", "id", "question", "options"))).alias("q"))
    per_quiz = per_quiz.select("quiz_id", F.transform("q", lambda x: F.struct(
        x["id"].alias("id"), x["question"].alias("question"), x["options"].alias("options"))).alias("questions"))
    out = quizzes.select(F.col("id").alias("quiz_id"), "module_id", "title", "pass_score").join(
        per_quiz, "quiz_id", "left")
    return out.select("quiz_id", "module_id", "title", "pass_score",
                      F.coalesce("questions", empty).alias("questions"))
