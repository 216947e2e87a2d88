"""How well each quiz question works: how hard it is, whom it tells apart, and which wrong option draws people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.parse import answer_map, lenient_int
from vigil.operators.grading import answer_keys


def question_analysis(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question: attempts, right answers, discrimination, and the most frequent wrong choice.

    ``attempts`` hold their ``answers`` as JSON text. Those that answer no current question of their quiz are ignored;
    a question left out is answered wrongly. ``discrimination`` is the correlation of this answer with the number of
    right answers to the quiz's other questions, and NULL where either never varies.
    """
    read = attempts.select("quiz_id", answer_map(F.col("answers")).alias("answers")).where("answers is not null")
    marked = read.join(answer_keys(questions), "quiz_id").where(
        F.exists("key", lambda q: F.map_contains_key("answers", q["id"]))).select(F.transform("key", lambda q: F.struct(
            q["id"].alias("id"), lenient_int(F.try_element_at(F.col("answers"), q["id"])).try_cast("int").alias("given"),
            q["answer_index"].alias("answer"))).alias("marks"))
    total = F.size(F.filter("marks", lambda m: m["given"] == m["answer"]))
    rows = marked.select(total.alias("total"), F.explode("marks").alias("m")).select(
        F.col("m.id").alias("id"), F.col("m.given").alias("given"), "total",
        F.coalesce(F.col("m.given") == F.col("m.answer"), F.lit(False)).cast("int").alias("right"))
    rest = (F.col("total") - F.col("right")).cast("long")

    # first per choice, then per question: the sums of a correlation add up
    choices = rows.groupBy("id", "given", "right").agg(
        F.count("*").alias("n"), F.sum(rest).alias("y"), F.sum(rest * rest).alias("yy"))
    wrong = F.when((F.col("right") == 0) & F.col("given").isNotNull(),
                   F.struct("n", (-F.col("given").cast("long")).alias("low"), "given"))
    per = choices.groupBy("id").agg(
        *[F.sum(c).cast("decimal(19,0)").alias(name) for name, c in {
            "n": F.col("n"), "x": F.col("n") * F.col("right"), "y": F.col("y"), "yy": F.col("yy"),
            "xy": F.col("y") * F.col("right")}.items()], F.max(wrong).alias("wrong"))
    n, x, y, yy, xy = (F.col(c) for c in ("n", "x", "y", "yy", "xy"))
    spread = (n * x - x * x).cast("double") * (n * yy - y * y).cast("double")
    discrimination = F.when(spread > 0, (n * xy - x * y).cast("double") / F.sqrt(spread))
    return questions.select("id", "quiz_id").join(per, "id", "left").select(
        F.col("id").alias("question_id"), "quiz_id", F.coalesce(n.cast("long"), F.lit(0)).alias("attempts"),
        F.coalesce(x.cast("long"), F.lit(0)).alias("correct"), discrimination.alias("discrimination"),
        F.col("wrong.given").alias("wrong_choice"), F.coalesce("wrong.n", F.lit(0)).alias("wrong_count"))
