"""How likely each person is to click in the next mock phishing campaign."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.timeline import running_sums
from vigil.sources.snapshots import written

COUNTS = ["sent", "clicks", "completed", "attempts", "score_sum"]
FEATURES = ["f0", "f1", "f2", "f3"]


def _history(events: DataFrame, progress: DataFrame, results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Campaigns that reached people (user_id, ts, clicked), and all that counts from a time on (user_id, ts, counts)."""
    t = F.col("event_type")
    seen = events.where("user_id is not null").groupBy("sim_id", "user_id").agg(
        F.min(F.when(t == "sent", F.col("occurred_at"))).alias("ts"), F.max((t == "clicked").cast("int")).alias("clicked"),
        F.min(F.when(t == "clicked", F.col("occurred_at"))).alias("click_ts")).where("ts is not null")
    done = progress.where("completed = 1 and completed_at is not null and user_id is not null").groupBy(
        "user_id", "module_id").agg(F.min("completed_at").alias("ts"))
    scored = results.where("submitted_at is not null and score is not null and user_id is not null")

    def steps(rows: DataFrame, ts: str | Column = "ts", **values: Column) -> DataFrame:
        return rows.select("user_id", F.col(ts).alias("ts") if isinstance(ts, str) else ts.alias("ts"),
                           *[values.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])

    one = F.lit(1)
    # a click counts among the campaigns before a time once both the message and the click lie before it
    facts = [steps(seen, sent=one), steps(seen.where("click_ts is not null"), F.greatest("ts", "click_ts"), clicks=one),
             steps(done, completed=one), steps(scored, "submitted_at", attempts=one, score_sum=F.col("score"))]
    return seen.select("user_id", "ts", "clicked"), reduce(DataFrame.unionByName, facts)


def _features() -> list[Column]:
    mean = F.when(F.col("attempts") > 0, F.col("score_sum") / F.col("attempts") / 100).otherwise(0.5)
    return [c.alias(f) for f, c in zip(FEATURES, (F.log1p("sent"), F.log1p("clicks"), F.log1p("completed"), mean))]


def _chance(weights: np.ndarray) -> Column:
    """The chance of a click by an intercept and a weight per feature."""
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, [F.col(f) * float(w) for f, w in zip(FEATURES, weights[1:])],
                                  F.lit(float(weights[0])))))


def fit(rows: DataFrame, tolerance: float = 1e-10, rounds: int = 100) -> np.ndarray:
    """Intercept and weights of a logistic regression of ``clicked`` on the features, over ``n`` equal rows each.

    Minimises the loss plus half the squared weights by Newton steps. Spark adds up the loss, its slope and its
    curvature over all rows; only these 21 numbers leave the cluster.
    """
    x = [F.lit(1.0), *[F.col(f) for f in FEATURES]]
    size, ridge = len(x), np.array([0.0] + [1.0] * len(FEATURES))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def measure(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = reduce(lambda a, b: a + b, [c * float(v) for c, v in zip(x, w)])
        p, n = F.col("p"), F.col("n")
        loss = F.greatest("z", F.lit(0.0)) - F.col("z") * F.col("clicked") + F.log1p(F.exp(-F.abs("z")))
        sums = rows.withColumn("z", z).withColumn("p", 1 / (1 + F.exp(-F.col("z")))).agg(
            F.sum(n * loss), *[F.sum(n * (p - F.col("clicked")) * c) for c in x],
            *[F.sum(n * p * (1 - p) * x[i] * x[j]) for i, j in pairs]).first()
        curve = np.zeros((size, size))
        for (i, j), v in zip(pairs, sums[1 + size:]):
            curve[i, j] = curve[j, i] = v
        return (sums[0] + 0.5 * float(ridge @ (w * w)), np.array(sums[1:1 + size]) + ridge * w, curve + np.diag(ridge))

    weights = np.zeros(size)
    loss, slope, curve = measure(weights)
    for _ in range(rounds):
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < tolerance:
            return weights - step
        tried = measure(weights - step)
        while tried[0] > loss + 1e-9 * abs(loss) and np.abs(step).max() >= tolerance:
            step = step / 2
            tried = measure(weights - step)
        weights, (loss, slope, curve) = weights - step, tried
    raise ArithmeticError(f"no minimum found in {rounds} steps")


def click_forecast(users: DataFrame, events: DataFrame, progress: DataFrame, results: DataFrame, at: str) -> DataFrame:
    """``user_id, probability``: each person's chance to click in a campaign sent at the time ``at``.

    Learned from every campaign that reached a person, with what was known about them just before: campaigns received
    and clicked, courses completed, and mean quiz score. Where all were clicked the chance is 1, where none was it is
    0, and without any campaign it is NULL.
    """
    seen, facts = _history(events, progress, results)
    facts = written(facts, "facts")
    # of equal times the question comes first, so that it sees only what was before
    asked = seen.select("user_id", "ts", F.lit(0).alias("seq"), "clicked", *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    known = facts.select("user_id", "ts", F.lit(1).alias("seq"), F.lit(None).cast("int").alias("clicked"), *COUNTS)
    rows = running_sums(asked.unionByName(known), ["user_id"], COUNTS).where("clicked is not null")
    rows = written(rows.select("clicked", *_features()).groupBy("clicked", *FEATURES).agg(F.count("*").alias("n")), "exposures")

    clicked, total = rows.agg(F.sum(F.col("n") * F.col("clicked")), F.sum("n")).first()
    if not total or clicked in (0, total):
        chance = F.lit(float(clicked > 0) if total else None).cast("double")
        return users.select(F.col("id").alias("user_id"), chance.alias("probability"))
    now = facts.where(F.col("ts") < F.lit(at).cast("timestamp")).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
    people = users.select(F.col("id").alias("user_id")).join(now, "user_id", "left").na.fill(0, COUNTS)
    return people.select("user_id", *_features()).select("user_id", _chance(fit(rows)).alias("probability"))
