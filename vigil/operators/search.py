"""Many people searches at once, narrowed by an index of three-letter pieces.

A search text can only occur in a name or email that contains all of its pieces. Each search therefore looks up the
people in its reach who have its rarest piece, and compares only those. Searches without a piece, because their text is
short, full of wildcards or missing, are compared with everybody in their reach.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.text import ascii_lower, blank_to_null, contains_like
from vigil.operators.lists import bucket_of, fanout_for, replicate
from vigil.operators.population import is_member
from vigil.operators.requests import of_kind

PIECE = 3


def pieces(text: Column) -> Column:
    """Distinct three-letter pieces of a text, A-Z in lower case; none for shorter and NULL texts."""
    last = F.length(text) - PIECE + 1
    at = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(at, lambda i: ascii_lower(F.substring(text, i, F.lit(PIECE)))))


def _searches(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Searches with the searcher's reach: ``everyone``, or the people of tenant ``reach``."""
    by = users.select(F.col("id").alias("actor_id"), F.col("org_id").alias("reach"), F.col("role").alias("_by"))
    asked = of_kind(requests, "people_search").select("seq", "actor_id", "risk", *[
        blank_to_null(F.col(c)).alias(f"want_{c}") for c in ("department", "role", "search")])
    found = asked.join(by, "actor_id").withColumn("everyone", F.col("_by") == "super_admin")
    return found.where("everyone or _by in ('org_admin', 'analyst') and reach is not null").drop("actor_id", "_by")


def _matches() -> Column:
    """Whether a person meets all that a search asks for."""
    def given(c: str, test: Column) -> Column:
        return F.col(f"want_{c}").isNull() | test

    text, score = F.col("want_search"), F.col("risk_score")
    band = F.when(F.col("risk") == "critical", score < 40).when(F.col("risk") == "high", score.between(40, 59)).otherwise(True)
    return ((F.col("everyone") | (F.col("org_id") == F.col("reach"))) & band
            & given("department", F.col("department") == F.col("want_department"))
            & given("role", F.col("role") == F.col("want_role"))
            & given("search", contains_like(F.col("name"), text) | contains_like(F.col("email"), text)))


def directory_search(users: DataFrame, requests: DataFrame) -> DataFrame:
    """``seq, rank, user_id``: whom each logged people search finds, lowest risk score first.

    Platform admins search everybody, tenants' admins and analysts their own people; platform admins are never found.
    Filters not given, or empty, let everyone pass, and so do unknown risk bands. In the text, ``%`` stands for any
    text and ``_`` for any one character.
    """
    people = users.where(is_member()).select(F.col("id").alias("user_id"), "org_id", "name", "email", "role", "department",
                                             "risk_score")
    searches = _searches(users, requests)
    literal = F.split(F.coalesce("want_search", F.lit("")), "[%_]")
    searches = searches.withColumn("pieces", F.array_distinct(F.flatten(F.transform(literal, pieces))))

    # People are compared where the index has them: only those found are moved, to be ranked.
    index = people.withColumn("piece", F.explode(F.array_union(pieces(F.col("name")), pieces(F.col("email")))))
    uses = index.groupBy("piece").agg(F.count("*").alias("n"))
    rarest = searches.select("seq", F.explode("pieces").alias("piece")).join(uses, "piece", "left").groupBy("seq").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))["piece"].alias("piece"))
    index = index.join(F.broadcast(rarest.select("piece").distinct()), "piece", "left_semi")
    narrow = searches.join(rarest, "seq")
    narrow_own = narrow.where("not everyone").join(index.withColumn("reach", F.col("org_id")), ["reach", "piece"])
    narrow_all = narrow.where("everyone").join(index, "piece")

    fanout = fanout_for(people)
    spread = people.withColumn("bucket", bucket_of(F.col("user_id"), fanout))
    broad = replicate(searches.where(F.size("pieces") == 0), fanout)
    broad_own = broad.where("not everyone").join(spread.withColumn("reach", F.col("org_id")), ["reach", "bucket"])
    broad_all = broad.where("everyone").join(spread, "bucket")

    columns = ["seq", "user_id", "risk_score"]
    found = reduce(DataFrame.union, [part.where(_matches()).select(columns)
                                     for part in (narrow_own, narrow_all, broad_own, broad_all)])
    order = Window.partitionBy("seq").orderBy(F.col("risk_score").asc_nulls_first(), "user_id")
    return found.select("seq", F.row_number().over(order).alias("rank"), "user_id")
