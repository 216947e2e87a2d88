"""A change feed of score overwrites and penalties built from a request log, for the stream tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def risk_changes_for_tests(requests: DataFrame) -> DataFrame:
    reqs = requests.dropDuplicates(["seq"])
    penalty = reqs.where((F.col("kind") == "track") & F.col("event_type").isin("clicked", "submitted")).select(
        "seq", "ts", "user_id", F.lit("penalty").alias("kind"),
        F.when(F.col("event_type") == "clicked", 8).otherwise(15).alias("amount"))
    sets = reqs.where((F.col("kind") == "progress") & F.col("progress").between(0, 100)).select(
        "seq", "ts", F.col("actor_id").alias("user_id"), F.lit("set").alias("kind"), F.col("progress").alias("amount"))
    return penalty.unionByName(sets).where(F.col("user_id").isNotNull())
