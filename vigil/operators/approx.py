"""Approximate distinct counts for dashboards, with mergeable HyperLogLog sketches.

Each campaign gets one sketch per stage; the map side builds partial sketches
and only sketches cross the shuffle, so a campaign holding a large share of all
events costs one small sketch per task. Tenant figures merge campaign sketches
(a union of sketches counts a person once across campaigns) without returning
to the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: relative standard error ~ 1.04 / sqrt(2**LG_K) = 0.4%.
LG_K = 16


def _stage_user(stage: str) -> F.Column:
    return F.when(F.col("event_type") == stage, F.col("user_id"))


def campaign_sketches(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """sim_id, sent_sketch, clicked_sketch (binary HLL sketches of distinct non-NULL users)."""
    return events.groupBy("sim_id").agg(
        F.hll_sketch_agg(_stage_user("sent"), lg_k).alias("sent_sketch"),
        F.hll_sketch_agg(_stage_user("clicked"), lg_k).alias("clicked_sketch"))


def approx_campaign_reach(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per campaign with events: estimated distinct recipients and clickers."""
    s = campaign_sketches(events, lg_k)
    return s.select("sim_id", F.hll_sketch_estimate("sent_sketch").cast("double").alias("sent_approx"),
                    F.hll_sketch_estimate("clicked_sketch").cast("double").alias("clicked_approx"))


def approx_click_rate_by_org(sims: DataFrame, events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per tenant with recipients: estimated distinct recipients and 100 x clickers / recipients."""
    s = campaign_sketches(events, lg_k).join(sims.select(F.col("id").alias("sim_id"), "org_id"), "sim_id")
    merged = s.groupBy("org_id").agg(F.hll_union_agg("sent_sketch", True).alias("sent"),
                                     F.hll_union_agg("clicked_sketch", True).alias("clicked"))
    out = merged.select("org_id", F.hll_sketch_estimate("sent").cast("double").alias("recipients_approx"),
                        F.hll_sketch_estimate("clicked").cast("double").alias("clickers"))
    return out.where(F.col("recipients_approx") > 0).select(
        "org_id", "recipients_approx",
        (F.lit(100.0) * F.col("clickers") / F.col("recipients_approx")).alias("click_rate_approx"))
