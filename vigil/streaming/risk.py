"""Keyed-state stream of risk scores: overwrites and penalties applied as they arrive."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigil.streaming.io import changelog_writer, read_changelog, run_to_end

OUTPUT_SCHEMA = "user_id string, risk_score int"
STATE_SCHEMA = "score int"  # one integer per person; NULL_SCORE stands for a NULL score
NULL_SCORE = -1

# Ship the state function with its helpers to the Python workers, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_changes(start: int | None, kinds: np.ndarray, amounts: np.ndarray) -> int | None:
    """Score after ordered changes: a set overwrites, a penalty subtracts and stops at 0, NULL stays NULL.

    Subtracting and flooring at 0 step by step equals subtracting the sum once,
    so only the last overwrite and the penalties after it matter.
    """
    sets = np.flatnonzero(kinds == "set")
    if sets.size:
        last = sets[-1]
        start, tail = int(amounts[last]), slice(last + 1, None)
    else:
        tail = slice(0, None)
    if start is None:
        return None
    spent = int(amounts[tail][kinds[tail] == "penalty"].sum())
    return max(0, start - spent)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    if state.exists:
        held = state.get[0]
        current = None if held == NULL_SCORE else int(held)
    else:
        stored = rows["stored"].iloc[0]
        current = None if pd.isna(stored) else int(stored)
    current = apply_changes(current, rows["kind"].to_numpy(), rows["amount"].to_numpy())
    state.update((NULL_SCORE if current is None else current,))
    yield pd.DataFrame({"user_id": [key[0]], "risk_score": pd.array([current], dtype="Int32")})


def risk_score_stream(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Per-person scores kept in state. ``changes``: seq, user_id, kind ('set'/'penalty'), amount.

    Changes for people missing from ``users`` are dropped; the stored score is
    the starting state. Within a micro-batch changes apply in seq order; across
    micro-batches in arrival order.
    """
    stored = users.select(F.col("id").alias("user_id"), F.col("risk_score").alias("stored"))
    keyed = changes.join(stored, "user_id").select("user_id", "seq", "kind", F.col("amount").cast("int"), "stored")
    return keyed.groupBy("user_id").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run_risk_scores(spark: SparkSession, changes: DataFrame, users: DataFrame, work_dir: str) -> DataFrame:
    """Run the score stream over what is available, then return every touched person's current score."""
    sink = f"{work_dir}/scores"
    writer = risk_score_stream(changes, users).writeStream.outputMode("update").foreachBatch(changelog_writer(sink))
    run_to_end(writer, f"{work_dir}/checkpoint-scores")
    return read_changelog(spark, sink, ["user_id"], OUTPUT_SCHEMA)
