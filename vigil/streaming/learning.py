"""The learning-activity job as a stream over the request log.

Each micro-batch runs the learning-activity job against the state left by the
previous micro-batches and commits what it changed as a state version numbered
by the batch id. Versions hold changes only (new attempts, touched progress
rows, new scores, new certificates, per-person aggregate deltas), so a
micro-batch writes in proportion to its own input. Rescoring reads per-person
aggregates computed once when the stream starts plus the deltas since, never the
attempt or event logs; certificates check a table of passed person-module pairs.
Every ``compact_every`` versions the current state is compacted into a new base.
A replayed batch finds its version committed and writes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.activity import GRADED_COLUMNS, learning_activity_incremental, person_stats
from vigil.operators.grading import passed_pairs
from vigil.sources import TableSet
from vigil.sources.snapshots import committed_versions, is_committed, latest_version, read_version, write_snapshot
from vigil.streaming.io import run_to_end

GRADED_SCHEMA = "seq bigint, user_id string, quiz_id string, correct int, questions int, score int, passed int"


COMPACTED = ("quiz_results", "user_module_progress", "users")
AGGREGATES = ("person_stats", "passed_pairs")


def _versions(spark: SparkSession, root: str, table: str, after: int = -1) -> DataFrame | None:
    """Rows of a change table from every committed version newer than ``after``, with the version number ``v``."""
    versions = [v for v in committed_versions(spark, root) if v > after]
    if not versions:
        return None
    try:
        rows = spark.read.option("basePath", root).parquet(f"{root}/v=*/{table}.parquet")
    except AnalysisException:
        return None
    return rows.where(F.col("v").isin(versions))


def _compacted_root(root: str) -> str:
    return f"{root}/compacted"


def _latest(base: DataFrame, changes: DataFrame | None, keys: list[str]) -> DataFrame:
    if changes is None:
        return base
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*base.columns), F.col("v")).alias("_r")).select("_r.*")
    return base.join(newest.select(*keys), keys, "left_anti").unionByName(newest.select(*base.columns))


def current_tables(spark: SparkSession, folder: str, root: str) -> TableSet:
    """Base tables (the latest compaction, else the folder) merged with every newer committed change version."""
    t = TableSet(spark, folder)
    base = latest_version(spark, _compacted_root(root))
    after = -1 if base is None else base
    if base is not None:
        t = t.replace(**{name: read_version(spark, _compacted_root(root), base, name) for name in COMPACTED})
    overrides = {}
    attempts = _versions(spark, root, "new_attempts", after)
    if attempts is not None:
        overrides["quiz_results"] = t.quiz_results.unionByName(attempts.select(*t.quiz_results.columns))
    progress = _versions(spark, root, "touched_progress", after)
    if progress is not None:
        overrides["user_module_progress"] = _latest(t.user_module_progress, progress, ["user_id", "module_id"])
    scores = _versions(spark, root, "new_scores", after)
    if scores is not None:
        newest = scores.groupBy("user_id").agg(F.max_by("risk_score", "v").alias("_s")).select(
            F.col("user_id").alias("id"), "_s", F.lit(True).alias("_hit"))
        users = t.users.join(newest, "id", "left")
        overrides["users"] = users.select([F.when(F.col("_hit"), F.col("_s")).otherwise(F.col("risk_score"))
                                           .alias("risk_score") if c == "risk_score" else F.col(c)
                                           for c in t.users.columns])
    return t.replace(**overrides)


def _static_root(root: str) -> str:
    return f"{root}/static"


def ensure_aggregates(spark: SparkSession, folder: str, root: str) -> None:
    """Compute the per-person aggregates and passed pairs of the base tables once per stream."""
    if is_committed(spark, _static_root(root), 0):
        return
    t = TableSet(spark, folder)
    write_snapshot(spark, {
        "person_stats": person_stats(t.users, t.user_module_progress, t.quiz_results, t.simulation_events,
                                     t.org_module_assignments),
        "passed_pairs": passed_pairs(t.quiz_results, t.quizzes),
    }, _static_root(root), 0)


def current_aggregates(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Per-person aggregates and passed pairs as of the latest committed version."""
    base = latest_version(spark, _compacted_root(root))
    source, version, after = ((_compacted_root(root), base, base) if base is not None
                              else (_static_root(root), 0, -1))
    stats = read_version(spark, source, version, "person_stats")
    passed = read_version(spark, source, version, "passed_pairs")
    deltas = _versions(spark, root, "stats_delta", after)
    if deltas is not None:
        summed = deltas.groupBy("user_id").agg(*[F.sum(c).alias(f"_d_{c}") for c in ("completions", "attempts",
                                                                                     "score_sum")])
        stats = stats.join(summed, "user_id", "left").select(
            "user_id", "org_id", *[(F.col(c) + F.coalesce(F.col(f"_d_{c}"), F.lit(0))).cast("bigint").alias(c)
                                   for c in ("completions", "attempts", "score_sum")], "clicks", "assignment_rows")
    certs = _versions(spark, root, "certificates", after)
    if certs is not None:
        passed = passed.unionByName(certs.select("user_id", "module_id")).distinct()
    return stats, passed


def compact(spark: SparkSession, folder: str, root: str, version: int) -> None:
    """Write the current tables and aggregates as a compacted base, cutting the lineage of later micro-batches."""
    tables = current_tables(spark, folder, root)
    stats, passed = current_aggregates(spark, root)
    frames = {name: tables[name] for name in COMPACTED}
    frames.update({"person_stats": stats, "passed_pairs": passed})
    write_snapshot(spark, frames, _compacted_root(root), version)


def apply_batch(spark: SparkSession, folder: str, root: str, batch: DataFrame, batch_id: int,
                compact_every: int = 25) -> None:
    """Apply one micro-batch of requests and commit its changes as version ``batch_id``.

    Every ``compact_every`` versions the current tables are compacted into a
    new base, so rebuilding them never reads more than that many versions.
    """
    if is_committed(spark, root, batch_id):
        return
    tables = current_tables(spark, folder, root)
    stats, passed = current_aggregates(spark, root)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    out = learning_activity_incremental(tables, stats, passed, batch, persist=True)
    write_snapshot(spark, {
        "graded": out["graded"],
        "new_attempts": out["new_attempts"],
        "touched_progress": out["touched_progress"],
        "new_scores": out["new_scores"],
        "certificates": out["certificates"],
        "quarantine": out["quarantine"],
        "stats_delta": out["stats_delta"],
    }, root, batch_id)
    for df in out["persisted"]:
        df.unpersist()
    batch.unpersist()
    base = latest_version(spark, _compacted_root(root))
    newer = [v for v in committed_versions(spark, root) if base is None or v > base]
    if len(newer) >= compact_every:
        compact(spark, folder, root, batch_id)


def run_learning_activity(spark: SparkSession, requests: DataFrame, folder: str, work_dir: str,
                          compact_every: int = 25) -> DataFrame:
    """Run the learning-activity stream over what is available and return every graded submission."""
    root = f"{work_dir}/state"
    ensure_aggregates(spark, folder, root)
    unique = requests.dropDuplicates(["seq"])
    writer = unique.writeStream.foreachBatch(
        lambda df, bid: apply_batch(spark, folder, root, df, bid, compact_every))
    run_to_end(writer, f"{work_dir}/checkpoint-learning")
    graded = _versions(spark, root, "graded")
    if graded is None:
        return spark.createDataFrame([], GRADED_SCHEMA)
    return graded.select(*GRADED_COLUMNS)
