"""Versioned snapshots of the platform's tables on shared storage.

Parquet has no multi-table commit, so a change job writes every changed table of
a new version into ``<root>/v=<version>/<table>.parquet`` and writes a small
``commit.parquet`` marker last. Readers only trust versions with the marker. A
version is never rewritten once committed, so a retried job (or a replayed
streaming micro-batch) that finds its version committed writes nothing.

A job that only adds rows to a table writes them as ``<table>_added.parquet``
instead of the whole table; readers put the parts together.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import new_work_dir, table_path

MARKER = "commit"
CODEC = "zstd"  # most of a table is ids as text, which it halves

_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)  # of the changes that a job commits


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={int(version)}"


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    markers = _try_read(spark, f"{root.rstrip('/')}/v=*/{MARKER}.parquet")
    if markers is None:
        return []
    return sorted(int(r.version) for r in markers.select("version").distinct().collect())


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return _try_read(spark, table_path(version_path(root, version), MARKER)) is not None


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: int) -> str:
    """Write the given tables as ``version`` under ``root`` and commit it; returns the version folder.

    Writing an already committed version does nothing. Tables not given are
    unchanged in that version; :func:`read_version` falls back to older versions.
    """
    folder = version_path(root, version)
    if is_committed(spark, root, version):
        return folder
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(folder, name), compression=CODEC)
    marker = spark.range(1).select(F.lit(int(version)).cast("bigint").alias("version"),
                                   F.lit(",".join(sorted(tables))).alias("tables"))
    marker.write.mode("overwrite").parquet(table_path(folder, MARKER))
    return folder


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int, table: str,
                 base: DataFrame | None = None) -> DataFrame | None:
    """``table`` as of ``version``: the newest committed whole table at or below it, with the rows added since.

    ``base`` stands for the table before the first version, for folders whose versions only add to it.
    """
    added, whole = [], None
    for v in reversed([x for x in committed_versions(spark, root) if x <= int(version)]):
        folder = version_path(root, v)
        part = _try_read(spark, table_path(folder, f"{table}_added"))
        if part is not None:
            added.append(part)
        whole = _try_read(spark, table_path(folder, table))
        if whole is not None:
            break
    whole = base if whole is None else whole
    return None if whole is None else reduce(DataFrame.unionByName, reversed(added), whole)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage and read back: for results that several tables of a version build on.

    They are worked out once, and the same rows serve every use even when executors are lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit_change(spark: SparkSession, result: dict, root: str, version: int) -> str:
    """Commit every frame of a change result (new table versions, report, rejected rows) as ``version``."""
    frames = {name: df for name, df in result.items() if isinstance(df, DataFrame)}
    return write_snapshot(spark, frames, root, version)


def committed(result: dict, returned: str) -> DataFrame:
    """Commit a change result as the first version of a new folder; gives its frame ``returned`` as it was written."""
    spark = result[returned].sparkSession
    root = new_work_dir(spark, "changes")
    commit_change(spark, result, root, 1)
    if _folders.get() is not None:
        _folders.get().append(root)
    return read_version(spark, root, 1, returned)


def change_of(job: Callable[[], object]) -> str:
    """Run a job that commits its change as a new folder's first version; gives that folder."""
    token = _folders.set([])
    try:
        job()
        return _folders.get()[-1]
    finally:
        _folders.reset(token)
