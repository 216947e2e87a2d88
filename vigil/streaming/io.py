"""Stream sources and idempotent sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import prepare_streaming, table_path
from vigil.sources.schemas import RAW
from vigil.sources.tables import typed_columns


def _is_folder(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A typed stream of one table's files in ``folder``.

    By default the stream reads ``<folder>/<table>.parquet``, be it one file or a
    folder of part files. ``pattern`` selects files of ``folder`` instead; every
    new matching file becomes input of a later micro-batch.
    """
    reader = spark.readStream.schema(RAW[table])
    if pattern is None and _is_folder(spark, table_path(folder, table)):
        folder = table_path(folder, table)
    else:
        reader = reader.option("pathGlobFilter", pattern or f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(folder)
    return raw.select(typed_columns(raw, table))


def changelog_writer(path: str):
    """foreachBatch sink that writes each micro-batch's updated rows under ``batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current rows of a changelog: per key, the row from the latest batch."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query_writer, checkpoint: str):
    """Start a stream over everything available now, wait for it, and return the query."""
    prepare_streaming(SparkSession.getActiveSession())
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
