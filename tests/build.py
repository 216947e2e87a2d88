"""Small typed tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigil.sources.schemas import TYPED


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A typed table from partial rows (missing columns are NULL)."""
    schema = TYPED[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def frame(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TYPED[name])


def tableset(spark: SparkSession, **tables: DataFrame) -> dict[str, DataFrame]:
    out = {name: empty(spark, name) for name in TYPED}
    out.update(tables)
    return out


__all__ = ["ts", "table", "frame", "empty", "tableset"]
