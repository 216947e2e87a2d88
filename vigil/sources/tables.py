"""Typed scan of the platform's tables.

Each table is read with its declared schema: present columns are checked and
cast, absent columns take their documented default, JSON text and text
timestamps are decoded, and ``users.password_hash`` never leaves the scan. The
column list is explicit, so Parquet column pruning and filter pushdown still
reach the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.parse import is_json_object, string_array, text_timestamp
from vigil.session import prepare, table_path
from vigil.sources.schemas import AS_OF_DEFAULTS, DEFAULTS, DROPPED, RAW, TABLES

# Casts accepted on load; anything else is a schema mismatch.
_WIDENING = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType),
    (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.LongType, T.DoubleType),
    (T.TimestampNTZType, T.TimestampType),
    (T.DateType, T.TimestampType),
}


class SchemaMismatch(ValueError):
    """A stored column has a type the declared schema cannot accept."""


def _check(table: str, name: str, found: T.DataType, wanted: T.DataType) -> None:
    if found == wanted or (type(found), type(wanted)) in _WIDENING:
        return
    raise SchemaMismatch(f"{table}.{name}: stored {found.simpleString()}, declared {wanted.simpleString()}")


def _default(table: str, name: str, dtype: T.DataType, as_of: str | None) -> Column:
    if (table, name) in DEFAULTS:
        return F.lit(DEFAULTS[(table, name)]).cast(dtype)
    if (table, name) in AS_OF_DEFAULTS and as_of is not None:
        return F.lit(as_of).cast("timestamp")
    return F.lit(None).cast(dtype)


def _decode(table: str, name: str, c: Column) -> Column:
    if (table, name) == ("user_module_progress", "completed_at"):
        return text_timestamp(c)
    if (table, name) == ("quiz_questions", "options"):
        return string_array(c)
    if (table, name) == ("quiz_results", "answers"):
        return F.from_json(F.when(is_json_object(c), c), "map<string,string>")
    return c


def typed_columns(raw: DataFrame, table: str, as_of: str | None = None, decode: bool = True) -> list[Column]:
    """Column expressions that turn a stored table into its declared, typed shape."""
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in RAW[table].fields:
        if (table, field.name) in DROPPED:
            continue
        if field.name in present:
            _check(table, field.name, present[field.name], field.dataType)
            c = F.col(field.name).cast(field.dataType)
        else:
            c = _default(table, field.name, field.dataType, as_of)
        if decode:
            c = _decode(table, field.name, c)
        cols.append(c.alias(field.name))
    return cols


def load_table(spark: SparkSession, folder: str, table: str, as_of: str | None = None,
               decode: bool = True) -> DataFrame:
    """Typed DataFrame of one table stored as ``<folder>/<table>.parquet``."""
    if table not in RAW:
        raise KeyError(f"unknown table {table!r}")
    raw = spark.read.parquet(table_path(folder, table))
    return raw.select(typed_columns(raw, table, as_of, decode))


class TableSet:
    """Lazily loaded typed tables of one folder (a snapshot or an export).

    ``tables.users`` or ``tables["users"]`` gives the typed DataFrame; each
    table is planned once per set, so a job that uses a table several times
    reads it through one logical plan.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = prepare(spark)
        self.folder = folder
        self.as_of = as_of
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = load_table(self.spark, self.folder, table, self.as_of)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in RAW:
            raise AttributeError(table)
        return self[table]

    def raw(self, table: str) -> DataFrame:
        """The stored table with declared types but no decoding (JSON and text timestamps as text)."""
        return load_table(self.spark, self.folder, table, self.as_of, decode=False)

    def replace(self, **frames: DataFrame) -> "TableSet":
        """A set that sees new versions of some tables and this set's frames for the rest."""
        merged = dict(self._frames)
        merged.update(frames)
        return TableSet(self.spark, self.folder, self.as_of, merged)

    @staticmethod
    def names() -> tuple[str, ...]:
        return TABLES
