"""Report documents: one JSON object per platform, tenant, person or campaign.

Each section is computed by the flat operators, reduced to one array (or
object) per entity with a sorted ``collect_list``, and the sections are
left-joined on the entity key, so no section ever joins to another's rows.
Timestamps are written as ISO-8601 UTC text and NULL values are kept as null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso(c: Column) -> Column:
    """ISO-8601 UTC text of a timestamp: whole seconds without fraction, else microseconds."""
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(c) % 1000000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(base, frac, F.lit("Z")))


def textual(df: DataFrame) -> list[Column]:
    """The frame's columns with timestamps turned into ISO text (for JSON output)."""
    return [iso(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]


def desc_key(c: Column) -> Column:
    """A sort key that orders ``c`` descending with NULL last (ascending sort on the key)."""
    return F.struct(c.isNull().alias("n"), (-c).alias("v"))


def desc_ts(c: Column) -> Column:
    return desc_key(F.unix_micros(c))


def section(df: DataFrame, key: str, name: str, fields: list[str], order: list[Column] | None = None) -> DataFrame:
    """key, <name> = JSON array of ``fields`` per key, sorted by ``order`` (ascending keys)."""
    rows = df.select(key, *[c.alias(f"_k{i}") for i, c in enumerate(order or [])],
                     F.struct(*[c for c in textual(df.select(*fields))]).alias("_row"))
    keys = [f"_k{i}" for i in range(len(order or []))]
    items = F.collect_list(F.struct(*keys, "_row")) if keys else F.collect_list(F.struct(F.col("_row")))
    agg = rows.groupBy(key).agg((F.array_sort(items) if keys else items).alias("_items"))
    return agg.select(key, F.to_json(F.transform("_items", lambda x: x["_row"]), JSON_OPTIONS).alias(name))


def object_section(df: DataFrame, key: str, name: str, fields: list[str]) -> DataFrame:
    """key, <name> = JSON object of ``fields`` (one row per key)."""
    return df.select(key, F.to_json(F.struct(*textual(df.select(*fields))), JSON_OPTIONS).alias(name))


def assemble(entities: DataFrame, key: str, sections: list[DataFrame], names: list[str],
             arrays: set[str], base_fields: list[str] | None = None) -> DataFrame:
    """One document per entity: ``base_fields`` of the entity plus each section (``[]`` / null when absent)."""
    out = entities.select(key, *(base_fields or []))
    for s in sections:
        out = out.join(s, key, "left")
    parts = []
    if base_fields:
        base_json = F.to_json(F.struct(*textual(out.select(*base_fields))), JSON_OPTIONS)
        parts.append(F.regexp_replace(base_json, r"\}$", ""))
    for i, n in enumerate(names):
        value = F.coalesce(F.col(n), F.lit("[]" if n in arrays else "null"))
        sep = "," if (i or base_fields) else ""
        parts.append(F.concat(F.lit(f'{sep}"{n}":'), value))
    opening = [] if base_fields else [F.lit("{")]
    doc = F.concat(*opening, *parts, F.lit("}"))
    return out.select(key, doc.alias("document"))


def single_row_document(sections: dict[str, DataFrame], arrays: set[str] = frozenset()) -> DataFrame:
    """One document from one-row sections (each a frame with a single JSON text column ``json``).

    A section without rows is ``[]`` when named in ``arrays``, else null.
    """
    tagged = [df.select(F.lit(n).alias("section"), "json") for n, df in sections.items()]
    rows = reduce(DataFrame.unionByName, tagged)
    picked = [F.max(F.when(F.col("section") == n, F.col("json"))).alias(n) for n in sections]
    flat = rows.agg(*picked)
    body = [F.concat(F.lit(("," if i else "") + f'"{n}":'), F.coalesce(F.col(n), F.lit("[]" if n in arrays
                                                                                         else "null")))
            for i, n in enumerate(sections)]
    return flat.select(F.concat(F.lit("{"), *body, F.lit("}")).alias("document"))


def as_array(df: DataFrame, fields: list[str], order: list[Column]) -> DataFrame:
    """All rows as one JSON array text (``json``), sorted by ``order``."""
    keyed = df.withColumn("_all", F.lit(1))
    return section(keyed, "_all", "json", fields, order).select("json")


def as_object(df: DataFrame, fields: list[str]) -> DataFrame:
    """The single row as a JSON object text (``json``)."""
    return df.select(F.to_json(F.struct(*textual(df.select(*fields))), JSON_OPTIONS).alias("json"))
