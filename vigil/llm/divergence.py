"""How the vocabularies of a corpus' sources differ, language by language.

Terms count only when enough documents of their language use them. They are found by refining prefixes: documents are
counted for the first bytes of terms, prefixes that too few documents share are discarded with all their terms, and
the others are extended, level by level, until whole terms remain. A document's terms are sorted, so a term is the
document's first one with a given prefix exactly where it differs from the term before within that prefix. Sums of
these first uses are therefore exact counts of distinct documents at every level, from one reading of the texts.

Each source's smoothed term frequencies are then compared with those of the other sources, and with the language's.
All frequencies are whole billionths, so results do not depend on the order of additions.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import digest64, read_table, staged, text_session

MIN_DOCUMENTS = 3
LEVELS = (4, 8, 16)  # prefix lengths in bytes; whole terms come last
TOP_TERMS = 200
UNIT = 1_000_000_000

_BLOCK = 12 << 20  # bytes of text counted at a time; a longer text is first reduced to its distinct terms
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASK = np.array([0, *((1 << 64) - (1 << (64 - 8 * k)) for k in range(1, 9))], np.uint64)


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where any of the keys differs from the row before; the first row always does."""
    out = np.zeros(len(keys[0]), bool)
    out[:1] = True
    for k in keys:
        out[1:] |= k[1:] != k[:-1]
    return out


def count_terms(texts: list[bytes], groups: np.ndarray, uses: np.ndarray | None = None):
    """Counts of each (group, term) of ``texts``: arrays of groups, terms, uses, and first uses at each level.

    The last of the levels is the whole term. ``uses`` gives the uses of each term where ``texts`` lists terms.
    """
    data = b"\n".join([*texts, b"\0" * 32])
    raw = np.frombuffer(data, np.uint8)
    buffer = _LOWER[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], _LETTER[raw])).view(np.int8)))
    start, size = edges[::2], edges[1::2] - edges[::2]
    bounds = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(bounds, start, "right")
    uses = np.ones(len(start), np.int64) if uses is None else uses

    # terms as numbers that sort like their bytes; what follows the 32nd byte is taken in as a hash
    words = np.ndarray((len(buffer) - 7,), ">u8", buffer, strides=(1,))
    keys = [words[np.minimum(start + 8 * k, len(words) - 1)].astype(np.uint64) & _MASK[np.clip(size - 8 * k, 0, 8)]
            for k in range(4)]
    for i in np.flatnonzero(size > 32):
        keys[3][i] = digest64(buffer[start[i] + 24 : start[i] + size[i]].tobytes())

    order = np.lexsort((*keys[::-1], text))
    keys, text = [k[order] for k in keys], text[order]
    new = _changes(text, *keys)
    at = np.flatnonzero(new)
    if not len(at):
        return np.zeros(0, np.int64), pa.array([], pa.binary()), [np.zeros(0, np.int64)] * (2 + len(LEVELS))
    first = [_changes(text, keys[0] >> np.uint64(32)), _changes(text, keys[0]), _changes(text, *keys[:2]), new]
    sums = [np.add.reduceat(uses[order], at), *(f[at].astype(np.int64) for f in first)]
    keys, group, start, size = [k[at] for k in keys], groups[text[at]], start[order[at]], size[order[at]]

    order = np.lexsort((*keys[::-1], group))
    at = np.flatnonzero(_changes(group[order], *[k[order] for k in keys]))
    start, size = start[order[at]], size[order[at]]
    ends = np.cumsum(size)
    bytes_of = buffer[np.repeat(start - ends + size, size) + np.arange(ends[-1])]
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(bytes_of)])
    return group[order[at]], terms, [np.add.reduceat(s[order], at) for s in sums]


def _counts(batches):
    names = ["lang", "source", "term", "uses", *[f"first{n}" for n in LEVELS], "documents"]
    ids: dict[tuple[str, str], int] = {}
    texts, groups, held = [], [], 0

    def rows(texts, groups, uses=None):
        group, terms, sums = count_terms(texts, np.array(groups), uses)
        known = list(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array([k[i] for k in known], pa.string()).take(pa.array(group)) for i in (0, 1)]
            + [terms, *map(pa.array, sums)], names)

    for batch in batches:
        for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
            group, text = ids.setdefault((lang, source), len(ids)), text.encode()
            if len(text) > _BLOCK:
                found = Counter(m.group() for m in _TERM.finditer(text.lower()))
                yield rows([b" ".join(found)], [group], np.fromiter(found.values(), np.int64, len(found)))
                continue
            texts.append(text)
            groups.append(group)
            held += len(text)
            if held > _BLOCK:
                yield rows(texts, groups)
                texts, groups, held = [], [], 0
    if texts:
        yield rows(texts, groups)


def kept_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, term, uses``: uses of each term in the sources, for terms that enough of a language's rows use.

    ``documents`` has text, lang and source, none of them NULL; each row counts as a document of its own.
    """
    text_session(documents.sparkSession)
    sums = ["uses", *[f"first{n}" for n in LEVELS], "documents"]
    counted = documents.select("text", "lang", "source").mapInArrow(
        _counts, "lang string, source string, term binary, " + ", ".join(f"{c} long" for c in sums))
    # all deeper levels of a prefix stay in the partition of its first level
    stem = F.substring("term", 1, LEVELS[0])
    terms = counted.withColumn("stem", stem).repartition("lang", "stem").groupBy("lang", "stem", "term", "source").agg(
        *[F.sum(c).alias(c) for c in sums])
    for size in LEVELS:
        prefix = Window.partitionBy("lang", "stem", F.substring("term", 1, size))
        terms = terms.withColumn("shared", F.sum(f"first{size}").over(prefix)).where(F.col("shared") >= min_documents)
    whole = Window.partitionBy("lang", "stem", "term")
    terms = terms.withColumn("shared", F.sum("documents").over(whole)).where(F.col("shared") >= min_documents)
    return terms.select("lang", "source", F.col("term").cast("string").alias("term"), "uses")


def _frequency(uses: Column | str, total: str, terms: str = "v") -> Column:
    """Smoothed frequency in billionths: one more than ``UNIT * (uses + 1) / (total + terms)``, rounded down."""
    return F.expr(f"1 + cast({UNIT} as decimal(10)) * ({uses} + 1) div ({total} + {terms})")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``documents``.

    Part ``pair`` compares the source with each other one of the language (the item), over all kept terms. Part
    ``term`` lists the ``top`` kept terms that the source uses more than the language as a whole. Both rank from 1,
    by value descending and then by item. NULL text, lang and source read as empty; each row is a document, so
    repeated rows count repeatedly. Sources without terms are compared too. Other columns are ignored, and an empty
    table gives no rows.
    """
    docs = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = staged(kept_terms(docs, min_documents), "divergence")
    whole = kept.groupBy("lang", "term").agg(F.sum("uses").alias("all_uses"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all_uses").alias("all_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = staged(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").na.fill(0, ["v", "total", "all_total"]).withColumn(
        "zero", F.when(F.col("v") > 0, _frequency("0", "total"))), "divergence")
    scored = kept.join(groups, ["lang", "source"]).withColumn("p", _frequency("uses", "total"))

    # Most terms are missing from most sources. With z for the frequency of a missing term, every term adds d(z, z) to
    # a pair; terms of one source correct that by what they change alone, terms of both by what they change together.
    one = groups.select("lang", "source", "v", F.col("zero").alias("z"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("y"))
    uses = scored.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    pairs = one.join(other, "lang").where("source != item")
    base = pairs.select("lang", "source", "item", F.expr(f"if(v > 0, v * {_distance('z', 'y')}, 0)").alias("value"))
    here = pairs.join(uses, ["lang", "source"]).select("lang", "source", "item", F.expr(
        f"n * ({_distance('p', 'y')} - {_distance('z', 'y')})"))
    there = pairs.join(uses.withColumnRenamed("source", "item"), ["lang", "item"]).select("lang", "source", "item", F.expr(
        f"n * ({_distance('z', 'p')} - {_distance('z', 'y')})"))
    term = scored.select("lang", "term", "source", "p", F.col("zero").alias("z"))
    both = term.join(term.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("z").alias(
        "y")), ["lang", "term"]).where("source != item").select("lang", "source", "item", F.expr(
        f"{_distance('p', 'q')} - {_distance('p', 'y')} - {_distance('z', 'q')} + {_distance('z', 'y')}").alias("value"))
    both = both.groupBy("lang", "source", "item").agg(F.sum("value"))
    pair = base.union(here).union(there).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    term = scored.join(whole, ["lang", "term"]).withColumn("q", _frequency("all_uses", "all_total")).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [pair.withColumn("part", F.lit("pair")).withColumn("rank", rank),
             term.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top)]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def corpus_divergence(spark, folder: str) -> DataFrame:
    """Vocabulary differences between the sources of a table folder's documents."""
    return source_divergence(read_table(spark, folder, "documents"))
