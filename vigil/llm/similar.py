"""Similarity join of documents on their word n-grams, and the groups of near copies it forms.

Two documents link when the Jaccard similarity of their sets of five-word runs reaches the threshold. Runs are
ordered rare first, so that a document's few rarest runs (its prefix) must hold a run of every partner's prefix.
Documents meet on such runs only. Sizes, the position of the shared run and counts by hash range rule out most
meetings before any sets are compared, and each remaining pair is compared once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import hashed_words, shingles, staged, text_session
from vigil.llm.graph import components

WIDTH = 5
PERCENT = 75

# Runs are counted by hash in a table of this many cells, which every task holds. Cells that several runs share
# only make the order less sharp, never the result.
CELLS = 1 << 18
_MEMBERS = 1 << 20  # bits of the filter that tells which documents are to be compared
_MIN_BITS, _MAX_BITS = 8, 20  # the suffix filter counts runs in 2^8 hash ranges, in more for large sets


def _counts(s: np.ndarray) -> bytes:
    """How many runs of a set fall in each hash range, after a byte that gives the width of a count."""
    bits = max(_MIN_BITS, min(_MAX_BITS, (len(s) // 8).bit_length()))
    counts = np.bincount((s >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    width = 1 if counts.max() < 256 else 4
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def _profiles(width: int, cells: int):
    """Size, identity and range counts of each document's set, then how many documents of the task use each cell."""
    def run(batches):
        uses = np.zeros(cells, np.int64)
        for batch, rows in hashed_words(batches):
            sets = [np.unique(shingles(w, width)) for w in rows]
            for s in sets:
                np.add.at(uses, (s & np.uint64(cells - 1)).astype(np.int64), 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([_counts(s) for s in sets], pa.binary()),
                pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.int64())],
                ["doc_id", "n_shingles", "set_id", "ranges", "cell", "uses"])
        used = np.flatnonzero(uses)
        for at in range(0, len(used), 8192):
            part = used[at : at + 8192]
            yield pa.RecordBatch.from_arrays([
                pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.binary()),
                pa.nulls(len(part), pa.binary()), pa.array(part, pa.int32()), pa.array(uses[part], pa.int64())],
                ["doc_id", "n_shingles", "set_id", "ranges", "cell", "uses"])
    return run


def _prefixes(width: int, percent: int, rank: np.ndarray):
    """The rarest runs of each document in order: enough that partners must share one."""
    def run(batches):
        for batch, rows in hashed_words(batches):
            sets = [np.unique(shingles(w, width)) for w in rows]
            heads = []
            for s in sets:
                keep = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                order = np.lexsort((s, rank[(s & np.uint64(len(rank) - 1)).astype(np.int64)]))[:keep]
                heads.append(s[order].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(heads, pa.list_(pa.int64()))], ["doc_id", "n", "grams"])
    return run


def _sets(width: int, members: np.ndarray):
    """Whole sets of the documents that may be among ``members``."""
    def run(batches):
        def chosen():
            for batch in batches:
                ids = np.array([-1 if i is None else i for i in batch.column("doc_id").to_pylist()], np.int64)
                hit = members[ids.astype(np.uint64) % np.uint64(len(members))]
                yield batch.filter(pa.array(hit))
        for batch, rows in hashed_words(chosen()):
            if batch.num_rows:
                sets = [np.unique(shingles(w, width)).view(np.int64) for w in rows]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "runs"])
    return run


def _suffix_filter(percent: int):
    """Keep the pairs that may be similar enough: two sets share at most the lesser count of each hash range."""
    def counts(x):
        return np.frombuffer(x, f"<u{x[0]}", offset=1).astype(np.int64)

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("ranges_a").to_pylist(), batch.column("ranges_b").to_pylist()):
                c, d = counts(x), counts(y)
                size = min(len(c), len(d))  # finer ranges are added up to the coarser ones
                c, d = c.reshape(size, -1).sum(1), d.reshape(size, -1).sum(1)
                keep.append((100 + percent) * int(np.minimum(c, d).sum()) >= percent * int(c.sum() + d.sum()))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _compare(percent: int):
    """Keep the pairs whose sets are similar enough."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("runs_a").to_pylist(), batch.column("runs_b").to_pylist()):
                both = np.frombuffer(x + y, np.int64).copy()
                both.sort()
                keep.append((100 + percent) * int((both[1:] == both[:-1]).sum()) >= percent * len(both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _may_link(n1: Column, p1: Column, n2: Column, p2: Column, percent: int) -> Column:
    """Length and positional filter for two documents whose first shared run stands at these places."""
    return ((F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent)
            & ((F.least(n1 - p1, n2 - p2)) * (100 + percent) >= (n1 + n2) * percent))


def _early(n: Column, place: Column, percent: int) -> Column:
    """Whether a document may link over a run at this place with one of its own size or larger.

    The smaller document of every pair that passes ``_may_link`` does. Pages of one template whose own text keeps
    them from linking hold the template's runs later than that, so they do not meet each other at all.
    """
    return (n - place) * (100 + percent) >= 2 * n * percent


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """``pairs`` (a, b) with column ``name`` of ``values`` for either document.

    Values grow with the documents: always a shuffle, as in the other large joins here.
    """
    left = values.select(F.col("doc_id").alias("a"), F.col(name).alias(f"{name}_a"))
    right = values.select(F.col("doc_id").alias("b"), F.col(name).alias(f"{name}_b"))
    return pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", f"{name}_a", f"{name}_b")


def _linked(pairs: DataFrame, sizes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose sets are similar enough. Few pass the suffix filter in vain."""
    pairs = staged(_with_both(pairs, sizes, "ranges").mapInArrow(
        _suffix_filter(percent), "a long, b long").distinct(), "similar")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    bits = np.zeros(_MEMBERS, bool)
    # bits of a fixed-size filter, not ids: at most _MEMBERS values however many documents there are
    bits[[r[0] for r in ids.select(F.pmod("doc_id", F.lit(_MEMBERS)).cast("int")).distinct().collect()]] = True
    sets = staged(docs.mapInArrow(_sets(width, bits), "doc_id long, runs binary"), "similar")
    return _with_both(pairs, sets, "runs").mapInArrow(_compare(percent), "a long, b long")


def similar_groups(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, copy_of`` for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, ``copy_of`` the smallest one with the same set.
    A text shorter than ``width`` words is one run. NULL and blank texts have an empty set and link with nothing;
    rows without a doc_id stand alone with a NULL component. Repeated doc_ids with different texts count as one
    document with several texts: they share a component. Other columns are ignored. Runs are compared by 64-bit
    hashes.

    Documents with equal sets are joined first and stand for one. Then every shared run names a pivot, the document
    in which it comes earliest, which is the most typical copy of a group; all others are compared with the pivot.
    Only documents that this leaves in different groups are compared with each other, the smaller one of each pair over
    its earliest runs alone, so that a group of n copies takes about n comparisons, and so does a family of n pages that
    share a template but are no near copies.
    """
    text_session(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    profile = staged(docs.mapInArrow(_profiles(width, CELLS),
                                     "doc_id long, n_shingles long, set_id binary, ranges binary, cell int, uses long"), "similar")
    sizes = profile.where("set_id is not null").drop("cell", "uses")
    rank = np.zeros(CELLS, np.int16)
    cells = profile.where("cell is not null").groupBy("cell").agg(F.sum("uses").alias("uses"))
    for row in cells.select("cell", F.floor(16 * F.log2("uses")).cast("int")).collect():  # at most CELLS rows
        rank[row[0]] = row[1]

    firsts = staged(sizes.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id")), "similar")
    chosen = firsts.select(F.col("first_id").alias("doc_id")).distinct()
    heads = docs.mapInArrow(_prefixes(width, percent, rank), "doc_id long, n long, grams array<long>")
    # both sides grow with the documents, so this join is always a shuffle; whole prefixes pass it, not single runs
    heads = staged(heads.join(chosen.hint("merge"), "doc_id", "left_semi"), "similar").select(
        "doc_id", "n", F.posexplode("grams").alias("place", "gram"))
    # one number for place and size: rows are narrow, and the least one names the pivot
    heads = heads.select("gram", "doc_id", (F.col("place") * F.lit(1 << 31) + F.col("n")).alias("early"))
    shared = heads.groupBy("gram").agg(F.count(F.lit(1)).alias("users")).where("users > 1").select("gram")
    meets = staged(heads.join(shared.hint("merge"), "gram", "left_semi"), "similar")
    pivots = meets.groupBy("gram").agg(F.min("early").alias("pivot_early"), F.min_by("doc_id", "early").alias("pivot"))
    size = lambda c: (F.col(c) % (1 << 31)).cast("int")
    place = lambda c: F.floor(F.col(c) / (1 << 31)).cast("int")
    meets = staged(meets.join(pivots, "gram").select(
        "gram", "doc_id", size("early").alias("n"), place("early").alias("place"), "pivot",
        size("pivot_early").alias("pivot_n"), place("pivot_early").alias("pivot_place")), "similar")

    star = staged(meets.where("doc_id != pivot").where(
        _may_link(F.col("n"), F.col("place"), F.col("pivot_n"), F.col("pivot_place"), percent)).select(
        F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct(), "similar")
    links = staged(_linked(star, sizes, docs, width, percent), "similar")
    groups = staged(components(links), "similar")

    placed = meets.select("gram", "doc_id", "n", "place").join(
        groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    early = _early(F.col("n"), F.col("place"), percent)
    mixed = placed.groupBy("gram").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.max(early).alias("met")).where("lo < hi and met")
    placed = staged(placed.join(mixed.select("gram"), "gram", "left_semi"), "similar")
    x, y = placed.where(early).alias("x"), placed.alias("y")
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
                  & (F.col("x.n") <= F.col("y.n"))
                  & _may_link(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"), percent))
    rest = staged(rest.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
                  .distinct().join(star, ["a", "b"], "left_anti"), "similar")
    more = _linked(rest, sizes, docs, width, percent)

    # texts of one doc_id share a node as well: their sets' first ids are linked to the doc_id itself
    own = sizes.join(firsts, "set_id").where("doc_id != first_id").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    repeated = sizes.where("n_shingles > 0").groupBy("doc_id").agg(F.count_distinct("set_id").alias("k")).where("k > 1")
    own = own.join(repeated, own.a == repeated.doc_id, "left_semi")
    groups = staged(components(links.union(more).union(own)), "similar")
    heads = firsts.join(groups, firsts.first_id == groups.node, "left").select(
        "set_id", "first_id", F.coalesce("component", "first_id").alias("component"))
    return sizes.join(heads, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("first_id", "doc_id").alias("copy_of"))


def one_per_group(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of ``documents`` whose doc_id is the smallest of its group of near copies, columns unchanged."""
    groups = similar_groups(documents, width, percent)
    gone = groups.where("doc_id != component_id").select("doc_id")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)


def near_copy_groups(spark, folder: str) -> DataFrame:
    """Groups of near copies among all documents of a table folder."""
    from vigil.llm.common import read_table

    return similar_groups(read_table(spark, folder, "documents"))
