"""Packing of tokenized documents into training sequences of fixed length, as a cutting-stock problem.

Documents are cut into full sequences and one shorter rest each. The rests are counted by length. A linear program
chooses how often to use each pattern of lengths that fits a sequence; new patterns come from a knapsack problem
priced by the program's duals (column generation). Patterns are rounded down, what remains is placed first-fit, and
the pieces, ranked within their length, take the places that the patterns give them. Only counts by length reach the
driver, so its work does not depend on the number of documents.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.common import read_table, staged, text_session

LENGTH = 1024
END = 0  # token that closes each document
UNIT = 8  # lengths are rounded up to multiples of this to form classes
GAP = 1e-3  # the plan may use this share of sequences more than the best one
_RANKED = 50_000  # pieces numbered in one group, about
_PLACES = 1 << 32  # places of one class in a sequence
# Longer runs of white space are encoded apart: the splitting pattern would go back and forth in them until it gives up.
_LONG = 100_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG)
_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


# --- tokens -----------------------------------------------------------------------------------------------------

def byte_ranks(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Vocabulary of a byte-level BPE tokenizer file as bytes to ids, and its special tokens.

    In the file, printable bytes stand for themselves and the others for the characters from U+0100 on, in order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
            if token not in special}, special


def encoder(ranks: dict[bytes, int], special: dict[str, int]):
    """Function from a text to its token ids, for texts of any length."""
    import tiktoken

    coder = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    whole = tiktoken.Encoding("runs", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= _LONG else ():
            start, end = run.span()
            if end < len(text) and not text.startswith(tuple(special), end):
                end -= 1  # the last blank belongs to the word after it
            parts += [coder.encode_to_numpy(text[at:start], allowed_special="all"), whole.encode_to_numpy(text[start:end])]
            at = end
        parts.append(coder.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts) if at else parts[0]

    return encode


def _pieces(ranks: dict[bytes, int], special: dict[str, int], length: int, end: int):
    def run(batches):
        encode = encoder(ranks, special)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), end).astype("<u4")
                rows += [(doc_id, at, min(length, len(ids) - at), ids[at : at + length].tobytes(), len(ids))
                         for at in range(0, len(ids), length)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "start", "length", "ids", "doc_tokens"])
    return run


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens``: each document's tokens and ``end``, cut every ``length`` tokens.

    ``ids`` holds little-endian unsigned 32-bit token ids. NULL text reads as empty, so that each document has at
    least its end token. Repeated rows give repeated pieces; other columns are ignored.
    """
    text_session(documents.sparkSession)
    ranks, special = byte_ranks(tokenizer_file)
    return documents.select("doc_id", "text").mapInArrow(
        _pieces(ranks, special, length, end), "doc_id long, start long, length long, ids binary, doc_tokens long")


# --- patterns ---------------------------------------------------------------------------------------------------

def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of items that fits ``room``: an unbounded knapsack by dynamic programming."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    useful = np.flatnonzero(values > 0)
    useful = useful[np.argsort(sizes[useful])]
    widths, worth = sizes[useful], values[useful]
    for space in range(1, room + 1):
        best[space], choice[space] = best[space - 1], -1
        fit = np.searchsorted(widths, space, "right")
        if fit:
            total = worth[:fit] + best[space - widths[:fit]]
            k = int(total.argmax())
            if total[k] > best[space] + 1e-12:
                best[space], choice[space] = total[k], useful[k]
    counts, space = np.zeros(len(sizes)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            counts[choice[space]] += 1
            space -= sizes[choice[space]]
    return float(best[room]), counts


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (items of each size) and how often to use each, so that all of ``demand`` is placed exactly once."""
    m = len(sizes)
    if not m:
        return []
    # the first basis fills a sequence with one size, and pairs each two sizes that fill one exactly
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    at = {int(s): k for k, s in enumerate(sizes)}
    for small, k in at.items():
        if 2 * small < room and (other := at.get(room - small)) is not None:
            rarer, partner = (k, other) if demand[k] <= demand[other] else (other, k)
            basis[[rarer, partner], rarer] = inverse[rarer, rarer] = 1
            inverse[partner, rarer] = -inverse[partner, partner]
    amount = (inverse * demand).sum(1)
    for _ in range(50 * m):
        value, pattern = best_pattern(inverse.sum(0), sizes, room)
        if value <= 1 + GAP:  # no plan needs fewer than 1 / value times the sequences of this one
            break
        step = (inverse * pattern).sum(1)
        ratio = np.where(step > 1e-9, np.maximum(amount, 0) / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        amount = amount - ratio[leaves] * step
        amount[leaves] = ratio[leaves]
        basis[:, leaves] = pattern
        row = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, row)
        inverse[leaves] = row
    times = np.floor(np.maximum(amount, 0) + 1e-6).astype(np.int64)
    patterns = basis.round().astype(np.int64)
    left = demand.astype(np.int64) - patterns @ times
    for k in np.flatnonzero((patterns * (times > 0) > 0).any(0)):  # rounding up by an error must not place too much
        while times[k] and (left[patterns[:, k] > 0] < 0).any():
            times[k] -= 1
            left += patterns[:, k]
    plan = [(patterns[:, k], int(times[k])) for k in range(m) if times[k]]
    while left.any():  # the rest: fill sequences with the largest pieces that fit, repeated while they last
        pattern, space = np.zeros(m, np.int64), room
        for k in np.argsort(-sizes):
            pattern[k] = min(left[k], space // sizes[k])
            space -= pattern[k] * sizes[k]
        used = pattern > 0
        count = int((left[used] // pattern[used]).min())
        plan.append((pattern, count))
        left -= count * pattern
    return plan


def _places(classes: np.ndarray, plan: list[tuple[np.ndarray, int]]):
    """Sequence and place within it for the piece of a given class and rank: the patterns laid out one by one."""
    first = np.cumsum([0] + [n for _, n in plan])
    table = {}
    for k, size in enumerate(classes.tolist()):
        users = [(p, int(pattern[k]), n) for p, (pattern, n) in enumerate(plan) if pattern[k]]
        table[size] = (np.cumsum([0] + [each * n for _, each, n in users]), np.array([e for _, e, _ in users]),
                       first[[p for p, _, _ in users]])

    def run(batches):
        for batch in batches:
            size = batch.column("size").to_numpy(zero_copy_only=False)
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            sequence, place = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for s in np.unique(size):
                mine = size == s
                begins, each, base = table[int(s)]
                at = np.searchsorted(begins, rank[mine], "right") - 1
                index = rank[mine] - begins[at]
                sequence[mine] = base[at] + index // each[at]
                place[mine] = int(s) * _PLACES + index % each[at]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence), pa.array(place)],
                                             [*batch.schema.names, "sequence_id", "place"])
    return run


def pack(pieces: DataFrame, length: int = LENGTH, unit: int = UNIT) -> DataFrame:
    """The columns of ``pieces`` (length, at most ``length`` each) with ``sequence_id`` and ``offset`` added.

    Sequences hold at most ``length`` tokens, their pieces lie one after the other from 0. Columns of ``pieces`` named
    sequence_id, offset, size, rank, salt or place are replaced. An empty table gives an empty one.
    """
    unit = min(unit, length)
    rows = pieces.drop("sequence_id", "offset", "size", "rank", "salt", "place").withColumn(
        "size", (F.least(F.ceil(F.col("length") / unit), F.lit(length // unit)) * unit).cast("long"))
    rows = staged(rows, "packing")
    found = sorted(tuple(r) for r in rows.groupBy("size").count().collect())  # at most length / unit rows
    classes = np.array([s for s, _ in found], np.int64)
    plan = cutting_plan(classes // unit, np.array([n for _, n in found], float), length // unit)

    # ranks within a class: numbered in groups of bounded size, then shifted by what the groups before them hold
    groups = sum(n for _, n in found) // _RANKED + 1
    keys = [c for c in rows.columns if c != "size"]
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    before = rows.groupBy("size", "salt").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("size").orderBy("salt")) - F.col("count")).drop("count")
    number = F.row_number().over(Window.partitionBy("size", "salt").orderBy(*keys)) - 1
    ranked = rows.withColumn("number", number).join(before, ["size", "salt"]).withColumn(
        "rank", F.col("before") + F.col("number")).drop("before", "number", "salt")
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema)
    placed = staged(ranked.mapInArrow(_places(classes, plan), f"{kind}, sequence_id long, place long"), "packing")
    ahead = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)).cast("long")).drop(
        "size", "rank", "place")


def pack_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of all ``documents`` with their sequence, offset and a checksum of their token ids."""
    pieces = token_pieces(documents, tokenizer_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of a table folder packed into sequences; ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    name = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), name)
