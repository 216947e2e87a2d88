"""Quality scores of documents from a linear model over hashed word n-grams.

Single words and pairs of neighbours are hashed to a fixed number of cells. Runs of signs count as words, letters keep
their case, and a word said twice in a row is the same pair whatever the word, since all this tells of quality. A
logistic regression over the shares of the cells learns from labelled documents one by one, with
follow-the-regularised-leader updates: each weight has a learning rate of its own, and weights that earn nothing stay at
zero. Scoring adds up the weights of a text's cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import WordHasher, mix, read_table, staged, text_session

CELLS = 1 << 18
MAX_EXAMPLES = 20_000  # labelled documents learned from, chosen by hash; more labels hardly change the weights
PASSES = 5
RATE, SMOOTHING, SPARSITY, SHRINKAGE = 1.0, 1.0, 1e-3, 1e-3  # usually named alpha, beta, lambda 1 and lambda 2
SCALE = 10.0  # of the shares, which are small numbers
GOOD = 0.3  # least score of a good document

_PAIR = np.uint64(0x9E3779B97F4A7C15)


class SignHasher(WordHasher):
    """Hashes runs of letters and digits, and runs of other visible signs, to 64 bits; letters keep their case."""

    def __init__(self) -> None:
        super().__init__()
        with np.errstate(over="ignore"):
            self.letter = mix(np.arange(1, 257, dtype=np.uint64))
        self.kind = np.full(256, 2, np.int8)  # 0 for space, 1 for letters and digits, 2 for signs
        self.kind[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
        self.kind[self.space] = 0

    def _segment(self, raw):
        kind = self.kind[raw]
        edge = np.flatnonzero(np.diff(np.concatenate(([-1], kind, [-1]))))
        start, end = edge[:-1], edge[1:]
        word = kind[start] > 0
        start, end = start[word], end[word]
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.letter[raw] * self.up[: len(raw)], out=total[1:])
        return start, mix((total[end] - total[start]) * self.down[start] + (end - start).astype(np.uint64))


def text_cells(texts: list[str | None], hasher: SignHasher) -> tuple[np.ndarray, np.ndarray]:
    """(text index, cell) of every word and every pair of neighbouring words; texts keep apart."""
    data = [(t or "").encode() for t in texts]
    start, word = hasher(b"\n".join(data))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in data]), start, "right")
    with np.errstate(over="ignore"):
        pairs = np.where(word[1:] == word[:-1], _PAIR, mix(word[:-1] * _PAIR + word[1:]))
    near = text[1:] == text[:-1]
    cells = np.concatenate((word, pairs[near])) & np.uint64(CELLS - 1)
    return np.concatenate((text, text[1:][near])), cells.astype(np.int64)


def _examples(batches):
    hasher = SignHasher()
    for batch in batches:
        text, cell = text_cells(batch.column("text").to_pylist(), hasher)
        found, uses = np.unique(text * CELLS + cell, return_counts=True)
        cuts = np.searchsorted(found, np.arange(batch.num_rows + 1) * CELLS)
        share = SCALE * uses / np.repeat(np.add.reduceat(np.append(uses, 0), cuts[:-1]), np.diff(cuts)) if len(uses) else uses
        lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(v, k)) for v, k in (
            (found % CELLS, pa.int32()), (share, pa.float32()))]
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("good"), *lists],
                                         ["place", "good", "cells", "shares"])


class Leader:
    """Logistic regression with follow-the-regularised-leader updates; the last cell is the constant."""

    def __init__(self) -> None:
        self.slope, self.energy = np.zeros(CELLS + 1), np.zeros(CELLS + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        slope = self.slope[at]
        rate = (SMOOTHING + np.sqrt(self.energy[at])) / RATE + SHRINKAGE
        return -np.sign(slope) * np.maximum(np.abs(slope) - SPARSITY, 0) / rate

    def learn(self, cells: np.ndarray, shares: np.ndarray, good: bool) -> None:
        at, x = np.append(cells, CELLS), np.append(shares, 1.0)
        w = self.weights(at)
        change = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - good) * x
        before = self.energy[at]
        self.energy[at] = before + change * change
        self.slope[at] += change - (np.sqrt(self.energy[at]) - np.sqrt(before)) / RATE * w


def _train(batches):
    leader = Leader()
    for batch in batches:
        ends = batch.column("cells").offsets.to_numpy()
        cells, shares = (batch.column(c).values.to_numpy() for c in ("cells", "shares"))
        for a, b, good in zip(ends, ends[1:], batch.column("good").to_pylist()):
            leader.learn(cells[a:b], shares[a:b], good)
    weights = leader.weights()
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["cell", "weight"])


def learn(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Weights of all cells and the constant, from ``documents`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    At most ``max_examples`` labels are used, chosen and ordered by a hash of their doc_id. The examples pass one after
    the other through one task, which holds the weights only. NULL labels, and labels without a document, teach
    nothing; without any, all weights are 0.
    """
    text_session(documents.sparkSession)
    place = F.xxhash64("doc_id")
    chosen = labels.where("quality is not null").select("doc_id", place.alias("place"), (F.col("quality") == 1).alias(
        "good")).orderBy("place", "doc_id", "good").limit(max_examples)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "good", "text")
    examples = staged(rows.mapInArrow(_examples, "place long, good boolean, cells array<int>, shares array<float>"),
                      "classifier")
    passes = examples.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
    ordered = passes.repartition(1).sortWithinPartitions("pass", "place", "good")
    found = ordered.select("good", "cells", "shares").mapInArrow(_train, "cell long, weight double").toPandas()
    weights = np.zeros(CELLS + 1)
    weights[found["cell"]] = found["weight"]
    return weights


def _score(weights: np.ndarray):
    def run(batches):
        hasher = SignHasher()
        for batch in batches:
            text, cell = text_cells(batch.column("text").to_pylist(), hasher)
            n = batch.num_rows
            total = np.bincount(text, weights[cell], n) / np.maximum(np.bincount(text, minlength=n), 1)
            score = 1 / (1 + np.exp(-np.clip(SCALE * total + weights[CELLS], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])
    return run


def score(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """The columns of ``texts`` (one named text) with ``score`` from 0 to 1 added, higher for better quality.

    NULL and empty texts get the score of the constant alone. A column named score is replaced.
    """
    text_session(texts.sparkSession)
    rows = texts.drop("score")
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_score(weights), f"{kind}, score double")


def scored_documents(spark, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = score(docs.select("doc_id", "text"), learn(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
