"""Helpers shared by the text operators: staged tables, text batches, and hashing of words and shingles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import new_work_dir, prepare, table_path

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Rows in one Arrow batch handed to a Python worker. Texts can be long, so batches are small.
TEXT_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "512"}


def text_session(spark: SparkSession) -> SparkSession:
    """Job settings plus small Arrow batches, which bound a worker's memory when texts are long."""
    prepare(spark)
    for key, value in TEXT_BATCH.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return text_session(spark).read.parquet(table_path(folder, name))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage, and gives every later use the same rows even when executors are lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """Words of a text as an array, split at white space; NULL and blank texts give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


# --- hashing of words and shingles in numpy -------------------------------------------------------------------

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = 1 << 21  # bytes of text hashed at a time: about 50 MB of work arrays


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of splitmix64: spreads every input bit over the 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(n, _ODD, np.uint64)
    base[0] = 1
    inverse = np.full(n, np.uint64(pow(int(_ODD), -1, 1 << 64)), np.uint64)
    inverse[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


class WordHasher:
    """Hashes every white-space separated word of UTF-8 text to 64 bits, A-Z and a-z alike."""

    def __init__(self) -> None:
        with np.errstate(over="ignore"):
            self.up, self.down = _powers(_SEGMENT + 1)
            codes = np.arange(256, dtype=np.uint64)
            codes[65:91] += np.uint64(32)
            self.letter = mix(codes + np.uint64(1))
        self.space = np.zeros(256, bool)
        self.space[[ord(c) for c in SPACES]] = True

    def _segment(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, hash) of each word of one segment that ends at a word's end."""
        gap = self.space[raw]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).view(np.int8)))
        start, end = edge[::2], edge[1::2]
        if not len(start):
            return start, np.zeros(0, np.uint64)
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.letter[raw] * self.up[: len(raw)], out=total[1:])
        return start, mix((total[end] - total[start]) * self.down[start] + (end - start).astype(np.uint64))

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(byte position, hash) of each word, in order; long texts go segment by segment."""
        raw = np.frombuffer(data, np.uint8)
        starts, hashes, at = [], [], 0
        with np.errstate(over="ignore"):
            while at < len(raw):
                stop = min(at + _SEGMENT, len(raw))
                if stop < len(raw):
                    gaps = np.flatnonzero(self.space[raw[at:stop]])
                    if len(gaps):
                        stop = at + int(gaps[-1]) + 1
                    else:  # one word longer than a segment: hash its digest instead
                        rest = np.flatnonzero(self.space[raw[stop:]])
                        stop = stop + int(rest[0]) if len(rest) else len(raw)
                        starts.append(np.array([at]))
                        hashes.append(np.array([digest64(data[at:stop].lower())], np.uint64))
                        at = stop
                        continue
                s, h = self._segment(raw[at:stop])
                starts.append(s + at)
                hashes.append(h)
                at = stop
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return np.concatenate(starts), np.concatenate(hashes)


def digest64(data: bytes) -> int:
    import hashlib

    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


def shingles(words_of_text: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run of all its words."""
    n = len(words_of_text)
    if n == 0:
        return words_of_text
    size = min(n, width)
    with np.errstate(over="ignore"):
        out = np.full(n - size + 1, np.uint64(size), np.uint64)
        for k in range(size):
            out = mix(out * _ODD + words_of_text[k : n - size + 1 + k])
    return out


def hashed_words(batches, column: str = "text"):
    """For each Arrow batch: the batch and a list with each row's word hashes."""
    hasher = WordHasher()
    for batch in batches:
        texts = [t.encode() if t else b"" for t in batch.column(column).to_pylist()]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        starts, hashes = hasher(b"\n".join(texts))
        cut = np.searchsorted(starts, bounds)
        yield batch, [hashes[a:b] for a, b in zip(cut, cut[1:])]
