"""Language identification of texts that may mix languages.

Each text is cut into short windows. A model of letter trigrams gives every window its likelihood in each language,
and expectation-maximisation finds the proportions of languages that explain the windows best. Languages enter the
set of a text only while they raise the likelihood by more than they cost (a Bayesian information criterion).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import DOCUMENT_COLUMNS, read_table, text_session

UNDETERMINED = "und"
CELLS = 1 << 15  # trigrams are counted by hash in so many cells for each language
WINDOW = 16  # trigrams in a window
_STEPS = 12
_CHARS = 1 << 20  # characters worked on at a time

_LETTERS: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter; built once per worker."""
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _LETTERS


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, cell) of each letter with its two neighbours; anything but a letter reads as a gap."""
    lower = [t.lower() for t in texts]
    codes = np.frombuffer("\0".join(["", *lower, ""]).encode("utf-32-le", "replace"), np.uint32)
    own = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lower])  # each text with the gap before it
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
    middle = np.flatnonzero(codes[1:-1])
    code = codes[middle] * np.uint32(0x9E3779B1) + codes[middle + 1] * np.uint32(0x85EBCA77) + (
        codes[middle + 2] * np.uint32(0xC2B2AE3D))
    return own[middle + 1], ((code ^ (code >> np.uint32(15))) & np.uint32(CELLS - 1)).astype(np.int64)


def _slices(texts: list):
    """Index ranges of a batch with about ``_CHARS`` characters each."""
    at = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= _CHARS:
            yield at, i + 1
            at, size = i + 1, 0
    if at < len(texts):
        yield at, len(texts)


def _counts(batches):
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for lang in set(langs):
            mine = [(t or "").replace("\0", " ") for t, x in zip(texts, langs) if x == lang]
            for a, b in _slices(mine):
                total.setdefault(lang, np.zeros(CELLS, np.int64))
                total[lang] += np.bincount(trigrams(mine[a:b])[1], minlength=CELLS)
    for lang, uses in total.items():
        cell = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cell), pa.string()), pa.array(cell, pa.int32()),
                                          pa.array(uses[cell])], ["lang", "cell", "uses"])


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities (cell x language) from all rows of ``labelled`` (text, lang) with a language.

    Tasks count trigrams by cell. At most ``CELLS`` counts per language reach the driver, whatever the input.
    """
    text_session(labelled.sparkSession)
    rows = labelled.select("text", "lang").where("lang is not null and text is not null")
    counts = rows.mapInArrow(_counts, "lang string, cell int, uses long").groupBy("lang", "cell").agg(
        F.sum("uses").alias("uses")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        mine = counts[counts["lang"] == lang]
        table[mine["cell"].to_numpy(), k] += mine["uses"].to_numpy()
    return languages, np.log(table / table.sum(0)).astype(np.float32) if languages else table


def _fit(like: np.ndarray, first: np.ndarray, size: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log likelihood of each text by expectation-maximisation over its windows.

    ``like``: window x language, the largest of a row 1; ``first``, ``size``: a text's windows; ``allowed``: its set.
    """
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(_STEPS):
        part = like * np.repeat(share, size, 0)
        total = part.sum(1, keepdims=True) + 1e-300
        share = np.add.reduceat(part / total, first, 0) / size[:, None]
    total = (like * np.repeat(share, size, 0)).sum(1) + 1e-300
    return share, np.add.reduceat(np.log(total), first)


def mixtures(texts: list[str], table: np.ndarray) -> np.ndarray:
    """Proportions of the languages in each text (text x language); rows of texts without letters are 0."""
    own, cell = trigrams([t.replace("\0", " ") for t in texts])
    out = np.zeros((len(texts), table.shape[1]))
    if not len(own):
        return out
    change = np.concatenate(([True], own[1:] != own[:-1]))
    began = np.flatnonzero(change)
    place = np.arange(len(own)) - np.repeat(began, np.diff(np.append(began, len(own))))
    start = np.flatnonzero(place % WINDOW == 0)
    score = np.add.reduceat(table[cell], start, 0).astype(np.float64)
    like = np.exp(score - score.max(1, keepdims=True))
    text_of = own[start]
    first = np.flatnonzero(np.concatenate(([True], text_of[1:] != text_of[:-1])))
    size = np.diff(np.append(first, len(text_of)))
    full, _ = _fit(like, first, size, np.ones((len(first), table.shape[1])))
    rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1)
    cost = lambda k: 0.5 * k * np.log(size + 1) + 2.0 * (k - 1)
    best, value = _fit(like, first, size, (rank < 1).astype(float))
    value = value - cost(1)
    for k in range(2, table.shape[1] + 1):
        # no log likelihood is above 0, so a text worth more than that less the cost is done, whatever its neighbours
        left = np.flatnonzero(value < -cost(k))
        if not len(left):
            break
        windows = np.repeat(value < -cost(k), size)
        begin = np.cumsum(size[left]) - size[left]
        share, fitted = _fit(like[windows], begin, size[left], (rank[left] < k).astype(float))
        worth = fitted - cost(k)[left]
        better = worth > value[left]
        best[left[better]], value[left[better]] = share[better], worth[better]
    out[text_of[first]] = best
    return out


def _predict(languages: list[str], table: np.ndarray):
    def run(batches):
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names, scores, sets = [], [], []
            for a, b in _slices(texts):
                for share in mixtures(texts[a:b], table) if languages else np.zeros((b - a, 1)):
                    top = int(share.argmax())
                    found = share[top] > 0
                    names.append(languages[top] if found else UNDETERMINED)
                    scores.append(min(1.0, float(share[top])))
                    sets.append([{"lang": languages[k], "share": float(share[k])}
                                 for k in np.argsort(-share, kind="stable") if share[k] > 0])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, kind)],
                [*batch.schema.names, "lang_pred", "score", "languages"])
    return run


def identify(texts: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The columns of ``texts`` (one named text) with ``lang_pred``, ``score`` and ``languages`` added.

    ``score`` is the proportion of the main language. NULL texts and texts without a letter get ``und`` and score 0,
    and so does everything when no language was learned. Columns of ``texts`` with these three names are replaced.
    """
    text_session(texts.sparkSession)
    rows = texts.drop("lang_pred", "score", "languages")
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_predict(*model), f"{kind}, lang_pred string, score double, "
                                             "languages array<struct<lang:string,share:double>>")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(~_held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score",
                        "languages")


def with_language(documents: DataFrame, min_share: float = 0.3) -> DataFrame:
    """The rows of ``documents`` in a recognised language, with ``lang`` set to it.

    Texts without letters, and texts of which no language covers ``min_share``, are left out. Where no row has a
    language to learn from, all rows stay as they are.
    """
    model = learn(documents)
    if not model[0]:
        return documents.select(*DOCUMENT_COLUMNS)
    found = identify(documents.select(*DOCUMENT_COLUMNS), model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_share)).select(
        *[F.col("lang_pred").alias("lang") if c == "lang" else F.col(c) for c in DOCUMENT_COLUMNS])
