"""Vocabulary differences between sources against a plain version with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import spark
from vigil.llm import divergence

ROWS = "text string, lang string, source string"


def plain(rows):
    docs = [(t or "", lang or "", source or "") for t, lang, source in rows]
    found = set()
    for lang in {d[1] for d in docs}:
        uses, documents = {}, Counter()
        for text, _, source in (d for d in docs if d[1] == lang):
            terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
            uses.setdefault(source, Counter()).update(terms)
            documents.update(set(terms))
        kept = [t for t, n in documents.items() if n >= 3]

        def frequencies(counts):
            total = sum(counts[t] for t in kept)
            return [1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept]

        p = {s: frequencies(c) for s, c in uses.items()}
        q = frequencies(sum(uses.values(), Counter()))

        def ranked(values, part, source, top=None):
            order = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:top]
            found.update((lang, source, part, item, value, k) for k, (item, value) in enumerate(order, 1))

        for s in uses:
            ranked([(o, sum((a - b) ** 2 // b for a, b in zip(p[s], p[o]))) for o in uses if o != s], "pair", s)
            ranked([(t, (a - b) ** 2 // b) for t, a, b in zip(kept, p[s], q) if uses[s][t] and a > b], "term", s, 200)
    return found


def corpus():
    rng = random.Random(4)
    # many terms share their first 4, 8, 16 or 32 bytes, so that every level discards some
    stems = ["", "anti", "überhaupt", "donaudampfschiff", "x" * 31, "y" * 40]
    terms = [s + "".join(rng.choices("abcé", k=rng.randint(1, 4))) for s in stems for _ in range(60)]
    rows = [(rng.choice([" ", "\n", "7"]).join(rng.choices(terms, k=rng.randint(0, 90))).title(), rng.choice(["en", "fr", None]),
             rng.choice(["a", "b", "c", "é"])) for _ in range(80)]
    return rows + rows[:5] + [(None, "en", "nothing"), ("", "it", "alone"), ("123", "it", None), (None, None, None)]


def test_divergence_equals_a_plain_version(spark):
    rows = corpus()
    table = spark.createDataFrame(rows, ROWS).withColumn("term", F.lit("clash")).withColumn("p", F.lit(1)).repartition(3)
    found = [tuple(r) for r in divergence.source_divergence(table).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_texts_longer_than_a_block_count_the_same(spark, monkeypatch):
    rows = corpus()
    monkeypatch.setattr(divergence, "_BLOCK", 300)
    found = divergence.source_divergence(spark.createDataFrame(rows, ROWS)).collect()
    assert {tuple(r) for r in found} == plain(rows)
