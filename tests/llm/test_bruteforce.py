"""Corpus operators against plain Python versions of the same definitions, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.conftest import spark
from tests.llm.test_operators import DOCS, brute_force_groups, prose
from vigil.llm import leakage, secrets, similar, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def runs(text: str | None, width: int) -> set:
    w = re.findall("[a-z0-9]+", (text or "").lower())
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if width else set()


def test_leaks_equal_comparing_every_item_with_every_document(spark):
    items: list = [None, "", "?!", "three short words", *(" ".join(prose(i, 4 + 3 * i)) for i in range(12))]
    texts: list = [None, "", "Three SHORT words.", "three words, short"]
    rng = random.Random(5)
    for k in range(4, len(items)):
        w = items[k].split()
        for part in (0.6, 0.8, 1.0):  # the beginning of an item inside other text
            inside = " ".join(w[:round(part * len(w))]).upper()
            texts.append(" ".join(prose(rng.randrange(999, 9999), 30)) + f"\n{inside}! " + " ".join(prose(k + 500, 20)))
    expected = {}
    for i, item in enumerate(items):
        width = min(5, len(re.findall("[a-z0-9]+", (item or "").lower())))
        wanted = runs(item, width)
        for d, text in enumerate(texts):
            share = len(wanted & runs(text, width)) / len(wanted) if wanted else 0
            if 100 * share >= 75:
                expected[d, i] = round(share, 9)
    # repeated rows, a row without a key, and a column named like one of the operator's own
    docs = spark.createDataFrame([*enumerate(texts), (2, texts[2]), (None, texts[2])], DOCS).withColumn("item", F.lit("x"))
    bench = spark.createDataFrame([*enumerate(items), (3, items[3])], "item_id long, text string")
    found = leakage.contained_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in found} == expected and len(found) == len(expected)
    leaked = {d for d, _ in expected}
    left = leakage.without_leaks(docs, bench)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None, *range(len(texts))} - leaked
    assert leakage.contained_items(docs, bench.limit(0)).count() == leakage.contained_items(docs.limit(0), bench).count() == 0


def test_patterned_secrets_equal_plain_searches(spark):
    # every credential here is made up for the test
    rng = random.Random(3)
    pieces = ["password=", "Api_Key: ", '"token" : "', "secret", "AKIA", "AKIA" + "Q7" * 8, "0a1b2c" * 4, "0a1b2c" * 3 + "d",
              "hunter2hunter2", "abc", " ", "\n", '"', "é𝄞", "passwd='", "x-y.z/==", "="]
    texts = [None, "", *("".join(rng.choices(pieces, k=12)) for _ in range(300))]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], DOCUMENTS)
    found = {r.doc_id: {tuple(s) for s in r.spans if s.kind != "literal"} for r in secrets.find_secrets(docs).collect()}
    clean = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    for i, text in enumerate(texts):
        t = text or ""
        expected = {("assign", *m.span()) for m in assign.finditer(t) if len(m[2]) >= 6}
        expected |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20}
        expected |= {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24}
        assert found[i] == expected
        assert all(t[s:e] not in clean[i].text for _, s, e in expected)
        assert clean[i].n_chars == (None if text is None else len(clean[i].text))
    assert secrets.redact_secrets(docs).count() == len(rows) + 1


def test_archived_payloads_equal_plain_digests(spark, tmp_path):
    html = [None, "", "<p>a</p>", "<p>é𝄞</p>\r\n\r\n", "<p>a</p>", "WARC/1.1\r\n", "x" * 300_000, "<p>a</p>", None]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").withColumn("archive", F.lit("x"))
    archives = warc.write_archives(pages, f"{tmp_path}/streams")
    read = warc.read_records(warc.normalise_archives(archives, f"{tmp_path}/records"))
    last = {h or "": i for i, h in enumerate(html)}
    expected = set()
    for i, h in enumerate(html):
        payload, first = (h or "").encode(), last[h or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add((i, len(payload), digest, "response" if i == first else "revisit", None if i == first else first))
    assert sorted(map(tuple, read.collect())) == sorted(expected)


def test_one_document_of_each_group_stays(spark):
    texts: list = [None, "", "a b", *(" ".join([*prose(i // 3, 60), *["new"] * (i % 3)]) for i in range(12)), "A  b"]
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = similar.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, group) in brute_force_groups(texts).items() if i == group}
