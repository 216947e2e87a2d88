"""Secret scan: plain patterns, and assignments read as name-literal pairs.

The patterns find keyed assignments, cloud access keys and long hex runs. The lexer reads source and configuration
syntax (``name = "x"``, ``name: x``, ``"name": "x"``, ``NAME=x``), follows names that were given a literal earlier in
the text, and reports a literal when the name it ends up in is a sensitive one and the literal looks like a secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import DOCUMENT_COLUMNS, read_table, text_session

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "literal")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts of names that hold secrets, with how strongly each speaks for one.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "accesskey": 1.0, "privatekey": 1.0, "secretkey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8,
    "authkey": 0.9, "encryptionkey": 0.9, "signingkey": 0.9, "clientsecret": 1.0, "connectionstring": 0.7,
}
#: Literals that stand where a secret will be.
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|undefined|changeme|example|placeholder|redacted|"
                         r"todo|test|your[_-].*|<.*>|\[.*\]|\$\{.*\}|%\(.*\)s|\{\{.*\}\})$")
# Every keyword of ASSIGN, and every name in SENSITIVE, holds one of these; a text without them skips the search.
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_NAME_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "connection")
_VALUE = re.compile(r"""[ \t]*(?::=|=>|==?|:)[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|"""
                    r"""([A-Za-z_][\w.]*)(?![\w/+=-])|([^\s"',;#(){}\[\]]+))""", re.ASCII)
_NAME = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*)["'\]]{0,2}$""", re.ASCII)
_OPERATOR = re.compile(r"[:=]")
# What belongs to a literal without quotes beyond its first word, up to the next pair of a query string or list.
_REST = re.compile(r"""(?:(?![&:][\w.-]+[:=])[^\s"',;#(){}\[\]])*""", re.ASCII)
_NAME_LENGTH = 120


def name_weight(name: str) -> float:
    """How sensitive a name is: its words, alone and in pairs, against ``SENSITIVE``."""
    parts = [p.lower() for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+", name)]
    return max((SENSITIVE.get(w, 0.0) for w in parts + [a + b for a, b in zip(parts, parts[1:])]), default=0.0)


def literal_weight(literal: str) -> float:
    """How much a literal looks like a secret, 0 to 1: length and spread of its characters, placeholders 0."""
    n = len(literal)
    if n < 6 or PLACEHOLDER.match(literal) or any(c.isspace() for c in literal):
        return 0.0
    spread = -sum(k / n * math.log2(k / n) for k in Counter(literal).values())
    return min(1.0, spread / 3)


def name_literal_pairs(text: str):
    """``(name, start, end)`` of the literal each assignment gives its name, through names assigned before."""
    known: dict[str, tuple[int, int]] = {}
    at = 0
    while operator := _OPERATOR.search(text, at):
        at = operator.end()
        name = _NAME.search(text[max(0, operator.start() - _NAME_LENGTH) : operator.start()].rstrip(" \t"))
        value = name and _VALUE.match(text, operator.start())
        if not value:
            continue
        group = value.lastindex
        span = value.span(group)
        if group == 3:  # a bare name: what it stands for, else itself as a configuration value
            span = known.get(value[3], span)
        at = max(at, value.end())
        known[name[1]] = span
        yield name[1], *span


def _sensitive_literals(text: str, threshold: float) -> set[tuple[int, int, bool]]:
    """``(start, end, likely)`` of each literal with a sensitive name, and whether it looks like a secret by itself."""
    found = set()
    start = end = 0
    for name, s, e in name_literal_pairs(text):
        weight = name_weight(name)
        if not weight or start <= s and e <= end:
            continue
        e = _REST.match(text, e).end()
        likely = weight * literal_weight(text[s:e]) >= threshold
        found.add((s, e, likely))
        if likely:
            start, end = s, e
    return found


def secret_spans(text: str | None, threshold: float = 0.5) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` of one text in code points, by start, then kind; NULL reads as empty."""
    if not text:
        return []
    lower = text.lower()
    spans = []
    if any(hint in lower for hint in _ASSIGN_HINTS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if any(hint in lower for hint in _NAME_HINTS):
        taken = sorted((s, e) for _, s, e in spans)
        k = reach = 0
        for s, e, likely in sorted(_sensitive_literals(text, threshold)):
            while k < len(taken) and taken[k][0] <= s:
                reach = max(reach, taken[k][1])
                k += 1
            # the rest of a literal that a pattern found in part is secret too, whatever it looks like
            if e > reach and (likely or reach > s):
                spans.append(("literal", s, e))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _find(batches):
    for batch in batches:
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t)]
                 for t in batch.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` with one row per row of ``documents``; spans hold kind, start and end in code points.

    NULL and empty texts have no spans. Repeated rows are scanned each for itself; other columns are ignored.
    """
    text_session(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        _find, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact(text: str | None, mark: str = "[redacted]") -> str | None:
    """``text`` with every secret replaced by ``mark``; overlapping spans are replaced together."""
    spans = secret_spans(text)
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        elif end > at:
            pass
        at = max(at, end)
    return "".join([*out, text[at:]])


def _redact(batches):
    for batch in batches:
        texts = [redact(t) for t in batch.column("text").to_pylist()]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, lang, source, n_chars) with secrets replaced in the text and n_chars counted anew.

    Every row stays. ``n_chars`` of a NULL text is NULL.
    """
    text_session(documents.sparkSession)
    docs = documents.select(*DOCUMENT_COLUMNS)
    return docs.mapInArrow(_redact, docs.schema).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _joined(spans):
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in every document of a table folder: counts of each base kind, a digest of them, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
