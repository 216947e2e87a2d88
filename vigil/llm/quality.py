"""Quality rules learned from labelled documents.

Base statistics give every document a few numbers. Sequential covering then learns an ordered list of rules, each a
conjunction of thresholds that picks out low-quality documents: a rule grows by the threshold that gains most on the
labelled rows it covers, is pruned on rows kept apart, and removes what it covers before the next one grows. The rules
become one conditional Spark expression. Spark counts labelled rows by feature and bin; only those counts, whose
number does not depend on the data, reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import let, read_table, staged, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words

BINS = 64  # thresholds tried for each feature
MAX_RULES, MAX_CONDITIONS = 8, 3
MIN_PRECISION = 0.9

#: What rules may look at, as SQL over the statistics.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "double(n_dup_lines)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "words": "double(n_words)",
}


class Condition(NamedTuple):
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


def _repeated(runs: Column) -> Column:
    """Words covered by three-word runs that occur twice or more, from the runs' hashes in order."""
    def positions(sorted_runs):
        twice = F.filter(sorted_runs, lambda x, k: (x.h == F.get(sorted_runs, k - 1).h)
                         | (x.h == F.get(sorted_runs, k + 1).h))
        return F.sort_array(F.transform(twice, lambda x: x.i))

    def covered(at):
        gaps = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)

    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), let(let(placed, positions), covered)).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and base statistics for each row of ``documents`` (doc_id, text); NULL text has no words.

    Runs of three words are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = documents.select("doc_id", words(F.col("text")).alias("words"), lines.alias("lines"), (
        F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    w = F.col("words")
    runs = F.when(F.size(w) >= 3, F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                                              lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))
    rows = rows.withColumn("runs", F.coalesce(runs, F.array().cast("array<bigint>")))
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated(F.col("runs")).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Information gained on the low-quality rows that a rule still covers after a further condition."""
    (bad, good), (b, g) = before, after
    return b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``."""
    return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c <= value)) if cuts else F.lit(0)


def learn_rules(examples: DataFrame) -> list[tuple[Condition, ...]]:
    """Ordered rules for low quality from ``examples``: the statistics, with ``low`` true for low quality.

    A third of the rows, by hash of their values, prunes the rules that the others grow. Without rows of both kinds
    there are no rules.
    """
    names, values = list(FEATURES), [F.expr(sql) for sql in FEATURES.values()]
    cuts = examples.agg(*[F.percentile_approx(c, [k / BINS for k in range(BINS + 1)], 10_000) for c in values]).first()
    cuts = [sorted(set(c or [])) for c in cuts]
    bins = F.array(*[_bin(value, cut) for value, cut in zip(values, cuts)])
    rows = staged(examples.select("low", bins.alias("bins"),
                                  (F.pmod(F.xxhash64(*examples.columns), F.lit(3)) == 0).alias("apart")), "quality")

    def holds(condition):
        f, at_least, k = condition
        return F.col("bins")[f] > k if at_least else F.col("bins")[f] <= k

    def all_of(conditions):
        return reduce(lambda a, b: a & b, map(holds, conditions), F.lit(True))

    rules, left = [], F.lit(True)
    while len(rules) < MAX_RULES:
        rule, covered = [], None
        while len(rule) < MAX_CONDITIONS:
            counts = rows.where(~F.col("apart") & left & all_of(rule)).select("low", F.posexplode("bins")).groupBy(
                "pos", "col").agg(F.count_if("low").alias("bad"), F.count_if(~F.col("low")).alias("good")).collect()
            total = tuple(sum(r[k] for r in counts if r["pos"] == 0) for k in ("bad", "good"))
            if not total[0] or not total[1]:
                break
            best = (0.0, None)
            for f, cut in enumerate(cuts):
                for k in range(len(cut)):
                    upper = tuple(sum(r[x] for r in counts if r["pos"] == f and r["col"] > k) for x in ("bad", "good"))
                    for at_least, part in ((True, upper), (False, (total[0] - upper[0], total[1] - upper[1]))):
                        best = max(best, (_gain(total, part), (f, at_least, k)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
        if not rule:
            break
        # prune: of the rule's beginnings, the one that does best on the rows kept apart
        ends = range(1, len(rule) + 1)
        scores = rows.where(left).agg(*[F.count_if(all_of(rule[:n]) & side & kind) for n in ends for side in (
            F.col("apart"), F.lit(True)) for kind in (F.col("low"), ~F.col("low"))]).first()
        worth = []
        for n in ends:
            b, g, all_b, all_g = scores[4 * n - 4 : 4 * n]
            worth.append(((b - g) / (b + g) if b + g else -1.0, -n, all_b / max(1, all_b + all_g)))
        value, n, precision = max(worth)
        if precision < MIN_PRECISION or value < 2 * MIN_PRECISION - 1:
            break
        rule = rule[: -n]
        rules.append(rule)
        left = left & ~all_of(rule)
    return [tuple(Condition(names[f], up, float(cuts[f][k])) for f, up, k in rule) for rule in rules]


def first_rule(rules: list[tuple[Condition, ...]]) -> Column:
    """Number of the first rule that holds, from 1, or 0: the decision list as one conditional expression."""
    if not rules:
        return F.lit(0)
    cases = F
    for k, rule in enumerate(rules, 1):
        cases = cases.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), k)
    return cases.otherwise(0)


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for each row of ``documents``, with rules learned from ``labels`` (doc_id, quality).

    ``rule`` is the number of the rule that rejects a document, or 0. Labels that are NULL or name no document are left
    out; documents that fail the base limits are rejected and teach nothing. Without labels only these limits count.
    """
    stats = staged(text_statistics(documents).withColumn("base_failed", base_failed()), "quality")
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("low"))
    rules = learn_rules(stats.where(~F.col("base_failed")).drop("base_failed").join(known, "doc_id"))
    return stats.withColumn("rule", first_rule(rules)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality statistics and verdict for every document of a table folder."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
