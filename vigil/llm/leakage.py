"""Benchmark items that leaked into documents.

An item is a few dozen words, a document may have thousands, so their similarity as sets says nothing; what counts is
how much of the item the document contains. Each item is sketched by its smallest run hashes. Items are partitioned by
size, and a partition's sketches are long enough that a document containing the required share of an item must hold a
sketched run. Such meetings are then checked on the runs themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import read_table, staged, text_session

WIDTH = 5
PERCENT = 75
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, which stand without blanks between words.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and line breaks do not matter.

    In scripts without blanks between words, each character counts as a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _runs(words: Column, width: int, make) -> Column:
    """``make`` of every ``width`` successive words; NULL where there are fewer words."""
    return F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: make(*[words[i + k] for k in range(width)])))


def _runs_of(words: Column, widths: list[int], make) -> Column:
    """The runs of every width in one array."""
    return F.flatten(F.filter(F.array(*[_runs(words, n, make) for n in widths]), lambda r: r.isNotNull()))


def _text_of(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def item_sketches(items: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``item, runs, gram``: the runs of each item and, one per row, the hashes of its sketch.

    Sizes are partitioned by powers of two. An item of n runs may miss ``percent`` by at most n * (1 - percent / 100)
    runs; the sketches of a partition hold one more than its largest item may miss. An item of fewer than ``width`` words
    is one run of all its words.
    """
    runs = items.select(F.col("item_id").alias("item"), plain_words(F.col("text")).alias("words")).select(
        "item", F.array_distinct(F.coalesce(_runs(F.col("words"), width, _text_of), F.array(
            F.concat_ws(" ", "words")))).alias("runs")).where("runs[0] != ''")
    upper = F.pow(F.lit(2), F.ceil(F.log2(F.size("runs")))).cast("int")
    length = F.floor(upper * (100 - percent) / 100).cast("int") + 1
    # hashed like the documents' runs, word by word; words that a short run lacks are NULL and do not change the hash
    hashes = F.transform("runs", lambda r: F.xxhash64(*[F.get(F.split(r, " "), F.lit(k)) for k in range(width)]))
    return runs.select("item", "runs", F.explode(F.slice(F.sort_array(hashes), F.lit(1), length)).alias("gram"))


def contained_items(documents: DataFrame, items: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, item_id, containment`` for each document that has at least ``percent`` % of an item's word runs.

    Words are compared without case and punctuation. Items of fewer than ``width`` words must occur as a whole. NULL
    and empty texts on either side match nothing. Rows that repeat a doc_id or an item_id are matched each for itself, and the best match
    of the two ids is returned. Rows without a doc_id are never reported. Other columns are ignored.
    """
    text_session(documents.sparkSession)
    sketches = staged(item_sketches(items, width, percent), "leakage")
    # at most ``width`` numbers: the lengths of short items, and the width of all other runs
    length = F.size(F.split(F.col("runs")[0], " "))
    widths = sorted({width, *(r.n for r in sketches.select(length.alias("n")).distinct().collect())})
    docs = documents.where("doc_id is not null").select("doc_id", plain_words(F.col("text")).alias("words"))
    grams = docs.select("doc_id", F.explode(_runs_of(F.col("words"), widths, F.xxhash64)).alias("gram"))
    # Spark broadcasts the sketches while they are small by its own threshold, and shuffles both sides otherwise
    met = staged(grams.join(sketches.select("gram", "item"), "gram").select("doc_id", "item").distinct(), "leakage")

    suspects = documents.join(met.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", plain_words(F.col("text")).alias("words")).select(
        "doc_id", F.array_distinct(_runs_of(F.col("words"), widths, _text_of)).alias("own"))
    pairs = suspects.join(met, "doc_id").join(sketches.select("item", "runs").distinct(), "item")
    share = F.size(F.array_intersect("runs", "own")) / F.size("runs")
    return pairs.select("doc_id", F.col("item").alias("item_id"), share.alias("containment")).where(
        F.col("containment") * 100 >= percent).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment"))


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no item, columns unchanged."""
    leaked = contained_items(documents, items).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)


def leaked_documents(spark, folder: str) -> DataFrame:
    """Documents of a table folder that contain benchmark items, one row for each of them."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
