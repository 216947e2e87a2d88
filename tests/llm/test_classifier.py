"""Quality scores on held-out documents and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import medium, spark
from vigil.llm import classifier


def test_held_out_documents_are_ranked_by_quality(spark, medium):
    found = classifier.scored_documents(spark, medium)
    assert found.count() == spark.read.parquet(f"{medium}/documents.parquet").count()
    rows = found.where("held_out").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_texts_and_labels(spark):
    texts = ["Good plain words here.", "### !!! ### bad", None, "", " \n", "x" * 3_000_000, "Good plain words here."]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1), (99, 0), (0, 1)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in classifier.score(docs, classifier.learn(docs, labels)).collect()}
    assert found[0] == found[6] > found[2] == found[3] == found[4] > found[1]
    assert all(0 <= s <= 1 for s in found.values())
    unlearned = classifier.learn(docs, labels.limit(0))
    assert not unlearned.any() and {r.score for r in classifier.score(docs, unlearned).collect()} == {0.5}
    assert classifier.score(docs.limit(0), unlearned).count() == 0


def test_scores_do_not_depend_on_the_batch():
    rng = np.random.default_rng(1)
    weights, hasher = rng.normal(size=classifier.CELLS + 1), classifier.SignHasher()
    texts = ["a b  c!", None, "d", "a a a", "", "é(x)"]
    text, cell = classifier.text_cells(texts, hasher)
    for i, t in enumerate(texts):
        alone = classifier.text_cells([t], hasher)[1]
        assert np.isclose(weights[cell[text == i]].sum(), weights[alone].sum())
    assert len(classifier.text_cells(["a b  c!"], hasher)[1]) == 4 + 3
