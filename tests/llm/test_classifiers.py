"""Language, quality and toxicity models: held-out accuracy, and defined results for odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinreg.llm import gru, jobs, language, quality, toxicity

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "12 34"), (5, "word " * 200_000), (6, "same text"), (6, "same text")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented rows: nulls, empty and very long texts, repeats, and columns with clashing names."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"lang": F.lit("xx"), "score": F.lit("mine"), "_y": F.lit(1)})


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    rows = jobs.document_languages(spark, mid_dir).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_quality_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = jobs.document_quality(spark, mid_dir).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.9


def test_toxicity_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = jobs.document_toxicity(spark, mid_dir).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.toxic == r.predicted for r in rows]) > 0.85


def test_toxic_passages_anywhere_in_long_texts_are_learned(spark):
    """Invented words: the toxic texts differ from the clean ones in one place only."""
    draw, rows = random.Random(3), []
    for i in range(120):
        words = [f"w{draw.randrange(300)}" for _ in range(1000)]
        words[50:53] = ["vile", "zork", "grub"] if i % 2 else words[50:53]
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 80").select("doc_id", "toxic"))
    found = toxicity.score(docs.where("doc_id >= 80"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in found]) > 0.9


def test_odd_rows_have_defined_results(spark, mid_dir, odd_docs):
    docs, labels = spark.read.parquet(f"{mid_dir}/documents.parquet"), spark.read.parquet(f"{mid_dir}/labels.parquet")
    found = language.identify(odd_docs, language.fit(docs)).collect()
    assert len(found) == len(ODD) and [r.lang_pred for r in found if r.doc_id < 5] == ["und"] * 4
    rated = quality.score(odd_docs, quality.fit(docs, labels), to="rate").collect()
    assert len(rated) == len(ODD) and all(0 <= r.rate <= 1 for r in rated) and rated[0].rate == rated[1].rate
    toxic = toxicity.score(odd_docs, toxicity.fit(docs, labels), to="rate").collect()
    assert len(toxic) == len(ODD) and [r.rate < 1e-9 for r in toxic[:3]] == [True] * 3


def test_without_labels_there_is_no_model(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert language.fit(odd_docs.where("false")) is None
    assert quality.fit(odd_docs, none) is None and toxicity.fit(odd_docs, none) is None
    assert language.identify(odd_docs, None).where("lang_pred = 'und'").count() == len(ODD)


def test_network_gradients_match_differences():
    rng, p = np.random.default_rng(0), gru.new_parameters()
    words, spelled, sizes = rng.integers(0, 50, (3, 6)), rng.integers(0, 9, (3, 6)), rng.integers(0, 5, 9)
    chars = rng.integers(0, 40, sizes.sum())
    words[:, 0] = 7
    y, weight = np.array([1, 0, 1], np.float32), np.ones(3, np.float32)

    def loss() -> float:
        out = gru.gradients(p, words, spelled, chars, sizes, y, weight)[1].astype(float)
        return float(np.mean(np.log1p(np.exp(out)) - y * out))

    exact = gru.gradients(p, words, spelled, chars, sizes, y, weight)[0]
    for name in p:
        at = np.unravel_index(np.abs(exact[name]).argmax(), p[name].shape)
        kept, step = p[name][at], 1e-2
        p[name][at] = kept + step
        up = loss()
        p[name][at] = kept - step
        down = loss()
        p[name][at] = kept
        assert abs((up - down) / (2 * step) - exact[name][at]) < 0.02 * abs(exact[name][at]) + 1e-4, name


def test_codewords_differ():
    for n in (1, 2, 4, 5, 30):
        assert len({tuple(c) for c in language.codewords(n)}) == n
