"""Positive-unlabelled toxicity scoring. The "toxic" words in these texts are made up."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from reportlift.llm.queries import (
    held_out,
    read_corpus_table,
    train_toxicity_model,
    toxicity_scores,
)
from reportlift.llm.toxicity import (
    SparseRows,
    fit_non_negative_pu,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, by_id, make_documents, random_text
from tests.support.compare import collect_rows
from tests.support.samples import sample_dir, table_rows


def test_held_out_precision_and_recall_are_high(spark):
    data_dir = sample_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(data_dir, "labels")}
    rows = collect_rows(toxicity_scores(spark, data_dir))
    assert len(rows) == read_corpus_table(spark, data_dir, "documents").count()
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark):
    docs, labels = (
        read_corpus_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    for expected, actual in zip(
        train_toxicity_model(docs, labels),
        train_toxicity_model(docs.repartition(3), flipped),
    ):
        assert np.array_equal(expected, actual)


def test_detects_unlabelled_toxic_texts_from_few_positives(spark):
    texts = [
        random_text(40, seed, 300) + " zorblat" * (seed % 4 == 0) for seed in range(600)
    ]
    edge_cases = [
        (None, text) for text in [*EDGE_CASE_TEXTS, random_text(100_000, 1, 300)]
    ]
    docs = make_documents(
        spark, [*enumerate(texts), *edge_cases, *[(1, texts[1])] * 300]
    ).withColumn("toxicity", lit("old"))
    positives = make_documents(
        spark, [(None, ""), (0, ""), *((doc_id, "") for doc_id in range(0, 600, 20))]
    )
    scored = collect_rows(
        score_toxicity(docs, train_toxicity(docs, positives, 0.25, max_unlabelled=400))
    )
    assert len(scored) == 900 + len(edge_cases)
    assert all(
        (row["toxicity"] >= 0.5) == ("zorblat" in (row["text"] or "")) for row in scored
    )


def test_negative_class_risk_stays_non_negative():
    # Every example has its own feature, so an uncorrected risk would be unbounded below.
    features = SparseRows(np.arange(100), np.arange(100), np.ones(100), 100)
    is_positive = np.arange(100) < 20
    weights, bias = fit_non_negative_pu(features, 100, is_positive, prior=0.3, ridge=0)
    losses = np.logaddexp(0, weights + bias)
    assert losses[~is_positive].mean() - 0.3 * losses[is_positive].mean() > -0.02


def test_scores_equal_prior_without_positive_examples(spark):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    empty_df = make_documents(spark, [])
    for corpus in (docs, empty_df):
        model = train_toxicity(corpus, empty_df, 0.2)
        assert by_id(score_toxicity(docs, model), "toxicity") == pytest.approx(
            {1: 0.2, 2: 0.2}
        )
    assert score_toxicity(empty_df, model).collect() == []
