import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from joblens.llm import classifier
from joblens.llm.classifier import TrainingConfig
from tests.llm.conftest import EDGE_CASE_ROWS, generate_words

SHORT_TRAINING = TrainingConfig(steps=300)


def make_passages(seed, junk_index=None):
    """Generate a six-passage text, optionally replacing the passage at ``junk_index`` with junk."""
    words = generate_words(seed, 600)
    if junk_index is not None:
        words[100 * junk_index : 100 * junk_index + 100] = random.Random(seed).choices(
            ["$$", "#1"], k=100
        )
    return " ".join(words)


def test_gradients_match_finite_differences():
    bags = [
        classifier.extract_passage_features(make_passages(n, n or None).encode())
        for n in range(3)
    ]
    labels = np.array([1.0, 0.0, 0.0])
    weights = classifier.fit(bags, labels, TrainingConfig(steps=3))

    def compute_loss(name, perturbation):
        score = classifier.forward(
            weights | {name: weights[name] + perturbation}, bags
        )["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in classifier.compute_gradients(weights, bags, labels).items():
        perturbation = np.random.default_rng(0).normal(0, 1e-6, gradient.shape)
        finite_difference = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_attention_identifies_junk_passage_from_document_labels(spark, corpus):
    junk_index_by_id = {n: None if n % 2 else n // 2 % 6 for n in range(160)}
    documents_df = corpus(
        [
            (n, make_passages(n, junk_index), "web")
            for n, junk_index in junk_index_by_id.items()
        ]
        + EDGE_CASE_ROWS
    )
    label_rows = [(n, n % 2) for n in range(100)] + [
        (0, 0),
        (None, 1),
        (100, None),
        (9001, 0),
        (-5, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    weights = classifier.train_classifier(documents_df, labels_df, SHORT_TRAINING)
    scored_rows = classifier.score_documents(documents_df, weights).collect()

    assert len(scored_rows) == len(junk_index_by_id) + len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert rows_by_id[9001].score == rows_by_id[9002].score
    assert rows_by_id[9005].n_passages == 400
    for n in range(100, 160):
        assert (rows_by_id[n].score >= 0.7) == (junk_index_by_id[n] is None)
        assert junk_index_by_id[n] in (None, rows_by_id[n].leading_passage)


def test_held_out_labels_do_not_leak_into_training(spark, sample_root, tmp_path):
    documents_df = spark.read.parquet(f"{sample_root}/sf0.1/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_root}/sf0.1/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    labelled_df = documents_df.join(labels_df, "doc_id", "left_semi").repartition(4)
    labelled_df.write.parquet(f"{tmp_path}/documents.parquet")

    scores_df = classifier.quality_scores(spark, str(tmp_path)).join(
        labels_df, "doc_id"
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recalls = (
        scores_df.filter(F.col("held_out"))
        .groupBy("quality")
        .agg(F.avg(is_correct))
        .collect()
    )
    assert len(recalls) == 2
    assert all(recall > 0.95 for _, recall in recalls)


def test_empty_training_set_gives_neutral_scores(spark, corpus):
    labels_df = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    weights = classifier.train_classifier(corpus([]), labels_df)
    assert classifier.score_documents(corpus([]), weights).collect() == []
    assert (
        classifier.score_documents(corpus([(1, "a", "b")]), weights).first().score
        == 0.5
    )


def test_scores_match_per_passage_reference_implementation(corpus):
    bags = [
        classifier.extract_passage_features(make_passages(n, n or None).encode())
        for n in range(3)
    ]
    weights = classifier.fit(bags, np.array([1.0, 0.0, 0.0]), TrainingConfig(steps=20))

    def compute_expected_score(text):
        weighted_sum, attention_sum = 0, 0
        for features in classifier.extract_passage_features((text or "").encode()):
            centred = features - weights["mean"]
            hidden_state = np.tanh(
                centred @ weights["encoder"] + weights["encoder_bias"]
            )
            gate = 1 / (1 + np.exp(-hidden_state @ weights["gate"]))
            attention = np.exp(
                (np.tanh(hidden_state @ weights["content"]) * gate)
                @ weights["attention"]
            )
            weighted_sum = weighted_sum + attention * hidden_state
            attention_sum = attention_sum + attention
        return 1 / (
            1
            + np.exp(
                -(
                    weighted_sum / attention_sum @ weights["output"]
                    + weights["output_bias"][0]
                )
            )
        )

    rows = [(n, make_passages(n, n % 6), "web") for n in range(10)] + EDGE_CASE_ROWS[:5]
    scores_df = classifier.score_documents(corpus(rows), weights).select(
        "doc_id", "score"
    )
    expected = {doc_id: compute_expected_score(text) for doc_id, text, _ in rows}
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize(
    ("bound", "expected"), [({"max_documents": 7}, 7), ({"max_bytes": 55}, 5)]
)
def test_training_sample_respects_size_limits(
    spark, corpus, monkeypatch, bound, expected
):
    monkeypatch.setattr(classifier, "fit", lambda bags, labels, training: len(bags))
    documents_df = corpus([(n, "ten bytes.", "web") for n in range(30)])
    labels_df = spark.range(30).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("label")
    )
    assert (
        classifier.train_classifier(documents_df, labels_df, TrainingConfig(**bound))
        == expected
    )
