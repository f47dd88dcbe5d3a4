from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from packlane.llm import quality, queries
from packlane.llm.text_terms import term_vectors
from tests.building import make_df
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DUPLICATE_AND_NULL_ID_ROWS,
    make_empty_corpus,
    make_edge_case_documents,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_vote_weights_nearest_neighbours_by_cosine_similarity():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(450, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = quality.QualityModel(np.eye(6), vectors[:400], rng.integers(0, 2, 400))
    for vector, score in zip(vectors[400:], model.vote(vectors[400:], 7)):
        neighbours = sorted(zip(model.vectors @ vector, model.labels))[-7:]
        similarities, labels = np.array(neighbours).T
        assert score == pytest.approx(np.average(labels, weights=similarities**8))
    assert model.vote(np.zeros((1, 6)), 7) == pytest.approx(model.labels.mean())


def test_term_vectors_use_full_text_and_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS.values()] + [
        EDGE_CASE_TEXTS[10] + " !!"
    ]
    batched = term_vectors(pa.array(texts))
    assert np.array_equal(
        batched, np.vstack([term_vectors(pa.array([text])) for text in texts])
    )
    assert not np.array_equal(batched[-1], batched[texts.index(EDGE_CASE_TEXTS[10])])


def test_handles_edge_case_rows_and_labels_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    label_rows = [(5, 1), (5, 1), (8, 0), (9, None), (None, 1), (12345, 0), (-5, 0)]
    model = quality.train(
        docs, with_conflicting_columns(make_df(spark, LABEL_SCHEMA, label_rows))
    )
    scores = sorted_rows(model.score(docs))
    assert sorted(model.labels) == [0, 0, 1]
    assert len(scores) == len(EDGE_CASE_TEXTS) + len(DUPLICATE_AND_NULL_ID_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (6, 7, 8, 0)] == [1, 1, 0, 0]
    assert model.score(make_empty_corpus(spark)).isEmpty()

    empty_model = quality.train(
        make_empty_corpus(spark), make_df(spark, LABEL_SCHEMA, [])
    )
    assert sorted_rows(empty_model.score(docs).select("score").distinct()) == [(1.0,)]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = queries.quality_scores(spark, sample_dir).toArrow()
    held_out = scores.to_pandas().merge(labels.toPandas()).query("held_out")
    assert len(held_out) > 50
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() >= 0.9
    ).all()

    flipped = F.when(queries.in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corrupted_labels = labels.withColumn("quality", flipped)
    assert_same_rows(
        queries.score_quality(docs.drop("lang", "source"), corrupted_labels), scores
    )


def test_training_set_is_capped_at_max_examples(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert quality.train(docs, labels, dimensions=8, max_examples=30).vectors.shape == (
        30,
        8,
    )
