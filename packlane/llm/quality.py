"""Document quality scoring with a weighted k-nearest neighbours (k-NN) classifier.

Texts are represented as weighted term vectors and projected onto the top singular vectors of the
labelled examples (latent semantic analysis). The example vectors are broadcast, and every document
is compared with all of them by exact cosine similarity, in batches. The corpus texts are read
without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.llm import ragged
from packlane.llm.corpus import stored, texts
from packlane.llm.tasks import Columns, map_blocks
from packlane.llm.text_terms import N_TERMS, term_vectors
from packlane.operators.ranking import first_per_group

MAX_EXAMPLES = 8192

_TEXT_BYTES = 2**18
_DOCS_PER_MATMUL = 256

# Each neighbour's vote is weighted by its cosine similarity raised to this power.
_SHARPNESS = 8


@dataclass(frozen=True)
class QualityModel:
    """The LSA ``projection`` matrix and the training examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, docs: DataFrame, neighbours: int = 15) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the weighted fraction of good neighbours.

        Scores range from 0 to 1 and depend only on the full text. A null text is treated as empty
        and scored normally. Duplicate rows and rows with a null id are all scored. Examples tied
        with the k-th neighbour all vote. A text with no similar example gets the mean label. With
        no examples, every score is 1, so nothing is rejected. Other columns are ignored, and empty
        input returns no rows.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        def score_block(block: pa.RecordBatch) -> Columns:
            vectors = _l2_normalize(
                term_vectors(block["text"]) @ model.value.projection
            )
            chunks = np.split(
                vectors, range(_DOCS_PER_MATMUL, len(vectors), _DOCS_PER_MATMUL)
            )
            scores = [model.value.vote(chunk, neighbours) for chunk in chunks]
            return {"doc_id": block["doc_id"], "score": np.concatenate(scores)}

        return map_blocks(
            texts(docs), score_block, "doc_id long, score double", _TEXT_BYTES
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Score unit vectors by weighted k-NN vote, with k capped at sqrt(n) for n examples."""
        if not len(self.labels):
            return np.ones(len(vectors))
        k = min(neighbours, int(len(self.labels) ** 0.5))
        similarities = vectors @ self.vectors.T
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
        rows, nearest = np.divmod(
            np.flatnonzero(similarities >= kth_similarity), len(self.labels)
        )
        weights = similarities[rows, nearest].clip(0, 1).astype(float) ** _SHARPNESS
        positive = np.bincount(rows, weights * self.labels[nearest], len(vectors))
        total = np.bincount(rows, weights, len(vectors))
        return np.divide(
            positive,
            total,
            out=np.full(len(total), self.labels.mean()),
            where=total > 0,
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    At most ``max_examples`` are used, sampled by a hash of their id. This bounds training memory
    (about 10 kB per example) and the model size. Null labels and labels with no matching document
    are ignored. A document with multiple labels counts once, with the mean label.
    """
    doc_texts = texts(docs)
    mean_label = F.avg(F.col("quality").cast("double")).alias("label")
    doc_labels = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(mean_label)
    matched = doc_labels.join(doc_texts.select("doc_id"), "doc_id", "left_semi")
    sampled = stored(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = first_per_group(
        doc_texts.join(F.broadcast(sampled), "doc_id"), ["doc_id"], ["text DESC"]
    )

    schema = "doc_id long, label double, terms binary"
    features = (
        map_blocks(examples, _extract_features, schema, _TEXT_BYTES)
        .toArrow()
        .sort_by("doc_id")
    )
    terms = ragged.from_binary(features["terms"], np.float32)[0].reshape(-1, N_TERMS)
    projection = _fit_lsa_projection(terms, dimensions)
    return QualityModel(
        projection, _l2_normalize(terms @ projection), features["label"].to_numpy()
    )


def _extract_features(block: pa.RecordBatch) -> Columns:
    terms = term_vectors(block["text"]).ravel()
    packed = ragged.to_binary(terms, np.arange(len(block) + 1) * N_TERMS)
    return {"doc_id": block["doc_id"], "label": block["label"], "terms": packed}


def _fit_lsa_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Fit a matrix that applies IDF weights and projects terms onto the top singular vectors."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    _, eigenvectors = np.linalg.eigh((terms.T @ terms) * np.outer(idf, idf))
    components = eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
    return (idf[:, None] * components).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
