"""A document quality classifier: pooled random-indexing vectors and a calibrated network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from riskpanel.llm.batches import to_list_array, clean_text
from riskpanel.llm.calibrated_network import CalibratedNetwork, fit_network
from riskpanel.llm.random_indexing import RandomIndex
from riskpanel.llm.sampling import bounded_sample
from riskpanel.llm.vectors import to_padded_matrix
from riskpanel.sources.workspace import materialize

# Short texts are noisy, so features are shrunk toward the median with this pseudo-count of words.
_TYPICAL_WORDS = 8


def _center_features(features: np.ndarray, medians: np.ndarray) -> np.ndarray:
    """Center and shrink pooled features, leaving the last column (log length) unchanged."""
    word_counts = np.expm1(features[:, -1:])
    shrunk = (features - medians) * (word_counts / (word_counts + _TYPICAL_WORDS))
    return np.hstack([shrunk[:, :-1], features[:, -1:]])


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network. The index fixes the size: about 8 MB by default."""

    index: RandomIndex
    vectors: np.ndarray
    typical: np.ndarray
    network: CalibratedNetwork

    def score(self, column: str = "text") -> Column:
        """Return the probability that each text is high quality, without a shuffle.

        The score uses the full text and nothing else, so identical texts get the same score.
        Null texts and texts without words score 0.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            features = self.index.pool(self.vectors, texts)
            scores = self.network.probabilities(
                _center_features(features, self.typical)
            )
            return pa.array(np.where(features[:, -1] > 0, scores, 0))

        return quality(clean_text(column))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` ids by hash and return one text and the mean label for each."""
    label = col("label").cast("double")
    mean_labels = (
        labels.filter(label.between(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample = materialize(
        bounded_sample(materialize(matched_labels), max_rows, "doc_id")
    )
    texts = docs.select("doc_id", clean_text()).join(broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    index: RandomIndex = RandomIndex(),
) -> QualityModel:
    """Learn word vectors from all texts and train the network on a bounded labelled sample.

    ``labels`` has ``doc_id`` and ``label``, where 1 is good and 0 is bad. Null or out-of-range
    labels, null ids and texts without words are excluded from training. For duplicate ids, the mean
    label and the lexicographically greatest text are used. Other columns are ignored. If there are
    no usable labels, every text with words scores 0.5.
    """
    vectors = index.learn_vectors(docs)

    @arrow_udf("array<float>")
    def pool_features(texts: pa.Array) -> pa.Array:
        features = index.pool(vectors, texts)
        return to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * index.features
        )

    texts = _sample_training_texts(docs, labels, max_training_rows)
    sample = texts.select(
        "doc_id", "label", pool_features("text").alias("features")
    ).toArrow()
    sample = sample.sort_by("doc_id")
    features = to_padded_matrix(sample["features"].combine_chunks(), index.features)
    has_words = features[:, -1] > 0
    features, targets = features[has_words], sample["label"].to_numpy()[has_words]
    medians = np.median(features, axis=0) if len(features) else np.zeros(index.features)
    network = fit_network(_center_features(features, medians), targets)
    return QualityModel(index, vectors, medians, network)
