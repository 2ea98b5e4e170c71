"""Document quality classifier: a two-layer MLP over pooled word vectors, calibrated with temperature scaling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.adam import Adam
from barcast.llm.batches import to_valid_utf8, matrix_to_list_array, iter_text_slices
from barcast.llm.frames import store
from barcast.llm.random_indexing import WordVectors, fit_word_vectors
from barcast.llm.words import WordSplitter

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.0005

# Every Nth example is held out from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 16, 121)


@dataclass(frozen=True)
class QualityModel:
    """An MLP with standardized inputs, one ReLU hidden layer and a single logit, divided by ``temperature``."""

    vectors: WordVectors
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        weights, biases, output_weights, output_bias = self.layers
        # Unlike matmul, einsum gives bit-identical results for a row regardless of the other rows in its batch.
        hidden = np.maximum(
            np.einsum("nf,fh->nh", (features - self.centre) / self.spread, weights)
            + biases,
            0,
        )
        return (hidden * output_weights).sum(axis=1) + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 24,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit word vectors on all of ``docs``, then train the classifier on those labelled 0 or 1 in ``labels``.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. Only their pooled vectors are
    collected to the driver. A document's features depend only on its text.

    Null ids and labels other than 0 and 1 are ignored. Rows with the same id count as one example, with their labels
    averaged. With no training examples, the model scores every text 0.5.
    """
    vectors = fit_word_vectors(docs, seed=seed, text_column=text_column)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = doc_labels.join(texts, "id", "left_semi").withColumn(
        "draw", F.xxhash64(F.lit(seed), "id")
    )
    sample = store(matched_labels.orderBy("draw", "id").limit(max_examples))

    @F.arrow_udf("array<float>")
    def pool_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        return (
            matrix_to_list_array(vectors.pool(splitter(batch)).astype(np.float32))
            for batch in iter_text_slices(batches)
        )

    examples = texts.join(sample.lookup(), "id").withColumn(
        "pooled", pool_vectors(to_valid_utf8("text"))
    )
    examples = (
        examples.groupBy("draw", "id", "label")
        .agg(F.max("pooled").alias("pooled"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, sum(vectors.block_sizes))
    )
    return _fit_classifier(
        vectors,
        features.astype(float),
        examples["label"].to_numpy(),
        hidden_units,
        seed,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add or replace ``score_column`` with the probability that each document's full text is of good quality.

    Null, empty and blank texts are all scored as a text with no words. All rows, including duplicates, and all other
    columns are preserved. No shuffle is required.
    """

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        return (
            pa.array(model.probabilities(model.vectors.pool(splitter(texts))))
            for texts in iter_text_slices(batches)
        )

    return docs.withColumn(score_column, score_texts(to_valid_utf8(text_column)))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss, lightly regularized towards 1 for small samples."""
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - labels * scaled_logits).sum(axis=1)
    return float(_TEMPERATURES[np.argmin(losses + np.log(_TEMPERATURES) ** 2)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_classifier(
    vectors: WordVectors,
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    seed: int,
) -> QualityModel:
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
    layers = [weights, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)]
    if not len(labels):
        return QualityModel(vectors, np.zeros(n_features), np.ones(n_features), layers)

    # Scale each feature block to the same total variance, so that wide vectors do not dominate scalar features.
    scale = np.maximum(features.std(axis=0), 1e-3) * np.sqrt(
        np.repeat(vectors.block_sizes, vectors.block_sizes)
    )
    model = QualityModel(vectors, features.mean(axis=0), scale, layers)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    _train_layers(
        layers,
        (features[~is_holdout] - model.centre) / model.spread,
        labels[~is_holdout],
        rng,
    )
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def _train_layers(
    layers: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train ``layers`` in place, minimizing log loss on random mini-batches."""
    weights, biases, output_weights, output_bias = layers
    optimizer = Adam(layers, _LEARNING_RATE)
    for batch_indices in rng.integers(len(labels), size=(_STEPS, _BATCH_ROWS)):
        batch = inputs[batch_indices]
        hidden = np.maximum(batch @ weights + biases, 0)
        logit_grads = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
        optimizer.step(
            [
                batch.T @ hidden_grads + _WEIGHT_DECAY * weights,
                hidden_grads.sum(axis=0),
                logit_grads @ hidden + _WEIGHT_DECAY * output_weights,
                logit_grads.sum(keepdims=True),
            ]
        )
