"""Train a toxic text classifier with positive-unlabelled (PU) learning, which needs no negative examples.

The classifier minimizes the non-negative positive-unlabelled risk of Kiryo, Niu, du Plessis and Sugiyama (2017).
Its features are the densities of cues: words and word stems that are significantly more frequent in the confirmed
examples than in the overall corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, sqrt, xxhash64

from reportlift.llm.arrays import (
    slice_by_budget,
    flat_values,
    list_array,
    lookup_positions,
    row_numbers,
    sorted_distinct,
    value_counts,
)
from reportlift.llm.tasks import annotate, sanitize_text
from reportlift.llm.words import split_terms
from reportlift.scratch import materialize, scratch_scope

_STEM_BYTES = (5, 7)
_MIN_FEATURE_Z_SCORE = 4.5
# Added to a text's word count so that a single word in a very short text does not produce an extreme density.
_LENGTH_SMOOTHING = 10
_COUNTING_BYTES = 4 << 20


class ToxicityModel(NamedTuple):
    """Logistic model parameters: cue hashes, their weights, and the bias (the log-odds of a text with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.n_rows)


@scratch_scope()
def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_confirmed: int = 10_000,
    max_unlabelled: int = 20_000,
    max_cues: int = 2048,
) -> ToxicityModel:
    """Fit a model on ``docs``, given the toxic fraction ``prior`` and the known toxic ids in ``confirmed``.

    Training uses at most ``max_confirmed`` confirmed and ``max_unlabelled`` other distinct texts, sampled by hash.
    Words are counted in Spark, and only the densities of at most ``max_cues`` cues are collected to the driver.
    Null texts are treated as empty, null ids never match, and duplicates count once. Without confirmed examples,
    the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1")
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    ids = (
        confirmed.select(col(id_col).alias("id"))
        .distinct()
        .orderBy(xxhash64("id"), "id")
        .limit(max_confirmed)
    )
    fraction = max_unlabelled / max(1, docs.count())
    positive = texts.join(broadcast(ids), "id", "left_semi").select(
        lit(True).alias("confirmed"), "text"
    )
    unlabelled = texts.filter(
        pmod(xxhash64("text"), 2**40) < fraction * 2**40
    ).select(lit(False), "text")
    examples = materialize(positive.union(unlabelled).distinct())
    cues = _select_features(examples, max_cues)

    def featurize(texts):
        densities = _feature_densities(texts, cues)
        offsets = np.searchsorted(densities.rows, np.arange(densities.n_rows + 1))
        return {
            "cues": list_array(densities.columns, offsets),
            "densities": list_array(densities.values, offsets),
        }

    featurized = annotate(
        examples,
        [col("text")],
        "cues array<int>, densities array<float>",
        lambda: featurize,
    )
    featurized = featurized.select(
        "confirmed", xxhash64("text").alias("hash"), "cues", "densities"
    )
    sample = (
        featurized.orderBy(desc("confirmed"), "hash")
        .limit(max_confirmed + max_unlabelled)
        .toArrow()
    )
    columns, offsets = flat_values(sample["cues"])
    features = SparseRows(
        row_numbers(np.diff(offsets)),
        columns,
        flat_values(sample["densities"])[0],
        len(sample),
    )
    return ToxicityModel(
        cues,
        *fit_non_negative_pu(
            features, len(cues), sample["confirmed"].to_numpy(), prior
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that the text is toxic, computed solely from the row's full text.

    Null and empty texts score the same as any text without cues. All rows are kept, including duplicates; an
    existing ``toxicity`` column is replaced.
    """

    def score(texts):
        return {
            "toxicity": _sigmoid(
                _feature_densities(texts, model.cues).times(model.weights) + model.bias
            )
        }

    return annotate(docs, [sanitize_text(text_col)], "toxicity double", lambda: score)


def fit_non_negative_pu(
    features: SparseRows,
    n_features: int,
    confirmed: np.ndarray,
    prior: float,
    steps: int = 300,
    ridge: float = 0.3,
) -> tuple[np.ndarray, float]:
    """Fit a logistic model with Adam and return its non-negative weights and its bias.

    The negative-class risk is estimated as the loss on unlabelled texts minus ``prior`` times the loss on confirmed
    ones. An estimate below zero can only come from overfitting, so that step does gradient ascent on it instead.
    """
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    if confirmed.all() or not confirmed.any():
        return parameters[:-1], float(parameters[-1])

    pos_weights = confirmed * prior / confirmed.sum()
    neg_weights = ~confirmed / (~confirmed).sum() - pos_weights
    moment1 = moment2 = 0.0
    for step in range(1, steps + 1):
        logits = features.times(parameters) + parameters[-1]
        probs = _sigmoid(logits)
        neg_risk = neg_weights @ np.logaddexp(0, logits)
        logit_grad = (
            pos_weights * (probs - 1) + neg_weights * probs
            if neg_risk >= 0
            else -neg_weights * probs
        )
        weight_grad = np.bincount(
            features.columns, features.values * logit_grad[features.rows], n_features
        )
        gradient = np.append(
            weight_grad + ridge * pos_weights.max() * parameters[:-1], logit_grad.sum()
        )

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        learning_rate = 0.1 * (1 - step / (steps + 1))
        parameters -= (
            learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word and stem hashes with one row per word, and each text's row offsets."""
    words = split_terms(texts)
    return (
        np.column_stack([words.hashes, *map(words.stems, _STEM_BYTES)]).view(np.int64),
        words.bounds,
    )


def _feature_densities(texts: pa.Array, cues: np.ndarray) -> SparseRows:
    """Return the square root of each cue's frequency per 100 words in each text."""
    features, offsets = _extract_features(texts)
    match_idx, cue_idx = lookup_positions(features.ravel(), cues)
    text_idx = np.searchsorted(offsets, match_idx // features.shape[1], "right") - 1
    pairs, counts = value_counts(text_idx << 32 | cue_idx)
    text_idx = pairs >> 32
    cue_idx = pairs & 0xFFFFFFFF
    densities = np.sqrt(100 * counts / (np.diff(offsets)[text_idx] + _LENGTH_SMOOTHING))
    return SparseRows(text_idx, cue_idx, densities.astype(np.float32), len(texts))


def _select_features(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Return the features most overrepresented in confirmed versus unlabelled texts, by document-frequency z-score."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for confirmed in (False, True):
                texts = batch["text"].filter(pc.equal(batch["confirmed"], confirmed))
                for chunk in slice_by_budget(
                    pc.binary_length(texts).to_numpy(), _COUNTING_BYTES
                ):
                    features, offsets = _extract_features(texts[chunk])
                    distinct_per_doc = [
                        sorted_distinct(hashes.ravel())
                        for hashes in np.split(features, offsets[1:-1])
                    ]
                    feature, n_texts = value_counts(np.concatenate(distinct_per_doc))
                    yield pa.record_batch(
                        [feature, n_texts * confirmed, n_texts * (not confirmed)],
                        names=columns,
                    )

    columns = ["feature", "confirmed", "unlabelled"]
    class_sizes = dict(examples.groupBy("confirmed").count().collect())
    if len(class_sizes) < 2:
        return np.empty(0, np.int64)
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, ", ".join(f"{name} bigint" for name in columns)
    )
    counts = partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in columns[1:])
    )

    expected = (col("unlabelled") + 0.5) / (class_sizes[False] + 1)
    z_score = (col("confirmed") / class_sizes[True] - expected) / sqrt(
        expected * (1 - expected) / class_sizes[True]
    )
    cues = counts.filter((col("confirmed") > 1) & (z_score > _MIN_FEATURE_Z_SCORE))
    return (
        cues.orderBy(z_score.desc(), "feature")
        .limit(max_cues)
        .toArrow()["feature"]
        .to_numpy()
    )
