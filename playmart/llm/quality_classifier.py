"""Score document quality from text statistics with regularised quadratic discriminant analysis (QDA).

Each class is a Gaussian over the transformed features. Its covariance is shrunk towards the pooled covariance
and then towards a diagonal (Friedman, "Regularized Discriminant Analysis", 1989). High-quality text forms a
tight cluster surrounded by low-quality text, so a quadratic decision boundary works where a linear one cannot.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.corpus import clean_quality_labels
from playmart.operators.sizing import repartition_if_small

_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "sentence_marks": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "line_ends": b"\n",
    "spaces": b" \t\v\f\r",
}
FEATURES = [
    "length",
    *_CHARACTER_CLASSES,
    "repeated_words",
    "repeated_triples",
    "doubled_words",
]

# Pseudocounts added to the byte and word denominators to smooth the ratios of very short texts.
_PRIOR_BYTES, _PRIOR_WORDS = 40, 6

# Added to every variance so that constant features still have a well-defined density.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density and prior of one class. The covariance is factored once, as ``cholesky @ cholesky.T``."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for i, row in enumerate(self.cholesky):
            whitened[i] = (
                whitened[i] - (row[:i, None] * whitened[:i]).sum(axis=0)
            ) / row[i]
        squared_mahalanobis = np.square(whitened).sum(axis=0)
        return (
            self.log_prior
            - np.log(np.diag(self.cholesky)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted densities of the two classes."""

    bad: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the ``good`` class for each row of ``FEATURES``."""
        log_odds = self.good.log_joint(features) - self.bad.log_joint(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def extract_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column with the ``FEATURES`` computed solely from each row's full ``text``.

    The length is log-transformed and the ratios are arcsine-square-root-transformed to stabilise their variance.
    Null text is treated as empty and gets all-zero features. An existing ``features`` column is replaced.
    """

    @F.arrow_udf("ARRAY<DOUBLE>")
    def features_udf(texts: pa.Array) -> pa.Array:
        blocks = arrays.iter_text_blocks([pa.record_batch({"text": texts})])
        values = np.concatenate(
            [
                np.empty(0),
                *(_compute_features(block["text"]).ravel() for block in blocks),
            ]
        )
        return arrays.to_list_array(values, np.arange(len(texts) + 1) * len(FEATURES))

    return repartition_if_small(docs).withColumn(
        "features", features_udf(F.coalesce("text", F.lit("")))
    )


def fit(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    ridge: float = 0.02,
) -> QualityModel:
    """Fit the model on all ``extract_features`` rows that have a label in ``labels (doc_id, quality)``.

    Only per-class counts, sums and cross products are collected to the driver. Each class covariance is shrunk
    towards the pooled covariance by ``pooling``, then towards the overall variances by ``ridge``.

    Duplicate rows count once. Null and conflicting labels are ignored. A class without examples uses the other
    class's distribution, so only the priors affect the score; with no examples at all, every score is 0.5.
    """
    examples = (
        features_df.select("doc_id", "features")
        .distinct()
        .join(clean_quality_labels(labels), "doc_id")
    )
    dim = len(FEATURES) + 1
    moments = np.zeros(2 * dim * dim)
    cell_totals = (
        examples.mapInArrow(_compute_moments, "cell BIGINT, total DOUBLE")
        .groupBy("cell")
        .sum("total")
    )
    for cell, total in cell_totals.collect():
        moments[cell] = total
    class_moments = moments.reshape(2, dim, dim)

    total, overall_mean, overall_cov = _count_mean_covariance(class_moments.sum(axis=0))
    class_stats = [_count_mean_covariance(sums) for sums in class_moments]
    pooled_cov = sum(count * covariance for count, _, covariance in class_stats) / max(
        total, 1
    )

    def fit_density(
        count: float, mean: np.ndarray, covariance: np.ndarray
    ) -> ClassDensity:
        if not count:
            mean, covariance = overall_mean, overall_cov
        shrunk_cov = (1 - ridge) * ((1 - pooling) * covariance + pooling * pooled_cov)
        shrunk_cov += np.diag(ridge * np.diag(overall_cov) + _MIN_VARIANCE)
        return ClassDensity(
            np.log((count + 1) / (total + 2)), mean, np.linalg.cholesky(shrunk_cov)
        )

    return QualityModel(*(fit_density(*stats) for stats in class_stats))


def score(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``) to the output of ``extract_features``.

    Empty and null texts are also scored, and identical texts get identical scores. Existing columns with these
    names are replaced. Empty input returns an empty result.
    """
    scored_df = features_df.withColumn(
        "score", _predict_probability(F.col("features"), model)
    )
    return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))


def _predict_probability(features: Column, model: QualityModel) -> Column:
    @F.arrow_udf("DOUBLE")
    def probability_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(vectors)))

    return probability_udf(features)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), len(FEATURES))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``X.T @ X`` per batch and class, where ``X`` is the feature matrix with a leading column of ones."""
    for batch in batches:
        design_matrix = np.insert(_to_feature_matrix(batch["features"]), 0, 1.0, axis=1)
        is_good = batch["good"].to_numpy(zero_copy_only=False)
        totals = np.ravel(
            [x.T @ x for x in (design_matrix[~is_good], design_matrix[is_good])]
        )
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _count_mean_covariance(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return moments[0, 0], mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_to_bytes(texts)
    n_bytes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, n_bytes) + data
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    ratios = [
        byte_counts[:, list(chars)].sum(axis=1) / (n_bytes + _PRIOR_BYTES)
        for chars in _CHARACTER_CLASSES.values()
    ]

    word_hashes, offsets = arrays.hash_words(texts)
    n_words = np.diff(offsets)
    for width in (1, 3):
        n_distinct = [
            len(shingles)
            for shingles in arrays.shingle_sets(word_hashes, offsets, width)
        ]
        ratios.append(
            np.maximum(n_words - width + 1 - n_distinct, 0) / (n_words + _PRIOR_WORDS)
        )
    text_indices, positions = arrays.lengths_to_indices(n_words)
    repeat_text_indices = text_indices[
        (positions > 0) & ~arrays.run_start_mask(word_hashes)
    ]
    ratios.append(
        np.bincount(repeat_text_indices, minlength=len(texts))
        / (n_words + _PRIOR_WORDS)
    )
    return np.column_stack([np.log1p(n_words), *np.arcsin(np.sqrt(ratios))])
