import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from playmart.llm import queries
from playmart.llm.corpus import read_corpus
from playmart.llm.quality_classifier import extract_features, fit, score
from tests.llm.support import (
    TEXTS_SCHEMA,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id BIGINT, quality BIGINT"


def test_classifier_and_rules_separate_high_and_low_quality_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = read_corpus(spark, data_dir, "labels")
    held_out = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )
    rule_results = (
        queries.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rule_results if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in rule_results if row.quality == 0]) <= 0.6


def test_scores_match_reference_formula_on_edge_case_rows(spark):
    # Deliberately corrupted synthetic texts are labelled 0.
    texts = [
        prose(i, 5 + 7 * i) if i % 3 else prose(i, 5 + 7 * i).replace("a", "A#", i)
        for i in range(40)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[2]),
        (50, None),
        (51, ""),
        (52, prose(0, 50_000)),
    ]
    labels = [
        *((i, int(i % 3 > 0)) for i in range(40)),
        (2, 1),
        (50, None),
        (51, 0),
        (51, 1),
        (None, 0),
    ]
    features_df = extract_features(
        with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows))
    )
    actual = score(
        features_df,
        fit(features_df, table(spark, LABELS_SCHEMA, labels), pooling=0.3, ridge=0.5),
    ).collect()

    features = {row.doc_id: np.array(row.features) for row in actual}
    class_samples = [
        np.array([features[i] for i in range(40) if (i % 3 > 0) == is_good])
        for is_good in (False, True)
    ]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 40
    )

    def log_joint(samples, x):
        shrunk_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.5 * shrunk_cov + np.diag(
            0.5 * np.vstack(class_samples).var(axis=0) + 1e-6
        )
        centred = x - samples.mean(axis=0)
        mahalanobis_sq = centred @ np.linalg.inv(covariance) @ centred
        return (
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )

    assert (
        len(actual) == len(rows) and not features[50].any() and not features[51].any()
    )
    for row in actual:
        log_p_bad, log_p_good = (
            log_joint(samples, np.array(row.features)) for samples in class_samples
        )
        assert row.score == pytest.approx(
            np.exp(log_p_good - np.logaddexp(log_p_good, log_p_bad)), abs=1e-6
        )
        assert row.predicted == (row.score >= 0.5)


@pytest.mark.parametrize(("labels", "wanted"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_priors_when_a_class_is_missing(spark, labels, wanted):
    features_df = extract_features(
        table(spark, TEXTS_SCHEMA, [(1, "a b"), (2, "C!"), (3, None)])
    )
    scores = score(
        features_df, fit(features_df, table(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([wanted] * 3)


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    docs, labels = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    held_out = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1
    }
    flipped_labels = [
        (label["doc_id"], label["quality"] ^ (label["doc_id"] in held_out), 0)
        for label in labels
    ]
    docs_without_metadata = [
        (doc["doc_id"], doc["text"], None, None, 0) for doc in docs
    ]
    modified_dir = write_corpus(
        tmp_path, documents=docs_without_metadata, labels=flipped_labels
    )
    before, after = (
        sorted(queries.quality_scores(spark, path).collect())
        for path in (data_dir, modified_dir)
    )
    assert {row.doc_id for row in before if row.held_out} == held_out
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-6
    )
