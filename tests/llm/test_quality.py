import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.llm import quality, queries
from hazecast.llm.logistic import minimize_logistic_loss
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    generate_text,
    fetch_sql_rows,
    table,
    write_tables,
)
from tests.made_up import frame


def generate_corrupted_text(seed):
    """Return synthetic text that is deliberately corrupted for the test."""
    words = generate_text(seed).split()
    return ["!! ".join(words).upper(), " ".join(words[:1] * 90), "### ".join(words)][
        seed % 3
    ]


DOCS = [
    document(i, generate_corrupted_text(i) if i % 4 == 0 else generate_text(i))
    for i in range(120)
]
LABELS = [(i, int(i % 4 != 0), 0) for i in range(60)]


def test_logistic_fit_recovers_bradley_terry_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((50_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = minimize_logistic_loss(
        np.where(first_wins[:, None], differences, -differences), 1e-8
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_strengths_threshold_and_retained_rows_match_reference(spark):
    texts = [text for _, text, *_ in DOCS[:40]]
    ridge = 0.01
    pairs = [
        (winner, loser)
        for winner in range(20)
        for loser in range(0, 20, 4)
        if winner % 4
    ]
    features = np.array(
        [quality.extract_text_features(text.encode()) for text in texts]
    )
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = 0 * features[0]
    for _ in range(5_000):
        weights += (differences / (1 + np.exp(differences @ weights))[:, None]).mean(
            axis=0
        ) - ridge * weights
    docs = table(spark, "documents", DOCS[:40])
    ranker = quality.fit_ranker(
        docs, frame(spark, "winner bigint, loser bigint", pairs), ridge=ridge
    )
    assert_same_rows(
        docs.select("doc_id", ranker.strength("text")),
        enumerate((features @ weights).tolist()),
        1e-5,
    )

    classifier, ranked = quality.fit_classifier(
        docs, table(spark, "labels", LABELS), reject_share=0.4
    )
    top_docs = [DOCS[i] for i in np.argsort(features @ classifier.ranker.weights)[16:]]
    assert_same_rows(classifier.keep(docs), top_docs)
    assert_same_rows(classifier.keep_ranked(docs, ranked), top_docs)


def test_held_out_accuracy(spark, medium_folder):
    labels = dict(fetch_sql_rows(medium_folder, "select doc_id, quality from labels"))
    rows = queries.quality_scores(spark, medium_folder).collect()
    assert len(rows) == 1_000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    baseline_folder = write_tables(
        tmp_path_factory.mktemp("plain"), {"documents": DOCS, "labels": LABELS}
    )
    scores = queries.quality_scores(spark, baseline_folder).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    modified_tables = {
        "documents": [
            document(doc_id, text, None, "other") for doc_id, text, *_ in reversed(DOCS)
        ],
        "labels": [
            (doc_id, label ^ (doc_id in held_out_ids), 1) for doc_id, label, _ in LABELS
        ],
    }
    assert_same_rows(
        queries.quality_scores(
            spark, write_tables(tmp_path_factory.mktemp("changed"), modified_tables)
        ),
        scores,
    )


def test_custom_preferences_generalize_to_unseen_texts(spark):
    preferences = [(i, i + 1) for i in range(0, 60, 4)]
    pairs = frame(
        spark, "winner bigint, loser bigint", [*preferences, (999, 1), (None, 1)]
    )
    docs = table(spark, "documents", DOCS)
    ranked = docs.select(
        "doc_id", quality.fit_ranker(docs, pairs).strength("text").alias("strength")
    )
    assert {row.doc_id % 4 for row in ranked.orderBy(F.desc("strength")).take(30)} == {
        0
    }


def test_rejects_requested_fraction_of_all_documents(spark):
    docs = table(spark, "documents", DOCS)
    classifier, _ = quality.fit_classifier(
        docs, table(spark, "labels", LABELS), reject_share=0.6, max_pairs=20
    )
    assert classifier.keep(docs).count() == pytest.approx(48, abs=1)


def test_scoring_handles_edge_cases_and_column_name_collisions(spark):
    edge_case_docs = [
        document(None, text) for text in (*EDGE_CASE_TEXTS, generate_text(0, 50_000))
    ]
    docs = table(spark, "documents", DOCS * 2 + edge_case_docs).withColumns(
        {"score": F.lit("old"), "strength": F.lit(7)}
    )
    labels = table(
        spark, "labels", LABELS * 2 + [(None, 1, 0), (1, None, 0), (999, 0, 0)]
    )
    classifier, _ = quality.fit_classifier(docs, labels)
    rows = classifier.classify(docs).collect()
    assert len(rows) == 240 + len(edge_case_docs) and all(
        0 <= row.score <= 1 and row.strength == 7 for row in rows
    )
    assert all(
        row.predicted == (row.doc_id % 4 != 0) for row in rows if row.doc_id is not None
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert classifier.keep(docs).first().score == "old"


@pytest.mark.parametrize(
    ("labels", "kept"), [([], 120), ([(1, 1, 0)], 120), ([(1, 0, 0)], 0)]
)
def test_empty_or_single_class_labels_keep_all_or_no_documents(spark, labels, kept):
    docs = table(spark, "documents", DOCS)
    assert (
        quality.fit_classifier(docs, table(spark, "labels", labels))[0]
        .keep(docs)
        .count()
        == kept
    )
