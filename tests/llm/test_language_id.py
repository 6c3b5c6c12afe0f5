import zlib

import numpy as np
import pytest

from playlake.llm import classifier, language_id, queries
from tests.helpers import records, to_tuples
from tests.llm import corpus


def make_trilingual_corpus():
    languages = enumerate(list(corpus.SYLLABLES) * 30)
    return [
        corpus.make_document(i, corpus.generate_text(40, i, lang), lang)
        for i, lang in languages
    ]


@pytest.fixture(scope="module")
def model(session):
    return language_id.fit_language_classifier(
        corpus.make_documents_df(session, make_trilingual_corpus())
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in corpus.read_table_rows(small_dir)
    }
    predictions = records(queries.document_languages(spark, small_dir))
    assert len(predictions) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out]
    )
    assert accuracy > 0.98
    assert np.mean([row["score"] for row in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path_factory):
    rows = make_trilingual_corpus() + corpus.make_edge_case_documents()
    relabelled = [
        (
            row | {"lang": "xx"}
            if zlib.crc32(b"%d" % (row["doc_id"] or 0)) % 3 == 1
            else row
        )
        for row in rows
    ]
    before, after = (
        queries.document_languages(
            spark, corpus.write_corpus(tmp_path_factory.mktemp("docs"), dataset)
        )
        for dataset in (rows, relabelled)
    )
    assert rows != relabelled and to_tuples(before) == to_tuples(after)


def test_handles_edge_cases_and_reads_beyond_start_of_long_text(spark, model):
    mostly_russian = (
        corpus.generate_text(300, 1) + " " + corpus.generate_text(30_000, 2, "ru")
    )
    rows = [*corpus.make_edge_case_documents(), corpus.make_document(1, mostly_russian)]
    predictions = to_tuples(
        language_id.identify_languages(corpus.make_documents_df(spark, rows), model)
    )
    assert len(predictions) == len(rows)
    for row, (doc_id, language, score) in zip(rows, predictions, strict=True):
        assert doc_id == row["doc_id"]
        if any(map(str.isalpha, row["text"] or "")):
            assert language in corpus.SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)
    assert predictions[-1][1] == "ru"


def test_filters_out_documents_with_low_language_score(spark, model):
    texts = [corpus.generate_text(50, 1, "de"), None, "123 456", "字" * 50]
    docs = corpus.make_documents_df(spark, corpus.make_numbered_documents(texts))
    filtered_df = language_id.filter_by_language_score(docs, model, min_score=0.9)
    assert filtered_df.columns == docs.columns
    assert to_tuples(filtered_df.select("doc_id", "lang", "guess")) == [
        (0, "de", "guess")
    ]


@pytest.mark.parametrize(
    "rows", [[], [corpus.make_document(1, "some words", lang=None)]]
)
def test_missing_labels_yield_no_model_and_undetermined_language(spark, rows):
    docs = corpus.make_documents_df(spark, rows)
    assert language_id.fit_language_classifier(docs) is None
    assert to_tuples(language_id.identify_languages(docs, None)) == [
        (1, "und", 0.0)
    ] * len(rows)
    assert language_id.filter_by_language_score(docs, None).count() == len(rows)


def test_small_training_sample_covers_rare_languages_despite_duplicates(spark):
    duplicates = corpus.make_numbered_documents(
        [corpus.generate_text(40, "copied")] * 2000, 100
    )
    english = corpus.make_numbered_documents(
        (corpus.generate_text(40, seed) for seed in range(2000)), 5000
    )
    docs = corpus.make_documents_df(
        spark, make_trilingual_corpus() + duplicates + english
    )
    sampled_model = language_id.fit_language_classifier(
        docs, classifier.TrainingConfig(sample_rows=90)
    )
    for language in corpus.SYLLABLES:
        features = language_id.character_ngrams(
            corpus.generate_text(60, "unseen", language)
        )
        assert (
            sampled_model.classes[sampled_model.posteriors(features).argmax()]
            == language
        )


def test_l1_penalty_zeroes_uninformative_feature_weights():
    ones = np.ones(2, dtype=np.float32)
    examples = [((np.array([i % 2, 10 + i]), ones), i % 2) for i in range(200)]
    sparse, dense = (
        classifier.fit_ftrl(examples, 2, classifier.TrainingConfig(l1=l1))
        for l1 in (1.0, 0.0)
    )
    assert sparse[0, 0] > 0 > sparse[1, 0]
    assert not sparse[10:210].any() and dense[10:210].all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = 2 * rng.standard_normal((4000, 3))
    labels = np.array([rng.choice(3, p=classifier.softmax(row)) for row in logits])
    assert classifier.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
