from collections import Counter

import numpy as np
import pytest

from playlake.frames import create_small_df
from playlake.llm import mixing, queries
from tests.helpers import records, to_tuples
from tests.llm import corpus


def make_labels_df(spark, pairs):
    return create_small_df(spark, pairs, {"doc_id": "bigint", "domain": "string"})


def fit_sampling_rates(
    spark, tokens, posteriors, shares, budget=None, max_rate=4.0, keep_scarce=False
):
    rows = zip(tokens.tolist(), posteriors.tolist(), strict=True)
    scored_df = create_small_df(
        spark, rows, {"n_tokens": "bigint", "posterior": "array<double>"}
    )
    return mixing.fit_rates(
        scored_df, np.array(shares), budget, max_rate, keep_scarce
    ).of(posteriors)


def test_hard_assignment_rates_equal_target_over_observed_share(spark):
    posteriors = np.eye(2)[[0, 0, 0, 1]]
    rates = fit_sampling_rates(
        spark, np.array([10, 20, 50, 20]), posteriors, [0.4, 0.6]
    )
    assert rates == pytest.approx([0.5, 0.5, 0.5, 3])


def test_soft_assignments_meet_targets_with_clipped_rates(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 500, 2000)
    posteriors = rng.dirichlet([0.3, 0.2, 0.2], 2000)
    budget = tokens.sum() / 2
    rates = fit_sampling_rates(
        spark, tokens, posteriors, [0.1, 0.85, 0.05], budget, max_rate=2.0
    )
    assert rates.min() == 0 and rates.max() == 2
    assert (rates * tokens) @ posteriors / budget == pytest.approx(
        [0.1, 0.85, 0.05], abs=2e-4
    )


def test_keep_scarce_retains_low_confidence_documents_of_scarce_domain(spark):
    tokens = np.array([10, 10, 80])
    posteriors = np.array([[1, 0], [0.6, 0.4], [0, 1]])
    baseline_rates = fit_sampling_rates(
        spark, tokens, posteriors, [0.9, 0.1], budget=20
    )
    keep_scarce_rates = fit_sampling_rates(
        spark, tokens, posteriors, [0.9, 0.1], budget=20, keep_scarce=True
    )
    assert baseline_rates == pytest.approx([1.5, 0.5, 0], abs=0.01)
    assert keep_scarce_rates[0] > keep_scarce_rates[1] == 1


def test_infeasible_targets_are_approximated(spark):
    rates = fit_sampling_rates(spark, np.array([99, 1]), np.eye(2), [0.5, 0.5])
    assert rates == pytest.approx([50 / 99, 4])


def test_sample_mixture_meets_targets_and_retains_clean_documents(spark, medium_dir):
    result = queries.domain_mixture(spark, medium_dir).toPandas()
    for domain, share in queries.DOMAIN_SHARES.items():
        token_shares = (
            result["n_tokens"] * result[f"p_{domain}"] / result["n_tokens"].sum()
        )
        assert token_shares @ result["rate"] == pytest.approx(share, abs=2e-4)
        assert token_shares @ result["copies"] == pytest.approx(share, abs=0.02)
    labels = corpus.read_table_rows(medium_dir, "labels")
    clean_ids = [row["doc_id"] for row in labels if row["quality"] and not row["toxic"]]
    assert (result.set_index("doc_id")["copies"][clean_ids] > 0).mean() > 0.995


def test_barely_feasible_targets_converge_in_few_passes(spark, small_dir, caplog):
    with caplog.at_level("INFO", mixing.__name__):
        result = queries.domain_mixture(spark, small_dir).toPandas()
    (fit_log,) = (record for record in caplog.records if record.name == mixing.__name__)
    assert fit_log.args[0] <= 15
    for domain, share in queries.DOMAIN_SHARES.items():
        token_shares = (
            result["n_tokens"] * result[f"p_{domain}"] / result["n_tokens"].sum()
        )
        assert token_shares @ result["rate"] == pytest.approx(
            share, abs=mixing.TOLERANCE
        )


def test_classifies_and_resamples_unlabelled_and_edge_case_rows(spark):
    languages = ["en", "en", "en", "de"] * 40
    rows = corpus.make_numbered_documents(
        corpus.generate_text(600, i, lang) for i, lang in enumerate(languages)
    )
    rows += corpus.make_edge_case_documents()
    docs = corpus.make_documents_df(spark, rows)
    labels = [
        *enumerate(languages[:80]),
        (0, "en"),
        (1, None),
        (2, "other"),
        (None, "de"),
    ]
    rates_df = mixing.compute_mixing_rates(
        docs, make_labels_df(spark, labels), {"en": 1, "de": 1}
    )
    rate_rows = records(rates_df)
    by_id = {row["doc_id"]: row for row in rate_rows}
    assert len(rate_rows) == len(rows)
    assert all(dict(by_id[i]["posterior"])[languages[i]] > 0.8 for i in range(80, 160))
    assert by_id[80]["rate"] < 1 < by_id[83]["rate"]
    assert by_id[9000]["copies"] == by_id[9001]["copies"] == by_id[9002]["rate"] == 0

    mixed_df = mixing.apply_mixture(docs, rates_df)
    assert mixed_df.columns == docs.columns
    expected = Counter(row["doc_id"] for row in rate_rows for _ in range(row["copies"]))
    assert (
        Counter(doc_id for (doc_id,) in to_tuples(mixed_df.select("doc_id")))
        == expected
    )


@pytest.mark.parametrize("texts", [[], ["some words", "more"]])
def test_sampling_rate_is_one_without_labels(spark, texts):
    docs = corpus.make_documents_df(spark, corpus.make_numbered_documents(texts))
    rates_df = mixing.compute_mixing_rates(
        docs, make_labels_df(spark, []), {"a": 0.9, "b": 0.1}
    )
    assert [row["rate"] for row in records(rates_df)] == pytest.approx([1] * len(texts))


def test_rejects_negative_targets(spark):
    with pytest.raises(ValueError, match="negative"):
        mixing.compute_mixing_rates(
            corpus.make_documents_df(spark, []),
            make_labels_df(spark, []),
            {"a": 2, "b": -1},
        )
